"""Small test corpora. All texts here, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "the",
    "un",
    "var",
    "é",
    "ch",
    "ion",
    "ber",
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "text_key",
        "score",
        "kept",
        "distance",
        "scope",
        "words",
        "lines",
        "x0",
        "spans",
        "bytes",
        "whole",
    ),
    *(
        "component_id",
        "set_key",
        "count",
        "size",
        "item",
        "ids",
        "start",
        "base",
        "host",
        "label",
        "a.b c",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "one",
    "  two   words\n",
    "We'll see: they're here, I've 2 won't's and 12345.",
    "tab\tand no-break\u00a0 space \u2003\n wide\u3000 and \x1c\x85 control",
    "日本語のテキスト 😀😀 e\u0301 İstanbul ΟΔΟΣ ß",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>x <|endoftext|><|endoftext|> <|endof",
    "\x00 nul\x00 \\ 'quoted' \"twice\"",
    "a" * 3000,
    "ab" * 700 + " " * 300 + "x",
)


def generate_text(rng: random.Random, n_words: int, line_words: int = 25) -> str:
    """Generate ``n_words`` random pseudo-words, ``line_words`` per line."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding columns with conflicting names."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = frame(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other"))
    ).repartition(3)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows with the edge-case texts, a very long text, a duplicate row, a duplicate id and two null ids."""
    rng = random.Random(first_id)
    duplicate_row = (-1, generate_text(rng, 120))
    return [
        *enumerate((*EDGE_CASE_TEXTS, generate_text(rng, 40_000)), first_id),
        duplicate_row,
        duplicate_row,
        *(
            (doc_id, generate_text(rng, 90))
            for doc_id in (2**63 - 1, 2**63 - 1, None, None)
        ),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
