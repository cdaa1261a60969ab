"""Test prefix token counts against encoding each prefix with the upstream tokenizer library."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gridprep.llm.batches import WordCache
from gridprep.llm.queries import tokenizer_path
from gridprep.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix,
    prefix_token_counts,
    read_merges,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = (
    *" \n\t'.!0aelrvsté日😀\u00a0\u2003\x1f",
    "  ",
    "the",
    "ing",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "==",
    "00",
)


@pytest.fixture(scope="module")
def file():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(file):
    tokenizer = Tokenizer.from_file(file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_encoding_each_prefix_separately(file, count):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(600)
    ]
    texts += [(text or "")[:300] for text in (*EDGE_CASE_TEXTS, generate_text(rng, 60))]
    counts_per_text = PrefixCounter(*read_merges(file)).tables(
        pa.array([text.encode() for text in texts])
    )
    for text, prefix_counts in zip(texts, counts_per_text, strict=True):
        assert prefix_counts.tolist() == [
            count(text[:n]) for n in range(len(text) + 1)
        ], text


def test_counts_tokens_and_finds_longest_prefix_within_budget(spark, file, count):
    rows = make_edge_case_rows()
    counts_df = count_tokens(documents(spark, rows), file, budget=7)

    def find_max_prefix_length(text: str) -> int:
        return max(n for n in range(min(len(text), 200) + 1) if count(text[:n]) <= 7)

    expected = (
        (
            doc_id,
            len((text or "").encode()),
            count(text),
            find_max_prefix_length(text or ""),
        )
        for doc_id, text in rows
    )
    assert collect_sorted_rows(counts_df) == sort_rows(expected)


def test_precomputed_prefix_counts_support_any_budget(spark, file, count):
    text = "An internationalization"
    assert count(text[:15]) > count(text[:16]) == 2
    prefix_counts_df = prefix_token_counts(
        documents(spark, [(1, text), (2, None)]), file
    )
    prefix_lengths_df = prefix_counts_df.select(
        "doc_id",
        *(longest_prefix(col("prefix_tokens"), budget) for budget in (-1, 0, 2, 99))
    )
    assert sorted(map(tuple, prefix_lengths_df.collect())) == [
        (1, None, 0, 16, len(text)),
        (2, None, 0, 0, 0),
    ]


def test_handles_empty_input(spark, file):
    assert collect_sorted_rows(count_tokens(documents(spark, []), file, budget=1)) == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        read_merges(tokenizer_path("word_bpe_49k.json"))


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(lambda words: [word.upper() for word in words], capacity=10)
    rng = random.Random(2)
    for _ in range(5):
        texts = [generate_text(rng, 40).encode(), b"", b" x  y "]
        assert cache(pa.array(texts)).to_pylist() == [text.upper() for text in texts]
