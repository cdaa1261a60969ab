"""Test the diffs decoded from fingerprints by peeling against exact paragraph set differences."""

import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from gridprep.llm import fingerprints
from gridprep.llm.fingerprints import (
    MIN_PARAGRAPH_CHARS,
    MAX_PARAGRAPH_CHARS,
    compare_versions,
    fingerprint,
    diff_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import frame, collect_sorted_rows

VERSIONS_SCHEMA = (
    "doc_id long, old string, `new text` string, changes string, sorted string"
)
WHITESPACE_CHARS = " \t\x0b\x0c\r"


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, pairs):
    return frame(
        spark,
        [(doc_id, *pair, "other", "other") for doc_id, pair in enumerate(pairs)],
        VERSIONS_SCHEMA,
    )


def test_recovers_diffs_of_any_size(spark):
    rng = random.Random(1)
    pairs = [
        tuple(lines(rng.sample(range(2 * n), n)) for _ in "ab")
        for n in rng.choices(range(1, 90), k=150)
    ]
    pairs += [
        (lines(range(5000)), lines(range(2500, 7000))),
        (lines(range(5000)), lines(range(2, 5001))),
    ]
    pairs += [
        (None, None),
        ("", " \n\t"),
        (None, "a"),
        ("a\na\n\nb", "b\na"),
        ("same", "same"),
        ("same", "same"),
    ]
    paragraph_sets = [
        [set(filter(str.strip, (text or "").split("\n"))) for text in pair]
        for pair in pairs
    ]
    lines_df = frame(
        spark,
        [(line,) for line in set().union(*(a | b for a, b in paragraph_sets))],
        "line string",
    )
    hash_by_line = dict(lines_df.select("line", xxhash64("line")).collect())

    compared_df = compare_versions(versions(spark, pairs), "old", ["new text"])
    changes = [
        row[1][0] for row in collect_sorted_rows(compared_df, "doc_id", "changes")
    ]
    for (old, new), change in zip(paragraph_sets, changes, strict=True):
        assert change.removed == sorted(map(hash_by_line.get, old - new))
        assert change.added == sorted(map(hash_by_line.get, new - old))
        assert change.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert changes[150].n_cells > 4500 and changes[151].n_cells == 48
    assert not re.search(
        "Python|Arrow|Pandas",
        compared_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_diffs_stored_fingerprints_without_source_text(spark):
    pairs = [
        (lines(range(900)), lines(range(3, 901))),
        (lines(range(200)), ""),
        (None, ""),
        ("a\nb", "a\nb"),
    ]
    versions_df = versions(spark, pairs)
    fingerprints_df = versions_df.select(
        "doc_id", fingerprint("old").alias("a"), fingerprint("new text").alias("b")
    )
    fingerprints_df = frame(
        spark,
        [*map(tuple, fingerprints_df.collect()), (4, "0", None)],
        "doc_id long, a string, b string",
    )
    diffs = dict(
        fingerprints_df.select("doc_id", diff_fingerprints("a", "b")).collect()
    )
    assert (len(diffs[0].removed), len(diffs[0].added), diffs[0].likeness) == (
        3,
        1,
        897 / 901,
    )
    assert [diffs[1], diffs[2].likeness, diffs[3].likeness, diffs[4]] == [
        None,
        1,
        1,
        None,
    ]

    compared_df = compare_versions(versions_df, "old", ["new text"]).selectExpr(
        "doc_id", "fingerprint", "changes[0].fingerprint AS b"
    )
    assert collect_sorted_rows(compared_df) == collect_sorted_rows(fingerprints_df)[:4]
    assert max(len(row[1]) for row in collect_sorted_rows(compared_df)) < 48 * 40


def test_diffs_near_capacity_decode_fully_or_return_null(spark):
    diff_sizes = [20 + i % 25 for i in range(300)]
    pairs = [
        (lines(range(i * 99, i * 99 + 9)), lines(range(i * 99 + 9, i * 99 + n)))
        for i, n in enumerate(diff_sizes)
    ]
    fingerprints_df = versions(spark, pairs).select(
        "doc_id", fingerprint("old").alias("a"), fingerprint("new text").alias("b")
    )
    diffs = {
        i: change
        for i, change in fingerprints_df.select(
            "doc_id", diff_fingerprints("a", "b")
        ).collect()
        if change
    }
    assert 100 < len(diffs) < 250
    for i, change in diffs.items():
        assert (len(change.removed), len(change.added)) == (9, diff_sizes[i] - 9)


def reference_cut_position(line: str) -> int:
    search_range = range(MIN_PARAGRAPH_CHARS, min(MAX_PARAGRAPH_CHARS + 1, len(line)))
    for pos in search_range:
        for terminator in (". ", "! ", "? ", "。", "！", "？"):
            if line.startswith(terminator, pos):
                return pos + len(terminator)
    if len(line) <= MAX_PARAGRAPH_CHARS:
        return len(line)
    fallback_positions = (
        pos
        for pos in search_range
        if line[pos] not in WHITESPACE_CHARS
        and line.startswith(" " + line[pos], pos + 1)
    )
    return next(fallback_positions, MAX_PARAGRAPH_CHARS - 2) + 2


def plain_paragraphs(text: str | None) -> list[str]:
    chunks = []
    for line in (text or "").split("\n"):
        while line:
            chunks.append(line[: reference_cut_position(line)])
            line = line[len(chunks[-1]) :]
    return [chunk for chunk in chunks if chunk.strip(WHITESPACE_CHARS)]


def test_paragraph_splitting_matches_reference(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000).replace("\n", " "),
        generate_text(rng, 3000, line_words=3000),
    ]
    for weight_scale in (1, 10, 100):
        weights = [30 * weight_scale] * 4 + [weight_scale] + [1] * 5
        texts += [
            "".join(rng.choices("abé😀 .?。\r\n", weights, k=rng.randrange(1500)))
            for _ in range(40)
        ]
    paragraphs_df = frame(spark, list(enumerate(texts)), "id long, text string").select(
        "id", fingerprints.paragraphs("text")
    )
    assert [chunks for _, chunks in collect_sorted_rows(paragraphs_df)] == list(
        map(plain_paragraphs, texts)
    )


@pytest.mark.parametrize(
    "sentence_words", [12, 1000], ids=["sentences", "no punctuation"]
)
def test_edit_in_long_line_changes_only_nearby_paragraphs(spark, sentence_words):
    rng = random.Random(3)
    text, other_text = (
        generate_text(rng, 1000, sentence_words).replace("\n", " ") for _ in "ab"
    )
    midpoint = len(text) // 2
    edited_texts = [
        "An added start " + text,
        text[:midpoint] + other_text[:midpoint],
        other_text,
    ]
    compared_df = compare_versions(
        versions(spark, [(text, edited) for edited in edited_texts]),
        "old",
        ["new text"],
    )
    prefixed_sim, half_replaced_sim, unrelated_sim = (
        changes[0].likeness
        for _, changes in collect_sorted_rows(compared_df, "doc_id", "changes")
    )
    assert prefixed_sim > 0.85 and 0.25 < half_replaced_sim < 0.4 and unrelated_sim == 0


def test_empty_input(spark):
    assert compare_versions(versions(spark, []), "old", ["new text"]).collect() == []
