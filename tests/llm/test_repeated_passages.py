"""Test the spilling queue and suffix sort against in-memory sorting, and repeat removal against brute-force window counts."""

import functools
import heapq
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from gridprep.llm import shard_search, spilling_queue
from gridprep.llm.fragments import split_into_fragments
from gridprep.llm.induced_sort import sort_suffixes
from gridprep.llm.repeated_passages import ShardLimits, remove_repeats, strip_repeats
from gridprep.llm.shard_search import Fragment, find_repeated_parts
from gridprep.llm.spilling_queue import SpillingQueue
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


def reference_passage_removal(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


def reference_word_removal(rows: list[tuple], window: int) -> list[tuple]:
    segments_per_doc = [
        re.findall(r"\s*+\S+|\s+", text or "", re.ASCII) for _, text in rows
    ]
    words_per_doc = [tuple((text or "").encode().split()) for _, text in rows]
    window_counts = Counter(
        words[start : start + window]
        for words in words_per_doc
        for start in range(len(words) - window + 1)
    )
    results = []
    for (doc_id, _), words, segments in zip(
        rows, words_per_doc, segments_per_doc, strict=True
    ):
        repeat_mask = bytearray(len(segments))
        for start in range(len(words) - window + 1):
            if window_counts[words[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"x" * window
        kept_text = "".join(
            segment
            for segment, is_repeated in zip(segments, repeat_mask, strict=True)
            if not is_repeated
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                kept_text,
            )
        )
    return sort_rows(results)


def test_queue_spills_merges_and_cleans_up(tmp_path):
    rng = random.Random(1)
    queue = SpillingQueue(f"file://{tmp_path}", capacity=8)
    reference_heap = []

    def push(item):
        queue.push(item)
        heapq.heappush(reference_heap, item)

    for _ in range(3000):
        push((rng.randrange(500), "payload"))
    assert 0 < len(os.listdir(tmp_path)) <= 65
    for item in queue.drain():
        assert item == heapq.heappop(reference_heap)
        if rng.random() < 0.5:
            push((item[0] + rng.randrange(50), "later"))
    assert not reference_heap and not os.listdir(tmp_path)


@pytest.mark.parametrize("capacity", [16, 10_000])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, capacity):
    rng = random.Random(2)
    fibonacci_word = functools.reduce(
        lambda pair, _: (pair[1], pair[1] + pair[0]), range(11), ([1], [1, 2])
    )[1]
    random_sequences = (
        rng.choices(range(1, rng.choice([2, 3, 4, 30])), k=rng.randrange(80))
        for _ in range(200)
    )
    for symbols in [
        [],
        fibonacci_word,
        [3, 1, 2] * 40,
        list(range(1, 50)),
        list(range(50, 0, -1)),
        *random_sequences,
    ]:
        text = [*symbols, 0]
        suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
        lcp_lengths = [
            len(os.path.commonprefix([bytes(text[a:]), bytes(text[b:])]))
            for a, b in itertools.pairwise(suffix_array)
        ]
        actual = sort_suffixes(
            iter(text), lambda: SpillingQueue(f"file://{tmp_path}", capacity)
        )
        assert list(actual) == list(zip(suffix_array, [0, *lcp_lengths], strict=True))
    assert not os.listdir(tmp_path)


def test_peak_memory_does_not_scale_with_shard_size(tmp_path, monkeypatch):
    monkeypatch.setattr(spilling_queue, "BLOCK_ITEMS", 8)
    monkeypatch.setattr(spilling_queue, "MOST_RUNS", 16)
    monkeypatch.setattr(shard_search, "BATCH_ARMS", 200)

    def generate_fragment_pairs(n_anchors: int):
        rng = random.Random(5)
        for anchor in range(n_anchors):
            shared_bytes = rng.randbytes(420)
            yield from (
                Fragment(
                    anchor, padding * 100 + shared_bytes + padding * 100, 250, (anchor,)
                )
                for padding in (b"a", b"b")
            )

    def measure_peak_bytes(n_anchors: int) -> int:
        tracemalloc.start()
        try:
            repeated_parts = find_repeated_parts(
                generate_fragment_pairs(n_anchors),
                400,
                lambda: SpillingQueue(f"file://{tmp_path}", 400),
            )
            assert Counter(part[1:] for part in repeated_parts) == {
                (150, 270): 2 * n_anchors
            }
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_bytes = measure_peak_bytes(200)
    assert measure_peak_bytes(2000) < 1.5 * baseline_bytes
    assert not os.listdir(tmp_path)


@pytest.mark.parametrize(
    "sort_copies",
    [False, True],
    ids=["copies by digest", "all through the suffix sort"],
)
def test_byte_level_removal_matches_reference_with_edge_cases(spark, sort_copies):
    rng = random.Random(3)
    base_text = generate_text(rng, 900)
    passage = generate_text(rng, 90)
    letters = "".join(rng.choices("abcdefghij", k=799))
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(0, 25)) for _ in range(8)),
        *(
            f"{generate_text(rng, 70)} {passage[rng.randrange(200) :]} {generate_text(rng, 70)}"
            for _ in range(40)
        ),
        *(
            f"1{letters[:400]}1",
            f"2{letters[:400]}2",
            f"3{letters[400:]}3",
            f"4{letters[400:]}4",
        ),
        " ".join(
            [
                repeated_text := generate_text(rng, 80),
                generate_text(rng, 30),
                repeated_text,
            ]
        ),
        *("z" * 400, "y" * 401, "word " * 90 + generate_text(rng, 40)),
        *((full_text := generate_text(rng, 90))[:300], full_text[300:600], full_text),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeats(
        documents(spark, rows), limits=ShardLimits(sort_copies=sort_copies)
    )
    assert collect_sorted_rows(result_df) == reference_passage_removal(rows, 400)


def test_line_shared_by_all_documents_is_split_by_longer_anchors(spark):
    rng = random.Random(6)
    line = generate_text(rng, 12)
    rows = [
        (i, "".join([*rng.choices("ab", k=40), line, *rng.choices("ab", k=40)]))
        for i in range(400)
    ]
    assert any(
        split_into_fragments(
            pa.array([text.encode() for _, text in rows[:100]]), 96, 24
        )
        .values.field("busy")
        .tolist()
    )
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows), len(line.encode()) + 14)
    ) == reference_passage_removal(rows, len(line.encode()) + 14)


def test_skewed_anchors_and_queue_spills_do_not_change_results(spark, nothing_is_small):
    rng = random.Random(4)
    shared_text = "".join(rng.choices("abcdef", k=30))
    texts = [
        "".join(
            [
                *rng.choices("ab", k=rng.randrange(30)),
                shared_text,
                *rng.choices("aé", k=12),
            ]
        )
        for _ in range(150)
    ]
    texts += [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(120))) for _ in range(60)
    ]
    rows = list(enumerate(texts))
    limits = ShardLimits(shard_fragments=100, anchor_fragments=3, queue_items=20)
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows), 32, limits)
    ) == reference_passage_removal(rows, 32)


@pytest.mark.parametrize(
    ("word_window", "limits"),
    [(51, ShardLimits()), (6, ShardLimits(anchor_fragments=3))],
    ids=["long passages", "crowded anchors"],
)
def test_word_level_removal_matches_reference_with_edge_cases(
    spark, word_window, limits
):
    rng = random.Random(7)
    base_text = generate_text(rng, 400)
    passage_words = generate_text(rng, word_window + 9).split()
    excerpts = (
        rng.choice([" ", "\n", " \t "]).join(passage_words[rng.randrange(12) :])
        for _ in range(300)
    )
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(0, 12)) for _ in range(6)),
        *(
            f" {generate_text(rng, 8)} {excerpt} {generate_text(rng, 8)}\n"
            for excerpt in excerpts
        ),
        " ".join(
            [
                repeated_text := generate_text(rng, word_window),
                generate_text(rng, 30),
                repeated_text,
            ]
        ),
        *("z " * word_window, "y " * (word_window + 1)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeats(
        documents(spark, rows).coalesce(1), limits=limits, word_window=word_window
    ).cache()
    assert collect_sorted_rows(
        result_df, "doc_id", "word_spans", "text"
    ) == reference_word_removal(rows, word_window)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == reference_passage_removal(rows, 400)
    result_df.unpersist()


def test_strip_repeats_preserves_valid_utf8_and_input_columns(spark):
    # In UTF-8, é and è share their first byte, and é and ũ share their last byte.
    rows = [
        (1, "aé repeated here é1"),
        (2, "bũ repeated here è2"),
        (3, " repeated here "),
        (4, None),
        (None, ""),
    ]
    docs_df = documents(spark, rows)
    stripped_df = strip_repeats(docs_df, window=12)
    assert stripped_df.columns == docs_df.columns
    stripped_df.collect()
    plan = (
        stripped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text_key#\d+L, box", plan)
    assert collect_sorted_rows(stripped_df, "doc_id", "text", "spans") == [
        (None, "", "other"),
        (1, "aéé1", "other"),
        (2, "bũè2", "other"),
        (4, None, "other"),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(remove_repeats(documents(spark, []))) == []
    assert (
        collect_sorted_rows(remove_repeats(documents(spark, []), word_window=51)) == []
    )
