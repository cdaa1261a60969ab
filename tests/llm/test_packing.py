"""Test token chunking against the tokenizers library, and sequence packing against sequential best-fit decreasing."""

import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridprep.llm import packing
from gridprep.llm.batches import WordCache
from gridprep.llm.packing import tokenize_and_chunk, pack_best_fit
from gridprep.llm.queries import tokenizer_path
from gridprep.llm.word_encoder import WordEncoder
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows
from tests.support import frame, collect_sorted_rows, session_settings

PIECES_SCHEMA = "item string, length long, offset string"


def sequential_best_fit(lengths: list[int], capacity: int) -> list[int]:
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return sorted(gaps)


def check_and_get_gaps(packed_df, capacity: int) -> list[int]:
    """Assert that each sequence's chunks are contiguous and fit, then return the unused capacities, sorted."""
    gaps = []
    for _, sequence_rows in itertools.groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*sequence_rows, strict=True)
        assert [*offsets, sum(lengths)] == list(
            itertools.accumulate(lengths, initial=0)
        )
        gaps.append(capacity - sum(lengths))
    assert min(gaps) >= 0
    return sorted(gaps)


def test_chunks_contain_token_ids_of_full_text(spark):
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    rows = [*make_edge_case_rows(), (1, "a " * 63), (2, "a " * 64)]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, chunk_ids in enumerate(itertools.batched(ids, 64)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    64 * chunk_index,
                    len(chunk_ids),
                    struct.pack(f"<{len(chunk_ids)}I", *chunk_ids),
                )
            )
    assert collect_sorted_rows(
        tokenize_and_chunk(documents(spark, rows), tokenizer_file, 64, end_id=1)
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_matches_tokenizers_for_every_latin_character(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    texts = [f"a{c}b {c}, {c}{c}.A'S x.{c}1" for c in map(chr, range(0x400))]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoded = WordCache(WordEncoder(tokenizer_json))(
        pa.array([text.encode() for text in texts])
    )
    assert [list(memoryview(ids).cast("I")) for ids in encoded.to_pylist()] == expected


@pytest.fixture(scope="module")
def lengths():
    rng = random.Random(1)
    return [min(1 + int(rng.lognormvariate(5, 1.2)), 1024) for _ in range(3000)]


def test_conflicts_are_resolved_by_rank_and_unplaced_chunks_retry(spark, monkeypatch):
    superstep_calls = []
    original_superstep = packing._superstep
    monkeypatch.setattr(
        packing,
        "_superstep",
        lambda *args: superstep_calls.append(1) or original_superstep(*args),
    )
    # The first superstep leaves gaps of 5, 6 and 9. Then 5 and both 4s compete for the gap of 5, and 3 is left unplaced.
    chunks_df = frame(
        spark,
        [("piece", length, "old") for length in (15, 14, 11, 5, 4, 4, 3)],
        PIECES_SCHEMA,
    )
    assert collect_sorted_rows(
        pack_best_fit(chunks_df, 20), "sequence_id", "offset", "length"
    ) == [
        *((0, 0, 11), (0, 11, 4), (0, 15, 3)),
        *((1, 0, 14), (1, 14, 4)),
        *((2, 0, 15), (2, 15, 5)),
    ]
    assert len(superstep_calls) == 3


def test_packing_is_close_to_sequential_best_fit_and_independent_of_partitioning(
    spark, lengths
):
    chunks_df = frame(
        spark,
        [(f"p{i}", length, None) for i, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    packed_df = pack_best_fit(chunks_df.repartition(2), 1024)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_rows(
            pack_best_fit(chunks_df.repartition(7), 1024)
        ) == collect_sorted_rows(packed_df)
    assert collect_sorted_rows(packed_df, "item", "length") == collect_sorted_rows(
        chunks_df, "item", "length"
    )
    assert len(check_and_get_gaps(packed_df, 1024)) <= 1.01 * len(
        sequential_best_fit(lengths, 1024)
    )


def test_duplicate_rows_with_adversarial_lengths_need_no_extra_sequences(spark):
    lengths = [33] * 200 + [22] * 201 + [1] * 900
    packed_df = pack_best_fit(
        frame(spark, [("same", length, None) for length in lengths], PIECES_SCHEMA), 64
    )
    assert len(check_and_get_gaps(packed_df, 64)) == len(
        sequential_best_fit(lengths, 64)
    )


def test_chunks_with_invalid_lengths_get_null_offset(spark):
    chunks_df = frame(
        spark,
        [("a", None, None), ("b", 0, None), ("c", 9, None), (None, 8, None)],
        PIECES_SCHEMA,
    )
    assert collect_sorted_rows(pack_best_fit(chunks_df, 8), "item", "offset") == [
        (None, 0),
        ("a", None),
        ("b", None),
        ("c", None),
    ]


def test_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), tokenizer_path("word_bpe_49k.json"), 8, end_id=1
    )
    assert collect_sorted_rows(pack_best_fit(chunks_df, 8)) == []
