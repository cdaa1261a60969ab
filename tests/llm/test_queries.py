"""Test the jobs on the sample corpus against reference SQL and the upstream tokenizer libraries."""

import hashlib
import struct
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from gridprep.llm import queries
from gridprep.llm.batches import PRE_TOKEN_PATTERN
from gridprep.llm.byte_bpe import read_ranks
from gridprep.statements import load_statement
from tests.llm.corpora import documents
from tests.llm.test_repeated_passages import (
    reference_passage_removal,
    reference_word_removal,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, sample_folder


@pytest.fixture(scope="module")
def texts(sample):
    return [
        tuple(row.values())
        for row in run_sql(
            "SELECT doc_id, text FROM documents ORDER BY 1", sample
        ).to_pylist()
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_near_duplicates(spark):
    sample_dir = sample_folder("sf0.01")
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir).toArrow(),
        run_sql(load_statement("near_duplicates"), sample_dir),
    )


def test_repeated_bytes(spark, sample, texts):
    word_removal_by_doc = {
        doc_id: (sum(stop - start for start, stop in spans), text)
        for doc_id, spans, text in reference_word_removal(texts, 51)
    }
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
            kept_bytes.decode(errors="replace"),
            *word_removal_by_doc[doc_id],
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_passage_removal(texts, 400)
    ]
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(queries.repeated_bytes(spark, sample)) == expected


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark, tmp_path):
    long_passage, short_passage = (
        " ".join(f"{letter}{k}" for k in range(n))
        for letter, n in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {long_passage} two",
        f"three {long_passage} four",
        f"five {short_passage} six",
        f"seven {short_passage} eight",
    ]
    documents(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.repeated_bytes(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_repeated_words",
        "text",
    ) == [
        (0, 0, 51, "one two"),
        (1, 0, 51, "three four"),
        (2, 0, 0, texts[2]),
        (3, 0, 0, texts[3]),
    ]


def test_token_counts(spark, sample, texts):
    encode = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json")).encode
    expected = [
        (doc_id, len(text.encode()), n_tokens := len(encode(text)), n_tokens > 512)
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(queries.token_counts(spark, sample).drop("budget_chars"))
        == expected
    )


def test_encoding_round_trip(spark, sample, texts):
    ranks = read_ranks(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encode = tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    expected = [
        (
            doc_id,
            len(token_ids := encode(text)),
            sha256(",".join(map(str, token_ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(queries.encoding_round_trip(spark, sample)) == expected


def test_packed_sequences(spark, sample, texts):
    encode = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json")).encode
    expected_chunks = [
        (
            doc_id,
            start,
            len(chunk_ids := token_ids[start : start + 4096]),
            zlib.crc32(struct.pack(f"<{len(chunk_ids)}I", *chunk_ids)),
        )
        for doc_id, token_ids in (
            (doc_id, [*encode(text).ids, 1]) for doc_id, text in texts
        )
        for start in range(0, len(token_ids), 4096)
    ]
    packed_df = queries.packed_sequences(spark, sample)
    assert (
        collect_sorted_rows(packed_df, "doc_id", "start", "length", "ids_crc32")
        == expected_chunks
    )
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= sum(chunk[2] for chunk in expected_chunks) / 4096 + 2
    )
