"""Test token record files against the upstream tokenizer library and a reference reader with a bitwise CRC32C."""

import itertools
import random
import struct
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gridprep.llm import queries, token_records
from gridprep.llm.checksums import Crc32c
from gridprep.llm.token_records import (
    fetch_records,
    read_index,
    read_token_records,
    write_token_records,
)
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def written(spark, tokenizer_file, tmp_path_factory):
    """Write many small record files and return their directory and the expected token IDs per document."""
    rng = random.Random(1)
    records_dir = tmp_path_factory.mktemp("records")
    rows = [
        *(
            (doc_id, generate_text(rng, rng.randrange(80)))
            for doc_id in rng.sample(range(-500, 500), 200)
        ),
        *make_edge_case_rows(),
    ]
    write_token_records(
        documents(spark, rows),
        tokenizer_file,
        str(records_dir),
        end_id=1,
        file_bytes=5000,
    )
    encode = Tokenizer.from_file(tokenizer_file).encode
    return records_dir, [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def reference_read_records(records_dir: Path) -> list[tuple]:
    """Read all records sequentially using only their length prefixes, validating the checksums and index entries."""

    def compute_masked_crc(data: bytes) -> bytes:
        crc = plain_crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    records = []
    for path in sorted(records_dir.glob("*.records")):
        index_entries = struct.iter_unpack(
            "<qqq", path.with_suffix(".index").read_bytes()
        )
        with path.open("rb") as file:
            while length_prefix := file.read(8):
                assert file.read(4) == compute_masked_crc(length_prefix)
                payload = file.read(*struct.unpack("<Q", length_prefix))
                assert file.read(4) == compute_masked_crc(payload)
                doc_id, has_id, token_width = struct.unpack_from("<q?B", payload)
                token_ids = [
                    token
                    for (token,) in struct.iter_unpack(
                        {2: "<H", 4: "<I"}[token_width], payload[10:]
                    )
                ]
                assert next(index_entries) == (
                    file.tell() - len(payload) - 16,
                    len(payload) + 16,
                    len(token_ids),
                )
                records.append((doc_id if has_id else None, token_ids))
    return records


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_crc32c_matches_reference():
    rng = random.Random(2)
    payloads = [
        b"123456789",
        bytes(32),
        *(rng.randbytes(n) for n in (*range(140), 1000, 4096, 70_001)),
    ]
    assert Crc32c()(payloads).tolist() == [
        0xE3069283,
        0x8A9136AA,
        *map(plain_crc32c, payloads[2:]),
    ]


def test_files_contain_all_documents_sorted_by_id(written):
    records_dir, expected = written
    records = reference_read_records(records_dir)
    assert len(list(records_dir.glob("*.records"))) > 5
    assert sort_rows(records) == sort_rows(expected)
    assert [doc_id for doc_id, _ in records] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]


def test_read_returns_record_numbers_and_token_offsets(spark, written):
    records = reference_read_records(written[0])
    token_offsets = itertools.accumulate(
        (len(token_ids) for _, token_ids in records), initial=0
    )
    assert collect_sorted_rows(read_token_records(spark, str(written[0]))) == [
        (
            record_no,
            next(token_offsets),
            len(token_ids),
            doc_id,
            pack_token_ids(token_ids),
        )
        for record_no, (doc_id, token_ids) in enumerate(records)
    ]


def test_index_supports_shuffled_and_filtered_reads(spark, written):
    records_dir = str(written[0])
    ordered_rows = collect_sorted_rows(read_token_records(spark, records_dir))
    shuffled_rows, same_seed_rows, other_seed_rows = (
        list(map(tuple, read_token_records(spark, records_dir, seed).collect()))
        for seed in (1, 1, 2)
    )
    assert (
        shuffled_rows == same_seed_rows
        and ordered_rows != shuffled_rows != other_seed_rows
    )
    assert sorted(shuffled_rows) == sorted(other_seed_rows) == ordered_rows
    assert collect_sorted_rows(
        fetch_records(
            read_index(spark, records_dir).filter("record_no % 7 < 2"), records_dir
        )
    ) == [row for row in ordered_rows if row[0] % 7 < 2]


@pytest.mark.parametrize(
    "place",
    [0, 9, 24, -1, None],
    ids=["length", "its check", "id", "last check", "cut short"],
)
def test_detects_corrupted_records(spark, tokenizer_file, tmp_path, place):
    write_token_records(
        documents(spark, [(1, "some words")]), tokenizer_file, str(tmp_path), end_id=1
    )
    (path,) = tmp_path.glob("*.records")
    # Deliberately corrupt the file by truncating it or flipping a bit.
    data = bytearray(path.read_bytes())
    if place is None:
        del data[-3:]
    else:
        data[place] ^= 1
    path.write_bytes(data)
    with pytest.raises(
        PythonException, match=f"Damaged record at byte 0 of {path.stem}"
    ):
        read_token_records(spark, str(tmp_path)).collect()


def test_32_bit_token_ids_round_trip_after_task_retry(
    spark, tokenizer_file, tmp_path, monkeypatch
):
    original_write_files = token_records._write_files

    def write_then_fail_first_attempt(*args):
        results = list(original_write_files(*args))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        yield from results

    monkeypatch.setattr(token_records, "_write_files", write_then_fail_first_attempt)
    write_token_records(
        documents(spark, [(2, None), (1, "")]),
        tokenizer_file,
        str(tmp_path),
        end_id=2**32 - 1,
    )
    assert reference_read_records(tmp_path) == [(1, [2**32 - 1]), (2, [2**32 - 1])]
    assert (
        collect_sorted_rows(read_token_records(spark, str(tmp_path)), "ids")
        == [(b"\xff" * 4,)] * 2
    )


def test_empty_output_is_readable_and_cannot_be_overwritten(
    spark, tokenizer_file, tmp_path
):
    assert write_token_records(
        documents(spark, []), tokenizer_file, str(tmp_path), end_id=1
    ).isEmpty()
    assert (
        collect_sorted_rows(read_token_records(spark, str(tmp_path), shuffle_seed=0))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, [(1, "a")]), tokenizer_file, str(tmp_path), end_id=1
        )


def test_token_file_round_trip_on_sample_data(spark, sample, tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    expected = []
    token_offset = 0
    for row in run_sql(
        "SELECT doc_id, text FROM documents ORDER BY 1", sample
    ).to_pylist():
        token_ids = [*encode(row["text"], add_special_tokens=False).ids, 1]
        expected.append(
            (
                row["doc_id"],
                token_offset,
                len(token_ids),
                zlib.crc32(pack_token_ids(token_ids)),
            )
        )
        token_offset += len(token_ids)
    assert collect_sorted_rows(queries.token_file_round_trip(spark, sample)) == expected
