"""Read and write token ids as length-delimited, checksummed records, with an index for random access.

Folder layout (all integers are little-endian):

- ``NAME.records``: one TFRecord frame per document, made up of the 8-byte payload length, its masked CRC-32C,
  the payload, and its masked CRC-32C. A payload is a ``PAYLOAD_HEADER_FORMAT`` header followed by the token ids.
- ``NAME.index``: one ``INDEX_ENTRY_DTYPE`` entry per frame, so any record can be read with a single seek.
- ``_manifest``: a Parquet table listing the files in order. It is written last, and unlisted files are ignored.
"""

import itertools
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from gridprep.llm.batches import (
    BATCH_BYTES,
    WordCache,
    split_by_weight,
    to_flat_bytes,
    iter_text_batches,
)
from gridprep.llm.checksums import Crc32c
from gridprep.llm.corpus import DOCUMENT_KEY, select_keyed_texts, stored
from gridprep.llm.word_encoder import WordEncoder
from gridprep.operators.joins import get_parallelism
from gridprep.operators.ordering import range_partition_and_sort, with_row_number
from gridprep.sources.filesystem import is_folder, open_filesystem, qualify_path

# Roll over to a new file once the current one reaches this size.
DEFAULT_FILE_BYTES = 256 << 20

# Header fields: doc_id, a non-null flag for it, and bytes per token id (2 if the vocabulary fits, otherwise 4).
PAYLOAD_HEADER_FORMAT = "<q?B"
INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("size", "<i8"), ("n_tokens", "<i8")])

Batches = Iterator[pa.RecordBatch]


def write_token_records(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write one record per document in ascending doc_id order.

    Returns the manifest: each file's ``name``, ``n_records``, ``n_tokens`` and ``n_bytes``, plus its zero-based
    ``first_record`` and ``first_token``. ``folder`` must be on shared storage and must not already contain a
    manifest. Files are committed by rename, and a retried task writes identical bytes.

    ``tokenizer_file`` is the JSON file of a tokenizer that splits on whitespace and between letters and
    punctuation. A null or empty text is encoded as just ``end_id``, and long texts are never truncated. Rows
    are not deduplicated. Null ids sort first, and ties on id are broken by a hash of the text. Other columns
    are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if is_folder(f"{folder}/_manifest"):
        raise FileExistsError(f"{folder} already holds records")
    definition = Path(tokenizer_file).read_text("utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else 4
    )
    encode_frames = partial(
        _encode_frames, spark.sparkContext.broadcast(definition), end_id, id_bytes
    )
    sorted_df = range_partition_and_sort(
        select_keyed_texts(docs, spark_partition_id().alias("origin")),
        [*DOCUMENT_KEY, "origin"],
    )
    file_stats_df = sorted_df.select("doc_id", "text").mapInArrow(
        partial(_write_files, folder, file_bytes, encode_frames),
        "name string, n_records long, n_tokens long, n_bytes long",
    )
    manifest = stored(
        file_stats_df.selectExpr(
            "*", "monotonically_increasing_id() AS position", "0 AS corpus"
        )
    )
    for offset_col, count_col in (
        ("first_record", "n_records"),
        ("first_token", "n_tokens"),
    ):
        manifest = with_row_number(
            manifest, ["corpus"], offset_col, "position", weight=count_col
        )
        manifest = manifest.withColumn(offset_col, col(offset_col) - col(count_col))
    return stored(manifest.drop("position", "corpus"), f"{folder}/_manifest")


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records in a folder, with the same schema as ``fetch_records``.

    If ``shuffle_seed`` is set, rows are returned in a reproducible random order. Only the index is sorted.
    """
    index = read_index(spark, folder)
    if shuffle_seed is not None:
        keyed_index = index.withColumn(
            "ticket", xxhash64(lit(shuffle_seed), "record_no")
        )
        sort_cols = ["ticket", "record_no"]
        index = keyed_index.repartitionByRange(
            get_parallelism(index), *sort_cols
        ).sortWithinPartitions(*sort_cols)
    return fetch_records(index, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``record_no``, ``start`` (global token offset), ``n_tokens`` and frame location."""
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/_manifest")
    return manifest.repartitionByRange(
        get_parallelism(manifest), "first_record"
    ).mapInArrow(
        partial(_read_index_entries, folder),
        "record_no long, start long, n_tokens long, name string, offset long, size long",
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for any rows of ``read_index``, preserving order. Reads of adjacent frames are coalesced.

    Each row has record_no, start, n_tokens, ``doc_id`` and ``ids``, packed as little-endian unsigned 32-bit integers.
    A frame that does not match its checksums or index entry fails the job with its file name and byte offset.
    """
    return index.select(
        "record_no", "start", "n_tokens", "name", "offset", "size"
    ).mapInArrow(
        partial(_fetch_batches, qualify_path(index.sparkSession, folder)),
        "record_no long, start long, n_tokens long, doc_id long, ids binary",
    )


def _encode_frames(
    definition: Broadcast, end_id: int, id_bytes: int, batches: Batches
) -> Iterator[tuple[bytes, int]]:
    """Yield the encoded frame and token count for each document."""
    encode = None
    crc = Crc32c()
    end_token = end_id.to_bytes(id_bytes, "little")
    for batch, texts in iter_text_batches(batches):
        encode = encode or WordCache(WordEncoder(definition.value))
        id_buffer, offsets = to_flat_bytes(encode(texts))
        ids, spans = id_buffer.view("<u4").astype(f"<u{id_bytes}"), list(
            itertools.pairwise((offsets // 4).tolist())
        )
        payloads = [
            struct.pack(
                PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, id_bytes
            )
            + ids[start:stop].tobytes()
            + end_token
            for doc_id, (start, stop) in zip(
                batch["doc_id"].to_pylist(), spans, strict=True
            )
        ]
        lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
        frames = map(
            b"".join,
            zip(
                lengths,
                crc.masked(lengths),
                payloads,
                crc.masked(payloads),
                strict=True,
            ),
        )
        yield from zip(frames, (stop - start + 1 for start, stop in spans), strict=True)


def _write_files(
    folder: str,
    file_bytes: int,
    frames_of: Callable[[Batches], Iterator[tuple[bytes, int]]],
    batches: Batches,
) -> Batches:
    filesystem, path = open_filesystem(folder)
    filesystem.create_dir(path)
    frames = frames_of(batches)
    for file_no, first_frame in enumerate(frames):
        name = f"part-{TaskContext.get().partitionId():06}-{file_no:04}"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        entries, n_bytes = [], 0
        with filesystem.open_output_stream(
            f"{temp_path}.records", buffer_size=BATCH_BYTES
        ) as records_file:
            for frame, n_tokens in itertools.chain([first_frame], frames):
                entries.append((n_bytes, len(frame), n_tokens))
                if (n_bytes := n_bytes + records_file.write(frame)) >= file_bytes:
                    break
        index = np.array(entries, INDEX_ENTRY_DTYPE)
        with filesystem.open_output_stream(f"{temp_path}.index") as stream:
            stream.write(index.tobytes())
        for extension in ("records", "index"):
            filesystem.move(f"{temp_path}.{extension}", f"{path}/{name}.{extension}")
        file_stats = {
            "name": name,
            "n_records": len(index),
            "n_tokens": int(index["n_tokens"].sum()),
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([file_stats])


def _read_index_entries(folder: str, batches: Batches) -> Batches:
    filesystem, path = open_filesystem(folder)
    for file in (file for batch in batches for file in batch.to_pylist()):
        with filesystem.open_input_stream(f"{path}/{file['name']}.index") as stream:
            index = np.frombuffer(stream.read(), INDEX_ENTRY_DTYPE)
        offsets, sizes, n_tokens = (
            index[field].copy() for field in INDEX_ENTRY_DTYPE.names
        )
        if (len(index), n_tokens.sum(), sizes.sum()) != (
            file["n_records"],
            file["n_tokens"],
            file["n_bytes"],
        ):
            raise ValueError(f"{file['name']}.index disagrees with the manifest")
        yield pa.record_batch(
            {
                "record_no": file["first_record"] + np.arange(len(index)),
                "start": file["first_token"] + np.cumsum(n_tokens) - n_tokens,
                "n_tokens": n_tokens,
                "name": pa.repeat(file["name"], len(index)),
                "offset": offsets,
                "size": sizes,
            }
        )


def _fetch_batches(folder: str, batches: Batches) -> Batches:
    crc = Crc32c()
    for batch in batches:
        for start, length in split_by_weight(batch["size"].to_numpy(), BATCH_BYTES):
            entries = batch.slice(start, length)
            frames = list(_read_frames(folder, entries))
            lengths = [frame[:8] for frame in frames]
            payloads = [frame[12:-4] for frame in frames]
            frames_with_crcs = zip(
                frames, crc.masked(lengths), crc.masked(payloads), strict=True
            )
            for row, (frame, length_crc, payload_crc) in enumerate(frames_with_crcs):
                declared_length = int.from_bytes(frame[:8], "little")
                if (declared_length, frame[8:12], frame[-4:]) != (
                    len(frame) - 16,
                    length_crc,
                    payload_crc,
                ):
                    raise ValueError(
                        f"Damaged record at byte {entries['offset'][row]} of {entries['name'][row]}"
                    )
            doc_ids, ids = zip(*map(_parse_payload, payloads), strict=True)
            metadata = entries.select(["record_no", "start", "n_tokens"])
            yield metadata.append_column(
                "doc_id", pa.array(doc_ids, pa.int64())
            ).append_column("ids", pa.array(ids))


def _read_frames(folder: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    filesystem, path = open_filesystem(folder)
    names, offsets, sizes = (
        entries[column].to_numpy(zero_copy_only=False)
        for column in ("name", "offset", "size")
    )
    starts_new_run = (names[1:] != names[:-1]) | (offsets[1:] != (offsets + sizes)[:-1])
    for run in np.split(np.arange(len(entries)), np.flatnonzero(starts_new_run) + 1):
        with filesystem.open_input_file(
            f"{path}/{names[run[0]]}.records"
        ) as records_file:
            data = records_file.read_at(sizes[run].sum(), offsets[run[0]])
        yield from (
            data[start:stop]
            for start, stop in itertools.pairwise([0, *np.cumsum(sizes[run]).tolist()])
        )


def _parse_payload(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, id_bytes = struct.unpack_from(PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{id_bytes}", offset=struct.calcsize(PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids.astype("<u4").tobytes()
