"""Convert folders of legacy ARC files to deduplicated WARC files, and read WARC files."""

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridprep.functions.sql import to_columns
from gridprep.llm.archive_records import (
    ArchiveError,
    convert_arc,
    compute_warc_digest,
    read_warc,
)
from gridprep.llm.batches import BATCH_BYTES
from gridprep.llm.corpus import skew_safe_join, stored
from gridprep.operators.joins import get_parallelism
from gridprep.sources.filesystem import open_filesystem, qualify_path

# Errors raised when reading a corrupt file. Any other error fails the task so that Spark retries it.
_CORRUPTION_ERRORS = (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error)

_CAPTURE_SCHEMA = "path string, record_id string, url string, date string, http_head string, digest string, payload_bytes long"
_MANIFEST_SCHEMA = (
    "source string, target string, n_records long, n_revisits long, error string"
)
_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, url string, date string, refers_to string,"
    " payload_digest string, intact boolean, http_head string, payload binary"
)


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert each ``source/NAME.arc[.gz]`` to ``target/NAME.warc[.gz]`` and return a manifest.

    Payloads of at least ``least_revisit_bytes`` are deduplicated across all files: one response keeps
    the payload and its duplicates become revisit records. The response with the lowest ``precedence``
    is kept. This is an expression over url, date and http_head that defaults to the date; nulls sort
    last and ties go to the lowest record id. Payloads are never shuffled: the first pass collects
    digests, and the second streams each file through the conversion.

    The manifest has ``source``, ``target``, ``n_records``, ``n_revisits`` and ``error``. If a file is
    corrupt, ``error`` is set and the records before the corruption are still converted. Output is
    deterministic and committed by rename, so task retries are idempotent. An empty folder returns no rows.
    """
    target = qualify_path(spark, target)
    files = stored(_list_files(spark, source, "*.{arc,arc.gz}"))
    captures = _map_files(files, _list_captures, _CAPTURE_SCHEMA).where(
        col("payload_bytes") >= least_revisit_bytes
    )
    captures = stored(
        captures.withColumn(
            "rank", col("date") if precedence is None else precedence
        ).drop("http_head")
    )
    original_expr = "min_by(struct(record_id, url, date), struct(rank IS NULL, rank, record_id)) AS original"
    originals = captures.groupBy("digest").agg(
        *to_columns(original_expr, "count(*) AS n")
    )
    revisits = (
        skew_safe_join(captures, stored(originals.where("n > 1")), ["digest"])
        .where("record_id <> original.record_id")
        .groupBy("path")
        .agg(expr("collect_list(struct(record_id, original)) AS revisits"))
    )
    return stored(
        _map_files(
            files.join(revisits, "path", "left"),
            lambda file: [_convert(target, **file)],
            _MANIFEST_SCHEMA,
        )
    )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder/*.warc[.gz]`` into one row per record. Each file is streamed by a single task.

    ``intact`` indicates whether the payload matches its declared base32 SHA-1 digest; it is null for revisits
    and for records without such a digest. Missing fields are null. A corrupt file fails the job.
    """

    def read_records(file: dict) -> Iterator[tuple]:
        with _open_archive(file["path"]) as stream:
            for record in read_warc(stream):
                record_type, *fields, digest = (
                    record.fields.get(f"warc-{name}")
                    for name in (
                        "type",
                        "record-id",
                        "target-uri",
                        "date",
                        "refers-to",
                        "payload-digest",
                    )
                )
                is_verifiable = record_type != "revisit" and re.fullmatch(
                    "sha1:[A-Z2-7]{32}", digest or ""
                )
                digest_matches = (
                    compute_warc_digest(record.payload) == digest
                    if is_verifiable
                    else None
                )
                yield file[
                    "path"
                ], record_type, *fields, digest, digest_matches, record.head.decode(
                    "latin-1"
                ), record.payload

    return _map_files(
        _list_files(spark, folder, "*.{warc,warc.gz}"), read_records, _RECORD_SCHEMA
    )


def write_archive(uri: str, records: Iterable[bytes]) -> None:
    """Write records to a temporary file, then rename it to ``uri``. In ``.gz`` files, each record is a gzip member."""
    filesystem, path = open_filesystem(uri)
    folder, name = posixpath.split(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            stream.write(
                gzip.compress(record, compresslevel=1, mtime=0)
                if name.endswith(".gz")
                else record
            )
    filesystem.move(temp_path, path)


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )


@contextmanager
def _open_archive(uri: str) -> Iterator[BinaryIO]:
    filesystem, path = open_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if path.endswith(".gz")
            else io.BufferedReader(stream)
        )


def _map_files(
    files: DataFrame, process_file: Callable[[dict], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Distribute files across tasks and emit the rows from ``process_file`` in batches of about ``BATCH_BYTES``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for row in process_file(file):
                rows.append(row)
                buffered_bytes += sum(
                    len(value) for value in row if isinstance(value, str | bytes)
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    return files.repartitionByRange(get_parallelism(files), "path").mapInArrow(
        process_partition, ddl
    )


def _list_captures(file: dict) -> Iterator[tuple]:
    """Yield metadata for each response. Stop silently on corruption, which the conversion pass reports."""
    with suppress(*_CORRUPTION_ERRORS), _open_archive(file["path"]) as stream:
        for record in convert_arc(stream, posixpath.basename(file["path"])):
            if record.fields["WARC-Type"] == "response":
                id_fields = (
                    record.fields[f"WARC-{name}"]
                    for name in ("Record-ID", "Target-URI", "Date")
                )
                digest = record.fields["WARC-Payload-Digest"]
                yield file["path"], *id_fields, record.head.decode(
                    "latin-1"
                ), digest, len(record.payload)


def _convert(folder: str, path: str, revisits: list[dict] | None) -> tuple:
    originals = {
        revisit["record_id"]: revisit["original"] for revisit in revisits or []
    }
    name = posixpath.basename(path)
    n_records, error = 0, None

    def convert_records() -> Iterator[bytes]:
        nonlocal n_records, error
        try:
            with _open_archive(path) as stream:
                for record in convert_arc(stream, name):
                    original = originals.get(record.fields["WARC-Record-ID"])
                    yield (
                        record.as_revisit(**original) if original else record
                    ).to_bytes()
                    n_records += 1
        except _CORRUPTION_ERRORS as exc:
            error = str(exc)

    target = f"{folder}/{re.sub(r'arc(?=(\.gz)?$)', 'warc', name)}"
    write_archive(target, convert_records())
    return path, target, n_records, len(originals), error
