"""Write and list plain files partitioned by case: ``root/case_id=N/file_name``."""

import itertools
import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridprep.operators.joins import spread
from gridprep.sources.case_index import CaseIndex
from gridprep.sources.filesystem import children, open_filesystem, qualify_path
from gridprep.sources.workspace import materialize

COPY_BUFFER_BYTES = 8 << 20

FILE_KEY = ["case_id", "file_name"]

_PUBLISH_RESULT_SCHEMA = "error string, differs boolean, size bigint, modified bigint"

Batches = Iterator[pa.RecordBatch]


def case_folder(root: str, case_id: int | str) -> str:
    """Return the path of a case's folder."""
    return f"{root}/case_id={case_id}"


def write_case_files(
    lines: DataFrame, root: str, only: DataFrame | None = None
) -> DataFrame:
    """Write UTF-8 files from ``case_id``, ``file_name`` and ``line_text``.

    Rows must be globally sorted with each file's lines contiguous, as ``range_partition_and_sort``
    produces. Each task stages one part per file in its partition, so a large file is sorted and written
    in parallel and only the finished parts are concatenated. Files are published by an atomic rename,
    so they are never partially written and tasks can be retried safely. A file with unchanged content is
    left untouched. If ``only`` is given, just the files it lists are written, and its other columns are kept.

    Returns one row per file with either an ``error`` or its ``size``, ``modified`` time, and whether it
    ``differs`` from the previous version.
    """
    root = qualify_path(lines.sparkSession, root)
    files, path = open_filesystem(root)
    index = CaseIndex(root)
    staging = f"{path}/_staging-{uuid.uuid4().hex}"
    index.open(lines.sparkSession)
    files.create_dir(staging)
    try:
        parts = lines.select(*FILE_KEY, "line_text").mapInArrow(
            partial(_stage_pieces, root, staging),
            "case_id bigint, file_name string, piece_no bigint, path string, size bigint",
        )
        sorted_parts = expr(
            "sort_array(collect_list(struct(piece_no, path, size))) AS pieces"
        )
        parts_by_file = spread(parts, *FILE_KEY).groupBy(*FILE_KEY).agg(sorted_parts)
        if only is not None:
            parts_by_file = parts_by_file.join(only.hint("merge"), FILE_KEY)
        result_schema = StructType(
            [
                *parts_by_file.drop("pieces").schema,
                *StructType.fromDDL(_PUBLISH_RESULT_SCHEMA),
            ]
        )
        publish = partial(_publish_files, root, staging, to_arrow_schema(result_schema))
        return materialize(parts_by_file.mapInArrow(publish, result_schema))
    finally:
        files.delete_dir(staging)
        index.seal()


def raise_on_error(outcome: DataFrame) -> None:
    """Raise ``OSError`` if ``write_case_files`` failed to write any file."""
    failure = outcome.where("error IS NOT NULL").first()
    if failure:
        raise OSError(
            f"Cannot write {failure.file_name} of case {failure.case_id}: {failure.error}"
        )


def list_case_files(spark: SparkSession, root: str) -> DataFrame:
    """List case folders in parallel, returning each file's ``case_id``, ``file_name``, ``size`` and ``modified``."""
    return list_files_for_cases(
        CaseIndex(qualify_path(spark, root)).case_ids(spark), root
    )


def list_files_for_cases(cases: DataFrame, root: str) -> DataFrame:
    """List the files of the given cases, with the same schema as ``list_case_files``."""
    return (
        spread(cases.select("case_id"), "case_id")
        .distinct()
        .mapInArrow(
            partial(_list_files, qualify_path(cases.sparkSession, root)),
            "case_id bigint, file_name string, size bigint, modified bigint",
        )
    )


def _join_lines_by_file(
    batches: Batches,
) -> Iterator[tuple[tuple[int, str], pa.Buffer]]:
    """Join each batch's lines into one buffer per file, without a trailing newline."""
    for batch in filter(len, batches):
        case_ids, names, lines = batch.columns
        key_changed = pc.or_(
            pc.not_equal(case_ids[1:], case_ids[:-1]),
            pc.not_equal(names[1:], names[:-1]),
        )
        starts = np.flatnonzero(np.r_[True, key_changed.to_numpy(zero_copy_only=False)])
        grouped = pa.ListArray.from_arrays(np.r_[starts, len(batch)], lines)
        joined = pc.binary_join(grouped, pa.scalar("\n", lines.type))
        keys = zip(case_ids.take(starts).to_pylist(), names.take(starts).to_pylist())
        yield from zip(keys, (text.as_buffer() for text in joined))


def _stage_pieces(root: str, staging: str, batches: Batches) -> Batches:
    files, _ = open_filesystem(root)
    partition_id = TaskContext.get().partitionId()
    folder = f"{staging}/{uuid.uuid4().hex}"
    files.create_dir(folder, recursive=False)
    parts = []
    for (case_id, name), chunks in itertools.groupby(
        _join_lines_by_file(batches), key=itemgetter(0)
    ):
        path = f"{folder}/{len(parts)}"
        with files.open_output_stream(path) as stream:
            for _, chunk in chunks:
                stream.write(chunk)
                stream.write(b"\n")
            size = stream.tell()
        parts.append(
            {
                "case_id": case_id,
                "file_name": name,
                "piece_no": partition_id,
                "path": path,
                "size": size,
            }
        )
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


def _publish_files(
    root: str, staging: str, outcome: pa.Schema, batches: Batches
) -> Batches:
    files, path = open_filesystem(root)
    for batch in batches:
        case_ids = pc.unique(batch["case_id"]).to_pylist()
        infos = files.get_file_info(
            [case_folder(path, case_id) for case_id in case_ids]
        )
        CaseIndex(root).note(
            [
                c
                for c, info in zip(case_ids, infos, strict=True)
                if info.type == fs.FileType.NotFound
            ]
        )
        rows = batch.to_pylist()
        for row in rows:
            folder = case_folder(path, row["case_id"])
            try:
                row["differs"] = _publish_if_changed(
                    files, staging, folder, row["file_name"], row["pieces"]
                )
                published = files.get_file_info(f"{folder}/{row['file_name']}")
                row |= {"size": published.size, "modified": published.mtime_ns}
            except (OSError, ValueError) as error:
                row["error"] = str(error)
        yield pa.RecordBatch.from_pylist(rows, outcome)


def _publish_if_changed(
    files: fs.FileSystem, staging: str, folder: str, name: str, parts: Sequence[dict]
) -> bool:
    """Publish the staged parts as the target file unless its content is identical. Return whether it changed."""
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"Not a file name: {name!r}")
    target = f"{folder}/{name}"
    size = sum(part["size"] for part in parts)
    existing, first_part = files.get_file_info([target, parts[0]["path"]])
    if not first_part.is_file and existing.size == size:
        # A previous task attempt already published the file, which removed the first staged part.
        return True
    if existing.size == size and _has_same_content(files, target, parts):
        return False
    files.create_dir(folder)
    if len(parts) == 1:
        files.move(first_part.path, target)
    else:
        files.move(_concatenate_parts(files, staging, parts), target)
        files.delete_file(first_part.path)
    return True


def _has_same_content(files: fs.FileSystem, path: str, parts: Sequence[dict]) -> bool:
    with files.open_input_stream(path, compression=None) as target_stream:
        for part in parts:
            with files.open_input_stream(part["path"]) as part_stream:
                while chunk := part_stream.read(min(part["size"], COPY_BUFFER_BYTES)):
                    if chunk != target_stream.read(len(chunk)):
                        return False
    return True


def _concatenate_parts(
    files: fs.FileSystem, staging: str, parts: Sequence[dict]
) -> str:
    path = f"{staging}/{uuid.uuid4().hex}"
    with files.open_output_stream(path) as output_stream:
        for part in parts:
            with files.open_input_stream(part["path"]) as part_stream:
                shutil.copyfileobj(part_stream, output_stream, COPY_BUFFER_BYTES)
    return path


def _list_files(root: str, batches: Batches) -> Batches:
    files, path = open_filesystem(root)
    for batch in batches:
        rows = [
            {
                "case_id": case_id,
                "file_name": entry.base_name,
                "size": entry.size,
                "modified": entry.mtime_ns,
            }
            for case_id in batch["case_id"].to_pylist()
            for entry in children(files, case_folder(path, case_id))
            if entry.is_file
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
