"""Read sectioned text files from case folders, splitting large files across tasks.

Each task reads the lines that start within one split (byte range) of a file. Assigning line numbers and sections
requires a summary of the preceding splits, which is computed in a first pass. Data lines are never shuffled.
"""

import io
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridprep.functions.sql import is_in
from gridprep.operators.joins import spread
from gridprep.sources.case_folders import Batches, case_folder, list_case_files
from gridprep.sources.filesystem import open_filesystem, qualify_path

SPLIT_SIZE_BYTES = 8 << 20

_SPLIT_SUMMARY_SCHEMA = """case_id bigint, offset bigint,
    n_lines bigint, n_data bigint, heading string, heading_data_no bigint"""
_LINES_SCHEMA = "case_id bigint, line_no bigint, line_text string, heading string, line_in_section bigint"


class LineFormat(NamedTuple):
    """A ``convert`` function for batches of numbered lines, and the ``schema`` of its output."""

    convert: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


PLAIN_LINES = LineFormat(lambda lines: lines, _LINES_SCHEMA)


def read_case_lines(
    spark: SparkSession,
    root: str,
    file_name: str,
    heading_mark: str,
    range_bytes: int = SPLIT_SIZE_BYTES,
    line_format: LineFormat = PLAIN_LINES,
) -> DataFrame:
    """Read the lines of ``file_name`` from every case folder under ``root``, skipping '#' comments.

    Each row has ``case_id``, the 1-based physical ``line_no``, ``line_text``, the most recent ``heading`` (a line
    starting with ``heading_mark``), and ``line_in_section``. ``line_in_section`` is 0 for the heading itself and
    starts at 1 for lines before the first heading. Invalid UTF-8 is replaced with U+FFFD, and CRLF is supported.

    ``line_format`` converts these rows within the task that reads them, which avoids transferring the raw text.
    """
    read_split = partial(
        _read_split_lines, qualify_path(spark, root), file_name, range_bytes
    )
    files = list_case_files(spark, root).where(
        f"{is_in('file_name', [file_name])} AND size > 0"
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0, size - 1, {range_bytes:d})) AS offset"
    )
    splits = splits.selectExpr(
        "case_id", "offset", f"size - offset <= {range_bytes:d} AS is_last"
    )

    summarise_splits, number_lines = (
        partial(
            func, read_split, heading_mark, to_arrow_schema(StructType.fromDDL(ddl))
        )
        for func, ddl in (
            (_summarise_splits, _SPLIT_SUMMARY_SCHEMA),
            (_number_lines, _LINES_SCHEMA),
        )
    )

    over_preceding = "OVER (PARTITION BY case_id ORDER BY offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    split_start_states = (
        spread(splits, "case_id", "offset")
        .mapInArrow(summarise_splits, _SPLIT_SUMMARY_SCHEMA)
        .selectExpr(
            "*",
            *(
                f"nvl(sum({col}) {over_preceding}, 0) AS {col}_before"
                for col in ("n_lines", "n_data")
            ),
        )
        .selectExpr(
            "case_id",
            "offset",
            "n_lines_before",
            f"last(heading, true) {over_preceding} AS heading",
            f"n_data_before - nvl(last(n_data_before + heading_data_no, true) {over_preceding}, 0) AS line_in_section",
        )
    )
    return spread(split_start_states, "case_id", "offset").mapInArrow(
        lambda batches: map(line_format.convert, number_lines(batches)),
        line_format.schema,
    )


def _read_split_lines(
    root: str, file_name: str, range_bytes: int, case_id: int, offset: int
) -> list[str]:
    files, path = open_filesystem(root)
    with io.BufferedReader(
        files.open_input_file(f"{case_folder(path, case_id)}/{file_name}")
    ) as file:
        if offset:
            file.seek(offset - 1)
            file.readline(range_bytes + 1)
        data = file.read(offset + range_bytes - file.tell())
        if data and not data.endswith(b"\n"):
            data += file.readline()
    return (
        data.decode(errors="replace")
        .replace("\r\n", "\n")
        .removesuffix("\n")
        .split("\n")
        if data
        else []
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


def _summarise_splits(
    lines_of: partial, heading_mark: str, schema: pa.Schema, batches: Batches
) -> Batches:
    """Yield the line counts and last heading of each split.

    No split depends on a file's last split, so it is not read and single-split files are never opened here.
    """
    summaries = []
    for case_id, offset, is_last in _rows(batches):
        lines = [] if is_last else lines_of(case_id, offset)
        data_lines = [line for line in lines if not line.startswith("#")]
        headings = [
            (None, None),
            *(
                (line, i)
                for i, line in enumerate(data_lines, 1)
                if line.startswith(heading_mark)
            ),
        ]
        summaries.append((case_id, offset, len(lines), len(data_lines), *headings[-1]))
    if summaries:
        yield pa.record_batch(list(zip(*summaries, strict=True)), schema=schema)


def _number_lines(
    lines_of: partial, heading_mark: str, schema: pa.Schema, batches: Batches
) -> Batches:
    for case_id, offset, n_lines_before, heading, line_in_section in _rows(batches):
        rows = []
        for line_no, line in enumerate(lines_of(case_id, offset), n_lines_before + 1):
            if not line.startswith("#"):
                heading, line_in_section = (
                    (line, 0)
                    if line.startswith(heading_mark)
                    else (heading, line_in_section + 1)
                )
                rows.append((case_id, line_no, line, heading, line_in_section))
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
