"""Compare two directory trees of case folders byte for byte."""

import operator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gridprep.operators.joins import spread
from gridprep.sources.case_folders import (
    FILE_KEY,
    Batches,
    case_folder,
    list_files_for_cases,
)
from gridprep.sources.case_index import CaseIndex
from gridprep.sources.filesystem import require_folder, open_filesystem

RANGE_BYTES = 32 << 20


def reconcile_folders(
    spark: SparkSession,
    actual_dir: str,
    expected_dir: str,
    relist: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Classify every file under ``actual_dir`` as 'equal', 'different' or 'absent' from ``expected_dir``.

    Files whose sizes differ are never opened. The rest are compared in byte ranges of
    ``range_bytes``, which distributes a large file across many tasks. Case IDs come from the index that
    every export maintains, which avoids listing a root directory. If ``actual_dir`` has no sealed index, or
    ``relist`` is set, a single task lists its case folders instead.
    """
    roots = [require_folder(spark, root) for root in (actual_dir, expected_dir)]
    cases = CaseIndex(roots[0]).case_ids(spark, relist)
    actual_files, expected_files = (
        list_files_for_cases(cases, root).selectExpr(*FILE_KEY, f"size AS {size_col}")
        for root, size_col in zip(roots, ("actual_bytes", "expected_bytes"))
    )
    offsets = f"IF(actual_bytes = expected_bytes, sequence(0, actual_bytes, {range_bytes}), NULL)"
    ranges = actual_files.join(
        expected_files.hint("merge"), FILE_KEY, "left"
    ).selectExpr("*", f"explode_outer({offsets}) AS offset")
    compared = spread(ranges, *FILE_KEY, "offset").mapInArrow(
        partial(_compare_ranges, roots, range_bytes),
        ranges.withColumn("same", lit(False)).schema,
    )
    status = """CASE WHEN expected_bytes IS NULL THEN 'absent'
        WHEN bool_and(same) THEN 'equal' ELSE 'different' END"""
    return (
        compared.groupBy(*FILE_KEY, "actual_bytes", "expected_bytes")
        .agg(expr(f"{status} AS status"))
        .select(*FILE_KEY, "status", "actual_bytes", "expected_bytes")
    )


def _compare_ranges(roots: list[str], range_bytes: int, batches: Batches) -> Batches:
    filesystems = [open_filesystem(root) for root in roots]

    def read_ranges(row: dict) -> list[bytes]:
        chunks = []
        for fs, root in filesystems:
            with fs.open_input_file(
                f"{case_folder(root, row['case_id'])}/{row['file_name']}"
            ) as file:
                chunks.append(
                    file.read_at(min(range_bytes, row["actual_bytes"]), row["offset"])
                )
        return chunks

    for batch in batches:
        matches = [
            row["offset"] is not None and operator.eq(*read_ranges(row))
            for row in batch.to_pylist()
        ]
        yield batch.append_column("same", pa.array(matches, pa.bool_()))
