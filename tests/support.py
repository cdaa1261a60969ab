"""Helpers for building small inputs and comparing results."""

import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridprep.functions.dates import MONTH_LABELS
from gridprep.session import build_session
from gridprep.sources.schemas import SCHEMAS

# Tuned for hundreds of short test queries, whose run time is mostly code generation and compilation.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xmn768m",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a small local SparkSession that retries failed tasks once.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    spark = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def sample_folder(scale: str) -> str:
    """Return the path to the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_arrow_table(rows: Iterable[Mapping | tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in records)
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, rows: Iterable[Mapping | tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from literal rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def make_case_rows(*rows: dict, case_id: int = 1) -> list[dict]:
    """Add ``case_id`` and a 1-based ``seq`` to each row, in the order given."""
    return [
        {"case_id": case_id, "seq": seq, **row} for seq, row in enumerate(rows, start=1)
    ]


def make_stage_rows(start: date, *lengths: int, case_id: int = 1) -> list[dict]:
    """Build rows for consecutive three-block stages with the given lengths in days."""
    rows = []
    for stage, n_days in enumerate(lengths, start=1):
        label = MONTH_LABELS[start.month - 4]
        rows.append(
            {
                "stage": stage,
                "start_date": start,
                "n_days": n_days,
                "month_label": label,
                "n_blocks": 3,
            }
        )
        start += timedelta(n_days)
    return make_case_rows(*rows, case_id=case_id)


def make_cell_rows(
    sheet: str, first_row: int, first_col: int, *rows: Iterable, case_id: int = 1
) -> list[tuple]:
    """Build one row per cell for a rectangular range of a sheet."""
    return [
        (case_id, sheet, row_no, col_no, None if value is None else str(value), "text")
        for row_no, row in enumerate(rows, start=first_row)
        for col_no, value in enumerate(row, start=first_col)
    ]


def write_study(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, []), ddl), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in (
            path.stem
            for path in Path(folder).glob("*.parquet")
            if re.search(rf"\b{path.stem}\b", sql)
        ):
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            # Use a table rather than a view: Parquet statistics omit NaN, and DuckDB would rely on them.
            connection.sql(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle records written in its final physical plan."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def read_case_tree(root: Path) -> dict[str, str]:
    """Return the text of every file in the case folders under ``root``, keyed by relative path."""
    files = (path for path in sorted(root.glob("case_id=*/*")) if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


def read_data_lines(path: Path) -> list[str]:
    """Return the non-comment lines of a file."""
    return [
        line
        for line in path.read_text("utf-8").splitlines()
        if not line.startswith("#")
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        mismatches = _find_mismatches(
            actual[name].combine_chunks(), expected[name].combine_chunks()
        )[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def _find_mismatches(actual: pa.Array, expected: pa.Array) -> np.ndarray:
    if pa.types.is_list(actual.type):
        length_mismatches = _find_mismatches(
            actual.value_lengths(), expected.value_lengths()
        )
        if len(length_mismatches):
            return length_mismatches
        return actual.value_parent_indices().to_numpy()[
            _find_mismatches(actual.flatten(), expected.flatten())
        ]
    assert actual.type == expected.type
    if pa.types.is_floating(actual.type):
        equal = np.isclose(
            actual.fill_null(0), expected.fill_null(0), rtol=1e-9, atol=1e-9
        )
    else:
        equal = np.asarray(pc.equal(actual, expected).fill_null(True))
    return np.flatnonzero(
        ~equal | (np.asarray(actual.is_null()) != np.asarray(expected.is_null()))
    )
