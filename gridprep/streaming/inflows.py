"""Ingest exported inflow rows, handling late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridprep.functions.sql import array_of, to_columns
from gridprep.sources.output import JobOutput
from gridprep.sources.tables import stream_table
from gridprep.streaming.arrivals import FILES_PER_BATCH, process_new_files

ROW_KEY = ("case_id", "source_no", "plant", "scenario", "week_no")
UNNAMED_ROW_KEY = ("case_id", "source_no", "seq", "scenario", "week_no")

_SHEET_ROW_KEY = ("case_id", "source_no", "seq", "plant", "scenario")
_WEEKS_PER_ARRAY = 13


def stream_inflow_ingest(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert new rows into the ``inflows`` table, and return summary statistics by source and plant.

    Rows with a null plant are quarantined in ``unnamed_inflows``.
    """
    output = JobOutput(spark, out_dir)
    stream_df = stream_table(spark, folder, "inflows", files_per_batch)
    inflows_table = output.table("inflows", stream_df.schema, ROW_KEY)
    quarantine_table = output.table(
        "unnamed_inflows", stream_df.schema, UNNAMED_ROW_KEY
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        inflows_table.replace(
            _deduplicate_inflows(batch_df.filter("plant IS NOT NULL"))
        )
        quarantine_table.replace(_deduplicate_inflows(batch_df.filter("plant IS NULL")))

    process_new_files(
        stream_df, upsert_batch, [inflows_table, quarantine_table], output, "inflows"
    )
    return describe_inflows(inflows_table.read())


def _deduplicate_inflows(inflows_df: DataFrame) -> DataFrame:
    """Deduplicate rows, shuffling them as arrays of weekly values with a bitmask of the weeks present."""
    flows_expr = array_of(
        f"max(q) FILTER (WHERE offset = {offset})" for offset in range(_WEEKS_PER_ARRAY)
    )
    return (
        inflows_df.selectExpr("*", f"pmod(week_no, {_WEEKS_PER_ARRAY}) AS offset")
        .groupBy(*_SHEET_ROW_KEY, expr("week_no - offset AS first_week"))
        .agg(
            *to_columns(
                f"{flows_expr} AS flows", "bit_or(shiftleft(1, offset)) AS present"
            )
        )
        .selectExpr("*", "posexplode(flows) AS (offset, q)")
        .filter("getbit(present, offset) = 1")
        .selectExpr(*_SHEET_ROW_KEY, "first_week + offset AS week_no", "q")
    )


def describe_inflows(inflows_df: DataFrame) -> DataFrame:
    """Return counts and the minimum, maximum and mean flow per case, source and plant."""
    return inflows_df.groupBy("case_id", "source_no", "plant").agg(
        *to_columns(
            "count(*) AS n_rows",
            "count_if(q IS NULL) AS n_null",
            "count(DISTINCT scenario) AS n_scenarios",
            "min(q) AS q_min",
            "max(q) AS q_max",
            "avg(q) AS q_mean",
        )
    )
