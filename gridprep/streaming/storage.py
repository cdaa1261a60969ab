"""Track each reservoir's daily stored volume from gauge readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridprep.functions.curves import normalize_curve_name, evaluate_curve
from gridprep.functions.sql import to_columns
from gridprep.operators.joins import lookup_join
from gridprep.plans.curves.evaluation import CurveLookup
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput
from gridprep.sources.stored_table import Folders
from gridprep.sources.tables import stream_table
from gridprep.streaming.arrivals import FILES_PER_BATCH, process_new_files

GAUGE_VOLUMES_SCHEMA = """reading_id bigint, reservoir string, cal_date date, read_at timestamp_ntz,
    volume_hm3 double"""
DAILY_STORAGE_SCHEMA = """reservoir string, cal_date date, n_readings bigint, min_hm3 double,
    max_hm3 double, last_hm3 double"""

# Part of the on-disk layout: changing it requires rebuilding the table.
GAUGE_PARTITIONING = Folders.by_days(32)

_DAY_KEY = ["reservoir", "cal_date"]


def stream_daily_storage(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the ``daily_storage`` table, allowing arbitrarily late readings, and return the table.

    Readings are upserted by id into ``gauge_volumes``, and the days affected by a batch are
    re-aggregated from that table. A late reading only scans the partition that contains its date.
    """
    output = JobOutput(spark, out_dir)
    curves = Study(spark, folder).curves
    volumes_table = output.table(
        "gauge_volumes",
        StructType.fromDDL(GAUGE_VOLUMES_SCHEMA),
        ["cal_date", "reading_id"],
        GAUGE_PARTITIONING,
    )
    daily_table = output.table(
        "daily_storage", StructType.fromDDL(DAILY_STORAGE_SCHEMA), _DAY_KEY
    )

    def upsert_batch(readings_df: DataFrame) -> None:
        is_initial_load = volumes_table.is_new()
        affected_df = volumes_table.replace(gauge_volumes(readings_df, curves))
        if not is_initial_load:
            same_dates_df = volumes_table.read_matching(affected_df, ["cal_date"])
            affected_df = lookup_join(
                same_dates_df,
                affected_df.select(*_DAY_KEY).distinct(),
                _DAY_KEY,
                "left_semi",
            )
        daily_table.replace(daily_storage(affected_df))

    stream_df = stream_table(spark, folder, "reservoir_readings", files_per_batch)
    process_new_files(
        stream_df, upsert_batch, [volumes_table, daily_table], output, "daily_storage"
    )
    return daily_table.read()


def gauge_volumes(readings_df: DataFrame, curves: CurveLookup) -> DataFrame:
    """Return the deduplicated valid readings, filling in missing volumes from the level-to-volume curve."""
    valid_df = readings_df.dropna(subset=["reservoir", "read_at"]).drop("received_at")
    volume_expr = f"coalesce(reading.volume_hm3, {evaluate_curve('volume_curve', 'reading.level_m')})"
    return (
        curves.evaluate(
            valid_df, ["volume"], f"struct(reading, {volume_expr} AS volume_hm3)"
        )
        .filter("volume_hm3 IS NOT NULL")
        .selectExpr(
            "reading.reading_id",
            f"{normalize_curve_name('reading.reservoir')} AS reservoir",
            "date(reading.read_at) AS cal_date",
            "reading.read_at",
            "volume_hm3",
        )
    )


def daily_storage(volumes_df: DataFrame) -> DataFrame:
    """Return the reading count and the minimum, maximum and latest volume per reservoir and day."""
    return volumes_df.groupBy(*_DAY_KEY).agg(
        *to_columns(
            "count(*) AS n_readings",
            "min(volume_hm3) AS min_hm3",
            "max(volume_hm3) AS max_hm3",
            "max_by(volume_hm3, struct(read_at, reading_id)) AS last_hm3",
        )
    )
