"""Incrementally update daily costs from cost overrides that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr
from pyspark.sql.types import StructType

from gridprep.operators.joins import plan_salting
from gridprep.operators.overlay import (
    build_day_bitmaps,
    resolve_effective_days,
    build_distinct_day_bitmaps,
    each_day,
)
from gridprep.plans.outages.overrides import get_sheet_overrides
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput
from gridprep.sources.stored_table import Folders
from gridprep.sources.tables import stream_table
from gridprep.sources.workspace import materialize
from gridprep.streaming.arrivals import FILES_PER_BATCH, process_new_files

DAILY_COSTS_SCHEMA = (
    "case_id bigint, plant string, cal_date date, override_seq bigint, unit_cost double"
)

# Part of the on-disk layout: changing it requires rebuilding the table.
COST_PARTITIONING = Folders.by_case(64)

_DAY_KEY = ["case_id", "plant", "cal_date"]
_WINDOW_KEY = ["case_id", "plant", "origin"]


def stream_daily_costs(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each plant's cost per stage day into the ``daily_costs`` table, and return the table.

    For each day, the last override in sheet order takes precedence, regardless of arrival order. Each batch
    is compared only with the stored rows of its own plants. Days stay packed as bitmaps until they reach
    the write task.
    """
    output = JobOutput(spark, out_dir)
    table = output.table(
        "daily_costs",
        StructType.fromDDL(DAILY_COSTS_SCHEMA),
        _DAY_KEY,
        COST_PARTITIONING,
    )
    horizon_df = materialize(
        build_distinct_day_bitmaps(
            Study(spark, folder).calendar, "start_date", "last_date"
        )
    )

    def upsert_batch(overrides_df: DataFrame) -> None:
        updates_df = resolve_effective_days(
            overrides_df, horizon_df, plan_salting(overrides_df, horizon_df)
        ).selectExpr(
            "case_id",
            "entity AS plant",
            "origin",
            "days",
            "seq AS override_seq",
            "unit_cost",
        )
        if not table.is_new():
            plants_df = overrides_df.selectExpr("case_id", "entity AS plant")
            updates_df = _drop_stale_updates(
                updates_df, table.read_matching(plants_df, plants_df.columns)
            )
        table.replace_packed(
            updates_df.filter("days <> 0"), each_day, "bit_count(days)"
        )

    stream_df = stream_table(spark, folder, "date_overrides", files_per_batch)
    process_new_files(
        get_sheet_overrides(stream_df, "cost"),
        upsert_batch,
        [table],
        output,
        "daily_costs",
    )
    return table.read()


def _drop_stale_updates(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Clear from each update's bitmap the days already stored by the same or a later override."""
    stored_bitmaps_df = (
        build_day_bitmaps(stored_df, "cal_date", "cal_date", ["plant", "override_seq"])
        .groupBy(*_WINDOW_KEY, "override_seq")
        .agg(bit_or("days").alias("days"))
        .groupBy(*_WINDOW_KEY)
        .agg(expr("collect_list(struct(override_seq AS seq, days)) AS held"))
    )
    stale_mask = "aggregate(held, 0L, (taken, one) -> taken | IF(one.seq >= override_seq, one.days, 0L))"
    return (
        updates_df.join(stored_bitmaps_df, _WINDOW_KEY, "left")
        .withColumn("days", expr(f"days & ~nvl({stale_mask}, 0L)"))
        .drop("held")
    )
