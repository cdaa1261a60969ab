"""Filter dated overrides, match them to entities and aggregate them by stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridprep.functions.sql import to_columns, is_in, map_lookup
from gridprep.operators.joins import SaltPlan, lookup_join
from gridprep.operators.overlay import (
    build_day_bitmaps,
    resolve_effective_days,
    union_with_nominal,
)
from gridprep.plans.sheets.registry import OUTAGE_RANKS

# The required value columns for an override on each sheet.
VALUE_COLUMNS_BY_SHEET = {
    "cost": ("unit_cost",),
    "reservoir": ("level_min", "level_max"),
    "soft": ("level_min", "unit_cost"),
    "line": ("limit_ab", "limit_ba", "operative"),
}

_RANGE_COLUMNS = ("case_id", "entity", "seq", "start_date", "end_date")


def get_sheet_overrides(date_overrides: DataFrame, sheet: str) -> DataFrame:
    """Return one sheet's overrides, dropping rows with nulls in required columns."""
    sheet_rows = date_overrides.filter(f"sheet = '{sheet}'")
    return sheet_rows.selectExpr(
        *_RANGE_COLUMNS, "1 AS layer", *VALUE_COLUMNS_BY_SHEET[sheet]
    ).dropna()


def plant_outages(date_overrides: DataFrame) -> DataFrame:
    """Return the dated rows of the five outage sheets, one layer per sheet. Power limits may be null."""
    return (
        date_overrides.filter(is_in("sheet", OUTAGE_RANKS))
        .dropna(subset=_RANGE_COLUMNS)
        .selectExpr(
            *_RANGE_COLUMNS,
            f"{map_lookup('sheet', OUTAGE_RANKS)} AS layer",
            "p_min",
            "p_max",
        )
    )


def aggregate_overrides_by_stage(
    overrides: DataFrame,
    nominal: DataFrame,
    calendar: DataFrame,
    salt_plan: SaltPlan,
    aggregates: Sequence[str],
    summaries: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the effective values per stage for each entity in ``nominal``.

    The ``aggregates`` run over one row for the nominal values and one per override overlapping the stage.
    ``n_days`` is the number of days each row is in effect. Overrides of other entities are dropped.
    """
    stage_columns = ["stage", "hydro_month", "first_block", "last_block"]
    horizon = build_day_bitmaps(calendar, "start_date", "last_date", stage_columns)
    return (
        resolve_effective_days(
            union_with_nominal(overrides, nominal), horizon, salt_plan, summaries
        )
        .selectExpr("*", "bit_count(days) AS n_days")
        .groupBy("case_id", "entity", *stage_columns)
        .agg(*to_columns("min(layer) = 0 AS known", *aggregates))
        .filter("known")
    )


def filter_overridden_entities(nominal: DataFrame, overrides: DataFrame) -> DataFrame:
    """Filter ``nominal`` to the entities that have at least one override."""
    overridden_keys = overrides.select("case_id", "entity").distinct()
    return nominal.join(overridden_keys, ["case_id", "entity"], "left_semi")


def clip_overrides_to_horizon(
    date_overrides: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Clip date ranges to their case's horizon, dropping those that are inverted or entirely outside it."""
    horizons = calendar.groupBy("case_id").agg(
        *to_columns("min(start_date) AS opening", "max(last_date) AS closing")
    )
    return (
        lookup_join(date_overrides.dropna(subset=_RANGE_COLUMNS), horizons, ["case_id"])
        .selectExpr(
            "*",
            "greatest(start_date, opening) AS since",
            "least(end_date, closing) AS till",
        )
        .filter("since <= till")
        .selectExpr(
            "case_id",
            "sheet",
            "seq",
            "entity",
            "since AS start_date",
            "till AS end_date",
            "24 * (datediff(till, since) + 1) AS n_hours",
            "since <> start_date OR till <> end_date AS clipped",
        )
    )
