"""Volume forecasts, which restrict each plant to the scenarios whose volume is within a band."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridprep.functions.dates import flow_weeks_between
from gridprep.functions.numeric import round_half_away
from gridprep.functions.sql import to_columns, let, literal
from gridprep.operators.joins import lookup_join
from gridprep.plans.catalogs.entities import deduplicate_plants
from gridprep.plans.forecast.log_model import SPLICED_FLOW_EXPR
from gridprep.plans.inflows.series import (
    HM3_PER_FLOW_DAY,
    PLANT_KEYS,
    SERIES_KEYS,
    flow_days_sql,
)

FORECAST_KINDS = ("melt", "week2")

_FORECAST_KEYS = ["case_id", "kind", "plant"]
_FORECAST_PARTITION = "PARTITION BY case_id, kind, plant"
_IS_IN_BAND = "volume_hm3 BETWEEN vmin AND vmax"


def unpivot_plant_forecasts(plants: DataFrame) -> DataFrame:
    """Unpivot the forecast columns to one row per plant and forecast kind."""
    fields = ("forecast", "vmin", "vmax", "associate")
    stack_args = ", ".join(
        f"'{kind}', " + ", ".join(f"{kind}_{f}" for f in fields)
        for kind in FORECAST_KINDS
    )
    return deduplicate_plants(plants).selectExpr(
        *PLANT_KEYS,
        "melt_month",
        f"stack({len(FORECAST_KINDS)}, {stack_args}) AS (kind, {', '.join(fields)})",
    )


def rank_scenario_volumes(
    series: DataFrame, plants: DataFrame, calendar: DataFrame, flags: DataFrame | None
) -> DataFrame:
    """Rank scenarios from wet to dry by their volume over each forecast period, keeping the band limits.

    ``flags`` enables second-week forecasts; if it is None, only snowmelt forecasts are ranked.
    """
    volume_expr = f"{flow_days_sql(SPLICED_FLOW_EXPR)} * {HM3_PER_FLOW_DAY}D"
    rank_window = (
        f"OVER ({_FORECAST_PARTITION} ORDER BY volume_hm3 DESC NULLS LAST, scenario)"
    )
    return (
        series.join(_get_forecast_spans(plants, calendar, flags), PLANT_KEYS)
        .selectExpr(
            *_FORECAST_KEYS,
            "scenario",
            "vmin",
            "vmax",
            f"{let('volume', volume_expr, round_half_away('volume', 6))} AS volume_hm3",
        )
        .selectExpr(
            "*",
            f"row_number() {rank_window} AS volume_rank",
            f"count(volume_hm3) OVER ({_FORECAST_PARTITION}) AS n_scenarios",
        )
        .filter("volume_hm3 IS NOT NULL")
        .selectExpr("*", "(2 * volume_rank - 1) / (2 * n_scenarios) AS exceedance")
    )


def _get_forecast_spans(
    plants: DataFrame, calendar: DataFrame, flags: DataFrame | None
) -> DataFrame:
    """Return the active forecasts and the ``weeks`` they cover.

    A snowmelt forecast runs to the end of March; a second-week forecast covers stage 2.
    """
    cases = calendar.groupBy("case_id", "case_start").agg(
        *to_columns(
            "max(start_date) FILTER (WHERE stage = 2) AS week2_start",
            "max(last_date) FILTER (WHERE stage = 2) AS week2_end",
        )
    )
    if flags is None:
        cases = cases.withColumn("week2_flag", lit(False))
    else:
        cases = cases.join(flags, "case_id", "left")
    is_active = """IF(kind = 'melt',
        month(case_start) NOT BETWEEN 4 AND 7 AND melt_month IS NOT NULL,
        week2_flag AND week2_start IS NOT NULL)"""
    melt_end_expr = "make_date(year(melt_month) + int(month(melt_month) > 3), 3, 31)"
    return (
        lookup_join(
            unpivot_plant_forecasts(plants).filter("forecast"), cases, ["case_id"]
        )
        .filter(is_active)
        .selectExpr(
            "*",
            "IF(kind = 'melt', trunc(melt_month, 'month'), week2_start) AS since",
            f"IF(kind = 'melt', {melt_end_expr}, week2_end) AS till",
        )
        .selectExpr(
            *_FORECAST_KEYS,
            "vmin",
            "vmax",
            "case_start",
            f"{flow_weeks_between('since', 'till')} AS weeks",
        )
    )


def build_band_report(volumes: DataFrame) -> DataFrame:
    """Report whether each forecast's band is valid and contains enough scenarios."""
    status_expr = """CASE WHEN vmin IS NULL OR vmax IS NULL THEN 'no_limits'
        WHEN vmax < vmin THEN 'inverted'
        WHEN vmax < lowest_hm3 THEN 'too_low'
        WHEN vmin > highest_hm3 THEN 'too_high'
        WHEN n_in_band = 0 THEN 'empty'
        WHEN n_in_band = 1 THEN 'single'
        ELSE 'ok' END"""
    return (
        volumes.groupBy(*_FORECAST_KEYS, "vmin", "vmax")
        .agg(
            *to_columns(
                "int(count(*)) AS n_scenarios",
                f"int(count_if({_IS_IN_BAND})) AS n_in_band",
                "min(volume_hm3) AS lowest_hm3",
                "max(volume_hm3) AS highest_hm3",
            )
        )
        .selectExpr("* EXCEPT (vmin, vmax)", f"{status_expr} AS status")
    )


def resolve_plant_scenario_maps(volumes: DataFrame, plants: DataFrame) -> DataFrame:
    """Return ``targets``, a map from each scenario to its replacement, per plant and forecast kind.

    A plant uses its own map and falls back to its associate's. If neither exists, it has no row.
    """
    candidates = unpivot_plant_forecasts(plants).selectExpr(
        *_FORECAST_KEYS, "posexplode(array(plant, associate)) AS (preference, owner)"
    )
    origin_expr = "IF(min(preference) = 0, 'own', 'associate')"
    return (
        lookup_join(
            candidates,
            _build_direct_scenario_maps(volumes),
            ["case_id", "kind", "owner"],
        )
        .groupBy(*_FORECAST_KEYS)
        .agg(
            *to_columns(
                "min_by(targets, preference) AS targets", f"{origin_expr} AS origin"
            )
        )
    )


def expand_scenario_maps(
    series: DataFrame, scenario_maps: DataFrame, cases: DataFrame
) -> DataFrame:
    """Expand the output of ``resolve_plant_scenario_maps`` to one row per series and forecast kind.

    A scenario without an entry maps to itself.
    """
    return (
        lookup_join(series, cases, ["case_id"], "left_semi")
        .selectExpr(*SERIES_KEYS, f"explode({literal(FORECAST_KINDS)}) AS kind")
        .join(scenario_maps, _FORECAST_KEYS, "left")
        .selectExpr(
            *_FORECAST_KEYS,
            "scenario",
            "nvl(targets[scenario], scenario) AS mapped_scenario",
            "nvl(origin, 'identity') AS origin",
        )
    )


def _build_direct_scenario_maps(volumes: DataFrame) -> DataFrame:
    """Map each ranked scenario to the in-band scenario with the matching exceedance probability."""
    entry_expr = "struct(volume_rank, scenario)"
    band_index_expr = "((2L * i + 1) * size(band) - 1) div (2 * size(ranked))"
    return (
        volumes.groupBy(*_FORECAST_KEYS)
        .agg(
            *to_columns(
                f"sort_array(collect_list({entry_expr})).scenario AS ranked",
                f"sort_array(collect_list({entry_expr}) FILTER (WHERE {_IS_IN_BAND})).scenario AS band",
            )
        )
        .filter("size(band) > 0")
        .selectExpr(
            "case_id",
            "kind",
            "plant AS owner",
            f"map_from_arrays(ranked, transform(ranked, (own, i) -> band[{band_index_expr}])) AS targets",
        )
    )
