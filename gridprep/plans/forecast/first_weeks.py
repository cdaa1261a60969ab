"""The flows of the first four stages, in each of the three modes of the four-week option."""

from pyspark.sql import DataFrame

from gridprep.functions.search import find_by_field
from gridprep.functions.sql import array_of, to_columns, let
from gridprep.operators.joins import SaltPlan, spread
from gridprep.plans.calendars.stages import find_melt_season, slice_stages
from gridprep.plans.catalogs.entities import deduplicate_plants
from gridprep.plans.inflows.series import N_EARLY_STAGES, PLANT_KEYS, SERIES_KEYS

_STARTS_BEFORE_MELT = "start_month BETWEEN 4 AND 8"
_IS_MELT_DRIVEN = f"NOT {_STARTS_BEFORE_MELT} AND cal_month NOT IN (4, 9)"


def unconditioned(early_flows: DataFrame, scenario_maps: DataFrame) -> DataFrame:
    """Return each scenario's mean flows, remapped by the snowmelt forecast in melt-driven stages after stage 1."""
    return _remap_scenario_flows(
        early_flows.selectExpr(
            "*", f"IF(stage > 1 AND {_IS_MELT_DRIVEN}, 'melt', NULL) AS kind"
        ),
        scenario_maps,
    )


def with_melt_forecast(calendar: DataFrame, flags: DataFrame) -> DataFrame:
    """Add ``in_season``, true for stages strictly inside the snowmelt season when its forecast is enabled."""
    seasons = find_melt_season(calendar).join(flags, "case_id", "left")
    return calendar.join(seasons, "case_id").selectExpr(
        *calendar.columns,
        "melt_flag AND stage > start_stage AND stage < end_stage AS in_season",
    )


def conditioned(flows: DataFrame, scenario_maps: DataFrame) -> DataFrame:
    """Return the catalog's first-week inflow for stage 1, then conditioned flows remapped by both forecasts.

    For cases that start in the snowmelt season, its forecast takes precedence over the observation.
    ``flows`` already includes ``in_season`` from the calendar, which avoids a shuffle by case.
    """
    kind_expr = f"""CASE WHEN stage = 1 THEN NULL
        WHEN stage = 2 THEN 'week2'
        WHEN {_STARTS_BEFORE_MELT} AND in_season OR {_IS_MELT_DRIVEN} THEN 'melt' END"""
    flow_expr = f"""CASE WHEN stage = 1 THEN first_week_inflow
        WHEN stage = 2 OR {_STARTS_BEFORE_MELT} OR cal_month = 9 THEN q
        ELSE early_q END"""
    return _remap_scenario_flows(
        flows.selectExpr(
            *SERIES_KEYS, "lane", "stage", f"{flow_expr} AS q", f"{kind_expr} AS kind"
        ),
        scenario_maps,
    )


def observed(
    series: DataFrame, plants: DataFrame, calendar: DataFrame, salt_plan: SaltPlan
) -> DataFrame:
    """Return each stochastic plant's four observed flows, repeated for all of its scenarios."""
    observations_expr = array_of(
        f"observed_{stage}" for stage in range(1, N_EARLY_STAGES + 1)
    )
    stages = slice_stages(calendar, take=N_EARLY_STAGES).select("case_id", "stage")
    stochastic_plants = deduplicate_plants(plants, "stochastic").selectExpr(
        *PLANT_KEYS, f"{observations_expr} AS observations"
    )
    flows = salt_plan.fan_out(
        series.select(*SERIES_KEYS).join(stochastic_plants, PLANT_KEYS), stages, "plant"
    )
    return flows.selectExpr(
        *SERIES_KEYS, "stage", "element_at(observations, stage) AS q"
    )


def _remap_scenario_flows(flows: DataFrame, scenario_maps: DataFrame) -> DataFrame:
    """Replace each row's ``q`` with that of its mapped scenario, using the plant's map for the row's ``kind``.

    A plant's scenarios are collected into an array and joined to the map once per stage. Lookups
    in both use binary search.
    """
    by_kind_expr = "map_from_entries(collect_list(struct(kind, sort_array(map_entries(targets))))) AS by_kind"
    mapped_scenario_expr = (
        f"nvl({find_by_field('targets', 'key', 'own.scenario')}.value, own.scenario)"
    )
    flow_expr = let(
        "source",
        mapped_scenario_expr,
        f"{find_by_field('scenarios', 'scenario', 'source')}.q",
    )
    flows_expr = f"transform(scenarios, own -> struct(own.scenario AS scenario, {flow_expr} AS q))"
    remapped_expr = let("targets", "by_kind[kind]", flows_expr)
    return (
        flows.groupBy(*PLANT_KEYS, "lane", "stage", "kind")
        .agg(*to_columns("sort_array(collect_list(struct(scenario, q))) AS scenarios"))
        .join(
            spread(scenario_maps, *PLANT_KEYS)
            .groupBy(*PLANT_KEYS)
            .agg(*to_columns(by_kind_expr)),
            PLANT_KEYS,
            "left",
        )
        .selectExpr(*PLANT_KEYS, "stage", f"inline({remapped_expr})")
        .select(*SERIES_KEYS, "stage", "q")
    )
