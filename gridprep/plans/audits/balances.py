"""Reconcile demand with the catalogs, installed capacity and energy targets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridprep.functions.sql import to_columns
from gridprep.operators.joins import lookup_join
from gridprep.operators.ordering import get_first_per_group
from gridprep.plans.calendars.stages import (
    explode_days,
    build_target_periods,
    join_days_to_stages,
)
from gridprep.plans.catalogs.entities import IS_GENERATOR, get_complete_buses
from gridprep.plans.demand.model import LoadModel
from gridprep.plans.demand.profiles import compute_hourly_statistics
from gridprep.plans.demand.shapes import SECTORS, get_demand_buses, shape_rows

_BUS_KEYS = ["case_id", "bus"]
_STAGE_KEYS = ["case_id", "stage"]


def find_bus_mismatches(buses: DataFrame, load_shapes: DataFrame) -> DataFrame:
    """Return bus names that appear in either the catalog or the residential load shapes, but not both."""
    catalog_buses = get_first_per_group(
        buses.filter("bus IS NOT NULL"), _BUS_KEYS
    ).withColumnRenamed("seq", "listed_at")
    demand_buses = get_demand_buses(shape_rows(load_shapes.filter("sector = 'R'")))
    return (
        catalog_buses.join(demand_buses, _BUS_KEYS, "full")
        .filter("listed_at IS NULL OR seq IS NULL")
        .selectExpr(
            *_BUS_KEYS,
            "IF(seq IS NULL, 'catalog_only', 'demand_only') AS side",
            "bus_id",
        )
    )


def compute_supply_margin(
    model: LoadModel, calendar: DataFrame, buses: DataFrame, plants: DataFrame
) -> DataFrame:
    """Compute how often and by how much demand exceeds installed capacity, per bus and stage."""
    bus_id_keys = ["case_id", "bus_id"]
    capacity_by_bus_id = (
        plants.filter(IS_GENERATOR)
        .groupBy(*bus_id_keys)
        .agg(F.sum("p_max").alias("threshold_mw"))
    )
    installed_capacity = lookup_join(
        get_complete_buses(buses, "bus"), capacity_by_bus_id, bus_id_keys
    )
    model_with_stages = replace(model, rates=join_days_to_stages(calendar, model.rates))
    return compute_hourly_statistics(
        model_with_stages, "stage", installed_capacity
    ).selectExpr(
        *_BUS_KEYS,
        "span AS stage",
        "threshold_mw AS installed_mw",
        "n_hours",
        "peak_mw",
        "hours_above AS hours_short",
        "mwh_above AS import_mwh",
    )


def compute_capacity_margin(
    bus_blocks: DataFrame, daily_limits: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare each block's system demand with the mean and minimum daily capacity of its stage."""
    block_demand = bus_blocks.groupBy(*_STAGE_KEYS, "block").agg(
        F.sum("mw").alias("demand_mw")
    )
    daily_capacity = daily_limits.groupBy("case_id", "cal_date").agg(
        F.sum("p_max").alias("capacity")
    )
    stage_capacity = (
        explode_days(calendar)
        .join(daily_capacity.hint("merge"), ["case_id", "cal_date"], "left")
        .fillna({"capacity": 0.0})
        .groupBy(*_STAGE_KEYS)
        .agg(
            *to_columns(
                "avg(capacity) AS mean_capacity_mw",
                "min(capacity) AS least_capacity_mw",
            )
        )
    )
    return block_demand.join(stage_capacity, _STAGE_KEYS).selectExpr(
        "case_id",
        "block",
        "stage",
        "demand_mw",
        "mean_capacity_mw",
        "least_capacity_mw",
        "IF(demand_mw > 0, least_capacity_mw / demand_mw, NULL) AS cover",
    )


def compute_energy_balance(
    bus_blocks: DataFrame, energy_targets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare each stage's total block energy demand with its prorated energy target."""
    total_gwh_expr = " + ".join(f"nvl(gwh_{sector}, 0)" for sector in SECTORS)
    daily_targets = explode_days(build_target_periods(energy_targets)).selectExpr(
        "case_id", "cal_date", f"({total_gwh_expr}) / n_days AS gwh"
    )
    stage_targets = (
        join_days_to_stages(calendar, daily_targets, "left")
        .groupBy(*_STAGE_KEYS, "n_days")
        .agg(
            *to_columns(
                "sum(gwh) AS target_gwh",
                "n_days - int(count(DISTINCT cal_date)) AS uncovered_days",
            )
        )
    )
    stage_demand = bus_blocks.groupBy(*_STAGE_KEYS).agg(
        *to_columns(
            "sum(base_mw * n_hours) / 1000 AS demand_gwh",
            "sum(project_mw * n_hours) / 1000 AS project_gwh",
        )
    )
    energy_cols = ["target_gwh", "demand_gwh", "project_gwh"]
    return (
        stage_targets.join(stage_demand, _STAGE_KEYS, "left")
        .fillna(0.0, energy_cols)
        .selectExpr(
            *_STAGE_KEYS,
            *energy_cols,
            "uncovered_days",
            "try_divide(demand_gwh, target_gwh) AS ratio",
        )
    )
