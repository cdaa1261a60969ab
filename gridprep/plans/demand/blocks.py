"""Demand per block: industrial projects, planners' corrections and unserved-energy units."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridprep.functions.cells import as_integer, as_number, as_time
from gridprep.functions.dates import ceil_to_epoch_hour
from gridprep.functions.numeric import round_half_away
from gridprep.functions.sql import to_columns, literal
from gridprep.operators.joins import SaltPlan, lookup_join
from gridprep.operators.overlay import (
    WINDOW_DAYS,
    build_day_bitmaps,
    join_horizon_bitmaps,
)
from gridprep.plans.calendars.stages import explode_blocks
from gridprep.plans.catalogs import entities
from gridprep.plans.demand.model import LoadModel, compute_block_energy
from gridprep.plans.sheets import registry
from gridprep.plans.sheets.extraction import extract_sheet_rows

# Share of its bus's demand that an unserved-energy unit may shed, keyed by the unit's name suffix.
SHORTAGE_SHARES = {"_1": 0.05, "_2": 0.05, "_3": 0.10, "_4": 0.80}

_BUS_BLOCK_KEYS = ["case_id", "bus", "block"]


def compute_project_loads(
    cells: DataFrame, calendar: DataFrame, salt_plan: SaltPlan
) -> DataFrame:
    """Return a ``projects`` map of stage to extra MW per bus, prorated by the stage hours each project covers."""
    projects = extract_sheet_rows(
        cells, registry.PROJECTS, start_time=as_time, end_time=as_time, mw=as_number
    )
    project_intervals = projects.dropna().selectExpr(
        "case_id",
        "row_no AS seq",
        "bus",
        "mw",
        f"{ceil_to_epoch_hour('start_time')} AS from_hour",
        f"{ceil_to_epoch_hour('end_time')} AS to_hour",
    )
    overlap_hours = """least(to_hour, 24 * (unix_date(last_date) + 1))
        - greatest(from_hour, 24 * unix_date(start_date))"""
    stage_bitmaps = build_day_bitmaps(
        calendar,
        "start_date",
        "last_date",
        ["stage", "start_date", "last_date", "n_days"],
    )
    first_day = "floor(from_hour / 24)"
    last_day = "floor(to_hour / 24)"
    # A project and a stage can overlap in several windows. Keep only the first to avoid double counting.
    is_first_window = f"greatest({first_day}, unix_date(start_date)) - origin BETWEEN 0 AND {WINDOW_DAYS - 1}"
    return (
        join_horizon_bitmaps(
            project_intervals, first_day, last_day, stage_bitmaps, salt_plan
        )
        .filter(f"{is_first_window} AND {overlap_hours} > 0")
        .groupBy("case_id", "bus", "stage")
        .agg(expr(f"sum(mw * ({overlap_hours}) / (24 * n_days)) AS mw"))
        .groupBy("case_id", "bus")
        .agg(expr("map_from_entries(collect_list(struct(stage, mw))) AS projects"))
    )


def bus_block_mw(
    model: LoadModel, calendar: DataFrame, projects: DataFrame, bus_ranks: DataFrame
) -> DataFrame:
    """Return the ``compute_block_energy`` rows with each bus's rank and mean MW.

    Project loads are added after rounding and never create rows. Ranks and projects are joined before
    buses are expanded to blocks, which avoids shuffling the expanded rows.
    """
    join_keys = ["case_id", "bus"]
    shapes = model.shapes.join(bus_ranks.join(projects, join_keys, "left"), join_keys)
    extra_aggs = [
        "max(bus_rank) AS bus_rank",
        "nvl(max(projects[stage]), 0) AS project_mw",
    ]
    return (
        compute_block_energy(replace(model, shapes=shapes), calendar, extra_aggs)
        .selectExpr("*", "round(mwh / n_period_hours + 1e-12, 2) AS base_mw")
        .selectExpr("*", "base_mw + project_mw AS mw")
    )


def block_demand(bus_blocks: DataFrame) -> DataFrame:
    """Select the published columns from the output of ``bus_block_mw``."""
    return bus_blocks.selectExpr(
        *_BUS_BLOCK_KEYS,
        "stage",
        "label_month AS hydro_month",
        "n_hours",
        "bus_rank",
        "base_mw",
        "project_mw",
        "mw",
    )


def apply_corrections(bus_blocks: DataFrame, cells: DataFrame) -> DataFrame:
    """Apply corrections in sheet order: the last 'set', then the 'add' rows that follow it."""
    corrections = (
        extract_sheet_rows(
            cells, registry.CORRECTIONS, block=as_integer, amount=as_number
        )
        .filter("target = 'demand' AND action IN ('set', 'add')")
        .dropna()
        .withColumnRenamed("name", "bus")
    )
    last_set_rows = (
        corrections.filter("action = 'set'")
        .groupBy(*_BUS_BLOCK_KEYS)
        .agg(F.max("row_no").alias("set_at"))
    )
    net_corrections = (
        lookup_join(corrections, last_set_rows, _BUS_BLOCK_KEYS, "left")
        .groupBy(*_BUS_BLOCK_KEYS)
        .agg(
            *to_columns(
                "bool_or(action = 'set') AS replaced",
                "sum(amount) FILTER (WHERE row_no >= nvl(set_at, row_no)) AS amount",
                "int(count(*)) AS n_patches",
            )
        )
    )
    return bus_blocks.join(net_corrections, _BUS_BLOCK_KEYS, "left").selectExpr(
        "* EXCEPT (mw, replaced, amount, n_patches)",
        "mw AS mw_before",
        "IF(replaced, amount, mw + nvl(amount, 0)) AS mw",
        "nvl(n_patches, 0) AS n_patches",
    )


def shortage_limits(
    block_energy: DataFrame,
    calendar: DataFrame,
    plants: DataFrame,
    buses: DataFrame,
    salt_plan: SaltPlan,
    shares: Mapping[str, float] = SHORTAGE_SHARES,
) -> DataFrame:
    """Compute power limits per unserved-energy unit and block, keeping the unit's ``seq`` and salt (``lane``)."""
    suffix_clauses = " ".join(
        f"WHEN endswith(plant, {literal(suffix)}) THEN {literal(share)}"
        for suffix, share in shares.items()
    )
    units = entities.deduplicate_plants(
        plants, "plant_type = 'F' AND plant_id IS NOT NULL"
    ).selectExpr(
        "case_id",
        "plant",
        "seq",
        "bus_id",
        f"CASE {suffix_clauses} ELSE 1D END AS share",
    )
    bus_names = entities.get_complete_buses(buses, "bus_id").select(
        "case_id", "bus_id", "bus"
    )
    mw_by_block = expr(
        "map_from_entries(collect_list(struct(block, mwh / n_demand_hours))) AS bus_mw"
    )
    demand = block_energy.groupBy("case_id", "bus").agg(mw_by_block)
    units_with_demand = lookup_join(
        lookup_join(units, bus_names, ["case_id", "bus_id"]),
        demand,
        ["case_id", "bus"],
        "left",
    )
    return (
        explode_blocks(salt_plan.fan_out(units_with_demand, calendar, "plant"))
        .selectExpr("*", "nvl(bus_mw[block] * share, 0) AS shed")
        .selectExpr(
            "case_id",
            "plant",
            "seq",
            "lane",
            "block",
            "label_month AS hydro_month",
            "0D AS p_min",
            f"{round_half_away('shed', 2)} AS p_max",
        )
    )
