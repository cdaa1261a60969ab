"""Input tables for a set of cases, and the intermediate results shared across jobs."""

import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession

from gridprep.functions.sql import is_in
from gridprep.operators.joins import SaltPlan, plan_salting
from gridprep.plans.calendars import stages
from gridprep.plans.curves.evaluation import CurveLookup
from gridprep.plans.demand import blocks, model, shapes
from gridprep.plans.outages import costs, lines, names, plants, reservoirs
from gridprep.plans.scenarios import assignment
from gridprep.plans.sheets import registry, settings
from gridprep.sources.schemas import RUN_SCHEMAS, SCHEMAS
from gridprep.sources.tables import read_table
from gridprep.sources.workspace import materialize

# Tables whose Study attribute name differs from the table name.
_TABLE_ATTRIBUTES = {
    "stages": "stage_sheet",
    "sheet_cells": "cells",
    "reservoir_readings": "readings",
}


def _locked_cached_property(build: Callable[["Study"], object]) -> property:
    """Create a thread-safe cached property that is computed once, on first access."""

    @wraps(build)
    def getter(study: "Study") -> object:
        with study.locks[build]:
            if build not in study.built:
                study.built[build] = build(study)
            return study.built[build]

    return property(getter)


def _table(name: str) -> property:
    return _locked_cached_property(
        lambda study: study.given_or(
            name, lambda: read_table(study.spark, study.folder, name)
        )
    )


class Study:
    """A folder of input tables, each loaded lazily when a job needs it.

    A single job is best optimized as one query plan. If ``shared`` is true, results that feed
    multiple outputs are checkpointed instead, so an export computes each of them only once.

    Tables in ``given`` override those in the folder, or the computed ``reservoir_bound_runs``
    and ``line_outage_runs``. The ``alter`` transform is applied to each of these tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shared: bool = False,
        given: Mapping[str, DataFrame] | None = None,
        alter: Callable[[str, DataFrame], DataFrame] = lambda _, table: table,
    ):
        if unknown := set(given or ()) - {*SCHEMAS, *RUN_SCHEMAS}:
            raise ValueError(f"No such tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = folder
        self.shared = shared
        self.given = dict(given or {})
        self.alter = alter
        self.built = {}
        self.locks = defaultdict(threading.Lock)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` if the study is shared; otherwise return it unchanged."""
        return materialize(df) if self.shared else df

    def given_or(
        self, name: str, default_factory: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return ``given[name]``, falling back to ``default_factory()``, with ``alter`` applied."""
        return self.alter(
            name, self.given[name] if name in self.given else default_factory()
        )

    def altered(self, transform: Callable[[str, DataFrame], DataFrame]) -> "Study":
        """Return a new study that also applies ``transform(name, table)`` to each table."""
        return Study(
            self.spark,
            self.folder,
            self.shared,
            self.given,
            lambda name, table: transform(name, self.alter(name, table)),
        )

    def narrowed(self, case_filter: Callable[[DataFrame], DataFrame]) -> "Study":
        """Return a new study with ``case_filter`` applied to every table that has a ``case_id`` column."""
        return self.altered(
            lambda _, table: case_filter(table) if "case_id" in table.columns else table
        )

    def table(self, name: str) -> DataFrame:
        """Return one of the study's input tables or run tables by name."""
        return getattr(self, _TABLE_ATTRIBUTES.get(name, name))

    def lanes(self, table: DataFrame) -> SaltPlan:
        """Return a salt plan for work that scales with a case's row count in ``table`` and its stage count."""
        return plan_salting(table, self.stage_sheet)

    stage_sheet = _table("stages")
    energy_targets = _table("energy_targets")
    load_shapes = _table("load_shapes")
    buses = _table("buses")
    grid_lines = _table("grid_lines")
    plants = _table("plants")
    date_overrides = _table("date_overrides")
    block_ranges = _table("block_ranges")
    inflows = _table("inflows")
    cells = _table("sheet_cells")
    curve_segments = _table("curve_segments")
    readings = _table("reservoir_readings")

    # Calendar and settings

    @_locked_cached_property
    def calendar(self) -> DataFrame:
        return self.reusable(stages.build_stage_calendar(self.stage_sheet))

    @_locked_cached_property
    def cases(self) -> DataFrame:
        return stages.get_calendar_cases(self.calendar)

    @_locked_cached_property
    def rejected_cases(self) -> DataFrame:
        return stages.rejected_cases(self.stage_sheet)

    @_locked_cached_property
    def settings(self) -> DataFrame:
        return self.reusable(settings.extract_scenario_settings(self.cells))

    @_locked_cached_property
    def usable_stages(self) -> DataFrame:
        return assignment.usable_stages(self.calendar, self.settings)

    @_locked_cached_property
    def unusable_settings(self) -> DataFrame:
        return settings.unusable_settings(self.cases, self.settings)

    @_locked_cached_property
    def flags(self) -> DataFrame:
        return settings.extract_forecast_flags(self.cells)

    @_locked_cached_property
    def curves(self) -> CurveLookup:
        return CurveLookup(self.curve_segments, shared=self.shared)

    @_locked_cached_property
    def flow_lanes(self) -> SaltPlan:
        return self.lanes(self.inflows)

    # Demand

    @_locked_cached_property
    def shape_rows(self) -> DataFrame:
        return materialize(shapes.shape_rows(self.load_shapes))

    @_locked_cached_property
    def load_model(self) -> model.LoadModel:
        return model.load_model(
            shapes.get_bus_shapes(self.shape_rows),
            self.energy_targets,
            self.lanes(self.load_shapes),
        )

    @_locked_cached_property
    def bus_block_mw(self) -> DataFrame:
        project_cells = self.cells.filter(is_in("sheet", registry.PROJECTS.sheet_names))
        project_loads = blocks.compute_project_loads(
            project_cells, self.calendar, self.lanes(project_cells)
        )
        bus_ranks = shapes.rank_demand_buses(self.shape_rows)
        return self.reusable(
            blocks.bus_block_mw(
                self.load_model, self.calendar, project_loads, bus_ranks
            )
        )

    @_locked_cached_property
    def block_demand(self) -> DataFrame:
        return blocks.block_demand(self.bus_block_mw)

    @_locked_cached_property
    def shortage_limits(self) -> DataFrame:
        energy = (
            self.bus_block_mw
            if self.shared
            else model.compute_block_energy(self.load_model, self.calendar)
        )
        return blocks.shortage_limits(
            energy, self.calendar, self.plants, self.buses, self.lanes(self.plants)
        )

    # Overrides

    @_locked_cached_property
    def checked_names(self) -> DataFrame:
        override_refs = names.get_name_references(self.date_overrides, "date_overrides")
        range_refs = names.get_name_references(self.block_ranges, "block_ranges")
        catalog = names.get_plant_catalog_entries(self.plants).union(
            names.get_line_catalog_entries(self.grid_lines)
        )
        return names.checked_names(override_refs.union(range_refs), catalog)

    def unknown_names(self, sheets: Collection[tuple[str, str]]) -> DataFrame:
        """Return the unknown ``checked_names`` for the given (table, sheet) pairs, reading only the required inputs."""
        sheets_by_table = {
            table: [sheet for sheet_table, sheet in sheets if sheet_table == table]
            for table, _ in sheets
        }
        references = (
            names.get_name_references(
                self.table(table).filter(is_in("sheet", sheet_names)), table
            )
            for table, sheet_names in sheets_by_table.items()
        )
        catalogs = (
            (
                names.get_line_catalog_entries(self.grid_lines)
                if is_line_sheet
                else names.get_plant_catalog_entries(self.plants)
            )
            for is_line_sheet in {sheet == "line" for _, sheet in sheets}
        )
        return names.checked_names(
            reduce(DataFrame.union, references), reduce(DataFrame.union, catalogs)
        ).filter(names.IS_UNKNOWN)

    def override_lanes(self, sheet: str) -> SaltPlan:
        """Return the salt plan for one sheet's date overrides."""
        return self.lanes(self.date_overrides.filter(is_in("sheet", [sheet])))

    @_locked_cached_property
    def stage_costs(self) -> DataFrame:
        horizon = stages.build_stage_calendar(self.stage_sheet, keep_blockless=True)
        return costs.stage_costs(
            self.date_overrides, self.plants, horizon, self.override_lanes("cost")
        )

    @_locked_cached_property
    def reservoir_lanes(self) -> SaltPlan:
        return self.override_lanes("reservoir")

    @_locked_cached_property
    def reservoir_bounds(self) -> DataFrame:
        return reservoirs.reservoir_bounds(
            self.date_overrides,
            self.plants,
            self.calendar,
            self.curves,
            self.reservoir_lanes,
        )

    @_locked_cached_property
    def reservoir_bound_runs(self) -> DataFrame:
        return self.given_or(
            "reservoir_bound_runs",
            lambda: reservoirs.build_bound_runs(self.reservoir_bounds),
        )

    @_locked_cached_property
    def run_bounds(self) -> DataFrame:
        runs = self.reservoir_bound_runs
        salt_plan = (
            self.lanes(runs)
            if "reservoir_bound_runs" in self.given
            else self.reservoir_lanes
        )
        return reservoirs.expand_bound_runs(runs, self.calendar, salt_plan)

    @_locked_cached_property
    def soft_minimums(self) -> DataFrame:
        salt_plan = self.override_lanes("soft")
        return reservoirs.soft_minimums(
            self.date_overrides, self.plants, self.calendar, self.curves, salt_plan
        )

    @_locked_cached_property
    def line_stages(self) -> DataFrame:
        return lines.line_stages(
            self.date_overrides,
            self.grid_lines,
            self.calendar,
            self.override_lanes("line"),
        )

    @_locked_cached_property
    def line_outage_runs(self) -> DataFrame:
        return self.given_or(
            "line_outage_runs", lambda: lines.build_outage_runs(self.line_stages)
        )

    @_locked_cached_property
    def line_outage_blocks(self) -> DataFrame:
        return lines.merge_outage_blocks(
            self.line_outage_runs, self.block_ranges, self.grid_lines, self.cases
        )

    @_locked_cached_property
    def plant_outage_ranges(self) -> DataFrame:
        return plants.get_outage_ranges(self.block_ranges, self.plants)

    @_locked_cached_property
    def plant_outage_blocks(self) -> DataFrame:
        return plants.explode_outage_blocks(
            self.plant_outage_ranges,
            self.calendar,
            plants.plan_outage_salting(self.block_ranges),
        )

    @_locked_cached_property
    def daily_limits(self) -> DataFrame:
        range_case_ids = self.plants.select("case_id").union(
            self.date_overrides.select("case_id")
        )
        return plants.daily_limits(
            self.date_overrides, self.plants, self.calendar, self.lanes(range_case_ids)
        )
