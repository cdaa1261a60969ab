"""Case file definitions: the inputs of each file and how it is built for the given export options."""

from typing import NamedTuple

from gridprep.plans.calendars import stages
from gridprep.plans.catalogs import config
from gridprep.plans.demand import blocks
from gridprep.plans.export import (
    calendar_files,
    catalog_files,
    series_files,
    water_files,
)
from gridprep.plans.export.calendar_files import HOUR_INDEX_FILE
from gridprep.plans.export.options import DEFAULT_OPTIONS, ExportOptions
from gridprep.plans.export.pages import TextFile
from gridprep.plans.forecast.model import compute_stage_flows_for_mode
from gridprep.plans.outages import reservoirs
from gridprep.plans.scenarios import assignment
from gridprep.plans.sheets import registry
from gridprep.plans.sheets.settings import HAS_POSITIVE_COUNTS, HAS_VALID_COUNTS
from gridprep.plans.study import Study
from gridprep.plans.water import agreements, rules


class InputSource(NamedTuple):
    """An input table, optionally filtered to one ``sheet``."""

    table: str
    sheet: str | None = None


def _make_sheet_source(layout: registry.SheetLayout) -> InputSource:
    return InputSource("sheet_cells", layout.name)


STAGES, TARGETS, SHAPES, BUSES, LINES, PLANTS, INFLOWS, CURVES = map(
    InputSource,
    (
        "stages",
        "energy_targets",
        "load_shapes",
        "buses",
        "grid_lines",
        "plants",
        "inflows",
        "curve_segments",
    ),
)
_SCENARIO_SOURCES = (STAGES, _make_sheet_source(registry.SETTINGS))
_DEMAND_SOURCES = (STAGES, TARGETS, SHAPES, BUSES)

# Maps each file to every input it may read under any options. A file is rebuilt only when one of these changes.
# Each dict is written as one batch. The most expensive files are listed first so that they start first.
_FILE_INPUTS_BY_BATCH = (
    {
        "block_inflows.dat": (
            *_SCENARIO_SOURCES,
            INFLOWS,
            PLANTS,
            _make_sheet_source(registry.FLAGS),
        ),
        "block_demand.dat": (
            *_DEMAND_SOURCES,
            _make_sheet_source(registry.PROJECTS),
            _make_sheet_source(registry.CORRECTIONS),
        ),
        "simulation_openings.dat": _SCENARIO_SOURCES,
        HOUR_INDEX_FILE: (STAGES, TARGETS),
    },
    {
        "line_outage_blocks.dat": (
            *(STAGES, LINES, InputSource("line_outage_runs")),
            *(
                InputSource(table, "line")
                for table in ("date_overrides", "block_ranges")
            ),
        ),
        "stage_costs.dat": (STAGES, PLANTS, InputSource("date_overrides", "cost")),
        "reservoir_bounds.dat": (
            *(STAGES, PLANTS, CURVES, InputSource("reservoir_bound_runs")),
            InputSource("date_overrides", "reservoir"),
        ),
        "soft_minimums.dat": (
            STAGES,
            PLANTS,
            CURVES,
            InputSource("date_overrides", "soft"),
        ),
        "plant_outage_blocks.dat": (
            *_DEMAND_SOURCES,
            PLANTS,
            InputSource("block_ranges", "plant"),
        ),
    },
    {
        "plant_config.dat": (PLANTS, CURVES),
        "scenario_index.dat": _SCENARIO_SOURCES,
        "shared_openings.dat": _SCENARIO_SOURCES,
        "stage_calendar.dat": (STAGES,),
        "block_catalog.dat": (STAGES, TARGETS),
        "bus_list.dat": (BUSES,),
        "line_config.dat": (LINES,),
        "battery_config.dat": (
            _make_sheet_source(registry.BATTERIES),
            _make_sheet_source(registry.CORRECTIONS),
        ),
        "extraction_limits.dat": (_make_sheet_source(registry.EXTRACTIONS),),
        "spill_rules.dat": (_make_sheet_source(registry.SPILLS),),
        "efficiency_segments.dat": (_make_sheet_source(registry.EFFICIENCY), PLANTS),
        "seepage_curves.dat": (_make_sheet_source(registry.SEEPAGE), PLANTS),
        "power_curves.dat": (_make_sheet_source(registry.POWER_CURVES),),
        "agreement_a.dat": (_make_sheet_source(registry.AGREEMENT_A),),
        "agreement_b.dat": (_make_sheet_source(registry.AGREEMENT_B),),
    },
)
FILE_BATCHES = tuple(map(tuple, _FILE_INPUTS_BY_BATCH))
FILE_INPUTS = {
    name: sources for files in _FILE_INPUTS_BY_BATCH for name, sources in files.items()
}
ALL_FILES = tuple(FILE_INPUTS)

CATALOG_FILES = (
    "block_catalog.dat",
    "bus_list.dat",
    "line_config.dat",
    "battery_config.dat",
)
WATER_RULE_FILES = (
    "extraction_limits.dat",
    "spill_rules.dat",
    "efficiency_segments.dat",
    "seepage_curves.dat",
    "power_curves.dat",
)
# Written only for the cases that have rows.
OPTIONAL_FILES = (*WATER_RULE_FILES, "agreement_a.dat", "agreement_b.dat")
# Written for every case, even without rows.
REQUIRED_FILES = tuple(name for name in ALL_FILES if name not in OPTIONAL_FILES)


def get_dependent_files(table: str, sheet: str | None = None) -> list[str]:
    """Return the files that depend on the whole table, or on ``sheet`` if one is given."""
    return [name for name, sources in FILE_INPUTS.items() if (table, sheet) in sources]


class CaseFileBuilder:
    """Builds the ``TextFile`` for each case file, using the method named after the file's stem."""

    def __init__(self, study: Study, options: ExportOptions = DEFAULT_OPTIONS):
        self.study = study
        self.options = options

    def text_file(self, file_name: str) -> TextFile:
        """Build the ``TextFile`` for ``file_name``, which must be in ``ALL_FILES``."""
        if file_name not in ALL_FILES:
            raise ValueError(f"No such case file: {file_name}")
        return getattr(self, file_name.partition(".")[0])()

    def stage_calendar(self) -> TextFile:
        return calendar_files.build_stage_file(
            stages.stage_calendar(self.study.calendar)
        )

    def block_catalog(self) -> TextFile:
        catalog = stages.block_catalog(self.study.calendar, self.study.energy_targets)
        return calendar_files.build_block_file(catalog)

    def hour_index(self) -> TextFile:
        return calendar_files.build_hour_index_file(
            self.study.calendar, self.study.energy_targets
        )

    def bus_list(self) -> TextFile:
        return catalog_files.build_bus_file(config.bus_list(self.study.buses))

    def line_config(self) -> TextFile:
        return catalog_files.build_line_file(config.line_config(self.study.grid_lines))

    def plant_config(self) -> TextFile:
        study = self.study
        return catalog_files.build_plant_file(
            config.plant_config(study.plants, study.curves),
            config.build_reservoir_config(study.plants, study.curves),
            self.options.single_bus,
        )

    def battery_config(self) -> TextFile:
        return catalog_files.build_battery_file(config.battery_config(self.study.cells))

    def block_demand(self) -> TextFile:
        demand = self.study.block_demand
        if self.options.corrected_demand:
            demand = self.study.reusable(
                blocks.apply_corrections(demand, self.study.cells)
            )
        return series_files.build_demand_file(demand, self.study.buses)

    def block_inflows(self) -> TextFile:
        study = self.study
        flows = compute_stage_flows_for_mode(study, self.options.first_weeks_mode())
        return series_files.build_inflow_file(flows, study.settings)

    def stage_costs(self) -> TextFile:
        return series_files.build_cost_file(self.study.stage_costs, self.study.plants)

    def reservoir_bounds(self) -> TextFile:
        study = self.study
        return series_files.build_reservoir_file(study.run_bounds, study.plants)

    def soft_minimums(self) -> TextFile:
        study = self.study
        spans = reservoirs.get_soft_override_spans(study.date_overrides)
        return series_files.build_soft_minimum_file(
            study.soft_minimums, spans, study.plants, study.cases
        )

    def line_outage_blocks(self) -> TextFile:
        return series_files.build_line_outage_file(self.study.line_outage_blocks)

    def plant_outage_blocks(self) -> TextFile:
        study = self.study
        return series_files.build_plant_outage_file(
            study.plant_outage_blocks, study.shortage_limits
        )

    def scenario_index(self) -> TextFile:
        study = self.study
        scenario_rules = self.options.scenario_rules()
        usable_stages = assignment.usable_stages(
            study.calendar,
            study.settings,
            HAS_POSITIVE_COUNTS if scenario_rules.random_index else HAS_VALID_COUNTS,
        )
        return calendar_files.build_scenario_file(
            assignment.scenario_index(usable_stages, scenario_rules)
        )

    def simulation_openings(self) -> TextFile:
        openings = assignment.simulation_openings(
            self.study.usable_stages, self.options.scenario_rules()
        )
        return calendar_files.build_opening_file(openings)

    def shared_openings(self) -> TextFile:
        openings = assignment.shared_openings(
            self.study.usable_stages, self.options.scenario_rules()
        )
        return calendar_files.build_shared_opening_file(openings)

    def extraction_limits(self) -> TextFile:
        return water_files.build_extraction_file(
            rules.extraction_limits(self.study.cells)
        )

    def spill_rules(self) -> TextFile:
        return water_files.build_spill_file(rules.spill_rules(self.study.cells))

    def efficiency_segments(self) -> TextFile:
        segments = rules.efficiency_segments(self.study.cells, self.study.plants)
        return water_files.build_efficiency_file(segments)

    def seepage_curves(self) -> TextFile:
        curves = rules.seepage_curves(self.study.cells, self.study.plants)
        return water_files.build_seepage_file(curves)

    def power_curves(self) -> TextFile:
        return water_files.build_power_curve_file(rules.power_curves(self.study.cells))

    def agreement_a(self) -> TextFile:
        parameters = agreements.parse_first_agreement(self.study.cells)
        return water_files.build_first_agreement_file(parameters)

    def agreement_b(self) -> TextFile:
        parameters = agreements.parse_second_agreement(self.study.cells)
        return water_files.build_second_agreement_file(parameters)
