"""Layouts of the stage, block, hour and scenario files. Field widths are defined by the simulator."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions import dates
from gridprep.functions.sql import literal
from gridprep.functions.text import (
    each,
    format_fixed,
    format_flag,
    gap,
    joined,
    left_align,
    single_quote,
    whole,
)
from gridprep.plans.calendars.stages import get_covered_days
from gridprep.plans.export.pages import (
    SectionLayout,
    TextFile,
    format_comment,
    text_file,
)

HOUR_INDEX_FILE = "hour_index.csv"
HOUR_INDEX_HEADER = "Año,Mes,Dia,Hora,Bloque"

_MONTH_AND_STAGE_EXPR = joined(whole("hydro_month", 6, 3), whole("stage", 6, 3))
_OPENINGS_LINE_EXPR = joined(
    _MONTH_AND_STAGE_EXPR,
    whole("size(openings)", 6, 2),
    each("openings", whole("item", 5, 2)),
)
_OPENING_BYTES_EXPR = "5L * size(openings)"


def build_stage_file(stage_calendar: DataFrame) -> TextFile:
    """Build the stage file: the stage count and 'H' (durations in hours), then one line per stage."""
    header = [
        format_comment("Stage durations"),
        format_comment("Stages"),
        joined(whole("n_rows", 8), gap(3), literal("'H'")),
        format_comment("Year Month Stage Snowmelt Hours  Discount    Label"),
    ]
    detail = joined(
        joined(gap(2), whole("hydro_year", 3, 3)),
        joined(gap(2), whole("hydro_month", 3, 3)),
        joined(gap(4), whole("stage", 3, 3)),
        joined(gap(5), format_flag("snowmelt")),
        joined(gap(6), whole("n_hours", 3)),
        joined(gap(4), format_fixed("discount", 8, 6)),
        joined(gap(4), single_quote("stage_label")),
    )
    return text_file(stage_calendar, header, [detail], ["stage"])


def build_block_file(block_catalog: DataFrame) -> TextFile:
    """Build the block file: the block count, then one line per block."""
    header = [
        format_comment("Block durations"),
        format_comment("Blocks"),
        whole("n_rows", 8),
        format_comment("Block  Stage    Hours   Year  Month    Label"),
    ]
    detail = joined(
        whole("block_index", 7, 3),
        whole("stage", 7, 3),
        whole("n_hours", 9, 3),
        whole("hydro_year", 7, 3),
        whole("nvl(hydro_month, 0)", 7, 3),
        gap(4),
        single_quote(left_align("block_label", 9)),
    )
    return text_file(block_catalog, header, [detail], ["block"])


def build_hour_index_file(calendar: DataFrame, energy_targets: DataFrame) -> TextFile:
    """Build the CSV that maps hours to blocks. A day's 24 records share one template, formatted once per stage."""
    record_exprs = (
        f"concat('DAY,{hour},', first_block - 1 + {dates.local_block('n_blocks', str(hour))})"
        for hour in dates.HOURS
    )
    stages = calendar.selectExpr(
        "*", rf"concat_ws('\n', {', '.join(record_exprs)}) AS records"
    )
    return text_file(
        get_covered_days(stages, energy_targets),
        header=[literal(HOUR_INDEX_HEADER)],
        detail=[
            "replace(records, 'DAY', concat(year(cal_date), ',', month(cal_date), ',', day(cal_date)))"
        ],
        order=["stage", "unix_date(cal_date)"],
        counts={"n_rows": str(len(dates.HOURS))},
    )


def build_scenario_file(scenario_index: DataFrame) -> TextFile:
    """Build the scenario file: one line per stage, listing the scenario of every simulation."""
    stages = scenario_index.groupBy("case_id", "stage", "hydro_month").agg(
        expr(
            "sort_array(collect_list(struct(simulation, scenario))).scenario AS scenarios"
        )
    )
    header = [
        format_comment("Scenario of each simulation"),
        format_comment("Simulations, stages"),
        joined(whole("n_sims", 8, 2), whole("n_stages", 8, 2)),
        format_comment("Month Stage  Scenarios"),
    ]
    detail = joined(_MONTH_AND_STAGE_EXPR, each("scenarios", whole("item", 5, 2)))
    counts = {
        "n_rows": "size(scenarios)",
        "n_sims": "IF(stage = 1, size(scenarios), 0)",
        "n_stages": "1",
    }
    return text_file(
        stages,
        header,
        [detail],
        ["stage"],
        counts=counts,
        line_bytes="5L * size(scenarios)",
    )


def build_opening_file(openings: DataFrame) -> TextFile:
    """Build the opening file: one section per simulation, with one line of openings per stage."""
    header = [
        format_comment("Openings of each simulation"),
        format_comment("Simulations, stages"),
        joined(whole("n_sections", 8, 2), whole("n_stages", 8, 2)),
    ]
    section_header = joined(
        format_comment("Month Stage Count  Openings of simulation "),
        whole("simulation", 2, 2),
    )
    section_layout = SectionLayout(
        [section_header], shown=["simulation", "lane"], rank="simulation"
    )
    counts = {"n_stages": "int(simulation = 1)"}
    return text_file(
        openings,
        header,
        [_OPENINGS_LINE_EXPR],
        ["stage"],
        section_layout,
        counts,
        line_bytes=_OPENING_BYTES_EXPR,
    )


def build_shared_opening_file(openings: DataFrame) -> TextFile:
    """Build the opening file shared by all simulations, with one line of openings per stage."""
    header = [
        format_comment("Openings shared by all simulations"),
        format_comment("Stages"),
        whole("n_rows", 8, 2),
        format_comment("Month Stage Count  Openings"),
    ]
    return text_file(
        openings,
        header,
        [_OPENINGS_LINE_EXPR],
        ["stage"],
        line_bytes=_OPENING_BYTES_EXPR,
    )
