"""Layouts of the time series files, which have one section per bus, plant or line.

Field widths are dictated by the simulator's input format.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trim

from gridprep.functions.sql import literal
from gridprep.functions.text import (
    each,
    format_fixed_precise,
    format_fixed,
    format_flag,
    gap,
    joined,
    single_quote,
    spreadsheet_sort_key,
    whole,
)
from gridprep.operators.joins import lookup_join
from gridprep.plans.catalogs.entities import IS_RESERVOIR, deduplicate_plants
from gridprep.plans.export.pages import (
    SectionLayout,
    TextFile,
    format_comment,
    text_file,
)

_ROW_COUNT_EXPR = whole("n_printed", 6, 2)


def _format_file_header(title: str, count_label: str) -> list[str]:
    return [
        format_comment(title),
        format_comment(count_label),
        joined(gap(1), whole("n_sections"), gap(1)),
    ]


def _format_section_heading(
    name_col: str, count_expr: str, column_labels: str
) -> list[str]:
    return [
        format_comment("Name"),
        single_quote(name_col),
        format_comment("Rows"),
        count_expr,
        format_comment(column_labels),
    ]


def _with_catalog_seq(df: DataFrame, catalog: DataFrame, name_col: str) -> DataFrame:
    return df.join(
        catalog.select("case_id", name_col, "seq"), ["case_id", name_col], "left"
    )


def build_demand_file(demand: DataFrame, buses: DataFrame) -> TextFile:
    """Build the file of demand by bus and block. Catalog buses without demand come last, with a count of 0."""
    catalog_buses = buses.filter("bus IS NOT NULL")
    demand_buses = demand.groupBy("case_id", "bus").agg(
        F.max("block").alias("last_block")
    )
    no_demand_buses = (
        catalog_buses.groupBy("case_id", "bus")
        .agg(F.min("seq").alias("seq"))
        .join(demand_buses, ["case_id", "bus"], "left_anti")
    )
    last_blocks = demand_buses.groupBy("case_id").agg(
        F.max("last_block").alias("last_block")
    )
    bus_counts = catalog_buses.groupBy("case_id").agg(count("*").alias("n_buses"))
    *heading, column_labels = _format_section_heading(
        "bus", "IF(n_printed > 0, string(last_block), ' 0 ')", "Month Block  Demand"
    )
    detail = joined(
        whole("nvl(hydro_month, 0)", 5, 2),
        whole("block", 7, 3),
        format_fixed("mw", 10, 2),
    )
    return text_file(
        demand.unionByName(no_demand_buses, allowMissingColumns=True),
        header=[
            format_comment("Demand per bus"),
            format_comment("Buses"),
            whole("n_buses"),
        ],
        detail=[f"IF(block IS NULL, NULL, {detail})"],
        order=["block"],
        sections=SectionLayout(
            [*heading, f"IF(n_printed > 0, {column_labels}, NULL)"],
            shown=["bus"],
            part="IF(block IS NULL, 1, 0)",
            rank="nvl(bus_rank, seq)",
        ),
        counts={"n_rows": "int(block IS NOT NULL)"},
        facts=last_blocks.join(bus_counts, "case_id", "full"),
    )


def build_inflow_file(stage_flows: DataFrame, settings: DataFrame) -> TextFile:
    """Build the file of inflows by plant and block, with all scenarios on one line.

    Each stage's flows are formatted and stored only once.
    """
    header = [
        format_comment("Inflows per block"),
        format_comment("Plants, scenarios"),
        joined(whole("n_sections", 5), gap(41), whole("n_scenarios")),
    ]
    heading = _format_section_heading(
        "plant", whole("n_printed", 3, 3), "Month Block  Flows"
    )
    line_prefix = joined(
        gap(2), whole("hydro_month", 3, 3), gap(5), whole("block", 3, 3)
    )
    return text_file(
        stage_flows,
        header,
        detail=f"transform(sequence(first_block, last_block), block -> {line_prefix})",
        ending=each("flows", format_fixed("item", 8, 2)),
        order=["first_block"],
        sections=SectionLayout(
            heading, shown=["plant", "lane"], rank="seq", name="plant"
        ),
        counts={"n_rows": "n_blocks", "n_printed": "n_blocks"},
        facts=settings.select("case_id", "n_scenarios"),
        line_bytes="8L * size(scenarios)",
    )


def build_cost_file(stage_costs: DataFrame, plants: DataFrame) -> TextFile:
    """Build the file of variable costs by plant and stage, with plants in catalog order."""
    costs_with_seq = _with_catalog_seq(stage_costs, deduplicate_plants(plants), "plant")
    detail = joined(
        whole("hydro_month", 5, 2),
        whole("stage", 8, 3),
        format_fixed("unit_cost", 10, 1, zero_fill=5),
    )
    sections = SectionLayout(
        _format_section_heading("plant", _ROW_COUNT_EXPR, "Month Stage  Cost"),
        ["plant"],
        rank="seq",
    )
    return text_file(
        costs_with_seq,
        _format_file_header("Variable costs", "Plants"),
        [detail],
        ["stage"],
        sections,
    )


def build_reservoir_file(bounds: DataFrame, plants: DataFrame) -> TextFile:
    """Build the file of volume bounds by reservoir and stage, with reservoirs in catalog order."""
    bounds_with_seq = _with_catalog_seq(
        bounds, deduplicate_plants(plants, IS_RESERVOIR), "plant"
    )
    detail = joined(
        whole("hydro_month", 7, 2),
        whole("stage", 8, 3),
        format_fixed_precise("vol_min", 11, 7),
        format_fixed_precise("vol_max", 11, 7),
    )
    heading = _format_section_heading(
        "plant", whole("n_printed", 6), "Month   Stage    Minimum    Maximum"
    )
    header = _format_file_header("Reservoir bounds", "Reservoirs")
    return text_file(
        bounds_with_seq,
        header,
        [detail],
        ["stage"],
        SectionLayout(heading, ["plant"], rank="seq"),
    )


def build_soft_minimum_file(
    minimums: DataFrame, override_spans: DataFrame, plants: DataFrame, cases: DataFrame
) -> TextFile:
    """Build the file of soft minimums by reservoir and stage, with reservoirs in catalog order.

    Reservoirs whose ``override_spans`` end before their case starts come last, in sheet order.
    """
    expired_spans = lookup_join(override_spans, cases, ["case_id"]).filter(
        "latest_end < case_start"
    )
    catalog = deduplicate_plants(
        plants.withColumn("plant", trim("plant")), IS_RESERVOIR
    )
    detail = joined(
        whole("stage", 8, 3),
        format_fixed_precise("vol_min", 11, 7),
        format_fixed_precise("penalty", 11, 4),
    )
    heading = _format_section_heading(
        "plant", _ROW_COUNT_EXPR, " Stage    Minimum    Penalty"
    )
    return text_file(
        _with_catalog_seq(minimums, catalog, "plant").join(
            expired_spans, ["case_id", "plant"], "left"
        ),
        header=[
            format_comment("Soft reservoir minimums"),
            format_comment("Reservoirs"),
            joined(whole("n_sections", 2), gap(1)),
        ],
        detail=[f"IF(stage = 0, NULL, {detail})"],
        order=["stage"],
        sections=SectionLayout(
            heading,
            ["plant"],
            part="nvl2(first_override, 1, 0)",
            rank="nvl(first_override, seq)",
        ),
    )


def build_line_outage_file(outage_blocks: DataFrame) -> TextFile:
    """Build the file of limits by line and block: catalog lines in catalog order, then unmatched lines by name."""
    detail = joined(
        whole("block", 6, 3),
        format_fixed("limit_ab", 18, 1),
        format_fixed("limit_ba", 11, 1),
        format_flag("operative", 10),
    )
    return text_file(
        outage_blocks,
        header=_format_file_header("Line outages", "Lines"),
        detail=[f"IF(origin IS NULL, NULL, {detail})"],
        order=["block"],
        sections=SectionLayout(
            _format_section_heading(
                "line_name",
                _ROW_COUNT_EXPR,
                "Block        Limit A-B  Limit B-A Operative",
            ),
            shown=["line_name"],
            part="IF(catalog_seq IS NULL, 1, 0)",
            rank="catalog_seq",
            name="line_name",
        ),
    )


def build_plant_outage_file(outage_blocks: DataFrame, shortage: DataFrame) -> TextFile:
    """Build the file of power limits: plants in spreadsheet name order, then unserved-energy units in catalog order."""

    def format_line(month_width: int, *power_fields: str) -> str:
        month = whole("nvl(hydro_month, 0)", month_width, 2)
        return joined(month, whole("block", 9, 3), gap(8), literal("1"), *power_fields)

    plant_rows = outage_blocks.selectExpr(
        "case_id",
        "plant",
        "pass_no",
        "block",
        "seq",
        "false AS is_unit",
        f"{format_line(7, format_fixed('p_min', 9, 2), format_fixed('p_max', 9, 2))} AS text",
    )
    unit_max_expr = (
        f"IF(total > 0, {format_fixed('p_max', 9, 2)}, {format_fixed('p_max', 9, 1)})"
    )
    unit_rows = shortage.selectExpr(
        "*", "sum(rint(100 * p_max)) OVER (PARTITION BY case_id, lane, plant) AS total"
    ).selectExpr(
        "case_id",
        "plant",
        "1 AS pass_no",
        "block",
        "seq",
        "true AS is_unit",
        f"{format_line(5, format_fixed('p_min', 9, 1), unit_max_expr)} AS text",
    )
    count_expr = joined(_ROW_COUNT_EXPR, gap(17), literal("01"))
    sections = SectionLayout(
        _format_section_heading(
            "plant", count_expr, "Month    Block Interval  Minimum  Maximum"
        ),
        shown=["plant"],
        part="int(is_unit)",
        rank="IF(is_unit, seq, 0)",
    )
    header = _format_file_header("Plant outages", "Plants")
    # Pack pass and block into one sort key so that a page never spans more than one pass.
    order = ["shiftleft(bigint(pass_no), 33) + block", "seq"]
    file = text_file(
        plant_rows.unionByName(unit_rows), header, ["text"], order, sections
    )
    # The name sort key is expensive, so compute it per page rather than per line.
    name_sort_key = expr(f"IF(part = 0, {spreadsheet_sort_key('plant')}, name)")
    return TextFile(file.body.withColumn("name", name_sort_key), file.frame)
