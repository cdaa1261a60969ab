"""Layouts of the optional water files. No lines are written for a case that has no rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from gridprep.functions.sql import literal, is_in, map_lookup
from gridprep.functions.text import (
    MISSING_TEXT,
    each,
    format_fixed_precise,
    gap,
    joined,
    left_align,
    plain,
    single_quote,
    format_shortest,
    whole,
)
from gridprep.plans.export.pages import (
    SectionLayout,
    TextFile,
    format_comment,
    text_file,
)
from gridprep.plans.water.agreements import FIRST_AGREEMENT, SECOND_AGREEMENT

_SEGMENT_LINE_EXPR = joined(
    left_align(format_fixed_precise("volume", 1, 1), 9),
    format_fixed_precise("slope", 15, 9),
    format_fixed_precise("intercept", 15, 9),
)

# In the first agreement, two tables follow a count parameter and are omitted when it is 0. The
# single forced flow is prefixed with its stage, which is always stage 1.
_COUNT_PARAMETER_BY_TABLE = {44: 42, 48: 46}
_ROW_PREFIXES = {48: " 1"}

# Text parameters of the second agreement that hold flags or mixed lists; all others hold names.
_UNQUOTED_TEXT_PARAMETERS = (25, 27, 35, 46, 51)


def _format_file_header(title: str, count_column: str = "n_rows") -> list[str]:
    return [format_comment(title), format_comment("Entries"), whole(count_column)]


def _format_name(column: str, n_spaces: int = 0) -> str:
    return joined(single_quote(f"nvl({column}, '{MISSING_TEXT}')"), gap(n_spaces))


def _format_labelled_fields(fields: Mapping[str, str]) -> list[str]:
    """Format each field on its own line, preceded by a comment line with its label."""
    return [
        line
        for label, field in fields.items()
        for line in (format_comment(label), field)
    ]


def _null_lines_unless(condition: str, lines: Sequence[str]) -> list[str]:
    return [f"IF({condition}, {line}, NULL)" for line in lines]


def _build_sheet_file(
    rows: DataFrame, title: str, fields: Mapping[str, str]
) -> TextFile:
    detail_lines = _format_labelled_fields(fields)
    return text_file(
        rows, _format_file_header(title), detail_lines, ["row_no"], optional=True
    )


def build_extraction_file(limits: DataFrame) -> TextFile:
    """Build the file listing each extraction's plant, maximum flow and downstream plant."""
    fields = {
        "Plant": _format_name("plant", 25),
        "Most extraction (m3/s)": plain("max_flow"),
        "Downstream plant": _format_name("downstream"),
    }
    return _build_sheet_file(limits, "Water extractions", fields)


def build_spill_file(rules: DataFrame) -> TextFile:
    """Build the file listing each reservoir's spill volume and cost."""
    fields = {
        "Reservoir": _format_name("plant"),
        "Spill volume (dam3)": plain("volume"),
        "Spill cost": plain("spill_cost"),
    }
    return _build_sheet_file(rules, "Reservoir spills", fields)


def build_efficiency_file(segments: DataFrame) -> TextFile:
    """Build the file listing each reservoir's mean efficiency and single linear segment.

    The header counts distinct plants, not rows.
    """
    scale_expr = "IF(scale_factor IS NULL, '      NAN', replace(format_string('%9.1E', scale_factor + 0D), '+'))"
    fields = {
        "Plant": _format_name("plant"),
        "Reservoir": _format_name("plant"),
        "Mean efficiency": plain("mean_eff"),
        "Segments": literal("1"),
        "Segment, volume, slope, intercept, scale": joined(
            literal("     1    "),
            format_fixed_precise("volume", 8, 6),
            format_fixed_precise("slope", 14, 8),
            format_fixed_precise("intercept", 13, 8),
            scale_expr,
        ),
    }
    plant_counts = (
        segments.select("case_id", "plant")
        .distinct()
        .groupBy("case_id")
        .agg(count("*").alias("n_plants"))
    )
    header = _format_file_header("Reservoir efficiencies", "n_plants")
    return text_file(
        segments,
        header,
        _format_labelled_fields(fields),
        ["row_no"],
        facts=plant_counts,
        optional=True,
    )


def build_seepage_file(curves: DataFrame) -> TextFile:
    """Build the file listing each reservoir's seepage segments and downstream plant, sorted by name."""
    before = {
        "Reservoir": _format_name("plant", 5),
        "Mean seepage": joined(plain("mean_seepage"), gap(9)),
        "Segments": whole("n_segments"),
    }
    segment_line = joined(whole("segment_nos[position]", 6), gap(5), _SEGMENT_LINE_EXPR)
    after = {"Downstream plant": _format_name("downstream")}
    return _build_curve_file(curves, "Reservoir seepage", before, segment_line, after)


def build_power_curve_file(curves: DataFrame) -> TextFile:
    """Build the file listing each plant's segments of maximum power versus volume, sorted by name."""
    before = {
        "Plant": _format_name("plant", 5),
        "Reservoir": _format_name("reservoir", 9),
        "Segments": whole("n_segments"),
    }
    return _build_curve_file(
        curves, "Maximum power by volume", before, _SEGMENT_LINE_EXPR, after={}
    )


def _build_curve_file(
    curves: DataFrame,
    title: str,
    before: Mapping[str, str],
    segment_line: str,
    after: Mapping[str, str],
) -> TextFile:
    segments = curves.selectExpr(
        "*", "posexplode(volumes) AS (position, volume)"
    ).selectExpr("*", "slopes[position] AS slope", "intercepts[position] AS intercept")
    detail_lines = [
        *_null_lines_unless(
            "position = 0",
            [
                *_format_labelled_fields(before),
                format_comment("Volume (hm3), slope, intercept"),
            ],
        ),
        segment_line,
        *_null_lines_unless(
            "position = size(volumes) - 1", _format_labelled_fields(after)
        ),
    ]
    return text_file(
        segments,
        _format_file_header(title),
        detail_lines,
        order=["position"],
        sections=SectionLayout(name="plant"),
        counts={"n_rows": "int(position = 0)"},
        optional=True,
    )


def build_first_agreement_file(parameters: DataFrame) -> TextFile:
    """Build the file listing the first agreement's parameters in order, each preceded by a comment."""
    table_size_expr = (
        "lag(get(numbers, 0)) OVER (PARTITION BY case_id ORDER BY param_no)"
    )
    rows = parameters.selectExpr(
        "*",
        "texts AS names",
        f"{is_in('param_no', FIRST_AGREEMENT.lists)} AS is_list",
        f"{is_in('param_no', _COUNT_PARAMETER_BY_TABLE.values())} AS opens_table",
        f"NOT {is_in('param_no', _COUNT_PARAMETER_BY_TABLE)} OR {table_size_expr} > 0 AS printed",
        f"nvl({map_lookup('param_no', _ROW_PREFIXES)}, '') AS prefix",
    )
    return _build_agreement_file(rows, "First irrigation agreement")


def build_second_agreement_file(parameters: DataFrame) -> TextFile:
    """Build the file listing the second agreement's parameters in order, each preceded by a comment."""
    names_expr = (
        f"IF({is_in('param_no', _UNQUOTED_TEXT_PARAMETERS)}, NULL, texts) AS names"
    )
    is_list = f"{is_in('param_no', SECOND_AGREEMENT.lists)} AS is_list"
    rows = parameters.selectExpr(
        "*",
        names_expr,
        is_list,
        "false AS opens_table",
        "true AS printed",
        "'' AS prefix",
    )
    return _build_agreement_file(rows, "Second irrigation agreement")


def _build_agreement_file(parameters: DataFrame, title: str) -> TextFile:
    """Build an agreement file from its parameters.

    Names are quoted, one per line. Other values share a line and are written at full precision.
    An empty list of names produces only its comment line.
    """
    unquoted_values = (
        f"nvl(texts, transform(numbers, number -> {format_shortest('number')}))"
    )
    values_line = joined(
        "prefix", each(unquoted_values, "concat(' ', nvl(item, 'nan'))")
    )
    is_first = "nvl(position, 0) = 0"
    detail_lines = [
        *_null_lines_unless("opens_table", [format_comment("Table by stage")]),
        *_null_lines_unless(
            is_first, [joined(format_comment("Parameter "), "param_no")]
        ),
        *_null_lines_unless(
            "printed AND NOT (is_list AND size(names) <=> 0)",
            [f"IF(names IS NULL, {values_line}, {single_quote('listed_name')})"],
        ),
    ]
    return text_file(
        parameters.selectExpr(
            "*", "posexplode_outer(names) AS (position, listed_name)"
        ),
        [format_comment(title)],
        detail_lines,
        order=["param_no", "position"],
        counts={"n_rows": f"int({is_first})"},
        optional=True,
    )
