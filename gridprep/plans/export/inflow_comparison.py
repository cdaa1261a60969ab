"""Parse inflow files into DataFrames, and compare two exports numerically rather than byte for byte.

Programs that round differently never write identical inflow files, so a tolerance separates rounding
noise from real differences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridprep.functions.sql import to_columns, literal
from gridprep.plans.export.flow_lines import FLOW_LINE_FORMAT
from gridprep.sources.case_folders import case_folder
from gridprep.sources.case_index import CaseIndex
from gridprep.sources.case_lines import SPLIT_SIZE_BYTES, read_case_lines
from gridprep.sources.filesystem import require_folder
from gridprep.sources.output import JobOutput
from gridprep.sources.workspace import materialize

INFLOW_FILE = "block_inflows.dat"
COMPARISON_SIDES = ("actual", "expected")

_PLANT_KEYS = ["case_id", "plant"]


def read_inflow_files(
    spark: SparkSession,
    root: str,
    file_name: str = INFLOW_FILE,
    range_bytes: int = SPLIT_SIZE_BYTES,
) -> DataFrame:
    """Read every case's inflow file, returning one row per flow line, plant heading and unparseable line.

    Rows have ``case_id``, ``line_no``, ``plant``, ``block``, ``hydro_month`` and exact decimal ``flows``, with nan
    read as null. Headings and unparseable lines have no block or flows; the latter keep their text in ``unreadable``.
    """
    is_count_line = r"IF(has_heading, line_text RLIKE r'^ *\d+ *$', line_text RLIKE r'^ *\d+ +-?\d+ *$')"
    return (
        read_case_lines(spark, root, file_name, "'", range_bytes, FLOW_LINE_FORMAT)
        .filter(f"(line_in_section = 1 AND {is_count_line}) IS NOT TRUE")
        .selectExpr(
            "case_id",
            "line_no",
            "plant",
            "block",
            "hydro_month",
            "flows",
            "IF(line_in_section = 0 AND plant IS NOT NULL, NULL, line_text) AS unreadable",
        )
    )


def compare_inflow_files(
    spark: SparkSession,
    actual: str,
    expected: str,
    allowed_hundredths: int = 1,
    out_dir: str | None = None,
    file_name: str = INFLOW_FILE,
) -> DataFrame:
    """Compare the inflow files of two export directories, returning one row per case and plant found in either.

    Flows are matched by plant name, block and position in the line. A pair differs if exactly one value is nan, or if
    the values are more than ``allowed_hundredths`` apart. ``status`` is 'actual_only' or 'expected_only' for a plant
    found on one side only, 'agrees' if every flow is matched and no pair differs, and 'differs' otherwise. If a plant
    has duplicate blocks, only the first occurrence is matched.

    Writes the ``actual_flows``, ``expected_flows`` and ``differing_flows`` tables to ``out_dir``, along with a report
    of unparseable lines. Those lines do not fail the job.
    """
    roots = dict(
        zip(
            COMPARISON_SIDES,
            (require_folder(spark, root) for root in (actual, expected)),
            strict=True,
        )
    )
    output = JobOutput(spark, out_dir)
    actual_lines, expected_lines = (
        read_inflow_files(spark, root, file_name).withColumn("tree", lit(side))
        for side, root in roots.items()
    )
    lines = materialize(actual_lines.union(expected_lines))
    cases = DataFrame.union(
        *(CaseIndex(root).case_ids(spark) for root in roots.values())
    )
    path_prefixes = literal(
        {side: case_folder(root, "") for side, root in roots.items()}
    )
    path_expr = (
        f"concat({path_prefixes}[tree], case_id, '/', {literal(file_name)}) AS path"
    )
    unparseable_lines = lines.filter("unreadable IS NOT NULL").selectExpr(
        "case_id", path_expr, "line_no", "unreadable AS line_text"
    )
    output.report("unreadable_lines", unparseable_lines)

    parsed_lines = lines.filter("unreadable IS NULL")
    for side in COMPARISON_SIDES:
        flows = parsed_lines.filter(f"tree = '{side}' AND block IS NOT NULL")
        output.replace_cases(
            f"{side}_flows",
            flows.select(*_PLANT_KEYS, "block", "hydro_month", "flows"),
            cases,
        )
    block_diffs = materialize(_compare_block_flows(parsed_lines, allowed_hundredths))
    output.replace_cases(
        "differing_flows",
        block_diffs.selectExpr(*_PLANT_KEYS, "block", "inline(differing)"),
        cases,
    )
    return _summarize_by_plant(block_diffs)


def _compare_block_flows(lines: DataFrame, allowed_hundredths: int) -> DataFrame:
    """Return each side's flow count (null if it has no line) and the ``differing`` pairs, per plant and block."""
    first_flows = (
        f"min_by(flows, line_no) FILTER (WHERE tree = '{side}') AS {side}"
        for side in COMPARISON_SIDES
    )
    flow_counts = (
        f"sum(size(flows)) FILTER (WHERE tree = '{side}') AS n_{side}"
        for side in COMPARISON_SIDES
    )
    pairs = """transform(slice(actual, 1, size(expected)),
        (flow, i) -> struct(i + 1 AS position, flow AS actual, expected[i] AS expected))"""
    n_paired_flows = "IF(size(actual) = size(expected), 2 * size(actual), 0)"
    pair_differs = f"""pair.actual IS DISTINCT FROM pair.expected
        AND nvl(100 * abs(pair.actual - pair.expected) > {allowed_hundredths:d}, true)"""
    # Null check: absolute differences are never negative, so array_contains is false, or null if any is null.
    all_close = (
        f"max_hundredths <= {allowed_hundredths:d} AND NOT array_contains(gaps, -1)"
    )
    return (
        # A block's lines come from different exports, so partial aggregation before the shuffle would not help.
        lines.repartition(*_PLANT_KEYS, "block")
        .groupBy(*_PLANT_KEYS, "block")
        .agg(*to_columns(*first_flows, *flow_counts))
        .selectExpr("*", "zip_with(actual, expected, (a, e) -> abs(a - e)) AS gaps")
        .selectExpr("*", "bigint(100 * array_max(gaps)) AS max_hundredths")
        .selectExpr(
            "* EXCEPT (actual, expected, gaps)",
            f"nvl(n_actual, 0) + nvl(n_expected, 0) = {n_paired_flows} AS is_paired",
            f"IF({all_close} OR actual = expected, NULL, filter({pairs}, pair -> {pair_differs})) AS differing",
        )
    )


def _summarize_by_plant(block_diffs: DataFrame) -> DataFrame:
    status = """CASE WHEN count(n_expected) = 0 THEN 'actual_only' WHEN count(n_actual) = 0 THEN 'expected_only'
        WHEN bool_and(is_paired) AND count_if(size(differing) > 0) = 0 THEN 'agrees' ELSE 'differs' END"""
    return block_diffs.groupBy(*_PLANT_KEYS).agg(
        *to_columns(
            f"{status} AS status",
            *(f"nvl(sum(n_{side}), 0) AS n_{side}" for side in COMPARISON_SIDES),
            "nvl(sum(size(differing)), 0) AS n_different",
            "min(block) FILTER (WHERE size(differing) > 0) AS first_block",
            "max(max_hundredths) AS max_hundredths",
        )
    )
