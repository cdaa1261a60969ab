"""Outages and deratings of transmission lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridprep.functions.numeric import round_half_away, weighted_mean
from gridprep.operators.joins import SaltPlan, lookup_join
from gridprep.operators.overlay import (
    NOMINAL_LAYER,
    resolve_effective_blocks,
    explode_block_bitmaps,
)
from gridprep.operators.runs import find_anchored_runs
from gridprep.plans.catalogs.entities import get_complete_lines
from gridprep.plans.outages.overrides import (
    filter_overridden_entities,
    get_sheet_overrides,
    aggregate_overrides_by_stage,
)
from gridprep.sources.workspace import materialize

# Limits are written with one decimal place, so differences below this many MW are ignored.
LIMIT_TOLERANCE = 0.05

LIMIT_COLUMNS = ("limit_ab", "limit_ba")

_LINE_KEYS = ["case_id", "line_name"]
_VALUE_COLUMNS = (*LIMIT_COLUMNS, "operative")


def line_stages(
    date_overrides: DataFrame,
    grid_lines: DataFrame,
    calendar: DataFrame,
    salt_plan: SaltPlan,
) -> DataFrame:
    """Return the limits, status and block range per stage for each line that has an override.

    Limits are averaged over the operative days only. A stage is operative if at least half of its
    days are.
    """
    overrides = get_sheet_overrides(date_overrides, "line")
    nominal = get_complete_lines(grid_lines).selectExpr(
        "case_id", "line_name AS entity", *_VALUE_COLUMNS
    )
    up_days = "IF(operative, n_days, 0)"
    stages = aggregate_overrides_by_stage(
        overrides,
        filter_overridden_entities(nominal, overrides),
        calendar,
        salt_plan,
        [
            f"int(sum({up_days})) AS up_days",
            *(
                f"nvl({weighted_mean(limit, up_days)}, 0) AS {limit}"
                for limit in LIMIT_COLUMNS
            ),
            f"2 * sum({up_days}) >= sum(n_days) AS operative",
            *(
                f"max({column}) FILTER (WHERE layer = {NOMINAL_LAYER}) AS nominal_{column}"
                for column in _VALUE_COLUMNS
            ),
        ],
    )
    is_changed = f"operative <> nominal_operative OR {_max_limit_diff_sql('', 'nominal_')} >= {LIMIT_TOLERANCE}D"
    return stages.selectExpr(
        "case_id",
        "entity AS line_name",
        "stage",
        "first_block",
        "last_block",
        "up_days",
        *_VALUE_COLUMNS,
        f"{is_changed} AS changed",
    )


def build_outage_runs(stages: DataFrame) -> DataFrame:
    """Compress ``line_stages`` into numbered block ranges. Only a changed stage starts a run; any may extend it."""

    def continues_run_sql(first: str, row: str) -> str:
        within_tolerance = (
            f"{_max_limit_diff_sql(f'{first}.', f'{row}.')} < {LIMIT_TOLERANCE}D"
        )
        return f"{first}.operative = {row}.operative AND {within_tolerance}"

    return find_anchored_runs(
        stages, _LINE_KEYS, "stage", continues_run_sql, opens="changed"
    ).selectExpr(
        *_LINE_KEYS,
        "run_no",
        "first.first_block",
        "last.last_block",
        *(
            f"IF(first.operative, first.{limit}, 0D) AS {limit}"
            for limit in LIMIT_COLUMNS
        ),
        "first.operative",
    )


def merge_outage_blocks(
    runs: DataFrame, block_ranges: DataFrame, grid_lines: DataFrame, cases: DataFrame
) -> DataFrame:
    """Merge the possibly edited output of ``build_outage_runs`` with the manual ranges, per block.

    The last manual range takes precedence, then the highest-numbered run. A manual value equal to the
    nominal one is dropped, unless it overrides a run. A line left without blocks keeps a placeholder
    row with block 0. ``catalog_seq`` is the line's position in the catalog, or null for unknown lines.

    Precedence is resolved on ranges and block bitmaps. Per-block rows are exploded last and never shuffled.
    """
    range_columns = ("first_block", "last_block")
    operative_expr = "operative IS TRUE AS operative"
    manual_ranges = block_ranges.filter("sheet = 'line'").selectExpr(
        "case_id",
        "entity",
        "1 AS layer",
        "seq",
        *range_columns,
        *LIMIT_COLUMNS,
        operative_expr,
    )
    limit_exprs = (f"IF(operative, {limit}, 0D)" for limit in LIMIT_COLUMNS)
    computed_ranges = runs.selectExpr(
        *_LINE_KEYS, "0", "run_no", *range_columns, *limit_exprs, operative_expr
    )
    ranges = lookup_join(
        manual_ranges.union(computed_ranges).filter("entity IS NOT NULL"),
        cases,
        ["case_id"],
        "left_semi",
    )
    nominal = get_complete_lines(grid_lines).selectExpr(
        "case_id",
        "line_name AS entity",
        "seq AS catalog_seq",
        *(f"{limit} AS nominal_{limit}" for limit in LIMIT_COLUMNS),
    )
    differs_from_nominal = f"NOT operative OR catalog_seq IS NULL OR {_max_limit_diff_sql('', 'nominal_')} > {LIMIT_TOLERANCE}D"
    flagged_ranges = lookup_join(
        ranges, nominal, ["case_id", "entity"], "left"
    ).selectExpr("*", f"{differs_from_nominal} AS departs")
    effective_bitmaps = resolve_effective_blocks(
        flagged_ranges, [*_VALUE_COLUMNS, "departs", "catalog_seq"]
    )
    masked_bitmaps = materialize(
        effective_bitmaps.withColumn("days", expr("IF(departs, days, days & base)"))
    )
    key_exprs = ("case_id", "entity AS line_name")
    blocks = explode_block_bitmaps(masked_bitmaps).selectExpr(
        *key_exprs,
        "block",
        *_VALUE_COLUMNS,
        "IF(layer = 0, 'computed', 'manual') AS origin",
        "catalog_seq",
    )
    lines_without_blocks = (
        masked_bitmaps.groupBy("case_id", "entity", "catalog_seq")
        .agg(F.max("days").alias("days"))
        .filter("days = 0")
    )
    return blocks.unionByName(
        lines_without_blocks.selectExpr(*key_exprs, "0 AS block", "catalog_seq"),
        allowMissingColumns=True,
    )


def _max_limit_diff_sql(left_prefix: str, right_prefix: str) -> str:
    """Return SQL for the largest absolute difference between two pairs of limits, rounded to remove float noise."""
    diffs = ", ".join(
        f"abs({left_prefix}{limit} - {right_prefix}{limit})" for limit in LIMIT_COLUMNS
    )
    return round_half_away(f"greatest({diffs})", 6)
