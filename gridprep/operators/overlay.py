"""Resolve overlapping day or block ranges (last write wins) without exploding to one row per day or block.

Days are encoded as bitmaps over fixed-size windows: ``origin`` is the window's first day, in days
since the Unix epoch, and bit i of ``days`` represents day i of the window. A range takes one row per
window it overlaps, and its effective days are its own bits minus those of all higher-priority ranges.
Block numbers use the same encoding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, collect_list, expr, sort_array, struct

from gridprep.functions.sql import to_columns, literal
from gridprep.operators.joins import SaltPlan, spread
from gridprep.operators.ranges import split_ranges

# Largest window size for which 1 << WINDOW_DAYS fits in a signed 64-bit integer.
WINDOW_DAYS = 62
NOMINAL_LAYER = 0

_RANGE_COLUMNS = ("case_id", "entity", "layer", "seq", "start_date", "end_date")


def build_day_bitmaps(
    ranges: DataFrame, start_col: str, end_col: str, label_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert inclusive date ranges to day bitmaps, keeping ``case_id`` and ``label_cols``."""
    return _ranges_to_bitmaps(
        ranges, f"unix_date({start_col})", f"unix_date({end_col})", label_cols
    )


def build_distinct_day_bitmaps(
    ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return the union of each case's date ranges as one bitmap per window."""
    bitmaps = build_day_bitmaps(ranges, start_col, end_col)
    return bitmaps.groupBy("case_id", "origin").agg(bit_or("days").alias("days"))


def each_day(sets: DataFrame) -> DataFrame:
    """Explode day bitmaps into one row per ``cal_date``."""
    return _explode_set_bits(sets).selectExpr(
        "* EXCEPT (origin, days, bit)", "date_from_unix_date(origin + bit) AS cal_date"
    )


def union_with_nominal(overrides: DataFrame, nominal: DataFrame) -> DataFrame:
    """Append each entity's ``nominal`` row as a lowest-priority range covering all dates.

    Columns missing from either side are filled with nulls.
    """
    default_ranges = nominal.selectExpr(
        "*",
        f"{NOMINAL_LAYER} AS layer",
        "0L AS seq",
        "DATE '0001-01-01' AS start_date",
        "DATE '9999-12-31' AS end_date",
    )
    return overrides.unionByName(default_ranges, allowMissingColumns=True)


def join_horizon_bitmaps(
    ranges: DataFrame,
    first_day: str,
    last_day: str,
    horizon: DataFrame,
    salt_plan: SaltPlan,
) -> DataFrame:
    """Join each range to its case's ``horizon`` bitmaps in the windows that the range overlaps.

    The bounds are day numbers, and the join is salted on ``seq``. Each case's bitmaps are indexed by
    window, so a range is clamped to the horizon and reads its matches as a slice without scanning the rest.
    """
    binary_search_steps = literal(1 << bit for bit in reversed(range(24)))
    lower_bound_expr = f"aggregate({binary_search_steps}, 0, (n, step) -> IF(get(sets, n + step - 1).origin < origin, n + step, n))"
    origins_expr = f"sequence(sets[0].origin, element_at(sets, -1).origin + {WINDOW_DAYS}, {WINDOW_DAYS})"
    label_cols = [
        column for column in horizon.columns if column not in ("case_id", "origin")
    ]
    horizon_index = (
        horizon.groupBy("case_id")
        .agg(sort_array(collect_list(struct("origin", *label_cols))).alias("sets"))
        .selectExpr(
            "*",
            "sets[0].origin AS opening",
            f"transform({origins_expr}, origin -> {lower_bound_expr}) AS cuts",
        )
    )

    def build_offset_expr(day: str) -> str:
        return f"cuts[int(least(greatest({day} - opening, 0) div {WINDOW_DAYS}, size(cuts) - 1))]"

    start_offset = build_offset_expr(first_day)
    end_offset = build_offset_expr(f"{last_day} + {WINDOW_DAYS}")
    return salt_plan.fan_out(
        ranges.filter(f"{first_day} <= {last_day}"), horizon_index, "seq"
    ).selectExpr(
        *ranges.columns,
        f"inline(slice(sets, {start_offset} + 1, {end_offset} - {start_offset}))",
    )


def resolve_effective_days(
    ranges: DataFrame,
    horizon: DataFrame,
    salt_plan: SaltPlan,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Compute the days on which each range is effective, for each ``horizon`` bitmap.

    ``ranges`` has ``case_id``, ``entity``, ``start_date``, ``end_date`` (inclusive) and any value
    columns. The highest ``layer`` takes precedence, with ties broken by the highest ``seq``. The result
    keeps the horizon's label columns, and ``days`` is 0 for a fully overridden range.

    Ranges with identical bitmaps are deduplicated by priority before the shuffle, so an entity's row
    count is bounded by its horizon regardless of how many ranges it has. ``extra_aggs`` are aggregate
    expressions evaluated over each group of duplicates. The result is partitioned by entity.
    """
    value_cols = [column for column in ranges.columns if column not in _RANGE_COLUMNS]
    window_keys = [
        "entity",
        *(column for column in horizon.columns if column != "days"),
    ]
    bounds = ("unix_date(start_date)", "unix_date(end_date)")
    bitmaps = join_horizon_bitmaps(ranges, *bounds, horizon, salt_plan).withColumn(
        "days", expr(f"days & {_range_mask_sql(*bounds)}")
    )
    deduplicated = _deduplicate_bitmaps(
        bitmaps.filter("days <> 0"), window_keys, value_cols, extra_aggs
    )
    return spread(deduplicated, "case_id", "entity").withColumn(
        "days", _effective_days_mask(window_keys)
    )


def resolve_effective_blocks(ranges: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Compute bitmaps of the blocks on which each range is effective, keeping ``layer`` and ``value_cols``.

    Ranges span ``first_block`` to ``last_block``, with the same precedence as in ``resolve_effective_days``.
    ``base`` marks the window's blocks covered by a layer 0 range, even if overridden. Blocks have no horizon,
    so long ranges are chunked and repartitioned, and the result is partitioned by window rather than by entity.
    """
    window_keys = ["case_id", "entity", "origin"]
    chunks = spread(
        split_ranges(ranges, "first_block", "last_block", 64 * WINDOW_DAYS),
        "case_id",
        "seq",
        "first_block",
    )
    bitmaps = _ranges_to_bitmaps(
        chunks,
        "bigint(first_block)",
        "bigint(last_block)",
        ["entity", "layer", "seq", *value_cols],
    )
    base_mask = expr(
        f"bit_or(IF(layer = 0, days, 0)) OVER (PARTITION BY {', '.join(window_keys)})"
    )
    return spread(
        _deduplicate_bitmaps(bitmaps, window_keys, value_cols), *window_keys
    ).withColumns({"base": base_mask, "days": _effective_days_mask(window_keys)})


def explode_block_bitmaps(sets: DataFrame) -> DataFrame:
    """Explode block bitmaps into one row per ``block``."""
    return _explode_set_bits(sets).selectExpr(
        "* EXCEPT (origin, days, bit)", "int(origin + bit) AS block"
    )


def _ranges_to_bitmaps(
    ranges: DataFrame, start_expr: str, end_expr: str, label_cols: Sequence[str]
) -> DataFrame:
    origins_expr = f"sequence({start_expr} - pmod({start_expr}, {WINDOW_DAYS}), {end_expr}, {WINDOW_DAYS})"
    return ranges.selectExpr("*", f"explode({origins_expr}) AS origin").selectExpr(
        "case_id",
        *label_cols,
        "origin",
        f"{_range_mask_sql(start_expr, end_expr)} AS days",
    )


def _explode_set_bits(sets: DataFrame) -> DataFrame:
    bits = sets.filter("days <> 0").selectExpr(
        "*", f"explode({literal(range(WINDOW_DAYS))}) AS bit"
    )
    return bits.filter("getbit(days, bit) = 1")


def _deduplicate_bitmaps(
    sets: DataFrame,
    window_keys: Sequence[str],
    value_cols: Sequence[str],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    aggs = to_columns(
        "max(seq) AS seq",
        *(f"max_by({c}, seq) AS {c}" for c in value_cols),
        *extra_aggs,
    )
    return sets.groupBy(*window_keys, "layer", "days").agg(*aggs)


def _effective_days_mask(window_keys: Sequence[str]) -> Column:
    higher_priority_mask = f"""bit_or(days) OVER (PARTITION BY {", ".join(window_keys)} ORDER BY layer DESC, seq DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return expr(f"days & ~coalesce({higher_priority_mask}, 0)")


def _before(bound_expr: str) -> str:
    return f"(shiftleft(1L, int(least(greatest({bound_expr} - origin, 0), {WINDOW_DAYS}))) - 1)"


def _range_mask_sql(start_expr: str, end_expr: str) -> str:
    return f"({_before(f'{end_expr} + 1')} & ~{_before(start_expr)})"
