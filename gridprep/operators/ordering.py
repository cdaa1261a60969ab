"""Order-dependent operators that avoid sorting an entire group in a single task.

Row order is defined by a position column that is unique within each group. Groups are split into
chunks of consecutive positions. Window functions run within each chunk, and one aggregate row per
chunk carries state forward from earlier chunks to later ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from gridprep.functions.sql import to_columns
from gridprep.sources.workspace import materialize

# Each chunk spans 2^CHUNK_BITS positions, which caps its row count.
CHUNK_BITS = 16


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], position_col: str = "seq"
) -> DataFrame:
    """Return the row with the lowest position in each group, using map-side aggregation."""
    return _pick_row_per_group(df, keys, position_col, "min_by")


def get_last_per_group(
    df: DataFrame, keys: Sequence[str], position_col: str = "seq"
) -> DataFrame:
    """Return the row with the highest position in each group, using map-side aggregation."""
    return _pick_row_per_group(df, keys, position_col, "max_by")


def _pick_row_per_group(
    df: DataFrame, keys: Sequence[str], position_col: str, agg_func: str
) -> DataFrame:
    value_cols = (column for column in df.columns if column not in keys)
    return df.groupBy(*keys).agg(
        *to_columns(*(f"{agg_func}({c}, {position_col}) AS {c}" for c in value_cols))
    )


def range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort rows globally using range partitioning. A large group may span several partitions."""
    return df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)


def with_position(
    df: DataFrame, order_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and add a ``position`` that increases with the total order of ``order_cols``.

    Positions depend on sampled partition bounds, so the result is checkpointed to keep them stable.
    """
    position = monotonically_increasing_id().alias("position")
    return materialize(
        range_partition_and_sort(df, order_cols).select(*columns, position)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    position_col: str = "seq",
    first_by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add a 1-based bigint row number within each group, ordered by ``first_by`` and then position.

    The number is the running sum of ``weight``, so a row representing several items gets the last item's number.
    """
    chunked_df = _with_chunk_id(df, position_col)
    chunk_keys = [*keys, *first_by, "chunk"]
    carry_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(expr(f"sum({weight}) AS total"))
        .selectExpr(
            *chunk_keys,
            f"sum(total) {_preceding_window_sql(keys, [*first_by, 'chunk'])} AS carried",
        )
    )
    running_window = _window_sql(chunk_keys, [position_col], "ROWS UNBOUNDED PRECEDING")
    return _apply_chunk_carry(
        chunked_df,
        carry_df,
        chunk_keys,
        output_col,
        f"nvl(carried, 0) + sum({weight}) {running_window}",
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], column: str, position_col: str = "seq"
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value in the group, if any."""
    chunked_df = _with_chunk_id(df, position_col)
    chunk_keys = [*keys, "chunk"]
    carry_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(
            expr(
                f"max_by({column}, {position_col}) FILTER (WHERE {column} IS NOT NULL) AS closing"
            )
        )
        .selectExpr(
            *chunk_keys,
            f"last(closing, true) {_preceding_window_sql(keys, ['chunk'])} AS carried",
        )
    )
    fill_expr = f"coalesce(last({column}, true) {_window_sql(chunk_keys, [position_col])}, carried)"
    return _apply_chunk_carry(chunked_df, carry_df, chunk_keys, column, fill_expr)


def with_pass_number(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    position_col: str = "seq",
) -> DataFrame:
    """Add a 1-based pass number per group, incremented whenever ``column`` is at or below its previous value."""
    chunk_keys = [*keys, "chunk"]
    chunk_window = _window_sql(chunk_keys, [position_col])
    group_window = _window_sql(keys, ["chunk"])
    chunked_df = _with_chunk_id(df, position_col).selectExpr(
        "*", f"{column} <= lag({column}) {chunk_window} AS opens"
    )
    carry_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(
            *to_columns(
                f"min_by({column}, {position_col}) AS opening",
                f"max_by({column}, {position_col}) AS closing",
                "count_if(opens) AS inside",
            )
        )
        .selectExpr(
            "*", f"IF(opening <= lag(closing) {group_window}, 1, 0) AS at_start"
        )
        .selectExpr(
            *chunk_keys,
            f"nullif(sum(at_start + inside) {group_window} - inside, 0) AS carried",
        )
    )
    pass_number_expr = f"1 + nvl(carried, 0) + count_if(opens) {chunk_window}"
    return _apply_chunk_carry(
        chunked_df, carry_df, chunk_keys, output_col, pass_number_expr
    ).drop("opens")


def _with_chunk_id(df: DataFrame, position_col: str) -> DataFrame:
    return df.selectExpr("*", f"shiftright({position_col}, {CHUNK_BITS}) AS chunk")


def _apply_chunk_carry(
    chunked_df: DataFrame,
    carry_df: DataFrame,
    chunk_keys: list[str],
    output_col: str,
    value_expr: str,
) -> DataFrame:
    """Set ``output_col`` to ``value_expr``, which may reference the chunk's ``carried`` value (usually null)."""
    joined_df = chunked_df.join(
        carry_df.filter("carried IS NOT NULL").hint("shuffle_hash"), chunk_keys, "left"
    )
    return joined_df.withColumn(output_col, expr(value_expr)).drop("chunk", "carried")


def _window_sql(keys: Sequence[str], order_cols: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_cols)} {frame})"


def _preceding_window_sql(keys: Sequence[str], order_cols: Sequence[str]) -> str:
    return _window_sql(
        keys, order_cols, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
