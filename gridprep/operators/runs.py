"""Compact a series of stages or blocks by run-length encoding or filtering."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions.sql import let


def find_anchored_runs(
    series: DataFrame,
    keys: Sequence[str],
    order: str,
    continues_run: Callable[[str, str], str],
    opens: str = "true",
) -> DataFrame:
    """Return one row per run, with a 1-based ``run_no`` and its ``first`` and ``last`` input rows as structs.

    A run starts at the next unassigned row that satisfies ``opens`` and extends while
    ``continues_run(first, row)`` is true. Rows are compared with the run's first row rather than
    the previous row, so gradual drift ends a run. This requires a sequential scan: each series is
    collected into one array and folded. The array length is the number of stages in the case.
    """
    fields = ", ".join(
        column for column in series.columns if column not in (*keys, order)
    )
    sorted_rows_expr = f"sort_array(collect_list(struct({order}, {fields}, {opens} AS opens))) AS steps"
    # Split the series into segments, each either a run or a gap between runs.
    in_same_segment = (
        f"IF(head.opens, {continues_run('head', 'steps[i]')}, NOT steps[i].opens)"
    )
    segment_starts_expr = f"""aggregate(slice(sequence(0, size(steps) - 1), 2, size(steps)), array(0),
        (cuts, i) -> IF({let("head", "steps[element_at(cuts, -1)]", in_same_segment)},
            cuts, concat(cuts, array(i))))"""
    segments_expr = """transform(cuts, (cut, k) -> named_struct(
        'first', steps[cut], 'last', steps[coalesce(get(cuts, k + 1), size(steps)) - 1]))"""
    return (
        series.groupBy(*keys)
        .agg(expr(sorted_rows_expr))
        .selectExpr("*", f"{segment_starts_expr} AS cuts")
        .selectExpr(
            *keys,
            f"posexplode(filter({segments_expr}, stretch -> stretch.first.opens)) AS (n_earlier, run)",
        )
        .selectExpr(*keys, "n_earlier + 1 AS run_no", "run.*")
    )


def filter_with_placeholder(
    series: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], keep: str
) -> DataFrame:
    """Filter rows by ``keep``. A series with no matches gets one placeholder row with ``order`` 0 and null values."""
    series_window = f"OVER (PARTITION BY {', '.join(keys)})"
    is_placeholder = (
        f"NOT bool_or(kept) {series_window} AND {order} = min({order}) {series_window}"
    )
    return (
        series.selectExpr("*", f"({keep}) IS TRUE AS kept")
        .selectExpr("*", f"{is_placeholder} AS stands_in")
        .filter("kept OR stands_in")
        .selectExpr(
            *keys,
            f"IF(kept, {order}, 0) AS {order}",
            *(f"IF(kept, {column}, NULL) AS {column}" for column in values),
        )
    )
