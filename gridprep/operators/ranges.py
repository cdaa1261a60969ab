"""Split integer ranges that are too large to explode in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Default maximum number of integers per chunk.
CHUNK_LENGTH = 4096


def split_ranges(
    ranges: DataFrame, start_col: str, end_col: str, length: int = CHUNK_LENGTH
) -> DataFrame:
    """Split each range at multiples of ``length`` into rows that differ only in ``start_col`` and ``end_col``.

    Bounds are inclusive, and inverted ranges are dropped. Chunks are few and small, so they can be
    repartitioned across tasks before being exploded.
    """
    chunk_starts_expr = f"explode(sequence(bigint({start_col}) - pmod({start_col}, {length:d}), bigint({end_col}), {length:d}L)) AS cut"
    chunk_bounds = {
        start_col: expr(f"int(greatest({start_col}, cut))"),
        end_col: expr(f"int(least({end_col}, cut + {length - 1}))"),
    }
    return (
        ranges.filter(f"{start_col} <= {end_col}")
        .selectExpr("*", chunk_starts_expr)
        .withColumns(chunk_bounds)
        .drop("cut")
    )
