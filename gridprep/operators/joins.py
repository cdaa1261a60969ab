"""Skew-resistant joins for data dominated by a single case or join key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, greatest, pmod, xxhash64

from gridprep.functions.sql import is_in

# Use several salt buckets per partition so that hash partitioning balances the load.
SALT_BUCKETS_PER_PARTITION = 16

# Maximum number of keys that Spark's frequent-items sketch can track.
MAX_TRACKED_KEYS = 1_000_000

# Maximum number of case ids to inline in an IN filter.
MOST_LISTED_CASES = 1000

# Maximum estimated size, in bytes, of a key table to broadcast.
MOST_BROADCAST_KEY_BYTES = 16 << 20

SALTED_CASE_KEYS = ["case_id", "lane"]


def get_parallelism(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, or twice the default parallelism if unset."""
    spark = df.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else 2 * spark.sparkContext.defaultParallelism


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of an operation that multiplies rows.

    Adaptive query execution sizes partitions by shuffle bytes and would coalesce this small input into
    one task. An explicit partition count prevents that.
    """
    return df.repartition(get_parallelism(df), *keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, with many rows per key, to ``lookup_df``, with few, without a row explosion.

    Spark broadcasts the lookup table if it is small enough. Otherwise it splits skewed partitions,
    which is only possible if both sides are shuffled for the join itself. Recomputing a join key
    forces that shuffle even if the lookup table was just grouped by the same keys.
    """
    return df.join(lookup_df.withColumn(on[0], greatest(on[0], on[0])), list(on), how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, but salt hot keys explicitly instead of relying on Spark's skew handling.

    A top-k sketch of ``df`` finds the keys that exceed one salt bucket's share, so there are at most as many
    hot keys as buckets. Their rows are hashed across buckets, and matching lookup rows are replicated to each.
    """
    n_buckets = SALT_BUCKETS_PER_PARTITION * get_parallelism(df)
    key_hash = xxhash64(*on)
    n_tracked = min(8 * n_buckets, MAX_TRACKED_KEYS)
    sketch_expr = f"approx_top_k(key, {min(n_buckets, n_tracked)}, {n_tracked})"
    total_rows, top_keys = (
        df.select(key_hash.alias("key")).selectExpr("count(*)", sketch_expr).first()
    )
    salt_counts = broadcast(
        _compute_salt_counts(df, dict(top_keys), total_rows, n_buckets).toDF(
            "salted_key", "n_salts"
        )
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(salt_counts, key_hash == col("salted_key"), "left").select(
            side_df["*"], salt.alias("salt")
        )

    salted_df = add_salt(df, pmod(F.hash(*df.columns), expr("nvl(n_salts, 1)")))
    replicated_df = add_salt(
        lookup_df, expr("explode(sequence(0, nvl(n_salts, 1) - 1))")
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def make_case_filter(cases: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the given distinct ``cases``.

    Small sets use an IN filter, which lets Parquet scans skip row groups. Larger sets use a semi join.
    """
    case_ids = [
        case_id for (case_id,) in cases.select("case_id").take(MOST_LISTED_CASES + 1)
    ]
    if len(case_ids) <= MOST_LISTED_CASES:
        return lambda df: df.filter(is_in("case_id", case_ids))
    return lambda df: lookup_join(df, cases, ["case_id"], "left_semi")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all of its columns.

    The size of ``keys`` is estimated first. Otherwise Spark would shuffle all of ``df`` before deciding to broadcast.
    """
    (n_bytes,) = keys.selectExpr(
        "nvl(sum(16L + octet_length(to_json(struct(*)))), 0)"
    ).first()
    if n_bytes <= MOST_BROADCAST_KEY_BYTES:
        return df.join(broadcast(keys), keys.columns, "left_semi")
    return lookup_join(df, keys, keys.columns, "left_semi")


@dataclass(frozen=True)
class SaltPlan:
    """A plan for salting large cases when joining their entities (buses, plants, overrides) to their timeline.

    The join output is far larger than either input, so large cases must be split before any skew is detectable.
    Entities are hashed into salt buckets (the ``lane`` column) and the timeline is replicated to each.
    ``splits`` holds the bucket count (``n_lanes``) of each large case; all other cases have one bucket.
    """

    n_partitions: int
    splits: DataFrame

    def deal(self, entities: DataFrame, *salt_cols: str) -> DataFrame:
        """Add the ``lane`` salt and partition by ``SALTED_CASE_KEYS``, so groupings that include them need no shuffle."""
        salt_expr = f"int(pmod(xxhash64({', '.join(salt_cols)}), nvl(n_lanes, 1)))"
        return self._with_lane(entities, salt_expr)

    def copy(self, timeline: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its case, co-partitioned with the output of ``deal``."""
        return self._with_lane(timeline, "explode(sequence(0, nvl(n_lanes, 1) - 1))")

    def join(self, salted_entities: DataFrame, timeline: DataFrame) -> DataFrame:
        """Join each salted entity to the ``timeline`` rows of its case."""
        return salted_entities.join(self.copy(timeline).hint("merge"), SALTED_CASE_KEYS)

    def fan_out(
        self, entities: DataFrame, timeline: DataFrame, *salt_cols: str
    ) -> DataFrame:
        """Salt ``entities`` with ``deal``, then ``join`` them to ``timeline``."""
        return self.join(self.deal(entities, *salt_cols), timeline)

    def _with_lane(self, df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(broadcast(self.splits), "case_id", "left")
        return joined.selectExpr(
            "* EXCEPT (n_lanes)", f"{salt_expr} AS lane"
        ).repartition(self.n_partitions, *SALTED_CASE_KEYS)


def plan_salting(entities: DataFrame, timeline: DataFrame) -> SaltPlan:
    """Allocate salt buckets in proportion to each case's expected join size: entity rows times timeline rows.

    Only ``case_id`` is read, so cheaper tables with proportional row counts can be passed instead.
    """
    combined = entities.selectExpr("case_id", "true AS side").union(
        timeline.selectExpr("case_id", "false")
    )
    return plan_salting_by_workload(
        combined, "double(count_if(side)) * count_if(NOT side)"
    )


def plan_salting_by_workload(entities: DataFrame, workload_expr: str) -> SaltPlan:
    """Allocate salt buckets in proportion to ``workload_expr``, a SQL aggregate over each case's ``entities``.

    The cases that exceed one bucket's share cannot outnumber the buckets, which bounds the rows collected to the driver.
    """
    n_partitions = get_parallelism(entities)
    n_buckets = SALT_BUCKETS_PER_PARTITION * n_partitions
    workloads = entities.groupBy("case_id").agg(
        expr(f"nvl({workload_expr}, 0) AS work")
    )
    top_workloads = dict(
        workloads.rollup("case_id")
        .sum("work")
        .orderBy(desc("sum(work)"), "case_id")
        .take(n_buckets + 1)
    )
    total = top_workloads.pop(None, 0)
    return SaltPlan(
        n_partitions,
        _compute_salt_counts(entities, top_workloads, total, n_buckets).toDF(
            "case_id", "n_lanes"
        ),
    )


def _compute_salt_counts(
    df: DataFrame, sizes: Mapping[int, float], total: float, n_buckets: int
) -> DataFrame:
    """Return a local table of the keys whose share of ``total`` needs multiple salt buckets, with their bucket counts."""
    rows = [
        f"({key}L, {n})"
        for key, size in sizes.items()
        if (n := int(n_buckets * size / (total or 1))) > 1
    ]
    return df.sparkSession.sql(f"VALUES {', '.join(rows) or '(bigint(NULL), 1)'}")
