"""Spark session configuration and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress very well, so base broadcast decisions on runtime statistics rather than file sizes.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # An export has hundreds of stages. By default the driver starts a thread per stage and retains 1,000 stages.
    "spark.sql.shuffleExchange.maxThreadThreshold": "32",
    "spark.sql.broadcastExchange.maxThreadThreshold": "32",
    "spark.sql.resultQueryStage.maxThreadThreshold": "16",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
}

# Computing small outputs sequentially would underutilize the cluster, but each running query plan
# uses driver memory, so concurrency is capped.
MAX_CONCURRENT_OUTPUTS = 3

# Adaptive query execution regenerates the full plan string after every stage, and the driver retains each one.
COMPACT_PLAN_SETTINGS = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxPlanStringLength": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session; ``settings`` override the defaults, which override spark-submit's."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("gridprep")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in applied.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in applied:
            spark.conf.unset(name)


@contextmanager
def running_together(
    spark: SparkSession, work: Callable[[str], object], names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Submit ``work`` to a thread pool for each name in order, yield the futures, and wait for them on exit."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_OUTPUTS)
    try:
        # Wrap the callable separately for each name, since threads must not share Spark's local properties.
        yield {
            name: pool.submit(inheritable_thread_target(spark)(work), name)
            for name in names
        }
        pool.shutdown()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, work: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``work`` concurrently for each name and return the futures once all have completed."""
    with running_together(spark, work, names) as futures:
        return futures
