"""Entry points for network connectivity."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.network import topology
from gridprep.plans.study import Study


def river_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cascade's total efficiency and flag broken links and cycles."""
    return topology.trace_river_cascades(Study(spark, folder).plants)


def grid_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Find the islands (connected components of buses) that line outages create in each stage."""
    study = Study(spark, folder, shared=True)
    return topology.grid_islands(
        study.buses,
        study.grid_lines,
        study.line_stages,
        study.calendar,
        study.lanes(study.buses),
    )
