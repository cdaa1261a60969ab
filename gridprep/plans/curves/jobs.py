"""Entry points for gauge reading jobs. Readings without a usable curve are kept with null results."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.curves import evaluation
from gridprep.plans.study import Study


def level_to_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Convert gauge levels to stored volumes, with the slope (volume per metre)."""
    study = Study(spark, folder)
    return evaluation.level_to_volume(study.readings, study.curves)


def volume_to_level(spark: SparkSession, folder: str) -> DataFrame:
    """Convert measured volumes to levels using a fitted curve, a quadratic root or Newton's method."""
    study = Study(spark, folder)
    return evaluation.volume_to_level(study.readings, study.curves)


def level_to_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the generation efficiency at each gauge level."""
    study = Study(spark, folder)
    return evaluation.level_to_efficiency(study.readings, study.curves)


def level_to_seepage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seepage loss at each gauge level."""
    study = Study(spark, folder)
    return evaluation.level_to_seepage(study.readings, study.curves)


def curve_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the round-trip error of each reservoir's volume and level curves at the observed levels."""
    study = Study(spark, folder)
    return evaluation.compute_round_trip_errors(study.readings, study.curves)
