"""Entry points for catalog jobs."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.catalogs import config
from gridprep.plans.study import Study


def bus_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned bus catalog, numbered in input order to match the simulator."""
    return config.bus_list(Study(spark, folder).buses)


def line_config(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned transmission line catalog with rounded values."""
    return config.line_config(Study(spark, folder).grid_lines)


def plant_config(spark: SparkSession, folder: str) -> DataFrame:
    """Return plants numbered by class, with imputed and rounded values and a bus ID for single-bus studies."""
    study = Study(spark, folder)
    return config.plant_config(study.plants, study.curves).drop("seq")


def reservoir_config(spark: SparkSession, folder: str) -> DataFrame:
    """Return reservoir volumes, imputed from water levels where missing and scaled for the simulator."""
    study = Study(spark, folder)
    return config.build_reservoir_config(study.plants, study.curves)


def reservoir_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the storage limits of all reservoirs, including second-week bounds."""
    return config.build_reservoir_summary(Study(spark, folder).plants)


def battery_config(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed battery sheet with bus corrections applied."""
    return config.battery_config(Study(spark, folder).cells)
