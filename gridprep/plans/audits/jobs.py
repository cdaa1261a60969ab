"""Entry points for demand and supply audit jobs."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.audits import balances
from gridprep.plans.study import Study


def bus_demand_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog buses without a load shape and load shapes without a catalog bus."""
    study = Study(spark, folder)
    return balances.find_bus_mismatches(study.buses, study.load_shapes)


def bus_supply_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bus's installed capacity with its hourly demand, per stage."""
    study = Study(spark, folder)
    return balances.compute_supply_margin(
        study.load_model, study.calendar, study.buses, study.plants
    )


def block_capacity_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compare capacity net of outages with system demand. A ``cover`` below 1 indicates a possible shortage."""
    study = Study(spark, folder)
    return balances.compute_capacity_margin(
        study.bus_block_mw, study.daily_limits, study.calendar
    )


def stage_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile block demand with the energy targets, per stage."""
    study = Study(spark, folder)
    return balances.compute_energy_balance(
        study.bus_block_mw, study.energy_targets, study.calendar
    )
