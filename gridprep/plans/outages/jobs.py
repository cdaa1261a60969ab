"""Entry points for overrides and outages."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.outages import overrides, plants
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput
from gridprep.sources.workspace import materialize


def _report_unknown_names(study: Study, sheet: str, out_dir: str | None) -> None:
    JobOutput(study.spark, out_dir).report(
        "unknown_names", study.unknown_names([("date_overrides", sheet)])
    )


def stage_costs(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mean variable cost per plant and stage after fuel-cost overrides; report unknown plants."""
    study = Study(spark, folder)
    _report_unknown_names(study, "cost", out_dir)
    return study.stage_costs


def reservoir_bounds(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Convert level restrictions to scaled volume bounds per stage; report unknown reservoirs."""
    study = Study(spark, folder)
    _report_unknown_names(study, "reservoir", out_dir)
    return study.reservoir_bounds


def reservoir_bound_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reservoir's bounds as editable stage ranges."""
    return Study(spark, folder).reservoir_bound_runs.drop("run_no")


def soft_minimums(spark: SparkSession, folder: str) -> DataFrame:
    """Convert soft level minimums to scaled volumes and penalty costs per stage."""
    return Study(spark, folder).soft_minimums


def line_availability(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Return limits and status per line and stage after applying outages; report unknown lines."""
    study = Study(spark, folder)
    _report_unknown_names(study, "line", out_dir)
    return study.line_stages.drop("first_block", "last_block")


def line_outage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return line availability as editable block ranges."""
    return Study(spark, folder).line_outage_runs.drop("run_no")


def line_outage_blocks(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Merge computed line outages with the manual ranges, per block; report unknown lines."""
    study = Study(spark, folder)
    _report_unknown_names(study, "line", out_dir)
    return study.line_outage_blocks.drop("catalog_seq")


def plant_outage_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Expand plant block ranges to power limits per block, preserving their pass numbers."""
    return Study(spark, folder).plant_outage_blocks


def plant_daily_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return every generator's daily power limits after applying the five outage sheets."""
    return Study(spark, folder).daily_limits


def renewable_hourly_power(spark: SparkSession, folder: str) -> DataFrame:
    """Convert renewable plants' energy per stage to constant hourly power limits."""
    study = Study(spark, folder)
    return plants.compute_renewable_power(study.cells, study.plants, study.calendar)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each name referenced by overrides and block ranges as known, unknown or ambiguous."""
    return Study(spark, folder).checked_names


def validate_outages(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Split plant outages into the tables ``valid_outages`` and ``quarantined_outages``.

    Returns the validation result for every row.
    """
    study = Study(spark, folder)
    output = JobOutput(spark, out_dir)
    validation_results = materialize(
        plants.validate_outage_rows(study.date_overrides, study.plants, study.cases)
    )
    valid_outages = validation_results.filter("valid").drop("reasons", "valid")
    output.replace_cases("valid_outages", valid_outages, study.stage_sheet)
    output.replace_cases(
        "quarantined_outages",
        validation_results.filter("NOT valid").drop("valid"),
        study.stage_sheet,
    )
    return validation_results.select("case_id", "sheet", "seq", "reasons", "valid")


def clip_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Clip dated overrides to their case's horizon and add their duration in hours."""
    study = Study(spark, folder)
    return overrides.clip_overrides_to_horizon(study.date_overrides, study.calendar)
