"""Entry points for calendar jobs."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.calendars import stages
from gridprep.plans.export.calendar_files import HOUR_INDEX_FILE, build_hour_index_file
from gridprep.plans.export.pages import write_files
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput


def stage_calendar(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Return each stage's hydrological date, discount factor and snowmelt flag, and report rejected cases."""
    study = Study(spark, folder)
    JobOutput(spark, out_dir).report("rejected_cases", study.rejected_cases)
    return stages.stage_calendar(study.calendar)


def block_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the blocks that have demand hours, with their durations and labels."""
    study = Study(spark, folder)
    return stages.block_catalog(study.calendar, study.energy_targets)


def hour_index(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Map each calendar hour with demand to its block, and write the mapping as one CSV per case."""
    study = Study(spark, folder)
    write_files(
        {HOUR_INDEX_FILE: build_hour_index_file(study.calendar, study.energy_targets)},
        study.cases,
        JobOutput(spark, out_dir),
    )
    return stages.hour_index(
        stages.get_covered_days(study.calendar, study.energy_targets)
    )


def stage_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per hour of each stage, with its day type and block."""
    study = Study(spark, folder)
    return stages.build_hourly_calendar(study.calendar, study.energy_targets)


def melt_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end stages and blocks of each case's first snowmelt season."""
    return stages.find_melt_season(Study(spark, folder).calendar)


def validate_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Return all validation errors in the stage sheets. A fatal error causes the case to be rejected."""
    return stages.find_calendar_problems(Study(spark, folder).stage_sheet)
