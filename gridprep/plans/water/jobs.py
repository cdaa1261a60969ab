"""Job entry points for water rules."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.study import Study
from gridprep.plans.water import agreements, rules
from gridprep.sources.output import JobOutput


def extraction_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the water extraction limits for each case."""
    return rules.extraction_limits(Study(spark, folder).cells)


def spill_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reservoir spill volumes and costs for each case."""
    return rules.spill_rules(Study(spark, folder).cells)


def efficiency_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reservoir efficiency segments, with plant IDs and nominal efficiencies."""
    study = Study(spark, folder)
    return rules.efficiency_segments(study.cells, study.plants)


def seepage_curves(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Return each reservoir's seepage curve and downstream plant, and report unknown plant names."""
    study = Study(spark, folder)
    unknown_names = rules.unknown_seepage_names(study.cells, study.plants)
    JobOutput(spark, out_dir).report("unknown_seepage_names", unknown_names)
    return rules.seepage_curves(study.cells, study.plants)


def power_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's curve of maximum power against volume, with plants numbered in name order."""
    return rules.add_plant_numbers(rules.power_curves(Study(spark, folder).cells))


def agreement_a(spark: SparkSession, folder: str) -> DataFrame:
    """The first irrigation agreement's parameters, with defaults for bad values."""
    return agreements.parse_first_agreement(Study(spark, folder).cells)


def agreement_b(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """The second irrigation agreement's parameters; unreadable values are dropped and reported."""
    cells = Study(spark, folder).cells
    unparseable_values = agreements.find_unparseable_values(
        cells, agreements.SECOND_AGREEMENT
    )
    JobOutput(spark, out_dir).report("unreadable_agreement_values", unparseable_values)
    return agreements.parse_second_agreement(cells)
