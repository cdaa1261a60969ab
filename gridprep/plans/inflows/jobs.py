"""Entry points for scenario flows."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.inflows import series, statistics
from gridprep.plans.scenarios.assignment import scenario_index
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput


def block_inflows(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Compute every scenario's flow per plant and block.

    The result overwrites existing rows for the same cases in the ``block_inflows`` table. Rejected
    cases are reported and their existing rows are deleted.
    """
    study = Study(spark, folder)
    output = JobOutput(spark, out_dir)
    output.report("rejected_cases", study.rejected_cases)
    flows = series.compute_stage_flows(
        series.build_flow_series(study.inflows, study.flow_lanes),
        study.calendar,
        study.flow_lanes,
    )
    return output.replace_cases(
        "block_inflows", series.block_inflows(flows), study.stage_sheet
    )


def daily_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every scenario's flow per plant and stage day."""
    study = Study(spark, folder)
    return series.daily_inflows(study.inflows, study.calendar, study.flow_lanes)


def inflow_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each plant has all scenarios and weeks in each of the three weekly sources."""
    study = Study(spark, folder)
    return statistics.check_completeness(study.inflows, study.settings)


def inflow_exceedance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plant's dry, median and wet monthly flow quantiles across all cases."""
    return statistics.compute_exceedance_quantiles(Study(spark, folder).inflows)


def scenario_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each case's scenarios into dry, median and wet classes to help choose which ones to pin."""
    return statistics.cluster_scenarios(Study(spark, folder).inflows)


def simulation_water_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each simulation's inflow volume per hydrological year, ranked from wet to dry."""
    study = Study(spark, folder)
    assignments = scenario_index(study.usable_stages)
    return statistics.compute_simulation_volumes(
        study.inflows, study.calendar, study.flow_lanes, assignments
    )
