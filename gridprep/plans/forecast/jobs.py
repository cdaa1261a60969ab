"""Entry points for the four-week model."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.forecast import bands, first_weeks, log_model
from gridprep.plans.forecast.model import FourWeekModel, compute_stage_flows_for_mode
from gridprep.plans.inflows import series
from gridprep.plans.study import Study

_STAGE_FLOW_COLUMNS = (*series.SERIES_KEYS, "stage", "q")


def early_stage_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scenario's mean flow in stages 1 to 4 from the spliced first- and second-year series."""
    return (
        FourWeekModel.of(Study(spark, folder))
        .early_flows()
        .select(*_STAGE_FLOW_COLUMNS)
    )


def inflow_log_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a log-normal model to each plant's early flows, including their correlation with stage 1."""
    return log_model.fit_log_model(FourWeekModel.of(Study(spark, folder)).early_flows())


def inflow_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative probability of each early flow under its plant's fitted distribution."""
    return log_model.compute_cumulative_probabilities(
        FourWeekModel.of(Study(spark, folder)).early_flows()
    )


def conditional_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flows of stages 2 to 4, conditioned on the observed first week."""
    return (
        FourWeekModel.of(Study(spark, folder))
        .conditioned_flows()
        .select(*_STAGE_FLOW_COLUMNS)
    )


def forecast_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank scenarios by inflow volume in the snowmelt season and in the second week."""
    return (
        FourWeekModel.of(Study(spark, folder))
        .volumes()
        .drop("vmin", "vmax", "n_scenarios")
    )


def forecast_scenario_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map every scenario to its replacement within the forecast band."""
    study = Study(spark, folder)
    return bands.expand_scenario_maps(
        series.get_series_keys(study.inflows),
        FourWeekModel.of(study).maps(),
        study.cases,
    )


def forecast_band_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each forecast's band is inverted, outside the scenarios' range or too narrow."""
    return bands.build_band_report(FourWeekModel.of(Study(spark, folder)).volumes())


def first_weeks_conditioned(spark: SparkSession, folder: str) -> DataFrame:
    """The first four stages' flows from the observation, the model and both forecasts."""
    return FourWeekModel.of(Study(spark, folder, shared=True)).first_weeks(
        "conditioned"
    )


def first_weeks_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The first four stages' flows of a monthly programme: observations replace all scenarios."""
    study = Study(spark, folder)
    return first_weeks.observed(
        series.get_series_keys(study.inflows),
        study.plants,
        study.calendar,
        study.flow_lanes,
    )


def block_inflows_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Block inflows whose first four stages follow the snowmelt forecast."""
    return series.block_inflows(
        compute_stage_flows_for_mode(Study(spark, folder, shared=True), "unconditioned")
    )


def block_inflows_conditioned(spark: SparkSession, folder: str) -> DataFrame:
    """Compute block inflows, using ``first_weeks_conditioned`` for the early stages of stochastic plants."""
    return series.block_inflows(
        compute_stage_flows_for_mode(Study(spark, folder, shared=True), "conditioned")
    )


def block_inflows_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute block inflows, using ``first_weeks_monthly`` for the early stages of stochastic plants."""
    return series.block_inflows(
        compute_stage_flows_for_mode(Study(spark, folder, shared=True), "observed")
    )
