"""A log-normal model of the first four stages' flows, and flows conditioned on an observation.

Every window here spans the scenarios of one plant, and none leaves the lane that the plant was dealt to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridprep.functions.dates import hydro_month
from gridprep.functions.numeric import normal_cdf
from gridprep.functions.sql import to_columns, let
from gridprep.operators.joins import SALTED_CASE_KEYS, SaltPlan, spread
from gridprep.plans.calendars.stages import slice_stages
from gridprep.plans.catalogs.entities import deduplicate_plants
from gridprep.plans.inflows.series import (
    N_EARLY_STAGES,
    FIRST_YEAR,
    PLANT_KEYS,
    SECOND_YEAR,
    SERIES_KEYS,
    flow_days_sql,
    with_stage_weeks,
    weekly_flow_sql,
)

# Flows are clamped to this minimum (m3/s) before taking logarithms.
MIN_FLOW = 0.01
# A standard deviation below this threshold is treated as zero.
MIN_STDDEV = 1e-9

# Flow over the next twelve months. Hydro months before the case start are read from the second year.
SPLICED_FLOW_EXPR = weekly_flow_sql(
    "weekly",
    f"IF(week.month_index + 1 < {hydro_month('case_start')}, {SECOND_YEAR}, {FIRST_YEAR})",
)

_PLANT_PARTITION = f"PARTITION BY {', '.join(SALTED_CASE_KEYS)}, plant"

_MOMENT_EXPRS = {
    "n_scenarios": "count(q)",
    "q_min": "min(q)",
    "q_max": "max(q)",
    "mu": "avg(y)",
    "deviation": "stddev_samp(y)",
    "covariance": "covar_samp(y, first_y)",
    "paired_deviation": "stddev_samp(IF(first_y IS NULL, NULL, y))",
    "first_deviation": "stddev_samp(IF(y IS NULL, NULL, first_y))",
}
_SIGMA_EXPR = f"IF(deviation >= {MIN_STDDEV}D, deviation, 1D) AS sigma"
_RHO_EXPR = f"""CASE WHEN stage = 1 THEN NULL
    WHEN paired_deviation >= {MIN_STDDEV}D AND first_deviation >= {MIN_STDDEV}D
        THEN covariance / (paired_deviation * first_deviation)
    ELSE 0D END AS rho"""


def early_flows(
    series: DataFrame,
    calendar: DataFrame,
    salt_plan: SaltPlan,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """The mean spliced flow ``q`` of each series in each of the first four stages, with their ``carried`` columns."""
    stages = with_stage_weeks(slice_stages(calendar, take=N_EARLY_STAGES))
    # Average the differences from the first week so that a constant flow has no floating-point error.
    mean_expr = f"base + {flow_days_sql(f'{SPLICED_FLOW_EXPR} - base')} / n_days"
    first_week_flow_expr = let("week", "weeks[0]", SPLICED_FLOW_EXPR)
    return salt_plan.join(series, stages).selectExpr(
        *SERIES_KEYS,
        "lane",
        "stage",
        "cal_month",
        "month(case_start) AS start_month",
        *extra_columns,
        f"{let('base', first_week_flow_expr, mean_expr)} AS q",
    )


def fit_log_model(flows: DataFrame) -> DataFrame:
    """Compute the flow range, log-flow moments and correlation ``rho`` with stage 1, per plant and stage."""
    moment_exprs = (f"{expr} AS {name}" for name, expr in _MOMENT_EXPRS.items())
    return (
        _with_log_flows(flows)
        .groupBy(*SALTED_CASE_KEYS, "plant", "stage")
        .agg(*to_columns(*moment_exprs))
        .filter("n_scenarios > 0")
        .selectExpr(
            *PLANT_KEYS,
            "stage",
            "int(n_scenarios) AS n_scenarios",
            "q_min",
            "q_max",
            "mu",
            _SIGMA_EXPR,
            _RHO_EXPR,
        )
    )


def compute_cumulative_probabilities(flows: DataFrame) -> DataFrame:
    """Evaluate the fitted log-normal CDF at each scenario's flow."""
    return (
        _with_model_parameters(flows)
        .filter("q IS NOT NULL")
        .selectExpr("*", "(y - mu) / sigma AS z")
        .selectExpr(*SERIES_KEYS, "stage", "q", f"{normal_cdf('z')} AS probability")
    )


def conditioned_flows(flows: DataFrame, plants: DataFrame) -> DataFrame:
    """Condition stochastic plants' flows ``q`` on the observed first stage, keeping the original as ``early_q``.

    Each scenario keeps its z-score under the conditional normal distribution, and the result is
    clamped to the range of the scenario flows.
    """
    observations = deduplicate_plants(spread(plants, *PLANT_KEYS), "stochastic").select(
        *PLANT_KEYS, "observed_1", "first_week_inflow", "weekly_stats", "week2_forecast"
    )
    z_score_expr = f"""max(IF(stage = 1, ({_clamped_log_sql("observed_1")} - mu) / sigma, NULL))
        OVER ({_PLANT_PARTITION})"""
    mean_shift_expr = "IF(rho = 0, 0, rho * observed_score * sigma)"
    conditioned_expr = (
        f"exp(mu + {mean_shift_expr} + sqrt(greatest(1 - rho * rho, 0)) * (y - mu))"
    )
    should_condition = """q IS NOT NULL AND observed_1 IS NOT NULL AND weekly_stats
        AND NOT (stage = 2 AND week2_forecast IS TRUE)"""
    flow_expr = f"""CASE WHEN stage = 1 THEN observed_1
        WHEN {should_condition} THEN least(greatest({conditioned_expr}, q_min), q_max) ELSE q END"""
    return (
        _with_model_parameters(flows)
        .join(observations, PLANT_KEYS)
        .withColumn("observed_score", F.expr(z_score_expr))
        .selectExpr(
            *flows.drop("q").columns,
            "first_week_inflow",
            "q AS early_q",
            f"{flow_expr} AS q",
        )
    )


def _clamped_log_sql(flow_expr: str) -> str:
    return f"ln(IF({flow_expr} < {MIN_FLOW}D, {MIN_FLOW}D, {flow_expr}))"


def _with_log_flows(flows: DataFrame) -> DataFrame:
    first_y_expr = f"max(IF(stage = 1, y, NULL)) OVER ({_PLANT_PARTITION}, scenario)"
    return flows.selectExpr("*", f"{_clamped_log_sql('q')} AS y").selectExpr(
        "*", f"{first_y_expr} AS first_y"
    )


def _with_model_parameters(flows: DataFrame) -> DataFrame:
    moment_exprs = (
        f"{expr} OVER ({_PLANT_PARTITION}, stage) AS {name}"
        for name, expr in _MOMENT_EXPRS.items()
    )
    return (
        _with_log_flows(flows)
        .selectExpr("*", *moment_exprs)
        .selectExpr("*", _SIGMA_EXPR, _RHO_EXPR)
    )
