"""Summary statistics for scenario flows: completeness, quantiles, clusters and volume per simulation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from gridprep.functions.dates import WEEKS_PER_YEAR
from gridprep.functions.numeric import round_half_away
from gridprep.functions.sql import array_of, to_columns, literal
from gridprep.operators.joins import SaltPlan, lookup_join, spread
from gridprep.plans.inflows.series import (
    HISTORY,
    HM3_PER_FLOW_DAY,
    SERIES_KEYS,
    WEEKLY_SOURCES,
    build_flow_series,
    pivot_monthly_flows,
    get_series_keys,
    compute_stage_flows,
)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
N_CLASSES = 3

_MONTHLY_FLOW_EXPRS = {month: f"months[{month - 1}]" for month in range(1, 13)}


def check_completeness(inflows: DataFrame, settings: DataFrame) -> DataFrame:
    """Check the scenario and value counts of each plant and weekly source against the case's scenario count."""

    def count_weeks_sql(condition: str) -> str:
        """Return SQL that counts matching weeks with a bitmask, so duplicate rows count once."""
        predicate = f"week_no BETWEEN 1 AND {WEEKS_PER_YEAR} AND {condition}"
        return f"bit_count(bit_or(IF({predicate}, shiftleft(1L, week_no), 0)))"

    expected_counts = settings.filter("n_scenarios >= 1").selectExpr(
        "case_id", "n_scenarios AS expected"
    )
    week_counts = (
        inflows.filter("plant IS NOT NULL")
        .groupBy(*SERIES_KEYS, expr("source_no AS held_in"))
        .agg(
            *to_columns(
                f"{count_weeks_sql('true')} > 0 AS has_weeks",
                f"{count_weeks_sql('q IS NOT NULL')} AS n_flows",
                f"{count_weeks_sql('q < 0')} AS n_below_zero",
            )
        )
    )

    def sum_for_source_sql(value_expr: str, condition: str = "true") -> str:
        return f"nvl(sum({value_expr}) FILTER (WHERE held_in = source_no AND {condition}), 0)"

    in_range_count_expr = sum_for_source_sql(
        "n_flows", "scenario BETWEEN 1 AND expected"
    )
    return (
        lookup_join(week_counts, expected_counts, ["case_id"], "left")
        .selectExpr("*", f"explode({literal(WEEKLY_SOURCES)}) AS source_no")
        .groupBy("case_id", "plant", "source_no", "expected")
        .agg(
            *to_columns(
                f"{sum_for_source_sql('int(has_weeks)')} AS n_scenarios",
                f"{sum_for_source_sql('n_flows')} AS n_values",
                f"{sum_for_source_sql('n_below_zero')} AS n_negative",
                f"{WEEKS_PER_YEAR}L * expected - {in_range_count_expr} AS n_missing",
            )
        )
        .selectExpr(
            "* EXCEPT (expected)",
            "(n_missing = 0 AND n_scenarios = expected) IS TRUE AS complete",
        )
    )


def _get_historical_flows(inflows: DataFrame) -> DataFrame:
    is_valid_history = f"source_no = {HISTORY} AND q IS NOT NULL AND week_no BETWEEN 1 AND {WEEKS_PER_YEAR}"
    return pivot_monthly_flows(inflows.filter(is_valid_history))


def compute_exceedance_quantiles(inflows: DataFrame) -> DataFrame:
    """Compute dry, median and wet flow quantiles per plant name and month, across all cases.

    Mergeable sketches allow partial aggregation, which avoids skew when a plant is in every case.
    """
    monthly_stats_expr = array_of(
        f"""named_struct(
            'hydro_month', {month}, 'n_values', count({q}), 'q_min', min({q}), 'q_max', max({q}),
            'qs', percentile_approx({q}, array(0.05D, 0.5D, 0.95D), {QUANTILE_ACCURACY}))"""
        for month, q in _MONTHLY_FLOW_EXPRS.items()
    )
    return (
        _get_historical_flows(inflows)
        .groupBy("plant")
        .agg(expr(f"{monthly_stats_expr} AS months"))
        .selectExpr("plant", "inline(months)")
        .filter("n_values > 0")
        .selectExpr(
            "* EXCEPT (qs)", "qs[0] AS q_dry", "qs[1] AS q_median", "qs[2] AS q_wet"
        )
    )


def cluster_scenarios(inflows: DataFrame) -> DataFrame:
    """Cluster each case's historical scenarios by their twelve monthly mean flows.

    Spark first aggregates all plants and weeks into one profile per scenario, so the k-means input
    is twelve features per scenario regardless of the size of the case.
    """
    profile_expr = array_of(f"nvl(avg({q}), 0)" for q in _MONTHLY_FLOW_EXPRS.values())
    profiles = (
        _get_historical_flows(inflows)
        .groupBy("case_id", "scenario")
        .agg(expr(f"{profile_expr} AS profile"))
    )
    output_schema = "case_id bigint, scenario int, mean_flow double, class_no int"
    return (
        spread(profiles, "case_id")
        .groupBy("case_id")
        .applyInArrow(_run_kmeans, output_schema)
    )


def _run_kmeans(scenarios: pa.Table) -> pa.Table:
    """Run Lloyd's algorithm, initialised with mean-flow terciles so the result is never worse than that split."""
    scenarios = scenarios.sort_by("scenario")
    profiles = np.stack(scenarios["profile"].to_numpy())
    mean_flow = profiles.mean(axis=1)
    # Round so that means differing only by summation order tie, keeping the result deterministic.
    order = np.argsort([float(f"{mean:.12g}") for mean in mean_flow], kind="stable")
    labels = np.argsort(order) * N_CLASSES // len(order)
    seen = set()
    while labels.tobytes() not in seen:
        seen.add(labels.tobytes())
        centroids = np.stack(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        labels = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    labels_by_mean_flow = sorted(
        set(labels), key=lambda label: mean_flow[labels == label].mean()
    )
    class_no = pa.array(
        [labels_by_mean_flow.index(label) + 1 for label in labels], pa.int32()
    )
    key_columns = {name: scenarios[name] for name in ("case_id", "scenario")}
    return pa.table({**key_columns, "mean_flow": mean_flow, "class_no": class_no})


def compute_simulation_volumes(
    inflows: DataFrame, calendar: DataFrame, salt_plan: SaltPlan, assignments: DataFrame
) -> DataFrame:
    """Compute the inflow volume per hydro year of each simulation in the scenario ``assignments``.

    Flows are pre-aggregated per scenario to avoid joining simulations to individual plants.
    """
    join_keys = ["case_id", "stage", "scenario"]
    scenario_totals = (
        compute_stage_flows(build_flow_series(inflows, salt_plan), calendar, salt_plan)
        .selectExpr(
            "case_id",
            "stage",
            "n_days",
            "inline(arrays_zip(scenarios, flows)) AS (scenario, q)",
        )
        .groupBy(*join_keys)
        .agg(
            *to_columns(
                "sum(rint(100 * q) * n_days) AS hundredths", "count(q) AS n_flows"
            )
        )
    )
    plant_counts = (
        get_series_keys(inflows)
        .groupBy("case_id")
        .agg(count_distinct("plant").alias("n_plants"))
    )
    rank_window = (
        "PARTITION BY case_id, hydro_year ORDER BY volume_hm3 DESC, simulation"
    )
    return (
        assignments.join(scenario_totals, join_keys, "left")
        .join(plant_counts, "case_id", "left")
        .groupBy("case_id", "hydro_year", "simulation")
        .agg(
            *to_columns(
                f"nvl(sum(hundredths), 0) / 100 * {HM3_PER_FLOW_DAY}D AS volume",
                "sum(nvl(n_plants, 0) - nvl(n_flows, 0)) AS n_missing",
            )
        )
        .selectExpr(
            "case_id",
            "hydro_year",
            "simulation",
            f"{round_half_away('volume', 6)} AS volume_hm3",
            "n_missing",
        )
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS wet_rank")
    )
