"""Tests for the four-week inflow model, using three scenarios with log flows that are easy to check by hand.

In every case, stages 1, 3 and 4 have flows of 1, 2 and 4, and stage 2 has flows of 2, 1 and 4. In
units of ln 2, the log flows of every stage have mean 1 and standard deviation 1. The correlation with
stage 1 is 0.5 for stage 2 and 1 for the other stages. The observed first-week flow, 2, equals the mean
in log space. The snowmelt forecast band contains only scenario 3, and the week 2 band only scenario 2.
"""

import math
from datetime import date

import pytest

from gridprep.plans.calendars.jobs import melt_season
from gridprep.plans.forecast import jobs
from tests.support import (
    make_cell_rows,
    make_case_rows,
    collect_sorted_rows,
    write_study,
)

# Start (month, day) of each one-day stage, keyed by case name.
STAGE_STARTS = {
    "winter": [(6, 1), (6, 8), (6, 16), (6, 23)],
    "into the melt": [(8, 1), (9, 1), (10, 1), (11, 1), (3, 1), (4, 1)],
    "september": [(9, 1), (9, 8), (9, 23), (10, 1)],
    "out of the melt": [(3, 1), (3, 8), (3, 24), (4, 1)],
}
SECOND_WEEKS = {
    "winter": 10,
    "into the melt": 21,
    "september": 22,
    "out of the melt": 46,
}
CASE_IDS = {name: case_id for case_id, name in enumerate(STAGE_STARTS, start=1)}

EARLY = [1, 2, 4]
EARLY_SECOND = [2, 1, 4]
ALL_FROM_THIRD = [4, 4, 4]
LOW = 2 ** (1 - math.sqrt(0.75))
HIGH = 2 ** (1 + math.sqrt(0.75))


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    observation_row = {
        "plant": "A",
        "stochastic": True,
        "weekly_stats": True,
        "first_week_inflow": 7.0,
    }
    observation_row |= {"observed_1": 2.0, "observed_2": 5.0, "observed_4": 6.125}
    # Forecasts are read from the first row for each plant name, and observations from its first stochastic row.
    forecast_row = {
        "plant": "A",
        "melt_forecast": True,
        "melt_month": date(2024, 3, 1),
        "melt_vmin": 10.0,
        "melt_vmax": 11.0,
    }
    forecast_row |= {"week2_forecast": True, "week2_vmin": 0.0, "week2_vmax": 0.1}
    tables = {"stages": [], "plants": [], "inflows": [], "sheet_cells": []}
    for name, case_id in CASE_IDS.items():
        stages = (
            {
                "stage": 1,
                "start_date": date(2024, *month_day),
                "n_days": 1,
                "n_blocks": 3,
            }
            for month_day in STAGE_STARTS[name]
        )
        tables["stages"] += make_case_rows(*stages, case_id=case_id)
        tables["plants"] += make_case_rows(
            forecast_row, observation_row, case_id=case_id
        )
        tables["inflows"] += [
            (case_id, source, scenario, "A", scenario, week, float(flow))
            for source in (1, 2)
            for week in range(1, 49)
            for scenario, flow in enumerate(
                EARLY_SECOND if week == SECOND_WEEKS[name] else EARLY, start=1
            )
        ]
        flags = (["Flag Pronóstico Deshielo", "TRUE"], ["Flag Pronóstico 2s", 1])
        tables["sheet_cells"] += make_cell_rows("Datos", 0, 16, *flags, case_id=case_id)
    return write_study(tmp_path_factory.mktemp("forecasts"), **tables)


def by_case(df) -> dict[str, list]:
    """Collect flows grouped by case name, ordered by stage and then scenario."""
    sorted_rows = collect_sorted_rows(df, "case_id", "stage", "scenario", "q")
    return {
        name: [row[-1] for row in sorted_rows if row[0] == case_id]
        for name, case_id in CASE_IDS.items()
    }


def collect_early_blocks(df) -> dict[str, list]:
    first_blocks_df = df.filter("stage <= 4 AND block % 3 = 1")
    return by_case(
        first_blocks_df.selectExpr(
            "case_id", "stage", "posexplode(flows) AS (scenario, q)"
        )
    )


def test_inflow_log_model_matches_log_flow_moments(spark, study):
    model_rows = collect_sorted_rows(
        jobs.inflow_log_model(spark, study).filter("case_id = 1"),
        "stage",
        "q_min",
        "q_max",
        "mu",
        "sigma",
        "rho",
    )
    ln2 = math.log(2)
    assert model_rows == [
        pytest.approx((stage, 1, 4, ln2, ln2, rho))
        for stage, rho in enumerate([None, 0.5, 1, 1], start=1)
    ]


def test_conditioning_on_mean_observation_reduces_variance_by_correlation(spark, study):
    expected = [2, 2, 2, 2, LOW, HIGH, *[2] * 6]
    assert by_case(jobs.conditional_inflows(spark, study))["winter"] == pytest.approx(
        expected
    )


def test_melt_season_runs_from_october_to_april(spark, study):
    assert collect_sorted_rows(melt_season(spark, study)) == [
        (1, -1, -1, -1, -1),
        (2, 3, 6, 7, 16),
        (3, 4, -1, 10, -1),
        (4, -1, 4, -1, 10),
    ]


def test_each_forecast_band_contains_one_scenario(spark, study):
    assert collect_sorted_rows(
        jobs.forecast_band_report(spark, study).filter("case_id <= 2").drop("plant")
    ) == [
        (1, "week2", 3, 1, 0.0864, 0.3456, "single"),
        (2, "melt", 3, 1, 2.6784, 10.7136, "single"),
        (2, "week2", 3, 1, 0.0864, 0.3456, "single"),
    ]


def test_first_weeks_conditioned_matches_expected_flows_for_all_branches(spark, study):
    first_two_weeks = [7, 7, 7, LOW, LOW, LOW]
    conditioned = [2, 2, 2]
    expected = {
        "winter": first_two_weeks + conditioned + conditioned,
        "into the melt": first_two_weeks + conditioned + conditioned,
        "september": first_two_weeks + conditioned + ALL_FROM_THIRD,
        "out of the melt": first_two_weeks + ALL_FROM_THIRD + EARLY,
    }
    assert by_case(jobs.first_weeks_conditioned(spark, study)) == {
        name: pytest.approx(flows) for name, flows in expected.items()
    }
    block_flows = collect_early_blocks(jobs.block_inflows_conditioned(spark, study))
    assert block_flows == {
        name: [round(flow, 2) for flow in flows] for name, flows in expected.items()
    }


def test_melt_forecast_applies_only_to_cases_starting_in_melt_season(spark, study):
    assert collect_early_blocks(jobs.block_inflows_forecast(spark, study)) == {
        "winter": EARLY + EARLY_SECOND + EARLY + EARLY,
        "into the melt": EARLY + EARLY_SECOND + EARLY + EARLY,
        "september": EARLY + EARLY_SECOND + EARLY + ALL_FROM_THIRD,
        "out of the melt": EARLY + ALL_FROM_THIRD + ALL_FROM_THIRD + EARLY,
    }


def test_monthly_programme_repeats_observations_including_nulls(spark, study):
    observed = [flow for flow in (2, 5, None, 6.13) for _ in range(3)]
    assert collect_early_blocks(
        jobs.block_inflows_monthly(spark, study)
    ) == dict.fromkeys(CASE_IDS, observed)
