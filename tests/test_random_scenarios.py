"""Tests for the structure, uniformity and reproducibility of random scenario draws."""

import itertools
from collections import Counter, defaultdict
from datetime import date

import pytest

from gridprep.plans.scenarios import assignment
from gridprep.plans.scenarios.jobs import random_opening_draws, random_scenario_index
from gridprep.plans.study import Study
from tests.support import (
    make_cell_rows,
    collect_sorted_rows,
    session_settings,
    make_stage_rows,
    write_study,
)


def write_scenario_study(folder, case_counts, n_stages=3):
    """Write a study with one case per (simulations, scenarios) pair and 20-day stages starting in mid-December."""
    stages, cells = [], []
    for case_id, (n_sims, n_scenarios) in enumerate(case_counts, start=1):
        stages += make_stage_rows(date(2023, 12, 15), *[20] * n_stages, case_id=case_id)
        cells += make_cell_rows(
            "Hidrología", 1, 3, [n_sims], [""], [n_scenarios], case_id=case_id
        )
    return write_study(folder, stages=stages, sheet_cells=cells)


def collect_draws(df):
    """Return the ordered scenarios for each draw key. The last two columns must be the position and scenario."""
    draws = defaultdict(list)
    for *draw_key, position, scenario in collect_sorted_rows(df):
        draws[tuple(draw_key)].append(scenario)
        assert position == len(draws[tuple(draw_key)])
    return draws


def test_index_draws_without_replacement(spark, tmp_path):
    draws = collect_draws(
        random_scenario_index(
            spark, write_scenario_study(tmp_path, [(3, 9), (7, 4), (0, 4), ("x", 4)])
        )
    )
    assert set(draws) == set(itertools.product((1, 2), (1, 2, 3)))
    for stage in (1, 2, 3):
        assert len(set(draws[1, stage]) & set(range(1, 10))) == 3
        assert sorted(draws[2, stage]) == [1, 2, 3, 4]


def test_draws_are_uniform_and_independent(spark, tmp_path):
    draws = collect_draws(
        random_scenario_index(
            spark, write_scenario_study(tmp_path, [(2, 3)] * 60, n_stages=120)
        )
    )
    pair_counts = Counter(
        (*draws[case, stage], *draws[case, stage + 1])
        for case, stage in list(draws)
        if stage % 2
    )
    assert len(pair_counts) == 36
    chi_squared = sum((count - 100) ** 2 / 100 for count in pair_counts.values())
    assert chi_squared < 66.6, "beyond the 99.9th percentile for 35 degrees of freedom"


def test_draws_depend_on_seed_but_not_on_other_cases_or_partitions(spark, tmp_path):
    single_case_dir = write_scenario_study(tmp_path / "a", [(4, 9)])
    multi_case_dir = write_scenario_study(tmp_path / "b", [(4, 9), (2, 2)])
    expected = collect_sorted_rows(random_opening_draws(spark, single_case_dir, seed=5))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                random_opening_draws(spark, multi_case_dir, seed=5).filter(
                    "case_id = 1"
                )
            )
            == expected
        )
    assert (
        collect_sorted_rows(random_opening_draws(spark, single_case_dir, seed=6))
        != expected
    )


def test_each_mode_draws_for_expected_periods_and_simulations(spark, tmp_path):
    draws = collect_draws(
        random_opening_draws(
            spark, write_scenario_study(tmp_path, [(2, 5), (0, 5), (2, 0), (-1, 5)])
        )
    )
    periods = {"stage": (1, 2, 3), "year": (2023, 2024)}
    assert set(draws) == {
        (case_id, f"{unit}_{'each' if simulation else 'shared'}", simulation, period)
        for case_id, n_sims in ((1, 2), (2, 0), (3, 2))
        for simulation in range(n_sims + 1)
        for unit in periods
        for period in periods[unit]
    }
    for (case_id, *_), scenarios in draws.items():
        assert (
            len(set(scenarios) & {1, 2, 3, 4, 5}) == 2
            if case_id == 1
            else scenarios == [0]
        )


def test_opening_tables_match_random_draws(spark, tmp_path):
    folder = write_scenario_study(tmp_path, [(3, 9)], n_stages=7)
    rules = assignment.ScenarioRules(
        random_index=True, random_openings="stage_each", seed=5
    )
    draws = collect_draws(random_opening_draws(spark, folder, seed=5))
    index = collect_draws(random_scenario_index(spark, folder, seed=5))
    stages = Study(spark, folder).usable_stages
    december, april = 1, 7
    for row in assignment.simulation_openings(stages, rules).collect():
        index_openings = [index[1, row.stage][row.simulation - 1]] * 3
        assert row.openings == (
            draws[1, "stage_each", row.simulation, april]
            if row.stage == april
            else index_openings
        )
    for row in assignment.shared_openings(stages, rules).collect():
        assert (
            row.openings
            == draws[1, "stage_each", 1, april if row.stage == april else december]
        )


def test_rejects_unknown_draw_mode():
    with pytest.raises(ValueError, match="random_openings"):
        assignment.ScenarioRules(random_openings="weekly")
