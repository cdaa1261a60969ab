"""Small test cases with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from gridprep.plans.calendars import jobs as calendars
from gridprep.plans.calendars.stages import slice_stages
from gridprep.plans.catalogs import jobs as catalogs
from gridprep.plans.demand import jobs as demand
from gridprep.plans.forecast import jobs as forecast
from gridprep.plans.inflows import jobs as inflows
from gridprep.plans.outages import jobs as outages
from gridprep.plans.scenarios import jobs as scenarios
from gridprep.plans.study import Study
from gridprep.sources.schemas import RUN_SCHEMAS, SHAPE_COLUMNS
from tests.support import (
    make_cell_rows,
    frame,
    make_case_rows,
    collect_sorted_rows,
    make_stage_rows,
    write_study,
)

JANUARY = date(2024, 1, 1)


def make_date_override(sheet, entity, first_day, last_day, **values):
    start, end = (JANUARY + timedelta(day - 1) for day in (first_day, last_day))
    return {
        "sheet": sheet,
        "entity": entity,
        "start_date": start,
        "end_date": end,
        **values,
    }


def test_hydrological_year_starts_in_april(spark, tmp_path):
    study_dir = write_study(
        tmp_path, stages=make_stage_rows(date(2024, 3, 1), 7, 8, 16, 30)
    )
    calendar_df = calendars.stage_calendar(spark, study_dir)
    assert collect_sorted_rows(
        calendar_df, "stage", "hydro_year", "snowmelt", "week_no", "discount"
    ) == [
        (1, 1, False, 10, 1),
        (2, 1, False, 11, 1),
        (3, 1, True, 12, 1),
        (4, 2, False, 13, pytest.approx(1.007974)),
    ]
    assert collect_sorted_rows(slice_stages(calendar_df, skip=1, take=2), "stage") == [
        (2,),
        (3,),
    ]


def test_block_demand_allocates_target_by_weight_and_prorates_project_load(
    spark, tmp_path
):
    shapes = [
        {"sector": "R", "bus": bus if hour == 1 else None, "hour_no": hour}
        | dict.fromkeys(SHAPE_COLUMNS, weight)
        for bus, weight in (("Small", 1.0), ("Large", 3.0))
        for hour in range(1, 25)
    ]
    study_dir = write_study(
        tmp_path,
        stages=make_stage_rows(JANUARY, 7),
        energy_targets=make_case_rows(
            {"month_label": "Ene", "start_date": JANUARY, "n_days": 7, "gwh_r": 67.2}
        ),
        load_shapes=make_case_rows(*shapes),
        sheet_cells=make_cell_rows(
            "Proyectos", 4, 0, ["2024-01-03", "2024-01-05", "Large", "70"]
        ),
    )
    assert collect_sorted_rows(
        demand.block_demand(spark, study_dir), "bus_rank", "block", "n_hours", "mw"
    ) == [
        (rank, block, hours, mw)
        for rank, mw in ((1, 100), (2, 320))
        for block, hours in ((1, 56), (2, 70), (3, 42))
    ]


def test_stage_costs_use_last_override_and_keep_stages_with_superseded_changes(
    spark, tmp_path
):
    study_dir = write_study(
        tmp_path,
        stages=make_stage_rows(JANUARY, 7, 7),
        plants=make_case_rows(
            *({"plant": name, "plant_type": "T", "unit_cost": 10.0} for name in "ABC")
        ),
        date_overrides=make_case_rows(
            make_date_override("cost", "A", 1, 4, unit_cost=20.0),
            make_date_override("cost", "A", 3, 5, unit_cost=30.0),
            make_date_override("cost", "B", 1, 7, unit_cost=20.0),
            make_date_override("cost", "B", 1, 7, unit_cost=10.0),
            make_date_override("cost", "C", 1, 14, unit_cost=10.004),
        ),
    )
    costs = collect_sorted_rows(
        outages.stage_costs(spark, study_dir), "plant", "stage", "unit_cost"
    )
    assert costs == [("A", 1, pytest.approx(150 / 7)), ("B", 1, 10)]


def test_line_stays_operative_when_outage_covers_half_a_stage(spark, tmp_path):
    outage = {"limit_ab": 0.0, "limit_ba": 0.0, "operative": False}
    study_dir = write_study(
        tmp_path,
        stages=make_stage_rows(JANUARY, 8, 8),
        grid_lines=[(1, 1, "L", 100.0, 100.0, 1, 2, 220.0, 1.0, 1.0, True, 3, True)],
        date_overrides=make_case_rows(
            make_date_override("line", "L", 1, 4, **outage),
            make_date_override("line", "L", 9, 13, **outage),
        ),
    )
    assert collect_sorted_rows(outages.line_outage_runs(spark, study_dir)) == [
        (1, "L", 4, 6, 0, 0, False)
    ]


def test_edited_reservoir_runs_expand_to_case_stages(spark, tmp_path):
    runs = [
        (1, "A", 1, 0, 2, 0.1, 1.0),
        (1, "A", 2, 2, 2**31 - 1, None, 1.0),
        (1, "B", 1, 3, 2, 0.3, 1.0),
    ]
    table_overrides = {
        "reservoir_bound_runs": frame(spark, runs, RUN_SCHEMAS["reservoir_bound_runs"])
    }
    study = Study(
        spark,
        write_study(tmp_path, stages=make_stage_rows(JANUARY, 31, 29, 31)),
        given=table_overrides,
    )
    bounds = collect_sorted_rows(
        study.run_bounds, "plant", "stage", "hydro_month", "vol_min"
    )
    assert bounds == [("A", 1, 10, 0.1), ("A", 2, 11, None), ("A", 3, 12, None)]


def test_overlapping_block_ranges_are_not_deduplicated(spark, tmp_path):
    ranges = (
        {"sheet": "plant", "entity": "A", "first_block": start, "last_block": end}
        for start, end in ((1, 3), (3, 4), (2, 2))
    )
    study_dir = write_study(
        tmp_path,
        stages=make_stage_rows(JANUARY, 7),
        plants=make_case_rows({"plant_id": 1, "plant": "A", "plant_type": "T"}),
        block_ranges=make_case_rows(*ranges),
    )
    blocks = collect_sorted_rows(
        outages.plant_outage_blocks(spark, study_dir), "pass_no", "block", "hydro_month"
    )
    assert blocks == [
        (1, 1, 10),
        (1, 2, 10),
        (1, 3, 10),
        (1, 3, 10),
        (1, 4, 1),
        (2, 2, 10),
    ]


def test_block_inflows_weight_weeks_by_days_and_start_second_year_in_april(
    spark, tmp_path
):
    flows = [
        (1, source, 1, "A", 1, week, 100.0 * (source - 1) + 10 * ((week - 1) % 4 + 1))
        for source in (1, 2)
        for week in range(1, 49)
    ]
    explicit_inflow = (1, 0, 1, "A", 1, 2, 5.555)
    study_dir = write_study(
        tmp_path,
        stages=make_stage_rows(date(2024, 2, 1), 29, 31, 30),
        inflows=[*flows, explicit_inflow],
    )
    first_blocks_df = inflows.block_inflows(spark, study_dir).filter("block % 3 = 1")
    assert collect_sorted_rows(first_blocks_df, "stage", "flows") == [
        (1, [25.52]),
        (2, [5.56]),
        (3, [125.33]),
    ]


def test_scenarios_are_remapped_into_forecast_band(spark, tmp_path):
    flows = [
        (1, 1, n, plant, n, 38, 60.0 - 10 * n) for plant in "ABC" for n in range(1, 6)
    ]
    hm3_per_flow = 8 * 0.0864
    band = {
        "week2_forecast": True,
        "week2_vmin": 19 * hm3_per_flow,
        "week2_vmax": 41 * hm3_per_flow,
    }
    study_dir = write_study(
        tmp_path,
        stages=make_stage_rows(JANUARY, 7, 8),
        inflows=flows,
        plants=make_case_rows(
            {"plant": "A", **band},
            *(
                {"plant": plant, "week2_associate": associate}
                for plant, associate in ("BA", "CB")
            )
        ),
        sheet_cells=make_cell_rows("Datos", 0, 16, ["Flag Pronóstico 2s", "TRUE"]),
    )
    scenario_map_df = forecast.forecast_scenario_map(spark, study_dir).filter(
        "kind = 'week2'"
    )
    expected = {
        "own": [2, 2, 3, 4, 4],
        "associate": [2, 2, 3, 4, 4],
        "identity": [1, 2, 3, 4, 5],
    }
    assert [
        row[2:]
        for row in collect_sorted_rows(
            scenario_map_df, "plant", "scenario", "origin", "mapped_scenario"
        )
    ] == [
        (origin, scenario)
        for origin, targets in expected.items()
        for scenario in targets
    ]


def test_scenario_index_increments_and_wraps_unless_pinned(spark, tmp_path):
    settings = make_cell_rows(
        "Hidrología", 1, 3, ["5"], [""], ["5.0"], ["1"], ["3"], ["4"]
    )
    study_dir = write_study(
        tmp_path, stages=make_stage_rows(date(2024, 3, 1), 31, 30), sheet_cells=settings
    )

    def collect_scenarios(job):
        return [
            row[2]
            for row in collect_sorted_rows(
                job(spark, study_dir), "stage", "simulation", "scenario"
            )
        ]

    assert collect_scenarios(scenarios.scenario_index) == [1, 2, 3, 4, 5, 2, 3, 4, 5, 1]
    assert collect_scenarios(scenarios.pinned_scenario_index) == [
        1,
        2,
        3,
        4,
        5,
        1,
        5,
        3,
        4,
        2,
    ]


def test_volumes_are_scaled_by_the_nearest_power_of_ten(spark, tmp_path):
    study_dir = write_study(
        tmp_path,
        plants=make_case_rows({"plant_id": 1, "plant_type": "E", "vol_max": 1550.63}),
    )
    scaled_rows = collect_sorted_rows(
        catalogs.reservoir_config(spark, study_dir),
        "scale_factor",
        "vol_max",
        "vol_min",
    )
    assert scaled_rows == [(1e9, pytest.approx(1.55063), 0)]
