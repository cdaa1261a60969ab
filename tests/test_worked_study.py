"""End-to-end tests of a two-day case against hand-calculated demand, outage, audit and file outputs.

The only bus with demand has weight h in hour h. Daily weights sum to 300 and the two-day energy target
is 600 MWh, so demand is h MW in hour h. The three blocks cover hours 1-8, 9-18 and 19-24, with
mean demands of 4.5, 13.5 and 21.5 MW.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from gridprep.cli import discover_jobs
from gridprep.sources.schemas import SHAPE_COLUMNS
from tests.support import (
    make_cell_rows,
    make_case_rows,
    collect_sorted_rows,
    make_stage_rows,
    write_study,
)

# The last day of week 1 and the first day of week 2 of the hydrological year.
FIRST, SECOND = date(2024, 4, 7), date(2024, 4, 8)
HOURS = range(1, 25)

# Expected output rows for each job, excluding the case_id column.
EXPECTED = {
    "system_demand": [
        (1, day, h, 1 + (h > 8) + (h > 18), h) for day in (FIRST, SECOND) for h in HOURS
    ],
    "patched_block_demand": [
        ("Norte", 1, 4.5, 4.5, 0),
        ("Norte", 2, 13.5, 52, 3),
        ("Norte", 3, 21.5, 20.5, 1),
    ],
    "shortage_blocks": [
        ("Falla_3", 1, 1, 0, 0.45),
        ("Falla_3", 2, 1, 0, 1.35),
        ("Falla_3", 3, 1, 0, 2.15),
    ],
    "load_duration_quantiles": [("Norte", 2024, 48, 24, 12.5, 2, 12, 23)],
    "bus_supply_margin": [("Norte", 1, 22.5, 48, 24, 4, 4)],
    "bus_demand_mismatch": [("Sur", "catalog_only", 2)],
    "stage_energy_balance": [(1, 0.6, 0.6, 0, 0, 1)],
    "block_capacity_margin": [
        (block, 1, mw, 15.75, 9, 9 / mw)
        for block, mw in enumerate([4.5, 13.5, 21.5], start=1)
    ],
    "plant_daily_limits": [
        ("Gas", FIRST, 1, 9, "fuel", 2),
        ("Gas", SECOND, 3, 22.5, "major", 1),
    ],
    "renewable_hourly_power": [
        ("Gas", 1, day, h, 0.5, 2) for day in (FIRST, SECOND) for h in HOURS
    ],
    "line_outage_blocks": [
        ("L", 1, 75, 100, True, "computed"),
        ("L", 2, 100, 100, True, "manual"),
        ("L", 3, 100, 100, True, "manual"),
        ("L", 5, None, 7, False, "manual"),
        ("Otra", -5, 1, 2, True, "manual"),
    ],
    "daily_inflows": [
        ("Río", 1, FIRST, 1, 1, [10, 1]),
        ("Río", 1, SECOND, 2, 1, [15, None]),
    ],
}

EXPECTED_FILE_LINES = {
    "stage": [
        "       1   'H'",
        "  001  001    001     F       48    1.000000    '3 Bloques'",
    ],
    "cost": [" 1 ", "'Gas'", "    01", "   01     001     045.0"],
    "demand": [
        "2",
        "'Norte'",
        "3",
        "   01    001      4.50",
        "   01    002     13.50",
        "   01    003     21.50",
        "'Sur'",
        " 0 ",
    ],
    "inflow": [
        f"    1{' ' * 41}2",
        "'Río'",
        "003",
        *(f"  001     00{block}   12.50     nan" for block in (1, 2, 3)),
    ],
    "line_outage": [
        *(" 2 ", "'L'", "    04"),
        "   001              75.0      100.0         T",
        "   002             100.0      100.0         T",
        "   003             100.0      100.0         T",
        "   005               nan        7.0         F",
        *("'Otra'", "    01"),
        "   -05               1.0        2.0         T",
    ],
    "plant_outage": [
        *(" 2 ", "'Gas'", f"    01{' ' * 17}01"),
        "     01      002        1     0.00     2.68",
        *("'Falla_3'", f"    03{' ' * 17}01"),
        "   01      001        1      0.0     0.45",
        "   01      002        1      0.0     1.35",
        "   01      003        1      0.0     2.15",
    ],
    "opening": ["      01      01", "   001   001    01   02"],
}
EXPECTED |= {
    f"{name}_file_lines": list(enumerate(lines, start=1))
    for name, lines in EXPECTED_FILE_LINES.items()
}


def between(
    sheet: str, entity: str, start_date: date, end_date: date, **values
) -> dict:
    return {
        "sheet": sheet,
        "entity": entity,
        "start_date": start_date,
        "end_date": end_date,
        **values,
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    nominal_values = {"p_min": 1.0, "p_max": 22.5, "unit_cost": 40.0}
    corrections = [
        (2, "add", 9),
        (2, "set", 50),
        (2, "add", 2),
        (3, "add", -1),
        (4, "set", 1),
    ]
    study_dir = write_study(
        tmp_path_factory.mktemp("worked"),
        stages=make_stage_rows(FIRST, 2),
        energy_targets=make_case_rows(
            {"month_label": "Abr", "start_date": FIRST, "n_days": 2, "gwh_r": 0.6}
        ),
        load_shapes=make_case_rows(
            *(
                {
                    "sector": "R",
                    "bus": "Norte",
                    "hour_no": h,
                    **dict.fromkeys(SHAPE_COLUMNS, h),
                }
                for h in HOURS
            )
        ),
        buses=make_case_rows(
            {"bus_id": 1, "bus": "Norte"}, {"bus_id": 2, "bus": "Sur"}
        ),
        grid_lines=[(1, 1, "L", 100.0, 100.0, 1, 2, 220.0, 1.0, 1.0, True, 3, True)],
        plants=make_case_rows(
            {
                "plant_id": 1,
                "plant": "Gas",
                "plant_type": "T",
                "bus_id": 1,
                **nominal_values,
            },
            {
                "plant_id": 2,
                "plant": "Falla_3",
                "plant_type": "F",
                "bus_id": 1,
                "p_max": 999.0,
            },
        ),
        date_overrides=make_case_rows(
            between("major", "Gas", SECOND, SECOND, p_min=3.0),
            between("fuel", "Gas", FIRST, SECOND, p_max=9.0),
            between("cost", "Gas", SECOND, date(2030, 1, 1), unit_cost=50.0),
            between(
                "line", "L", FIRST, FIRST, limit_ab=50.0, limit_ba=100.0, operative=True
            ),
        ),
        block_ranges=[
            (1, "line", 1, "L", 3, 5, None, None, None, 7.0, None),
            (1, "line", 2, "L", 2, 4, None, None, 100.0, 100.0, True),
            (1, "line", 3, "Otra", -5, -5, None, None, 1.0, 2.0, True),
            (1, "plant", 1, " Gas", 2, 2, None, 2.6749999999999994, None, None, None),
        ],
        inflows=[
            (1, 1, 1, "Río", 1, 1, 10.0),
            (1, 1, 1, "Río", 1, 2, 15.0),
            (1, 1, 2, "Río", 2, 1, 1.0),
        ],
        sheet_cells=[
            *make_cell_rows("Hidrología", 1, 3, [1], [""], [2]),
            *make_cell_rows(
                "Ajustes",
                1,
                0,
                *(["demand", "Norte", *correction] for correction in corrections),
            ),
            *make_cell_rows(
                "ERNC(6)", 5, 0, ["Gas", 1, 0, 1], ["Gas", 1, 24, 96], ["Gas", 2, 1, 1]
            ),
        ],
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: collect_sorted_rows(job(spark, study_dir).drop("case_id")),
                discover_jobs()[name],
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    approx_rows = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in results[name].result()
    ]
    assert approx_rows == EXPECTED[name]


def test_january_to_march_reuse_december_openings(spark, tmp_path):
    stages = make_stage_rows(date(2024, 12, 1), 31, 7, 7, 7, 10, 59, 30)
    study_dir = write_study(
        tmp_path,
        stages=stages,
        sheet_cells=make_cell_rows("Hidrología", 1, 3, [2], [""], [3]),
    )
    first_draw, second_draw = [2, 3], [3, 1]
    shared_rows = collect_sorted_rows(
        discover_jobs()["shared_openings"](spark, study_dir),
        "stage",
        "draw_stage",
        "openings",
    )
    assert shared_rows == [
        *((stage, 1, first_draw) for stage in range(1, 7)),
        (7, 7, second_draw),
    ]

    monthly_rows = collect_sorted_rows(
        discover_jobs()["monthly_programme_openings"](spark, study_dir),
        "simulation",
        "stage",
        "openings",
    )
    assert [row[-1] for row in monthly_rows] == [
        *[[1]] * 4,
        second_draw,
        first_draw,
        second_draw,
        *[[2]] * 4,
        [2, 2],
        [2, 2],
        second_draw,
        *[[3]] * 4,
        [3, 3],
        [3, 3],
        second_draw,
    ]
