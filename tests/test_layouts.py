"""Test the exported file layouts against hand-written expected lines."""

from datetime import date

import pytest

from gridprep.plans.export.jobs import (
    agreement_file_lines,
    export_selected,
    plant_file_lines,
)
from tests.support import (
    make_cell_rows,
    read_data_lines,
    make_case_rows,
    collect_sorted_rows,
    make_stage_rows,
    read_case_tree,
    write_study,
)

EXPECTED = {
    "block_catalog": [
        "       3",
        "    001    001      056    001    001    'Bloque 01'",
        "    002    001      070    001    001    'Bloque 02'",
        "    003    001      042    001    001    'Bloque 03'",
    ],
    "bus_list": ["     1", "       1       'Norte'"],
    "line_config": [
        "           1          T             'M'         1000.d0",
        "'N->S'".ljust(48)
        + "      93.2       50.0        7        8     220.0   1.001   2.000      T           3            F",
    ],
    "battery_config": [
        "1          1",
        "4     B1",
        "          1",
        "     Sol     0.95",
        "7     0.90     0.0     120.0",
    ],
    "reservoir_bounds": [
        " 1 ",
        "'Lago'",
        "     1",
        "     01     001  0.0200000  1.0000000",
    ],
    "soft_minimums": [" 1 ", "'Lago'", "    01", "     001  0.0200000    12.5000"],
    "scenario_index": ["      02      01", "   001   001   02   03"],
    "shared_openings": ["      01", "   001   001    02   02   03"],
    "extraction_limits": ["1", "'Lago'" + " " * 25, "25.5", "'Gas'"],
    "spill_rules": ["1", "'Lago'", "1500", "nan"],
    "efficiency_segments": [
        *("1", "'Lago'", "'Lago'", "1.5", "1"),
        "     1    0.000000    0.00025000   1.25000000  1.0E06",
    ],
    "seepage_curves": [
        *("1", "'Lago'     ", "6.5         ", "2"),
        "     1     0.0          0.010000000    0.000000000",
        "     2     400.0        0.005000000    2.000000000",
        "'Gas'",
    ],
    "power_curves": [
        "1",
        "'Lago'     ",
        "'Lago'         ",
        "1",
        "0.0          0.100000000  300.000000000",
    ],
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    april = date(2024, 4, 1)
    restriction = {
        "entity": "Lago",
        "start_date": april,
        "end_date": date(2024, 5, 1),
        "level_min": 10.0,
    }
    linear_segment = {
        "form": "poly",
        "lo_closed": True,
        "hi_closed": True,
        "x_shift": 0,
        "x_scale": 1,
        "x_power": 1,
    }
    sheets = [
        make_cell_rows("Hidrología", 1, 3, [2], [""], [3]),
        make_cell_rows("Baterias", 6, 0, [4, " B1 ", 7, 0.9, "", 120, "Sol", 0.95]),
        make_cell_rows("Extracciones", 1, 0, ["Lago", 25.5, "Gas"]),
        make_cell_rows("Rebalse", 1, 0, ["Lago", 1500, "#N/A"]),
        make_cell_rows("Rendimiento", 1, 0, ["Lago", 1.5, 0, 0.00025, 1.25, "1e6"]),
        make_cell_rows(
            "Filtraciones",
            1,
            0,
            ["Lago", "Gas", 6.5, 2, 1, 0, 0.01, 0],
            ["Lago", "", "", "", 2, 400, 0.005, 2],
        ),
        make_cell_rows("CENPMAX", 1, 0, ["Lago", "Lago", 1, 0, 0.1, 300]),
        make_cell_rows(
            "ConvenioA", 4, 4, [1, "Lago"], [1, 2], [2, "Uno", "Dos"], [1, 5582.25]
        ),
        make_cell_rows("ConvenioA", 49, 4, [1], [], [1, 60]),
        make_cell_rows("ConvenioB", 28, 4, [1, "#N/A"], [1, 200], [3, "T", "", 37.5]),
    ]
    return write_study(
        tmp_path_factory.mktemp("study"),
        stages=make_stage_rows(april, 7),
        energy_targets=make_case_rows(
            {"month_label": "Abr", "start_date": april, "n_days": 1}
        ),
        buses=make_case_rows({"bus_id": 7, "bus": "Norte"}),
        grid_lines=[
            (1, 1, "N->S", 93.15, 50.0, 7, 8, 220.0, 1.0005, 2.0, True, 3, False)
        ],
        plants=make_case_rows(
            {
                "plant_id": 2,
                "plant": "Gas",
                "plant_type": "T",
                "unit_cost": 45.25,
                "bus_id": 7,
                "p_min": -5.0,
            },
            {
                "plant_id": 1,
                "plant": "Lago",
                "plant_type": "E",
                "level_ini": 400.0,
                "vol_max": 1550.63,
            },
        ),
        date_overrides=make_case_rows(
            {"sheet": "reservoir", "level_max": 500.0, **restriction},
            {"sheet": "soft", "unit_cost": 12.5, **restriction},
        ),
        curve_segments=[
            {
                "segment_id": 1,
                "reservoir": "lago",
                "curve": "volume",
                "coef": [0, 2],
                **linear_segment,
            }
        ],
        sheet_cells=[cell for sheet in sheets for cell in sheet],
    )


@pytest.fixture(scope="module")
def case_folder(spark, study, tmp_path_factory):
    root = tmp_path_factory.mktemp("layouts")
    export_selected(spark, study, str(root), EXPECTED)
    return root / "case_id=1"


@pytest.mark.parametrize("name", EXPECTED)
def test_layout(case_folder, name):
    assert read_data_lines(case_folder / f"{name}.dat") == EXPECTED[name]


@pytest.mark.parametrize(("single_bus", "bus"), [(False, 7), (True, 1)])
def test_plants_are_grouped_by_type_after_count_header(
    spark, study, tmp_path, single_bus, bus
):
    flags = "1    F       F       F       F           F          0           0"
    start_stop = "             0.0    0.0 F       0"
    expected = [
        "        2             1            0         0          0          0",
        "  F      F        F            F          00",
        "    1 " + "'Lago'".ljust(50) + flags,
        "           000.0  000.0     nan     nan",
        start_stop,
        "             0.0  0.000      0      0      0    0.0  0000.0"
        + "  0.8000000  0.0000000  0.0000000  1.5506300  1.0E+9       F",
        "    2 " + "'Gas'".ljust(50) + flags,
        "          -005.0  000.0   000.0   000.0",
        start_stop,
        f"            45.3    nan      {bus}      0      0    0.0  0000.0",
    ]
    lines_df = plant_file_lines(spark, study, str(tmp_path), single_bus)
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
        enumerate(expected, start=1)
    )
    path = tmp_path / "case_id=1" / "plant_config.dat"
    assert read_data_lines(path) == expected
    markers = (
        "# Reservoirs",
        "'Lago'",
        "# Run-of-river plants",
        "# Thermal",
        "'Gas'",
        "# Batteries and",
    )
    offsets = [path.read_text().index(marker) for marker in markers]
    assert offsets == sorted(offsets)


def test_agreements_list_each_parameter_under_a_comment(spark, study, tmp_path):
    rows = collect_sorted_rows(agreement_file_lines(spark, study, str(tmp_path)))
    path_a, path_b = (
        tmp_path / "case_id=1" / f"agreement_{letter}.dat" for letter in "ab"
    )
    assert [row[-1] for row in rows] == read_data_lines(path_a) + read_data_lines(
        path_b
    )
    assert read_data_lines(path_a)[:5] == ["'Lago'", " 2", "'Uno'", "'Dos'", " 5582.25"]
    assert path_a.read_text().splitlines()[-9:] == [
        *("# Table by stage", "# Parameter 42", " 0", "# Parameter 44"),
        *("# Table by stage", "# Parameter 46", " 1", "# Parameter 48", " 1 60"),
    ]
    assert (
        "# Parameter 25\n #N/A\n# Parameter 26\n 200\n# Parameter 27\n T nan 37.5\n"
        in path_b.read_text()
    )


@pytest.mark.parametrize("names", [[], ["Uno"], ["Uno", "Dos", "Tres"]])
def test_name_list_has_exactly_one_line_per_name(spark, tmp_path, names):
    parameter_rows = ([1, len(names)], [len(names), *names])
    cells = make_cell_rows("ConvenioA", 5, 4, *parameter_rows) + make_cell_rows(
        "ConvenioB", 8, 4, *parameter_rows
    )
    agreement_file_lines(
        spark, write_study(tmp_path / "input", sheet_cells=cells), str(tmp_path)
    )
    count_line = f" {len(names)}\n"
    name_lines = "".join(f"'{name}'\n" for name in names)

    def format_parameters(n_parameters: int, values: dict[int, str]) -> str:
        """Format the numbered parameters, treating any missing from ``values`` as an empty numeric line."""
        return "".join(
            f"# Parameter {number}\n" + values.get(number, "\n")
            for number in range(1, n_parameters + 1)
        )

    empty_name, zero = "''\n", " 0\n"
    defaults = dict.fromkeys([1, 25, 26, 28, 29, 31, 32], empty_name) | dict.fromkeys(
        [4, 5, 24, 34, 40], zero
    )
    tables = "".join(
        f"# Table by stage\n# Parameter {n}\n 0\n# Parameter {n + 2}\n"
        for n in (42, 46)
    )
    expected_a = (
        format_parameters(40, defaults | {2: count_line, 3: name_lines}) + tables
    )
    expected_b = format_parameters(
        52,
        dict.fromkeys([1, 2, 3, 4, 47], empty_name)
        | {5: count_line, 6: name_lines, 44: ""},
    )
    assert read_case_tree(tmp_path) == {
        "case_id=1/agreement_a.dat": f"# First irrigation agreement\n{expected_a}",
        "case_id=1/agreement_b.dat": f"# Second irrigation agreement\n{expected_b}",
    }
