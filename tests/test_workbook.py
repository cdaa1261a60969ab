"""End-to-end tests that import hand-written workbook cells into typed tables and export a case folder."""

from datetime import date

import pytest

from gridprep import cli
from gridprep.plans.curves.loading import get_curve_table
from gridprep.plans.export.case_files import REQUIRED_FILES
from gridprep.plans.export.jobs import export_from_workbooks
from gridprep.plans.inflows.jobs import block_inflows
from gridprep.plans.sheets.workbook import WorkbookNames, profile_fields
from gridprep.sources.tables import read_table
from tests.support import (
    make_cell_rows,
    read_data_lines,
    collect_sorted_rows,
    write_study,
)

WEEK_TITLES = [f"week {week}" for week in range(1, 49)]
STATUSES = ["FALSE", " True ", "2", "0.0", "VERDADERO", "#N/A"]

SHEETS = [
    make_cell_rows("Etapas", 0, 0, ["A title"]),
    make_cell_rows(
        "Etapas",
        3,
        0,
        ["Nº Bloques", "Etapa", " Final ", "Inicial", "Nº Días"],
        ["3.0", 1, "2024-04-07", "2024-04-01 00:00:00", 7],
        [3, 2, None, "2024-04-08", 8],
    ),
    make_cell_rows(
        "Etapas",
        3,
        0,
        ["Etapa", "Inicial", "N° Días", "Nº Bloques"],
        [1, "2024-04-01", 7, 3],
        case_id=2,
    ),
    make_cell_rows(
        "Consumo",
        3,
        5,
        ["GWh", "Mes", "GWh", "GWh", "Festivos"],
        [1, "Abr", "2,5", 3],
        [*[None] * 4, "2024-01-01"],
    ),
    make_cell_rows(
        "Demanda-L",
        5,
        0,
        ["LIBRE", "HORA", "DO", "LU", "LU", "DO"],
        ["Norte", 1, 0.1, 0.2, 0.3, 0.4],
    ),
    make_cell_rows("Nodos", 4, 0, ["Nombre", "Nº"], ["Norte", 9]),
    make_cell_rows("Centrales", 5, 0, [7, "Lago", "E", *[None] * 5, "TRUE", "0", None]),
    make_cell_rows(
        "Baterias",
        5,
        0,
        ["BATERIAS", "Máxima", "INDICE", "Conectada a la Barra"],
        ["B1", 120, 4, 9],
    ),
    make_cell_rows(
        "CV_MP",
        4,
        1,
        ["NAME", "DATE1", "DATE2", "CV"],
        ["Gas", "2024-04-01", "2024-04-09", 45.5],
    ),
    make_cell_rows("CV_MP", 4, 1, ["NAME"], ["Shadowed"], case_id=2)
    + make_cell_rows("CVariable", 0, 0, [" "], case_id=2),
    make_cell_rows(
        "MantEMB",
        4,
        0,
        ["EMBALSE", "INICIAL", "FINAL", "MÍNIMA", "MÁXIMA"],
        ["Lago", "2024-01-01", "2025-01-01", 101, 999],
    ),
    make_cell_rows(
        "MantLIN",
        4,
        1,
        ["LÍNEA", "OPERATIVA"],
        *(["N->S", status] for status in STATUSES),
    ),
    make_cell_rows("MantLIN", 5, 8, ["N->E", 2, 5, 10, 20, "TRUE"]),
    make_cell_rows(
        "Limitaciones(3)", 4, 1, ["CENTRAL", "P_MAX", "P_MIN"], ["Gas", 80, "low"]
    ),
    make_cell_rows(
        "Caudales_Ah1",
        4,
        0,
        ["CENTRAL", "Year", *WEEK_TITLES, "1", "2"],
        ["Lago", 1960, *[10] * 48, 11, None],
        ["Río", 1960, *[5] * 48],
        ["Lago", 1961, *[20] * 48, None, 22],
    ),
    make_cell_rows("Vertidos", 1, 0, ["Lago"]),
]


@pytest.fixture(scope="module")
def cells(tmp_path_factory):
    return write_study(
        tmp_path_factory.mktemp("workbook"),
        workbook_cells=[cell for sheet in SHEETS for cell in sheet] * 2,
    )


@pytest.fixture(scope="module")
def imported(spark, cells):
    alias_args = [
        "--sheets",
        "Nodos=Barras",
        "Vertidos=Rebalse",
        "--headers",
        "Barras.bus=Nombre",
    ]
    assert cli.main(["import", cells, f"{cells}/tables", *alias_args]) == 0
    return f"{cells}/tables"


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        (
            "stages",
            "case_id seq start_date end_date n_days",
            [
                (1, 4, date(2024, 4, 1), None, 7),
                (1, 5, date(2024, 4, 8), None, 8),
                (2, 4, date(2024, 4, 1), None, None),
            ],
        ),
        ("energy_targets", "gwh_r gwh_l gwh_ld holiday", [(1, None, 3, None)]),
        (
            "load_shapes",
            "sector bus do_01 lu_01 lu_02 do_02 tr_01",
            [("L", "Norte", 0.1, 0.2, 0.3, 0.4, None)],
        ),
        (
            "plants",
            "plant_id plant future_cost stochastic weekly_stats",
            [(7, "Lago", True, False, None)],
        ),
        ("batteries", "battery_id battery cap_max cap_min", [(4, "B1", 120, None)]),
        (
            "date_overrides",
            "sheet seq entity unit_cost operative p_max",
            [
                ("cost", 5, "Gas", 45.5, None, None),
                ("limit", 5, "Gas", None, None, 80),
                *(
                    ("line", seq, "N->S", None, operative, None)
                    for seq, operative in enumerate(
                        [False, True, True, False, None, None], 5
                    )
                ),
                ("reservoir", 5, "Lago", None, None, None),
            ],
        ),
        (
            "block_ranges",
            "sheet entity last_block operative",
            [("line", "N->E", 5, True)],
        ),
        ("buses", "bus_id bus", [(9, "Norte")]),
        ("grid_lines", "line_name", []),
    ],
)
def test_columns_are_resolved_by_header_or_position(
    spark, imported, table, columns, expected
):
    assert (
        collect_sorted_rows(read_table(spark, imported, table), *columns.split())
        == expected
    )


def test_missing_headers_and_unparseable_cells_are_reported(spark, imported):
    missing_headers = set(
        collect_sorted_rows(
            spark.read.parquet(f"{imported}/_reports/missing_headers"),
            "case_id",
            "sheet",
            "field",
        )
    )
    assert {
        (1, "Etapas", "end_date"),
        (2, "Etapas", "n_days"),
        (1, "Limitaciones(3)", "end_date"),
    } <= missing_headers
    assert (
        not {(1, "Etapas", "n_days"), (1, "Barras", "bus"), (1, "Líneas", "kv")}
        & missing_headers
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{imported}/_reports/unreadable_cells"),
        "sheet",
        "row_no",
        "field",
        "cell_text",
    ) == [
        ("Consumo", 4, "gwh_l", "2,5"),
        ("Limitaciones(3)", 5, "p_min", "low"),
        ("MantLIN", 9, "operative", "VERDADERO"),
        ("MantLIN", 10, "operative", "#N/A"),
    ]


def test_profile_counts_nulls_for_missing_column(spark, imported):
    profile_df = profile_fields(
        {"stages": read_table(spark, imported, "stages")}
    ).filter("field = 'n_days'")
    assert collect_sorted_rows(profile_df, "case_id", "n_rows", "n_null") == [
        (1, 2, 0),
        (2, 1, 1),
    ]


def test_auxiliary_sheets_are_stored_as_raw_cells(spark, imported):
    sheets = {
        sheet
        for (sheet,) in collect_sorted_rows(
            read_table(spark, imported, "sheet_cells"), "sheet"
        )
    }
    assert sheets == {"Baterias", "CV_MP", "Limitaciones(3)", "Rebalse"}


def test_block_inflows_reads_imported_tables(spark, imported):
    flows = collect_sorted_rows(
        block_inflows(spark, imported).filter("block IN (1, 4)"),
        "plant",
        "stage",
        "flows",
    )
    assert flows == [
        ("Lago", 1, [11, 20]),
        ("Lago", 2, [10, 22]),
        ("Río", 1, [5]),
        ("Río", 2, [5]),
    ]


def test_exports_case_folder_from_cells_and_curves_with_custom_names(
    spark, cells, tmp_path
):
    (tmp_path / "knots.csv").write_text(
        "reservoir,level_m,volume_hm3\nLago,100,0\nLago,104,2\n"
    )
    assert (
        cli.main(["curves", str(tmp_path / "knots.csv"), str(tmp_path / "curves")]) == 0
    )
    written_df = export_from_workbooks(
        spark,
        cells,
        str(tmp_path),
        file_names={"reservoir_bounds.dat": "embalses.txt"},
        sheet_names=WorkbookNames(
            {"Nodos": "Barras", "Vertidos": "Rebalse"}, {"Barras": {"bus": "Nombre"}}
        ),
        curves=get_curve_table(spark, str(tmp_path / "curves")).read(),
    )
    assert collect_sorted_rows(written_df, "case_id", "default_name") == sorted(
        (1, name) for name in (*REQUIRED_FILES, "spill_rules.dat")
    )
    folder = tmp_path / "case_id=1"
    assert collect_sorted_rows(written_df, "file_name") == sorted(
        (path.name,) for path in folder.iterdir()
    )
    assert (
        read_data_lines(folder / "embalses.txt")[-1]
        == "     01     002  0.5000000  2.0000000"
    )
    assert read_data_lines(folder / "bus_list.dat") == [
        "     1",
        "       1       'Norte'",
    ]
    assert read_data_lines(folder / "battery_config.dat")[1] == "4     B1"
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "_reports" / "cases_without_folder")),
        "case_id",
    ) == [(2,)]


def test_rejects_header_aliases_for_unknown_fields():
    with pytest.raises(ValueError, match="No such fields"):
        WorkbookNames(headers={"Barras": {"name": "Nombre"}}).main_sheets()
