"""Tests for exporting case folders: output files, exact contents, options and failure handling."""

import re
import shutil
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gridprep import cli
from gridprep.plans.export.case_files import ALL_FILES, OPTIONAL_FILES
from gridprep.plans.export.editable_runs import export_runs
from gridprep.plans.export.jobs import export_all, export_selected
from gridprep.plans.export.options import ExportOptions
from gridprep.plans.export.reconcile import reconcile_folders
from gridprep.plans.scenarios.jobs import random_scenario_index
from gridprep.sources.schemas import RUN_SCHEMAS
from gridprep.statements import load_statement
from tests.awkward_study import BARE_CASE, REJECTED_CASE
from tests.support import (
    make_cell_rows,
    read_data_lines,
    frame,
    make_case_rows,
    collect_sorted_rows,
    run_sql,
    make_stage_rows,
    read_case_tree,
    write_study,
)


def run_statement(name, folder):
    return run_sql(load_statement(name), folder).to_pylist()


def write_tree(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    return str(root)


def test_every_case_has_expected_files_and_row_counts(awkward, exported):
    root, manifest = exported
    case_ids, expected = [
        row["case_id"] for row in run_statement("staged_cases", awkward)
    ], {}
    for name in ALL_FILES:
        jobs = [Path(name).stem] + ["shortage_blocks"] * (
            name == "plant_outage_blocks.dat"
        )
        counts = Counter(
            row["case_id"] for job in jobs for row in run_statement(job, awkward)
        )
        expected |= {
            (c, name): counts[c]
            for c in case_ids
            if counts[c] or name not in OPTIONAL_FILES
        }
    assert manifest == expected
    assert set(read_case_tree(root)) == {
        f"case_id={case_id}/{name}" for case_id, name in expected
    }


@pytest.mark.parametrize(
    ("name", "lines"),
    [
        ("stage_calendar", "stage_file_lines"),
        ("block_demand", "demand_file_lines"),
        ("block_inflows", "inflow_file_lines"),
        ("stage_costs", "cost_file_lines"),
        ("line_outage_blocks", "line_outage_file_lines"),
        ("plant_outage_blocks", "plant_outage_file_lines"),
        ("simulation_openings", "opening_file_lines"),
    ],
)
def test_file_lines_match_reference_sql(awkward, exported, name, lines):
    expected = defaultdict(list)
    for row in sorted(run_statement(lines, awkward), key=lambda row: row["line_no"]):
        expected[row["case_id"]].append(row["line_text"])
    assert {
        c: read_data_lines(exported[0] / f"case_id={c}" / f"{name}.dat")
        for c in expected
    } == expected


def test_hour_index_is_ordered_by_stage_then_time(awkward, exported):
    stage_by_block = {
        (row["case_id"], row["block"]): row["stage"]
        for row in run_statement("case_blocks", awkward)
    }
    hours = [
        (stage_by_block[r["case_id"], r["block"]], *r.values())
        for r in run_statement("hour_index", awkward)
    ]
    for case_id in (1, 2, 3, BARE_CASE):
        records = [
            ",".join(map(str, hour[2:])) for hour in sorted(hours) if hour[1] == case_id
        ]
        assert read_data_lines(
            exported[0] / f"case_id={case_id}" / "hour_index.csv"
        ) == [
            "Año,Mes,Dia,Hora,Bloque",
            *records,
        ]


def test_export_reports_rejected_cases_and_unknown_names(spark, exported):
    def read_report(name):
        return spark.read.parquet(str(exported[0] / "_reports" / name))

    assert collect_sorted_rows(read_report("rejected_cases"), "case_id") == [
        (REJECTED_CASE,)
    ]
    assert ("Nobody",) in collect_sorted_rows(read_report("unknown_names"), "entity")
    assert read_report("failed_or_stale_files").isEmpty()


def test_single_case_rerun_with_reordered_input_is_byte_identical(
    awkward, exported, tmp_path
):
    (tmp_path / "input").mkdir()
    for path in Path(awkward).iterdir():
        table = pq.read_table(path)
        if "case_id" in table.column_names:
            table = table.filter(pc.field("case_id") == 3)
        pq.write_table(table[::-1], tmp_path / "input" / path.name)
    partial_output_dir = write_tree(
        tmp_path / "output", {"case_id=3/bus_list.dat": "old\n", "_staging-1/0": "hal"}
    )
    assert cli.main(["export", str(tmp_path / "input"), partial_output_dir]) == 0
    expected = {
        name: text
        for name, text in read_case_tree(exported[0]).items()
        if name.startswith("case_id=3/")
    }
    assert read_case_tree(tmp_path / "output") == expected


def test_refresh_rewrites_only_requested_files(spark, awkward, exported, tmp_path):
    case_dir = f"case_id={BARE_CASE}"
    existing_files = {
        f"{case_dir}/{name}.dat": "old\n"
        for name in ("bus_list", "line_config", "spill_rules", "agreement_a")
    }
    requested_files = ["bus_list", "spill_rules.dat", "no_such_file", "LINE_CONFIG"]

    def refresh(**kwargs):
        manifest = export_selected(
            spark, awkward, str(tmp_path), requested_files, **kwargs
        )
        return collect_sorted_rows(
            manifest.filter(f"case_id = {BARE_CASE}"), "file_name", "status", "n_rows"
        )

    write_tree(tmp_path, existing_files)
    expected = [
        ("agreement_a.dat", "kept", None),
        ("bus_list.dat", "written", 0),
        ("hour_index.csv", "written", 0),
        ("line_config.dat", "kept", None),
    ]
    assert refresh() == [*expected, ("spill_rules.dat", "stale", None)]
    assert (
        refresh(
            on_stale=lambda uri: Path(uri.removeprefix("file://")).unlink(
                missing_ok=True
            )
        )
        == expected
    )
    full_export = read_case_tree(exported[0])
    for name, text in read_case_tree(tmp_path).items():
        assert text == (
            "old\n"
            if "line_config" in name or "agreement" in name
            else full_export[name]
        )


def test_unreadable_input_raises_after_other_files_are_written(
    spark, awkward, tmp_path
):
    folder = shutil.copytree(awkward, tmp_path / "input")
    # Deliberately corrupted for the test.
    (folder / "buses.parquet").write_text("not Parquet")
    out_dir = write_tree(tmp_path / "output", {"case_id=1/bus_list.dat": "old\n"})
    with pytest.raises(ExceptionGroup, match="bus_list.dat"):
        export_selected(spark, str(folder), out_dir, ["bus_list", "line_config"])
    assert {Path(name).name for name in read_case_tree(Path(out_dir))} == {
        "bus_list.dat",
        "hour_index.csv",
        "line_config.dat",
    }
    assert [path.read_text() for path in Path(out_dir).glob("*/bus_list.dat")] == [
        "old\n"
    ]
    assert (
        "buses.parquet"
        in spark.read.parquet(f"{out_dir}/_reports/failed_or_stale_files").first().error
    )


def test_oversized_case_fails_without_affecting_other_cases(
    spark, awkward, exported, tmp_path
):
    folder = shutil.copytree(awkward, tmp_path / "input")
    bad_rows = {
        "block_ranges": {
            "case_id": 2,
            "sheet": "line",
            "seq": 10**6,
            "entity": "L",
            "first_block": 1,
            "last_block": 2**31 - 1,
        },
        "stages": {
            "case_id": 77,
            "seq": 1,
            "stage": 1,
            "start_date": date(2024, 1, 1),
            "n_days": 10**8,
            "n_blocks": 3,
        },
    }
    for name, row in bad_rows.items():
        table = pq.read_table(folder / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist([row], table.schema)]),
            folder / f"{name}.parquet",
        )
        requested_files = (
            ["line_outage_blocks"] if name == "block_ranges" else ["stage_calendar"]
        )
        options = ExportOptions(most_periods=10**6 if name == "block_ranges" else None)
        export_selected(spark, str(folder), str(tmp_path), requested_files, options)

    report = spark.read.parquet(str(tmp_path / "_reports" / "failed_or_stale_files"))
    assert collect_sorted_rows(report, "case_id", "file_name") == [
        (2, "line_outage_blocks.dat"),
        (77, "hour_index.csv"),
        (77, "stage_calendar.dat"),
    ]
    expected = {
        name: text
        for name, text in read_case_tree(exported[0]).items()
        if re.search("line_outage|stage_cal|hour_index", name)
    }
    del expected["case_id=2/line_outage_blocks.dat"]
    assert read_case_tree(tmp_path) == expected


def test_report_write_failure_raises_after_files_are_written(spark, awkward, tmp_path):
    write_tree(tmp_path, {"_reports/rejected_cases": "in the way"})
    with pytest.raises(ExceptionGroup, match="rejected_cases"):
        export_selected(spark, awkward, str(tmp_path), ["stage_costs"])
    assert (tmp_path / "case_id=1" / "stage_costs.dat").is_file()
    unknown_names = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "_reports" / "unknown_names")),
        "sheet",
        "entity",
    )
    assert ("cost", "Nobody") in unknown_names and {
        sheet for sheet, _ in unknown_names
    } == {"cost"}


def test_random_index_has_rows_when_simulations_exceed_scenarios(spark, tmp_path):
    settings = make_cell_rows("Hidrología", 1, 3, [5], [""], [3])
    folder = write_study(
        tmp_path / "input",
        stages=make_stage_rows(date(2024, 4, 1), 7),
        sheet_cells=settings,
    )
    export_selected(
        spark,
        folder,
        str(tmp_path),
        ["scenario_index"],
        ExportOptions(random_index=True),
    )
    sampled_scenarios = "".join(
        f"   {row[-1]:02}"
        for row in collect_sorted_rows(random_scenario_index(spark, folder))
    )
    assert read_data_lines(tmp_path / "case_id=1" / "scenario_index.dat") == [
        "      03      01",
        f"   001   001{sampled_scenarios}",
    ]


def test_exports_all_openings_for_over_1000_simulations(spark, tmp_path):
    stages, cells = [], []
    for case_id, n_sims in ((1, 1001), (2, 1002)):
        stages += make_stage_rows(date(2024, 1, 1), 7, case_id=case_id)
        cells += make_cell_rows(
            "Hidrología", 1, 3, [n_sims], [""], [n_sims], case_id=case_id
        )
    folder = write_study(tmp_path, stages=stages, sheet_cells=cells)
    out_dir = tmp_path / "output"
    manifest = export_selected(
        spark,
        folder,
        str(out_dir),
        ["simulation_openings"],
        ExportOptions(most_periods=1001),
    )
    statuses = collect_sorted_rows(
        manifest.filter("file_name = 'simulation_openings.dat'"), "case_id", "status"
    )
    assert statuses == [(1, "written"), (2, "failed")]
    lines = (out_dir / "case_id=1" / "simulation_openings.dat").read_text().splitlines()
    _, *rows = (line.split() for line in lines if not line.startswith("#"))
    assert [list(map(int, row[3:])) for row in rows] == [
        [simulation] * 1001 for simulation in range(1, 1002)
    ]


def test_unedited_runs_produce_identical_files(awkward, exported, tmp_path):
    runs_dir = str(tmp_path / "runs")
    files = ["reservoir_bounds", "line_outage_blocks"]
    assert cli.main(["runs", awkward, runs_dir]) == 0
    assert (
        cli.main(
            ["export", awkward, str(tmp_path), "--runs", runs_dir, "--files", *files]
        )
        == 0
    )
    expected = {
        name: text
        for name, text in read_case_tree(exported[0]).items()
        if Path(name).stem in (*files, "hour_index")
    }
    assert read_case_tree(tmp_path) == expected


def test_edited_runs_are_applied_to_exported_files(spark, tmp_path):
    folder = write_study(
        tmp_path / "input",
        stages=make_stage_rows(date(2024, 4, 24), 7, 7, 7),
        plants=make_case_rows({"plant_id": 1, "plant": "Lago", "plant_type": "E"}),
        grid_lines=[(1, 1, "N->S", 90.0, 50.0, 7, 8, 220.0, 1.0, 2.0, True, 3, True)],
        block_ranges=[(1, "line", 1, "N->S", 2, 2, None, None, 90.0, 50.0, True)],
    )
    edited_rows = {
        "reservoir_bound_runs": [
            (1, "Lago", 1, 0, 9, 0.1, 1.0),
            (1, "Lago", 2, 2, 2, None, 0.5),
        ],
        "line_outage_runs": [
            (1, "N->S", 1, 1, 3, 45.25, 20.0, True),
            (1, "N->S", 2, 3, 4, 10.0, 10.0, False),
        ],
    }
    runs = {
        name: frame(spark, rows, RUN_SCHEMAS[name])
        for name, rows in edited_rows.items()
    }
    export_runs(spark, folder, runs, str(tmp_path))
    assert read_data_lines(tmp_path / "case_id=1" / "reservoir_bounds.dat") == [
        *(" 1 ", "'Lago'", "     3"),
        "     01     001  0.1000000  1.0000000",
        "     02     002        nan  0.5000000",
        "     02     003  0.1000000  1.0000000",
    ]
    assert read_data_lines(tmp_path / "case_id=1" / "line_outage_blocks.dat") == [
        *(" 1 ", "'N->S'", "    04"),
        "   001              45.3       20.0         T",
        "   002              90.0       50.0         T",
        "   003               0.0        0.0         F",
        "   004               0.0        0.0         F",
    ]

    oversized_study = write_study(
        tmp_path / "endless",
        stages=[make_stage_rows(date(2024, 4, 1), 7)[0] | {"n_days": 10**8}],
    )
    with pytest.raises(ValueError, match="Case 1 got no"):
        export_runs(spark, oversized_study, runs)


@pytest.mark.parametrize(
    ("flags", "inflows", "scenario"),
    [
        (
            ["--four-week", "--from-first"],
            "block_inflows_forecast",
            "scenario_from_first",
        ),
        (
            ["--conditioned", "--random-index", "--seed", "4"],
            "block_inflows_conditioned",
            None,
        ),
    ],
)
def test_cli_flags_are_applied_to_exported_files(
    spark, sample, tmp_path, flags, inflows, scenario
):
    assert (
        cli.main(
            [
                "export",
                sample,
                str(tmp_path),
                "--files",
                "block_inflows",
                "scenario_index",
                *flags,
            ]
        )
        == 0
    )
    files = {
        name: [line.split() for line in read_data_lines(tmp_path / name)]
        for name in read_case_tree(tmp_path)
    }
    for row in run_statement(inflows, sample):
        flows = ["nan" if q is None else f"{q + 0:.2f}" for q in row["flows"]]
        line = [f"{row['hydro_month']:03d}", f"{row['block']:03d}", *flows]
        assert line in files[f"case_id={row['case_id']}/block_inflows.dat"]
    index = (
        run_statement("scenario_index", sample)
        if scenario
        else random_scenario_index(spark, sample, 4).collect()
    )
    for row in index:
        line = files[f"case_id={row['case_id']}/scenario_index.dat"][row["stage"]]
        assert int(line[row["simulation"] + 1]) == row[scenario or "scenario"]


def test_rejects_conflicting_options():
    with pytest.raises(ValueError, match="first four stages"):
        ExportOptions(conditioned=True, monthly_programme=True)


def test_monthly_programme_alone_does_not_pin_scenarios():
    assert not ExportOptions(monthly_programme=True).scenario_rules().pinned


@pytest.mark.parametrize(
    "file_names", [{"buses.dat": "a.dat"}, {"bus_list.dat": "line_config.dat"}]
)
def test_rejects_unknown_and_duplicate_file_names(spark, awkward, file_names):
    with pytest.raises(ValueError, match="No such|same name"):
        export_all(spark, awkward, file_names=file_names)


def test_reconcile_compares_files_byte_for_byte(spark, tmp_path, capsys):
    content_pairs = {
        "_hidden": ("a", "a"),
        "empty": ("", ""),
        "long": ("x" * 20, "x" * 20),
        "space": ("a", "a "),
    }
    content_pairs["last"] = ("x" * 19 + "a", "x" * 19 + "A")
    actual, expected = (
        write_tree(
            tmp_path / root,
            {f"case_id=1/{n}": texts[side] for n, texts in content_pairs.items()}
            | {unmatched_path: "x"},
        )
        for side, root, unmatched_path in (
            (0, "actual", "case_id=2/long"),
            (1, "expected", "case_id=1/extra"),
        )
    )
    assert collect_sorted_rows(
        reconcile_folders(spark, actual, expected, range_bytes=5)
    ) == [
        (1, "_hidden", "equal", 1, 1),
        (1, "empty", "equal", 0, 0),
        (1, "last", "different", 20, 20),
        (1, "long", "equal", 20, 20),
        (1, "space", "different", 1, 2),
        (2, "long", "absent", 1, None),
    ]
    assert cli.main(["reconcile", actual, expected]) == 1
    assert capsys.readouterr().out == "absent: 1\ndifferent: 2\nequal: 3\n"
    with pytest.raises(NotADirectoryError):
        reconcile_folders(spark, actual, f"{expected}/case_id=1/extra")


def test_cli_lists_and_runs_jobs(spark, awkward, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "\nbus_list: " in capsys.readouterr().out
    assert cli.main(["run", "bus_list", awkward, str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        run_statement("bus_list", awkward)
    )
