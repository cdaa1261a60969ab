"""Tests for incremental refresh of case folders: change detection, selective rebuilds and failure recovery."""

import random
import shutil
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from gridprep import cli
from gridprep.functions.sql import is_in
from gridprep.operators import joins
from gridprep.plans.export import folders
from gridprep.plans.export.case_files import (
    ALL_FILES,
    FILE_INPUTS,
    FILE_BATCHES,
    CaseFileBuilder,
)
from gridprep.plans.export.jobs import export_selected, refresh_folders
from gridprep.plans.export.manifest import (
    get_shared_input_fingerprints,
    compute_input_digests,
)
from gridprep.plans.export.options import ExportOptions
from gridprep.plans.export.pages import PageTable
from gridprep.plans.study import Study
from gridprep.session import run_concurrently
from gridprep.sources.schemas import SCHEMAS
from tests.support import (
    frame,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
    read_case_tree,
    write_study,
)


@pytest.fixture
def tables(awkward, tmp_path):
    return shutil.copytree(awkward, tmp_path / "input")


@pytest.fixture
def out_dir(exported, tmp_path):
    """Copy a completed export, preserving its manifest and file modification times."""
    return shutil.copytree(exported[0], tmp_path / "output")


@pytest.fixture
def built(monkeypatch):
    """Record the body DataFrame of each file built during the test, keyed by file name."""
    bodies, original_add = {}, PageTable.add

    def add_spy(table, name, file):
        bodies[name] = file.body
        original_add(table, name, file)

    monkeypatch.setattr(PageTable, "add", add_spy)
    return bodies


def rewrite_table(tables_dir: Path, name: str, sql: str) -> None:
    pq.write_table(run_sql(sql, str(tables_dir)), tables_dir / f"{name}.parquet")


def get_modification_times(root: Path) -> dict[str, int]:
    return {name: (root / name).stat().st_mtime_ns for name in read_case_tree(root)}


def test_reordered_and_duplicate_rows_do_not_trigger_rebuild(
    spark, exported, tables, out_dir, built
):
    rewrite_table(
        tables, "inflows", "FROM inflows UNION ALL FROM inflows WHERE week_no = 2"
    )
    rewrite_table(tables, "plants", "FROM plants ORDER BY seq DESC")
    mtimes_before = get_modification_times(out_dir)
    status_df = refresh_folders(spark, str(tables), str(out_dir))
    assert collect_sorted_rows(status_df) == [
        (*file_key, False, "same", n_rows)
        for file_key, n_rows in sorted(exported[1].items())
    ]
    assert not built and get_modification_times(out_dir) == mtimes_before


@pytest.mark.parametrize("most_listed", [1000, 0], ids=["filtered", "joined"])
def test_rebuilds_only_affected_files(
    spark, exported, tables, out_dir, built, monkeypatch, tmp_path, most_listed
):
    monkeypatch.setattr(joins, "MOST_LISTED_CASES", most_listed)
    cost_expr = (
        "if(case_id = 1 AND sheet = 'cost', unit_cost + 1, unit_cost) AS unit_cost"
    )
    note_expr = "if(case_id = 1 AND sheet = 'soft', 'checked', note) AS note"
    rewrite_table(
        tables,
        "date_overrides",
        f"SELECT * REPLACE ({cost_expr}, {note_expr}) FROM date_overrides",
    )
    rewrite_table(
        tables,
        "sheet_cells",
        "FROM sheet_cells WHERE NOT (case_id = 1 AND sheet = 'Rebalse')",
    )
    (out_dir / "case_id=2" / "bus_list.dat").unlink()
    edited_path = out_dir / "case_id=2" / "stage_calendar.dat"
    edited_path.write_text(edited_path.read_text().swapcase())
    mtimes_before = get_modification_times(out_dir)

    status_df = refresh_folders(
        spark,
        str(tables),
        str(out_dir),
        on_stale=lambda uri: Path(uri.removeprefix("file://")).unlink(missing_ok=True),
    )
    assert collect_sorted_rows(status_df.filter("status <> 'same'").drop("n_rows")) == [
        (1, "spill_rules.dat", True, "removed"),
        (1, "stage_costs.dat", True, "changed"),
        (2, "bus_list.dat", False, "added"),
        (2, "stage_calendar.dat", False, "changed"),
    ]
    files_with_changed_inputs = {
        "stage_costs.dat",
        "soft_minimums.dat",
        "spill_rules.dat",
    }
    assert set(built) == files_with_changed_inputs | {
        "bus_list.dat",
        "stage_calendar.dat",
    }
    assert collect_sorted_rows(built["stage_calendar.dat"], "case_id") == [(1,), (2,)]
    rewritten = {
        name
        for name, mtime in get_modification_times(out_dir).items()
        if mtime != mtimes_before.get(name)
    }
    assert rewritten == {
        "case_id=1/stage_costs.dat",
        "case_id=2/bus_list.dat",
        "case_id=2/stage_calendar.dat",
    }
    report_df = spark.read.parquet(str(out_dir / "_reports" / "failed_or_stale_files"))
    assert collect_sorted_rows(report_df, "status", "path") == [
        ("removed", f"file://{out_dir}/case_id=1/spill_rules.dat")
    ]

    built.clear()
    rerun_df = refresh_folders(spark, str(tables), str(out_dir))
    assert (
        set(collect_sorted_rows(rerun_df, "inputs_changed", "status"))
        == {(False, "same")}
        and not built
    )

    export_selected(spark, str(tables), str(tmp_path / "fresh"), ["stage_costs"])
    expected = read_case_tree(exported[0]) | read_case_tree(tmp_path / "fresh")
    del expected["case_id=1/spill_rules.dat"]
    assert read_case_tree(out_dir) == expected


def test_files_of_case_without_stages_are_reported_stale_but_not_deleted(
    spark, tables, out_dir, capsys
):
    rewrite_table(tables, "stages", "FROM stages WHERE case_id <> 2")
    contents_before = read_case_tree(out_dir)
    assert cli.main(["export", str(tables), str(out_dir)]) == 1
    stale_paths = {
        line.removeprefix("stale\t")
        for line in capsys.readouterr().out.splitlines()
        if "\t" in line
    }
    assert stale_paths == set(map(str, (out_dir / "case_id=2").iterdir()))
    assert read_case_tree(out_dir) == contents_before


def test_failed_write_raises_and_is_retried_on_next_run(
    spark, exported, tables, out_dir, built
):
    unwritable_path = out_dir / "case_id=1" / "bus_list.dat"
    unwritable_path.unlink()
    unwritable_path.mkdir()
    (out_dir / "case_id=2" / "bus_list.dat").unlink()
    with pytest.raises(ExceptionGroup, match="case_id=1/bus_list.dat"):
        refresh_folders(spark, str(tables), str(out_dir))
    unwritable_path.rmdir()
    status_df = refresh_folders(spark, str(tables), str(out_dir))
    assert collect_sorted_rows(
        status_df.filter("status <> 'same'"), "case_id", "file_name"
    ) == [(1, "bus_list.dat")]
    assert collect_sorted_rows(built["bus_list.dat"], "case_id") == [(1,)]
    assert read_case_tree(out_dir) == read_case_tree(exported[0])


def test_rerun_after_interrupt_skips_completed_batches(
    spark, awkward, exported, built, monkeypatch, tmp_path
):
    batch_writers = iter([folders.write_pages] * 2)
    checkpoints = []
    original_checkpoint = DataFrame.checkpoint

    def write_or_interrupt(*args):
        if write := next(batch_writers, None):
            return write(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "write_pages", write_or_interrupt)
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: checkpoints.append(df.columns) or original_checkpoint(df),
        )
        refresh_folders(spark, awkward, str(tmp_path))
    assert len(checkpoints) < 20
    built.clear()
    refresh_folders(spark, awkward, str(tmp_path))
    assert set(built) == set(FILE_BATCHES[2])
    assert read_case_tree(tmp_path) == read_case_tree(exported[0])


def test_options_invalidate_all_files_and_curves_only_dependent_files(spark, awkward):
    study = Study(spark, awkward)
    baseline = get_shared_input_fingerprints(study, ALL_FILES, ExportOptions()).items()
    assert (
        not baseline
        & get_shared_input_fingerprints(study, ALL_FILES, ExportOptions(seed=1)).items()
    )
    modified_study = Study(
        spark,
        awkward,
        given={"curve_segments": study.curve_segments.filter("segment_id % 2 = 0")},
    )
    changed = dict(
        baseline
        - get_shared_input_fingerprints(
            modified_study, ALL_FILES, ExportOptions()
        ).items()
    )
    assert set(changed) == {
        "reservoir_bounds.dat",
        "soft_minimums.dat",
        "plant_config.dat",
    }


def test_moving_value_to_null_column_changes_digest(spark, awkward):
    def collect_digests(**limits):
        lines_df = frame(
            spark, [{"case_id": 1, "seq": 1, **limits}], SCHEMAS["grid_lines"]
        )
        return collect_sorted_rows(
            compute_input_digests(
                Study(spark, awkward, given={"grid_lines": lines_df}),
                ["line_config.dat"],
                False,
            )
        )

    assert collect_digests(limit_ab=5.0) != collect_digests(limit_ba=5.0)


def compute_inflow_digests(spark, folder, flows):
    study = Study(
        spark,
        write_study(folder),
        given={"inflows": frame(spark, flows, SCHEMAS["inflows"])},
    )
    return compute_input_digests(study, ["block_inflows.dat"], False)


def make_weekly_flows(scenarios, weeks):
    return [
        {
            "case_id": case_id,
            "source_no": 1,
            "seq": 1,
            "plant": plant,
            "scenario": scenario,
            "week_no": week,
            "q": 2.5,
        }
        for case_id, plant, scenario, week in product(
            (1, 2), ("A", None), scenarios, weeks
        )
    ]


def test_inflow_digests_shuffle_small_fraction_of_input_rows(
    spark, monkeypatch, tmp_path
):
    # Disable checkpointing so that every shuffle appears in the measured plan.
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df: df)
    flows = make_weekly_flows(range(50), range(1, 49))
    assert (
        count_shuffled_rows(compute_inflow_digests(spark, tmp_path, flows + flows[:60]))
        < len(flows) / 10
    )


def test_inflow_digests_ignore_order_and_duplicates_but_detect_distinct_rows(
    spark, tmp_path
):
    def get_digests_by_case(rows):
        return {
            case_id: digest
            for case_id, _, digest in collect_sorted_rows(
                compute_inflow_digests(spark, tmp_path, rows)
            )
        }

    flows = make_weekly_flows((1, None), (1, 2, 63, 64, 65, -1)) + make_weekly_flows(
        (2,), (None, 0)
    )
    baseline = get_digests_by_case(flows)
    assert get_digests_by_case([*reversed(flows), *flows[::7], flows[0]]) == baseline

    conflicting_rows = [flows[0] | {"q": q} for q in (1.0, 2.0)]
    with_one = get_digests_by_case(flows + conflicting_rows[:1])
    with_both = get_digests_by_case(flows + 2 * conflicting_rows)
    assert len({baseline[1], with_one[1], with_both[1]}) == 3
    assert baseline[2] == with_one[2] == with_both[2]


def test_unknown_names_scans_each_table_once_for_multiple_sheets(spark, awkward):
    study = Study(spark, awkward)
    sheets = [
        *product(["date_overrides"], ("cost", "line", "soft")),
        *product(["block_ranges"], ("line", "plant")),
    ]
    unknown_df = study.unknown_names(sheets)
    expected = [
        row
        for row in collect_sorted_rows(study.checked_names)
        if row[1:3] in sheets and row[-1] == "unknown"
    ]
    assert expected and collect_sorted_rows(unknown_df) == expected
    assert unknown_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 4


def test_files_depend_only_on_declared_inputs(spark, awkward):
    options = ExportOptions(conditioned=True, corrected_demand=True)
    full_study = Study(spark, awkward, shared=True)

    def is_empty_or_differs(name: str) -> bool:
        def filter_to_declared_inputs(table_name, df):
            sheets = [
                sheet
                for input_table, sheet in FILE_INPUTS[name]
                if input_table == table_name
            ]
            return df if None in sheets else df.filter(is_in("sheet", sheets))

        bodies = (
            CaseFileBuilder(study, options).text_file(name).body
            for study in (full_study, full_study.altered(filter_to_declared_inputs))
        )
        full_rows, filtered_rows = (
            sorted(map(repr, body.drop("lane").collect())) for body in bodies
        )
        return not full_rows or full_rows != filtered_rows

    assert [
        name
        for name, future in run_concurrently(
            spark, is_empty_or_differs, ALL_FILES
        ).items()
        if future.result()
    ] == []


def test_extreme_values_do_not_fail_other_cases(spark, exported, tables, tmp_path):
    extremes_by_type = {
        pa.int32(): [2**31 - 1, -(2**31), 0],
        pa.int64(): [2**63 - 1, -(2**63)],
        pa.float64(): [
            1.7e308,
            -1.7e308,
            5e-324,
            9e14,
            float("inf"),
            float("-inf"),
            0.0,
        ],
        pa.date32(): [date.min, date.max],
    }
    extreme_strings = [
        "1e308",
        "-1e308",
        "2147483647",
        "-2147483648",
        "9223372036854775807",
        "9999-12-31",
    ]
    key_columns = {
        "case_id",
        "seq",
        "n_blocks",
        "row_no",
        "col_no",
        "scenario",
        "source_no",
        "week_no",
    }

    def corrupt_row(row: dict, choices: dict, case_id: int, probability: float) -> dict:
        """Return a copy of the row with random extreme values, seeded by content so duplicates stay identical."""
        rng = random.Random(f"{case_id} {row}")
        overrides = {
            column: rng.choice(values)
            for column, values in choices.items()
            if rng.random() < probability
        }
        return row | overrides | {"case_id": case_id}

    for path in tables.iterdir():
        table = pq.read_table(path)
        choices = {
            c.name: extremes_by_type[c.type]
            for c in table.schema
            if c.type in extremes_by_type and c.name not in key_columns
        }
        choices |= (
            {"cell_text": extreme_strings} if "cell_text" in table.column_names else {}
        )
        corrupted_rows = [
            corrupt_row(row, choices, case_id, probability)
            for row in table.to_pylist()
            for case_id, probability in enumerate(
                [0.01, 0.02, 0.05, 0.1, 0.3] * 2, start=100
            )
            if row.get("case_id") == 1
        ]
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(corrupted_rows, table.schema)]
            ),
            path,
        )
    status_df = refresh_folders(
        spark, str(tables), str(tmp_path), ExportOptions(most_periods=5000)
    )
    failed_cases = collect_sorted_rows(status_df.filter("status = 'failed'"), "case_id")
    assert failed_cases and min(failed_cases) >= (100,)
    assert read_case_tree(exported[0]).items() <= read_case_tree(tmp_path).items()
