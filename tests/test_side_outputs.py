"""Tests for the tables, files and reports that jobs write in addition to the rows they return."""

from datetime import date

import pytest

from gridprep.cli import discover_jobs
from gridprep.plans.calendars.jobs import hour_index
from gridprep.plans.inflows.jobs import block_inflows
from gridprep.plans.outages.jobs import validate_outages
from gridprep.plans.sheets import jobs as sheets
from gridprep.sources.output import JobOutput
from gridprep.sources.schemas import SCHEMAS
from tests.awkward_study import BARE_CASE, REJECTED_CASE
from tests.support import (
    make_cell_rows,
    frame,
    make_case_rows,
    collect_sorted_rows,
    make_stage_rows,
    write_study,
)


@pytest.mark.parametrize(
    ("job", "report", "finding"),
    [
        (
            "stage_calendar",
            "rejected_cases",
            f"case_id = {REJECTED_CASE} AND n_blocks = 4",
        ),
        ("block_demand", "rejected_cases", f"case_id = {REJECTED_CASE}"),
        ("stage_costs", "unknown_names", "sheet = 'cost' AND entity = 'Nobody'"),
        (
            "reservoir_bounds",
            "unknown_names",
            "sheet = 'reservoir' AND entity = 'Estero'",
        ),
        ("line_availability", "unknown_names", "sheet = 'line' AND entity = 'Nobody'"),
        ("line_outage_blocks", "unknown_names", "sheet = 'line' AND entity = 'Nobody'"),
        (
            "seepage_curves",
            "unknown_seepage_names",
            "field = 'downstream' AND name = '.5'",
        ),
        ("agreement_b", "unreadable_agreement_values", "cell_text = '12,5'"),
        (
            "scenario_index",
            "unusable_settings",
            f"case_id = {BARE_CASE} AND n_sims IS NULL",
        ),
    ],
)
def test_invalid_input_is_reported(spark, awkward, tmp_path, job, report, finding):
    discover_jobs()[job](spark, awkward, out_dir=str(tmp_path))
    assert (
        not spark.read.parquet(str(tmp_path / "_reports" / report))
        .filter(finding)
        .isEmpty()
    )


def test_rerun_overwrites_input_cases_and_clears_newly_rejected_case(spark, tmp_path):
    def run_job(name, flow_rate, n_blocks_by_case):
        stages = [
            stage | {"n_blocks": n_blocks}
            for case_id, n_blocks in n_blocks_by_case.items()
            for stage in make_stage_rows(date(2024, 4, 1), 7, case_id=case_id)
        ]
        flows = [(case_id, 1, 1, "A", 1, 1, flow_rate) for case_id in n_blocks_by_case]
        return block_inflows(
            spark,
            write_study(tmp_path / name, stages=stages, inflows=flows),
            str(tmp_path),
        )

    run_job("first", 1.0, {1: 5, 2: 3, 3: 3})
    schema = run_job("second", 2.0, {1: 3, 2: 4}).schema
    stored_df = (
        JobOutput(spark, str(tmp_path))
        .table("block_inflows", schema, ["case_id"])
        .read()
    )
    assert (
        collect_sorted_rows(stored_df, "case_id", "flows")
        == [(1, [2.0])] * 3 + [(3, [1.0])] * 3
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_ingesting_cells_from_text_formats_overwrites_per_case(
    spark, tmp_path, file_format
):
    note = ' a "quoted", two-line\nnote\\ '
    old_cells = [
        cell
        for case_id in (1, 2, 3)
        for cell in make_cell_rows("Old", 0, 0, ["x"], case_id=case_id)
    ]
    sheets.ingest_sheet_cells(
        spark, write_study(tmp_path / "old", sheet_cells=old_cells), str(tmp_path)
    )
    new_cells = make_cell_rows("Año", 0, 0, [note, " nan", None]) * 2 + make_cell_rows(
        "Blank", 0, 0, [" "], case_id=2
    )
    writer = frame(spark, new_cells, SCHEMAS["sheet_cells"]).write.format(file_format)
    writer.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    writer.save(str(tmp_path / "new" / f"sheet_cells.{file_format}"))

    summary_df = sheets.ingest_sheet_cells(
        spark, str(tmp_path / "new"), str(tmp_path), file_format
    )
    assert collect_sorted_rows(summary_df, "sheet", "n_cells", "n_empty") == [
        ("Año", 1, 2),
        ("Blank", 0, 1),
    ]
    table = sheets.cell_table(spark, str(tmp_path))
    assert collect_sorted_rows(table.read(), "case_id", "cell_text") == [
        (1, note),
        (3, "x"),
    ]
    assert collect_sorted_rows(table.read_case(3), "sheet") == [("Old",)]


def test_stored_layout_is_not_inferred_again(spark, tmp_path):
    first_cells = make_cell_rows("Notes", 0, 0, ["head"], ["x"])
    second_cells = make_cell_rows("Notes", 0, 0, ["head"], ["x", "y"]) + make_cell_rows(
        "More", 0, 0, ["head"], ["x"] * 3
    )
    for name, cells in (("first", first_cells), ("second", second_cells)):
        layouts_df = sheets.infer_sheet_layouts(
            spark, write_study(tmp_path / name, sheet_cells=cells), str(tmp_path)
        )
    table = JobOutput(spark, str(tmp_path)).table(
        "sheet_layouts", layouts_df.schema, ["case_id", "sheet"]
    )
    assert collect_sorted_rows(table.read(), "sheet", "col_span") == [
        ("More", "A:C"),
        ("Notes", "A:A"),
    ]


def test_outage_sheet_merge_applies_per_case_and_is_idempotent(spark, tmp_path):
    outages = [{"sheet": sheet, "entity": "Old"} for sheet in ("fuel", "major")]
    overrides = make_case_rows(*outages) + make_case_rows(*outages, case_id=2)
    populated_sheet = make_cell_rows("Disp.Combust.(2)", 4, 1, ["CENTRAL"], ["New"])
    title_only_sheet = make_cell_rows("Mant.Mayor(4)", 0, 1, ["Title"], case_id=2)
    for run_no, cells in enumerate(
        [title_only_sheet, populated_sheet, populated_sheet]
    ):
        folder = write_study(
            tmp_path / str(run_no), date_overrides=overrides, sheet_cells=cells
        )
        merged_df = sheets.outage_sheet_merge(spark, folder, str(tmp_path))
    assert collect_sorted_rows(merged_df, "case_id", "sheet", "plant") == [
        (1, "fuel", "New"),
        (1, "major", "Old"),
        (2, "fuel", "Old"),
    ]


def test_outages_are_split_into_valid_and_quarantined_tables(spark, awkward, tmp_path):
    validation_df = validate_outages(spark, awkward, str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / f"{name}_outages"))
        for name in ("valid", "quarantined")
    )
    key_columns = ("case_id", "sheet", "seq")
    assert collect_sorted_rows(valid_df, *key_columns) == collect_sorted_rows(
        validation_df.filter("valid"), *key_columns
    )
    assert collect_sorted_rows(
        quarantined_df, *key_columns, "reasons"
    ) == collect_sorted_rows(validation_df.filter("NOT valid"), *key_columns, "reasons")


def test_hour_index_is_written_per_case_sorted_by_stage_and_time(spark, tmp_path):
    first_stage, second_stage = make_stage_rows(date(2024, 4, 30), 1, 1)
    stages = [
        first_stage | {"start_date": date(2024, 5, 2)},
        second_stage,
        *make_stage_rows(date(2024, 4, 1), 1, case_id=2),
    ]
    targets = make_case_rows(
        {
            "month_label": second_stage["month_label"],
            "start_date": date(2024, 5, 1),
            "n_days": 7,
        }
    )
    index_df = hour_index(
        spark,
        write_study(tmp_path / "input", stages=stages, energy_targets=targets),
        str(tmp_path),
    )

    hours = collect_sorted_rows(index_df, "block", "cal_day", "hour_no")
    assert [row[1:] for row in hours] == [
        (day, hour) for day in (2, 1) for hour in range(1, 25)
    ]
    header = "Año,Mes,Dia,Hora,Bloque"
    records = [f"2024,5,{day},{hour},{block}" for block, day, hour in hours]
    csv_contents = [
        (tmp_path / f"case_id={case_id}" / "hour_index.csv").read_text("utf-8")
        for case_id in (1, 2)
    ]
    assert [text.splitlines() for text in csv_contents] == [
        [header, *records],
        [header],
    ]
