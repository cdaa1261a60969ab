"""Tests for stored tables, case folders and the shared workspace folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from gridprep.operators import joins
from gridprep.operators.ordering import range_partition_and_sort
from gridprep.sources import case_folders
from gridprep.sources.case_folders import (
    list_case_files,
    raise_on_error,
    write_case_files,
)
from gridprep.sources.case_index import CaseIndex
from gridprep.sources.output import JobOutput
from gridprep.sources.stored_table import Folders, StoredTable
from gridprep.sources.tables import read_table
from gridprep.sources.workspace import (
    new_scratch_folder,
    remove_scratch_folder,
    get_shared_folder,
)
from tests.support import (
    frame,
    collect_sorted_rows,
    session_settings,
    read_case_tree,
    write_study,
)

ROWS = "case_id bigint, v int"


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark,
        str(tmp_path / "a table"),
        StructType.fromDDL(ROWS),
        ["case_id"],
        Folders.by_case(4),
    )
    assert stored_table.is_new() and stored_table.read().isEmpty()
    stored_table.replace(frame(spark, [(1, 10), (1, 11), (2, 20), (3, 30)], ROWS))
    return stored_table


def test_replace_overwrites_or_deletes_only_given_keys(spark, table):
    written_df = table.replace(
        frame(spark, [(1, 12), (4, 40)], ROWS), frame(spark, [(1, 0), (2, 0)], ROWS)
    )
    assert collect_sorted_rows(written_df) == [(1, 12), (4, 40)]
    assert collect_sorted_rows(table.read()) == [(1, 12), (3, 30), (4, 40)]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table, tmp_path):
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("1L AS case_id", "int(1 div (id - 8)) AS v")
        )
    table.replace(frame(spark, [(2, 21)], ROWS))
    uncommitted_dir = tmp_path / "a table" / "version=9"
    writer = (
        frame(spark, [(3, 31)], ROWS)
        .selectExpr("*", "false AS emptied", "0 AS case_bucket")
        .write
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.partitionBy("case_bucket").parquet(str(uncommitted_dir))
    assert collect_sorted_rows(table.read()) == [(1, 10), (1, 11), (2, 21), (3, 30)]


def test_insert_new_skips_existing_keys(spark, table):
    table.insert_new(frame(spark, [(2, 21), (5, 50)], ROWS))
    assert collect_sorted_rows(table.read("case_id >= 2")) == [
        (2, 20),
        (3, 30),
        (5, 50),
    ]


def test_read_case_prunes_partitions_and_pushes_down_filter(table, capsys):
    case_df = table.read_case(2)
    assert collect_sorted_rows(case_df) == [(2, 20)]
    case_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "case_bucket" in plan.split("PartitionFilters")[1].splitlines()[0]
    assert "EqualTo(case_id,2)" in plan


@pytest.mark.parametrize(
    "most_bytes", [0, joins.MOST_BROADCAST_KEY_BYTES], ids=["shuffled", "broadcast"]
)
def test_read_matching_returns_current_rows_for_given_keys(
    spark, table, monkeypatch, most_bytes
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEY_BYTES", most_bytes)
    table.replace(frame(spark, [(1, 12), (4, 40)], ROWS), frame(spark, [(2, 0)], ROWS))
    keys_df = frame(spark, [(1, 0), (1, 1), (2, 0), (4, 0), (9, 0), (None, 0)], ROWS)
    assert collect_sorted_rows(table.read_matching(keys_df, ["case_id"])) == [
        (1, 12),
        (4, 40),
    ]
    assert table.read_matching(keys_df.filter("case_id IS NULL"), ["case_id"]).isEmpty()
    with pytest.raises(ValueError, match="key columns"):
        table.read_matching(keys_df, ["v"])


def test_read_matching_applies_semi_join_before_shuffle(spark, table):
    table.replace(frame(spark, [(1, 12)], ROWS))
    plan = (
        table.read_matching(frame(spark, [(1, 0)], ROWS), ["case_id"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    fragments_above_scans = plan.toString().split("FileScan")[:-1]
    assert len(fragments_above_scans) == 2
    assert all(
        "LeftSemi" in fragment.rsplit("Exchange", 1)[-1]
        for fragment in fragments_above_scans
    )


def test_compaction_preserves_rows_and_does_not_delete_old_versions(spark, table):
    table.replace(frame(spark, [], ROWS), frame(spark, [(1, 0)], ROWS))
    obsolete_folders = table.compact()
    assert [
        Path(folder.removeprefix("file://")).is_dir() for folder in obsolete_folders
    ] == [True, True]
    assert collect_sorted_rows(table.read()) == [(2, 20), (3, 30)]
    assert all("version=3" in file for file in table.read().inputFiles())


def test_merge_recent_limits_live_versions_and_preserves_deletes(spark, table):
    for i in range(1, 12):
        deleted_keys_df = frame(spark, [(2, 0)], ROWS) if i == 8 else None
        table.replace(frame(spark, [(4 + i % 3, i)], ROWS), deleted_keys_df)
        table.merge_recent()
        assert len(table.live_versions()) <= 4
    assert collect_sorted_rows(table.read()) == [
        (1, 10),
        (1, 11),
        (3, 30),
        (4, 9),
        (5, 10),
        (6, 11),
    ]
    scanned_versions = {Path(file).parts[-3] for file in table.read().inputFiles()}
    assert scanned_versions.isdisjoint(
        Path(folder).name for folder in table.obsolete_folders()
    )


@pytest.fixture
def lines(spark):
    """Yield the lines of a 3000-line file that spans several partitions and of two single-line files."""
    df = spark.range(3002).selectExpr(
        "greatest(id - 2999, 0) - 1 AS case_id",
        "'año.dat' AS file_name",
        "id",
        "concat('ñ', id) AS line_text",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield range_partition_and_sort(
            df.repartition(5), ["case_id", "file_name", "id"]
        )


EXPECTED_FILES = {
    "case_id=-1/año.dat": "".join(f"ñ{n}\n" for n in range(3000)),
    "case_id=0/año.dat": "ñ3000\n",
    "case_id=1/año.dat": "ñ3001\n",
}


def test_file_written_by_multiple_tasks_preserves_line_order(spark, lines, tmp_path):
    raise_on_error(write_case_files(lines, str(tmp_path)))
    assert read_case_tree(tmp_path) == EXPECTED_FILES
    assert not list(tmp_path.glob("_staging*"))
    sizes = collect_sorted_rows(
        list_case_files(spark, str(tmp_path)), "case_id", "size"
    )
    assert [size for _, size in sizes] == [
        len(text.encode()) for text in EXPECTED_FILES.values()
    ]


@pytest.mark.parametrize("step", ["_stage_pieces", "_publish_files"])
def test_file_writes_are_idempotent_on_task_retry(lines, tmp_path, monkeypatch, step):
    original = getattr(case_folders, step)

    def fail_on_first_attempt(*args):
        results = list(original(*args))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        yield from results

    monkeypatch.setattr(case_folders, step, fail_on_first_attempt)
    assert set(
        collect_sorted_rows(write_case_files(lines, str(tmp_path)), "error", "differs")
    ) == {(None, True)}
    assert read_case_tree(tmp_path) == EXPECTED_FILES


def test_unwritable_file_is_reported_without_blocking_other_files(spark, tmp_path):
    (tmp_path / "case_id=1" / "taken").mkdir(parents=True)
    rows = [(1, "../escape", "x"), (1, "fine", "x"), (1, "taken", "x")]
    lines_df = frame(spark, rows, "case_id bigint, file_name string, line_text string")
    result_df = write_case_files(
        range_partition_and_sort(lines_df, ["case_id", "file_name"]), str(tmp_path)
    )
    assert collect_sorted_rows(result_df.filter("error IS NOT NULL"), "file_name") == [
        ("../escape",),
        ("taken",),
    ]
    assert read_case_tree(tmp_path) == {"case_id=1/fine": "x\n"}
    with pytest.raises(OSError, match="Cannot write"):
        raise_on_error(result_df)


def test_case_index_is_used_until_folder_is_added_externally(spark, lines, tmp_path):
    def look_up_cases() -> tuple[bool, set]:
        cases_df = CaseIndex(f"file://{tmp_path}").case_ids(spark)
        return bool(cases_df.inputFiles()), {
            f"case_id={case_id}" for (case_id,) in cases_df.collect()
        }

    written_folders = {name.split("/")[0] for name in EXPECTED_FILES}
    (tmp_path / "case_id=70").mkdir()
    write_case_files(lines, str(tmp_path))
    assert look_up_cases() == (True, written_folders | {"case_id=70"})
    (tmp_path / "case_id=80").mkdir()
    assert look_up_cases() == (False, written_folders | {"case_id=70", "case_id=80"})
    assert set(
        collect_sorted_rows(write_case_files(lines, str(tmp_path)), "differs")
    ) == {(False,)}
    assert look_up_cases() == (True, written_folders | {"case_id=70", "case_id=80"})


def test_only_scratch_folders_from_current_run_can_be_removed(spark, tmp_path):
    scratch_dir = new_scratch_folder(spark)
    spark.range(1).write.parquet(scratch_dir)
    for other_dir in (str(tmp_path), f"{scratch_dir}/.."):
        with pytest.raises(ValueError, match="Not a folder of this run"):
            remove_scratch_folder(spark, other_dir)
    remove_scratch_folder(spark, scratch_dir)
    assert tmp_path.is_dir() and not Path(scratch_dir).exists()


def test_non_empty_report_is_saved_and_logs_warning(spark, tmp_path, caplog):
    JobOutput(spark, str(tmp_path)).report("problems", frame(spark, [], ROWS))
    assert not caplog.records
    JobOutput(spark, str(tmp_path)).report("problems", frame(spark, [(1, 10)], ROWS))
    assert "problems: 1 found" in caplog.text
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "_reports" / "problems")), "v"
    ) == [(10,)]


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_read_table_converts_nan_to_null_and_prunes_columns(spark, tmp_path, capsys):
    folder = write_study(
        tmp_path, plants=[{"case_id": 1, "seq": 1, "p_max": float("nan")}]
    )
    p_max_df = read_table(spark, folder, "plants").select("p_max")
    assert collect_sorted_rows(p_max_df) == [(None,)]
    p_max_df.explain("formatted")
    assert "ReadSchema: struct<case_id:bigint,p_max:double>" in capsys.readouterr().out
