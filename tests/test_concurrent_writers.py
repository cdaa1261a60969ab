"""Tests for concurrent writes, merges and compactions on a single stored table."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql.types import StructType

from gridprep.sources.stored_table import MIN_VERSIONS_TO_COMPACT, Folders, StoredTable
from gridprep.sources.version_claims import VersionAllocator
from tests.support import frame, collect_sorted_rows

ROWS = "case_id bigint, v int"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens independent handles to the same table, simulating separate jobs."""
    return lambda: StoredTable(
        spark, str(tmp_path), StructType.fromDDL(ROWS), ["case_id"], Folders.by_case(2)
    )


def test_concurrent_claims_get_unique_versions(tmp_path):
    barrier = Barrier(8)

    def claim_versions(_: int) -> list[int]:
        barrier.wait()
        return [VersionAllocator(f"file://{tmp_path}").claim() for _ in range(20)]

    with ThreadPoolExecutor(8) as pool:
        versions_by_writer = list(pool.map(claim_versions, range(8)))
    assert len(set().union(*versions_by_writer)) == 160
    assert all(versions == sorted(versions) for versions in versions_by_writer)


def test_claim_with_stale_listing_retries_with_next_version(tmp_path, monkeypatch):
    first_allocator = VersionAllocator(f"file://{tmp_path}")
    stale_allocator = VersionAllocator(f"file://{tmp_path}")
    assert first_allocator.claim() == 1
    monkeypatch.setattr(stale_allocator, "versions", iter([[], [1]]).__next__)
    assert stale_allocator.claim() == 2


def test_concurrent_writes_all_commit_and_one_wins_on_key_conflict(spark, open_table):
    barrier = Barrier(4)

    def write(job_id: int) -> None:
        table = open_table()
        df = frame(spark, [(0, job_id), (0, job_id), (job_id, job_id)], ROWS)
        barrier.wait()
        table.replace(df)
        table.merge_recent()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(1, 5)))
    first_shared_row, second_shared_row, *per_job_rows = collect_sorted_rows(
        open_table().read()
    )
    assert first_shared_row == second_shared_row and per_job_rows == [
        (job_id, job_id) for job_id in range(1, 5)
    ]


@pytest.mark.parametrize("tidy", [StoredTable.compact, StoredTable.merge_recent])
def test_slow_write_is_not_lost_to_concurrent_compaction(
    spark, open_table, monkeypatch, tidy
):
    slow_table = open_table()
    other_table = open_table()
    for case_id in range(MIN_VERSIONS_TO_COMPACT):
        other_table.replace(frame(spark, [(case_id, 0)], ROWS))
    original_write = slow_table._write
    pending_compactions = [tidy]

    def write_after_compaction(*args) -> None:
        if pending_compactions:
            pending_compactions.pop()(other_table)
            assert len(other_table.live_versions()) == 1
        original_write(*args)

    monkeypatch.setattr(slow_table, "_write", write_after_compaction)
    assert collect_sorted_rows(
        slow_table.replace(frame(spark, [(0, 7)], ROWS), frame(spark, [(1, 0)], ROWS))
    ) == [(0, 7)]
    assert collect_sorted_rows(other_table.read()) == [
        (0, 7),
        *((case_id, 0) for case_id in range(2, MIN_VERSIONS_TO_COMPACT)),
    ]


def test_slow_compaction_does_not_revert_concurrent_write(
    spark, open_table, monkeypatch
):
    slow_table = open_table()
    other_table = open_table()
    other_table.replace(frame(spark, [(1, 10), (2, 20)], ROWS))
    original_write = slow_table._write

    def write_after_concurrent_update(*args) -> None:
        other_table.replace(frame(spark, [(1, 11)], ROWS))
        original_write(*args)

    monkeypatch.setattr(slow_table, "_write", write_after_concurrent_update)
    slow_table.compact()
    assert collect_sorted_rows(other_table.read()) == [(1, 11), (2, 20)]
