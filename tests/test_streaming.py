"""Streams give the batch answer for any arrival order, any batching, and any stop and restart."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridprep.sources.schemas import SCHEMAS
from gridprep.sources.stored_table import StoredTable
from gridprep.statements import load_statement
from gridprep.streaming.costs import stream_daily_costs
from gridprep.streaming.inflows import stream_inflow_ingest
from gridprep.streaming.storage import stream_daily_storage
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_case_rows,
    collect_sorted_rows,
    run_sql,
    make_stage_rows,
    write_study,
)

STREAMING_JOBS = {
    "inflows": stream_inflow_ingest,
    "date_overrides": stream_daily_costs,
    "reservoir_readings": stream_daily_storage,
}


@pytest.mark.parametrize("table", STREAMING_JOBS)
def test_late_and_repeated_deliveries_with_a_stop_in_between(
    spark, awkward, tmp_path, monkeypatch, table
):
    job = STREAMING_JOBS[table]
    folder = tmp_path / "input"
    out_dir = str(tmp_path / "output")
    (folder / f"{table}.parquet").mkdir(parents=True)
    for static in ("stages.parquet", "curve_segments.parquet"):
        (folder / static).write_bytes(Path(awkward, static).read_bytes())
    rows = pq.read_table(Path(awkward, f"{table}.parquet"))
    order = random.Random(0).sample(range(len(rows)), len(rows))

    def deliver(number):
        """A third of the rows, and again some that another delivery holds."""
        chosen = order[number::3] + order[::10]
        pq.write_table(
            rows.take(chosen), folder / f"{table}.parquet" / f"{number}.parquet"
        )

    deliver(0)
    job(spark, str(folder), out_dir)
    deliver(1)
    deliver(2)

    replace = StoredTable.replace

    def stop_after_writing(*arguments):
        replace(*arguments)
        raise RuntimeError("stopped before the batch was acknowledged")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "replace", stop_after_writing)
        job(spark, str(folder), out_dir, files_per_batch=1)

    expected = run_sql(load_statement(job.__name__), awkward)
    assert_same_rows(
        job(spark, str(folder), out_dir, files_per_batch=1).toArrow(), expected
    )
    versions = sorted(Path(out_dir).glob("*/version=*"))
    assert_same_rows(job(spark, str(folder), out_dir).toArrow(), expected)
    assert sorted(Path(out_dir).glob("*/version=*")) == versions


def test_rows_without_a_plant_are_set_aside(spark, awkward, tmp_path):
    stream_inflow_ingest(spark, awkward, str(tmp_path))
    expected = run_sql("SELECT DISTINCT * FROM inflows WHERE plant IS NULL", awkward)
    assert (
        spark.read.parquet(str(tmp_path / "unnamed_inflows")).count()
        == len(expected)
        > 0
    )


def test_a_late_reading_opens_only_the_folder_of_its_day(spark, tmp_path):
    folder = Path(write_study(tmp_path / "input"))
    out_dir = tmp_path / "output"
    arrivals = tmp_path / "arrivals" / "reservoir_readings.parquet"
    arrivals.mkdir(parents=True)
    (arrivals.parent / "curve_segments.parquet").write_bytes(
        (folder / "curve_segments.parquet").read_bytes()
    )

    def deliver(year):
        """A reading of that year, and a late one of the very first day."""
        rows = [
            (
                2 * year + late,
                "Lago",
                datetime(2000 if late else year, 1, 1),
                None,
                None,
                year,
            )
            for late in (0, 1)
        ]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["reservoir_readings"]),
            arrivals / f"{year}.parquet",
        )

    for year in range(2001, 2007):
        deliver(year)
    daily = stream_daily_storage(
        spark, str(arrivals.parent), str(out_dir), files_per_batch=1
    )
    assert len({Path(file).parent for file in daily.inputFiles()}) <= 4

    # Deliberately corrupted for the test: the years in between must not be read again.
    first_period = min(path.name for path in out_dir.glob("gauge_volumes/*/period=*"))
    for file in out_dir.glob("gauge_volumes/*/period=*/*.parquet"):
        if file.parent.name != first_period:
            file.write_text("not Parquet")
    deliver(2007)
    days = collect_sorted_rows(
        stream_daily_storage(spark, str(arrivals.parent), str(out_dir)),
        "cal_date",
        "n_readings",
        "last_hm3",
    )
    assert [row[1:] for row in days] == [
        (7, 2007),
        *((1, year) for year in range(2001, 2008)),
    ]


def test_the_daily_costs_of_one_large_case_are_written_by_several_tasks(
    spark, tmp_path
):
    always = {
        "sheet": "cost",
        "start_date": date(2000, 1, 1),
        "end_date": date(2099, 1, 1),
        "unit_cost": 5.0,
    }
    overrides = make_case_rows(*(always | {"entity": f"P{n}"} for n in range(500)))
    folder = write_study(
        tmp_path / "input",
        stages=make_stage_rows(date(2024, 4, 1), 3000),
        date_overrides=overrides,
    )
    stream_daily_costs(spark, folder, str(tmp_path))
    sizes = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("daily_costs/*/*/*.parquet")
    ]
    assert sum(sizes) == 500 * 3000
    assert max(sizes) < sum(sizes) / 2
