"""Test that output partitions stay balanced when one case holds half of all rows and broadcast joins are disabled."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from gridprep.cli import discover_jobs
from gridprep.plans.export.case_files import CaseFileBuilder
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput
from gridprep.sources.schemas import SHAPE_COLUMNS
from tests.support import (
    make_cell_rows,
    make_case_rows,
    session_settings,
    make_stage_rows,
    write_study,
)

APRIL = date(2024, 4, 1)
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    tables = {}
    for case_id, size in {0: 400, **dict.fromkeys(range(1, 101), 4)}.items():
        names = {n: f"N{n}" for n in range(1, size + 1)}
        case_records = {
            "energy_targets": [
                {"month_label": "Abr", "start_date": APRIL, "n_days": 28, "gwh_r": 1.0}
            ],
            "buses": [{"bus_id": n, "bus": name} for n, name in names.items()],
            "plants": [
                {"plant_id": n, "plant": name, "plant_type": "P", "stochastic": True}
                for n, name in names.items()
            ],
            "inflows": [
                {"source_no": 1, "plant": name, "scenario": 1, "week_no": 1, "q": 1.0}
                for name in names.values()
            ],
            "block_ranges": [
                {"sheet": sheet, "entity": name, "first_block": 1, "last_block": 9}
                for name in names.values()
                for sheet in ("plant", "line")
            ],
            "load_shapes": [
                {
                    "sector": "R",
                    "bus": name,
                    "hour_no": 1,
                    **dict.fromkeys(SHAPE_COLUMNS, 1.0),
                }
                for name in names.values()
            ],
        }
        project_cells = make_cell_rows(
            "Proyectos",
            4,
            0,
            *(["2024-04-03", "2024-04-20", name, 5] for name in names.values()),
            case_id=case_id,
        )
        prebuilt_rows = {
            "stages": make_stage_rows(APRIL, 7, 7, 7, 7, case_id=case_id),
            "sheet_cells": project_cells,
        }
        for name, rows in (
            {
                name: make_case_rows(*rows, case_id=case_id)
                for name, rows in case_records.items()
            }
            | prebuilt_rows
        ).items():
            tables.setdefault(name, []).extend(rows)
    return write_study(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture
def unwritten(spark, lopsided, monkeypatch):
    """Yield a function that returns a job's DataFrame without writing it, so its plan can be inspected."""
    monkeypatch.setattr(
        JobOutput, "replace_cases", lambda self, name, rows, cases: rows
    )
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        yield lambda name: discover_jobs()[name](spark, lopsided)


def get_shuffle_keys(df) -> list[str]:
    """Return the hash partitioning keys of each shuffle in the physical plan, last shuffle first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "block_inflows",
        "daily_inflows",
        "early_stage_inflows",
        "first_weeks_monthly",
        "first_weeks_conditioned",
        "plant_outage_blocks",
        "plant_daily_limits",
        "line_outage_blocks",
        "block_demand",
        "grid_islands",
    ],
)
def test_output_partitions_are_not_skewed(unwritten, job):
    partition_sizes = [
        n for _, n in unwritten(job).groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("job", ["block_inflows", "inflow_probabilities"])
def test_inflows_are_shuffled_twice(unwritten, job):
    inflow_shuffle_keys = [
        "case_id, lane",
        "case_id, plant, scenario, source_no, week_in_month",
    ]
    assert get_shuffle_keys(unwritten(job)) == [
        *inflow_shuffle_keys,
        "case_id, lane",
        "case_id",
    ]


def test_conditioned_flows_are_not_joined_on_case_id_alone(unwritten):
    plan = (
        unwritten("first_weeks_conditioned")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(
        r"Join \[case_id#\d+L\], ",
        plan.split("FileScan")[0].split("Scan ExistingRDD")[0],
    )


def test_demand_rows_are_paginated_without_a_join(spark, lopsided):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        body_df = (
            CaseFileBuilder(Study(spark, lopsided, shared=True))
            .text_file("block_demand.dat")
            .body
        )
        plan = body_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("Scan ExistingRDD")[0]


def test_block_demand_is_not_shuffled_after_bus_stage_join(unwritten):
    assert get_shuffle_keys(unwritten("block_demand"))[0] == "case_id, lane"
