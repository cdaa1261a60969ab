"""Test that an input row expanding to millions of values is spread across partitions and exported in full."""

from datetime import date

import numpy as np
import pyarrow.compute as pc
import pyarrow.csv
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from gridprep.plans.export import pages
from gridprep.plans.export.case_files import CaseFileBuilder
from gridprep.plans.export.jobs import export_selected
from gridprep.plans.outages.jobs import line_outage_blocks, plant_outage_blocks
from gridprep.plans.scenarios import assignment
from gridprep.plans.scenarios.jobs import simulation_openings
from gridprep.plans.study import Study
from tests.support import (
    make_cell_rows,
    make_case_rows,
    collect_sorted_rows,
    session_settings,
    count_shuffled_rows,
    make_stage_rows,
    write_study,
)
from tests.test_large_case import NO_BROADCAST_SETTINGS

N_BLOCKS = 5_000_000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(scope="module")
def long_ranges(tmp_path_factory):
    ranges = make_case_rows(
        {
            "sheet": "plant",
            "entity": "Gas",
            "first_block": 1,
            "last_block": N_BLOCKS,
            "p_max": 7.0,
        },
        {
            "sheet": "line",
            "entity": "A->B",
            "first_block": 1,
            "last_block": N_BLOCKS,
            "limit_ab": 1.0,
        },
        {
            "sheet": "line",
            "entity": "A->B",
            "first_block": 4000,
            "last_block": 2_000_000,
            "limit_ab": 2.0,
        },
    )
    return write_study(
        tmp_path_factory.mktemp("long_ranges"),
        stages=make_stage_rows(date(2024, 5, 1), 7),
        plants=make_case_rows({"plant_id": 1, "plant": "Gas", "plant_type": "T"}),
        block_ranges=ranges,
    )


def write_simulation_study(folder, n_sims: int, start_date: date) -> str:
    settings = make_cell_rows("Hidrología", 1, 3, [n_sims], [""], [n_sims])
    return write_study(
        folder, stages=make_stage_rows(start_date, 7), sheet_cells=settings
    )


def largest_partition_share(df, weight_expr: str = "1") -> float:
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(expr(f"sum({weight_expr})"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("job", [plant_outage_blocks, line_outage_blocks])
def test_long_range_is_spread_across_partitions(spark, long_ranges, job):
    assert largest_partition_share(job(spark, long_ranges)) < 1 / 4


def test_exports_ranges_of_five_million_blocks(spark, long_ranges, tmp_path):
    files_df = export_selected(
        spark, long_ranges, str(tmp_path), ["line_outage_blocks", "plant_outage_blocks"]
    )
    assert collect_sorted_rows(files_df, "status", "n_rows") == [
        ("written", 0),
        ("written", N_BLOCKS),
        ("written", N_BLOCKS),
    ]

    def read_field(file_name: str, start: int, stop: int) -> np.ndarray:
        read_options = pyarrow.csv.ReadOptions(skip_rows=8, column_names=["line"])
        lines = pyarrow.csv.read_csv(tmp_path / "case_id=1" / file_name, read_options)[
            "line"
        ]
        digits = pc.utf8_ltrim(pc.utf8_slice_codeunits(lines, start, stop), " ")
        return digits.cast("double").to_numpy()

    blocks = np.arange(1, N_BLOCKS + 1)
    assert np.array_equal(read_field("plant_outage_blocks.dat", 7, 16), blocks)
    limits = read_field("line_outage_blocks.dat", -30, -21)
    assert np.array_equal(
        limits, np.where((blocks >= 4000) & (blocks <= 2_000_000), 2, 1)
    )


def test_exports_five_thousand_simulations_with_balanced_partitions_and_bounded_pages(
    spark, tmp_path, monkeypatch
):
    folder = write_simulation_study(tmp_path, 5000, date(2024, 1, 1))
    original_write = pages.write_case_files
    metrics = []
    assert largest_partition_share(simulation_openings(spark, folder)) < 1 / 4

    def write_with_metrics(lines, *args, **kwargs):
        (max_length,) = lines.selectExpr("max(length(line_text))").first()
        metrics.append(
            (largest_partition_share(lines, "length(line_text)"), max_length)
        )
        return original_write(lines, *args, **kwargs)

    monkeypatch.setattr(pages, "write_case_files", write_with_metrics)
    export_selected(spark, folder, str(tmp_path), ["simulation_openings"])
    ((max_partition_share, max_page_length),) = metrics
    assert max_partition_share < 1 / 4 and max_page_length <= pages.PAGE_BYTES
    with (tmp_path / "case_id=1" / "simulation_openings.dat").open() as file:
        lines = (line for line in file if not line.startswith("#"))
        assert next(lines) == "    5000      01\n"
        for simulation, line in zip(range(1, 5001), lines, strict=True):
            assert (
                line == "   010   001  5000" + f"{simulation:02}".rjust(5) * 5000 + "\n"
            )


def test_simulation_openings_match_random_scenario_index(spark, tmp_path):
    stages_df = Study(
        spark, write_simulation_study(tmp_path, 700, date(2024, 1, 1))
    ).usable_stages
    rules = assignment.ScenarioRules(random_index=True, seed=3)
    openings_df = assignment.simulation_openings(stages_df, rules).selectExpr(
        "simulation", "openings[699]"
    )
    assert collect_sorted_rows(
        openings_df.toDF("simulation", "scenario")
    ) == collect_sorted_rows(
        assignment.scenario_index(stages_df, rules), "simulation", "scenario"
    )


def test_shortage_unit_lines_are_paginated_before_shuffle(spark, tmp_path):
    folder = write_study(
        tmp_path,
        stages=make_stage_rows(date(2024, 4, 1), *[7] * 20),
        buses=make_case_rows({"bus_id": 1, "bus": "Norte"}),
        plants=make_case_rows(
            *(
                {"plant_id": n, "plant": f"F{n}", "plant_type": "F", "bus_id": 1}
                for n in range(1, 1001)
            )
        ),
    )
    body_df = (
        CaseFileBuilder(Study(spark, folder)).text_file("plant_outage_blocks.dat").body
    )
    n_lines = sum(page.n_rows for page in body_df.collect())
    assert n_lines == 1000 * 20 * 3
    assert count_shuffled_rows(body_df) < n_lines / 4
