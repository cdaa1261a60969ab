"""Test inflow file parsing and comparison using hand-written input lines."""

from decimal import Decimal
from pathlib import Path

import pytest

from gridprep import cli
from gridprep.plans.export.inflow_comparison import (
    compare_inflow_files,
    read_inflow_files,
)
from gridprep.statements import load_statement
from tests.support import collect_sorted_rows, run_sql

HEADER = ["# Inflows", "    2" + " " * 41 + "3"]


def write_tree(
    root: Path, lines_by_case: dict[int, list[str]], line_end: str = "\n"
) -> str:
    for case_id, lines in lines_by_case.items():
        (root / f"case_id={case_id}").mkdir(parents=True)
        (root / f"case_id={case_id}" / "block_inflows.dat").write_bytes(
            line_end.join(lines).encode()
        )
    return str(root)


def make_plant_section(plant: str, *block_flows: str) -> list[str]:
    lines = (
        f"  001     {block:03}{flows}"
        for block, flows in enumerate(block_flows, start=1)
    )
    return [
        "# Name",
        f"'{plant}'",
        f"{len(block_flows):03}",
        "# Month Block  Flows",
        *lines,
    ]


def decimals(*flows: str | None) -> list[Decimal | None]:
    return [flow and Decimal(flow) for flow in flows]


@pytest.mark.parametrize(
    ("range_bytes", "line_end"), [(7, "\r\n"), (64, "\n"), (1 << 20, "\n")]
)
def test_parses_unseparated_flows_and_malformed_lines_for_any_split_size(
    spark, tmp_path, range_bytes, line_end
):
    # The last four lines are deliberately corrupted for the test.
    malformed = ["  001     004    1.2x", "", "'Open", "  001     001    1.00"]
    wide_section = make_plant_section(
        "Río 'Ñ'",
        "    1.50     nan   -0.25",
        "12345.67123456.00-12345.01",
        "-1234.50    0.00     nan",
    )
    root = write_tree(
        tmp_path, {-3: [*HEADER, *wide_section, *malformed], 4: []}, line_end
    )
    lines_df = read_inflow_files(spark, root, range_bytes=range_bytes)
    assert collect_sorted_rows(
        lines_df, "line_no", "plant", "block", "flows", "unreadable"
    ) == [
        (4, "Río 'Ñ'", None, [], None),
        (7, "Río 'Ñ'", 1, decimals("1.5", None, "-0.25"), None),
        (8, "Río 'Ñ'", 2, decimals("12345.67", "123456", "-12345.01"), None),
        (9, "Río 'Ñ'", 3, decimals("-1234.5", "0", None), None),
        (10, "Río 'Ñ'", None, [], malformed[0]),
        (11, "Río 'Ñ'", None, [], ""),
        (12, None, None, [], "'Open"),
        (13, None, None, [], malformed[3]),
    ]


def test_parses_flow_adjacent_to_four_digit_block_number(spark, tmp_path):
    root = write_tree(
        tmp_path, {1: [*HEADER, *make_plant_section("Big", *["10000.00"] * 1001)]}
    )
    lines_df = read_inflow_files(spark, root, range_bytes=5000).filter(
        "block IS NOT NULL"
    )
    assert collect_sorted_rows(lines_df, "block", "flows") == [
        (block, decimals("10000")) for block in range(1, 1002)
    ]


def test_exported_inflows_round_trip(spark, awkward, exported):
    lines_df = read_inflow_files(spark, str(exported[0]), range_bytes=3000)
    assert lines_df.filter("unreadable IS NOT NULL").isEmpty()
    actual_df = lines_df.filter("block IS NOT NULL").withColumn(
        "flows", lines_df.flows.cast("array<double>")
    )
    columns = ["case_id", "plant", "block", "hydro_month", "flows"]
    expected = (
        run_sql(load_statement("block_inflows"), awkward).select(columns).to_pylist()
    )
    assert collect_sorted_rows(actual_df, *columns) == sorted(
        tuple(row.values()) for row in expected
    )


def test_comparison_tolerates_rounding_and_ignores_plant_order(spark, tmp_path, capsys):
    flow_pairs = {
        "Noise": (
            ["    1.00     nan", "    2.00    0.00"],
            ["    1.01     nan", "    1.99   -0.01"],
        ),
        "Off": (
            ["    1.00", "    5.00", "     nan"],
            ["    1.00", "    5.02", "    0.00"],
        ),
        "Short": (["    1.00    2.00"], ["    1.00"]),
        "Empty": ([], []),
    }
    actual_sections, expected_sections = (
        [make_plant_section(plant, *pair[side]) for plant, pair in flow_pairs.items()]
        for side in (0, 1)
    )
    duplicate_section = make_plant_section("Twice", "    1.00")
    actual = write_tree(
        tmp_path / "actual",
        {
            1: [
                *sum(actual_sections, HEADER),
                *duplicate_section,
                duplicate_section[-1],
            ],
            2: HEADER + duplicate_section,
        },
    )
    # The last line is deliberately corrupted for the test.
    expected = [
        *sum(reversed(expected_sections), HEADER),
        *duplicate_section,
        *make_plant_section("off", "    3.00"),
        "torn",
    ]
    expected = write_tree(tmp_path / "expected", {1: expected})

    assert collect_sorted_rows(
        compare_inflow_files(spark, actual, expected, out_dir=str(tmp_path))
    ) == [
        (1, "Empty", "agrees", 0, 0, 0, None, None),
        (1, "Noise", "agrees", 4, 4, 0, None, 1),
        (1, "Off", "differs", 3, 3, 2, 2, 2),
        (1, "Short", "differs", 2, 1, 0, None, 0),
        (1, "Twice", "differs", 2, 1, 0, None, 0),
        (1, "off", "expected_only", 0, 1, 0, None, None),
        (2, "Twice", "actual_only", 1, 0, 0, None, None),
    ]
    mismatches_df = spark.read.parquet(str(tmp_path / "differing_flows"))
    assert collect_sorted_rows(
        mismatches_df, "plant", "block", "position", "actual", "expected"
    ) == [
        ("Off", 2, 1, *decimals("5", "5.02")),
        ("Off", 3, 1, *decimals(None, "0")),
    ]
    assert [
        spark.read.parquet(str(tmp_path / f"{side}_flows")).count()
        for side in ("actual", "expected")
    ] == [9, 8]
    unreadable_df = spark.read.parquet(str(tmp_path / "_reports" / "unreadable_lines"))
    assert collect_sorted_rows(unreadable_df, "path", "line_no", "line_text") == [
        (f"file://{expected}/case_id=1/block_inflows.dat", 35, "torn")
    ]
    assert (
        cli.main(
            ["compare-inflows", actual, expected, str(tmp_path), "--hundredths", "0"]
        )
        == 1
    )
    assert (
        capsys.readouterr().out
        == "actual_only: 1\nagrees: 1\ndiffers: 4\nexpected_only: 1\n"
    )
    with pytest.raises(NotADirectoryError):
        compare_inflow_files(spark, actual, str(tmp_path / "nowhere"))


def test_one_sided_nan_is_a_mismatch_when_other_flows_are_within_tolerance(
    spark, tmp_path
):
    lines = {
        "actual": "    1.00     nan     nan",
        "expected": "    1.01    2.00     nan",
    }
    roots = (
        write_tree(tmp_path / side, {1: HEADER + make_plant_section("Gap", line)})
        for side, line in lines.items()
    )
    assert collect_sorted_rows(compare_inflow_files(spark, *roots)) == [
        (1, "Gap", "differs", 3, 3, 1, 1, 1)
    ]
