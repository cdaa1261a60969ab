"""Tests for loading curve knots and segments. All input files, including malformed records, are synthetic."""

import json

from gridprep.plans.curves import evaluation
from gridprep.plans.curves.loading import (
    get_curve_table,
    load_knots,
    load_segments,
    get_quarantine_table,
)
from tests.support import frame, collect_sorted_rows

KNOTS_CSV = """reservoir,level_m,volume_hm3
 Lago ,110,50
LAGO,100,10
lago,100,10
lago,120,50
lago,130,250
lago,125,
lago,high,5
,1,1
Solo,1,1
Doble,1,1
Doble,1,2
Baja,1,2
Baja,2,1
"""


def evaluate_stored_curves(
    spark, store_path: str, xs: list[float]
) -> tuple[list, list]:
    """Return ``(volumes, levels)``, evaluating ``xs`` first as levels and then as volumes."""
    readings = frame(
        spark,
        [(n, "Lago", x, x) for n, x in enumerate(xs)],
        "reading_id long, reservoir string, level_m double, volume_hm3 double",
    )
    curves = evaluation.CurveLookup(get_curve_table(spark, store_path).read())
    volumes = collect_sorted_rows(
        evaluation.level_to_volume(readings, curves), "reading_id", "volume_hm3"
    )
    levels = collect_sorted_rows(
        evaluation.volume_to_level(readings, curves), "reading_id", "level_m"
    )
    return [row[1] for row in volumes], [row[1] for row in levels]


def test_load_knots_builds_forward_and_inverse_segments_and_quarantines_invalid_rows(
    spark, tmp_path
):
    (tmp_path / "knots.csv").write_text(KNOTS_CSV)
    assert collect_sorted_rows(
        load_knots(spark, str(tmp_path / "knots.csv"), str(tmp_path))
    ) == [
        ("lago", "level", 1, 10, 50, 100, 0.25),
        ("lago", "level", 2, 50, 250, 120, 0.05),
        ("lago", "volume", 1, 100, 110, 10, 4),
        ("lago", "volume", 2, 110, 120, 50, 0),
        ("lago", "volume", 3, 120, 130, 50, 20),
    ]
    assert evaluate_stored_curves(spark, str(tmp_path), [0, 30, 105, 130, 999]) == (
        [10, 10, 30, 250, 250],
        [100, 105, 122.75, 124, 130],
    )
    assert set(
        collect_sorted_rows(
            get_quarantine_table(spark, str(tmp_path)).read(), "reservoir", "reason"
        )
    ) == {
        (None, "no_reservoir"),
        ("baja", "falling_volume"),
        ("doble", "two_volumes_at_a_level"),
        ("lago", "no_volume"),
        ("lago", "unreadable"),
        ("solo", "too_few_knots"),
    }


def test_incremental_load_upserts_only_valid_curves(spark, tmp_path):
    def write_and_load(file_name: str, *segments: tuple) -> None:
        defaults = {
            "form": "poly",
            "lo_closed": True,
            "hi_closed": True,
            "x_shift": 0,
            "x_scale": 1,
            "x_power": 1,
        }
        records = (
            defaults
            | dict(
                zip(("segment_id", "reservoir", "curve", "coef"), segment, strict=True)
            )
            for segment in segments
        )
        (tmp_path / file_name).write_text(
            "\n".join([*map(json.dumps, records), "{cut short"])
        )
        load_segments(spark, str(tmp_path / file_name), str(tmp_path))

    write_and_load(
        "old.json",
        (1, "A", "volume", [1]),
        (2, "A", "seepage", [2]),
        (3, "B", "volume", [3]),
    )
    write_and_load(
        "new.json",
        (9, "a", "volume", [5]),
        (1, "A", "volume", [4]),
        (2, "B", "volume", [6]),
        (3, "B", "volume", []),
    )
    stored_segments = collect_sorted_rows(
        get_curve_table(spark, str(tmp_path)).read(),
        "segment_id",
        "reservoir",
        "curve",
        "coef",
    )
    assert stored_segments == [
        (1, "a", "seepage", [2]),
        (3, "b", "volume", [3]),
        (4, "a", "volume", [4]),
        (5, "a", "volume", [5]),
    ]
    reasons = collect_sorted_rows(
        get_quarantine_table(spark, str(tmp_path))
        .read()
        .filter("source LIKE '%new.json'"),
        "reason",
    )
    assert reasons == [("bad_coefficients",), ("faulty_curve",), ("unreadable",)]
