"""Tests comparing indexed curve evaluation and inversion with a brute-force scalar solver."""

import math
import random
import time
from collections import defaultdict

from gridprep.plans.curves import evaluation, jobs
from gridprep.plans.study import Study
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_study,
)

UNSCALED = {"x_shift": 0, "x_scale": 1, "x_power": 1}
DEFAULT_CURVE_FIELDS = {
    "reservoir": "lago",
    "form": "poly",
    "lo_closed": True,
    "hi_closed": True,
    **UNSCALED,
}


class ReferenceCurves:
    """Scalar reference implementation of curve evaluation. Raises when a result is undefined."""

    def __init__(self, folder):
        self.curves = defaultdict(list)
        for segment in run_sql(
            "FROM curve_segments ORDER BY segment_id", folder
        ).to_pylist():
            self.curves[segment["reservoir"], segment["curve"]].append(segment)

    def segment(self, reservoir, curve_type, x):
        for s in self.curves[reservoir, curve_type]:
            above_lo = (
                s["lo"] is None or x > s["lo"] or (s["lo_closed"] and x == s["lo"])
            )
            below_hi = (
                s["hi"] is None or x < s["hi"] or (s["hi_closed"] and x == s["hi"])
            )
            if above_lo and below_hi:
                return s
        raise ValueError("no segment")

    def value(self, reservoir, curve_type, x):
        s = self.segment(reservoir, curve_type, x)
        u = math.pow((x - s["x_shift"]) / s["x_scale"], s["x_power"])
        y = sum(c * u**power for power, c in enumerate(s["coef"]))
        y = y if s["y_min"] is None else max(y, s["y_min"])
        return y if s["y_max"] is None else min(y, s["y_max"])

    def slope(self, reservoir, x):
        s = self.segment(reservoir, "volume", x)
        u = (x - s["x_shift"]) / s["x_scale"]
        return (
            sum(
                power * c * u ** (power - 1)
                for power, c in enumerate(s["coef"])
                if power
            )
            / s["x_scale"]
        )

    def level(self, reservoir, volume):
        segment = self.segment(reservoir, "level", volume)
        if segment["form"] == "root":
            a, b, c = segment["coef"][:3]
            return (-b + math.sqrt(b * b - 4 * c * (a - volume))) / (2 * c)
        x = self.value(reservoir, "level", volume)
        n_steps = 100 if segment["max_steps"] is None else segment["max_steps"]
        for _ in range(n_steps if segment["form"] == "newton" else 0):
            step = (self.value(reservoir, "volume", x) - volume) / self.slope(
                reservoir, x
            )
            x -= step
            if abs(step) < (segment["tol"] or 0):
                break
        return x

    def round_trip_error(self, reservoir, level):
        return round(
            abs(self.level(reservoir, self.value(reservoir, "volume", level)) - level)
            + 1e-8,
            4,
        )


def call_or_none(func, *args):
    try:
        return func(*args)
    except (ValueError, ArithmeticError):
        return None


def readings(folder, column):
    sql = f"SELECT DISTINCT reading_id, lower(trim(reservoir)), {column} FROM reservoir_readings"
    return sorted(
        tuple(row.values())
        for row in run_sql(f"{sql} WHERE NOT isnan({column})", folder).to_pylist()
    )


def test_levels_match_scalar_solver(spark, folder):
    curves = ReferenceCurves(folder)
    expected = [
        (
            reading_id,
            (call_or_none(curves.segment, name, "level", volume) or {}).get("form"),
            call_or_none(curves.level, name, volume),
        )
        for reading_id, name, volume in readings(folder, "volume_hm3")
    ]
    assert {form for _, form, _ in expected} == {None, "poly", "root", "newton"}
    levels = jobs.volume_to_level(spark, folder).toArrow()
    assert_same_rows(
        levels,
        make_arrow_table(expected, "reading_id bigint, form string, level_m double"),
    )


def test_round_trip_errors_match_scalar_solver(spark, folder):
    curves = ReferenceCurves(folder)
    errors_by_reservoir = defaultdict(list)
    for _, name, level in readings(folder, "level_m"):
        if (error := call_or_none(curves.round_trip_error, name, level)) is not None:
            errors_by_reservoir[name].append(error)
    assert collect_sorted_rows(jobs.curve_round_trip(spark, folder)) == sorted(
        (name, len(errors), max(errors), sum(error > 0.005 for error in errors))
        for name, errors in errors_by_reservoir.items()
    )


def test_non_broadcast_lookup_matches_broadcast_lookup(spark, awkward):
    study = Study(spark, awkward)
    join_lookup = evaluation.CurveLookup(study.curve_segments, broadcast_numbers=10)
    assert study.curves.is_small and not join_lookup.is_small
    results = (
        evaluation.volume_to_level(study.readings, lookup).toArrow()
        for lookup in (join_lookup, study.curves)
    )
    assert_same_rows(*results)


def make_piecewise_linear_curve(n_knots: int) -> list[dict]:
    """Build linear segments approximating volume = level^2 on [1, 101], plus a poor initial guess for the inverse."""
    levels = [1 + 100 * knot / (n_knots - 1) for knot in range(n_knots)]
    segments = [
        {
            **DEFAULT_CURVE_FIELDS,
            "segment_id": n,
            "curve": "volume",
            "lo": lo,
            "hi": hi,
            "x_shift": lo,
            "coef": [lo * lo, lo + hi],
        }
        for n, (lo, hi) in enumerate(zip(levels, levels[1:]))
    ]
    initial_guess = {
        **DEFAULT_CURVE_FIELDS,
        "segment_id": -1,
        "curve": "level",
        "form": "newton",
        "coef": [101],
        "tol": 1e-9,
        "max_steps": 30,
    }
    return [*segments, initial_guess]


def test_newton_solver_defaults_to_100_iterations(spark, tmp_path):
    newton_fields = {
        **DEFAULT_CURVE_FIELDS,
        "curve": "level",
        "form": "newton",
        "coef": [1],
    }
    segments = [
        {**DEFAULT_CURVE_FIELDS, "segment_id": 1, "curve": "volume", "coef": [0, 0, 1]},
        {**newton_fields, "segment_id": 2, "lo": 1, "tol": 0.01, "max_steps": 1},
        {**newton_fields, "segment_id": 3},
    ]
    volumes = [{"reading_id": n, "reservoir": "Lago", "volume_hm3": n} for n in (0, 9)]
    folder = write_study(tmp_path, curve_segments=segments, reservoir_readings=volumes)
    assert collect_sorted_rows(jobs.volume_to_level(spark, folder)) == [
        (0, "newton", 0.5**100),
        (9, "newton", 5),
    ]


def test_overlapping_open_and_inverted_segments_resolve_to_lowest_matching_id(
    spark, tmp_path
):
    rng = random.Random(1)
    endpoints = [None, -math.inf, math.inf, -0.0, *map(float, range(-6, 7))]
    segments = [
        DEFAULT_CURVE_FIELDS
        | {
            "segment_id": segment_id,
            "reservoir": f"r{rng.randrange(60)}",
            "curve": "seepage",
            "coef": [segment_id],
        }
        | {bound: rng.choice(endpoints) for bound in ("lo", "hi")}
        | {closed: rng.random() < 0.5 for closed in ("lo_closed", "hi_closed")}
        for segment_id in rng.sample(range(-1000, 1000), 300)
    ]
    levels = [
        (f"r{n}", level)
        for n in range(61)
        for level in (-math.inf, math.inf, *(x / 2 for x in range(-14, 15)))
    ]
    reading_rows = [
        {"reading_id": n, "reservoir": name, "level_m": level}
        for n, (name, level) in enumerate(levels)
    ]
    folder = write_study(
        tmp_path,
        curve_segments=segments,
        reservoir_readings=reading_rows + reading_rows[:50],
    )
    curves = ReferenceCurves(folder)
    assert collect_sorted_rows(
        jobs.level_to_seepage(spark, folder), "reading_id", "segment_id"
    ) == [
        (
            n,
            (call_or_none(curves.segment, name, "seepage", level) or {}).get(
                "segment_id"
            ),
        )
        for n, (name, level) in enumerate(levels)
    ]


def test_curve_with_10k_knots_matches_scalar_solver(spark, tmp_path):
    rng = random.Random(2)
    reading_rows = [
        {
            "reading_id": n,
            "reservoir": "Lago",
            "level_m": rng.uniform(-5, 106),
            "volume_hm3": rng.uniform(-500, 10_700),
        }
        for n in range(120)
    ]
    folder = write_study(
        tmp_path,
        curve_segments=make_piecewise_linear_curve(10_000),
        reservoir_readings=reading_rows,
    )
    curves = ReferenceCurves(folder)
    ddl = "reading_id bigint, {} double"
    volumes = [
        (n, call_or_none(curves.value, name, "volume", level))
        for n, name, level in readings(folder, "level_m")
    ]
    levels = [
        (n, call_or_none(curves.level, name, volume))
        for n, name, volume in readings(folder, "volume_hm3")
    ]
    checks = (
        (jobs.level_to_volume, "volume_hm3", volumes),
        (jobs.volume_to_level, "level_m", levels),
    )
    for job, column, expected in checks:
        actual = job(spark, folder).select("reading_id", column).toArrow()
        assert_same_rows(actual, make_arrow_table(expected, ddl.format(column)))


def test_runtime_with_10k_knots_is_comparable_to_10_knots(spark, tmp_path):
    readings_df = spark.range(500_000).selectExpr(
        "id AS reading_id", "'lago' AS reservoir", "1 + id / 5000 AS level_m"
    )

    def time_evaluation(n_knots: int) -> float:
        folder = write_study(
            tmp_path / str(n_knots), curve_segments=make_piecewise_linear_curve(n_knots)
        )
        curves = Study(spark, folder, shared=True).curves
        start = time.perf_counter()
        assert (
            evaluation.level_to_volume(readings_df, curves)
            .filter("volume_hm3 > 0")
            .count()
            == 500_000
        )
        return time.perf_counter() - start

    small_curve_seconds = time_evaluation(10)
    large_curve_seconds = time_evaluation(10_000)
    assert large_curve_seconds < 3 * small_curve_seconds
