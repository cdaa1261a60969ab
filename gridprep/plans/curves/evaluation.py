"""Index reservoir curves, join them to gauge readings, and evaluate them."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gridprep.functions.curves import (
    SEGMENT_STRUCT,
    normalize_curve_name,
    evaluate_curve,
    level_at_volume,
    find_segment,
    evaluate_segment_slope,
    evaluate_segment,
)
from gridprep.functions.numeric import round_half_away
from gridprep.functions.search import binary_search_steps
from gridprep.functions.sql import to_columns, let
from gridprep.operators.joins import get_parallelism
from gridprep.sources.workspace import materialize

# Broadcast curves with up to this many stored values (about 64 MB); use a shuffle join above that.
MAX_BROADCAST_VALUES = 8_000_000

# Approximate maximum number of rows that share one copy of a curve.
BATCH_ROWS = 65_536

# Maximum level -> volume -> level error, in metres, before a reading is counted in ``n_off``.
ROUND_TRIP_TOLERANCE = 0.005

_CURVE_KEYS = ["filed_as", "kind"]
_CURVE_PARTITION = f"PARTITION BY {', '.join(_CURVE_KEYS)}"


class CurveLookup:
    """Lookup table of curve segments, keyed by reservoir and kind (volume, level, efficiency or seepage).

    Set ``shared`` to checkpoint the index when the lookup is reused by several outputs.
    """

    def __init__(
        self,
        segments: DataFrame,
        broadcast_numbers: int = MAX_BROADCAST_VALUES,
        shared: bool = False,
    ):
        self.segments = segments
        self.broadcast_numbers = broadcast_numbers
        self.index = (
            materialize(build_curve_index(segments))
            if shared
            else build_curve_index(segments)
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether the measured size of the curves is within the broadcast threshold."""
        n_values = self.segments.selectExpr("nvl(sum(40 + 3 * size(coef)), 0)").first()[
            0
        ]
        return n_values <= self.broadcast_numbers

    def attach(self, df: DataFrame, reservoir_expr: str, kind: str) -> DataFrame:
        """Left join the full curve of the reservoir named by ``reservoir_expr`` as ``<kind>_curve``."""
        curves = self.index.filter(f"kind = '{kind}'").selectExpr(
            "filed_as", f"curve AS {kind}_curve"
        )
        hinted_curves = broadcast(curves) if self.is_small else curves.hint("rebalance")
        return df.join(
            hinted_curves,
            expr(f"filed_as = {normalize_curve_name(reservoir_expr)}"),
            "left",
        ).drop("filed_as")

    def evaluate(
        self, readings: DataFrame, kinds: Sequence[str], result_expr: str
    ) -> DataFrame:
        """Evaluate the struct ``result_expr`` for each distinct reading and return its fields as columns.

        ``readings`` must have a ``reservoir`` column. The expression can reference the row as ``reading``
        and each of the ``kinds`` as ``<kind>_curve``. The join copies a curve into every row, so readings
        are first grouped into batches that share one copy. This keeps the per-reading cost independent
        of the curve's length and splits skewed reservoirs evenly.
        """
        n_batches = max(readings.count() // BATCH_ROWS, get_parallelism(readings))
        batches = readings.groupBy(
            expr(f"{normalize_curve_name('reservoir')} AS name"),
            pmod(xxhash64(*readings.columns), lit(n_batches)),
        ).agg(collect_set(struct(*readings.columns)).alias("readings"))
        for kind in kinds:
            batches = self.attach(batches, "name", kind)
        return batches.selectExpr(
            f"inline(transform(readings, reading -> {result_expr}))"
        )


def build_curve_index(segments: DataFrame) -> DataFrame:
    """Build one ``curve`` struct (see ``functions.curves``) per reservoir name (``filed_as``) and ``kind``.

    Each segment is expanded to the knots in its range. Where segments overlap, the lowest id takes precedence.
    """
    numbered_segments = (
        segments.selectExpr(
            "reservoir AS filed_as",
            "curve AS kind",
            "nvl(lo, double('-inf')) AS lo",
            "nvl(hi, double('inf')) AS hi",
            "lo_closed OR lo IS NULL AS lo_closed",
            "hi_closed OR hi IS NULL AS hi_closed",
            f"{SEGMENT_STRUCT} AS segment",
        )
        .filter("lo <= hi")
        .selectExpr(
            "*",
            f"row_number() OVER ({_CURVE_PARTITION} ORDER BY segment.segment_id) - 1 AS segment_no",
        )
    )
    segment_knots = (
        numbered_segments.selectExpr("*", "posexplode(array(lo, hi)) AS (side, x)")
        .selectExpr("*", f"dense_rank() OVER ({_CURVE_PARTITION} ORDER BY x) AS lowest")
        .selectExpr(
            "*",
            f"lead(lowest) OVER ({_CURVE_PARTITION} ORDER BY segment_no, side) AS highest",
        )
        .filter("side = 0")
        .selectExpr("*", "explode(sequence(lowest, highest)) AS knot_no")
    )
    contains_knot = (
        "(knot_no > lowest OR lo_closed) AND (knot_no < highest OR hi_closed)"
    )
    knots = segment_knots.groupBy(*_CURVE_KEYS, "knot_no").agg(
        *to_columns(
            "max(CASE knot_no WHEN lowest THEN lo WHEN highest THEN hi END) AS x",
            f"min(IF({contains_knot}, segment_no, NULL)) AS at",
            "min(IF(knot_no < highest, segment_no, NULL)) AS above",
            "collect_list(IF(knot_no = lowest, struct(segment_no, segment), NULL)) AS starting",
        )
    )
    sorted_array_aggs = to_columns(
        "sort_array(collect_list(struct(x, at, above))) AS knots",
        "sort_array(flatten(collect_list(starting))).segment AS segments",
    )
    curves = knots.groupBy(*_CURVE_KEYS).agg(*sorted_array_aggs)
    return curves.selectExpr(
        *_CURVE_KEYS,
        f"struct(knots, {binary_search_steps('knots')} AS steps, segments) AS curve",
    )


def _get_level_readings(readings: DataFrame) -> DataFrame:
    return readings.filter("level_m IS NOT NULL").select(
        "reading_id", "reservoir", "level_m"
    )


def _lookup_segment_at_level(
    readings: DataFrame, curves: CurveLookup, kind: str, *field_exprs: str
) -> DataFrame:
    """For each reading with a level, return its id and ``field_exprs`` evaluated on the matching ``segment``."""
    result_expr = f"struct(reading.reading_id AS reading_id, {', '.join(field_exprs)})"
    segment_expr = find_segment(f"{kind}_curve", "reading.level_m")
    return curves.evaluate(
        _get_level_readings(readings), [kind], let("segment", segment_expr, result_expr)
    )


def _segment_value_sql(alias: str) -> str:
    return f"{evaluate_segment('segment', 'reading.level_m')} AS {alias}"


def level_to_volume(readings: DataFrame, curves: CurveLookup) -> DataFrame:
    """Return the stored volume and the slope (volume per metre) at each gauge level."""
    slope_expr = f"{evaluate_segment_slope('segment', 'reading.level_m')} AS slope"
    return _lookup_segment_at_level(
        readings, curves, "volume", _segment_value_sql("volume_hm3"), slope_expr
    )


def volume_to_level(readings: DataFrame, curves: CurveLookup) -> DataFrame:
    """Return the level at each measured volume and the method used to compute it."""
    volume_readings = readings.filter("volume_hm3 IS NOT NULL").select(
        "reading_id", "reservoir", "volume_hm3"
    )
    level_expr = level_at_volume("fit", "volume_curve", "reading.volume_hm3")
    result_expr = f"struct(reading.reading_id AS reading_id, fit.form AS form, {level_expr} AS level_m)"
    segment_expr = find_segment("level_curve", "reading.volume_hm3")
    return curves.evaluate(
        volume_readings, ["level", "volume"], let("fit", segment_expr, result_expr)
    )


def level_to_efficiency(readings: DataFrame, curves: CurveLookup) -> DataFrame:
    """Return the efficiency, in MW per m3/s, at each gauge level."""
    return _lookup_segment_at_level(
        readings, curves, "efficiency", _segment_value_sql("efficiency")
    )


def level_to_seepage(readings: DataFrame, curves: CurveLookup) -> DataFrame:
    """Return the seepage at each gauge level, with the segment id because these curves can be discontinuous."""
    return _lookup_segment_at_level(
        readings,
        curves,
        "seepage",
        "segment.segment_id AS segment_id",
        _segment_value_sql("seepage"),
    )


def compute_round_trip_errors(readings: DataFrame, curves: CurveLookup) -> DataFrame:
    """Summarise, per reservoir, the error from converting levels to volumes and back."""
    level_expr = let(
        "fit",
        find_segment("level_curve", "volume"),
        level_at_volume("fit", "volume_curve", "volume"),
    )
    error_expr = f"abs({let('volume', evaluate_curve('volume_curve', 'reading.level_m'), level_expr)} - reading.level_m)"
    result_expr = f"struct({normalize_curve_name('reading.reservoir')} AS reservoir, {error_expr} AS miss)"
    return (
        curves.evaluate(_get_level_readings(readings), ["level", "volume"], result_expr)
        .selectExpr("reservoir", f"{round_half_away('miss', 4)} AS error_m")
        .groupBy("reservoir")
        .agg(
            *to_columns(
                "count(error_m) AS n_readings",
                "max(error_m) AS max_error_m",
                f"count_if(error_m > {ROUND_TRIP_TOLERANCE}D) AS n_off",
            )
        )
        .filter("n_readings > 0")
    )
