"""Load reservoir curves from CSV or JSON into a stored table for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import StructType

from gridprep.functions.curves import normalize_curve_name
from gridprep.functions.numeric import finite_or_null
from gridprep.functions.sql import literal
from gridprep.operators.ordering import with_row_number, with_position
from gridprep.sources.output import JobOutput
from gridprep.sources.schemas import SCHEMAS
from gridprep.sources.stored_table import StoredTable
from gridprep.sources.tables import FORMAT_OPTIONS
from gridprep.sources.workspace import materialize

KNOT_SCHEMA = "reservoir string, level_m double, volume_hm3 double"

_QUARANTINE_SCHEMA = "source string, reservoir string, record string, reason string"
_LEVEL_ORDER_WINDOW = "OVER (PARTITION BY reservoir ORDER BY level_m, volume_hm3)"
_RESERVOIR_WINDOW = "OVER (PARTITION BY reservoir)"


def get_curve_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the curve segment table that the loaders maintain in ``out_dir``."""
    schema = StructType.fromDDL(SCHEMAS["curve_segments"])
    return JobOutput(spark, out_dir).table(
        "curve_segments", schema, ["reservoir", "curve"]
    )


def get_quarantine_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table of records rejected by the latest load of each ``source`` file, with the reasons."""
    return JobOutput(spark, out_dir).table(
        "quarantined_curves", StructType.fromDDL(_QUARANTINE_SCHEMA), ["source"]
    )


def load_knots(
    spark: SparkSession, path: str, out_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Store surveyed knots (``KNOT_SCHEMA``) as piecewise linear level-to-volume and volume-to-level curves.

    Names are trimmed and lower-cased, and knots are deduplicated. Corrupt and incomplete records are
    quarantined, as is every reservoir left with fewer than two knots, two volumes at one level, or a
    volume that decreases as the level rises. Both curves of each valid reservoir are upserted, and are
    clamped to their end values outside the range of the knots.

    Returns one row per ``curve`` and pair of adjacent knots. Pairs with equal volumes are not
    invertible, so they have no row for the level curve.
    """
    records = _read_records(spark, path, KNOT_SCHEMA, file_format).selectExpr(
        "unreadable",
        "reservoir",
        *(
            f"{finite_or_null(name)} + 0D AS {name}"
            for name in ("level_m", "volume_hm3")
        ),
    )
    record_error_expr = """CASE WHEN unreadable IS NOT NULL THEN 'unreadable' WHEN nvl(reservoir, '') = '' THEN 'no_reservoir'
        WHEN level_m IS NULL THEN 'no_level' WHEN volume_hm3 IS NULL THEN 'no_volume' END AS reason"""
    reservoir_error_expr = f"""CASE WHEN count(*) {_RESERVOIR_WINDOW} < 2 THEN 'too_few_knots'
        WHEN bool_or(level_m = next_level) {_RESERVOIR_WINDOW} THEN 'two_volumes_at_a_level'
        WHEN bool_or(volume_hm3 > next_volume) {_RESERVOIR_WINDOW} THEN 'falling_volume' END"""
    deduplicated = records.distinct().selectExpr("*", record_error_expr)
    knot_pairs = deduplicated.filter("reason IS NULL").selectExpr(
        "*",
        f"lead(level_m) {_LEVEL_ORDER_WINDOW} AS next_level",
        f"lead(volume_hm3) {_LEVEL_ORDER_WINDOW} AS next_volume",
        f"row_number() {_LEVEL_ORDER_WINDOW} = 1 AS is_lowest",
    )
    validated = knot_pairs.withColumn("reason", expr(reservoir_error_expr))
    validated = materialize(
        validated.unionByName(
            deduplicated.filter("reason IS NOT NULL"), allowMissingColumns=True
        )
    )
    _write_quarantine(validated, "struct(level_m, volume_hm3)", path, out_dir)

    stack_args = """'volume', level_m, next_level, volume_hm3, next_volume,
        'level', volume_hm3, next_volume, level_m, next_level"""
    knots = validated.filter("reason IS NULL").selectExpr(
        "reservoir",
        "is_lowest",
        f"stack(2, {stack_args}) AS (curve, lo, hi, y_lo, y_hi)",
    )
    segment_no_expr = (
        "row_number() OVER (PARTITION BY reservoir, curve ORDER BY lo) AS segment_no"
    )
    linear_segments = knots.filter("lo < hi").selectExpr(
        "reservoir",
        "curve",
        segment_no_expr,
        "lo",
        "hi",
        "y_lo",
        "(y_hi - y_lo) / (hi - lo) AS slope",
    )
    interior = linear_segments.selectExpr(
        "reservoir",
        "curve",
        "lo",
        "hi",
        "true AS closed",
        "lo AS x_shift",
        "array(y_lo, slope) AS coef",
    )
    lower_clamp = knots.filter("is_lowest").selectExpr(
        "reservoir", "curve", "NULL", "lo", "true", "0D", "array(y_lo)"
    )
    upper_clamp = knots.filter("hi IS NULL").selectExpr(
        "reservoir", "curve", "lo", "NULL", "false", "0D", "array(y_lo)"
    )
    common_exprs = (
        "'poly' AS form",
        "closed AS lo_closed",
        "lo IS NOT NULL AS hi_closed",
        "1D AS x_scale",
        "1D AS x_power",
    )
    _upsert_curves(
        interior.union(lower_clamp).union(upper_clamp).selectExpr("*", *common_exprs),
        "lo",
        out_dir,
    )
    return linear_segments


def load_segments(
    spark: SparkSession, path: str, out_dir: str, file_format: str = "json"
) -> DataFrame:
    """Load precomputed curve segments and return them as stored. In CSV, ``coef`` is a JSON array.

    Input ids are only used to order the segments within a curve. A curve with any invalid segment is
    quarantined in full; valid curves are upserted by reservoir and kind.
    """
    segment_ddl = SCHEMAS["curve_segments"]
    records = _read_records(
        spark, path, segment_ddl.replace("array<double>", "string"), file_format
    )
    required_cols = (
        "segment_id",
        "reservoir",
        "curve",
        "form",
        "lo_closed",
        "hi_closed",
        "x_shift",
        "x_scale",
        "x_power",
    )
    segment_error_expr = f"""CASE WHEN unreadable IS NOT NULL THEN 'unreadable'
        WHEN {" OR ".join(f"{name} IS NULL" for name in required_cols)} THEN 'incomplete'
        WHEN curve NOT IN ('volume', 'level', 'efficiency', 'seepage') THEN 'unknown_curve'
        WHEN form NOT IN ('poly', 'root', 'newton') THEN 'unknown_form'
        WHEN (size(coef) > 0 AND forall(coef, c -> {finite_or_null("c")} IS NOT NULL)) IS NOT TRUE THEN 'bad_coefficients'
        WHEN lo > hi OR x_scale = 0 THEN 'bad_range' END AS fault"""
    reason_expr = "nvl(fault, nvl2(max(fault) OVER (PARTITION BY reservoir, curve), 'faulty_curve', NULL)) AS reason"
    parsed = records.withColumn("coef", from_json("coef", "array<double>")).distinct()
    validated = materialize(
        parsed.selectExpr("*", segment_error_expr).selectExpr("*", reason_expr)
    )
    _write_quarantine(
        validated,
        f"struct({', '.join(StructType.fromDDL(segment_ddl).names)})",
        path,
        out_dir,
    )
    return _upsert_curves(validated.filter("reason IS NULL"), "segment_id", out_dir)


def _read_records(
    spark: SparkSession, path: str, ddl: str, file_format: str
) -> DataFrame:
    """Read records and normalize reservoir names, keeping the raw text of corrupt records in ``unreadable``."""
    if file_format not in ("csv", "json"):
        raise ValueError(f"file_format must be csv or json, not {file_format!r}")
    options = FORMAT_OPTIONS[file_format] | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "unreadable",
    }
    records = spark.read.load(path, file_format, f"{ddl}, unreadable string", **options)
    return records.withColumn("reservoir", expr(normalize_curve_name("reservoir")))


def _write_quarantine(
    validated: DataFrame, record_expr: str, source: str, out_dir: str
) -> None:
    spark = validated.sparkSession
    source_expr = f"{literal(source)} AS source"
    rejected = validated.filter("reason IS NOT NULL").selectExpr(
        source_expr,
        "reservoir",
        f"nvl(unreadable, to_json({record_expr})) AS record",
        "reason",
    )
    get_quarantine_table(spark, out_dir).replace(
        rejected, spark.range(1).selectExpr(source_expr)
    )


def _upsert_curves(segments: DataFrame, order_col: str, out_dir: str) -> DataFrame:
    """Assign new segment ids, increasing with ``order_col`` within each curve, and upsert the curves."""
    table = get_curve_table(segments.sparkSession, out_dir)
    max_id = table.read().selectExpr("nvl(max(segment_id), 0)").first()[0]
    positioned = with_position(
        segments, ["reservoir", "curve", order_col], segments.columns
    )
    numbered = with_row_number(
        positioned.withColumn("last_id", lit(max_id)), ["last_id"], "number", "position"
    )
    return table.replace(
        numbered.withColumn("segment_id", expr("last_id + number")).to(table.schema)
    )
