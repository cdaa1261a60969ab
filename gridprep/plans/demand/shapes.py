"""Load shapes: each bus's relative demand by hour, day type, month and sector.

The 48 weights of a sheet row stay together as an array. A *slot* is an index into it:
4 x (calendar month - 1) + the day type's index.
"""

from pyspark.sql import DataFrame

from gridprep.functions.dates import DAY_TYPES
from gridprep.functions.sql import array_of, to_columns, literal
from gridprep.operators.joins import SALTED_CASE_KEYS, SaltPlan
from gridprep.operators.ordering import forward_fill, with_row_number
from gridprep.sources.schemas import SHAPE_COLUMNS

# Residential, free, and free on the distribution grid.
SECTORS = ("r", "l", "ld")


def shape_rows(load_shapes: DataFrame, lanes: SaltPlan | None = None) -> DataFrame:
    """One row per bus and hour of the residential sheet, with each sector's last weights.

    A bus name holds for the blank cells below it. Rows without a valid hour count only towards
    ``seq``, the bus's first appearance, and are gathered under a null hour.

    With ``lanes``, the shuffle that brings a bus's sectors together also deals it into its ``lane``.
    """
    rows = load_shapes.selectExpr(
        "case_id",
        "sector",
        "seq",
        "IF(trim(bus) = '', NULL, bus) AS bus",
        "IF(hour_no BETWEEN 1 AND 24, hour_no, NULL) AS hour_no",
        f"{array_of(SHAPE_COLUMNS)} AS weights",
    )
    latest = (
        f"max_by(weights, seq) FILTER (WHERE sector = '{sector.upper()}') AS weights_{sector}"
        for sector in SECTORS
    )
    named = forward_fill(rows, ["case_id", "sector"], "bus").filter("bus IS NOT NULL")
    if lanes:
        # A join on the lane infers this filter. Stating it lets all readers of these rows share the shuffle.
        named = lanes.deal(named, "bus").filter("lane IS NOT NULL")
    return (
        named.groupBy(*(SALTED_CASE_KEYS if lanes else ["case_id"]), "bus", "hour_no")
        .agg(*to_columns("min(seq) FILTER (WHERE sector = 'R') AS seq", *latest))
        .filter("seq IS NOT NULL")
    )


def get_bus_shapes(rows: DataFrame) -> DataFrame:
    """The ``shape_rows`` that carry demand."""
    return rows.filter("hour_no IS NOT NULL").drop("seq")


def get_demand_buses(rows: DataFrame) -> DataFrame:
    """The buses that have demand, with the ``seq`` where each name first appears."""
    return (
        rows.groupBy("case_id", "bus")
        .agg(*to_columns("min(seq) AS seq", "count(hour_no) AS n_hours"))
        .filter("n_hours > 0")
        .drop("n_hours")
    )


def rank_demand_buses(rows: DataFrame) -> DataFrame:
    """The buses with demand, numbered from 1 in order of first appearance."""
    ranked = with_row_number(get_demand_buses(rows), ["case_id"], "bus_rank")
    return ranked.selectExpr("case_id", "bus", "int(bus_rank) AS bus_rank")


def by_slot(shapes: DataFrame) -> DataFrame:
    """One row per bus, hour and slot, with the three sectors' weights side by side."""
    return shapes.selectExpr(
        "*", f"explode({literal(range(len(SHAPE_COLUMNS)))}) AS slot"
    ).selectExpr(
        "case_id",
        "bus",
        "hour_no",
        "slot",
        *(f"weights_{s}[slot] AS weight_{s}" for s in SECTORS),
    )


def build_long_load_shapes(shapes: DataFrame) -> DataFrame:
    """``by_slot`` with the slot spelt out as a day type and a calendar month."""
    return by_slot(shapes).selectExpr(
        "case_id",
        "bus",
        f"{literal(DAY_TYPES)}[slot % 4] AS day_type",
        "int(slot div 4) + 1 AS cal_month",
        "hour_no",
        *(f"weight_{sector}" for sector in SECTORS),
    )
