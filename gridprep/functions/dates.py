"""Expressions for the hydrological calendar, day types and intraday blocks."""

from gridprep.functions.sql import map_lookup

# Month labels used in the workbooks, in hydrological year order.
MONTH_LABELS = (
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
    "Ene",
    "Feb",
    "Mar",
)

# Day types in load-shape column order: Monday, other working day, Saturday, Sunday or holiday.
DAY_TYPES = ("LU", "TR", "SA", "DO")

# Block durations in hours, starting at midnight, keyed by the number of blocks in the stage.
BLOCK_WIDTHS = {
    3: (8, 10, 6),
    5: (3, 3, 5, 9, 4),
    10: (2, 4, 2, 2, 2, 3, 2, 2, 2, 3),
}

HOURS = range(1, 25)
WEEKS_PER_MONTH = 4
WEEKS_PER_YEAR = 48


def hydro_month(date: str) -> str:
    """Return the month of the hydrological year, where April is 1 and March is 12."""
    return f"(pmod(month({date}) - 4, 12) + 1)"


def label_month(label: str) -> str:
    """Map a workbook month label to its hydrological month, or null if it is not recognized."""
    return map_lookup(
        label, {name: number for number, name in enumerate(MONTH_LABELS, start=1)}
    )


def last_date(start_date: str, n_days: str) -> str:
    """Return the inclusive end date of a period of ``n_days`` days beginning on ``start_date``."""
    return f"date_add({start_date}, {n_days} - 1)"


def day_type_index(date: str, holidays: str) -> str:
    """Return the 0-based index of the date's day type in ``DAY_TYPES``; ``holidays`` is a nullable array."""
    return f"""CASE WHEN weekday({date}) = 6 OR array_contains({holidays}, {date}) THEN 3
        WHEN weekday({date}) = 5 THEN 2 WHEN weekday({date}) = 0 THEN 0 ELSE 1 END"""


def block_widths(n_blocks: str) -> str:
    """Return an array with the hours per day in each block of a stage."""
    return map_lookup(n_blocks, BLOCK_WIDTHS)


def local_block(n_blocks: str, hour_no: str) -> str:
    """Return the 1-based index, within its stage, of the block containing ``hour_no`` (1 to 24)."""
    hour_to_block = {
        count: [
            block for block, width in enumerate(widths, start=1) for _ in range(width)
        ]
        for count, widths in BLOCK_WIDTHS.items()
    }
    return f"element_at({map_lookup(n_blocks, hour_to_block)}, {hour_no})"


def ceil_to_epoch_hour(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` to hours since the Unix epoch, rounding up."""
    epoch_seconds = f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)"
    return f"ceil({epoch_seconds} / 3600)"


def flow_weeks_between(start_date: str, end_date: str) -> str:
    """Return the flow weeks that overlap the inclusive date range, in chronological order.

    Each element has ``week_no`` (1 to 48, starting in April), the equivalent 0-based ``month_index``
    and ``week_in_month``, and the ``first_date`` and ``n_days`` of its overlap with the range.
    """
    overlap_start = f"greatest({start_date}, {_week_start_date('serial')})"
    overlap_end = f"least(date_add({end_date}, 1), {_week_start_date('(serial + 1)')})"
    return f"""transform(
        sequence({_week_serial(start_date)}, {_week_serial(end_date)}),
        serial -> named_struct(
            'week_no', serial % {WEEKS_PER_YEAR} + 1,
            'month_index', int(serial % {WEEKS_PER_YEAR} div {WEEKS_PER_MONTH}),
            'week_in_month', serial % {WEEKS_PER_MONTH},
            'first_date', {overlap_start},
            'n_days', datediff({overlap_end}, {overlap_start})))"""


def _week_serial(date: str) -> str:
    """Count flow weeks since April of year 0. Week k of an L-day month ends on day floor(kL / 4)."""
    week_in_month = f"(4 * day({date}) - 1) div day(last_day({date}))"
    return f"CAST(4 * (12 * year({date}) + month({date}) - 4) + {week_in_month} AS int)"


def _week_start_date(serial: str) -> str:
    month_start = f"add_months(DATE '0001-04-01', CAST({serial} div 4 AS int) - 12)"
    return f"date_add({month_start}, CAST({serial} % 4 * day(last_day({month_start})) div 4 AS int))"
