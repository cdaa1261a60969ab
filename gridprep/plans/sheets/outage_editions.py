"""Parse the manually edited outage sheets, whose headers and column order vary."""

from pyspark.sql import DataFrame

from gridprep.functions.cells import as_date, as_number
from gridprep.functions.sql import let, literal, is_in, map_lookup
from gridprep.operators.joins import lookup_join
from gridprep.plans.sheets.extraction import extract_table_rows
from gridprep.plans.sheets.registry import OUTAGE_RANKS, OUTAGE_SHEETS

# Regex for each field, matched against the uppercased header with accents removed. The first match wins.
HEADER_PATTERNS = {
    "plant": r"^(CENTRAL|CENTRALES)\z",
    "start_date": r"^(INICIAL|FEC_INI)\z|INICIO",
    "end_date": "FIN",
    "p_min": "MINIMA|P_MIN",
    "p_max": "MAXIMA|P_MAX|P_DISP",
}

_FIELD_PARSERS = {
    "start_date": as_date,
    "end_date": as_date,
    "p_min": as_number,
    "p_max": as_number,
}

_SHORT_NAMES = {
    sheet: short_name
    for short_name, layout in OUTAGE_SHEETS.items()
    for sheet in layout.sheet_names
}


def find_delivered_sheets(cells: DataFrame) -> DataFrame:
    """Return the outage sheets present in each case, including those with no data rows."""
    outage_cells = cells.filter(is_in("sheet", _SHORT_NAMES))
    return outage_cells.selectExpr(
        "case_id", f"{map_lookup('sheet', _SHORT_NAMES)} AS sheet"
    ).distinct()


def extract_outage_rows(cells: DataFrame) -> DataFrame:
    """Extract typed rows from all five sheets. If several columns map to one field, use the leftmost."""
    short_name = map_lookup("sheet", _SHORT_NAMES)
    return _extract_raw_fields(cells).selectExpr(
        "case_id",
        f"{short_name} AS sheet",
        "row_no AS seq",
        f"{map_lookup(short_name, OUTAGE_RANKS)} AS sheet_rank",
        "plant",
        *(f"{parse(name)} AS {name}" for name, parse in _FIELD_PARSERS.items()),
    )


def missing_headers(cells: DataFrame) -> DataFrame:
    """Return each ``field`` with no matching header and its ``header`` pattern, per case and non-empty ``sheet``."""
    sheets = (
        extract_table_rows(cells, OUTAGE_SHEETS.values())
        .select("case_id", "sheet")
        .distinct()
    )
    return (
        sheets.join(_map_headers_to_fields(cells), ["case_id", "sheet"], "left")
        .selectExpr("*", f"explode({literal(HEADER_PATTERNS)}) AS (field, header)")
        .filter("array_contains(fields, field) IS NOT TRUE")
        .drop("fields")
    )


def unreadable_cells(cells: DataFrame) -> DataFrame:
    """Return the non-empty date and power cells that ``extract_outage_rows`` parses as null."""
    stack_args = ", ".join(
        f"'{name}', IF({parse(name)} IS NULL, {name}, NULL)"
        for name, parse in _FIELD_PARSERS.items()
    )
    unpivot_expr = f"stack({len(_FIELD_PARSERS)}, {stack_args}) AS (field, cell_text)"
    return (
        _extract_raw_fields(cells)
        .selectExpr("case_id", "sheet", "row_no", unpivot_expr)
        .filter("cell_text IS NOT NULL")
    )


def _map_headers_to_fields(cells: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN plain RLIKE r'{pattern}' THEN '{name}'"
        for name, pattern in HEADER_PATTERNS.items()
    )
    field_expr = let(
        "plain", "translate(upper(header), 'ÍÁ', 'IA')", f"CASE {when_clauses} END"
    )
    headers = extract_table_rows(cells, OUTAGE_SHEETS.values(), headers=True)
    return headers.selectExpr(
        "case_id", "sheet", f"transform(cells, header -> {field_expr}) AS fields"
    )


def _extract_raw_fields(cells: DataFrame) -> DataFrame:
    field_exprs = (
        f"get(cells, int(array_position(fields, '{name}')) - 1) AS {name}"
        for name in HEADER_PATTERNS
    )
    rows = lookup_join(
        extract_table_rows(cells, OUTAGE_SHEETS.values()),
        _map_headers_to_fields(cells),
        ["case_id", "sheet"],
    )
    return rows.selectExpr("case_id", "sheet", "row_no", *field_exprs).filter(
        "plant IS NOT NULL"
    )


def outages_from_overrides(date_overrides: DataFrame) -> DataFrame:
    """Select outage rows from the typed override table, with columns named as in ``extract_outage_rows``."""
    return date_overrides.filter(is_in("sheet", OUTAGE_SHEETS)).selectExpr(
        "case_id",
        "sheet",
        "seq",
        "entity AS plant",
        "start_date",
        "end_date",
        "p_min",
        "p_max",
    )
