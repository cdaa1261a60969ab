"""Extract tables from workbook cells.

Cells are grouped by sheet row, never by whole sheet or case, and the same aggregation removes
duplicate cells.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridprep.functions.cells import as_number, is_filled
from gridprep.functions.sql import array_of, to_columns, literal, is_in, map_lookup
from gridprep.functions.text import column_letters
from gridprep.operators.joins import lookup_join
from gridprep.plans.sheets.registry import REGISTRY, SheetLayout

# An unregistered sheet's header is the first of its top rows with at least this percentage of text cells.
HEADER_SEARCH_ROWS = 10
HEADER_TEXT_PERCENT = 60

IS_FILLED = is_filled("cell_text")

_SHEET_KEY = ["case_id", "sheet"]


def extract_sheet_rows(
    cells: DataFrame, layout: SheetLayout, **parsers: Callable[[str], str]
) -> DataFrame:
    """Return the non-empty rows of one table, with one column per field.

    ``parsers`` maps fields to their parsers, such as ``mw=as_number``; other fields remain strings.
    """
    field_exprs = (
        f"{parsers.get(field, str)(f'cells[{offset}]')} AS {field}"
        for offset, field in enumerate(layout.fields.split())
    )
    return extract_table_rows(cells, [layout]).selectExpr(
        "case_id", "row_no", *field_exprs
    )


def extract_table_rows(
    cells: DataFrame, layouts: Collection[SheetLayout] = REGISTRY, headers: bool = False
) -> DataFrame:
    """Extract the non-empty rows of multiple tables in one pass, each as a ``cells`` array.

    If ``headers`` is true, return the header rows instead.
    """
    layouts_by_sheet = {
        sheet: layout for layout in layouts for sheet in layout.sheet_names
    }

    def layout_expr(attribute: str) -> str:
        values = {
            sheet: getattr(layout, attribute)
            for sheet, layout in layouts_by_sheet.items()
        }
        distinct_values = set(values.values())
        return (
            literal(distinct_values.pop())
            if len(distinct_values) == 1
            else map_lookup("sheet", values)
        )

    cell_array = array_of(
        f"filled[{position}]"
        for position in range(max(layout.width for layout in layouts))
    )
    rows = (
        cells.filter(
            f"""{is_in("sheet", layouts_by_sheet)} AND {IS_FILLED}
            AND row_no {"=" if headers else ">"} {layout_expr("header_row")}
            AND col_no BETWEEN {layout_expr("first_col")} AND {layout_expr("last_col")}"""
        )
        .selectExpr("*", f"col_no - {layout_expr('first_col')} AS position")
        .groupBy(*_SHEET_KEY, "row_no")
        .agg(
            expr("map_from_entries(collect_set(struct(position, cell_text))) AS filled")
        )
        .selectExpr(
            *_SHEET_KEY,
            "row_no",
            f"slice({cell_array}, 1, {layout_expr('width')}) AS cells",
        )
    )
    if any(layout.alias for layout in layouts):
        rows = lookup_join(
            rows, _find_shadowed_aliases(cells, layouts), _SHEET_KEY, "left_anti"
        )
    return rows.selectExpr(
        "case_id", f"{layout_expr('name')} AS table_name", "row_no", "sheet", "cells"
    )


def _find_shadowed_aliases(
    cells: DataFrame, layouts: Collection[SheetLayout]
) -> DataFrame:
    """Return the sheet aliases to ignore per case because the canonical sheet is present."""
    aliases = {layout.name: layout.alias for layout in layouts if layout.alias}
    canonical_cells = cells.filter(is_in("sheet", aliases))
    return canonical_cells.selectExpr(
        "case_id", f"{map_lookup('sheet', aliases)} AS sheet"
    ).distinct()


def profile_sheets(distinct_cells: DataFrame) -> DataFrame:
    """Compute each sheet's filled and empty cell counts and its last filled row and column."""
    return (
        distinct_cells.selectExpr("*", f"{IS_FILLED} AS filled")
        .groupBy(*_SHEET_KEY, "row_no")
        .agg(
            *to_columns(
                "count_if(filled) AS n_filled",
                f"count({as_number('cell_text')}) AS n_numbers",
                "count_if(NOT filled) AS n_empty",
                "max(col_no) FILTER (WHERE filled) AS last_col",
            )
        )
        .groupBy(*_SHEET_KEY)
        .agg(
            *to_columns(
                "sum(n_filled) AS n_cells",
                "count_if(n_filled > 0) AS n_rows",
                "sum(n_numbers) AS n_numbers",
                "sum(n_empty) AS n_empty",
                "max(row_no) FILTER (WHERE n_filled > 0) AS last_row",
                "max(last_col) AS last_col",
            )
        )
    )


def infer_layouts(cells: DataFrame) -> DataFrame:
    """Infer the header row and width of every sheet not covered by the registry.

    Row and column counts below each candidate header are precomputed to avoid joining back to
    the cells once the header is chosen.
    """
    unregistered_cells = cells.filter(
        f"NOT {is_in('sheet', (layout.name for layout in REGISTRY))}"
    )
    counts_below = array_of(
        f"count_if(filled_row > {row})" for row in range(HEADER_SEARCH_ROWS)
    )
    is_header = f"""filled_row BETWEEN 0 AND {HEADER_SEARCH_ROWS - 1}
        AND 100 * n_text >= {HEADER_TEXT_PERCENT} * n_filled"""
    flagged_cells = unregistered_cells.selectExpr(
        *_SHEET_KEY,
        f"IF({IS_FILLED}, row_no, NULL) AS filled_row",
        "col_no",
        "cell_kind = 'text' AS is_text",
    )
    row_stats = (
        flagged_cells.distinct()
        .groupBy(*_SHEET_KEY, "filled_row")
        .agg(*to_columns("count(*) AS n_filled", "count_if(is_text) AS n_text"))
        .groupBy(*_SHEET_KEY)
        .agg(
            *to_columns(
                f"int(nvl(min(filled_row) FILTER (WHERE {is_header}), 0)) AS header_row",
                f"{counts_below} AS rows_below",
            )
        )
    )
    column_stats = (
        flagged_cells.groupBy(*_SHEET_KEY, "col_no")
        .agg(F.max("filled_row").alias("filled_row"))
        .groupBy(*_SHEET_KEY)
        .agg(expr(f"{counts_below} AS cols_below"))
    )
    shadowed_aliases = _find_shadowed_aliases(cells, REGISTRY).selectExpr(
        "*", "true AS shadowed"
    )
    aliases = [layout.alias for layout in REGISTRY if layout.alias]
    return (
        row_stats.join(column_stats, _SHEET_KEY)
        .join(shadowed_aliases, _SHEET_KEY, "left")
        .filter(f"shadowed OR NOT {is_in('sheet', aliases)}")
        .selectExpr("*", "int(greatest(cols_below[header_row], 1)) AS n_cols")
        .selectExpr(
            *_SHEET_KEY,
            "replace(trim(sheet), ' ', '_') AS table_key",
            "header_row",
            "n_cols",
            f"concat('A:', {column_letters('n_cols')}) AS col_span",
            "rows_below[header_row] AS n_rows",
        )
    )
