"""Build the typed input tables from the cells of complete workbooks.

The rows of all main sheets are extracted in one pass. Each main sheet is identified by ``part``, its
index in the list of layouts, because a single worksheet may contain two tables.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr
from pyspark.sql.types import StructType

from gridprep.functions.cells import as_boolean, as_date, as_integer, as_number
from gridprep.functions.sql import array_of, to_columns, literal, is_in, map_lookup
from gridprep.operators.joins import lookup_join
from gridprep.operators.ordering import with_row_number
from gridprep.plans.inflows.series import EXPLICIT
from gridprep.plans.sheets import outage_editions
from gridprep.plans.sheets.extraction import IS_FILLED
from gridprep.plans.sheets.main_sheets import (
    MAIN_SHEETS,
    STAGE_COLUMNS,
    WEEK_COLUMNS,
    Header,
    MainSheet,
)
from gridprep.plans.sheets.registry import BATTERIES, REGISTRY
from gridprep.session import run_concurrently
from gridprep.sources.output import JobOutput
from gridprep.sources.schemas import SCHEMAS
from gridprep.sources.tables import read_table, write_table
from gridprep.sources.workspace import materialize

_PARSERS_BY_TYPE = {
    "string": str,
    "double": as_number,
    "int": as_integer,
    "bigint": partial(as_integer, sql_type="bigint"),
    "date": as_date,
    "boolean": as_boolean,
}
_ROW_KEYS = ("sector", "sheet", "source_no", "seq", "row_no", "col_no", "week_no")
_PART_KEY = ["case_id", "part"]


@dataclass(frozen=True)
class WorkbookNames:
    """Sheet name and header overrides for non-standard workbooks.

    Attributes:
        second_names: Maps each sheet alias to its canonical name. A sheet with the canonical name
            takes precedence, followed by the aliases in the order listed.
        headers: Headers to use instead of the default header or position, keyed by canonical sheet name and field.
    """

    second_names: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, Mapping[str, str | Header]] = field(default_factory=dict)

    def main_sheets(self) -> list[MainSheet]:
        """Return the main sheet definitions with the header overrides applied."""
        known = {
            (sheet.layout.name, name) for sheet in MAIN_SHEETS for name in sheet.columns
        }
        if (
            unknown := {
                (sheet, name)
                for sheet, fields in self.headers.items()
                for name in fields
            }
            - known
        ):
            raise ValueError(f"No such fields: {sorted(unknown)}")

        def resolve_column(sheet: MainSheet, name: str) -> Header | int:
            column_ref = self.headers.get(sheet.layout.name, {}).get(
                name, sheet.columns[name]
            )
            return Header(column_ref) if isinstance(column_ref, str) else column_ref

        return [
            replace(
                sheet,
                columns={name: resolve_column(sheet, name) for name in sheet.columns},
            )
            for sheet in MAIN_SHEETS
        ]


DEFAULT_ALIASES = WorkbookNames()


def import_cells(
    cells: DataFrame,
    folder: str,
    output: JobOutput,
    aliases: WorkbookNames = DEFAULT_ALIASES,
) -> dict[str, DataFrame]:
    """Write the job input tables to a new ``folder`` and return them keyed by name.

    Fields with missing headers and unparseable values become null, and both are reported to
    ``output``. ``sheet_cells`` holds the remaining sheets, plus the battery sheet in canonical column
    order. Curve segments are not sourced from workbooks.
    """
    spark = cells.sparkSession
    sheets = aliases.main_sheets()
    cells = _resolve_sheet_aliases(cells, aliases.second_names)
    columns = materialize(_locate_columns(cells, sheets))
    rows = materialize(_extract_raw_fields(cells, sheets, columns))
    other_cells = cells.filter(
        f"NOT {is_in('sheet', (sheet.layout.name for sheet in sheets))}"
    )
    tables = _build_typed_tables(rows, sheets, other_cells)
    missing_headers = columns.filter("col_no IS NULL").select(
        "case_id", "sheet", "field", "header"
    )
    reports = {
        "missing_headers": missing_headers.union(
            outage_editions.missing_headers(other_cells)
        ),
        "unreadable_cells": _find_unparseable_cells(rows, sheets).union(
            outage_editions.unreadable_cells(other_cells)
        ),
    }

    def write_output(name: str) -> None:
        return (
            output.report(name, reports[name])
            if name in reports
            else write_table(tables[name], folder, name)
        )

    for future in run_concurrently(spark, write_output, [*tables, *reports]).values():
        future.result()
    return {name: read_table(spark, folder, name) for name in tables}


def profile_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and a ``checksum`` of values and row keys per case, table and field."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        row_keys = ", ".join(key for key in _ROW_KEYS if key in table.columns)
        field_stats = array_of(
            f"struct({literal(column)}, count_if({column} IS NULL), bit_xor(xxhash64({row_keys}, {column})))"
            for column in table.columns[1:]
        )
        summaries = table.groupBy("case_id").agg(
            *to_columns("count(*) AS n_rows", f"{field_stats} AS fields")
        )
        return summaries.selectExpr(
            "*",
            f"{literal(name)} AS table_name",
            "inline(fields) AS (field, n_null, checksum)",
        )

    profiles = reduce(
        DataFrame.union, (profile_table(*item) for item in tables.items())
    )
    return profiles.select(
        "case_id", "table_name", "field", "n_rows", "n_null", "checksum"
    )


def _resolve_sheet_aliases(
    cells: DataFrame, custom_aliases: Mapping[str, str]
) -> DataFrame:
    """Per workbook, rename the highest-priority sheet among a canonical name and its aliases to that name."""
    layouts = [*REGISTRY, *(sheet.layout for sheet in MAIN_SHEETS)]
    if unknown := set(custom_aliases.values()) - {layout.name for layout in layouts}:
        raise ValueError(f"No such sheets: {sorted(unknown)}")
    aliases = {layout.alias: layout.name for layout in layouts if layout.alias} | dict(
        custom_aliases
    )
    canonical_names = {name: name for name in aliases.values()} | aliases
    renames = (
        cells.filter(is_in("sheet", canonical_names))
        .groupBy(
            "case_id", expr(f"{map_lookup('sheet', canonical_names)} AS usual_name")
        )
        .agg(
            expr(
                f"min_by(sheet, array_position({literal(list(canonical_names))}, sheet)) AS sheet"
            )
        )
        .filter("sheet <> usual_name")
    )
    candidates = lookup_join(
        cells.filter(is_in("sheet", aliases)),
        materialize(renames),
        ["case_id", "sheet"],
        "left",
    )
    resolved = candidates.withColumn("sheet", coalesce("usual_name", "sheet")).drop(
        "usual_name"
    )
    return cells.filter(f"NOT {is_in('sheet', aliases)}").unionByName(resolved)


def _assign_cells_to_parts(cells: DataFrame, sheets: Sequence[MainSheet]) -> DataFrame:
    """Join cells to every part on their sheet, flagging non-empty cells in that part's columns as ``listed``."""
    layout_values = ", ".join(
        f"({literal(layout.name)}, {part}, {layout.header_row}, {layout.first_col}, {layout.last_col}, "
        f"CAST({literal(sheet.skipped)} AS array<int>))"
        for part, sheet in enumerate(sheets)
        for layout in [sheet.layout]
    )
    layouts = cells.sparkSession.sql(
        f"VALUES {layout_values} AS parts(sheet, part, header_row, first_col, last_col, skipped)"
    )
    listed_expr = f"col_no BETWEEN first_col AND last_col AND NOT array_contains(skipped, col_no) AND {IS_FILLED} AS listed"
    return cells.join(broadcast(layouts), "sheet").selectExpr("*", listed_expr)


def _locate_columns(cells: DataFrame, sheets: Sequence[MainSheet]) -> DataFrame:
    """Resolve ``col_no`` for each field of each part in a workbook; null if the header is missing."""

    def build_field_spec(sheet: MainSheet, name: str, column_ref: Header | int) -> str:
        if isinstance(column_ref, Header):
            return f"struct({literal(name)}, {literal(column_ref.text)}, {column_ref.occurrence}, int(NULL))"
        return f"struct({literal(name)}, string(NULL), 0, {sheet.layout.first_col + column_ref})"

    field_specs = array_of(
        array_of(build_field_spec(sheet, *column) for column in sheet.columns.items())
        for sheet in sheets
    )
    headers_expr = "sort_array(collect_set(struct(col_no, cell_text)) FILTER (WHERE row_no = header_row AND listed)) AS titles"
    col_no_expr = "nvl(fixed, get(filter(titles, title -> title.cell_text = header), occurrence - 1).col_no) AS col_no"
    return (
        _assign_cells_to_parts(cells, sheets)
        .groupBy(*_PART_KEY, "sheet")
        .agg(expr(headers_expr))
        .selectExpr("*", f"posexplode({field_specs}[part]) AS (field_no, described)")
        .selectExpr(
            "*", "inline(array(described)) AS (field, header, occurrence, fixed)"
        )
        .selectExpr(*_PART_KEY, "sheet", "field_no", "field", "header", col_no_expr)
    )


def _extract_raw_fields(
    cells: DataFrame, sheets: Sequence[MainSheet], columns: DataFrame
) -> DataFrame:
    """Return each part's rows with their raw values in a ``texts`` array, in field order."""
    positions = columns.groupBy(*_PART_KEY).agg(
        expr("sort_array(collect_list(struct(field_no, col_no))).col_no AS positions")
    )
    rows = (
        _assign_cells_to_parts(cells, sheets)
        .filter("row_no > header_row AND listed")
        .groupBy(*_PART_KEY, "row_no")
        .agg(expr("map_from_entries(collect_set(struct(col_no, cell_text))) AS filled"))
    )
    return lookup_join(rows, positions, _PART_KEY).selectExpr(
        *_PART_KEY, "row_no AS seq", "transform(positions, i -> filled[i]) AS texts"
    )


def _get_field_types(sheet: MainSheet) -> dict[str, str]:
    """Return each field's type from the table schema. Fields not in the schema are flows, typed as double."""
    schema_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(SCHEMAS[sheet.table])
    }
    return {name: schema_types.get(name, "double") for name in sheet.columns}


def _build_typed_tables(
    rows: DataFrame, sheets: Sequence[MainSheet], other_cells: DataFrame
) -> dict[str, DataFrame]:
    dfs_by_table = defaultdict(
        list,
        inflows=[_unpivot_flows(rows, sheets)],
        sheet_cells=[other_cells.distinct()],
    )
    for part, sheet in enumerate(sheets):
        part_rows = rows.filter(f"part = {part}")
        if sheet.table != "inflows":
            field_types = enumerate(_get_field_types(sheet).items())
            field_exprs = (
                f"{_PARSERS_BY_TYPE[dtype](f'texts[{index}]')} AS {name}"
                for index, (name, dtype) in field_types
            )
            constant_exprs = (
                f"{literal(value)} AS {name}" for name, value in sheet.constants.items()
            )
            dfs_by_table[sheet.table].append(
                part_rows.selectExpr("case_id", "seq", *constant_exprs, *field_exprs)
            )
        if sheet.layout == BATTERIES:
            key_exprs = (f"{literal(BATTERIES.name)} AS sheet", "seq AS row_no")
            dfs_by_table["sheet_cells"].append(
                part_rows.selectExpr(
                    "case_id", *key_exprs, "posexplode(texts) AS (col_no, cell_text)"
                )
            )
    dfs_by_table["date_overrides"].append(
        outage_editions.extract_outage_rows(other_cells).withColumnRenamed(
            "plant", "entity"
        )
    )
    return {
        name: reduce(
            DataFrame.union, (df.to(StructType.fromDDL(SCHEMAS[name])) for df in dfs)
        )
        for name, dfs in dfs_by_table.items()
    }


def _unpivot_flows(rows: DataFrame, sheets: Sequence[MainSheet]) -> DataFrame:
    """Unpivot the wide flow sheets, using the row number within each plant as the scenario."""
    source_by_part = {
        part: sheet.constants["source_no"]
        for part, sheet in enumerate(sheets)
        if sheet.table == "inflows"
    }
    weeks = f"slice(texts, 2, {len(WEEK_COLUMNS)})"
    stages = f"slice(texts, {2 + len(WEEK_COLUMNS)}, {len(STAGE_COLUMNS)})"
    stack_expr = f"stack(2, {map_lookup('part', source_by_part)}, {weeks}, {EXPLICIT}, {stages}) AS (source_no, flows)"
    id_columns = ("case_id", "seq", "plant", "scenario")
    flow_rows = rows.filter(is_in("part", source_by_part)).selectExpr(
        "*", "texts[0] AS plant", "nvl(texts[0], '') AS series"
    )
    return (
        with_row_number(flow_rows, [*_PART_KEY, "series"], "scenario")
        .selectExpr(*id_columns, stack_expr)
        .selectExpr(*id_columns, "source_no", "posexplode(flows) AS (position, text)")
        .selectExpr(
            *id_columns,
            "source_no",
            "position + 1 AS week_no",
            f"{as_number('text')} AS q",
        )
    )


def _find_unparseable_cells(rows: DataFrame, sheets: Sequence[MainSheet]) -> DataFrame:
    types_by_part = [_get_field_types(sheet) for sheet in sheets]
    when_clauses = " ".join(
        f"WHEN '{dtype}' THEN ({parse('cell_text')}) IS NULL"
        for dtype, parse in _PARSERS_BY_TYPE.items()
    )
    return (
        rows.selectExpr("*", "posexplode(texts) AS (field_no, cell_text)")
        .filter(
            f"cell_text IS NOT NULL AND CASE {literal(types.values() for types in types_by_part)}[part][field_no] {when_clauses} END"
        )
        .selectExpr(
            "case_id",
            f"{literal(sheet.layout.name for sheet in sheets)}[part] AS sheet",
            "seq AS row_no",
            f"{literal(map(list, types_by_part))}[part][field_no] AS field",
            "cell_text",
        )
    )
