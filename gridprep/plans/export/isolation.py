"""Isolate export failures to the cases with invalid input, without building anything twice.

A value that a file cannot represent would fail the Spark job shared by all cases. Validation rules detect
such values and replace them with safe placeholders. The job then runs once, and the affected files are
rejected instead of written.
"""

from collections.abc import Collection, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions.cells import as_integer
from gridprep.functions.sql import literal, is_in
from gridprep.plans.export.case_files import get_dependent_files
from gridprep.plans.export.options import ExportOptions
from gridprep.plans.sheets import registry
from gridprep.plans.sheets.settings import SETTING_ROWS
from gridprep.plans.study import Study

# The simulator reads hours as 32-bit integers.
MAX_DAYS = (2**31 - 1) // 24

_IS_VALID_STAGE = "stage IS NOT NULL AND start_date IS NOT NULL AND n_days >= 1"
_IS_VALID_PERIOD = "month_label IS NOT NULL AND start_date IS NOT NULL AND n_days >= 1"
_PLACEHOLDER_DATE = "DATE '2000-01-01'"


class ValidationRule(NamedTuple):
    """A validation rule for a ``table``, optionally restricted to one ``sheet``.

    ``faulty`` is a SQL predicate that matches invalid rows, ``harmless`` maps columns to their replacement
    expressions, and ``problem`` is the error message.
    """

    table: str
    sheet: str | None
    faulty: str
    harmless: Mapping[str, str]
    problem: str

    @property
    def condition(self) -> str:
        return (
            f"{is_in('sheet', [self.sheet])} AND {self.faulty}"
            if self.sheet
            else self.faulty
        )


def sanitize_study(study: Study, options: ExportOptions) -> Study:
    """Return the study with invalid values replaced by placeholders. This is lazy and reads no tables."""

    def sanitize_table(table_name: str, df: DataFrame) -> DataFrame:
        for rule in _iter_validation_rules(options):
            if rule.table == table_name:
                replacements = {
                    c: expr(f"IF({rule.condition}, {value}, {c})")
                    for c, value in rule.harmless.items()
                }
                df = df.withColumns(replacements)
        return df

    return study.altered(sanitize_table)


def find_rejected_files(
    study: Study, names: Collection[str], options: ExportOptions
) -> DataFrame:
    """Return ``case_id``, ``default_name`` and ``error`` for the files in ``names`` that depend on an invalid row."""
    violations = (
        study.table(rule.table)
        .filter(rule.condition)
        .selectExpr(
            "case_id",
            f"explode({literal(files)}) AS default_name",
            f"{literal(rule.problem)} AS error",
        )
        for rule in _iter_validation_rules(options)
        if (
            files := [
                name
                for name in get_dependent_files(rule.table, rule.sheet)
                if name in names
            ]
        )
    )
    empty_df = study.spark.sql(
        "SELECT 0L AS case_id, '' AS default_name, '' AS error WHERE false"
    )
    return reduce(DataFrame.union, violations, empty_df)


def _iter_validation_rules(options: ExportOptions) -> Iterator[ValidationRule]:
    max_periods = options.most_periods
    max_days = MAX_DAYS if max_periods is None else min(max_periods, MAX_DAYS)
    for table, is_valid, row_label in (
        ("stages", _IS_VALID_STAGE, "A stage"),
        ("energy_targets", _IS_VALID_PERIOD, "A period"),
    ):
        year_out_of_range = f"{is_valid} AND year(start_date) NOT BETWEEN 1 AND 9999"
        yield ValidationRule(
            table,
            None,
            year_out_of_range,
            {"start_date": _PLACEHOLDER_DATE},
            f"{row_label} starts outside the years 1 to 9999",
        )
        too_many_days = f"{is_valid} AND n_days > {max_days}"
        yield ValidationRule(
            table,
            None,
            too_many_days,
            {"n_days": "1"},
            f"{row_label} has over {max_days} days",
        )
    if max_periods is None:
        return
    for sheet in ("line", "plant"):
        too_many_blocks = f"entity IS NOT NULL AND bigint(last_block) - first_block >= {max_periods:d}"
        yield ValidationRule(
            "block_ranges",
            sheet,
            too_many_blocks,
            {"last_block": "first_block"},
            f"A range has over {max_periods} blocks",
        )
    is_n_sims_cell = (
        f"row_no = {SETTING_ROWS['n_sims']} AND col_no = {registry.SETTINGS.last_col}"
    )
    too_many_sims = f"{is_n_sims_cell} AND {as_integer('cell_text')} > {max_periods:d}"
    yield ValidationRule(
        "sheet_cells",
        registry.SETTINGS.name,
        too_many_sims,
        {"cell_text": "NULL"},
        f"Over {max_periods} simulations",
    )
