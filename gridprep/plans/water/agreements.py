"""The two irrigation agreements: sheets in which the row gives a parameter its meaning."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions.cells import as_integer, as_number
from gridprep.functions.sql import literal, is_in
from gridprep.plans.sheets import registry
from gridprep.plans.sheets.extraction import extract_table_rows
from gridprep.plans.sheets.registry import SheetLayout

MAX_VALUES = 12

# Each parameter row holds a label, a unit, the list length, and then the values.
_LENGTH_CELL = "cells[2]"
_FIRST_VALUE_POSITION = 4


@dataclass(frozen=True)
class AgreementSpec:
    """An agreement's parameter numbers, grouped by value type. The default type is a numeric scalar."""

    layout: SheetLayout
    parameters: Collection[int]
    lists: Collection[int]
    texts: Collection[int]
    integers: Collection[int]
    mixed: Collection[int] = ()
    in_length_cell: Collection[int] = ()


FIRST_AGREEMENT = AgreementSpec(
    registry.AGREEMENT_A,
    parameters=(*range(1, 41), 42, 44, 46, 48),
    lists=(3, *range(6, 24), 27, 30, 33, *range(35, 40), 44),
    texts=(1, 3, 25, 26, 28, 29, 31, 32),
    integers=(2, 5, 11, 24, 46),
    in_length_cell=(46,),
)

SECOND_AGREEMENT = AgreementSpec(
    registry.AGREEMENT_B,
    parameters=range(1, 53),
    lists=(6, 24, 27, 28, 29, 30, 32, 36, 37, 40, 42, 44, 45, 46, 51, 52),
    texts=(1, 2, 3, 4, 6, 25, 35, 44, 46, 47),
    integers=(5, 31, 33, 41, 43, 49),
    mixed=(27, 51),
)


def parse_first_agreement(cells: DataFrame) -> DataFrame:
    """Parse the first agreement, defaulting empty or unparseable values to 0, or '' for text."""
    return _extract_parameters(cells, FIRST_AGREEMENT).selectExpr(
        "case_id",
        "param_no",
        "IF(numbers IS NULL, transform(raw, text -> nvl(text, '')), NULL) AS texts",
        "transform(numbers, number -> nvl(number, 0D)) AS numbers",
    )


def parse_second_agreement(cells: DataFrame) -> DataFrame:
    """Parse the second agreement, dropping empty or unparseable values. Only mixed lists keep their nulls."""
    texts_expr = f"IF({_param_no_in(SECOND_AGREEMENT.mixed)}, raw, array_compact(raw))"
    return _extract_parameters(cells, SECOND_AGREEMENT).selectExpr(
        "case_id",
        "param_no",
        f"IF(numbers IS NULL, {texts_expr}, NULL) AS texts",
        "array_compact(numbers) AS numbers",
    )


def find_unparseable_values(cells: DataFrame, spec: AgreementSpec) -> DataFrame:
    """Return the non-null cells of numeric parameters that cannot be parsed as numbers."""
    return (
        _extract_parameters(cells, spec)
        .selectExpr(
            "case_id", "param_no", "numbers", "posexplode(raw) AS (position, cell_text)"
        )
        .filter(
            "numbers IS NOT NULL AND cell_text IS NOT NULL AND numbers[position] IS NULL"
        )
        .selectExpr("case_id", "param_no", "position + 1 AS item_no", "cell_text")
    )


def _extract_parameters(cells: DataFrame, spec: AgreementSpec) -> DataFrame:
    """Return each parameter's ``raw`` cells and parsed ``numbers`` (null for text and mixed parameters)."""
    layout = spec.layout
    expected_params = (
        cells.filter(f"sheet = {literal(layout.name)}")
        .select("case_id")
        .distinct()
        .selectExpr("case_id", f"explode({literal(spec.parameters)}) AS param_no")
        .selectExpr("*", f"bigint(param_no + {layout.header_row}) AS row_no")
    )
    length_expr = f"least(greatest({as_integer(_LENGTH_CELL)}, 0), {MAX_VALUES})"
    values_expr = f"slice(cells, {_FIRST_VALUE_POSITION}, IF({_param_no_in(spec.lists)}, {length_expr}, 1))"
    raw_expr = (
        f"IF({_param_no_in(spec.in_length_cell)}, array({_LENGTH_CELL}), {values_expr})"
    )
    numbers_expr = f"""CASE
        WHEN {_param_no_in([*spec.texts, *spec.mixed])} THEN NULL
        WHEN {_param_no_in(spec.integers)} THEN transform(raw, text -> double({as_integer("text")}))
        ELSE transform(raw, text -> {as_number("text")}) END"""
    return (
        expected_params.join(
            extract_table_rows(cells, [layout]), ["case_id", "row_no"], "left"
        )
        .withColumn(
            "cells", expr(f"nvl(cells, array_repeat(string(NULL), {layout.width}))")
        )
        .selectExpr("case_id", "param_no", f"{raw_expr} AS raw")
        .selectExpr("*", f"{numbers_expr} AS numbers")
    )


def _param_no_in(param_nos: Collection[int]) -> str:
    return is_in("param_no", param_nos)
