"""Helpers for converting between Python values, SQL strings and columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL strings to columns for DataFrame methods that require them, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def literal(value: object) -> str:
    """Render a Python scalar, sequence or mapping as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(item) for pair in value.items() for item in pair)})"
    if isinstance(value, Iterable):
        return f"array({', '.join(literal(item) for item in value)})"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether ``value`` is one of the Python values in ``choices``."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def map_lookup(value: str, mapping: Mapping[object, object]) -> str:
    """Look up ``value`` in a small Python mapping; return null if the key is missing."""
    return f"try_element_at({literal(mapping)}, {value})"


def array_of(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array of the labels whose condition is true, in mapping order."""
    label_exprs = (
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact({array_of(label_exprs)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
