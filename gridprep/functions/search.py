"""Binary search over sorted arrays. Spark's built-in array and map lookups use a linear scan."""

from gridprep.functions.sql import let, literal

_POWERS_OF_TWO = literal(1 << bit for bit in reversed(range(31)))


def binary_search_steps(items: str) -> str:
    """Return the step sizes for a binary search of the array, as descending powers of two."""
    return f"slice({_POWERS_OF_TWO}, -length(bin(size({items}))), 31)"


def find_floor_index(
    items: str, field: str, value: str, steps: str | None = None
) -> str:
    """Return the index of the last item with ``field`` <= ``value``, or -1 if there is none or ``value`` is null.

    For repeated searches of the same array, precompute ``binary_search_steps`` and pass the result as ``steps``.
    """
    next_index = f"IF(get({items}, reached + stride).{field} <= {value}, reached + stride, reached)"
    return f"aggregate({steps or binary_search_steps(items)}, -1, (reached, stride) -> {next_index})"


def find_by_field(items: str, field: str, value: str) -> str:
    """Return the item whose ``field`` equals ``value``, or null if there is none."""
    candidate = f"get({items}, {find_floor_index(items, field, value)})"
    return let("nearest", candidate, f"IF(nearest.{field} = {value}, nearest, NULL)")
