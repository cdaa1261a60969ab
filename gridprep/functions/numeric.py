"""Numeric expressions, including rounding that matches the planning workbooks."""

# With more decimals than this, the workbooks' 1e-8 rounding epsilon would be visible in the output.
MAX_DECIMALS = 6

# Polynomial approximation of the normal tail (Abramowitz and Stegun 26.2.17), error below 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def round_half_away(x: str, decimals: int) -> str:
    """Shift ``x`` by 1e-8 away from zero, then round half away from zero. Never returns negative zero."""
    adjusted = f"CAST({x} AS decimal(36, 18)) + IF({x} < 0, -0.00000001, 0.00000001)"
    return _round_decimal(x, adjusted, decimals)


def round_like_spreadsheet(x: str, decimals: int) -> str:
    """Round ``x`` to the 15 significant digits a spreadsheet displays, then to ``decimals``.

    Both steps round half away from zero, so 2.6749999999999994 becomes 2.68.
    """
    displayed = f"try_cast(format_string('%.14e', {x}) AS decimal(36, 18))"
    return _round_decimal(x, displayed, decimals)


def is_far_from_tie(x: str, decimals: int) -> str:
    """Check whether ``x`` can be safely rounded to ``decimals`` in double precision, even after a 1e-8 shift."""
    scaled = f"({x}) * 1e{decimals}"
    return f"abs({x}) < 1e7 AND abs({scaled} - rint({scaled})) < {0.49 - 10.0 ** (decimals - 8)}D"


def _round_decimal(x: str, adjusted: str, decimals: int) -> str:
    """Round the decimal ``adjusted``, which is within about 1e-8 of the double ``x``.

    Decimal arithmetic is slow and only matters near a tie, so other values are rounded as doubles.
    """
    return f"""CASE
        WHEN {is_far_from_tie(x, decimals)} THEN rint(({x}) * 1e{decimals}) / 1e{decimals} + 0D
        WHEN abs({x}) < 1e15 THEN CAST(round({adjusted}, {decimals}) AS double)
        ELSE {x} END"""


def finite_or_null(x: str) -> str:
    """Return ``x``, or null if it is NaN or infinite."""
    return f"IF(abs({x}) < double('inf'), {x}, NULL)"


def wrap_index(x: str, size: str) -> str:
    """Wrap the integer ``x`` into the range 1 to ``size``, so that ``size + 1`` becomes 1."""
    return f"CAST(pmod(({x}) - 1, {size}) + 1 AS int)"


def nearest_exponent(x: str) -> str:
    """Return log10(x) + 0.5 truncated toward zero, or null if ``x`` is not positive."""
    return f"try_cast(log10({x}) + 0.5D AS int)"


def inclusive_range(start: str, end: str) -> str:
    """Return the integers from ``start`` to ``end``; an inverted range gives null, not a descending sequence."""
    return f"IF({start} <= {end}, sequence({start}, {end}), NULL)"


def weighted_mean(x: str, weight: str) -> str:
    """Aggregate the weighted mean of non-null ``x`` values with a positive weight; null if there are none."""
    filter_clause = f"FILTER (WHERE {weight} > 0 AND {x} IS NOT NULL)"
    return f"sum({x} * {weight}) {filter_clause} / sum({weight}) {filter_clause}"


def normal_cdf(z: str) -> str:
    """Approximate the standard normal CDF at ``z``."""
    t = f"(1D / (1D + {_TAIL_SCALE}D * abs({z})))"
    series = " + ".join(
        f"{coefficient}D * pow({t}, {power})"
        for power, coefficient in enumerate(_TAIL_COEFFICIENTS, start=1)
    )
    tail = f"exp(-pow({z}, 2) / 2D) / sqrt(2D * pi()) * ({series})"
    return f"(0.5D + signum({z}) * (0.5D - {tail}))"
