"""Fixed-width text formatting. Values wider than their field expand it and are never truncated."""

from gridprep.functions.numeric import MAX_DECIMALS, is_far_from_tie, round_half_away
from gridprep.functions.sql import let, literal

MISSING_TEXT = "nan"


def joined(*fields: str) -> str:
    """Concatenate fields without a separator."""
    return f"concat({', '.join(fields)})"


def gap(width: int) -> str:
    """Return a string literal of ``width`` spaces."""
    return literal(" " * width)


def single_quote(text: str) -> str:
    """Wrap text in single quotes, treating null as an empty string."""
    quote = literal("'")
    return f"concat_ws('', {quote}, {text}, {quote})"


def left_align(field: str, width: int) -> str:
    """Right-pad a field with spaces to ``width``."""
    return f"format_string('%-{width}s', {field})"


def format_flag(condition: str, width: int = 1) -> str:
    """Format a boolean as a right-aligned T or F."""
    return f"IF({condition}, '{'T':>{width}}', '{'F':>{width}}')"


def whole(n: str, width: int = 1, digits: int = 1) -> str:
    """Format an integer, zero-padded to ``digits`` characters including any sign, and right-aligned to ``width``."""
    width = max(width, digits)
    return f"""CASE
        WHEN {n} >= 0 AND {n} < {10**digits} THEN lpad(lpad(string({n}), {digits}, '0'), {width})
        WHEN {n} >= 0 AND {n} < {10**width} THEN lpad(string({n}), {width})
        WHEN {n} IS NULL THEN '{MISSING_TEXT:>{width}}'
        ELSE format_string('%{width}s', format_string('%0{digits}d', {n})) END"""


def format_fixed(x: str, width: int, decimals: int, zero_fill: int = 0) -> str:
    """Format a number rounded to ``decimals``, zero-padded to ``zero_fill`` characters, and right-aligned."""
    max_integer_digits = width - decimals - 2
    # Casting a double to decimal expands all its digits, which is only necessary near a rounding tie.
    scaled = f"rint(({x}) * 1e{decimals})"
    from_integer = f"CAST(bigint({scaled}) AS decimal(14, 0)) * 1e-{decimals}BD"
    if decimals > MAX_DECIMALS:
        formatted = f"format_string('%{width}.{decimals}f', {x})"
    elif zero_fill or max_integer_digits < 1:
        digits = f"format_string('%0{max(zero_fill, 1)}.{decimals}f', {round_half_away(x, decimals)})"
        formatted = f"format_string('%{width}s', {digits})"
        if decimals + 2 <= zero_fill <= width:
            use_fast_path = f"{x} >= 0 AND {scaled} < {10 ** (zero_fill - 1)} AND {is_far_from_tie(x, decimals)}"
            formatted = f"IF({use_fast_path}, lpad(lpad(string({from_integer}), {zero_fill}, '0'), {width}), {formatted})"
    else:
        # A decimal cast is much faster than format_string, but lpad would truncate values wider than the field.
        adjusted = f"{x} + signum({x}) * 1e-8"
        from_double = f"CAST({adjusted} AS decimal(18, {decimals}))"
        formatted = f"""IF(abs({x}) < {10**max_integer_digits - 1},
            lpad(IF({is_far_from_tie(x, decimals)}, string({from_integer}), string({from_double})), {width}),
            format_string('%{width}.{decimals}f', {adjusted}))"""
    return f"IF({x} IS NULL, '{MISSING_TEXT:>{width}}', {formatted})"


def format_fixed_precise(x: str, width: int, decimals: int) -> str:
    """Format like ``format_fixed``, but with a rounding epsilon of 1e-12 for high-precision output."""
    formatted = f"format_string('%{width}.{decimals}f', round({x} + signum({x}) * 1e-12, {decimals}))"
    return f"IF({x} IS NULL, '{MISSING_TEXT:>{width}}', {formatted})"


def format_shortest(x: str) -> str:
    """Format a double with the fewest digits that round-trip to the same value."""
    return f"coalesce(regexp_replace(string({x}), '[.]0$', ''), '{MISSING_TEXT}')"


def plain(x: str) -> str:
    """Format like ``format_shortest``, but without scientific notation, e.g. 0.00001 and 10000000."""
    digits = "regexp_replace(parts[0], '[-.]|0$', '')"
    expanded = """CASE WHEN point <= 0 THEN '0.' || repeat('0', -point) || digits
        WHEN point >= length(digits) THEN rpad(digits, point, '0')
        ELSE left(digits, point) || '.' || substring(digits, point + 1) END"""
    signed = f"IF({x} < 0, '-', '') || {let('digits', digits, let('point', 'int(parts[1]) + 1', expanded))}"
    return let(
        "parts",
        f"split({format_shortest(f'{x} + 0D')}, 'E')",
        f"IF(size(parts) = 1, parts[0], {signed})",
    )


def each(items: str, format_expr: str, separator: str = "") -> str:
    """Format and join the elements of an array; ``format_expr`` refers to each element as ``item``."""
    return (
        f"array_join(transform({items}, item -> {format_expr}), {literal(separator)})"
    )


def column_letters(number: str) -> str:
    """Convert a column number to spreadsheet letters: 1 is A, 26 is Z and 27 is AA."""
    letters = []
    for position in reversed(range(7)):
        min_number = sum(26**power for power in range(position + 1))
        letter = f"char(65 + ({number} - {min_number}) div {26**position} % 26)"
        letters.append(f"IF({number} >= {min_number}, {letter}, '')")
    return joined(*letters)


def spreadsheet_sort_key(name: str) -> str:
    """Build a case-insensitive sort key that orders '_' first and '-' last, breaking ties by the original name."""
    normalized = rf"replace(replace(upper({name}), '_', '\u0001'), '-', '\U0010FFFF')"
    return rf"concat({normalized}, '\u0000', {name})"
