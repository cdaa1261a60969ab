"""Strict parsers for workbook cell text. Unparseable values yield null instead of raising an error."""

from gridprep.functions.numeric import finite_or_null

_BLANK_PATTERN = r"^ *([nN][aA][nN])? *\z"
_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_PLAIN_NUMBER_PATTERN = r"^ *[+-]?\d+(\.\d*)? *\z"
_TIMESTAMP_PATTERN = r"^ *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *\z"


def is_filled(text: str) -> str:
    """Check that a cell is not null, blank or 'nan'."""
    return f"({text} IS NOT NULL AND {text} NOT RLIKE r'{_BLANK_PATTERN}')"


def as_number(text: str) -> str:
    """Parse a finite double such as -4, 4.0, .5 or 1e-05. Decimal commas are not supported."""
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def as_integer(text: str, sql_type: str = "int") -> str:
    """Parse a number and truncate it toward zero; return null if it overflows ``sql_type``.

    Numbers without an exponent are cast directly, since a double would lose precision for ids above 2^53.
    """
    return f"""IF({text} RLIKE r'{_PLAIN_NUMBER_PATTERN}',
        try_cast(substring_index({text}, '.', 1) AS {sql_type}),
        try_cast({as_number(text)} AS {sql_type}))"""


def as_time(text: str) -> str:
    """Parse YYYY-MM-DD, optionally followed by HH:MM:SS, as a ``timestamp_ntz``."""
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


def as_date(text: str) -> str:
    """Parse a timestamp and return its date part."""
    return f"CAST({as_time(text)} AS date)"


def as_flag(text: str) -> str:
    """Return true for 'TRUE' or a non-zero number, and false otherwise."""
    return f"coalesce({text} = 'TRUE' OR {as_number(text)} <> 0, false)"


def as_boolean(text: str) -> str:
    """Parse a boolean from 'true' or 'false' (case-insensitive), or from a number, where non-zero is true."""
    return f"CASE lower(trim({text})) WHEN 'true' THEN true WHEN 'false' THEN false ELSE {as_number(text)} <> 0 END"
