"""Test the SQL expression builders against Python reference implementations and hand-written expected values."""

import calendar
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from gridprep.functions import cells, dates, numeric, search, text
from gridprep.functions.sql import matching_labels, literal, map_lookup
from tests.support import frame


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression over column ``x`` for each input value."""

    def run(expression, values, sql_type="double"):
        df = frame(spark, enumerate(values), f"i int, x {sql_type}").repartition(2)
        return [value for _, value in sorted(df.selectExpr("i", expression).collect())]

    return run


@pytest.mark.parametrize("decimals", [1, 2, 3, 6])
def test_rounding_matches_decimal_arithmetic(evaluate, decimals):
    rng = random.Random(decimals)
    ties = [(rng.randrange(-(10**6), 10**6) + 0.5) / 10**decimals for _ in range(200)]
    values = [
        tie + offset
        for tie in ties
        for offset in (0, 3e-9, -3e-9, 2e-8, -2e-8, rng.random())
    ]

    def reference_round(x):
        adjusted = Decimal(repr(x)) + Decimal("1e-8").copy_sign(Decimal(x))
        return float(adjusted.quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))

    assert evaluate(numeric.round_half_away("x", decimals), values) == [
        reference_round(x) for x in values
    ]
    formatted = evaluate(text.format_fixed("x", 12, decimals), values)
    assert formatted == [f"{reference_round(x) + 0.0:12.{decimals}f}" for x in values]


def test_rounding_preserves_extreme_values_and_normalizes_negative_zero(evaluate):
    results = evaluate(
        numeric.round_half_away("x", 2),
        [None, 1e300, math.inf, -0.001, -0.00499, 123456789.125],
    )
    assert [repr(x) for x in results] == [
        "None",
        "1e+300",
        "inf",
        "0.0",
        "0.0",
        "123456789.13",
    ]


def test_spreadsheet_rounding_only_ignores_error_beyond_15_digits(evaluate):
    values = [
        2.6749999999999994,
        -2.6749999999999994,
        2.67499999999,
        1.005,
        1e-300,
        None,
    ]
    assert evaluate(numeric.round_like_spreadsheet("x", 2), values) == [
        2.68,
        -2.68,
        2.67,
        1.01,
        0,
        None,
    ]


def test_normal_cdf(evaluate):
    z_scores = [k / 10 for k in range(-90, 91)] + [1e9, -1e9]
    expected = [(1 + math.erf(z / math.sqrt(2))) / 2 for z in z_scores]
    assert evaluate(numeric.normal_cdf("x"), z_scores) == pytest.approx(
        expected, abs=1e-7
    )


def test_wrap_index_and_inclusive_range(evaluate):
    assert evaluate(numeric.wrap_index("x", "10"), [1, 10, 11, 31, 0, -10], "int") == [
        1,
        10,
        1,
        1,
        10,
        10,
    ]
    assert evaluate(numeric.inclusive_range("2", "x"), [3, 2, 1], "int") == [
        [2, 3],
        [2],
        None,
    ]


@pytest.mark.parametrize(
    ("reader", "readings"),
    [
        (
            cells.is_filled,
            {
                None: False,
                " ": False,
                " NaN": False,
                "\t": True,
                "nan\n": True,
                "0": True,
            },
        ),
        (
            cells.as_number,
            {
                "-4": -4,
                " .5 ": 0.5,
                "1e-05": 1e-5,
                "12,5": None,
                "1e999": None,
                "1d": None,
            },
        ),
        (
            cells.as_integer,
            {
                "12.0": 12,
                " -2.9 ": -2,
                "-.5": 0,
                "1e3": 1000,
                "3e10": None,
                "4\n": None,
            },
        ),
        (
            cells.as_flag,
            {"TRUE": True, "-0.5": True, "true": False, "0": False, None: False},
        ),
        (
            cells.as_date,
            {
                "2024-02-29 23:59:59": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-1": None,
            },
        ),
        (
            cells.as_time,
            {
                "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
                "2024-01-01 24:00:00": None,
            },
        ),
    ],
)
def test_cell_parsing(evaluate, reader, readings):
    assert evaluate(reader("x"), readings, "string") == list(readings.values())


def test_bigint_parsing_preserves_precision(evaluate):
    raw_values = [f"{2**53 + 1}.0", str(2**63)]
    assert evaluate(cells.as_integer("x", "bigint"), raw_values, "string") == [
        2**53 + 1,
        None,
    ]


def test_flow_weeks_are_weighted_by_day_count(evaluate):
    def get_week_no(day):
        week_ends = {30: (7, 15, 22), 31: (7, 15, 23)}.get(
            calendar.monthrange(day.year, day.month)[1], (7, 14, 21)
        )
        return 4 * ((day.month - 4) % 12) + 1 + sum(day.day > end for end in week_ends)

    start_dates = [date(2023, 1, 1) + timedelta(days) for days in range(500)]
    actual = evaluate(
        dates.flow_weeks_between("x", "date_add(x, 39)"), start_dates, "date"
    )
    for start, weeks in zip(start_dates, actual, strict=True):
        expected = Counter(get_week_no(start + timedelta(days)) for days in range(40))
        assert [(week.week_no, week.n_days) for week in weeks] == list(expected.items())
        assert all(
            4 * week.month_index + week.week_in_month + 1 == week.week_no
            for week in weeks
        )


def test_fixed_width_fields_expand_instead_of_truncating(evaluate):
    integers = evaluate(text.whole("x", 4, 3), [7, -7, 1000, 123456, None], "bigint")
    assert integers == [" 007", " -07", "1000", "123456", " nan"]
    fixed = evaluate(
        text.format_fixed("x", 7, 2), [0.125, -999.996, 123456.785, -0.001, None]
    )
    assert fixed == ["   0.13", "-1000.00", "123456.79", "   0.00", "    nan"]
    assert evaluate(text.format_fixed("x", 6, 1, zero_fill=5), [45.26, -4.45]) == [
        " 045.3",
        " -04.5",
    ]
    precise = evaluate(
        text.format_fixed_precise("x", 11, 7),
        [0.12345674999999, 0.123456745, -1e-9, None],
    )
    assert precise == ["  0.1234568", "  0.1234567", "  0.0000000", "        nan"]
    assert evaluate(text.format_shortest("x"), [12.0, 0.31, None]) == [
        "12",
        "0.31",
        "nan",
    ]


def test_zero_padded_numbers_round_and_expand_consistently(evaluate):
    values = [
        0.0,
        -0.0,
        0.04,
        0.25,
        7.0,
        99.96,
        999.94,
        999.95,
        999.96,
        12345.6,
        -0.04,
        -7.0,
        None,
    ]
    expected = [
        "000.0"
    ] * 3 + "000.3 007.0 100.0 999.9 1000.0 1000.0 12345.6 000.0 -07.0 nan".split()
    assert evaluate(text.format_fixed("x", 6, 1, zero_fill=5), values) == [
        field.rjust(6) for field in expected
    ]


def test_plain_format_uses_minimal_digits_without_exponent(evaluate):
    values = [
        5.0,
        0.25,
        1e7,
        -1.5e7,
        12345678.5,
        1.25e-5,
        -1e-4,
        1.0000001e7,
        1e21,
        100.0,
        0.001,
        1.05e10,
    ]
    expected = [format(Decimal(repr(value)).normalize(), "f") for value in values]
    assert evaluate(text.plain("x"), [*values, -0.0, None]) == [*expected, "0", "nan"]


def test_binary_search_matches_linear_scan(evaluate):
    items = "slice(transform(sequence(0, 40), i -> named_struct('key', 2 * i)), 1, x)"
    actual = evaluate(
        f"transform(sequence(-1, 82), v -> {search.find_by_field(items, 'key', 'v')}.key)",
        range(42),
        "int",
    )
    assert actual == [
        [v if v in range(0, 2 * size, 2) else None for v in range(-1, 83)]
        for size in range(42)
    ]


def test_column_letters(evaluate):
    letters = evaluate(
        text.column_letters("x"), [1, 26, 27, 52, 702, 703, 16384], "int"
    )
    assert letters == ["A", "Z", "AA", "AZ", "ZZ", "AAA", "XFD"]


def test_spreadsheet_sort_key(evaluate):
    names = ["A", "a_1", "A1", "AB", "ab", "AÑ", "A-1"]
    keys = evaluate(text.spreadsheet_sort_key("x"), names, "string")
    assert keys == sorted(set(keys))


def test_sql_literals_round_trip(evaluate):
    special_chars = "O'Higgins \\n\n"
    assert evaluate(map_lookup("x", {1: special_chars}), [1, 2], "int") == [
        special_chars,
        None,
    ]
    assert evaluate(literal([0.1, None]), [0]) == [[0.1, None]]
    assert evaluate(
        matching_labels({"big": "x > 1", "odd": "x % 2 = 1"}), [3, None], "int"
    ) == [["big", "odd"], []]
