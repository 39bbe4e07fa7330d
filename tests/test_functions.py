import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, unix_seconds

from tests.building import make_df
from tillroll.functions import dates, json_text, money, text, vectors
from tillroll.functions.hashing import client_hash


def assert_cases(column_fn, schema, *cases):
    """Check a column function against test cases of the form ``(*args, expected)``."""
    input_df = make_df(schema, [case[:-1] for case in cases])
    results = input_df.select(column_fn(*map(col, input_df.columns))).collect()
    assert [(*case[:-1], row[0]) for case, row in zip(cases, results)] == list(cases)


pytestmark = pytest.mark.usefixtures("spark")


def test_written_day_ignores_time_and_offset():
    invalid = [
        "2016-02-30",
        "2016-3-1T10:00",
        " 2016-03-01",
        "01/03/2016",
        "0000-01-01",
        "",
        None,
    ]
    assert_cases(
        dates.written_day,
        "text string",
        ("2016-03-01T23:30:00.000-0500", dt.date(2016, 3, 1)),
        ("2016-02-29", dt.date(2016, 2, 29)),
        *((value, None) for value in invalid),
    )


def test_strict_date_rejects_trailing_whitespace():
    assert_cases(
        dates.strict_date, "text string", ("2016-03-01\n", None), ("2016-03-01 ", None)
    )


def test_parse_sale_timestamp_requires_full_format():
    assert_cases(
        lambda raw: unix_seconds(dates.parse_sale_timestamp(raw)),
        "text string",
        ("1970-01-01T00:00:00.000-0500", 5 * 3600),
        ("1970-01-01T02:00:00.000+0130", 1800),
        ("1970-01-01", None),
        ("1970-01-01T00:00:00+0000", None),
        ("1970-01-01T24:00:00.000+0000", None),
        ("1970-01-01T00:00:00.000+9900", None),
    )


def test_window_bounds_are_inclusive():
    window = dates.DayWindow.ending("2016-03-01", 3)
    assert (window.start, window.days) == (dt.date(2016, 2, 28), 3)
    assert window.previous() == dates.DayWindow(
        dt.date(2016, 2, 25), dt.date(2016, 2, 27)
    )
    assert dates.DayWindow.ending("2016-03-01", 2**31).start == dt.date.min


@pytest.mark.parametrize(
    "end, days", [("2016-02-30", 1), ("20160301", 1), (None, 1), ("2016-03-01", 0)]
)
def test_window_rejects_invalid_arguments(end, days):
    with pytest.raises(ValueError):
        dates.DayWindow.ending(end, days)


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding():
    assert_cases(
        money.rounded_ratio,
        "numerator decimal(38,6), denominator bigint",
        (Decimal("1.005"), 1, 1.01),
        (Decimal("1.005"), -1, -1.01),
        (Decimal("-0.004"), 1, 0.0),
        (Decimal("1004999999999.999999"), 10**12, 1.0),
        (Decimal("1"), 0, None),
    )


def test_rounded_price():
    assert_cases(
        money.rounded_price,
        "amount decimal(18,2), units bigint",
        (Decimal("0.05"), 2, Decimal("0.03")),
        (Decimal("0.05"), -2, Decimal("-0.03")),
        (Decimal("9999999999999999.99"), 1, Decimal("9999999999999999.99")),
        (Decimal("1"), 0, None),
    )


def test_product_name_normalizes_only_punctuation():
    assert_cases(
        text.product_name,
        "name string",
        ("A,B,C,D,E", "A.B.C.D.E"),
        ("NumberInt(3)", "NumberInt3"),
        (" Té [BOX] ", " Té BOX "),
        ("()", ""),
    )


def test_parse_integer_strict():
    invalid = ["2147483648", " 7", "7\n", "7.0", "٧", "-", ""]
    assert_cases(
        lambda value: text.parse_integer_strict(value, "int"),
        "value string",
        ("+007", 7),
        ("-2147483648", -(2**31)),
        *((value, None) for value in invalid),
    )


def test_client_hash():
    assert_cases(
        client_hash,
        "client bigint",
        (1, 1),
        (2**32, 1),
        (77000000001, -309411312),
        (-1, 0),
    )


def test_unwrap_literals_preserves_quoted_strings():
    quoted = r'"NumberInt(3) \" None \\"'
    assert_cases(
        json_text.unwrap_literals,
        "text string",
        ('[NumberInt(-7), NumberLong("8"), ISODate("x"), None]', '[-7, 8, "x", null]'),
        (f"[{quoted}, None, NumberLong(1)]", f"[{quoted}, null, 1]"),
        ("[NaN, NumberInt(1)]", "[NaN, 1]"),
    )


def test_parse_json_strict_requires_single_complete_value():
    invalid = ["[1] x", "[1], [2]", "[1", '["1"]', "[1,]", "[1]]}", ""]
    assert_cases(
        lambda value: json_text.parse_json_strict(value, "array<int>"),
        "value string",
        (" [1, null] ", [1, None]),
        *((value, None) for value in invalid),
    )


def test_vector_key_equality_matches_vector_equality():
    df = make_df(
        "features array<float>", [([x],) for x in (0.0, -0.0, 1.0, 1.0 + 2**-23)]
    )
    zero, negative_zero, one, one_plus_ulp = df.select(
        vectors.vector_key(col("features"))
    ).collect()
    assert zero == negative_zero != one != one_plus_ulp


def test_is_valid_vector_requires_expected_length_and_finite_values():
    invalid = [
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    assert_cases(
        lambda features: vectors.is_valid_vector(features, 2),
        "features array<float>",
        ([0.0, -1.0], True),
        *((features, False) for features in invalid),
    )
