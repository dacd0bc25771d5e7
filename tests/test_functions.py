import sys
import uuid
from datetime import UTC, date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from boutbook.functions import ids, numbers, text, time
from boutbook.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, record
from boutbook.sources.tables import create_local_dataframe

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
X, Y = "x", "y"


def evaluate_expression(spark, expression, data_type, rows):
    """Evaluate a column expression on each row, given as a scalar x or an (x, y) tuple."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_local_dataframe(spark, rows, record(x=data_type, y=data_type))
    return df.select(expression).toArrow().column(0).to_pylist()


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_clean_text_matches_python_lower_and_strip(spark):
    values = [
        "\tSt  JOHN ",
        text.WHITESPACE,
        "",
        "\N{ZERO WIDTH SPACE}A ",
        "İΑΣ ",
        "É\x1f",
        "ẞ",
    ]
    assert evaluate_expression(spark, text.clean_text(X), TEXT, [*values, None]) == [
        *(value.lower().strip() for value in values),
        None,
    ]


def test_normalize_header_preserves_repeated_separators_and_punctuation():
    headers = [" W First\xa0", "W  First", "Notes.1", "a\tb"]
    assert list(map(text.normalize_header, headers)) == [
        "w_first",
        "w__first",
        "notes.1",
        "a\tb",
    ]


def test_name_key_is_null_only_if_a_part_is_null(spark):
    name_parts = [
        ("Ann", "lee"),
        ("", "lee"),
        ("a|b", "c"),
        (None, "lee"),
        ("ann", None),
    ]
    keys = evaluate_expression(spark, text.name_key(X, Y), TEXT, name_parts)
    assert keys == ["Ann|lee", "|lee", "a|b|c", None, None]


@few_examples
@given(st.lists(st.text("ab\n\N{WRESTLERS}", max_size=8), min_size=20))
def test_trigrams_use_consecutive_code_points(spark, values):
    actual = evaluate_expression(spark, text.trigrams(X), TEXT, values)
    for value, trigrams in zip(values, actual):
        assert sorted(trigrams) == sorted(
            {value[i : i + 3] for i in range(len(value) - 2)}
        )


def test_strings_within_edit_distance_one_share_blocking_key(spark):
    spellings = ["smith", "smyth", "mith", "smiths", "smoot"]
    base_keys, *variant_keys = map(
        set, evaluate_expression(spark, text.one_edit_keys(col(X)), TEXT, spellings)
    )
    assert [bool(base_keys & keys) for keys in variant_keys] == [
        True,
        True,
        True,
        False,
    ]


def test_to_exact_int_returns_null_for_fractions_and_overflow(spark):
    values = [3.0, -2.0, 2.5, 2.0**31 - 1, 2.0**31, 1e300, None]
    expected = [3, -2, None, 2**31 - 1, None, None, None]
    assert (
        evaluate_expression(spark, numbers.to_exact_int(col(X)), DOUBLE, values)
        == expected
    )


def test_only_plain_decimals_are_parsed(spark):
    values = [
        "12",
        "-12.00",
        "1.5",
        "9007199254740993",
        "1e3",
        "+1",
        ".5",
        "1.",
        "1\n",
        "١",
        "NaN",
    ]
    expected_nulls = [None] * 7

    def parse_as(data_type):
        return evaluate_expression(
            spark, numbers.parse_decimal(col(X), data_type), TEXT, values
        )

    assert parse_as(DOUBLE) == [12.0, -12.0, 1.5, 2.0**53, *expected_nulls]
    assert parse_as(LONG) == [12, -12, None, 2**53 + 1, *expected_nulls]
    assert parse_as(INT) == [12, -12, None, None, *expected_nulls]


def test_clock_to_seconds_requires_whole_minutes_and_seconds_below_sixty(spark):
    clock_values = [
        (2.0, 5.0),
        (0.0, 0.0),
        (None, 5.0),
        (1.0, 60.0),
        (-1.0, 0.0),
        (0.5, 0.0),
        (2e9, 0.0),
    ]
    seconds = evaluate_expression(
        spark, numbers.clock_to_seconds(col(X), col(Y)), DOUBLE, clock_values
    )
    assert seconds == [125, 0, None, None, None, None, None]


def test_format_decimal_uses_decimal_point_without_scientific_notation(spark):
    values = [200417.0, 7.5, 4e7, -0.25, 1e-7, 2e23, 0.1 + 0.2, float("nan"), None]
    assert evaluate_expression(
        spark, numbers.format_decimal(col(X)), DOUBLE, values
    ) == [
        *("200417.0", "7.5", "40000000.0", "-0.25", "0.0000001", "2" + "0" * 23 + ".0"),
        *("0.30000000000000004", None, None),
    ]


@few_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_format_decimal_returns_shortest_round_trip_representation(spark, values):
    for value, formatted in zip(
        values,
        evaluate_expression(spark, numbers.format_decimal(col(X)), DOUBLE, values),
    ):
        digits, shortest_digits = (
            Decimal(n).normalize().as_tuple().digits for n in (formatted, repr(value))
        )
        assert (float(formatted), len(digits)) == (value, len(shortest_digits))


def test_utc_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, 1, tzinfo=UTC),
    ]
    expected_hours = [timestamp.replace(minute=0, second=0) for timestamp in timestamps]
    assert (
        evaluate_expression(spark, time.truncate_to_utc_hour(X), TIMESTAMP, timestamps)
        == expected_hours
    )
    expected_dates = [date(2025, 3, 1), date(1969, 12, 31)]
    assert (
        evaluate_expression(spark, time.to_utc_date(X), TIMESTAMP, timestamps)
        == expected_dates
    )


def test_ids_and_hashes_are_deterministic_and_distinguish_similar_keys(spark):
    keys = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","b', ""),
        ("a", "b"),
    ]
    for expression in (ids.stable_uuid("thing", [X, Y]), ids.row_hash([X, Y])):
        values = evaluate_expression(spark, expression, TEXT, keys * 2)
        assert values[: len(keys)] == values[len(keys) :]
        assert len(set(values)) == len(keys)


def test_stable_uuid_returns_deterministic_namespaced_uuid5(spark):
    (school_id,) = evaluate_expression(
        spark, ids.stable_uuid("school", [X]), TEXT, ["north"]
    )
    (person_id,) = evaluate_expression(
        spark, ids.stable_uuid("person", [X]), TEXT, ["north"]
    )
    assert (uuid.UUID(school_id).version, uuid.UUID(school_id).variant) == (
        5,
        uuid.RFC_4122,
    )
    assert school_id == "f3cd9a53-09bc-5ad9-8a24-7d8956664883" != person_id
