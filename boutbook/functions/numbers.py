"""Numeric column expressions that never raise on invalid values, regardless of ANSI mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    get,
    greatest,
    length,
    lit,
    overlay,
    printf,
    regexp_extract,
    repeat,
    rint,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from boutbook.functions.text import quoted

DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"\A(-?[0-9]+)(\.0+)?\z"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns; parsed spreadsheets use NaN for missing numbers."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def to_exact_int(number: Column) -> Column:
    """Cast to a 32-bit integer, returning null for fractional or out-of-range values."""
    return when(rint(number) == number, number.try_cast("int"))


def parse_decimal(text: Column, dtype: NumericType) -> Column:
    """Parse a plain decimal string as ``dtype``; return null if it is invalid or doesn't fit."""
    if isinstance(dtype, IntegralType):
        return regexp_extract(text, WHOLE_NUMBER_PATTERN, 1).try_cast(dtype)
    return regexp_extract(text, DECIMAL_PATTERN, 0).try_cast(dtype)


def clock_to_seconds(minutes: Column, seconds: Column) -> Column:
    """Convert a clock time to seconds; return null unless both parts are integers from 0 to 59."""
    minutes = to_exact_int(minutes)
    seconds = to_exact_int(seconds)
    return when(minutes.between(0, 59) & seconds.between(0, 59), minutes * 60 + seconds)


def format_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    rounded = number.try_cast("decimal(15,1)")
    magnitude = F.abs(number)
    # The JVM doesn't always print the fewest digits, so fall back to trying each precision.
    candidates = transform(
        sequence(lit(0), lit(16)),
        lambda precision: printf(format_string("%%.%de", precision), magnitude),
    )
    exact_candidates = F.filter(
        candidates, lambda text: text.try_cast("double") == magnitude
    )
    sign = when(number < 0, "-").otherwise("")
    return when(rounded.cast("double") == number, rounded.cast("string")).when(
        magnitude < float("inf"),
        concat(sign, get(transform(exact_candidates, _expand_scientific_notation), 0)),
    )


def _expand_scientific_notation(text: Column) -> Column:
    digits = translate(substring_index(text, "e", 1), ".", "")
    decimal_position = substring_index(text, "e", -1).cast("int") + 1
    padded = concat(
        repeat(lit("0"), 1 - decimal_position),
        digits,
        repeat(lit("0"), decimal_position + 1 - length(digits)),
    )
    return overlay(padded, lit("."), greatest(decimal_position, lit(1)) + 1, 0)
