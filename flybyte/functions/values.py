"""Type conversion and date expressions, independent of ANSI mode and the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

# Spark's built-in casts are more lenient: they also accept "1.5d", "NaN" or "2025-6-1 12:00".
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

_SECONDS_PER_DAY = 86_400


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN, which Spark sorts above every number, with null."""
    return nanvl(value, lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    null = lit(None)
    return (
        df.withColumns({name: nanvl(name, null) for name in float_cols})
        if float_cols
        else df
    )


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value)


def number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def try_parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string as a date, returning null for invalid input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_invalid_date(text: Column) -> Column:
    """Return whether `text` is non-null but not a valid date."""
    return text.isNotNull() & try_parse_date(text).isNull()


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return trunc(date, "week")


def days_around(date: Column | str, first_offset: int, last_offset: int) -> Column:
    """Return an array of the dates from `first_offset` to `last_offset` days after `date`, inclusive."""
    return array(
        *(date_add(date, offset) for offset in range(first_offset, last_offset + 1))
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
