"""Normalize JSON numbers to a canonical form using built-in column expressions.

Spark parses numbers of up to 38 digits with no exponent exactly, and all others as doubles. Equal numbers
are therefore normalized before parsing, using string operations rather than arithmetic on their values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    rtrim,
    struct,
    transform,
    when,
)

_MAX_DIGITS = 38
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+|[^"\d-]++|.'
_NUMBER_PATTERN = r"\A(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([-+]?\d++))?\z"
_MAYBE_INEXACT_PATTERN = rf"\d(?:[eE]|[\d.]{{{_MAX_DIGITS}}})"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), body)[0]


def normalize_numbers(text: Column) -> Column:
    """Return a struct of the JSON `text` with its numbers normalized and an `is_lost` flag.

    After parsing and reserializing, numbers that fit in 38 digits use plain notation with no redundant zeros.
    Others that round-trip through a double look like `1.5E300`. The rest become strings of their digits and
    exponent, such as `"15e999"`, and set `is_lost`. Malformed numbers are left unchanged.
    """

    def join_tokens(tokens: Column) -> Column:
        return _result_struct(
            array_join(tokens["text"], ""), array_contains(tokens["is_lost"], True)
        )

    def normalize_token(token: Column) -> Column:
        formatted = let(
            _parse_number(token), lambda number: _format_number(number, token)
        )
        return when(token.rlike(_NUMBER_PATTERN), formatted).otherwise(
            _result_struct(token)
        )

    tokens = transform(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), normalize_token
    )
    return when(text.rlike(_MAYBE_INEXACT_PATTERN), let(tokens, join_tokens)).otherwise(
        _result_struct(text)
    )


def _result_struct(text: Column, is_lost: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(is_lost).alias("is_lost"))


def _parse_number(token: Column) -> Column:
    """Parse a number into `sign`, `digits` (no leading or trailing zeros) and a base-10 exponent `power`."""
    sign, integer, fraction, exponent = (
        regexp_extract(token, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    padded = ltrim(concat(integer, fraction), lit("0"))
    digits = rtrim(padded, lit("0"))
    exponent_value = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    )
    power = exponent_value - length(fraction) + length(padded) - length(digits)
    return struct(sign.alias("sign"), digits.alias("digits"), power.alias("power"))


def _format_number(number: Column, token: Column) -> Column:
    sign = number["sign"]
    digits = number["digits"]
    power = number["power"]
    n_digits = length(digits)
    int_power = power.try_cast("int")
    integer = concat(digits, repeat(lit("0"), int_power))
    padded = concat(repeat(lit("0"), 1 - int_power - n_digits), digits)
    decimal = overlay(padded, lit("."), length(padded) + int_power + 1, 0)
    scientific = concat(sign, digits, lit("e"), power.cast("string"))
    return (
        when(n_digits == 0, _result_struct(lit("0")))
        .when(
            power.between(0, _MAX_DIGITS - n_digits),
            _result_struct(concat(sign, integer)),
        )
        .when(
            power.between(-_MAX_DIGITS, -1) & (n_digits <= _MAX_DIGITS),
            _result_struct(concat(sign, decimal)),
        )
        .when(
            let(scientific.try_cast("double").cast("string"), _parse_number) == number,
            _result_struct(scientific),
        )
        .otherwise(
            _result_struct(
                format_string('"%s"', coalesce(scientific, token)), is_lost=True
            )
        )
    )
