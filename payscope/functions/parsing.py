"""Parsing delivered text into typed values.

Numbers are delivered as text with optional thousands commas. A value is a
number when, after removing commas and outer spaces, it is an optional minus
sign, digits, and optionally a point and more digits. Anything else (``$5``,
``(350.00)``, ``N/A``, an empty string, ``12.3.4``) is malformed.

Two modes exist for malformed values:

- strict (:func:`parse_decimal`, :func:`parse_year`): the Spark job fails with
  an error naming the column and the value, so one bad number stops a build;
- lenient (:func:`try_parse_decimal`, :func:`try_parse_year`): the value becomes
  NULL and :func:`parse_failed` tells which values failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscope.functions.text import trim_spaces

NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# ISO date, optionally with a time after a space or 'T', optional seconds and fraction.
ISO_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z")


def number_text(c: Column) -> Column:
    """Delivered number text with commas and outer spaces removed."""
    return trim_spaces(F.replace(c, F.lit(","), F.lit("")))


def _decimal_or_null(c: Column, precision: int, scale: int) -> Column:
    """The decimal value of well-formed number text, NULL otherwise.

    The cast rounds half away from zero to ``scale`` places and gives NULL
    when the value does not fit ``decimal(precision, scale)``.
    """
    text = number_text(c)
    return F.when(text.rlike(NUMBER_PATTERN),
                  text.try_cast(f"decimal({precision},{scale})"))


def _int_or_null(c: Column) -> Column:
    text = number_text(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_failed(raw: Column, parsed: Column) -> Column:
    """True where a non-null raw value did not parse."""
    return raw.isNotNull() & parsed.isNull()


def _strict(raw: Column, parsed: Column, column_name: str) -> Column:
    message = F.concat(F.lit(f"unparseable number in column {column_name}: '"),
                       raw, F.lit("'"))
    return F.when(parse_failed(raw, parsed), F.raise_error(message)).otherwise(parsed)


def try_parse_year(c: Column) -> Column:
    """Integer year from text such as ``2019`` or ``2,019``; NULL if malformed."""
    return _int_or_null(c)


def parse_year(c: Column, column_name: str = "year") -> Column:
    """Integer year; NULL stays NULL and a malformed value fails the job."""
    return _strict(c, _int_or_null(c), column_name).cast("int")


def try_parse_decimal(c: Column, precision: int = 14, scale: int = 2,
                      null_as_zero: bool = True) -> Column:
    """Decimal amount; NULL raw text becomes 0 (if asked), malformed becomes NULL."""
    value = _decimal_or_null(c, precision, scale)
    if null_as_zero:
        value = F.when(c.isNull(), F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(value)
    return value.cast(f"decimal({precision},{scale})")


def parse_decimal(c: Column, precision: int = 14, scale: int = 2,
                  column_name: str = "amount", null_as_zero: bool = True) -> Column:
    """Decimal amount; NULL becomes 0 (if asked) and malformed text fails the job."""
    value = _strict(c, _decimal_or_null(c, precision, scale), column_name)
    if null_as_zero:
        value = F.when(c.isNull(), F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(value)
    return value.cast(f"decimal({precision},{scale})")


def is_iso_timestamp_text(c: Column) -> Column:
    """True when text is an ISO date or date-time that also names a real instant."""
    return c.rlike(ISO_TIMESTAMP_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def parse_timestamp(c: Column) -> Column:
    """Zoneless timestamp from ISO text; anything else becomes NULL."""
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def is_malformed_number(c: Column, integer_only: bool = False,
                        max_integer_digits: int | None = None) -> Column:
    """True for non-null text that is not a number (or has too many integer digits).

    With ``max_integer_digits`` the digits before the point, leading zeros
    excluded, may not exceed that count.
    """
    text = number_text(c)
    pattern = INTEGER_PATTERN if integer_only else NUMBER_PATTERN
    bad = ~text.rlike(pattern)
    if max_integer_digits is not None:
        int_part = F.regexp_extract(text, r"^-?0*([0-9]*)", 1)
        bad = bad | (F.length(int_part) > max_integer_digits)
    return c.isNotNull() & bad
