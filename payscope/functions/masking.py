"""Name masks and department policies as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "***REDACTED***"
ID_MASK_PREFIX = "ID-****"


def is_numeric_id(c: Column) -> Column:
    """True when the whole text is ASCII digits."""
    return c.rlike(r"\A[0-9]+\z")


def mask_id(c: Column, keep: int = 3) -> Column:
    """``ID-****`` followed by the last ``keep`` characters."""
    return F.concat(F.lit(ID_MASK_PREFIX), F.right(c, F.lit(keep)))


def mask_words(c: Column) -> Column:
    """Each run of two or more ASCII letters becomes its first letter and ``***``.

    Single letters, digits and non-ASCII letters stay visible:
    ``O'Neil`` -> ``O'N***``, ``José`` -> ``J***é``.
    """
    return F.regexp_replace(c, r"([A-Za-z])[A-Za-z]+", "$1***")


def partial_mask(c: Column) -> Column:
    """The analyst's view of a name: numeric ids keep three digits, words one letter."""
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(is_numeric_id(c), mask_id(c)) \
        .otherwise(mask_words(c))


def contains_any(c: Column, needles: Iterable[str]) -> Column:
    """Case-insensitive substring match against literal needles.

    Needles are literals: ``%`` and ``_`` in them match only themselves. An
    empty list matches nothing. NULL input gives NULL, which a filter drops.
    """
    needles = list(needles)
    if not needles:
        return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    lowered = F.lower(c)
    result = None
    for needle in needles:
        term = F.contains(lowered, F.lit(needle.lower()))
        result = term if result is None else (result | term)
    return result
