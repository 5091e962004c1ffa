"""Pay arithmetic, tenure brackets, z-scores and severities."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenure bracket labels in ascending order, with the exclusive upper bound of
# each (None for the open top bracket), and the label for unknown tenure.
TENURE_BRACKETS: tuple[tuple[str, int | None], ...] = (
    ("0-1 years", 2),
    ("2-4 years", 5),
    ("5-9 years", 10),
    ("10-19 years", 20),
    ("20+ years", None),
)
UNKNOWN_TENURE = "Unknown"
TENURE_LABELS: tuple[str, ...] = (UNKNOWN_TENURE, *(label for label, _ in TENURE_BRACKETS))

SEVERITY_NORMAL = "NORMAL"
SEVERITY_WARNING = "WARNING"
SEVERITY_CRITICAL = "CRITICAL"


def total_pay(salaries: Column, overtime: Column, other: Column) -> Column:
    """Salaries + overtime + other salaries (benefits excluded), decimal(16,2)."""
    return (salaries + overtime + other).cast("decimal(16,2)")


def tenure_bracket(years: Column) -> Column:
    """Label for years of service; NULL is ``Unknown``."""
    expr = F.when(years.isNull(), F.lit(UNKNOWN_TENURE))
    for label, upper in TENURE_BRACKETS:
        expr = expr.when(years < upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def abs_variance(reported: Column, *parts: Column) -> Column:
    """Absolute gap between a reported total and the sum of its parts."""
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.abs(reported - total)


def z_score(value: Column, mean: Column, sd: Column) -> Column:
    """(value - mean) / sd; NULL when sd is 0 or NULL."""
    return (value - mean) / F.nullif(sd, F.lit(0.0))


def anomaly_severity(value: Column, mean: Column, sd: Column,
                     warn: float = 2.0, critical: float = 3.0) -> Column:
    """``CRITICAL`` above mean + 3 sd, ``WARNING`` above mean + 2 sd, else ``NORMAL``.

    Any NULL term leaves the row ``NORMAL``.
    """
    return (F.when(value > mean + F.lit(critical) * sd, F.lit(SEVERITY_CRITICAL))
            .when(value > mean + F.lit(warn) * sd, F.lit(SEVERITY_WARNING))
            .otherwise(F.lit(SEVERITY_NORMAL)))


def timestamp_literal(ts: _dt.datetime | str) -> Column:
    """A UTC timestamp literal from a datetime or ISO text."""
    if isinstance(ts, str):
        return F.lit(ts).cast("timestamp")
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(ts.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def shift_days(ts: Column, n: int) -> Column:
    """Add ``n`` days to a timestamp, keeping the time of day."""
    return F.timestamp_add("DAY", F.lit(n), ts)


def calendar_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(ts)
