"""Data-quality assertions. Each check returns the failing rows (or keys).

:func:`quality_report` turns failure counts into one status row per test.
NULL handling follows the usual assertion semantics: range, accepted-value and
expression checks let NULL pass; the not-null check is the one that catches it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.scoring import abs_variance, timestamp_literal

STATUS_PASS = "pass"
STATUS_WARN = "warn"
STATUS_ERROR = "error"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per repeated non-null key, with its row count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def check_range(df: DataFrame, col: str, low: int = 2013, high: int = 2030) -> DataFrame:
    """Rows whose value lies outside [low, high]; NULL passes."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high))))


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """One row per distinct non-null value outside ``values``, with its row count."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("row_count")))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


def check_reconciles(fact: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Fact rows whose reported total differs from pay + benefits by more than ``tolerance``.

    ``variance`` is |reported - (pay + benefits)|, so it is not
    ``reported_pay - computed_pay`` (computed pay excludes benefits).
    """
    variance = abs_variance(F.col("total_compensation_reported"), F.col("total_compensation"),
                            F.col("total_benefits")).cast("decimal(18,2)")
    return (fact.withColumn("variance", variance)
            .filter(F.col("variance") > F.lit(tolerance).cast("decimal(18,2)"))
            .select("fiscal_year", "employee_name", "department",
                    F.col("total_compensation").cast("decimal(16,2)").alias("computed_pay"),
                    F.col("total_compensation_reported").cast("decimal(14,2)").alias("reported_pay"),
                    "variance"))


def check_freshness(df: DataFrame, ts: str, as_of: _dt.datetime | str,
                    max_age_days: int = 97) -> DataFrame:
    """Age in whole days of the newest timestamp; no timestamp at all is stale."""
    newest = df.agg(F.max(ts).alias("newest_data_as_of"))
    as_of_ts = timestamp_literal(as_of)
    micros = F.unix_micros(as_of_ts) - F.unix_micros(F.col("newest_data_as_of").cast("timestamp"))
    age = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return newest.select(
        F.col("newest_data_as_of").cast("timestamp_ntz").alias("newest_data_as_of"),
        age.alias("age_days"),
        F.when(age.isNotNull() & (age <= F.lit(max_age_days)), F.lit("fresh"))
        .otherwise(F.lit("stale")).alias("status"))


@dataclass(frozen=True)
class TestResult:
    """A named failure count with its severity rule."""

    test_name: str
    relation: str
    failures: DataFrame  # one row, one column ``failures``
    warn_at: int | None = None   # warn when failures >= warn_at (warning-severity tests)
    error_at: int | None = 1     # error when failures >= error_at


def count_of(df: DataFrame) -> DataFrame:
    """A one-row frame holding the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("failures"))


REPORT_SCHEMA = T.StructType([
    T.StructField("test_name", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def quality_report(results: Sequence[TestResult]) -> DataFrame:
    """One row per test: failure count and ``pass``, ``warn`` or ``error``.

    A warning-severity test (``warn_at`` set, ``error_at`` None) never errors.
    """
    frames = []
    for r in results:
        status = F.lit(STATUS_PASS)
        checks = []
        if r.error_at is not None:
            checks.append((F.col("failures") >= F.lit(r.error_at), STATUS_ERROR))
        if r.warn_at is not None:
            checks.append((F.col("failures") >= F.lit(r.warn_at), STATUS_WARN))
        expr = None
        for cond, label in checks:
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        status = expr.otherwise(status) if expr is not None else status
        frames.append(r.failures.select(F.lit(r.test_name).alias("test_name"),
                                        F.lit(r.relation).alias("relation"),
                                        F.col("failures").cast("long").alias("failures"),
                                        status.alias("status")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: The tests of the compensation model: name, relation, and the failures at which it warns or errs.
MODEL_TESTS: tuple[tuple[str, str, int | None, int | None], ...] = (
    ("stg_fiscal_year_not_null", "staging", None, 1),
    ("fct_pk_not_null", "fact", None, 1),
    ("fct_pk_unique", "fact", 2000, None),
    ("fct_fiscal_year_not_null", "fact", None, 1),
    ("fct_fiscal_year_range", "fact", None, 1),
    ("fct_total_compensation_not_null", "fact", None, 1),
    ("fct_tenure_bracket_accepted", "fact", None, 1),
    ("agg_employee_count_min", "aggregate", None, 1),
    ("fct_total_reconciles", "fact", None, 1),
)


def model_report(failures_of: Callable[[str], DataFrame]) -> DataFrame:
    """:func:`quality_report` of the model's tests; ``failures_of`` gives a test's one-row count."""
    return quality_report([TestResult(name, relation, failures_of(name), warn_at, error_at)
                           for name, relation, warn_at, error_at in MODEL_TESTS])
