"""Deduplication and staging of raw payroll deliveries.

Staging turns the 26 text columns into typed, cleaned columns. Exact duplicate
rows are removed first, before any cleaning, so rows that differ only in
padding or commas both survive: removing them would need a judgement the
delivery does not support (a person can hold two identical positions).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.parsing import (parse_decimal, parse_failed, parse_timestamp, parse_year,
                                        try_parse_decimal, try_parse_year)
from payscope.functions.scoring import timestamp_literal
from payscope.functions.text import clean_text, clean_title, clean_upper
from payscope.schemas import GRAIN_COLUMNS, MONEY_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS

TEXT_RULES = (
    ("year_type", "year_type", clean_upper),
    ("organization_group_code", "organization_group_code", clean_text),
    ("organization_group", "organization_group", clean_title),
    ("department_code", "department_code", clean_text),
    ("department", "department", clean_title),
    ("union_code", "union_code", clean_text),
    ("union_name", "union_name", clean_title),
    ("job_family_code", "job_family_code", clean_text),
    ("job_family", "job_family", clean_title),
    ("job_code", "job_code", clean_text),
    ("job", "job_title", clean_title),
    ("employee_name", "employee_name", clean_text),
    ("employment_type", "employment_type", clean_text),
)


def dedup_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row; every value compared exactly, NULL equal to NULL.

    A hash aggregate with map-side combine, so a large group of copies is
    collapsed before the shuffle.
    """
    return raw.select(*RAW_COLUMNS).distinct()


def _loaded_at_column(loaded_at: _dt.datetime | str | Column | None) -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp")
    return timestamp_literal(loaded_at)


def _typed_columns(strict: bool) -> list[Column]:
    cols: list[Column] = []
    year = F.col("year")
    cols.append((parse_year(year) if strict else try_parse_year(year)).alias("fiscal_year"))
    for raw_name, staged_name, rule in TEXT_RULES:
        cols.append(rule(F.col(raw_name)).alias(staged_name))
    for raw_name, staged_name in MONEY_COLUMNS:
        c = F.col(raw_name)
        parsed = (parse_decimal(c, 14, 2, column_name=raw_name) if strict
                  else try_parse_decimal(c, 14, 2))
        cols.append(parsed.alias(staged_name))
    hours = F.col("hours")
    cols.append((parse_decimal(hours, 12, 2, column_name="hours") if strict
                 else try_parse_decimal(hours, 12, 2)).alias("hours"))
    cols.append(parse_timestamp(F.col("data_as_of")).alias("source_data_as_of"))
    cols.append(parse_timestamp(F.col("data_loaded_at")).alias("source_loaded_at"))
    return cols


def stage_rows(distinct_raw: DataFrame, loaded_at=None, strict: bool = True,
               keep: Sequence[Column] = ()) -> DataFrame:
    """Clean and type already-deduplicated raw rows (27 staged columns, and those in ``keep``)."""
    return distinct_raw.select(*_typed_columns(strict),
                               _loaded_at_column(loaded_at).alias("loaded_at"), *keep)


def stage_compensation(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Exact-row dedup, then trim, case, rename and strictly type every column.

    A malformed year, amount or hours value fails the Spark job with an error
    naming the column and value.
    """
    return stage_rows(dedup_rows(raw), loaded_at, strict=True)


NUMERIC_RAW_ORDER = ("year", *(raw for raw, _ in MONEY_COLUMNS), "hours")


def _failed_numbers(staged_name_for: dict[str, str]) -> Column:
    """Names of the raw numeric columns that failed to parse, in raw order."""
    flags = [F.when(parse_failed(F.col(f"__raw_{raw}"), F.col(staged_name_for[raw])), F.lit(raw))
             for raw in NUMERIC_RAW_ORDER]
    return F.array_compact(F.array(*flags))


def row_digest() -> Column:
    """16 bytes that are the same only for rows equal in all raw values."""
    return F.unhex(F.md5(F.to_json(F.struct(*RAW_COLUMNS)).cast("binary")))


def stage_lenient(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Stage leniently: malformed numbers become NULL and are listed per row.

    Output: the staged columns plus ``parse_errors`` (raw column names, raw
    order, empty when the row parsed) and the raw numeric texts prefixed
    ``__raw_`` for quarantine; :func:`quarantine_rows` and :func:`lenient_staged_columns` separate them.
    """
    return stage_rows_lenient(dedup_rows(raw), loaded_at)


def stage_rows_lenient(distinct_raw: DataFrame, loaded_at=None, keep: Sequence[Column] = ()) -> DataFrame:
    """:func:`stage_lenient` of already-deduplicated raw rows, with the columns in ``keep``."""
    staged_name_for = {"year": "fiscal_year", **dict(MONEY_COLUMNS), "hours": "hours"}
    keep_raw = [F.col(c).alias(f"__raw_{c}") for c in RAW_COLUMNS]
    typed = distinct_raw.select(*_typed_columns(strict=False),
                                _loaded_at_column(loaded_at).alias("loaded_at"), *keep_raw, *keep)
    return typed.withColumn("parse_errors", _failed_numbers(staged_name_for))


def lenient_staged_columns(df: DataFrame) -> DataFrame:
    """The staged columns and ``parse_errors`` of :func:`stage_lenient` output."""
    return df.select(*STAGED_COLUMNS, "parse_errors")


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Raw values and failed columns of the rows that did not parse."""
    bad = df.filter(F.size("parse_errors") > 0)
    return bad.select(*[F.col(f"__raw_{c}").alias(c) for c in RAW_COLUMNS], "parse_errors",
                      "loaded_at")


def grain_key_columns(staged: DataFrame) -> DataFrame:
    return staged.select(*GRAIN_COLUMNS)


def project_rename(df: DataFrame, mapping: dict[str, str], keep_others: bool = True) -> DataFrame:
    """Rename columns (``old -> new``), keeping the others in place unless asked not to."""
    cols = [F.col(c).alias(mapping.get(c, c)) for c in df.columns
            if keep_others or c in mapping]
    return df.select(*cols)


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose key columns are all present."""
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return df.filter(cond) if cond is not None else df
