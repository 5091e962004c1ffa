"""The 15-minute export alert, evaluated for every poll at once.

The alert polls on every 15-minute UTC boundary. At poll ``b`` it scores the
trailing 30 days ending at ``b`` (the volume-anomaly rules) and raises the
rows dated ``b``'s UTC day that are WARNING or CRITICAL. Replaying ~100 polls a
day as separate jobs is wasteful, so statements are summed into 15-minute
buckets per (user, role, day) and a grouped pandas function scores all polls
of all of a user's days in one call. A group holds at most 96 rows per role
and day of the log -- bounded by the time span, not by how many statements
the user ran.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators import grouped
from payscope.operators.monitoring import (EXPORT_TYPES, PII_COLUMN, PII_OBJECT, filter_in, pii_statements,
                                           statements)

ALERT_COLUMNS = ("user_name", "role_name", "query_date", "anomaly_severity", "first_alert_at",
                 "rows_extracted", "z_score")


def quarter_hour_partials(stmts: DataFrame) -> DataFrame:
    """Per (user, role, day, quarter hour): statements, summed rows, non-null row counts."""
    minute = F.hour("start_time") * 60 + F.minute("start_time")
    return (stmts.groupBy("user_name", "role_name", F.to_date("start_time").alias("day"),
                          F.floor(minute / 15).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum("rows_produced").alias("s"),
                 F.count("rows_produced").alias("nn")))


def first_alerts(export_statements: DataFrame, last_start: F.Column,
                 alert_dates: DataFrame | None = None) -> DataFrame:
    """One row per (user, role, day, severity) raised at some poll, with the first poll.

    ``export_statements`` are deduplicated read-type statements; polls run up
    to ``last_start`` + 15 minutes. ``alert_dates`` (column ``alert_date``)
    limits the days evaluated, for incremental refreshes.
    """
    return first_alerts_from_partials(quarter_hour_partials(export_statements), last_start,
                                      alert_dates)


def first_alerts_from_partials(parts: DataFrame, last_start: F.Column,
                               alert_dates: DataFrame | None = None) -> DataFrame:
    """:func:`first_alerts` from quarter-hour partials (user, role, day, bucket, cnt, s, nn).

    Partials are grouped per user -- at most 96 rows per role and day however
    many statements the user ran -- and each alert day's trailing window is
    sliced from the user's arrays in one grouped pandas call.
    """
    if alert_dates is None:
        marked = parts.withColumn("target", F.lit(True))
    else:
        targets = alert_dates.select("alert_date").distinct()
        # Days whose partials a target day's window can read: the day and 30 before.
        needed = targets.select(F.explode(F.sequence(
            F.date_sub("alert_date", grouped.WINDOW_DAYS), F.col("alert_date"))).alias("day")) \
            .distinct()
        marked = (parts.join(needed, "day", "left_semi")
                  .join(targets.select(F.col("alert_date").alias("day"),
                                       F.lit(True).alias("target")), "day", "left")
                  .withColumn("target", F.coalesce(F.col("target"), F.lit(False))))
    horizon = F.timestamp_add("MINUTE", F.lit(15), last_start)
    minutes_left = (F.unix_seconds(horizon) - F.unix_seconds(F.col("day").cast("timestamp"))) / 60
    marked = marked.withColumn(
        "last_poll", F.least(F.floor(minutes_left / 15), F.lit(grouped.BUCKETS_PER_DAY - 1))
        .cast("int"))
    alerts = marked.select(*grouped.POLL_INPUT_COLUMNS).groupBy("user_name").applyInPandas(
        grouped.user_poll_alerts, grouped.POLL_ALERT_SCHEMA)
    first_at = F.timestamp_add("MINUTE", F.col("poll") * 15, F.col("query_date").cast("timestamp"))
    return alerts.select("user_name", "role_name", "query_date", "anomaly_severity",
                         first_at.alias("first_alert_at"), "rows_extracted", "z_score")


def merge_partials(parts: DataFrame) -> DataFrame:
    """Add up partials of the same (user, role, day, bucket) kept by different batches."""
    return (parts.groupBy("user_name", "role_name", "day", "bucket")
            .agg(F.sum("cnt").alias("cnt"), F.sum("s").alias("s"), F.sum("nn").alias("nn")))


def export_alert_table(log: DataFrame, query_types: Sequence[str] = EXPORT_TYPES) -> DataFrame:
    """Every alert the 15-minute export alert raises over the whole log, each once."""
    last_start = log.agg(F.max("start_time")).scalar()
    return first_alerts(statements(filter_in(log, "query_type", query_types)), last_start)


# ---------------------------------------------------------------- sensitive reads

READ_ALERTS = "user_name string, day int, severity string, poll long, reads long, z_score double"


def sensitive_reads(access: DataFrame, obj: str = PII_OBJECT, column: str = PII_COLUMN) -> DataFrame:
    """``user_name`` and ``quarter``, the quarter hour since 1970, of every statement that reads the column."""
    return pii_statements(access, obj, column).select(
        "user_name", F.floor(F.unix_micros("start_time") / 900_000_000).alias("quarter"))


def with_alert_times(alerts: DataFrame, *more: str) -> DataFrame:
    return alerts.select("user_name", F.date_from_unix_date("day").alias("access_date"), "severity",
                         F.timestamp_seconds(F.col("poll") * 900).alias("first_alert_at"), "reads", "z_score", *more)


def pii_read_alerts(access: DataFrame, obj: str = PII_OBJECT, column: str = PII_COLUMN) -> DataFrame:
    """Every alert that 15-minute polls of the read spikes raise over the whole log, each once."""

    def alerts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("quarter")
        found = grouped.read_alerts(rows["quarter"].to_numpy(np.int64), rows["reads"].to_numpy(np.int64))
        return pd.DataFrame([(rows["user_name"].iloc[0], *key, *value) for key, value in found.items()],
                            columns=["user_name", "day", "severity", "poll", "reads", "z_score"])

    counts = sensitive_reads(access, obj, column).groupBy("user_name", "quarter").agg(F.count("*").alias("reads"))
    return with_alert_times(counts.groupBy("user_name").applyInPandas(alerts, READ_ALERTS))
