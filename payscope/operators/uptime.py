"""How long warehouses run and idle, from the statements that keep them awake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.joins import join_on_keys
from payscope.operators.monitoring import statements

MINUTE, DAY = 60_000_000, 86_400_000_000  # microseconds


def latest_before(rows: DataFrame, keys: Sequence[str], at: str, value: str, name: str) -> DataFrame:
    """Add the greatest ``value`` among the rows of the same ``keys`` that come before in order of ``at``.

    ``at`` is in microseconds. Maxima are taken per minute and per day first and
    handed on, so the rows of one key are spread over as many tasks as they
    have minutes.
    """
    keys = list(keys)
    before = (Window.unboundedPreceding, -1)
    minutes = rows.groupBy(*keys, F.floor(F.col(at) / MINUTE).alias("__minute")).agg(F.max(value).alias("__top"))
    minutes = minutes.withColumn("__day", F.floor(F.col("__minute") * MINUTE / DAY))
    days = minutes.groupBy(*keys, "__day").agg(F.max("__top").alias("__top"))
    days = days.select(*keys, "__day", F.max("__top").over(
        Window.partitionBy(*keys).orderBy("__day").rowsBetween(*before)).alias("__days_top"))
    minutes = join_on_keys(minutes, days, [*keys, "__day"]).select(*keys, "__minute", F.greatest(
        "__days_top", F.max("__top").over(Window.partitionBy(*keys, "__day").orderBy("__minute").rowsBetween(*before)))
        .alias("__handed_on"))
    placed = join_on_keys(rows.withColumn("__minute", F.floor(F.col(at) / MINUTE)), minutes, [*keys, "__minute"])
    own = F.max(value).over(Window.partitionBy(*keys, "__minute").orderBy(at).rowsBetween(*before))
    return placed.withColumn(name, F.greatest("__handed_on", own)).drop("__minute", "__handed_on")


def warehouse_uptime(log: DataFrame, suspend_after: int = 60) -> DataFrame:
    """Per warehouse and UTC day: seconds it ran, seconds of those it idled, and how often it started.

    A statement is active from its start for its run time. A warehouse starts
    with a statement and suspends after ``suspend_after`` seconds without an
    active one. Each statement adds the time that no earlier one has covered,
    so overlaps count once; runs are split at midnight.
    """
    wait = suspend_after * 1_000_000
    start = F.unix_micros("start_time")
    spans = statements(log).select("warehouse_name", start.alias("start"), (
        start + F.greatest("elapsed_s", F.lit(0)) * 1_000_000).alias("end"))
    spans = latest_before(spans, ["warehouse_name"], "start", "end", "before")
    begin = F.col("start")
    started = (F.col("before").isNull() | (begin > F.col("before") + wait)).cast("long")
    no, yes = F.lit(0), F.lit(1)
    pieces = spans.select("warehouse_name", F.inline(F.array(
        F.struct(F.greatest(begin, F.col("before")).alias("a"), F.col("end").alias("b"), no.alias("runs"),
                 F.lit(0).cast("long").alias("resumes")),
        F.struct(F.greatest(begin, F.col("before") + wait).alias("a"), (F.col("end") + wait).alias("b"),
                 yes.alias("runs"), started.alias("resumes"))))).where("a < b")
    first, last = F.floor(F.col("a") / DAY), F.floor((F.col("b") - 1) / DAY)
    daily = pieces.select("*", F.explode(F.sequence(first, last)).alias("day")).select(
        "warehouse_name", "day", "runs",
        (F.least("b", (F.col("day") + 1) * DAY) - F.greatest("a", F.col("day") * DAY)).alias("us"),
        F.when(F.col("day") == first, F.col("resumes")).otherwise(0).alias("resumes"))

    def seconds(micros):
        return (F.sum(micros).cast("decimal(24,0)") / 1_000_000).cast("decimal(18,6)")

    running = F.col("runs") == 1
    return daily.groupBy("warehouse_name", F.date_from_unix_date(F.col("day").cast("int")).alias("usage_date")).agg(
        seconds(F.when(running, F.col("us")).otherwise(0)).alias("running_s"),
        seconds(F.when(running, F.col("us")).otherwise(-F.col("us"))).alias("idle_s"),
        F.sum("resumes").cast("long").alias("resumes")).where("running_s > 0")
