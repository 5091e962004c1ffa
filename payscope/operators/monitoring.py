"""Export and sensitive-column monitoring over the warehouse's logs.

The statement log may hold a statement twice (identical copies sharing a
``query_id``); every report counts a statement once. Deduplication shuffles
on ``query_id``, which spreads evenly even when one user or day is hot; the
reports' own groupings then aggregate map-side before their shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.config import ensure_checkpoint_dir
from payscope.functions.scoring import (SEVERITY_CRITICAL, SEVERITY_NORMAL, SEVERITY_WARNING,
                                        anomaly_severity, shift_days, timestamp_literal, z_score)
from payscope.operators.quantiles import global_value_at_rank, rank_at_fraction

EXPORT_TYPES: tuple[str, ...] = ("SELECT", "UNLOAD", "COPY")
ALERT_SEVERITIES: tuple[str, ...] = (SEVERITY_WARNING, SEVERITY_CRITICAL)
PII_OBJECT = "PAYROLL_DB.MARTS.FCT_EMPLOYEE_COMPENSATION"
PII_COLUMN = "EMPLOYEE_NAME"

DAILY_KEYS = ("user_name", "role_name", "query_date")
DAILY_COLUMNS = (*DAILY_KEYS, "query_count", "rows_extracted", "bytes_scanned")
SCORE_COLUMNS = ("user_avg_rows", "user_stddev_rows", "z_score", "anomaly_severity")


def statements(log: DataFrame) -> DataFrame:
    """Each statement once, without its text: copies share a ``query_id`` and are identical.

    Comparing whole rows lets Spark hash them instead of sorting the log.
    """
    return log.drop("query_text").distinct()


def trailing_period(df: DataFrame, ts: str, as_of, days: int = 30) -> DataFrame:
    """Rows with ``as_of - days <= ts < as_of``; the oldest day is partial."""
    end = timestamp_literal(as_of)
    return df.filter((F.col(ts) >= shift_days(end, -days)) & (F.col(ts) < end))


def filter_in(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def _daily_totals(stmts: DataFrame) -> DataFrame:
    return (stmts.groupBy("user_name", "role_name", F.to_date("start_time").alias("query_date"))
            .agg(F.count(F.lit(1)).alias("query_count"),
                 F.sum("rows_produced").alias("rows_extracted"),
                 F.sum("bytes_scanned").alias("bytes_scanned")))


def daily_user_volume(log: DataFrame, as_of, days: int = 30,
                      query_types: Sequence[str] = EXPORT_TYPES) -> DataFrame:
    """Per (user, role, UTC day): statements, rows extracted and bytes scanned.

    Filters run before deduplication (copies are identical, so the result is
    the same) and are pushed into the Parquet scan.
    """
    recent = filter_in(trailing_period(log, "start_time", as_of, days), "query_type", query_types)
    return _daily_totals(statements(recent)).select(*DAILY_COLUMNS)


def score_volumes(daily: DataFrame, value: str = "rows_extracted", entity: str = "user_name",
                  frame: Window | None = None) -> DataFrame:
    """Add the entity's mean and sample deviation of ``value`` and the severity.

    Every row of the entity (all roles and days, the row itself included)
    forms the baseline; a user's daily rows are bounded by the window length,
    so the window partitions stay small whatever the log size.
    """
    w = frame if frame is not None else Window.partitionBy(entity)
    mean = F.avg(F.col(value)).over(w)
    sd = F.stddev_samp(F.col(value).cast("double")).over(w)
    scored = daily.withColumn("user_avg_rows", mean).withColumn("user_stddev_rows", sd)
    x, m, s = F.col(value), F.col("user_avg_rows"), F.col("user_stddev_rows")
    return scored.withColumn("z_score", z_score(x, m, s)) \
                 .withColumn("anomaly_severity", anomaly_severity(x, m, s))


def volume_anomalies(log: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily volumes scored against each user's own trailing baseline."""
    return score_volumes(daily_user_volume(log, as_of, days)).select(*DAILY_COLUMNS, *SCORE_COLUMNS)


def fan_out_by_entity(scored: DataFrame, entity: str = "user_name") -> DataFrame:
    """Repeat each row once per row of the same entity (n rows become n x n).

    This reproduces a view that joined scored rows back on the user alone; the
    repetition is generated per row from a count, not by a join.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(entity))
    return (scored.withColumn("__m", n)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__m"))))
            .drop("__m", "__copy"))


def export_alert_check(log: DataFrame, as_of, days: int = 30) -> DataFrame:
    """One row: whether any row dated as_of's UTC day is WARNING or CRITICAL.

    Scores use the full trailing window; the date filter applies after scoring.
    """
    scored = volume_anomalies(log, as_of, days)
    today = F.to_date(timestamp_literal(as_of))
    hits = scored.filter((F.col("query_date") == today)
                         & F.col("anomaly_severity").isin(*ALERT_SEVERITIES))
    counted = hits.agg(F.count(F.lit(1)).alias("anomalies"))
    return counted.select((F.col("anomalies") > 0).alias("alert"), "anomalies")


def export_alert_backtest(log: DataFrame, days: int = 30,
                          query_types: Sequence[str] = EXPORT_TYPES) -> DataFrame:
    """The export alert replayed at the end of every day of the log.

    For day D the baseline is the 30 full days ending with D, which for a row
    dated D is a sliding range frame over the user's day numbers -- one pass
    over the whole log instead of one job per day.
    """
    bounds = log.agg(F.min(F.to_date("start_time")).alias("lo"),
                     F.max(F.to_date("start_time")).alias("hi"))
    daily = _daily_totals(statements(filter_in(log, "query_type", query_types)))
    daily = daily.withColumn("__day", F.unix_date("query_date"))
    frame = Window.partitionBy("user_name").orderBy("__day").rangeBetween(-(days - 1), 0)
    scored = score_volumes(daily, frame=frame)
    per_day = scored.groupBy("query_date").agg(
        F.count_if(F.col("anomaly_severity") == SEVERITY_WARNING).alias("warning_rows"),
        F.count_if(F.col("anomaly_severity") == SEVERITY_CRITICAL).alias("critical_rows"))
    all_days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
                             .alias("alert_date"))
    joined = all_days.join(per_day, all_days["alert_date"] == per_day["query_date"], "left")
    w = F.coalesce(F.col("warning_rows"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("critical_rows"), F.lit(0)).cast("long")
    return joined.select("alert_date", w.alias("warning_rows"), c.alias("critical_rows"),
                         ((w + c) > 0).alias("alert"))


def top_percent_exporters(daily: DataFrame, q: str = "0.99") -> DataFrame:
    """Daily rows at or above the value at position ceil(q n) of rows extracted."""
    threshold = global_value_at_rank(daily, "rows_extracted", rank_at_fraction(q))
    t = threshold.select(F.col("rows_extracted").cast("long")).scalar()
    return (daily.filter(F.col("rows_extracted") >= t)
            .select(*DAILY_COLUMNS, t.alias("threshold")))


ROBUST_CRITICAL = 3.0
# Rounds evaluated per pass; passes repeat only while some user is still changing.
ROUNDS_PER_PASS = 6


def _robust_round(state: DataFrame, critical: float) -> DataFrame:
    """One round for every user still open: baseline over unflagged days, flag outliers."""
    w = Window.partitionBy("user_name")
    x = F.col("rows_extracted")
    pool = F.when(~F.col("flagged") & x.isNotNull(), x.cast("double"))
    state = state.withColumn("__m", F.avg(pool).over(w)).withColumn("__s", F.stddev_samp(pool).over(w))
    new = (~F.col("done") & ~F.col("flagged") & x.isNotNull() & F.col("__s").isNotNull()
           & (x > F.col("__m") + F.lit(critical) * F.col("__s")))
    state = state.withColumn("__new", new)
    state = state.withColumn("__any", F.max(F.col("__new").cast("int")).over(w) > 0)
    open_ = ~F.col("done")
    return (state.withColumn("rounds", F.when(open_, F.col("rounds") + 1).otherwise(F.col("rounds")))
            .withColumn("baseline_mean", F.when(open_, F.col("__m")).otherwise(F.col("baseline_mean")))
            .withColumn("baseline_stddev", F.when(open_, F.col("__s"))
                        .otherwise(F.col("baseline_stddev")))
            .withColumn("flagged", F.col("flagged") | F.col("__new"))
            .withColumn("done", F.col("done") | ~F.col("__any"))
            .drop("__m", "__s", "__new", "__any"))


def robust_export_baseline(daily: DataFrame, critical: float = ROBUST_CRITICAL) -> DataFrame:
    """Per user, rebuild the baseline excluding days already flagged until stable.

    Each round takes the mean and sample deviation of the user's unflagged
    values and flags every unflagged value above mean + 3 deviations; a user
    is done after a round that flags nothing (or with fewer than two values
    left). Rounds are window passes over one user-partitioned exchange, a few
    per pass; another pass runs only while some user is still open.
    """
    state = (daily.select(*DAILY_COLUMNS)
             .withColumn("baseline_mean", F.lit(None).cast("double"))
             .withColumn("baseline_stddev", F.lit(None).cast("double"))
             .withColumn("flagged", F.lit(False)).withColumn("done", F.lit(False))
             .withColumn("rounds", F.lit(0)))
    ensure_checkpoint_dir(daily.sparkSession)
    while True:
        for _ in range(ROUNDS_PER_PASS):
            state = _robust_round(state, critical)
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
        # Another pass follows: cut the lineage in the shared checkpoint folder.
        state = state.checkpoint(eager=True)
    return state.select(*DAILY_COLUMNS, "baseline_mean", "baseline_stddev", "flagged",
                        F.col("rounds").cast("int"))


def _reads_object_column(objects: Column, obj: str, column: str) -> Column:
    """Whether any accessed object is ``obj`` with ``column`` among its columns (exact)."""
    return F.exists(objects, lambda o: (o["objectName"] == F.lit(obj))
                    & F.array_contains(o["columns"], F.lit(column)))


def flatten_objects(access: DataFrame, keep: Sequence[str], outer: bool = False) -> DataFrame:
    """One row per statement and accessed object (``o``); empty or NULL arrays give none.

    With ``outer`` such statements keep one row with a NULL object instead.
    """
    explode = F.explode_outer if outer else F.explode
    return access.select(*keep, explode("direct_objects_accessed").alias("o"))


def newest_first(df: DataFrame, ts: str = "start_time", tie: str = "query_id") -> DataFrame:
    """Order rows by time, newest first (NULL times first), ties by ``tie``."""
    return df.orderBy(F.desc_nulls_first(ts), F.asc(tie))


def pii_column_access(access: DataFrame, obj: str = PII_OBJECT, column: str = PII_COLUMN,
                      ordered: bool = True) -> DataFrame:
    """One row per statement and matching accessed object, newest first."""
    exploded = flatten_objects(access, ("query_id", "user_name", "role_name", "query_text",
                                        "start_time"))
    hits = exploded.filter((F.col("o.objectName") == F.lit(obj))
                           & F.array_contains(F.col("o.columns"), F.lit(column)))
    out = hits.select("query_id", "user_name", "role_name", "query_text", "start_time")
    return newest_first(out) if ordered else out


def pii_statements(access: DataFrame, obj: str = PII_OBJECT, column: str = PII_COLUMN) -> DataFrame:
    """Statements that read the column at least once (each statement once)."""
    return access.filter(_reads_object_column(F.col("direct_objects_accessed"), obj, column))


def pii_access_daily(access: DataFrame, obj: str = PII_OBJECT,
                     column: str = PII_COLUMN) -> DataFrame:
    reads = pii_statements(access, obj, column)
    return (reads.groupBy("user_name", "role_name", F.to_date("start_time").alias("access_date"))
            .agg(F.count(F.lit(1)).alias("pii_reads"),
                 F.min("start_time").alias("first_read"),
                 F.max("start_time").alias("last_read")))


def pii_access_spikes(access: DataFrame, obj: str = PII_OBJECT,
                      column: str = PII_COLUMN) -> DataFrame:
    """Each user's daily sensitive reads scored against the user's own history."""
    reads = pii_statements(access, obj, column)
    daily = (reads.groupBy("user_name", F.to_date("start_time").alias("access_date"))
             .agg(F.count(F.lit(1)).alias("reads")))
    w = Window.partitionBy("user_name")
    daily = (daily.withColumn("user_avg_reads", F.avg("reads").over(w))
             .withColumn("user_stddev_reads", F.stddev_samp(F.col("reads").cast("double")).over(w)))
    x, m, s = F.col("reads"), F.col("user_avg_reads"), F.col("user_stddev_reads")
    return daily.select("user_name", "access_date", "reads", "user_avg_reads",
                        "user_stddev_reads", z_score(x, m, s).alias("z_score"),
                        anomaly_severity(x, m, s).alias("severity"))


def user_role_switches(log: DataFrame) -> DataFrame:
    """Users who ran statements under two or more roles, with those roles."""
    per_user = statements(log).groupBy("user_name").agg(
        F.sort_array(F.collect_set("role_name")).alias("roles"),
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.col("role_name").isNull()).alias("null_role_statements"))
    return per_user.filter(F.size("roles") >= 2)


__all__ = [
    "ALERT_SEVERITIES", "DAILY_COLUMNS", "EXPORT_TYPES", "PII_COLUMN", "PII_OBJECT",
    "SEVERITY_NORMAL", "daily_user_volume", "export_alert_backtest", "export_alert_check",
    "fan_out_by_entity", "filter_in", "pii_access_daily", "pii_access_spikes",
    "pii_column_access", "pii_statements", "robust_export_baseline", "score_volumes",
    "statements", "top_percent_exporters", "trailing_period", "user_role_switches",
    "volume_anomalies",
]
