"""Learned baselines: export expectations, expected pay and month-end credit forecasts.

All three are fitted with aggregates and windows, so training and scoring are
ordinary Spark stages over the whole tables. Each prediction uses only what a
production job would know at that point (earlier days for the log models; the
peer group for pay).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.config import ensure_checkpoint_dir, new_run_dir
from payscope.operators.joins import join_on_keys
from payscope.operators.monitoring import EXPORT_TYPES, filter_in, statements
from payscope.operators.usage import ACCOUNT_SCOPE
from payscope.sources.publish import publish_table

# Minimum earlier days of history before a day is judged at all.
MIN_HISTORY_DAYS = 7
# Minimum earlier same-weekday days before the weekday profile replaces the overall one.
MIN_WEEKDAY_HISTORY = 3
# Flag a day when its log volume is this many deviations from expectation.
EXPORT_Z_LIMIT = 3.0


def learned_export_anomalies(log: DataFrame, query_types=EXPORT_TYPES,
                             z_limit: float = EXPORT_Z_LIMIT) -> DataFrame:
    """Per (user, role, day): rows extracted against an expectation learned from earlier days.

    Volumes are compared on a log scale (``ln(1 + rows)``). The expectation is
    the mean of the user's earlier days under the same role, on the same
    weekday once enough such days exist; the spread is the deviation of all
    the user's earlier days under that role. Expanding windows per (user,
    role) use only strictly earlier rows, so a spike never hides itself.
    """
    stmts = statements(filter_in(log, "query_type", query_types))
    daily = (stmts.groupBy("user_name", "role_name", F.to_date("start_time").alias("query_date"))
             .agg(F.count(F.lit(1)).alias("query_count"),
                  F.sum("rows_produced").alias("rows_extracted")))
    daily = daily.withColumn("weekday", F.dayofweek("query_date")) \
                 .withColumn("__y", F.log1p(F.coalesce(F.col("rows_extracted"), F.lit(0))
                                            .cast("double")))
    before = Window.partitionBy("user_name", "role_name").orderBy("query_date") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("user_name", "role_name", "weekday").orderBy("query_date") \
                     .rowsBetween(Window.unboundedPreceding, -1)
    daily = (daily.withColumn("history_days", F.count("__y").over(before))
             .withColumn("__mean_all", F.avg("__y").over(before))
             .withColumn("__sd_all", F.stddev_samp("__y").over(before))
             .withColumn("__n_wd", F.count("__y").over(same_day))
             .withColumn("__mean_wd", F.avg("__y").over(same_day)))
    expected_log = F.when(F.col("__n_wd") >= MIN_WEEKDAY_HISTORY, F.col("__mean_wd")) \
                    .otherwise(F.col("__mean_all"))
    daily = daily.withColumn("__exp", expected_log)
    z = F.when((F.col("history_days") >= MIN_HISTORY_DAYS) & (F.col("__sd_all") > 0),
               (F.col("__y") - F.col("__exp")) / F.col("__sd_all"))
    return daily.select(
        "user_name", "role_name", "query_date", "weekday", "query_count", "rows_extracted",
        F.expm1(F.col("__exp")).alias("expected_rows"),
        F.col("history_days").cast("long"),
        z.alias("residual_z"),
        F.coalesce(z > F.lit(z_limit), F.lit(False)).alias("flagged"))


# Peer groups for expected hourly pay, from most to least specific.
PAY_PEER_LEVELS: tuple[tuple[str, ...], ...] = (
    ("job_title", "fiscal_year", "department"),
    ("job_title", "fiscal_year"),
    ("job_title",),
)
MIN_PEERS = 5
PAY_Z_LIMIT = 3.0


def expected_rates(paid: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Expected hourly rate per job, year and department, and the spread of the job's log residuals.

    ``paid`` has the peer columns, ``hours``, ``total_compensation`` and their
    quotient ``rate``. The result has one row per group of the most specific level.
    """
    finest = PAY_PEER_LEVELS[0]
    medians = [paid.groupBy(*level).agg(F.percentile_approx("rate", 0.5, 1000).alias(f"__r{i}"),
                                        F.count(F.lit(1)).alias(f"__n{i}"))
               for i, level in enumerate(PAY_PEER_LEVELS)]
    groups = medians[0]
    for level, wider in zip(PAY_PEER_LEVELS[1:], medians[1:], strict=True):
        groups = join_on_keys(groups, wider, level, "left")
    usual = F.coalesce(*[F.when(F.col(f"__n{i}") >= min_peers, F.col(f"__r{i}")) for i in range(len(medians))])
    groups = _kept(groups.select(*finest, usual.alias("expected_rate")))
    spread = join_on_keys(paid, groups, finest, "left").groupBy("job_title").agg(
        F.stddev_samp(_log_residual(F.col("hours").cast("double") * F.col("expected_rate"))).alias("spread"))
    return _kept(join_on_keys(groups, spread, ["job_title"], "left"))


def _log_residual(expected_pay: Column) -> Column:
    return F.log(F.col("total_compensation").cast("double") / expected_pay)


def _kept(groups: DataFrame) -> DataFrame:
    """``groups`` computed once and stored, so that joins are planned by its real size."""
    ensure_checkpoint_dir(groups.sparkSession)
    return publish_table(groups, new_run_dir(groups.sparkSession, "peer-groups"))


def pay_outlier_model(fact: DataFrame, min_peers: int = MIN_PEERS,
                      z_limit: float = PAY_Z_LIMIT) -> DataFrame:
    """Expected pay = hours x the peer group's median hourly rate; flag large residuals.

    The peer group is the most specific of job x year x department, job x year
    and job with at least ``min_peers`` paid rows. Residuals are compared on a
    log scale against the job's residual spread. Rows without positive hours
    or pay get no prediction and are not flagged.

    What is learned is first brought into one table of peer groups, from only
    the columns that it needs. Whole fact rows then take part in a single join,
    and are not moved at all while that table is small enough to be broadcast.
    """
    is_paid = (F.col("hours") > 0) & (F.col("total_compensation") > 0)
    rate = (F.col("total_compensation") / F.col("hours")).cast("double")
    paid = fact.where(is_paid).select(*PAY_PEER_LEVELS[0], "hours", "total_compensation", rate.alias("rate"))
    scored = join_on_keys(fact, expected_rates(paid, min_peers), PAY_PEER_LEVELS[0], "left")
    scored = scored.withColumn("expected_pay", F.when(
        is_paid, F.col("hours").cast("double") * F.col("expected_rate")))
    z = F.when(F.col("spread") > 0, _log_residual(F.col("expected_pay")) / F.col("spread"))
    return scored.select(
        "compensation_pk", "fiscal_year", "department", "job_title", "employee_name", "hours",
        "total_compensation", F.col("expected_pay"), z.alias("residual_z"),
        F.coalesce(F.abs(z) > F.lit(z_limit), F.lit(False)).alias("flagged"))


# Trailing days whose mean daily spend projects the rest of the month.
RUN_RATE_DAYS = 7


def credit_forecast(log: DataFrame, monitors: DataFrame, run_rate_days: int = RUN_RATE_DAYS) -> DataFrame:
    """Per scope (each warehouse and the account), month and day: month-end forecast.

    forecast = month-to-date credits + mean daily credits over the last
    ``run_rate_days`` days (idle days count as 0) x days left in the month.
    Where the scope has a monitor, the forecast is compared with its triggers:
    ``forecast_percent`` of quota, the highest trigger the forecast reaches,
    and the highest trigger already reached.
    """
    stmts = statements(log)
    per_wh_day = (stmts.groupBy("warehouse_name", F.to_date("start_time").alias("usage_date"))
                  .agg(F.sum("credits").alias("credits")))
    per_scope_day = per_wh_day.select(F.col("warehouse_name").alias("scope"), "usage_date", "credits") \
        .unionByName(per_wh_day.groupBy("usage_date").agg(F.sum("credits").alias("credits"))
                     .withColumn("scope", F.lit(ACCOUNT_SCOPE)))
    per_scope_day = per_scope_day.groupBy("scope", "usage_date").agg(F.sum("credits").alias("credits"))
    per_scope_day = per_scope_day.withColumn("month", F.trunc("usage_date", "month"))
    # Every calendar day from a scope's first active day to its last: the run rate looks back
    # across the start of a month.
    span = per_scope_day.groupBy("scope").agg(F.min("usage_date").alias("lo"),
                                              F.max("usage_date").alias("hi"))
    days = span.select("scope", F.explode(F.sequence("lo", "hi")).alias("usage_date")) \
               .withColumn("month", F.trunc("usage_date", "month"))
    filled = days.join(per_scope_day.drop("month"), ["scope", "usage_date"], "left") \
                 .withColumn("credits", F.coalesce(F.col("credits"), F.lit(0).cast("decimal(22,2)")))
    mtd_w = Window.partitionBy("scope", "month").orderBy("usage_date") \
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent_w = Window.partitionBy("scope").orderBy("usage_date") \
                     .rowsBetween(-(run_rate_days - 1), Window.currentRow)
    filled = (filled.withColumn("mtd_credits", F.sum("credits").over(mtd_w))
              .withColumn("run_rate", F.avg(F.col("credits").cast("double")).over(recent_w)))
    days_left = F.datediff(F.last_day("usage_date"), F.col("usage_date"))
    filled = filled.withColumn("days_left", days_left) \
                   .withColumn("forecast_credits",
                               F.col("mtd_credits").cast("double") + F.col("run_rate") * days_left)
    mons = (monitors.select("scope", "quota", "percent", "action")
                      .dropDuplicates(["scope", "percent"]))
    joined = filled.join(mons, "scope", "left")
    threshold = (F.col("quota") * F.col("percent") / F.lit(100)).cast("double")
    reaches = F.col("forecast_credits") >= threshold
    reached = F.col("mtd_credits").cast("double") >= threshold
    out = joined.groupBy("scope", "month", "usage_date", "credits", "mtd_credits", "run_rate",
                         "days_left", "forecast_credits").agg(
        F.max("quota").alias("quota"),
        F.max(F.when(reaches, F.col("percent"))).alias("forecast_trigger_percent"),
        F.max_by(F.when(reaches, F.col("action")), F.when(reaches, F.col("percent")))
        .alias("forecast_action"),
        F.max(F.when(reached, F.col("percent"))).alias("reached_trigger_percent"))
    return out.select(
        "scope", "month", "usage_date", F.col("credits").cast("decimal(22,2)").alias("day_credits"),
        F.col("mtd_credits").cast("decimal(22,2)"), "run_rate", F.col("days_left").cast("int"),
        "forecast_credits",
        F.when(F.col("quota") > 0, F.lit(100.0) * F.col("forecast_credits")
               / F.col("quota").cast("double")).alias("forecast_percent"),
        "forecast_trigger_percent", "forecast_action", "reached_trigger_percent")
