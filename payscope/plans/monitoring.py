"""Log jobs: statement-log and access-log reports, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from payscope.config import DEFAULT_AS_OF, UTC
from payscope.operators import alerts, cases, models, monitoring, uptime, usage
from payscope.sources.tables import (scan_access_history, scan_credit_monitors,
                                     scan_query_history, scan_role_grants, scan_role_limits)

# The poll instant the export-alert check evaluates by default.
ALERT_POLL_AS_OF = _dt.datetime(2026, 12, 31, 23, 45, 0, tzinfo=UTC)


def daily_user_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Per user, role and day: statements, rows extracted, bytes scanned (trailing 30 days)."""
    return monitoring.daily_user_volume(scan_query_history(spark, root), DEFAULT_AS_OF)


def volume_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily volumes scored against each user's 30-day baseline."""
    return monitoring.volume_anomalies(scan_query_history(spark, root), DEFAULT_AS_OF)


def volume_anomalies_fan_out_job(spark: SparkSession, root: str) -> DataFrame:
    """The scored rows repeated once per daily row of the same user (literal view)."""
    scored = monitoring.volume_anomalies(scan_query_history(spark, root), DEFAULT_AS_OF)
    return monitoring.fan_out_by_entity(scored)


def export_alert_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the export alert fires at one poll."""
    return monitoring.export_alert_check(scan_query_history(spark, root), ALERT_POLL_AS_OF)


def export_alert_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """The export alert replayed at the end of every day of the log."""
    return monitoring.export_alert_backtest(scan_query_history(spark, root))


def export_alert_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Every alert the 15-minute export poll raises over the whole log, each once."""
    return alerts.export_alert_table(scan_query_history(spark, root))


def top_percent_exporters_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily volumes in the top one percent of the trailing 30-day distribution."""
    daily = monitoring.daily_user_volume(scan_query_history(spark, root), DEFAULT_AS_OF)
    return monitoring.top_percent_exporters(daily)


def robust_export_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily volumes flagged against an iteratively rebuilt per-user baseline."""
    daily = monitoring.daily_user_volume(scan_query_history(spark, root), DEFAULT_AS_OF)
    return monitoring.robust_export_baseline(daily)


def pii_column_access_job(spark: SparkSession, root: str) -> DataFrame:
    """Statements that read the fact's employee-name column, newest first."""
    return monitoring.pii_column_access(scan_access_history(spark, root))


def pii_access_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Employee-name reads per user, role and day."""
    return monitoring.pii_access_daily(scan_access_history(spark, root))


def pii_read_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every alert that polls of the read spikes raise over the whole access log."""
    return alerts.pii_read_alerts(scan_access_history(spark, root))


def pii_access_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's daily employee-name reads scored against their own history."""
    return monitoring.pii_access_spikes(scan_access_history(spark, root))


def user_role_switches_job(spark: SparkSession, root: str) -> DataFrame:
    """Users who worked under more than one role."""
    return monitoring.user_role_switches(scan_query_history(spark, root))


def budget_crossings_job(spark: SparkSession, root: str) -> DataFrame:
    """When month-to-date credits first reached each budget trigger."""
    return usage.budget_crossings(scan_query_history(spark, root), scan_credit_monitors(spark, root))


def timeout_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    """Statements over their role's time limit or the queue limit."""
    return usage.timeout_breaches(scan_query_history(spark, root), scan_role_limits(spark, root))


def cost_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    """Credits and run time per query tag."""
    return usage.cost_by_tag(scan_query_history(spark, root))


def warehouse_daily_credits_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily credits, statements, run and queue time per warehouse."""
    return usage.warehouse_daily_credits(scan_query_history(spark, root))


def slow_queries_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    """Run-time median and 95th percentile per role and warehouse."""
    return usage.slow_queries_by_role(scan_query_history(spark, root))


def queue_pressure_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly queueing per warehouse."""
    return usage.queue_pressure_hourly(scan_query_history(spark, root))


def unentitled_access_job(spark: SparkSession, root: str) -> DataFrame:
    """Accesses and stage creations by roles lacking the grant."""
    return usage.unentitled_access(scan_access_history(spark, root), scan_role_grants(spark, root))


def stage_creation_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stage creation with whether it was entitled."""
    return usage.stage_creation_attempts(scan_access_history(spark, root),
                                         scan_role_grants(spark, root))


def approx_top_exporters_job(spark: SparkSession, root: str) -> DataFrame:
    """Users extracting at least one percent of all rows."""
    return usage.approx_top_exporters(scan_query_history(spark, root))


def approx_daily_distinct_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per role and day."""
    return usage.approx_daily_distinct_users(scan_query_history(spark, root))


def learned_export_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily volumes against a per-user weekday/role expectation learned from history."""
    return models.learned_export_anomalies(scan_query_history(spark, root))


def credit_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-end credit forecast per warehouse and for the account, with budget warnings."""
    return models.credit_forecast(scan_query_history(spark, root),
                                  scan_credit_monitors(spark, root))


def warehouse_uptime_job(spark: SparkSession, root: str) -> DataFrame:
    """How long each warehouse ran and idled per day, and how often it started."""
    return uptime.warehouse_uptime(scan_query_history(spark, root))


def export_case_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Objects, rows and name reads behind each anomalous export day."""
    return cases.export_case_files(scan_query_history(spark, root), scan_access_history(spark, root), DEFAULT_AS_OF)
