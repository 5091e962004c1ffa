"""Statement-log and access-log jobs against the reference SQL."""

from __future__ import annotations

import pytest

from payscope.plans import log_reference_sql as ref
from payscope.plans import monitoring as pm
from tests.compare import assert_same, duck

CASES = [
    (pm.daily_user_volume_job, ref.DAILY_USER_VOLUME_SQL),
    (pm.volume_anomalies_job, ref.VOLUME_ANOMALIES_SQL),
    (pm.volume_anomalies_fan_out_job, ref.VOLUME_ANOMALIES_FAN_OUT_SQL),
    (pm.export_alert_check_job, ref.EXPORT_ALERT_CHECK_SQL),
    (pm.export_alert_backtest_job, ref.EXPORT_ALERT_BACKTEST_SQL),
    (pm.top_percent_exporters_job, ref.TOP_PERCENT_EXPORTERS_SQL),
    (pm.pii_column_access_job, ref.PII_COLUMN_ACCESS_SQL),
    (pm.pii_access_daily_job, ref.PII_ACCESS_DAILY_SQL),
    (pm.pii_access_spikes_job, ref.PII_ACCESS_SPIKES_SQL),
    (pm.user_role_switches_job, ref.USER_ROLE_SWITCHES_SQL),
    (pm.budget_crossings_job, ref.BUDGET_CROSSINGS_SQL),
    (pm.timeout_breaches_job, ref.TIMEOUT_BREACHES_SQL),
    (pm.cost_by_tag_job, ref.COST_BY_TAG_SQL),
    (pm.warehouse_daily_credits_job, ref.WAREHOUSE_DAILY_CREDITS_SQL),
    (pm.slow_queries_by_role_job, ref.SLOW_QUERIES_BY_ROLE_SQL),
    (pm.queue_pressure_hourly_job, ref.QUEUE_PRESSURE_HOURLY_SQL),
    (pm.unentitled_access_job, ref.UNENTITLED_ACCESS_SQL),
    (pm.stage_creation_attempts_job, ref.STAGE_CREATION_ATTEMPTS_SQL),
    (pm.warehouse_uptime_job, ref.WAREHOUSE_UPTIME_SQL),
    (pm.export_case_files_job, ref.EXPORT_CASE_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_pii_access_is_newest_first(spark, sf01):
    rows = pm.pii_column_access_job(spark, sf01).collect()
    keys = [(r["start_time"], r["query_id"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))
