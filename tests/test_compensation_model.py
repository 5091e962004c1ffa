"""Staging, tenure, fact and aggregate against the reference SQL and hand cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.plans import compensation as pc
from payscope.plans import reference_sql as ref
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (pc.dedup_rows_job, ref.DEDUP_ROWS_SQL),
    (pc.stage_compensation_job, ref.STAGE_COMPENSATION_SQL),
    (pc.employee_tenure_job, ref.EMPLOYEE_TENURE_SQL),
    (pc.public_pay_aggregate_job, ref.PUBLIC_PAY_AGGREGATE_SQL),
    (pc.pay_summary_all_groups_job, ref.PAY_SUMMARY_ALL_GROUPS_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_fact_matches_reference_sql(spark, sf001):
    assert_same(pc.fact(spark, sf001), duck(sf001), ref.COMPENSATION_FACT_SQL)


def test_odd_tables_stage_and_aggregate(spark, odd):
    con = duck(odd)
    assert_same(pc.stage_compensation_job(spark, odd), con, ref.STAGE_COMPENSATION_SQL)
    assert_same(pc.public_pay_aggregate_job(spark, odd), con, ref.PUBLIC_PAY_AGGREGATE_SQL)


def test_dedup_is_idempotent(spark, sf001):
    once = pc.dedup_rows_job(spark, sf001)
    assert once.count() == once.distinct().count()


def test_fact_keeps_every_staged_row(spark, sf001):
    assert pc.fact(spark, sf001).count() == pc.stage_compensation_job(spark, sf001).count()


def test_no_published_group_under_k(spark, sf001):
    agg = pc.public_pay_aggregate_job(spark, sf001)
    assert agg.filter(F.col("employee_count") < 5).count() == 0
