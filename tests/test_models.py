"""Learned baselines: held-out accuracy, planted anomalies and exact forecasts.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payscope.operators.models import credit_forecast, learned_export_anomalies, pay_outlier_model
from payscope.plans import compensation as pc
from payscope.schemas import QUERY_HISTORY_SCHEMA


def test_expected_pay_beats_a_global_median_on_held_out_rows(spark, sf01):
    fact = pc.fact(spark, sf01)
    # Hold out a deterministic fifth of the rows: fit on the rest, score the fifth.
    held = F.pmod(F.xxhash64("compensation_pk", "employee_name", "job_title"), F.lit(5)) == 0
    train = fact.filter(~held)
    test = fact.filter(held & (F.col("hours") > 0) & (F.col("total_compensation") > 0))
    peers = (train.filter((F.col("hours") > 0) & (F.col("total_compensation") > 0))
             .groupBy("job_title")
             .agg(F.percentile_approx(F.col("total_compensation") / F.col("hours"), 0.5)
                  .alias("rate")))
    scored = test.join(peers, "job_title").withColumn("pred", F.col("hours") * F.col("rate"))
    global_median = train.agg(F.percentile_approx("total_compensation", 0.5)).collect()[0][0]
    err = scored.agg(F.avg(F.abs(F.col("pred") - F.col("total_compensation"))),
                     F.avg(F.abs(F.lit(float(global_median)) - F.col("total_compensation")))
                     ).collect()[0]
    assert err[0] < err[1]
    # The full model's in-sample residuals should be tighter still than the naive spread.
    model = pay_outlier_model(fact).filter(F.col("expected_pay").isNotNull())
    mae = model.agg(F.avg(F.abs(F.col("expected_pay") - F.col("total_compensation")))).collect()[0][0]
    assert mae < err[1]


def test_pay_model_flags_a_planted_outlier(spark):
    rows = [(f"k{i}", 2020, "D", "Clerk", f"p{i}", Decimal("2000.00"), Decimal(40000 + 10 * i))
            for i in range(30)]
    rows.append(("odd", 2020, "D", "Clerk", "px", Decimal("2000.00"), Decimal("400000.00")))
    fact = spark.createDataFrame(rows, "compensation_pk string, fiscal_year int, department string, "
                                       "job_title string, employee_name string, hours decimal(12,2), "
                                       "total_compensation decimal(16,2)")
    flagged = [r["compensation_pk"] for r in pay_outlier_model(fact).filter("flagged").collect()]
    assert flagged == ["odd"]


def _log(spark, rows):
    return spark.createDataFrame(rows, QUERY_HISTORY_SCHEMA)


def test_export_model_learns_weekdays_and_flags_a_spike(spark):
    start = dt.datetime(2026, 10, 5, 10, 0)  # a Monday
    rows = []
    for d in range(56):
        day = start + dt.timedelta(days=d)
        volume = 50000 if day.weekday() == 0 else 1000 + 7 * (d % 5)
        if d == 50:
            volume = 900000
        rows.append((f"q{d}", "SELECT x", "ANN", "ANALYST", "WH_BI", "SELECT", day, 1, 0, volume,
                     volume, Decimal("1.00"), None))
    out = {r["query_date"]: r for r in learned_export_anomalies(_log(spark, rows)).collect()}
    spike_day = (start + dt.timedelta(days=50)).date()
    assert out[spike_day]["flagged"]
    late_mondays = [d for d in out if d.weekday() == 0 and (d - start.date()).days >= 35]
    assert late_mondays and not any(out[d]["flagged"] for d in late_mondays)
    assert sum(r["flagged"] for r in out.values()) == 1


def test_forecast_is_exact_for_steady_spend(spark):
    rows = []
    for d in range(31):
        day = dt.datetime(2026, 12, 1, 12, 0) + dt.timedelta(days=d)
        rows.append((f"q{d}", "x", "U", "R", "WH_TRANSFORM", "SELECT", day, 1, 0, 1, 1,
                     Decimal("4.00"), None))
    monitors = spark.createDataFrame(
        [("WH_TRANSFORM", Decimal("100.00"), 80, "NOTIFY"),
         ("WH_TRANSFORM", Decimal("100.00"), 100, "SUSPEND")],
        "scope string, quota decimal(18,2), percent int, action string")
    out = credit_forecast(_log(spark, rows), monitors).filter(F.col("scope") == "WH_TRANSFORM")
    by_day = {r["usage_date"].day: r for r in out.collect()}
    assert by_day[10]["forecast_credits"] == 124.0
    assert by_day[10]["forecast_trigger_percent"] == 100
    assert by_day[10]["forecast_action"] == "SUSPEND"
    assert by_day[10]["reached_trigger_percent"] is None
    assert by_day[20]["reached_trigger_percent"] == 80
    assert by_day[31]["mtd_credits"] == Decimal("124.00")
