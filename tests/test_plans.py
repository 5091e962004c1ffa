"""Physical plan properties of the jobs: what Spark will actually run."""

from __future__ import annotations

import pytest

from payscope.plans import compensation as pc
from payscope.plans import monitoring as pm

READ_ONLY_JOBS = [
    pc.stage_compensation_job, pc.employee_tenure_job, pc.public_pay_aggregate_job,
    pc.pay_summary_all_groups_job, pc.reconciliation_failures_job, pc.repeated_keys_job,
    pc.check_freshness_job, pc.flag_negative_pay_job, pc.dedup_impact_job,
    pc.cleaned_duplicates_job, pc.profile_raw_columns_job, pc.out_of_range_years_job,
    pc.governed_aggregate_extract, pc.aggregate_mask_first, pc.pay_by_department_year_job,
    pc.overtime_share_by_department_job, pc.yoy_pay_change_by_job_family_job,
    pc.top_earners_by_department_job, pc.tenure_bracket_distribution_job,
    pc.multi_position_employees_job, pc.negative_pay_by_department_job,
    pc.pay_quantiles_by_job_family_job, pc.headcount_by_employment_type_job,
    pc.pay_growth_per_person_job, pc.k_anonymous_rollup_job, pc.benefit_ratio_by_org_group_job,
    pc.approx_distinct_people_by_group_job, pc.approx_median_pay_by_group_job,
    pc.pay_outlier_model_job, pc.restated_pay_lines_job,
    pm.daily_user_volume_job, pm.volume_anomalies_job, pm.volume_anomalies_fan_out_job,
    pm.export_alert_check_job, pm.export_alert_backtest_job, pm.top_percent_exporters_job,
    pm.robust_export_baseline_job, pm.pii_column_access_job, pm.pii_access_daily_job,
    pm.pii_access_spikes_job, pm.user_role_switches_job, pm.budget_crossings_job,
    pm.timeout_breaches_job, pm.cost_by_tag_job, pm.warehouse_daily_credits_job,
    pm.slow_queries_by_role_job, pm.queue_pressure_hourly_job, pm.unentitled_access_job,
    pm.stage_creation_attempts_job, pm.approx_top_exporters_job,
    pm.approx_daily_distinct_users_job, pm.learned_export_anomalies_job, pm.credit_forecast_job,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_pairwise_joins_or_python_rows(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{node} in plan of {job.__name__}"


def test_only_the_alert_table_uses_grouped_pandas(spark, sf001):
    plan = physical_plan(pm.export_alert_table_job(spark, sf001))
    assert "FlatMapGroupsInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_whole_fact_rows_meet_their_expected_pay_in_one_join(spark, sf001):
    plan = physical_plan(pc.pay_outlier_model_job(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in plan
    assert "hashpartitioning" not in plan


def test_trailing_window_and_types_reach_the_scan(spark, sf001):
    plan = physical_plan(pm.daily_user_volume_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "start_time" in scan.split("PushedFilters")[1]
    assert "query_type" in scan.split("PushedFilters")[1]
    read_schema = scan.split("ReadSchema:")[1]
    assert "query_text" not in read_schema and "query_tag" not in read_schema


def test_reports_read_only_needed_fact_columns(spark, sf001):
    pc.current_fact(spark, sf001)
    plan = physical_plan(pc.pay_by_department_year_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "job_title" not in read_schema and "compensation_pk" not in read_schema


def test_configuration_tables_are_broadcast(spark, sf001):
    plan = physical_plan(pm.timeout_breaches_job(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, sf001):
    plan = physical_plan(pc.top_earners_by_department_job(spark, sf001))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_top_earners_sort_only_rows_near_the_top(spark, sf001):
    lines = physical_plan(pc.top_earners_by_department_job(spark, sf001)).splitlines()
    sort = next(i for i, line in reversed([*enumerate(lines)]) if "WindowGroupLimit" in line) + 1
    assert "Sort " in lines[sort]
    assert "BroadcastHashJoin" in "".join(lines[sort + 1:sort + 3])


def test_positions_are_counted_after_they_are_dealt(spark, sf001):
    plan = physical_plan(pc.multi_position_employees_job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "HashAggregate" not in plan.rpartition("Exchange hashpartitioning")[2]


def test_namesakes_reach_python_many_at_once(spark, sf001):
    plan = physical_plan(pc.separate_namesakes_job(spark, sf001))
    assert "ArrowEvalPython" in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("job", [
    pm.daily_user_volume_job, pm.volume_anomalies_job, pm.export_alert_backtest_job,
    pm.export_alert_table_job, pm.timeout_breaches_job, pm.cost_by_tag_job,
    pm.warehouse_daily_credits_job, pm.queue_pressure_hourly_job], ids=lambda j: j.__name__)
def test_statement_copies_are_hashed_not_sorted(spark, sf001, job):
    assert "SortAggregate" not in physical_plan(job(spark, sf001))


@pytest.mark.parametrize("job,columns", [
    (pc.employee_tenure_job, {"year", "employee_name"}), (pc.check_freshness_job, {"data_as_of"})])
def test_reports_that_copies_do_not_change_skip_the_dedup(spark, sf001, job, columns):
    plan = physical_plan(job(spark, sf001))
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {field.split(":")[0] for field in schema.split(",")} == columns


def test_dedup_and_tenure_aggregate_map_side(spark, sf001):
    plan = physical_plan(pc.fact(spark, sf001))
    assert plan.count("HashAggregate") >= 4  # partial and final for dedup and tenure
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
