"""Payroll reports against the reference SQL, plus bounds for the estimating jobs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payscope.operators import reports
from payscope.plans import compensation as pc
from payscope.plans import reference_sql as ref
from payscope.schemas import RAW_COLUMNS
from payscope.sources.publish import read_published
from payscope.sources.tables import scan_raw
from tests.compare import assert_same, duck

CASES = [
    (pc.reconciliation_failures_job, ref.RECONCILIATION_FAILURES_SQL),
    (pc.repeated_keys_job, ref.REPEATED_KEYS_SQL),
    (pc.check_freshness_job, ref.CHECK_FRESHNESS_SQL),
    (pc.flag_negative_pay_job, ref.FLAG_NEGATIVE_PAY_SQL),
    (pc.out_of_range_years_job, ref.OUT_OF_RANGE_YEARS_SQL),
    (pc.dedup_impact_job, ref.DEDUP_IMPACT_SQL),
    (pc.cleaned_duplicates_job, ref.CLEANED_DUPLICATES_SQL),
    (pc.pay_by_department_year_job, ref.PAY_BY_DEPARTMENT_YEAR_SQL),
    (pc.overtime_share_by_department_job, ref.OVERTIME_SHARE_BY_DEPARTMENT_SQL),
    (pc.benefit_ratio_by_org_group_job, ref.BENEFIT_RATIO_BY_ORG_GROUP_SQL),
    (pc.yoy_pay_change_by_job_family_job, ref.YOY_PAY_CHANGE_BY_JOB_FAMILY_SQL),
    (pc.top_earners_by_department_job, ref.TOP_EARNERS_BY_DEPARTMENT_SQL),
    (pc.tenure_bracket_distribution_job, ref.TENURE_BRACKET_DISTRIBUTION_SQL),
    (pc.multi_position_employees_job, ref.MULTI_POSITION_EMPLOYEES_SQL),
    (pc.negative_pay_by_department_job, ref.NEGATIVE_PAY_BY_DEPARTMENT_SQL),
    (pc.pay_quantiles_by_job_family_job, ref.PAY_QUANTILES_BY_JOB_FAMILY_SQL),
    (pc.headcount_by_employment_type_job, ref.HEADCOUNT_BY_EMPLOYMENT_TYPE_SQL),
    (pc.pay_growth_per_person_job, ref.PAY_GROWTH_PER_PERSON_SQL),
    (pc.k_anonymous_rollup_job, ref.K_ANONYMOUS_ROLLUP_SQL),
    (pc.governed_fact_extract, ref.GOVERNED_FACT_EXTRACT_SQL),
    (pc.governed_aggregate_extract, ref.GOVERNED_AGGREGATE_EXTRACT_SQL),
    (pc.aggregate_mask_first, ref.AGGREGATE_MASK_FIRST_SQL),
    (pc.run_quality_tests, ref.RUN_QUALITY_TESTS_SQL),
    (pc.profile_raw_columns_job, ref.PROFILE_RAW_COLUMNS_SQL),
    (pc.restated_pay_lines_job, ref.RESTATED_PAY_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_top_earners_keep_ties_negative_and_missing_pay(spark):
    pay = [*range(-30, 60), *[41] * 5, None, None]
    rows = [(2019, d, f"{d} {i}", "job", None if p is None else Decimal(p))
            for d, own in (("A", pay), (None, [None, -3, 0, -3]), ("C", [7] * 12)) for i, p in enumerate(own)]
    fact = spark.createDataFrame(rows, "fiscal_year int, department string, employee_name string, "
                                       "job_title string, total_compensation decimal(16,2)")
    expected = set()
    for _, d, name, _, p in rows:
        rank = 1 + sum(o is not None and (p is None or o > p) for _, e, _, _, o in rows if e == d)
        if rank <= 20:
            expected.add((d, rank, name, p))
    found = reports.top_earners_by_department(fact, 20).collect()
    assert len(found) == len(expected)
    assert {(r.department, r.pay_rank, r.employee_name, r.total_compensation) for r in found} == expected


def test_profile_of_an_empty_table_lists_every_column(spark, sf001):
    rows = reports.profile_raw_columns(scan_raw(spark, sf001).limit(0)).collect()
    assert sorted(r["column_name"] for r in rows) == sorted(RAW_COLUMNS)
    assert all(sum(r[1:]) == 0 for r in rows)


def test_restated_lines_by_hand(spark):
    def staged(*lines):  # names and totals are made up for the test
        return spark.createDataFrame(
            [(2020, "FISCAL", name, "J", "D", None, total and Decimal(total), datetime(2021, 1, 1))
             for name, total in lines],
            "fiscal_year int, year_type string, employee_name string, job_code string, department_code string, "
            "union_code string, total_compensation_reported decimal(14,2), source_data_as_of timestamp_ntz")

    recorded = staged(("sent again", "100"), ("one of two", "100"), ("one of two", "200"),
                      ("unreadable", "100"), ("WITHHELD", "100"), (None, "100"),
                      ("open", "100"), ("open", "200"), ("more lines", "100"))
    delivered = staged(("sent again", "100"), ("one of two", "100"), ("one of two", "250"),
                       ("unreadable", None), ("WITHHELD", "300"), (None, "300"),
                       ("open", "150"), ("more lines", "100"), ("more lines", "50"), ("new", "70"))
    got = {r["employee_name"]: (r["lines_before"], r["lines_after"], r["total_before"], r["total_after"], r["delta"])
           for r in reports.restated_lines(recorded, delivered).collect()}
    assert got == {"one of two": (1, 1, 200, 250, 50), "open": (2, 1, 300, 150, None)}


def test_approx_distinct_people_within_five_percent(spark, sf01):
    exact = {tuple(r[:3]): r["employee_count"]
             for r in pc.pay_summary_all_groups_job(spark, sf01).collect()}
    for r in pc.approx_distinct_people_by_group_job(spark, sf01).collect():
        want = exact[tuple(r[:3])]
        assert abs(r["est_people"] - want) <= 0.05 * want


def test_approx_median_rank_within_bound(spark, sf01):
    fact = pc.fact(spark, sf01)
    keys = ["fiscal_year", "organization_group", "job_family"]
    values = {}
    for r in fact.groupBy(*keys).agg(F.sort_array(F.collect_list("total_compensation"))
                                     .alias("v")).collect():
        values[tuple(r[:3])] = r["v"]
    for r in pc.approx_median_pay_by_group_job(spark, sf01).collect():
        v = values[tuple(r[:3])]
        n = len(v)
        assert r["rows"] == n
        ranks = [i + 1 for i, x in enumerate(v) if x == r["approx_median_pay"]]
        assert ranks and min(abs(rank - n / 2) for rank in ranks) <= 0.01 * n + 1


def test_lenient_staging_matches_reference_sql(spark, sf01, odd):
    for root in (sf01, odd):
        assert_same(pc.stage_lenient_with_quarantine(spark, root), duck(root), ref.STAGE_LENIENT_SQL)


def test_quarantine_holds_failed_rows_with_raw_values(spark, sf01):
    staged = pc.stage_lenient_with_quarantine(spark, sf01)
    failed = staged.filter(F.size("parse_errors") > 0).count()
    quarantine = read_published(spark, pc.table_path(spark, sf01, pc.QUARANTINE_TABLE))
    assert failed > 0 and quarantine.count() == failed
    assert "salaries" in quarantine.columns and "parse_errors" in quarantine.columns
