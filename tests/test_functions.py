"""Hand-written cases for the column functions and small operators.

Names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from payscope.functions import (clean_title, contains_any, parse_decimal, parse_timestamp,
                                parse_year, partial_mask, surrogate_key, tenure_bracket,
                                try_parse_decimal)
from payscope.operators import compensation as comp
from payscope.operators import governance as gov
from payscope.operators import quality
from payscope.operators.monitoring import score_volumes
from payscope.operators.quantiles import (exact_median, global_value_at_rank, rank_at_fraction,
                                          values_at_ranks)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_title_case(spark):
    cases = {"PARKS/REC-east": "Parks/Rec-East", "mayor's OFFICE": "Mayor's Office",
             "2ND": "2nd", "  dpw-public works/admin ": "Dpw-Public Works/Admin",
             "a(b)c.d,e": "A(B)C.D,E", "x\ty": "X\tY", "": "", None: None}
    got = [r[0] for r in one_col(spark, list(cases)).select(clean_title(F.col("v"))).collect()]
    assert got == list(cases.values())


def test_parse_numbers(spark):
    df = one_col(spark, ["1,234.50", None, "-1.005", " 2,019 "])
    got = [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()]
    assert got == [Decimal("1234.50"), Decimal("0.00"), Decimal("-1.01"), Decimal("2019.00")]
    assert [r[0] for r in one_col(spark, ["2,019", None]).select(parse_year(F.col("v"))).collect()] \
        == [2019, None]


@pytest.mark.parametrize("bad", ["", "$5", "1000000000000", "12.3.4", "(350.00)", "N/A", "1e5"])
def test_strict_parse_fails_lenient_gives_null(spark, bad):
    df = one_col(spark, [bad])
    with pytest.raises((PySparkException, Exception)):
        df.select(parse_decimal(F.col("v"), column_name="salaries")).collect()
    assert df.select(try_parse_decimal(F.col("v"))).collect()[0][0] is None


def test_year_with_letters_fails(spark):
    with pytest.raises(Exception):
        one_col(spark, ["FY19"]).select(parse_year(F.col("v"))).collect()


def test_timestamps(spark):
    df = one_col(spark, ["2024-03-01 01:02:03", "2024-03-01T01:02:03.000", "2024-03-01", "n/a",
                         "03/01/2024 12:00:00 AM", "2024"])
    got = [r[0] for r in df.select(parse_timestamp(F.col("v"))).collect()]
    assert got[:3] == [dt.datetime(2024, 3, 1, 1, 2, 3), dt.datetime(2024, 3, 1, 1, 2, 3),
                       dt.datetime(2024, 3, 1)]
    assert got[3:] == [None, None, None]


def test_surrogate_key(spark):
    df = spark.createDataFrame([(2020, "FISCAL", "Jane Doe", "1001", "DPW", "21"),
                                (2020, "FISCAL", None, "1001", "DPW", "21")],
                               "y int, t string, n string, j string, d string, u string")
    got = [r[0] for r in df.select(surrogate_key("y", "t", "n", "j", "d", "u")).collect()]
    assert got[0] == "d0e19dffdd6e1cadc6fa399a2632e924"
    assert got[1] == "f5a1c484c1a18a23bcff5ca121e3cb6c"


def test_tenure_brackets(spark):
    df = one_col(spark, [None, 1, 2, 4, 5, 9, 10, 19, 20], "bigint")
    got = [r[0] for r in df.select(tenure_bracket(F.col("v"))).collect()]
    assert got == ["Unknown", "0-1 years", "2-4 years", "2-4 years", "5-9 years", "5-9 years",
                   "10-19 years", "10-19 years", "20+ years"]


def test_hr_mask(spark):
    cases = {"123456": "ID-****456", "42": "ID-****42", "Jane Doe": "J*** D***",
             "O'Neil": "O'N***", "José": "J***é", "A B": "A B", None: None,
             "42\n": "42\n"}  # a trailing newline is not a digit, so this is not an id
    got = [r[0] for r in one_col(spark, list(cases)).select(partial_mask(F.col("v"))).collect()]
    assert got == list(cases.values())


def test_department_policy(spark):
    df = one_col(spark, ["Public Works", "Dpw-Public Works/Admin", "Police", None, "x%works"])
    got = [r[0] for r in df.select(contains_any(F.col("v"), ["Public Works"])).collect()]
    assert got == [True, True, False, None, False]
    literal = [r[0] for r in df.select(contains_any(F.col("v"), ["%works"])).collect()]
    assert literal == [False, False, False, None, True]
    assert [r[0] for r in df.select(contains_any(F.col("v"), [])).collect()][:3] == [False] * 3


def _fact_rows(spark, rows):
    return spark.createDataFrame(
        rows, "fiscal_year int, organization_group string, job_family string, "
              "employee_name string, total_compensation decimal(16,2), department string")


def test_suppression(spark):
    five = [(2020, "G", "F", f"p{i}", Decimal("10.00"), "D") for i in range(5)]
    four_ten_rows = [(2021, "G", "F", f"p{i % 4}", Decimal("10.00"), "D") for i in range(10)]
    four_and_null = [(2022, "G", "F", f"p{i}", Decimal("10.00"), "D") for i in range(4)] + \
                    [(2022, "G", "F", None, Decimal("10.00"), "D")]
    agg = comp.public_aggregate(_fact_rows(spark, five + four_ten_rows + four_and_null))
    assert [r["fiscal_year"] for r in agg.collect()] == [2020]


def test_median_of_even_count(spark):
    df = _fact_rows(spark, [(2020, "G", "F", "a", Decimal("1.01"), "D"),
                            (2020, "G", "F", "b", Decimal("1.02"), "D")])
    assert exact_median(df, ["fiscal_year"], "total_compensation").collect()[0][1] == Decimal("1.015")


def test_discrete_quantiles_use_exact_positions(spark):
    df = spark.createDataFrame([(1, v) for v in range(1, 31)], "g int, v int")
    got = values_at_ranks(df, ["g"], "v", {"p10": rank_at_fraction("0.1"),
                                           "p95": rank_at_fraction("0.95")}).collect()[0]
    assert (got["p10"], got["p95"]) == (3, 29)
    glob = global_value_at_rank(df, "v", rank_at_fraction("0.1")).collect()
    assert glob[0]["v"] == 3 and glob[0]["n"] == 30


def test_reconciliation_tolerance(spark):
    rows = [(Decimal("101.00"), Decimal("100.00"), Decimal("0.00")),
            (Decimal("101.01"), Decimal("100.00"), Decimal("0.00")),
            (Decimal("98.99"), Decimal("100.00"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "total_compensation_reported decimal(14,2), "
                                     "total_compensation decimal(16,2), total_benefits decimal(14,2)")
    df = df.withColumn("fiscal_year", F.lit(2020)).withColumn("employee_name", F.lit("x")) \
           .withColumn("department", F.lit("d"))
    got = sorted(r["variance"] for r in quality.check_reconciles(df).collect())
    assert got == [Decimal("1.01"), Decimal("1.01")]


def test_range_and_status(spark):
    df = one_col(spark, [2012, 2013, 2030, 2031, None], "int")
    assert sorted(r[0] for r in quality.check_range(df, "v").collect()) == [2012, 2031]
    for failures, status in ((1999, "pass"), (2000, "warn"), (5000, "warn")):
        report = quality.quality_report([quality.TestResult(
            "fct_pk_unique", "fact", spark.createDataFrame([(failures,)], "failures long"),
            warn_at=2000, error_at=None)])
        assert report.collect()[0]["status"] == status


def test_role_matrix(spark):
    fact = spark.createDataFrame(
        [("Public Works", "Jane Doe"), ("Police", "123456"), (None, None)],
        "department string, employee_name string")
    admin = gov.read_fact_as(fact, gov.ACCOUNTADMIN).collect()
    assert len(admin) == 3
    hr = sorted((r[0] or "", r[1] or "") for r in gov.read_fact_as(fact, gov.HR_ANALYST).collect())
    assert hr == [("", ""), ("Police", "ID-****456"), ("Public Works", "J*** D***")]
    auditor = gov.read_fact_as(fact, gov.AUDITOR).collect()
    assert [(r[0], r[1]) for r in auditor] == [("Public Works", "Jane Doe")]
    for role in (gov.PUBLIC_ACCESS, "SOMEONE", None):
        with pytest.raises(gov.AccessDenied):
            gov.read_fact_as(fact, role)
    with pytest.raises(gov.AccessDenied):
        gov.read_aggregate_as(fact, gov.AUDITOR)


def test_mask_first_empties_public_view(spark):
    rows = [(2020, "G", "F", f"p{i}", Decimal("10.00"), "D") for i in range(6)]
    fact = _fact_rows(spark, rows)
    assert gov.aggregate_as(fact, gov.PUBLIC_ACCESS, mask_first=True).count() == 0
    assert gov.aggregate_as(fact, gov.PUBLIC_ACCESS).count() == 1


def test_severity_thresholds(spark):
    # Made-up daily volumes: one spike among n otherwise equal days.
    def severity(n):
        data = [("u", i, 100) for i in range(n - 1)] + [("u", n, 1000)]
        df = spark.createDataFrame(data, "user_name string, d int, rows_extracted long")
        scored = score_volumes(df).filter(F.col("d") == n).collect()[0]
        return scored["anomaly_severity"]
    assert [severity(n) for n in (5, 6, 10, 11)] == ["NORMAL", "WARNING", "WARNING", "CRITICAL"]
    flat = spark.createDataFrame([("u", 1, 5), ("u", 2, 5)], "user_name string, d int, rows_extracted long")
    row = score_volumes(flat).collect()[0]
    assert row["z_score"] is None and row["anomaly_severity"] == "NORMAL"


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "query_id string, user_name string, role_name string, warehouse_name string, "
              "start_time timestamp, elapsed_s long, queued_s long, credits decimal(12,2)")


def test_missing_columns_fail(spark, tmp_path):
    from payscope.sources.tables import MissingColumnsError, scan_raw
    path = tmp_path / "pay_records.parquet"
    spark.createDataFrame([("2020",)], "year string").write.parquet(str(path))
    with pytest.raises((MissingColumnsError, AnalysisException)):
        scan_raw(spark, str(tmp_path))


def test_rename_and_null_keys(spark):
    from payscope.operators.staging import drop_null_keys, project_rename
    df = spark.createDataFrame([("a", 1), (None, 2)], "job string, n int")
    renamed = project_rename(df, {"job": "job_title"})
    assert renamed.columns == ["job_title", "n"]
    assert [r[1] for r in drop_null_keys(renamed, "job_title").collect()] == [2 - 1]


def test_access_log_json_round_trip(spark, tmp_path):
    from payscope.operators.monitoring import flatten_objects
    from payscope.sources.tables import read_access_log_json
    # Made-up access records.
    rows = [{"query_id": "q1", "user_name": "U", "role_name": "R", "query_text": "select 1",
             "start_time": "2026-12-01T10:00:00Z", "privilege": "SELECT",
             "direct_objects_accessed": [{"objectName": "DB.S.T", "columns": ["A", "B"]},
                                         {"objectName": "DB.S.T", "columns": None}]},
            {"query_id": "q2", "user_name": "U", "role_name": None, "query_text": "x",
             "start_time": "2026-12-01T11:00:00Z", "privilege": "SELECT",
             "direct_objects_accessed": []}]
    import json
    path = tmp_path / "access.json"
    path.write_text("\n".join(json.dumps(r) for r in rows))
    log = read_access_log_json(spark, str(path))
    assert flatten_objects(log, ("query_id",)).count() == 2
    assert flatten_objects(log, ("query_id",), outer=True).count() == 3


def test_scale_settings():
    from payscope.config import scale_settings
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    small = scale_settings(10 * 1024 ** 2, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"


def test_freshness_without_stamps_is_stale(spark):
    df = spark.createDataFrame([(None,), (None,)], "source_data_as_of timestamp_ntz")
    row = quality.check_freshness(df, "source_data_as_of", "2027-01-01 00:00:00").collect()[0]
    assert row["newest_data_as_of"] is None and row["age_days"] is None and row["status"] == "stale"
    df = spark.createDataFrame([(dt.datetime(2026, 9, 26, 0, 0, 1),)], "source_data_as_of timestamp_ntz")
    row = quality.check_freshness(df, "source_data_as_of", "2027-01-01 00:00:00").collect()[0]
    assert row["age_days"] == 96 and row["status"] == "fresh"


def test_profile_counts_blanks_nulls_and_malformed(spark):
    from payscope.operators.reports import profile_raw_columns
    from payscope.schemas import RAW_COLUMNS
    base = {c: "x" for c in RAW_COLUMNS}
    # Made-up raw values: blanks, NULLs, malformed and too-long amounts.
    variants = [
        {"year": "2,019", "salaries": "1,234.50", "hours": "12", "data_as_of": "2020-01-01"},
        {"year": "20.19", "salaries": "$5", "hours": "12345678901", "data_as_of": "n/a"},
        {"year": None, "salaries": "  ", "hours": "-1", "data_as_of": "2020-01-01T00:00:00.000"},
        {"year": "2019", "salaries": "1234567890123", "hours": None, "data_as_of": None},
    ]
    rows = [tuple({**base, **v}[c] for c in RAW_COLUMNS) for v in variants]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = {r["column_name"]: r for r in profile_raw_columns(df).collect()}
    assert got["year"]["malformed_count"] == 1 and got["year"]["null_count"] == 1
    assert got["salaries"]["malformed_count"] == 3 and got["salaries"]["blank_count"] == 1
    assert got["hours"]["malformed_count"] == 1
    assert got["data_as_of"]["malformed_count"] == 1
    assert got["job"]["distinct_count"] == 1 and got["job"]["malformed_count"] == 0
    assert all(r["total_rows"] == 4 for r in got.values()) and len(got) == 26
