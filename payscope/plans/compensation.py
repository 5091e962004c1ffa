"""Payroll jobs: each reads the tables under ``root`` and returns a DataFrame.

These compose the operators into the published relations (staging, tenure,
fact, aggregate), the stored fact and marts refresh with its quality gate,
the governed extracts, and the reports built on the fact.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.config import DEFAULT_AS_OF, DEFAULT_LOADED_AT
from payscope.config import table_path as shared_table_path
from payscope.functions.scoring import TENURE_LABELS
from payscope.operators import cases, people
from payscope.operators import compensation as comp
from payscope.operators import governance as gov
from payscope.operators import models, quality, reports, staging
from payscope.schemas import FACT_COLUMNS, FACT_TYPES
from payscope.sources.files import fingerprint
from payscope.sources.publish import publish_table, published_version
from payscope.sources.tables import read_table, scan_raw, table_location

log = logging.getLogger(__name__)

STAGING_TABLE = "stg_employee_compensation"
FACT_TABLE = "fct_employee_compensation"
AGGREGATE_TABLE = "agg_compensation_by_job_family"
QUALITY_TABLE = "quality_test_results"
QUARANTINE_TABLE = "pay_quarantine"
EXTRACTS_TABLE = "governed_extracts"


class QualityGateError(RuntimeError):
    """A quality test with error severity failed after the tables were written."""


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table built from the deliveries under ``root`` is stored.

    Each source root (one environment's landing area) gets its own set of
    stored tables, as each environment has its own database.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return shared_table_path(spark, f"{tag}/{name}")


def staged(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    return staging.stage_compensation(scan_raw(spark, root), loaded_at)


def undeduplicated(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Cleaned and typed rows with all their copies, for results that copies do not change.

    Without the comparison of whole rows, only the columns in use are read.
    """
    return staging.stage_rows(scan_raw(spark, root), loaded_at)


def fact(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """The compensation fact computed from the raw landing table (not stored)."""
    return comp.compensation_fact(staged(spark, root, loaded_at),
                                  comp.employee_tenure(undeduplicated(spark, root, loaded_at)))


# ---------------------------------------------------------------- model relations

def dedup_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw payroll rows identical in every column, kept once."""
    return staging.dedup_rows(scan_raw(spark, root))


def stage_compensation_job(spark: SparkSession, root: str) -> DataFrame:
    """The staging relation: deduplicated, cleaned and strictly typed rows."""
    return staged(spark, root)


def employee_tenure_job(spark: SparkSession, root: str) -> DataFrame:
    """Tenure proxy per employee name."""
    return comp.employee_tenure(undeduplicated(spark, root))


def public_pay_aggregate_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly pay per organization group and job family, groups under five people dropped."""
    return comp.public_aggregate(current_fact(spark, root))


def pay_summary_all_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Every group's pay statistics, flagged where publication suppresses it."""
    summary = comp.pay_summary(current_fact(spark, root))
    return summary.withColumn("suppressed", F.col("employee_count") < F.lit(5))


# ---------------------------------------------------------------- stored tables

#: Raise this when the code that builds staging or the fact changes its results.
BUILD = 1


def _source_tag(spark: SparkSession, root: str, loaded_at) -> str:
    """What decides the stored tables: the input files, the load instant and the build."""
    return fingerprint(spark, table_location(root, "pay_records"), extra=f"{loaded_at}|{BUILD}")


def store_staging(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Store the staging relation, from which fact, tenure and tests are built.

    The raw table is read and deduplicated once. A malformed number fails the
    run here, before any other table changes.
    """
    return publish_table(staged(spark, root, loaded_at), table_path(spark, root, STAGING_TABLE),
                         tag=_source_tag(spark, root, loaded_at))


def current_staging(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """The stored staging relation, rebuilt first when the raw input (or ``loaded_at``) changed."""
    version = published_version(spark, table_path(spark, root, STAGING_TABLE), _source_tag(spark, root, loaded_at))
    return spark.read.parquet(version) if version else store_staging(spark, root, loaded_at)


def read_fact_version(spark: SparkSession, version: str) -> DataFrame:
    stored = spark.read.option("basePath", version).parquet(version)
    return stored.select(*[stored[c].cast(FACT_TYPES[c]).alias(c) for c in FACT_COLUMNS])


def build_compensation_fact(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Build and store the row-level fact (a full replacement), partitioned by year; returns the stored table.

    Its version is tagged with the input's fingerprint, so readers know which
    input it reflects.
    """
    stg = store_staging(spark, root, loaded_at)
    return publish_table(comp.compensation_fact(stg, comp.employee_tenure(stg)), table_path(spark, root, FACT_TABLE),
                         partition_by=("fiscal_year",), tag=_source_tag(spark, root, loaded_at))


def current_fact(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """The stored fact, rebuilt first when the raw input (or ``loaded_at``) changed.

    Reports read the stored, year-partitioned fact instead of deduplicating
    and typing the landing table again for every report.
    """
    version = published_version(spark, table_path(spark, root, FACT_TABLE),
                                _source_tag(spark, root, loaded_at))
    if version is not None:
        return read_fact_version(spark, version)
    return build_compensation_fact(spark, root, loaded_at)


def quality_results(stg: DataFrame, fct: DataFrame, agg: DataFrame) -> DataFrame:
    """The nine assertions over staging, fact and aggregate as status rows."""
    fact_counts = fct.agg(
        F.count_if(F.col("compensation_pk").isNull()).alias("pk_null"),
        F.count_if(F.col("fiscal_year").isNull()).alias("year_null"),
        F.count_if(F.col("fiscal_year").isNotNull()
                   & ((F.col("fiscal_year") < 2013) | (F.col("fiscal_year") > 2030))).alias("year_range"),
        F.count_if(F.col("total_compensation").isNull()).alias("total_null"))

    def one(col: str) -> DataFrame:
        return fact_counts.select(F.col(col).cast("long").alias("failures"))

    return quality.model_report({
        "stg_fiscal_year_not_null": quality.count_of(quality.check_not_null(stg, "fiscal_year")),
        "fct_pk_not_null": one("pk_null"),
        "fct_pk_unique": quality.count_of(quality.check_unique(fct, "compensation_pk")),
        "fct_fiscal_year_not_null": one("year_null"),
        "fct_fiscal_year_range": one("year_range"),
        "fct_total_compensation_not_null": one("total_null"),
        "fct_tenure_bracket_accepted": quality.count_of(
            quality.check_accepted_values(fct, "tenure_bracket", list(TENURE_LABELS))),
        "agg_employee_count_min": quality.count_of(
            quality.check_expression(agg, F.col("employee_count") >= 5)),
        "fct_total_reconciles": quality.count_of(quality.check_reconciles(fct)),
    }.__getitem__)


def run_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    """The nine assertions over the model relations, recorded as a table."""
    fct = current_fact(spark, root)
    agg = comp.public_aggregate(fct)
    return publish_table(quality_results(current_staging(spark, root), fct, agg), table_path(spark, root, QUALITY_TABLE))


def refresh_compensation_marts(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT,
                               fail_on_test_error: bool = True) -> DataFrame:
    """Full refresh: staging, tenure, stored fact, aggregate, then the quality tests.

    One ``loaded_at`` instant stamps every stage, so reruns give identical
    tables. A parse failure stops the run before anything is written. Test
    results are stored; with ``fail_on_test_error`` an error-severity failure
    raises after the tables are written (warnings never do).
    """
    stored = build_compensation_fact(spark, root, loaded_at)
    agg = publish_table(comp.public_aggregate(stored), table_path(spark, root, AGGREGATE_TABLE))
    results = publish_table(quality_results(current_staging(spark, root, loaded_at), stored, agg),
                            table_path(spark, root, QUALITY_TABLE))
    failed = [r["test_name"] for r in results.filter(F.col("status") == quality.STATUS_ERROR)
              .select("test_name").collect()]
    if failed:
        message = f"quality tests failed with error severity: {', '.join(sorted(failed))}"
        if fail_on_test_error:
            raise QualityGateError(message)
        log.warning(message)
    return agg


def build_compensation_marts(spark: SparkSession, root: str) -> DataFrame:
    """Full marts refresh from the raw landing table; returns the published aggregate.

    Failing tests are recorded in the quality table and logged. The delivered
    landing tables carry NULL and out-of-range years and totals that do not
    reconcile, so error-severity tests fail on every run; this job reports
    them instead of withholding the refreshed aggregate.
    """
    return refresh_compensation_marts(spark, root, fail_on_test_error=False)


# ---------------------------------------------------------------- quality reports

def reconciliation_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose reported total misses pay + benefits by more than 1.00."""
    return quality.check_reconciles(current_fact(spark, root))


def repeated_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys shared by more than one fact row."""
    return reports.repeated_keys(current_fact(spark, root))


def check_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """Is the newest publication stamp recent enough for the quarterly refresh?"""
    return quality.check_freshness(undeduplicated(spark, root), "source_data_as_of", DEFAULT_AS_OF, 97)


def out_of_range_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a fiscal year outside 2013-2030."""
    return reports.out_of_range_years(current_fact(spark, root))


def flag_negative_pay_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row, with payroll corrections (negative pay) marked."""
    return reports.flag_negative_pay(current_fact(spark, root))


def dedup_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by exact-row dedup against a grain-key dedup."""
    raw = scan_raw(spark, root)
    return reports.dedup_impact(raw, staging.stage_compensation(raw, DEFAULT_LOADED_AT))


def cleaned_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows identical only after cleaning."""
    return reports.cleaned_duplicates(staged(spark, root))


def profile_raw_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, distinct and malformed values per raw column."""
    return reports.profile_raw_columns(scan_raw(spark, root))


def stage_lenient_with_quarantine(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT,
                                  source: str = "pay_amendments") -> DataFrame:
    """Stage a later delivery leniently; rows with parse errors also go to quarantine.

    The lenient staging is computed once and stored; the quarantine table is
    written from the stored rows so the delivery is read and parsed once.
    """
    raw = scan_raw(spark, root, source)
    lenient = staging.stage_lenient(raw, loaded_at)
    stored = publish_table(lenient, table_path(spark, root, f"{source}_lenient_staged"))
    publish_table(staging.quarantine_rows(stored), table_path(spark, root, QUARANTINE_TABLE))
    return staging.lenient_staged_columns(stored)


def restated_pay_lines_job(spark: SparkSession, root: str,
                           loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Grain keys whose amendments delivery restates recorded pay, totals before and after."""
    records = staged(spark, root, loaded_at)
    amendments = staging.lenient_staged_columns(
        staging.stage_lenient(scan_raw(spark, root, "pay_amendments"), loaded_at))
    return reports.restated_lines(records, amendments)


# ---------------------------------------------------------------- governance

def governed_fact_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each role's governed extract of the fact, written one folder per role."""
    extracts = gov.governed_extracts(current_fact(spark, root), gov.FACT_TABLE)
    return gov.write_role_extracts(extracts, table_path(spark, root, f"{EXTRACTS_TABLE}_fact"))


def masked_extract_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct names that each role was handed per day, from the stored extracts."""
    return cases.extract_exposure(governed_fact_extract(spark, root), read_table(spark, root, "extract_requests"))


def separate_namesakes_job(spark: SparkSession, root: str) -> DataFrame:
    """Tenure per person, with people who share a name told apart."""
    return people.separate_namesakes(current_staging(spark, root))


def governed_aggregate_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each permitted role's read of the aggregate, row policies applied beneath it."""
    return gov.governed_extracts(current_fact(spark, root), gov.AGGREGATE_VIEW)


def aggregate_mask_first(spark: SparkSession, root: str) -> DataFrame:
    """The aggregate counted on names as each role sees them."""
    return gov.masked_aggregates(current_fact(spark, root))


# ---------------------------------------------------------------- reports

def pay_by_department_year_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.pay_by_department_year(current_fact(spark, root))


def overtime_share_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.overtime_share_by_department(current_fact(spark, root))


def yoy_pay_change_by_job_family_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.yoy_pay_change_by_job_family(current_fact(spark, root))


def top_earners_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_earners_by_department(current_fact(spark, root))


def tenure_bracket_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.tenure_bracket_distribution(current_fact(spark, root))


def multi_position_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.multi_position_employees(current_fact(spark, root))


def negative_pay_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_pay_by_department(current_fact(spark, root))


def pay_quantiles_by_job_family_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.pay_quantiles_by_job_family(current_fact(spark, root))


def headcount_by_employment_type_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.headcount_by_employment_type(current_fact(spark, root))


def pay_growth_per_person_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.pay_growth_per_person(current_fact(spark, root))


def k_anonymous_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.k_anonymous_rollup(current_fact(spark, root))


def benefit_ratio_by_org_group_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.benefit_ratio_by_org_group(current_fact(spark, root))


def approx_distinct_people_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_people_by_group(current_fact(spark, root))


def approx_median_pay_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_median_pay_by_group(current_fact(spark, root))


def pay_outlier_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with expected pay from their peers' hourly rate, large residuals flagged."""
    return models.pay_outlier_model(current_fact(spark, root))
