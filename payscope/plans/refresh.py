"""The quarterly refresh: deliveries in, a published aggregate view that stays current.

The aggregate is a view over the fact, defined once. The fact itself is a view
that names the newest stored version, so replacing the fact is one statement
and every later read of the aggregate follows it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.config import DEFAULT_LOADED_AT
from payscope.operators.compensation import compensation_fact, employee_tenure, person_year
from payscope.operators.joins import join_on_keys
from payscope.operators.staging import quarantine_rows, row_digest, stage_lenient, stage_rows_lenient
from payscope.plans.compensation import (AGGREGATE_TABLE, BUILD, FACT_TABLE, QUALITY_TABLE, QUARANTINE_TABLE,
                                         STAGING_TABLE, quality_results, table_path)
from payscope.schemas import AGGREGATE_KEYS, FACT_COLUMNS, FACT_TYPES, RAW_COLUMNS, STAGED_COLUMNS
from payscope.sources.files import fingerprint
from payscope.sources.landing import land_delivery
from payscope.sources.publish import publish_table, published_version
from payscope.sources.tables import scan_raw, table_location

#: The published aggregate over the fact view {fact}. Medians are exact: rows are counted per
#: value, and only values near a group's middle are put in order, however large the group is.
AGGREGATE_VIEW_SQL = """
WITH per_value AS (
  SELECT fiscal_year, organization_group, job_family, total_compensation AS pay, count(*) AS n,
         cast(signum(total_compensation) * (floor(log2(abs(total_compensation) + 1) * 64) + 1) AS BIGINT) AS step
  FROM {fact} WHERE total_compensation IS NOT NULL
  GROUP BY fiscal_year, organization_group, job_family, total_compensation),
steps AS (
  SELECT fiscal_year, organization_group, job_family, step, sum(n) AS n FROM per_value
  GROUP BY fiscal_year, organization_group, job_family, step),
placed AS (
  SELECT *, sum(n) OVER (PARTITION BY fiscal_year, organization_group, job_family ORDER BY step) AS upto,
         sum(n) OVER (PARTITION BY fiscal_year, organization_group, job_family) AS total
  FROM steps),
middle AS (
  SELECT *, (total + 1) DIV 2 AS lower_rank, total DIV 2 + 1 AS upper_rank FROM placed
  WHERE upto >= (total + 1) DIV 2 AND upto - n < total DIV 2 + 1),
ranked AS (
  SELECT v.fiscal_year, v.organization_group, v.job_family, v.pay, m.lower_rank, m.upper_rank,
         m.upto - m.n + sum(v.n) OVER (
           PARTITION BY v.fiscal_year, v.organization_group, v.job_family, v.step ORDER BY v.pay) AS upto
  FROM per_value v JOIN middle m ON v.fiscal_year <=> m.fiscal_year AND v.step = m.step
    AND v.organization_group <=> m.organization_group AND v.job_family <=> m.job_family),
medians AS (
  SELECT fiscal_year, organization_group, job_family,
         cast((min(pay) FILTER (WHERE upto >= lower_rank) + min(pay) FILTER (WHERE upto >= upper_rank)) / 2
              AS DECIMAL(17,3)) AS median_pay
  FROM ranked GROUP BY fiscal_year, organization_group, job_family),
pay AS (
  SELECT fiscal_year, organization_group, job_family, count(DISTINCT employee_name) AS employee_count,
         cast(sum(total_compensation) AS DECIMAL(26,2)) AS total_pay,
         cast(avg(total_compensation) AS DECIMAL(20,6)) AS avg_pay,
         min(total_compensation) AS min_pay, max(total_compensation) AS max_pay
  FROM {fact} GROUP BY fiscal_year, organization_group, job_family
  HAVING count(DISTINCT employee_name) >= 5)
SELECT p.fiscal_year, p.organization_group, p.job_family, p.employee_count, p.total_pay, p.avg_pay,
       m.median_pay, p.min_pay, p.max_pay
FROM pay p LEFT JOIN medians m ON p.fiscal_year <=> m.fiscal_year
  AND p.organization_group <=> m.organization_group AND p.job_family <=> m.job_family
"""


def dealt_lines(raw: DataFrame, loaded_at) -> DataFrame:
    """The rows of ``stage_lenient``, dealt to tasks by person and year; only malformed rows keep their raw values.

    Rows are moved once, typed: copies meet where their ``person_year`` is
    dealt, and so does the person's tenure later.
    """
    typed = stage_rows_lenient(raw, loaded_at, keep=[row_digest().alias("row_key")])
    malformed = F.size("parse_errors") > 0
    slim = typed.select(*[F.when(malformed, F.col(c)).alias(c) if c.startswith("__raw_") else c for c in typed.columns],
                        person_year("row_key"))
    copies = Window.partitionBy("person_year", "row_key").orderBy("row_key")
    return slim.repartition("person_year").withColumn("copy", F.row_number().over(copies)) \
        .where("copy = 1").drop("copy", "row_key")


class CompensationStore:
    """Everything kept for one stream of payroll deliveries: tables under ``path`` and two views."""

    def __init__(self, spark: SparkSession, path: str, loaded_at=DEFAULT_LOADED_AT):
        self.spark, self.path, self.loaded_at = spark, path, loaded_at
        mark = hashlib.sha1(path.encode()).hexdigest()[:12]
        self.fact_view, self.aggregate_view = f"{FACT_TABLE}_{mark}", f"{AGGREGATE_TABLE}_{mark}"

    def aggregate(self) -> DataFrame:
        """The published aggregate as of now."""
        return self.spark.table(self.aggregate_view)

    def _show(self, version: str) -> None:
        """Let the fact view name ``version``, and define the aggregate view if it is new."""
        columns = ", ".join(f"cast({c} AS {FACT_TYPES[c]}) AS {c}" for c in FACT_COLUMNS)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.fact_view} AS SELECT {columns} FROM parquet.`{version}`")
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.aggregate_view} AS "
                       + AGGREGATE_VIEW_SQL.format(fact=self.fact_view))

    def take_in(self, rows: DataFrame, name: str, version: int) -> DataFrame:
        """Land a delivery and refresh all tables; returns the aggregate view.

        Rows equal in all raw values count once, within and across deliveries.
        Rows with a malformed number go to quarantine and nowhere else. A
        delivery given again changes nothing, unless the run that took it in had
        failed: then the refresh is completed. Until the new fact is stored,
        the views show the old one.
        """
        landing, ledger = f"{self.path}/landing/rows", f"{self.path}/landing/ledger"
        land_delivery(self.spark, rows, name, version, landing, ledger)
        taken = sorted(map(tuple, self.spark.read.parquet(ledger).select("source_name", "load_version").collect()))
        tag = hashlib.sha1(f"{taken}|{self.loaded_at}|{BUILD}".encode()).hexdigest()
        facts = f"{self.path}/{FACT_TABLE}"
        if published_version(self.spark, f"{self.path}/{QUALITY_TABLE}", tag) is None:
            lines = dealt_lines(self.spark.read.parquet(landing), self.loaded_at).persist()
            try:
                staged = publish_table(lines.drop("person_year"), f"{self.path}/{STAGING_TABLE}", tag=tag)
                publish_table(quarantine_rows(staged), f"{self.path}/{QUARANTINE_TABLE}", tag=tag)
                dealt = lines.where(F.size("parse_errors") == 0).select(*STAGED_COLUMNS, "person_year")
                tenure = dealt.select("employee_name", "person_year").distinct().join(
                    employee_tenure(dealt), "employee_name")
                fact = publish_table(compensation_fact(dealt, tenure, "person_year"), facts, ["fiscal_year"], tag,
                                     move=False)
            finally:
                lines.unpersist()
            good = staged.where(F.size("parse_errors") == 0).select(*STAGED_COLUMNS)
            self._show(published_version(self.spark, facts))
            publish_table(quality_results(good, fact, self.aggregate()), f"{self.path}/{QUALITY_TABLE}", tag=tag)
        else:
            self._show(published_version(self.spark, facts))
        return self.aggregate()


def quarterly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Take in the payroll delivery and then its amendments; returns what the aggregate view shows."""
    deliveries = ("pay_records", "pay_amendments")
    source = hashlib.sha1("".join(fingerprint(spark, table_location(root, d)) for d in deliveries).encode())
    store = CompensationStore(spark, table_path(spark, root, f"quarterly/{source.hexdigest()[:12]}"))
    for version, name in enumerate(deliveries, 1):
        shown = store.take_in(scan_raw(spark, root, name), name, version)
    return shown


def release_disclosures(before: DataFrame, after: DataFrame, loaded_at=DEFAULT_LOADED_AT,
                        k: int = 5) -> DataFrame:
    """Published groups that a release changes through fewer than ``k`` people.

    ``before`` holds the raw rows of the last release, ``after`` those that
    came since. Subtracting one release from the next then gives the pay of so
    few people. Rows with a malformed number are in no release; rows that equal
    an earlier one in every raw value are not new.
    """
    def valid(raw: DataFrame) -> DataFrame:
        staged = stage_lenient(raw, loaded_at).where(F.size("parse_errors") == 0).select(*STAGED_COLUMNS)
        none = staged.select("employee_name", F.lit(None).cast("long").alias("years_of_service")).limit(0)
        return compensation_fact(staged, none)

    keys = list(AGGREGATE_KEYS)
    new = valid(after.select(*RAW_COLUMNS).subtract(before.select(*RAW_COLUMNS))).groupBy(*keys).agg(
        F.count_distinct("employee_name").alias("people_changed"), F.count("*").alias("new_rows"),
        F.sum("total_compensation").cast("decimal(27,2)").alias("pay_change")).where(F.col("people_changed") < k)
    # Only the number of people decides whether a group was published.
    published = valid(before).groupBy(*keys).agg(F.count_distinct("employee_name").alias("__people")) \
        .where(F.col("__people") >= k)
    return join_on_keys(new, published, keys).select(*keys, "people_changed", "new_rows", "pay_change")


def release_disclosure_check(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose change from the payroll release to the amended one discloses single people's pay."""
    return release_disclosures(scan_raw(spark, root), scan_raw(spark, root, "pay_amendments"))


