"""Reviews that link exports, accessed objects and handed-out extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.joins import join_on_keys
from payscope.operators.monitoring import ALERT_SEVERITIES, PII_COLUMN, statements, volume_anomalies

CASE_KEYS = ("user_name", "role_name", "query_date")


def export_case_files(log: DataFrame, access: DataFrame, as_of, column: str = PII_COLUMN) -> DataFrame:
    """What each anomalous export day touched: a row per case, privilege and object.

    ``statements`` touch the object, ``rows_produced`` sums what they returned,
    each once, and ``names_read`` says whether one of them read ``column`` of
    it. Statements without listed objects stand under a NULL object; a case
    without logged accesses keeps one row.
    """
    cases = volume_anomalies(log, as_of).where(F.col("anomaly_severity").isin(*ALERT_SEVERITIES)) \
        .select(*CASE_KEYS, "anomaly_severity")
    touched = access.withColumn("query_date", F.to_date("start_time")).select(
        *CASE_KEYS, "privilege", "query_id", "direct_objects_accessed")
    # There are few cases: only their statements are unpacked and looked up.
    touched = join_on_keys(touched, cases.drop("anomaly_severity"), CASE_KEYS)
    objects = touched.select(*CASE_KEYS, "privilege", "query_id", F.explode_outer("direct_objects_accessed").alias("o"))
    # An object listed twice in a statement counts once.
    once = objects.groupBy(*CASE_KEYS, "privilege", F.col("o.objectName").alias("object_name"), "query_id").agg(
        F.max(F.coalesce(F.array_contains("o.columns", column), F.lit(False))).alias("names_read"))
    rows = statements(log.join(touched.select("query_id").distinct(), "query_id", "left_semi")) \
        .select("query_id", "rows_produced")
    files = once.join(rows, "query_id", "left").groupBy(*CASE_KEYS, "privilege", "object_name").agg(
        F.count("*").alias("statements"), F.sum("rows_produced").alias("rows_produced"),
        F.max("names_read").alias("names_read"))
    return join_on_keys(cases, files, CASE_KEYS, "left").select(
        *CASE_KEYS, "anomaly_severity", "privilege", "object_name",
        F.coalesce("statements", F.lit(0)).cast("long").alias("statements"), "rows_produced",
        F.coalesce("names_read", F.lit(False)).alias("names_read"))


def extract_exposure(extracts: DataFrame, requests: DataFrame) -> DataFrame:
    """Per role and day: extract requests, rows handed out, and distinct names among them.

    ``extracts`` holds each role's stored extract. Rows are never repeated per
    request: they are counted per year, and names per set of years in which
    they stand, so a day only looks at which of these sets its requests meet.
    """
    day = ["role_name", "request_date"]
    asked = requests.groupBy("role_name", F.to_date("requested_at").alias("request_date"), "fiscal_year") \
        .agg(F.count("*").alias("times"))
    per_year = extracts.groupBy(F.col("role").alias("role_name"), "fiscal_year").agg(F.count("*").alias("n"))
    whole = per_year.groupBy("role_name").agg(F.sum("n").alias("all_rows"))
    # A NULL year asks for everything, so it matches no single year.
    rows = asked.join(per_year, ["role_name", "fiscal_year"], "left").join(whole, "role_name", "left") \
        .groupBy(*day).agg(
            F.sum("times").alias("requests"),
            F.sum(F.col("times") * F.when(F.col("fiscal_year").isNull(), F.col("all_rows")).otherwise(F.col("n")))
            .alias("rows_exposed"),
            F.max(F.col("fiscal_year").isNull()).alias("everything"), F.collect_set("fiscal_year").alias("asked"))
    names = extracts.where("employee_name is not null").groupBy(F.col("role").alias("role_name"), "employee_name") \
        .agg(F.sort_array(F.collect_set("fiscal_year")).alias("years")) \
        .groupBy("role_name", "years").agg(F.count("*").alias("names"))
    met = rows.select(*day, "everything", "asked").join(names, "role_name") \
        .where(F.col("everything") | F.arrays_overlap("asked", "years")) \
        .groupBy(*day).agg(F.sum("names").alias("names_exposed"))
    return join_on_keys(rows, met, day, "left").select(*day, "requests", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_exposed", "names_exposed")])
