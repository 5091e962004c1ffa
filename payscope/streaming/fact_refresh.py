"""Keeping the stored fact, its aggregate and its test results current as raw rows arrive.

All tables are kept by fiscal year. A batch's rows are compared with those
already stored for the same years, since copies of a row share its year. What
is left decides which years are written again:

- the fact: years with new rows, and all years of people who gained a year of
  service, because it shows in each of their rows;
- the aggregate: years with new rows;
- the failure counts of the quality tests: the fact's years.

A batch publishes all of these together in its last step. One that fails, for
example on an unparseable number, changes nothing, and one that runs again
finds its rows stored and adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscope.config import DEFAULT_LOADED_AT
from payscope.functions.parsing import parse_year
from payscope.functions.scoring import TENURE_LABELS, tenure_bracket
from payscope.operators import quality
from payscope.operators.compensation import attach_tenure, compensation_fact, person_year, public_aggregate
from payscope.operators.staging import row_digest, stage_rows
from payscope.schemas import FACT_COLUMNS, FACT_TYPES, RAW_SCHEMA
from payscope.sources.parts import PartedTables
from payscope.streaming.ingest import file_stream

TABLES = {
    "lines": "fiscal_year int, employee_name string, row_key binary",
    "people": "fiscal_year int, employee_name string",
    "fact": ", ".join(f"{c} {FACT_TYPES[c]}" for c in FACT_COLUMNS),
    "aggregate": ("fiscal_year int, organization_group string, job_family string, employee_count bigint, "
                  "total_pay decimal(26,2), avg_pay decimal(20,6), median_pay decimal(17,3), "
                  "min_pay decimal(16,2), max_pay decimal(16,2)"),
    "failures": "fiscal_year int, test_name string, failures bigint",
}


def _values(df: DataFrame, column: str = "fiscal_year") -> set:
    """The distinct years of a batch."""
    return {r[0] for r in df.select(column).distinct().collect()}


def _fresh_rows(batch: DataFrame, stored: DataFrame, loaded_at) -> DataFrame:
    """Typed rows that are not ``stored`` yet, each once; fails on a malformed number.

    Copies have the same digest of their raw values. Rows are moved once, to
    where their person and year are dealt: there copies meet, and so does the
    person's tenure later. A year of a name on very many rows is still a small
    part of the table.
    """
    # Neither the fact nor its key needs the dropped columns.
    typed = stage_rows(batch, loaded_at, keep=[row_digest().alias("row_key")]).drop(
        "organization_group_code", "job_family_code", "source_loaded_at")
    both = typed.withColumn("stored", F.lit(False)).unionByName(
        stored.withColumn("stored", F.lit(True)), allowMissingColumns=True)
    copies = Window.partitionBy("person_year", "row_key").orderBy(F.desc("stored"))
    return both.select("*", person_year("row_key")).repartition("person_year") \
        .withColumn("copy", F.row_number().over(copies)).where("copy = 1 and not stored").drop("copy", "stored")


def _yearly_failures(fact: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Failures of each quality test per fiscal year; a repeated key has one year."""
    year = F.col("fiscal_year")
    counts = {
        "stg_fiscal_year_not_null": F.count_if(year.isNull()),
        "fct_pk_not_null": F.count_if(F.col("compensation_pk").isNull()),
        "fct_fiscal_year_not_null": F.count_if(year.isNull()),
        "fct_fiscal_year_range": F.count_if((year < 2013) | (year > 2030)),
        "fct_total_compensation_not_null": F.count_if(F.col("total_compensation").isNull()),
        "fct_tenure_bracket_accepted": F.count_if(~F.col("tenure_bracket").isin(list(TENURE_LABELS))),
    }
    wide = fact.groupBy("fiscal_year").agg(*[c.alias(name) for name, c in counts.items()])
    long = wide.unpivot(["fiscal_year"], list(counts), "test_name", "failures")
    for name, failing in (
            ("fct_pk_unique", fact.groupBy("fiscal_year", F.unhex("compensation_pk").alias("pk")).count()
             .where("pk is not null and count > 1")),
            ("fct_total_reconciles", quality.check_reconciles(fact)),
            ("agg_employee_count_min", aggregate.where("employee_count < 5"))):
        long = long.unionByName(failing.groupBy("fiscal_year").agg(F.count("*").alias("failures"))
                                .withColumn("test_name", F.lit(name)))
    return long


def apply_batch(tables: PartedTables, batch: DataFrame, loaded_at=DEFAULT_LOADED_AT, marts: bool = True) -> None:
    """Add a batch of raw rows to ``tables`` and publish what has changed."""
    if any(table == "rows" for table, _ in tables.places):
        raise ValueError(f"{tables.path} was built by an earlier version; build it again from its source")
    arrived = _values(batch.select(parse_year(F.col("year")).alias("fiscal_year")))
    fresh = _fresh_rows(batch, tables.read("lines", arrived), loaded_at).persist()
    try:
        years = _values(fresh)
        if not years:
            return
        known = tables.read("people").select("*", person_year("employee_name"))
        named = fresh.where("employee_name is not null").select(*known.columns).distinct()
        seen = tables.read("people", years).select(person_year("employee_name"))
        new = named.join(seen, "person_year", "left_anti").select(*known.columns).persist()
        # Everyone with one more year of service, and the years that hold their earlier rows.
        longer = new.where("fiscal_year is not null").select("employee_name").distinct()
        affected = _values(known.join(longer, "employee_name", "left_semi"))
        tenure = known.unionByName(new).select("person_year", F.count("fiscal_year").over(
            Window.partitionBy("employee_name")).alias("years_of_service"))
        earlier = attach_tenure(tables.read("fact", years | affected).drop("years_of_service", "tenure_bracket")
                                .select("*", person_year("compensation_pk")), tenure, "person_year") \
            .withColumn("tenure_bracket", tenure_bracket(F.col("years_of_service")))
        fact = compensation_fact(fresh, tenure, "person_year").unionByName(earlier.select(*FACT_COLUMNS))
        lines = tables.read("lines", years).unionByName(fresh.select("fiscal_year", "employee_name", "row_key"))
        people = tables.read("people", years).unionByName(new.drop("person_year"))
        tables.replace("fact", years | affected, fact)
        tables.replace("lines", years, lines)
        tables.replace("people", years, people)
        new.unpersist()
        if marts:
            tables.replace("aggregate", years, public_aggregate(tables.read("fact", years)))
            tables.replace("failures", years | affected, _yearly_failures(
                tables.read("fact", years | affected), tables.read("aggregate", years | affected)))
        tables.publish()
    finally:
        fresh.unpersist()


def _refresh(spark: SparkSession, source_dir: str, store: str, checkpoint: str, loaded_at, marts: bool,
             max_files_per_trigger: int | None, processing_time: str | None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(PartedTables(batch.sparkSession, store, TABLES), batch, loaded_at, marts)

    stream = file_stream(spark, RAW_SCHEMA, max_files_per_trigger).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
                   .queryName("marts_refresh" if marts else "fact_refresh")
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()


def incremental_fact_refresh(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                             loaded_at=DEFAULT_LOADED_AT, max_files_per_trigger: int | None = None,
                             processing_time: str | None = None) -> StreamingQuery:
    """Maintain the fact under ``store`` from a stream of raw payroll files."""
    return _refresh(spark, source_dir, store, checkpoint, loaded_at, False, max_files_per_trigger, processing_time)


def incremental_marts_refresh(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                              loaded_at=DEFAULT_LOADED_AT, max_files_per_trigger: int | None = None,
                              processing_time: str | None = None) -> StreamingQuery:
    """Maintain fact, published aggregate and quality test results under ``store``."""
    return _refresh(spark, source_dir, store, checkpoint, loaded_at, True, max_files_per_trigger, processing_time)


def read_fact_table(spark: SparkSession, store: str) -> DataFrame:
    return PartedTables(spark, store, TABLES).read("fact")


def read_aggregate_table(spark: SparkSession, store: str) -> DataFrame:
    return PartedTables(spark, store, TABLES).read("aggregate")


def read_test_results(spark: SparkSession, store: str) -> DataFrame:
    """One row per quality test: all failures so far and the resulting status."""
    failures = PartedTables(spark, store, TABLES).read("failures")

    def of(test: str) -> DataFrame:
        return failures.where(F.col("test_name") == test).agg(
            F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"))

    return quality.model_report(of)
