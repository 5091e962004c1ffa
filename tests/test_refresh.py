"""Quarterly and incremental refreshes: restarts, resent rows and failed batches change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.config import DEFAULT_LOADED_AT
from payscope.operators.compensation import compensation_fact, employee_tenure, public_aggregate
from payscope.operators.staging import stage_compensation, stage_lenient
from payscope.plans import compensation as pc
from payscope.plans import refresh
from payscope.schemas import RAW_SCHEMA, STAGED_COLUMNS
from payscope.sources.publish import read_published
from payscope.sources.tables import scan_raw
from payscope.streaming import fact_refresh
from tests.compare import assert_same_frames


def line(year, name, pay, family="Clerks", hours="80", code="1"):
    # Made-up payroll lines.
    row = dict.fromkeys(RAW_SCHEMA.names, "0")
    row |= {"year": year, "year_type": "Fiscal", "employee_name": name, "salaries": pay, "job_family": family,
            "organization_group": "Parks", "hours": hours, "job_code": code, "data_as_of": None}
    return tuple(row[c] for c in RAW_SCHEMA.names)


def fact_of(raw):
    staged = stage_compensation(raw, DEFAULT_LOADED_AT)
    return compensation_fact(staged, employee_tenure(staged))


@pytest.fixture()
def store(spark, tmp_path):
    return refresh.CompensationStore(spark, str(tmp_path / "store"))


def test_the_view_follows_each_delivery(spark, store):
    first = [line("2020", f"p{i}", f"{i}00") for i in range(6)] + [line("2021", "p0", "N/A"), line(None, "p1", "7")]
    second = [*first[:2], line("2020", "p0", "999"), line("2021", "p7", "5"), line("20x1", "p8", "5")]
    store.take_in(spark.createDataFrame(first, RAW_SCHEMA), "q1", 1)
    before = store.aggregate()
    assert [(r.employee_count, int(r.total_pay)) for r in before.collect()] == [(6, 1500)]
    store.take_in(spark.createDataFrame(second, RAW_SCHEMA), "q2", 1)
    shown = store.aggregate().collect()
    good = [r for r in {*first, *second} if r[RAW_SCHEMA.names.index("salaries")] != "N/A" and r[0] != "20x1"]
    assert_same_frames(store.aggregate(), public_aggregate(fact_of(spark.createDataFrame(good, RAW_SCHEMA))))
    assert read_published(spark, f"{store.path}/{pc.QUARANTINE_TABLE}").count() == 2
    assert read_published(spark, f"{store.path}/{pc.QUALITY_TABLE}").count() == 9
    store.take_in(spark.createDataFrame(second, RAW_SCHEMA), "q2", 1)  # the same delivery again
    assert store.aggregate().collect() == shown


def test_a_failed_refresh_leaves_the_view_and_is_completed_later(spark, store, monkeypatch):
    rows = spark.createDataFrame([line("2020", f"p{i}", "10") for i in range(5)], RAW_SCHEMA)
    more = spark.createDataFrame([line("2020", f"q{i}", "10") for i in range(5)], RAW_SCHEMA)
    store.take_in(rows, "q1", 1)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(refresh, "employee_tenure", lambda staged: (_ for _ in ()).throw(RuntimeError("broken")))
        store.take_in(more, "q2", 1)
    assert store.aggregate().first().employee_count == 5
    store.take_in(more, "q2", 1)
    assert store.aggregate().first().employee_count == 10


def test_view_equals_the_aggregate_of_both_deliveries(spark, odd):
    raw = scan_raw(spark, odd).union(scan_raw(spark, odd, "pay_amendments"))
    good = stage_lenient(raw, DEFAULT_LOADED_AT).where(F.size("parse_errors") == 0).select(*STAGED_COLUMNS)
    want = public_aggregate(compensation_fact(good, employee_tenure(good)))
    assert_same_frames(refresh.quarterly_refresh(spark, odd), want)


def test_disclosures_by_subtraction(spark):
    def rows(*lines):
        return spark.createDataFrame(lines, RAW_SCHEMA)

    old = [line("2020", f"p{i}", "100", f) for i in range(6) for f in ("A", "B", "C", "D")] + [line("2020", "x", "1", "E")]
    new = [old[0], line("2020", "p0", "150", "A"), line("2020", None, "7", "A"), line("2020", None, "3", "B"),
           *[line("2020", f"n{i}", "9", "C") for i in range(5)], line("2020", "p1", "?", "D"), line("2020", "y", "1", "E")]
    found = refresh.release_disclosures(rows(*old), rows(*new)).collect()
    assert sorted((r.job_family, r.people_changed, r.new_rows, int(r.pay_change)) for r in found) == [
        ("A", 1, 2, 157), ("B", 0, 1, 3)]


def test_batches_in_any_order_equal_a_full_build(spark, odd, tmp_path):
    store, source, checkpoint = (str(tmp_path / n) for n in ("store", "in", "checkpoint"))
    raw = scan_raw(spark, odd)
    thirds = [raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == i) for i in range(3)]
    for part in (thirds[2], thirds[0].union(thirds[2]), thirds[1]):  # with copies across batches
        part.coalesce(1).write.mode("append").parquet(source)
        query = fact_refresh.incremental_marts_refresh(spark, source, store, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    fact = fact_of(raw)
    assert_same_frames(fact_refresh.read_fact_table(spark, store), fact)
    assert_same_frames(fact_refresh.read_aggregate_table(spark, store), public_aggregate(fact))
    assert_same_frames(fact_refresh.read_test_results(spark, store), pc.quality_results(
        stage_compensation(raw, DEFAULT_LOADED_AT), fact, public_aggregate(fact)))


def test_only_touched_years_are_written_and_bad_batches_change_nothing(spark, tmp_path):
    def tables():
        return fact_refresh.PartedTables(spark, str(tmp_path), fact_refresh.TABLES)

    def add(*lines):
        fact_refresh.apply_batch(tables(), spark.createDataFrame(lines, RAW_SCHEMA))

    add(*[line("2020", f"p{i}", "10") for i in range(5)], *[line(None, f"p{i}", "10") for i in range(5)])
    first = tables().places
    add(*[line("2021", f"n{i}", "10") for i in range(5)])
    second = tables().places
    assert {k: v for k, v in second.items() if k[1] != 2021} == first
    add(line("2022", "p0", "10"))  # one more year of service for someone with earlier rows
    third = tables().places
    changed = {k for k in third if third[k] != second.get(k)}
    assert {year for table, year in changed if table == "fact"} == {2022, 2020, None}
    assert {year for table, year in changed if table == "aggregate"} == {2022}
    with pytest.raises(Exception, match="1O0"):
        add(line("2021", "n0", "1O0"))
    add(line("2021", "n0", "10"))  # a copy
    assert tables().places == third


def test_new_rows_are_moved_once(spark):
    """Copies, stored rows and tenure meet a row where its person and year are dealt."""
    raw = spark.createDataFrame([line("2020", "ann", "10")] * 2 + [line(None, None, "7"), line(None, "ann", "7")],
                                RAW_SCHEMA)
    none = spark.createDataFrame([], fact_refresh.TABLES["lines"])
    fresh = fact_refresh._fresh_rows(raw, none, DEFAULT_LOADED_AT)
    assert fresh.count() == 3
    assert fact_refresh._fresh_rows(raw, fresh.select(*none.columns), DEFAULT_LOADED_AT).count() == 0
    tenure = spark.createDataFrame([("2020|ann", 1), ("|ann", 1)], "person_year string, years_of_service long")
    fact = compensation_fact(fresh, tenure.hint("merge"), "person_year")
    assert sorted(str(r.years_of_service) for r in fact.collect()) == ["1", "1", "None"]
    plan = compensation_fact(fresh, tenure.hint("merge"), "person_year")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # of the rows, and of the tenure


def test_delivered_lines_are_moved_once(spark):
    raw = spark.createDataFrame([line("2020", "ann", "10")] * 2 + [line("2020", "bob", "N/A"), line(None, None, "7")],
                                RAW_SCHEMA)
    lines = refresh.dealt_lines(raw, DEFAULT_LOADED_AT)
    # Good rows do not carry their raw values; malformed ones do, for quarantine.
    assert sorted((str(r.employee_name), r["__raw_salaries"]) for r in lines.collect()) == [
        ("None", None), ("ann", None), ("bob", "N/A")]
    tenure = spark.createDataFrame([("2020|ann", 1)], "person_year string, years_of_service long")
    fact = compensation_fact(lines, tenure.hint("merge"), "person_year")
    assert sorted(str(r.years_of_service) for r in fact.collect()) == ["1", "None", "None"]
    plan = compensation_fact(lines, tenure.hint("merge"), "person_year")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # of the rows, and of the tenure


def test_parts_are_written_where_their_rows_are(spark, tmp_path):
    tables = fact_refresh.PartedTables(spark, str(tmp_path), {"people": fact_refresh.TABLES["people"]})
    rows = spark.range(0, 30, 1, 3).selectExpr("cast(2020 + id % 2 as int) fiscal_year", "cast(id as string) employee_name")
    tables.replace("people", {2020, 2021}, rows)
    files = tables.read("people").groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), F.count_distinct(F.expr("cast(employee_name as int) div 10")).alias("tasks"))
    assert [(r.n, r.tasks) for r in files.collect()] == [(5, 1)] * 6
    assert tables.read("people", {2021}).count() == 15


def test_results_change_only_with_the_build(spark):
    """The digest of a small fact for the current build; both must be changed together."""
    names = ["Ann O'Neil-Smith", " 123 ", None, "ann o'neil-smith"]
    raw = spark.createDataFrame([line(y, n, p, " it/HR & x", "1,080.5") for n in names for y in ("2020", "2,021")
                                 for p in ("1,000.005", "-3")], RAW_SCHEMA)
    digest = fact_of(raw).select(F.md5(F.to_json(F.struct("*")).cast("binary")).alias("d")) \
        .agg(F.md5(F.array_join(F.array_sort(F.collect_list("d")), "").cast("binary"))).first()[0]
    assert (pc.BUILD, digest) == (1, "e134831ed7947374098ef8fb5c583d49")
