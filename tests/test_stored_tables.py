"""Stored tables are replaced by new versions that readers in use never notice."""

from __future__ import annotations

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from payscope.plans import compensation as pc
from payscope.sources.publish import publish_table, published_version


@pytest.fixture()
def path(spark) -> str:
    return f"{spark.conf.get('payscope.output.dir')}/{uuid.uuid4().hex}"


def test_a_result_stays_readable_after_a_rebuild(spark, path):
    old = publish_table(spark.range(5), path)
    new = publish_table(spark.range(9), path)
    assert (old.count(), new.count()) == (5, 9)
    assert spark.read.parquet(published_version(spark, path)).count() == 9


def test_builds_at_the_same_time_both_succeed(spark, path):
    counts = []
    builds = [threading.Thread(target=lambda n=n: counts.append(
        publish_table(spark.range(n).withColumn("k", F.col("id") % 3), path, ["k"]).count()))
        for n in (40, 50)]
    for b in builds:
        b.start()
    for b in builds:
        b.join()
    assert sorted(counts) == [40, 50]


def test_a_failed_build_leaves_the_table_as_it_was(spark, path):
    publish_table(spark.range(5), path, tag="a")
    with pytest.raises(Exception, match="broken"):
        publish_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(
            F.raise_error(F.lit("broken")).cast("long")).alias("id")), path, tag="b")
    assert spark.read.parquet(published_version(spark, path, "a")).count() == 5
    assert published_version(spark, path, "b") is None


def test_facts_kept_while_the_marts_are_refreshed(spark, sf001):
    kept = pc.build_compensation_fact(spark, sf001)
    report = pc.pay_by_department_year_job(spark, sf001)
    pc.build_compensation_marts(spark, sf001)
    assert kept.count() > 0
    assert report.count() > 0


def test_strict_refresh_raises_on_failing_tests(spark, sf001):
    with pytest.raises(pc.QualityGateError, match="fct_total_reconciles"):
        pc.refresh_compensation_marts(spark, sf001)
