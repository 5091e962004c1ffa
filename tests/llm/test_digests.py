"""Exact copies on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import os

import duckdb
import pytest

from payscope.llm import digests
from tests.compare import duck_rows, spark_rows

COLUMNS = "doc_id long, text string, keep_id string, kept int"


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts; "İ" and "É" have lower-case forms that must not count.
    texts = ["Same text", "same TEXT", "same text ", None, "", "", "É", "é", "İ", "i̇", "x" * 100_000, "X" * 100_000]
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts * 2)], COLUMNS)


def test_matches_sql(spark, docs):
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toArrow())
    found = digests.deduplicate(docs, digests.new_index(spark))
    assert spark_rows(found) == duck_rows(con, digests.EXACT_COPIES_SQL)


def test_matches_sql_on_stored_documents(spark, odd, sf01):
    for root in (odd, sf01):
        con = duckdb.connect()
        path = os.path.join(root, "documents.parquet")
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
        found = digests.deduplicate(spark.read.parquet(path), digests.new_index(spark))
        assert spark_rows(found) == duck_rows(con, digests.EXACT_COPIES_SQL)


def test_later_deliveries_lose_to_the_index(spark, docs):
    index = digests.new_index(spark)
    first = digests.deduplicate(docs.where("doc_id < 12"), index)
    kept = {r.text_sha256: r.doc_id for r in first.where("kept").collect()}
    later = docs.where("doc_id >= 12").unionByName(
        spark.createDataFrame([(99, "only here", "", 0)], COLUMNS))
    found = digests.deduplicate(later, index).collect()
    assert [r.doc_id for r in found if r.kept] == [99]
    assert all(r.keep_id == kept[r.text_sha256] for r in found if r.doc_id != 99)
    assert index.read().count() == len(kept) + 1
    # The same delivery once more, as after a failure: the same decisions and no new entries.
    assert sorted(digests.deduplicate(later, index).collect()) == sorted(found)
    reopened = digests.DigestIndex(spark, index.path, index.buckets)
    assert reopened.read().count() == len(kept) + 1


def test_rows_without_ids_and_empty_tables(spark, docs):
    rows = [(None, "a", "", 0), (3, "A", "", 0), (3, "a", "", 0), (None, "b", "", 0), (None, "b", "", 0)]
    found = digests.deduplicate(spark.createDataFrame(rows, COLUMNS), digests.new_index(spark))
    assert sorted(map(str, ((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()))) == sorted(
        map(str, [(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (None, None, 2, True), (None, None, 2, True)]))
    assert digests.deduplicate(docs.limit(0), digests.new_index(spark)).count() == 0
