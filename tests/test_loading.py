"""CSV landing and the delivery ledger on small made-up deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.schemas import RAW_COLUMNS, RAW_SCHEMA
from payscope.sources.csv import load_csv
from payscope.sources.landing import land_deliveries, land_delivery
from payscope.sources.tables import MissingColumnsError


def write_csv(path, header, rows):
    lines = [",".join(header)]
    for row in rows:
        lines.append(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row))
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def made_up_row(i):
    # Made-up payroll values with padding, commas, quotes and accents.
    values = {c: f"{c}-{i}" for c in RAW_COLUMNS}
    values.update({"year": "2,019", "employee_name": f' O"Neil José {i} ', "salaries": "1,234.50",
                   "hours": None, "department": "", "job": "$1,250.00"})
    return values


def test_csv_keeps_text_and_matches_header_by_name(spark, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    header = list(reversed(RAW_COLUMNS))  # delivered in another column order
    rows = [[made_up_row(i)[c] for c in header] for i in range(3)]
    write_csv(folder / "part1.csv", header, rows)
    df = load_csv(spark, str(folder))
    assert df.columns == list(RAW_COLUMNS)
    got = sorted(df.collect(), key=lambda r: r["employee_name"])
    assert got[0]["employee_name"] == ' O"Neil José 0 '
    assert got[0]["year"] == "2,019" and got[0]["salaries"] == "1,234.50"
    assert got[0]["hours"] is None and got[0]["department"] is None
    assert got[0]["job"] == "$1,250.00"


def test_csv_is_read_in_splits_unless_a_field_spans_lines(spark, tmp_path):
    rows = [[made_up_row(i)[c] for c in RAW_COLUMNS] for i in range(50)]
    spanning = [*rows, ["two\nlines", *rows[0][1:]], ["three\r\n\n,lines", *rows[0][1:]]]
    splits = {}
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        for name, own in (("plain", rows), ("spanning", spanning)):
            (tmp_path / name).mkdir()
            write_csv(tmp_path / name / "part1.csv", list(RAW_COLUMNS), own)
            df = load_csv(spark, str(tmp_path / name))
            splits[name] = df.rdd.getNumPartitions()
            assert sorted(map(repr, map(tuple, df.collect()))) == sorted(
                repr(tuple(v or None for v in row)) for row in own)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert splits["plain"] > 1 and splits["spanning"] == 1


def test_csv_missing_required_column_fails(spark, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    header = [c for c in RAW_COLUMNS if c != "hours"]
    write_csv(folder / "part1.csv", header, [[made_up_row(0)[c] or "" for c in header]])
    with pytest.raises(MissingColumnsError):
        load_csv(spark, str(folder))


def test_csv_file_with_a_different_header_fails(spark, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    write_csv(folder / "a.csv", list(RAW_COLUMNS), [[made_up_row(0)[c] for c in RAW_COLUMNS]])
    other = list(reversed(RAW_COLUMNS))
    write_csv(folder / "b.csv", other, [[made_up_row(1)[c] for c in other]])
    with pytest.raises(Exception):
        load_csv(spark, str(folder)).collect()


def test_ledger_loads_each_delivery_once(spark, tmp_path):
    landing, ledger = str(tmp_path / "landing"), str(tmp_path / "ledger")
    first = spark.createDataFrame([tuple(made_up_row(i)[c] for c in RAW_COLUMNS) for i in range(3)],
                                  RAW_SCHEMA)
    dup = first.union(first.limit(1))  # a copy inside the delivery is kept
    second = spark.createDataFrame([tuple(made_up_row(9)[c] for c in RAW_COLUMNS)], RAW_SCHEMA)
    deliveries = [("records", 1, dup), ("amendments", 2, second)]
    out = land_deliveries(spark, deliveries, landing, ledger)
    assert out.count() == 5
    again = land_deliveries(spark, deliveries, landing, ledger)
    assert again.count() == 5
    assert not land_delivery(spark, second, "amendments", 2, landing, ledger)
    counts = {r["source_name"]: r["count"] for r in out.groupBy("source_name").count().collect()}
    assert counts == {"records": 4, "amendments": 1}


def test_retry_after_a_partial_load_leaves_one_copy(spark, tmp_path):
    from payscope.sources.files import overwrite_partitions
    from payscope.sources.landing import stamp_source_version
    landing, ledger = str(tmp_path / "landing"), str(tmp_path / "ledger")
    rows = spark.createDataFrame([tuple(made_up_row(i)[c] for c in RAW_COLUMNS) for i in range(4)],
                                 RAW_SCHEMA)
    # A run that wrote part of the delivery and died before recording it.
    overwrite_partitions(stamp_source_version(rows.limit(2), "records", 1), landing,
                         ["source_name", "load_version"])
    out = land_deliveries(spark, [("records", 1, rows)], landing, ledger)
    assert out.count() == 4
    assert out.filter(F.col("load_version") == 1).count() == 4
