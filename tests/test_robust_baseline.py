"""Iterative export baseline against a plain-Python fixpoint."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from payscope.operators.monitoring import robust_export_baseline
from payscope.plans import log_reference_sql as ref
from payscope.plans import monitoring as pm
from tests.compare import duck


def python_rounds(values: list) -> tuple[list, float | None, float | None, int]:
    flagged = [False] * len(values)
    rounds = 0
    mean = sd = None
    while True:
        rounds += 1
        pool = [v for v, f in zip(values, flagged) if v is not None and not f]
        mean = statistics.fmean(pool) if pool else None
        sd = statistics.stdev(pool) if len(pool) >= 2 else None
        if sd is None:
            break
        new = [v is not None and not f and v > mean + 3 * sd for v, f in zip(values, flagged)]
        if not any(new):
            break
        flagged = [a or b for a, b in zip(flagged, new)]
    return flagged, mean, sd, rounds


def check(rows_by_key: dict, got_rows) -> None:
    by_user: dict = {}
    for key, value in rows_by_key.items():
        by_user.setdefault(key[0], []).append((key, value))
    want = {}
    for items in by_user.values():
        flagged, mean, sd, rounds = python_rounds([v for _, v in items])
        for (key, _), f in zip(items, flagged):
            want[key] = (f, mean, sd, rounds)
    assert len(got_rows) == len(want)
    for r in got_rows:
        f, mean, sd, rounds = want[(r["user_name"], r["role_name"], r["query_date"])]
        assert r["flagged"] == f and r["rounds"] == rounds
        for got, exp in ((r["baseline_mean"], mean), (r["baseline_stddev"], sd)):
            assert (got is None and exp is None) or math.isclose(got, exp, rel_tol=1e-9, abs_tol=1e-9)


def test_matches_python_fixpoint(spark, sf01):
    rows = duck(sf01).execute(ref.DAILY_USER_VOLUME_SQL).fetchall()
    expected_input = {(r[0], r[1], r[2]): r[4] for r in rows}
    got = pm.robust_export_baseline_job(spark, sf01).collect()
    check(expected_input, got)


def test_small_cases(spark):
    day = dt.date(2026, 12, 1)
    # Made-up daily volumes: a user with one day, one with NULL volumes, a flat
    # user, and a user whose two spikes are removed in successive rounds.
    data = [("solo", "R", day, 1, 5, 1)]
    data += [("nulls", "R", day + dt.timedelta(days=i), 1, None, 1) for i in range(3)]
    data += [("flat", "R", day + dt.timedelta(days=i), 1, 10, 1) for i in range(8)]
    spikes = [100] * 20 + [100000, 400]
    data += [("spiky", "R", day + dt.timedelta(days=i), 1, v, 1) for i, v in enumerate(spikes)]
    df = spark.createDataFrame(data, "user_name string, role_name string, query_date date, "
                                     "query_count long, rows_extracted long, bytes_scanned long")
    got = robust_export_baseline(df).collect()
    check({(u, r, d): v for u, r, d, _, v, _ in data}, got)
    spiky = {r["rows_extracted"]: r["flagged"] for r in got if r["user_name"] == "spiky"}
    assert spiky[100000] and spiky[400] and not spiky[100]
