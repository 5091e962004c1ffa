"""Exact order statistics against sorting in Python, on skewed made-up groups."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from payscope.operators.quantiles import (exact_median, global_value_at_rank, lower_middle,
                                          rank_at_fraction, upper_middle, values_at_ranks)

FRACTIONS = ("0.1", "0.25", "0.5", "0.9", "0.95", "0.99")


def make_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    # A hot group with a third of the rows, repeats, negatives and a wide range.
    for _ in range(6000):
        rows.append(("hot", Decimal(rng.choice([-5, 0, 1, 1, 2]) * rng.randint(1, 10**6)) / 100))
    for g in range(40):
        for _ in range(rng.randint(1, 300)):
            rows.append((f"g{g}", Decimal(rng.randint(-10**4, 10**9)) / 100))
    rows.append((None, Decimal("3.00")))
    rows.append((None, Decimal("1.00")))
    rows.append(("nulls", None))
    return rows


def test_group_ranks_match_sorting(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "g string, v decimal(16,2)")
    rules = {f"q{f}": rank_at_fraction(f) for f in FRACTIONS}
    rules.update({"lo": lower_middle, "hi": upper_middle})
    got = {r["g"]: r for r in values_at_ranks(df, ["g"], "v", rules, count_name="n").collect()}
    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        assert got[g]["n"] == n
        for f in FRACTIONS:
            pos = math.ceil(Decimal(f) * n)
            assert got[g][f"q{f}"] == values[max(pos, 1) - 1]
        assert got[g]["lo"] == values[(n + 1) // 2 - 1] and got[g]["hi"] == values[n // 2]
    med = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    assert med[None] == Decimal("2.000")


def test_global_rank_matches_sorting(spark):
    rows = make_rows(11)
    df = spark.createDataFrame(rows, "g string, v decimal(16,2)")
    values = sorted(v for _, v in rows if v is not None)
    for f in FRACTIONS:
        got = global_value_at_rank(df, "v", rank_at_fraction(f)).collect()
        assert len(got) == 1
        assert got[0]["v"] == values[math.ceil(Decimal(f) * len(values)) - 1]
