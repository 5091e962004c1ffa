"""Exact order statistics per group, without holding a group in memory.

Spark's ``percentile``/``median`` aggregates keep every distinct value of a
group in one in-memory buffer. Here values are first counted per (group,
value) with map-side combine, then a running count over the group's sorted
distinct values finds the requested ranks. Sorting is spillable, and a hot
group only ships one row per distinct value.

Ranks are 1-based positions in the group's values sorted ascending, repeats
included. Helpers build the usual rank rules:

- :func:`rank_at_fraction` -- position ``ceil(q * n)`` (a discrete percentile);
- :func:`lower_middle` / :func:`upper_middle` -- the two middle positions, whose
  values average to the median.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.joins import join_on_keys

RankRule = Callable[[Column], Column]


def rank_at_fraction(q: float | str | Fraction) -> RankRule:
    """Position ``ceil(q * n)``, computed exactly (no floating error)."""
    frac = Fraction(str(q)) if not isinstance(q, Fraction) else q
    num, den = frac.numerator, frac.denominator

    def rule(n: Column) -> Column:
        r = (n * F.lit(num) + F.lit(den - 1)) / F.lit(den)
        return F.greatest(F.floor(r), F.lit(1)).cast("long")
    return rule


def lower_middle(n: Column) -> Column:
    return F.floor((n + F.lit(1)) / F.lit(2)).cast("long")


def upper_middle(n: Column) -> Column:
    return (F.floor(n / F.lit(2)) + F.lit(1)).cast("long")


def _locate(per_value: DataFrame, keys: list[str], value: str, ranks: Mapping[str, RankRule],
            per_octave: int) -> DataFrame:
    """(group, rank name, bucket, rows before the bucket, rank) for every requested rank.

    Buckets are order-preserving ranges of values, so per-bucket counts and a
    running sum over a group's buckets (a few thousand rows at most) tell which
    bucket holds each rank.
    """
    per_bucket = per_value.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    bw = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    per_bucket = (per_bucket.withColumn("__bcum", F.sum("__bc").over(bw))
                  .withColumn("__n", F.sum("__bc").over(Window.partitionBy(*keys))))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), rule(F.col("__n")).alias("rank"))
                       for name, rule in ranks.items()])
    targets = per_bucket.select(*keys, "__b", "__bc", "__bcum", "__n", F.inline(wanted))
    hit = (F.col("__bcum") - F.col("__bc") < F.col("rank")) & (F.col("rank") <= F.col("__bcum"))
    return targets.filter(hit).select(*keys, "__b", "name", "rank", "__n",
                                      (F.col("__bcum") - F.col("__bc")).alias("__before"))


def values_at_ranks(df: DataFrame, keys: Sequence[str], value: str,
                    ranks: Mapping[str, RankRule], count_name: str | None = None,
                    per_octave: int = 64) -> DataFrame:
    """One row per group: the value at each requested rank.

    NULL values are ignored; NULL keys form groups of their own. The group size
    ``n`` (non-null values) is returned as ``count_name`` when given.

    Two levels keep a large group from landing in one task: rows are counted
    per (group, value) map-side, values fall into order-preserving magnitude
    buckets, exact per-bucket counts locate the bucket of each rank, and only
    those buckets' distinct values are sorted -- in tasks partitioned by
    (group, bucket).
    """
    keys = list(keys)
    per_value = (df.filter(F.col(value).isNotNull())
                 .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
                 .withColumn("__b", magnitude_bucket(F.col(value), per_octave)))
    targets = _locate(per_value, keys, value, ranks, per_octave)
    # Only the distinct values of buckets that hold a requested rank.
    inside = join_on_keys(per_value, targets, keys + ["__b"])
    vw = Window.partitionBy(*keys, "__b", "name").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("__cum", F.col("__before") + F.sum("__c").over(vw))
    found = inside.filter((F.col("__cum") - F.col("__c") < F.col("rank"))
                          & (F.col("rank") <= F.col("__cum")))
    aggs = [F.max(F.when(F.col("name") == F.lit(name), F.col(value))).alias(name)
            for name in ranks]
    if count_name:
        aggs.append(F.max("__n").alias(count_name))
    return found.groupBy(*keys).agg(*aggs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 scale: int = 3, precision: int = 17) -> DataFrame:
    """Group median; the mean of the two middle values for an even count."""
    mids = values_at_ranks(df, keys, value, {"__lo": lower_middle, "__hi": upper_middle})
    median = ((F.col("__lo") + F.col("__hi")) / F.lit(2)).cast(f"decimal({precision},{scale})")
    return mids.select(*keys, median.alias(name))


def magnitude_bucket(v: Column, per_octave: int = 64) -> Column:
    """An order-preserving bucket of a number: sign and ``per_octave`` steps per doubling.

    Buckets are about 1% wide relative to the value, so a range of values
    never lands in one bucket unless the values are close together.
    """
    mag = F.floor(F.log2(F.abs(v).cast("double") + F.lit(1.0)) * F.lit(per_octave))
    return (F.signum(v.cast("double")) * (mag + F.lit(1))).cast("long")


def global_value_at_rank(df: DataFrame, value: str, rule: RankRule,
                         per_octave: int = 64) -> DataFrame:
    """The value at one rank over a whole table, as a frame ``(n, value)`` of at most one row.

    A global order statistic cannot use a window over the table (it would run
    in one task). Values are counted per (magnitude bucket, value) map-side;
    exact per-bucket counts locate the bucket holding the rank; only that
    bucket's distinct values are sorted.
    """
    vals = df.filter(F.col(value).isNotNull()).select(F.col(value).alias("__v"))
    per_value = (vals.withColumn("__b", magnitude_bucket(F.col("__v"), per_octave))
                 .groupBy("__b", "__v").agg(F.count(F.lit(1)).alias("__c")))
    per_bucket = per_value.groupBy("__b").agg(F.sum("__c").alias("__bc"))
    # Bucket ids are bounded (at most about 2 x 64 x 64 for 64-bit values), so this
    # running sum over all buckets is a small single-partition window.
    bw = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bucket_cum = (per_bucket.withColumn("__bcum", F.sum("__bc").over(bw))
                  .withColumn("__n", F.sum("__bc").over(whole)))
    bucket_cum = bucket_cum.withColumn("__r", rule(F.col("__n")))
    target = bucket_cum.filter((F.col("__bcum") - F.col("__bc") < F.col("__r"))
                               & (F.col("__r") <= F.col("__bcum")))
    target = target.select("__b", (F.col("__bcum") - F.col("__bc")).alias("__before"), "__r", "__n")
    # ``target`` has at most one row.
    inside = per_value.join(F.broadcast(target), "__b")
    vw = Window.partitionBy("__b").orderBy("__v").rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
    inside = inside.withColumn("__cum", F.col("__before") + F.sum("__c").over(vw))
    hit = inside.filter((F.col("__cum") - F.col("__c") < F.col("__r"))
                        & (F.col("__r") <= F.col("__cum")))
    return hit.select(F.col("__n").alias("n"), F.col("__v").alias(value))
