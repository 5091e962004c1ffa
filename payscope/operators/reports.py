"""Reports over the compensation fact and the raw landing table.

All grouping treats NULL as a group value of its own and ignores the year
basis unless stated, so fiscal and calendar rows add up together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.parsing import is_iso_timestamp_text, is_malformed_number
from payscope.functions.text import trim_spaces
from payscope.operators.joins import join_on_keys
from payscope.operators.quantiles import magnitude_bucket, rank_at_fraction, values_at_ranks
from payscope.schemas import GRAIN_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS

PAY_COMPONENTS = ("salaries", "overtime", "other_salaries")
#: Stands in for names that are not published.
WITHHELD_NAME = "WITHHELD"


def _ratio(numerator, denominator):
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.when(denominator != F.lit(0),
                  numerator.cast("double") / denominator.cast("double"))


def dedup_impact(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows removed by exact-row dedup versus a keep-one-per-grain-key rule.

    Both counts come from one grouped pass each; the three one-row results
    are combined with a union and a final aggregate, not a join.
    """
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    staged_rows = staged.agg(F.count(F.lit(1)).alias("staged_rows"))
    grain = (staged.select(*GRAIN_COLUMNS).distinct()
             .agg(F.count(F.lit(1)).alias("distinct_grain_keys")))
    combined = (raw_rows.unionByName(staged_rows, allowMissingColumns=True)
                .unionByName(grain, allowMissingColumns=True)
                .agg(F.max("raw_rows").cast("long").alias("raw_rows"),
                     F.max("staged_rows").cast("long").alias("staged_rows"),
                     F.max("distinct_grain_keys").cast("long").alias("distinct_grain_keys")))
    return combined.select(
        "raw_rows", "staged_rows", "distinct_grain_keys",
        (F.col("raw_rows") - F.col("staged_rows")).alias("removed_by_exact"),
        (F.col("raw_rows") - F.col("distinct_grain_keys")).alias("removed_by_grain"),
        F.when(F.col("raw_rows") > 0,
               (F.col("raw_rows") - F.col("distinct_grain_keys")).cast("double")
               / F.col("raw_rows").cast("double")).alias("grain_removed_share"))


def cleaned_duplicates(staged: DataFrame) -> DataFrame:
    """Staged rows that became identical only after cleaning (padding, case, commas)."""
    cols = [c for c in STAGED_COLUMNS if c != "loaded_at"]
    groups = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select(
        "fiscal_year", "year_type", "employee_name", "job_code", "department_code",
        "union_code", "salaries", "total_compensation_reported", "copies")


def repeated_keys(fact: DataFrame) -> DataFrame:
    """Surrogate keys shared by two or more fact rows."""
    return (fact.filter(F.col("compensation_pk").isNotNull())
            .groupBy("compensation_pk")
            .agg(F.max("fiscal_year").alias("fiscal_year"),
                 F.max("employee_name").alias("employee_name"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("total_compensation").alias("distinct_total_pay"))
            .filter(F.col("row_count") > 1)
            .select("compensation_pk", "fiscal_year", "employee_name", "row_count",
                    "distinct_total_pay"))


def flag_negative_pay(fact: DataFrame) -> DataFrame:
    """Every fact row, marked as a payroll correction when a pay component is negative."""
    names = F.array_compact(F.array(*[F.when(F.col(c) < 0, F.lit(c)) for c in PAY_COMPONENTS]))
    neg = None
    for c in PAY_COMPONENTS:
        term = F.col(c) < 0
        neg = term if neg is None else neg | term
    return fact.select("compensation_pk", "fiscal_year", "department", "employee_name",
                       *PAY_COMPONENTS, F.coalesce(neg, F.lit(False)).alias("is_correction"),
                       names.alias("negative_columns"))


def out_of_range_years(fact: DataFrame, low: int = 2013, high: int = 2030) -> DataFrame:
    y = F.col("fiscal_year")
    return (fact.filter(y.isNotNull() & ((y < low) | (y > high)))
            .select("compensation_pk", "fiscal_year", "year_type", "employee_name",
                    "department", "total_compensation"))


def pay_by_department_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("fiscal_year", "department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employee_name").alias("people"),
        F.sum("total_compensation").cast("decimal(26,2)").alias("total_pay"),
        F.sum("overtime").cast("decimal(24,2)").alias("total_overtime"),
        F.sum("total_benefits").cast("decimal(24,2)").alias("total_benefits"),
        (F.sum("total_compensation") / F.count(F.lit(1))).cast("decimal(18,2)").alias("avg_pay"))


def overtime_share_by_department(fact: DataFrame) -> DataFrame:
    sums = fact.groupBy("fiscal_year", "department").agg(
        F.sum("overtime").cast("decimal(24,2)").alias("total_overtime"),
        F.sum("total_compensation").cast("decimal(26,2)").alias("total_pay"))
    return sums.withColumn("overtime_share", _ratio(F.col("total_overtime"), F.col("total_pay")))


def benefit_ratio_by_org_group(fact: DataFrame) -> DataFrame:
    sums = fact.groupBy("fiscal_year", "organization_group").agg(
        F.sum("total_benefits").cast("decimal(24,2)").alias("total_benefits"),
        F.sum("total_compensation").cast("decimal(26,2)").alias("total_pay"))
    return sums.withColumn("benefit_ratio", _ratio(F.col("total_benefits"), F.col("total_pay")))


def _previous_year(value: str, entity: str) -> F.Column:
    """The value of the same entity one fiscal year earlier, NULL when absent.

    A range frame of exactly one year back; one row per (entity, year).
    """
    w = Window.partitionBy(entity).orderBy("fiscal_year").rangeBetween(-1, -1)
    return F.max(value).over(w)


def yoy_pay_change_by_job_family(fact: DataFrame) -> DataFrame:
    yearly = (fact.filter(F.col("fiscal_year").isNotNull())
              .groupBy("job_family", "fiscal_year")
              .agg(F.avg(F.col("total_compensation").cast("double")).alias("avg_pay")))
    yearly = yearly.withColumn("prev_avg_pay", _previous_year("avg_pay", "job_family"))
    change = F.when(F.col("prev_avg_pay") != 0,
                    F.lit(100.0) * (F.col("avg_pay") - F.col("prev_avg_pay")) / F.col("prev_avg_pay"))
    return yearly.withColumn("change_pct", change)


def pay_growth_per_person(fact: DataFrame) -> DataFrame:
    """Per person and fiscal year (fiscal basis only): pay and change from the year before.

    Pay is summed per (name, year) before the window, so even a name on very
    many rows contributes one row per year to its window partition.
    """
    yearly = (fact.filter((F.col("year_type") == "FISCAL") & F.col("employee_name").isNotNull()
                          & F.col("fiscal_year").isNotNull())
              .groupBy("employee_name", "fiscal_year")
              .agg(F.sum("total_compensation").cast("decimal(26,2)").alias("year_pay")))
    yearly = yearly.withColumn("prev_year_pay",
                               _previous_year("year_pay", "employee_name").cast("decimal(26,2)"))
    growth = F.when(F.col("prev_year_pay") != 0,
                    F.lit(100.0) * (F.col("year_pay") - F.col("prev_year_pay")).cast("double")
                    / F.col("prev_year_pay").cast("double"))
    return yearly.withColumn("growth_pct", growth)


def top_earners_by_department(fact: DataFrame, top: int = 10) -> DataFrame:
    """Rows ranked within (year, department) by pay, ties at the cut kept.

    Rows are first counted per step of pay, about 1% wide, which tells the
    steps that hold a group's top rows. Only rows in these are sorted, so the
    fact is never sorted as a whole. ``rank`` with a ``<= top`` filter then lets
    Spark insert a per-partition group limit before the shuffle.
    """
    group = ["fiscal_year", "department"]
    rows = fact.select(*group, "employee_name", "job_title", "total_compensation",
                       magnitude_bucket(F.col("total_compensation")).alias("__step"))
    above = Window.partitionBy(*group).orderBy(F.desc("__step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = (rows.groupBy(*group, "__step").agg(F.count(F.lit(1)).alias("__n"))
             .withColumn("__above", F.coalesce(F.sum("__n").over(above), F.lit(0)))
             .filter(F.col("__above") < top).select(*group, "__step"))
    # At most ``top`` steps per department and year.
    near_top = join_on_keys(rows, F.broadcast(steps), [*group, "__step"])
    w = Window.partitionBy(*group).orderBy(F.desc("total_compensation"))
    ranked = near_top.withColumn("pay_rank", F.rank().over(w))
    return ranked.filter(F.col("pay_rank") <= top).select(
        "fiscal_year", "department", F.col("pay_rank").cast("int"), "employee_name",
        "job_title", "total_compensation")


def tenure_bracket_distribution(fact: DataFrame) -> DataFrame:
    return fact.groupBy("fiscal_year", "tenure_bracket").agg(
        F.count_distinct("employee_name").alias("people"),
        F.count(F.lit(1)).alias("rows"))


def multi_position_employees(fact: DataFrame) -> DataFrame:
    """People with two or more distinct (department, job title) pairs in one year and basis.

    Nearly every row is a position of its own, so counting before the shuffle
    would fill each task's memory without making the rows fewer. They are dealt
    by position first, which also spreads the many rows of withheld names. Both
    times they are dealt to all partitions, since merged ones would hold too many groups.
    """
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    person = ["fiscal_year", "year_type", "employee_name"]
    position = [*person, "department", "job_title"]
    per_position = (fact.filter(F.col("employee_name").isNotNull() & F.col("fiscal_year").isNotNull())
                    .select(*position, "total_compensation").repartition(parts, *position)
                    .groupBy(*position)
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("total_compensation").alias("pay")))
    per_person = per_position.repartition(parts, *person).groupBy(*person).agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("n").cast("long").alias("rows"),
        F.sum("pay").cast("decimal(26,2)").alias("total_pay"))
    return per_person.filter(F.col("positions") >= 2)


def negative_pay_by_department(fact: DataFrame) -> DataFrame:
    neg_any = None
    neg_sum = None
    for c in PAY_COMPONENTS:
        cond = F.col(c) < 0
        part = F.least(F.col(c), F.lit(0).cast("decimal(14,2)"))
        neg_any = cond if neg_any is None else neg_any | cond
        neg_sum = part if neg_sum is None else neg_sum + part
    out = fact.groupBy("fiscal_year", "department").agg(
        F.count_if(neg_any).alias("correction_rows"),
        F.sum(neg_sum).cast("decimal(24,2)").alias("negative_amount"))
    return out.filter(F.col("correction_rows") > 0)


QUANTILES = (("p10", "0.1"), ("p25", "0.25"), ("p50", "0.5"), ("p75", "0.75"), ("p90", "0.9"))


def pay_quantiles_by_job_family(fact: DataFrame) -> DataFrame:
    """Discrete pay quantiles (value at position ceil(q n)) per year and job family."""
    keys = ["fiscal_year", "job_family"]
    q = values_at_ranks(fact, keys, "total_compensation",
                        {name: rank_at_fraction(p) for name, p in QUANTILES}, count_name="rows")
    return q.select(*keys, F.col("rows").cast("long"),
                    *[F.col(name).cast("decimal(16,2)") for name, _ in QUANTILES])


def headcount_by_employment_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy("fiscal_year", "year_type", "employment_type").agg(
        F.count_distinct("employee_name").alias("people"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("hours").cast("decimal(22,2)").alias("hours"))


def k_anonymous_rollup(fact: DataFrame, k: int = 5) -> DataFrame:
    """Publish pay per job family; roll groups under ``k`` people up a level instead of dropping.

    Level 1 is (year, organization group, job family); level 2 pools a year and
    organization group's unpublished level-1 rows; level 3 pools a year's rows
    unpublished at both levels. People are distinct names over the pooled rows,
    so the fact is first reduced to one row per (group, name).
    """
    l1_keys = ["fiscal_year", "organization_group", "job_family"]
    per_name = (fact.groupBy(*l1_keys, "employee_name")
                .agg(F.sum("total_compensation").alias("pay")))
    l1 = per_name.groupBy(*l1_keys).agg(F.count("employee_name").alias("people"),
                                        F.sum("pay").alias("total_pay"))
    l1 = l1.withColumn("published", F.col("people") >= k)
    tagged = join_on_keys(per_name, l1.select(*l1_keys, "published"), l1_keys)
    rest1 = tagged.filter(~F.col("published"))
    l2_keys = ["fiscal_year", "organization_group"]
    per_name2 = rest1.groupBy(*l2_keys, "employee_name").agg(F.sum("pay").alias("pay"))
    l2 = per_name2.groupBy(*l2_keys).agg(F.count("employee_name").alias("people"),
                                         F.sum("pay").alias("total_pay"))
    l2 = l2.withColumn("published", F.col("people") >= k)
    tagged2 = join_on_keys(per_name2, l2.select(*l2_keys, "published"), l2_keys)
    rest2 = tagged2.filter(~F.col("published"))
    per_name3 = rest2.groupBy("fiscal_year", "employee_name").agg(F.sum("pay").alias("pay"))
    l3 = per_name3.groupBy("fiscal_year").agg(F.count("employee_name").alias("people"),
                                              F.sum("pay").alias("total_pay"))
    l3 = l3.withColumn("published", F.col("people") >= k)

    def out(df, org, fam, level):
        return df.filter("published").select(
            "fiscal_year", org.alias("organization_group"), fam.alias("job_family"),
            F.lit(level).cast("int").alias("level"), F.col("people").cast("long"),
            F.col("total_pay").cast("decimal(26,2)").alias("total_pay"))

    none = F.lit(None).cast("string")
    return (out(l1, F.col("organization_group"), F.col("job_family"), 1)
            .unionByName(out(l2, F.col("organization_group"), none, 2))
            .unionByName(out(l3, none, none, 3)))


# Per raw column: how malformed values are recognised.
_PROFILE_RULES = {
    "year": lambda c: is_malformed_number(c, integer_only=True),
    **{name: (lambda c: is_malformed_number(c, max_integer_digits=12))
       for name in ("salaries", "overtime", "other_salaries", "total_salary", "retirement",
                    "health_and_dental", "other_benefits", "total_benefits",
                    "total_compensation")},
    "hours": lambda c: is_malformed_number(c, max_integer_digits=10),
    "data_as_of": lambda c: c.isNotNull() & ~is_iso_timestamp_text(c),
    "data_loaded_at": lambda c: c.isNotNull() & ~is_iso_timestamp_text(c),
}


def profile_raw_columns(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, distinct values and malformed values.

    The table is unpivoted to (column, value) and counted per distinct value
    first (map-side combine), so every check runs once per distinct value and
    exact distinct counts need no per-column distinct aggregate.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    long = raw.select(F.inline(pairs))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A NULL seen zero times in each column keeps the columns of an empty table in the report.
    none = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"))
                     for c in columns])
    per_value = per_value.unionByName(raw.sparkSession.range(1).select(
        F.inline(none), F.lit(0).cast("long").alias("n")))
    v = F.col("value")
    malformed = F.lit(False)
    for name, rule in _PROFILE_RULES.items():
        if name in columns:
            malformed = F.when(F.col("column_name") == name, rule(v)).otherwise(malformed)
    blank = v.isNotNull() & (trim_spaces(v) == "")
    per_value = per_value.select(
        "column_name", "n", v.isNull().alias("is_null"), blank.alias("is_blank"),
        F.coalesce(malformed, F.lit(False)).alias("is_malformed"))
    zero = F.lit(0).cast("long")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(zero)).cast("long").alias("null_count"),
        F.sum(F.when(F.col("is_blank"), F.col("n")).otherwise(zero)).cast("long").alias("blank_count"),
        F.count_if(~F.col("is_null")).cast("long").alias("distinct_count"),
        F.sum(F.when(F.col("is_malformed"), F.col("n")).otherwise(zero)).cast("long")
        .alias("malformed_count"))


def approx_distinct_people_by_group(fact: DataFrame) -> DataFrame:
    """Distinct names per aggregate group, for previews of small-group suppression.

    The estimate must be exact for small groups (5% of 8 people is under one
    person), which Spark's dense HyperLogLog++ cannot promise, and with a few
    thousand groups one sketch per group per task outweighs the distinct
    (group, name) pairs. So the count is exact: names are reduced map-side to
    distinct pairs and counted per group.
    """
    keys = ["fiscal_year", "organization_group", "job_family"]
    pairs = fact.groupBy(*keys, "employee_name").agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy(*keys).agg(
        F.count("employee_name").cast("double").alias("est_people"),
        F.sum("__n").cast("long").alias("rows"))


def approx_median_pay_by_group(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style sketch median; rank error at most n / accuracy."""
    return fact.groupBy("fiscal_year", "organization_group", "job_family").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("total_compensation", 0.5, accuracy).cast("decimal(16,2)")
        .alias("approx_median_pay"))


def restated_lines(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """Grain keys whose later delivery restates the recorded pay lines.

    A line of the later delivery whose reported total is also recorded under
    its key is a re-send; each one settles one recorded line. What remains on
    both sides is restated: ``lines_before`` recorded lines against
    ``lines_after`` new ones, with their summed totals and newest publication
    stamps. ``delta`` is NULL where these counts differ, since it is then open
    which recorded lines still hold. Lines without a readable total cannot be
    compared, and withheld or missing names may stand for several people, so
    both are left out.
    """
    def lines(staged: DataFrame, before: int) -> DataFrame:
        named = staged.filter((F.col("employee_name") != WITHHELD_NAME)
                              & F.col("total_compensation_reported").isNotNull())
        return named.select(*GRAIN_COLUMNS, F.col("total_compensation_reported").alias("total"),
                            F.lit(before).alias("before"), "source_data_as_of")

    def newest(before: int) -> Column:
        return F.max(F.when(F.col("before") == before, F.col("source_data_as_of")))

    surplus = F.sum(2 * F.col("before") - 1)  # recorded lines less delivered ones
    per_total = (lines(records, 1).unionByName(lines(amendments, 0))
                 .groupBy(*GRAIN_COLUMNS, "total")
                 .agg(F.greatest(surplus, F.lit(0)).alias("old"), F.greatest(-surplus, F.lit(0)).alias("new"),
                      newest(1).alias("as_of_before"), newest(0).alias("as_of_after")))
    per_key = per_total.filter("old + new > 0").groupBy(*GRAIN_COLUMNS).agg(
        F.sum("old").alias("lines_before"), F.sum("new").alias("lines_after"),
        F.sum(F.col("total") * F.col("old")).cast("decimal(24,2)").alias("total_before"),
        F.sum(F.col("total") * F.col("new")).cast("decimal(24,2)").alias("total_after"),
        F.max(F.when(F.col("old") > 0, F.col("as_of_before"))).alias("as_of_before"),
        F.max(F.when(F.col("new") > 0, F.col("as_of_after"))).alias("as_of_after"))
    delta = F.when(F.col("lines_before") == F.col("lines_after"), F.col("total_after") - F.col("total_before"))
    return per_key.filter((F.col("lines_before") > 0) & (F.col("lines_after") > 0)).select(
        *GRAIN_COLUMNS, "lines_before", "lines_after", "total_before", "total_after",
        delta.cast("decimal(25,2)").alias("delta"), "as_of_before", "as_of_after")
