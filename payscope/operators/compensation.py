"""The compensation model: tenure, fact table and published aggregate.

raw --dedup/stage--> staging --group by name--> tenure
staging + tenure --left join on name--> fact --group--> aggregate (k-suppressed)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.keys import surrogate_key
from payscope.functions.scoring import tenure_bracket, total_pay
from payscope.operators.joins import join_on_keys
from payscope.operators.quantiles import exact_median
from payscope.operators.staging import drop_null_keys
from payscope.schemas import AGGREGATE_KEYS, FACT_COLUMNS, GRAIN_COLUMNS


def employee_tenure(staged: DataFrame, entity: str = "employee_name",
                    period: str = "fiscal_year") -> DataFrame:
    """Per non-null name: first and latest year seen and the number of distinct years.

    Gaps do not count and namesakes merge; a name whose years are all NULL gets
    NULL years and 0 years of service. The distinct count is planned as an
    aggregate over (name, year) first, so a name on many rows (a placeholder
    such as WITHHELD) is reduced map-side before the shuffle.
    """
    return (drop_null_keys(staged, entity)
            .groupBy(entity)
            .agg(F.min(period).cast("int").alias("first_year_seen"),
                 F.max(period).cast("int").alias("latest_year_seen"),
                 F.count_distinct(period).cast("long").alias("years_of_service")))


def person_year(unnamed: str) -> Column:
    """A text for each person and year; rows without a name get one each, from the column ``unnamed``."""
    return F.concat(F.coalesce(F.col("fiscal_year").cast("string"), F.lit("")), F.coalesce(
        F.concat(F.lit("|"), F.col("employee_name")), F.concat(F.lit("-"), F.hex(unnamed)))).alias("person_year")


def attach_tenure(staged: DataFrame, tenure: DataFrame,
                  entity: str = "employee_name") -> DataFrame:
    """Many-to-one left join on the exact name; NULL names keep NULL tenure.

    Tenure grows with the number of people, so no broadcast is forced: adaptive
    execution broadcasts it when its measured size allows and splits a skewed
    name partition otherwise.
    """
    t = tenure.select(F.col(entity).alias("__tenure_name"), "years_of_service")
    return staged.join(t, staged[entity] == t["__tenure_name"], "left").drop("__tenure_name")


def compensation_fact(staged: DataFrame, tenure: DataFrame, entity: str = "employee_name") -> DataFrame:
    """The row-level fact: one row per staged row, 24 columns.

    ``total_compensation`` is salaries + overtime + other salaries (benefits
    excluded); the surrogate key hashes the grain columns before the codes are
    projected away. The key is not unique and rows are never deduplicated on it.
    ``entity`` is the column on which ``tenure`` has one row each.
    """
    joined = attach_tenure(staged, tenure, entity)
    return joined.select(
        surrogate_key(*GRAIN_COLUMNS).alias("compensation_pk"),
        "fiscal_year", "year_type", "organization_group", "department", "job_family",
        "job_title", "union_name", "employee_name", "employment_type",
        "salaries", "overtime", "other_salaries",
        total_pay(F.col("salaries"), F.col("overtime"), F.col("other_salaries"))
        .alias("total_compensation"),
        "retirement", "health_and_dental", "other_benefits", "total_benefits",
        "total_compensation_reported", "hours",
        "years_of_service",
        tenure_bracket(F.col("years_of_service")).alias("tenure_bracket"),
        "source_data_as_of", "loaded_at",
    ).select(*FACT_COLUMNS)


def pay_summary(fact: DataFrame, keys: Sequence[str] = AGGREGATE_KEYS,
                entity: str = "employee_name", value: str = "total_compensation") -> DataFrame:
    """Per group: distinct people, and sum, mean, exact median, min and max over rows.

    Statistics are per row, not per person; rows with NULL names add pay but
    not headcount. NULL keys form groups of their own.
    """
    keys = list(keys)
    stats = fact.groupBy(*keys).agg(
        F.count_distinct(entity).cast("long").alias("employee_count"),
        F.sum(value).cast("decimal(26,2)").alias("total_pay"),
        F.avg(value).cast("decimal(20,6)").alias("avg_pay"),
        F.min(value).cast("decimal(16,2)").alias("min_pay"),
        F.max(value).cast("decimal(16,2)").alias("max_pay"),
    )
    median = exact_median(fact, keys, value, name="median_pay")
    joined = join_on_keys(stats, median, keys, "left")
    return joined.select(*keys, "employee_count", "total_pay", "avg_pay", "median_pay",
                         "min_pay", "max_pay")


def public_aggregate(fact: DataFrame, keys: Sequence[str] = AGGREGATE_KEYS,
                     entity: str = "employee_name", k: int = 5) -> DataFrame:
    """:func:`pay_summary` keeping only groups with at least ``k`` distinct people.

    This is small-group suppression, not an anonymity guarantee: minimum and
    maximum still reveal single rows' pay.
    """
    return pay_summary(fact, keys, entity).filter(F.col("employee_count") >= F.lit(k))
