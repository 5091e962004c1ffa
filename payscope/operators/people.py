"""Telling apart people who share a name, by careers that one person can't have."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.masking import is_numeric_id
from payscope.operators.joins import join_on_keys

#: Hours that one person can work in a year: full time and a half.
MOST_HOURS = 3120
#: Years after which someone may come back to another department and job family.
LONGEST_BREAK = 2
#: Names that stand for people whose identity is withheld.
PLACEHOLDERS = ("WITHHELD",)
POST = ["employee_name", "department_code", "job_family_code", "job_code"]


def careers(posts: Iterable[dict], most_hours: float = MOST_HOURS, longest_break: int = LONGEST_BREAK) -> list[int]:
    """A number from 1 for the person who holds each post of one name.

    Each of ``posts`` has ``department_code, job_family_code, years, hours`` (lists
    of the same length); they are in order of their first year. A post goes to the first
    person who has time for it in every year and either knows its department or
    job family or had a post at most ``longest_break`` years away.
    """
    people: list[dict] = []
    numbers = []
    for post in posts:
        department, family = post["department_code"], post["job_family_code"]
        work = dict(zip(post["years"], post["hours"], strict=True))
        for number, person in enumerate(people, 1):
            known = department in person["departments"] or family in person["families"]
            near = min((abs(a - b) for a in work for b in person["hours"]), default=0) <= longest_break
            if (known or near) and all(person["hours"].get(y, 0) + h <= most_hours for y, h in work.items()):
                break
        else:
            person, number = {"hours": {}, "departments": set(), "families": set()}, len(people) + 1
            people.append(person)
        for year, h in work.items():
            person["hours"][year] = person["hours"].get(year, 0) + h
        person["departments"].add(department)
        person["families"].add(family)
        numbers.append(number)
    return numbers


def people_of_posts(staged: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """``person_no`` for every post (name, department, job family and job) in ``staged``.

    Employee numbers belong to one person each. Placeholders are left out, as
    their rows can't be told apart. Posts of a name are few however many rows
    it has, since rows are summed per post and year first. Most names have one
    post, so Python is handed thousands of names at once.
    """
    named = staged.where(F.col("employee_name").isNotNull() & ~F.col("employee_name").isin(list(placeholders)))
    # The same work can be listed by fiscal and by calendar year.
    yearly = named.groupBy(*POST, "fiscal_year", "year_type").agg(F.sum("hours").alias("hours")) \
        .groupBy(*POST, "fiscal_year").agg(F.max("hours").cast("double").alias("hours"))
    posts = yearly.groupBy(*POST).agg(F.array_sort(F.collect_list(F.when(F.col("fiscal_year").isNotNull(), F.struct(
        "fiscal_year", F.coalesce("hours", F.lit(0.0)).alias("hours"))))).alias("work"))
    posts = posts.select(*POST, F.col("work.fiscal_year").alias("years"), F.col("work.hours").alias("hours"))

    @F.arrow_udf("array<int>")
    def number(names: pa.Array) -> pa.Array:
        return pa.array([careers(own) for own in names.to_pylist()], pa.list_(pa.int32()))

    # By first year and then by code, missing codes last.
    order = [F.coalesce(F.get("years", F.lit(0)), F.lit(9999)).alias("first")]
    for c in POST[1:]:
        order += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    by_name = posts.where(~is_numeric_id(F.col("employee_name"))).groupBy("employee_name") \
        .agg(F.array_sort(F.collect_list(F.struct(*order, "years", "hours"))).alias("posts"))
    by_name = by_name.select("employee_name", F.explode(F.arrays_zip("posts", number("posts").alias("person_no")))
                             .alias("one")).select("employee_name", *[f"one.posts.{c}" for c in POST[1:]], "one.person_no")
    return by_name.unionByName(posts.where(is_numeric_id(F.col("employee_name"))).select(
        *POST, F.lit(1).alias("person_no")))


def with_people(staged: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """``staged`` with ``person``, the name and a number; NULL for missing and withheld names.

    Tenure and small-group suppression count people when they are given
    ``person`` as their entity.
    """
    joined = join_on_keys(staged, people_of_posts(staged, placeholders), POST, "left")
    return joined.withColumn("person", F.concat_ws("#", "employee_name", F.col("person_no").cast("string"))) \
        .withColumn("person", F.when(F.col("person_no").isNotNull(), F.col("person"))).drop("person_no")


def separate_namesakes(staged: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Tenure per person instead of per name, with how many people share the name."""
    people = with_people(staged, placeholders).where("person is not null").groupBy("employee_name", "person").agg(
        F.min("fiscal_year").alias("first_year_seen"), F.max("fiscal_year").alias("latest_year_seen"),
        F.count_distinct("fiscal_year").alias("years_of_service"))
    shared = people.groupBy("employee_name").agg(F.count("*").alias("people_of_name"))
    return people.join(shared, "employee_name").select(
        "person", "employee_name", "people_of_name", "first_year_seen", "latest_year_seen", "years_of_service")
