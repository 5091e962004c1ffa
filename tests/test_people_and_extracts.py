"""Namesakes told apart, and what stored extracts hand out; all rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from payscope.operators import cases
from payscope.operators.compensation import employee_tenure
from payscope.operators.people import separate_namesakes, with_people
from payscope.plans import compensation as pc

STAGED = ("employee_name string, department_code string, job_family_code string, job_code string, "
          "fiscal_year int, year_type string, hours int, person string")


def test_careers_are_told_apart(spark):
    def post(name, dept, family, job, years, hours=2080):
        return [(name, dept, family, job, y, basis, hours, "clash") for y in years for basis in ("FISCAL", "CALENDAR")]

    rows = [*post("Ann Lee", "PARKS", "Gardener", "g1", range(2013, 2020)),
            *post("Ann Lee", "FIRE", "Medic", "m1", range(2015, 2018)),        # full time in the same years
            *post("Ann Lee", "FIRE", "Medic", "m2", range(2018, 2020)),        # her next job
            *post("Bo", "PARKS", "Clerk", "c1", [2014], 900), *post("Bo", "LIBRARY", "Page", "p1", [2014], 800),
            *post("Cy", "PARKS", "Clerk", "c1", [2013]), *post("Cy", "PORT", "Pilot", "p2", [2019]),  # long gone
            *post("Di", "PORT", "Pilot", "p2", [2013]), *post("Di", "PORT", "Clerk", "c1", [2019]),   # came back
            *post("77", "PORT", "Pilot", "p2", [2013]), *post("77", "FIRE", "Medic", "m1", [2013]),
            *post("WITHHELD", "POLICE", "Officer", "o1", [2013]), *post(None, "POLICE", "Officer", "o1", [2013]),
            *post("Ed", None, None, None, [None, 2014], None)]
    staged = spark.createDataFrame(rows, STAGED)
    found = separate_namesakes(staged)
    assert sorted((r.person, r.people_of_name, r.first_year_seen, r.latest_year_seen, r.years_of_service)
                  for r in found.collect()) == [
        ("77#1", 1, 2013, 2013, 1), ("Ann Lee#1", 2, 2013, 2019, 7), ("Ann Lee#2", 2, 2015, 2019, 5),
        ("Bo#1", 1, 2014, 2014, 1), ("Cy#1", 2, 2013, 2013, 1), ("Cy#2", 2, 2019, 2019, 1),
        ("Di#1", 1, 2013, 2019, 2), ("Ed#1", 1, 2014, 2014, 1)]
    people = with_people(staged)
    assert people.count() == len(rows)
    assert employee_tenure(people, entity="person").count() == 8
    assert separate_namesakes(staged.limit(0)).count() == 0


def test_namesakes_cover_all_names(spark, odd):
    staged = pc.current_staging(spark, odd)
    names = staged.where("employee_name is not null and employee_name <> 'WITHHELD'").select("employee_name").distinct()
    found = pc.separate_namesakes_job(spark, odd)
    assert found.select("employee_name").distinct().count() == names.count()


def test_extract_exposure_matches_replayed_requests(spark, sf001):
    extracts = pc.governed_fact_extract(spark, sf001)
    requests = pc.read_table(spark, sf001, "extract_requests")
    stored = defaultdict(list)
    for r in extracts.select("role", "fiscal_year", "employee_name").collect():
        stored[r.role].append(r)
    want = defaultdict(lambda: [0, 0, set()])
    for r in requests.collect():
        day = want[r.role_name, r.requested_at.date()]
        rows = [x for x in stored[r.role_name] if r.fiscal_year is None or x.fiscal_year == r.fiscal_year]
        day[0] += 1
        day[1] += len(rows)
        day[2].update(x.employee_name for x in rows if x.employee_name is not None)
    found = {(r.role_name, r.request_date): [r.requests, r.rows_exposed, r.names_exposed]
             for r in cases.extract_exposure(extracts, requests).collect()}
    assert found == {k: [a, b, len(c)] for k, (a, b, c) in want.items()}
    assert any(isinstance(k[1], dt.date) and v[2] for k, v in found.items())
