"""Reference SQL (DuckDB dialect) stating what the payroll jobs return.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``pay_records``, ...). The tests run them in
DuckDB and compare with the Spark jobs. Shared CTEs are plain text fragments
so each constant stays a complete statement.

DuckDB differences handled here: no ``initcap`` (title case is spelled out
with token lists), decimal averages are doubles (averages are computed from
integer cents and rounded half away from zero), and ``median`` of decimals
does not average the middle pair (the middle values are picked explicitly).
"""

from __future__ import annotations

# Word delimiters for title case, as a regex character class (white space and
# the punctuation that starts a new word; the apostrophe does not).
_DELIMS = r"""[\s!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>]"""
_NOT_DELIMS = r"""[^\s!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>]"""


def _title(col: str) -> str:
    pattern = f"({_DELIMS}+|{_NOT_DELIMS}+)".replace("'", "''")
    return (f"array_to_string(list_transform(regexp_extract_all(lower(trim({col}, ' ')), "
            f"'{pattern}', 1), lambda t: upper(t[1]) || t[2:]), '')")


def _money(col: str, p: int = 14, s: int = 2) -> str:
    return (f"CAST(CASE WHEN {col} IS NULL THEN 0 ELSE "
            f"TRY_CAST(trim(replace({col}, ',', ''), ' ') AS DECIMAL({p},{s})) END AS DECIMAL({p},{s}))")


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, "
            r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') "
            f"THEN TRY_CAST({col} AS TIMESTAMP) END")


LOADED_AT = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

STAGED_CTE = f"""
src AS (SELECT DISTINCT * FROM pay_records),
stg AS (
  SELECT
    CAST(trim(replace(year, ',', ''), ' ') AS INTEGER) AS fiscal_year,
    upper(trim(year_type, ' ')) AS year_type,
    trim(organization_group_code, ' ') AS organization_group_code,
    {_title('organization_group')} AS organization_group,
    trim(department_code, ' ') AS department_code,
    {_title('department')} AS department,
    trim(union_code, ' ') AS union_code,
    {_title('union_name')} AS union_name,
    trim(job_family_code, ' ') AS job_family_code,
    {_title('job_family')} AS job_family,
    trim(job_code, ' ') AS job_code,
    {_title('job')} AS job_title,
    trim(employee_name, ' ') AS employee_name,
    trim(employment_type, ' ') AS employment_type,
    {_money('salaries')} AS salaries,
    {_money('overtime')} AS overtime,
    {_money('other_salaries')} AS other_salaries,
    {_money('total_salary')} AS total_salary_reported,
    {_money('retirement')} AS retirement,
    {_money('health_and_dental')} AS health_and_dental,
    {_money('other_benefits')} AS other_benefits,
    {_money('total_benefits')} AS total_benefits,
    {_money('total_compensation')} AS total_compensation_reported,
    {_money('hours', 12, 2)} AS hours,
    {_ts('data_as_of')} AS source_data_as_of,
    {_ts('data_loaded_at')} AS source_loaded_at,
    {LOADED_AT} AS loaded_at
  FROM src
)"""

TENURE_CTE = """
tenure AS (
  SELECT employee_name,
         min(fiscal_year) AS first_year_seen,
         max(fiscal_year) AS latest_year_seen,
         CAST(count(DISTINCT fiscal_year) AS BIGINT) AS years_of_service
  FROM stg WHERE employee_name IS NOT NULL GROUP BY employee_name
)"""

FACT_CTE = """
fct AS (
  SELECT
    md5(concat_ws('-',
        coalesce(CAST(s.fiscal_year AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(s.year_type, '_dbt_utils_surrogate_key_null_'),
        coalesce(s.employee_name, '_dbt_utils_surrogate_key_null_'),
        coalesce(s.job_code, '_dbt_utils_surrogate_key_null_'),
        coalesce(s.department_code, '_dbt_utils_surrogate_key_null_'),
        coalesce(s.union_code, '_dbt_utils_surrogate_key_null_'))) AS compensation_pk,
    s.fiscal_year, s.year_type, s.organization_group, s.department, s.job_family,
    s.job_title, s.union_name, s.employee_name, s.employment_type,
    s.salaries, s.overtime, s.other_salaries,
    CAST(s.salaries + s.overtime + s.other_salaries AS DECIMAL(16,2)) AS total_compensation,
    s.retirement, s.health_and_dental, s.other_benefits, s.total_benefits,
    s.total_compensation_reported, s.hours,
    t.years_of_service,
    CASE WHEN t.years_of_service IS NULL THEN 'Unknown'
         WHEN t.years_of_service < 2 THEN '0-1 years'
         WHEN t.years_of_service < 5 THEN '2-4 years'
         WHEN t.years_of_service < 10 THEN '5-9 years'
         WHEN t.years_of_service < 20 THEN '10-19 years'
         ELSE '20+ years' END AS tenure_bracket,
    s.source_data_as_of, s.loaded_at
  FROM stg s LEFT JOIN tenure t ON s.employee_name = t.employee_name
)"""

# Per-group statistics with the exact median and a half-away-from-zero mean.
SUMMARY_CTE = """
summary AS (
  SELECT fiscal_year, organization_group, job_family,
         CAST(count(DISTINCT employee_name) AS BIGINT) AS employee_count,
         CAST(sum(total_compensation) AS DECIMAL(26,2)) AS total_pay,
         CAST(CAST(sign(sum(CAST(total_compensation * 100 AS HUGEINT))) *
              ((abs(sum(CAST(total_compensation * 100 AS HUGEINT))) * 20000 + count(*))
               // (2 * count(*))) AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(20,6)) AS avg_pay,
         CAST((list_sort(list(total_compensation))[(count(*) + 1) // 2]
               + list_sort(list(total_compensation))[count(*) // 2 + 1]) * 0.5
              AS DECIMAL(17,3)) AS median_pay,
         CAST(min(total_compensation) AS DECIMAL(16,2)) AS min_pay,
         CAST(max(total_compensation) AS DECIMAL(16,2)) AS max_pay
  FROM fct GROUP BY ALL
)"""

STAGE_COMPENSATION_SQL = f"WITH {STAGED_CTE}\nSELECT * FROM stg"

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM pay_records"

EMPLOYEE_TENURE_SQL = f"WITH {STAGED_CTE}, {TENURE_CTE}\nSELECT * FROM tenure"

COMPENSATION_FACT_SQL = f"WITH {STAGED_CTE}, {TENURE_CTE}, {FACT_CTE}\nSELECT * FROM fct"

_FACT_PREFIX = f"WITH {STAGED_CTE}, {TENURE_CTE}, {FACT_CTE}"

PUBLIC_PAY_AGGREGATE_SQL = (f"{_FACT_PREFIX}, {SUMMARY_CTE}\n"
                            "SELECT * FROM summary WHERE employee_count >= 5")

PAY_SUMMARY_ALL_GROUPS_SQL = (f"{_FACT_PREFIX}, {SUMMARY_CTE}\n"
                              "SELECT *, employee_count < 5 AS suppressed FROM summary")

RECONCILIATION_FAILURES_SQL = f"""{_FACT_PREFIX}
SELECT fiscal_year, employee_name, department, total_compensation AS computed_pay,
       total_compensation_reported AS reported_pay,
       CAST(abs(total_compensation_reported - (total_compensation + total_benefits))
            AS DECIMAL(18,2)) AS variance
FROM fct WHERE abs(total_compensation_reported - (total_compensation + total_benefits)) > 1.00"""

REPEATED_KEYS_SQL = f"""{_FACT_PREFIX}
SELECT compensation_pk, max(fiscal_year) AS fiscal_year, max(employee_name) AS employee_name,
       count(*) AS row_count, count(DISTINCT total_compensation) AS distinct_total_pay
FROM fct WHERE compensation_pk IS NOT NULL GROUP BY compensation_pk HAVING count(*) > 1"""

CHECK_FRESHNESS_SQL = f"""WITH {STAGED_CTE},
n AS (SELECT max(source_data_as_of) AS newest_data_as_of FROM stg)
SELECT newest_data_as_of,
       CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(newest_data_as_of))
                  / 86400000000.0) AS INTEGER) AS age_days,
       CASE WHEN (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(newest_data_as_of))
                 / 86400000000.0 < 98 THEN 'fresh' ELSE 'stale' END AS status
FROM n"""

FLAG_NEGATIVE_PAY_SQL = f"""{_FACT_PREFIX}
SELECT compensation_pk, fiscal_year, department, employee_name, salaries, overtime,
       other_salaries, (salaries < 0 OR overtime < 0 OR other_salaries < 0) AS is_correction,
       list_filter([CASE WHEN salaries < 0 THEN 'salaries' END,
                    CASE WHEN overtime < 0 THEN 'overtime' END,
                    CASE WHEN other_salaries < 0 THEN 'other_salaries' END],
                   lambda x: x IS NOT NULL) AS negative_columns
FROM fct"""

OUT_OF_RANGE_YEARS_SQL = f"""{_FACT_PREFIX}
SELECT compensation_pk, fiscal_year, year_type, employee_name, department, total_compensation
FROM fct WHERE fiscal_year < 2013 OR fiscal_year > 2030"""

DEDUP_IMPACT_SQL = f"""WITH {STAGED_CTE}
SELECT r.n AS raw_rows, s.n AS staged_rows, g.n AS distinct_grain_keys,
       r.n - s.n AS removed_by_exact, r.n - g.n AS removed_by_grain,
       (r.n - g.n) / r.n AS grain_removed_share
FROM (SELECT count(*) AS n FROM pay_records) r,
     (SELECT count(*) AS n FROM stg) s,
     (SELECT count(*) AS n FROM (SELECT DISTINCT fiscal_year, year_type, employee_name, job_code,
                                        department_code, union_code FROM stg)) g"""

CLEANED_DUPLICATES_SQL = f"""WITH {STAGED_CTE}
SELECT fiscal_year, year_type, employee_name, job_code, department_code, union_code, salaries,
       total_compensation_reported, count(*) AS copies
FROM stg
GROUP BY fiscal_year, year_type, organization_group_code, organization_group, department_code,
         department, union_code, union_name, job_family_code, job_family, job_code, job_title,
         employee_name, employment_type, salaries, overtime, other_salaries,
         total_salary_reported, retirement, health_and_dental, other_benefits, total_benefits,
         total_compensation_reported, hours, source_data_as_of, source_loaded_at
HAVING count(*) >= 2"""


PAY_BY_DEPARTMENT_YEAR_SQL = f"""{_FACT_PREFIX}
SELECT fiscal_year, department, count(*) AS rows, count(DISTINCT employee_name) AS people,
       CAST(sum(total_compensation) AS DECIMAL(26,2)) AS total_pay,
       CAST(sum(overtime) AS DECIMAL(24,2)) AS total_overtime,
       CAST(sum(total_benefits) AS DECIMAL(24,2)) AS total_benefits,
       CAST(CAST(sign(sum(CAST(total_compensation * 100 AS HUGEINT))) *
                 ((abs(sum(CAST(total_compensation * 100 AS HUGEINT))) * 2 + count(*))
                  // (2 * count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_pay
FROM fct GROUP BY ALL"""

OVERTIME_SHARE_BY_DEPARTMENT_SQL = f"""{_FACT_PREFIX}
SELECT fiscal_year, department, CAST(sum(overtime) AS DECIMAL(24,2)) AS total_overtime,
       CAST(sum(total_compensation) AS DECIMAL(26,2)) AS total_pay,
       CASE WHEN sum(total_compensation) <> 0 THEN
         CAST(sum(overtime) AS DOUBLE) / CAST(sum(total_compensation) AS DOUBLE) END
         AS overtime_share
FROM fct GROUP BY ALL"""

BENEFIT_RATIO_BY_ORG_GROUP_SQL = f"""{_FACT_PREFIX}
SELECT fiscal_year, organization_group, CAST(sum(total_benefits) AS DECIMAL(24,2)) AS total_benefits,
       CAST(sum(total_compensation) AS DECIMAL(26,2)) AS total_pay,
       CASE WHEN sum(total_compensation) <> 0 THEN
         CAST(sum(total_benefits) AS DOUBLE) / CAST(sum(total_compensation) AS DOUBLE) END
         AS benefit_ratio
FROM fct GROUP BY ALL"""

YOY_PAY_CHANGE_BY_JOB_FAMILY_SQL = f"""{_FACT_PREFIX},
y AS (SELECT job_family, fiscal_year, avg(CAST(total_compensation AS DOUBLE)) AS avg_pay
      FROM fct WHERE fiscal_year IS NOT NULL GROUP BY ALL)
SELECT a.job_family, a.fiscal_year, a.avg_pay, b.avg_pay AS prev_avg_pay,
       CASE WHEN b.avg_pay <> 0 THEN 100 * (a.avg_pay - b.avg_pay) / b.avg_pay END AS change_pct
FROM y a LEFT JOIN y b ON a.job_family IS NOT DISTINCT FROM b.job_family
                      AND b.fiscal_year = a.fiscal_year - 1"""

TOP_EARNERS_BY_DEPARTMENT_SQL = f"""{_FACT_PREFIX},
r AS (SELECT fiscal_year, department,
             CAST(rank() OVER (PARTITION BY fiscal_year, department
                               ORDER BY total_compensation DESC) AS INTEGER) AS pay_rank,
             employee_name, job_title, total_compensation FROM fct)
SELECT * FROM r WHERE pay_rank <= 10"""

TENURE_BRACKET_DISTRIBUTION_SQL = f"""{_FACT_PREFIX}
SELECT fiscal_year, tenure_bracket, count(DISTINCT employee_name) AS people, count(*) AS rows
FROM fct GROUP BY ALL"""

MULTI_POSITION_EMPLOYEES_SQL = f"""{_FACT_PREFIX},
p AS (SELECT fiscal_year, year_type, employee_name, department, job_title, count(*) AS n,
             sum(total_compensation) AS pay
      FROM fct WHERE employee_name IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL)
SELECT fiscal_year, year_type, employee_name, count(*) AS positions, sum(n) AS rows,
       CAST(sum(pay) AS DECIMAL(26,2)) AS total_pay
FROM p GROUP BY fiscal_year, year_type, employee_name HAVING count(*) >= 2"""

NEGATIVE_PAY_BY_DEPARTMENT_SQL = f"""{_FACT_PREFIX}
SELECT fiscal_year, department,
       count(*) FILTER (WHERE salaries < 0 OR overtime < 0 OR other_salaries < 0) AS correction_rows,
       CAST(sum(least(salaries, 0) + least(overtime, 0) + least(other_salaries, 0))
            AS DECIMAL(24,2)) AS negative_amount
FROM fct GROUP BY ALL
HAVING count(*) FILTER (WHERE salaries < 0 OR overtime < 0 OR other_salaries < 0) > 0"""


def _pos(num: int, den: int) -> str:
    """Position ceil(num / den * n) with integer arithmetic."""
    return f"CAST((count(*) * {num} + {den - 1}) // {den} AS BIGINT)"


PAY_QUANTILES_BY_JOB_FAMILY_SQL = f"""{_FACT_PREFIX}
SELECT fiscal_year, job_family, count(*) AS rows,
       list_sort(list(total_compensation))[{_pos(1, 10)}] AS p10,
       list_sort(list(total_compensation))[{_pos(1, 4)}] AS p25,
       list_sort(list(total_compensation))[{_pos(1, 2)}] AS p50,
       list_sort(list(total_compensation))[{_pos(3, 4)}] AS p75,
       list_sort(list(total_compensation))[{_pos(9, 10)}] AS p90
FROM fct GROUP BY ALL"""

HEADCOUNT_BY_EMPLOYMENT_TYPE_SQL = f"""{_FACT_PREFIX}
SELECT fiscal_year, year_type, employment_type, count(DISTINCT employee_name) AS people,
       count(*) AS rows, CAST(sum(hours) AS DECIMAL(22,2)) AS hours
FROM fct GROUP BY ALL"""

PAY_GROWTH_PER_PERSON_SQL = f"""{_FACT_PREFIX},
y AS (SELECT employee_name, fiscal_year, CAST(sum(total_compensation) AS DECIMAL(26,2)) AS year_pay
      FROM fct WHERE year_type = 'FISCAL' AND employee_name IS NOT NULL
                 AND fiscal_year IS NOT NULL GROUP BY ALL)
SELECT a.employee_name, a.fiscal_year, a.year_pay, b.year_pay AS prev_year_pay,
       CASE WHEN b.year_pay <> 0 THEN
         100 * CAST(a.year_pay - b.year_pay AS DOUBLE) / CAST(b.year_pay AS DOUBLE) END AS growth_pct
FROM y a LEFT JOIN y b ON a.employee_name = b.employee_name AND b.fiscal_year = a.fiscal_year - 1"""

K_ANONYMOUS_ROLLUP_SQL = f"""{_FACT_PREFIX},
l1 AS (SELECT fiscal_year, organization_group, job_family, count(DISTINCT employee_name) AS people,
              sum(total_compensation) AS total_pay FROM fct GROUP BY ALL),
r1 AS (SELECT f.* FROM fct f JOIN l1 ON f.fiscal_year IS NOT DISTINCT FROM l1.fiscal_year
              AND f.organization_group IS NOT DISTINCT FROM l1.organization_group
              AND f.job_family IS NOT DISTINCT FROM l1.job_family
       WHERE l1.people < 5),
l2 AS (SELECT fiscal_year, organization_group, count(DISTINCT employee_name) AS people,
              sum(total_compensation) AS total_pay FROM r1 GROUP BY ALL),
r2 AS (SELECT r1.* FROM r1 JOIN l2 ON r1.fiscal_year IS NOT DISTINCT FROM l2.fiscal_year
              AND r1.organization_group IS NOT DISTINCT FROM l2.organization_group
       WHERE l2.people < 5),
l3 AS (SELECT fiscal_year, count(DISTINCT employee_name) AS people,
              sum(total_compensation) AS total_pay FROM r2 GROUP BY ALL)
SELECT fiscal_year, organization_group, job_family, 1 AS level, people,
       CAST(total_pay AS DECIMAL(26,2)) AS total_pay FROM l1 WHERE people >= 5
UNION ALL
SELECT fiscal_year, organization_group, NULL, 2, people, CAST(total_pay AS DECIMAL(26,2))
FROM l2 WHERE people >= 5
UNION ALL
SELECT fiscal_year, NULL, NULL, 3, people, CAST(total_pay AS DECIMAL(26,2)) FROM l3 WHERE people >= 5"""

LANDED_DELIVERIES_SQL = """SELECT *, 'pay_records' AS source_name, 1 AS load_version FROM pay_records
UNION ALL
SELECT *, 'pay_amendments', 2 FROM pay_amendments"""

_FACT_COLS = ("compensation_pk, fiscal_year, year_type, organization_group, department, "
              "job_family, job_title, union_name, {name}, employment_type, salaries, overtime, "
              "other_salaries, total_compensation, retirement, health_and_dental, other_benefits, "
              "total_benefits, total_compensation_reported, hours, years_of_service, "
              "tenure_bracket, source_data_as_of, loaded_at")

_HR_MASK = ("CASE WHEN employee_name IS NULL THEN NULL "
            "WHEN regexp_full_match(employee_name, '[0-9]+') THEN 'ID-****' || right(employee_name, 3) "
            "ELSE regexp_replace(employee_name, '([A-Za-z])[A-Za-z]+', '\\1***', 'g') END")

GOVERNED_FACT_EXTRACT_SQL = f"""{_FACT_PREFIX}
SELECT 'ACCOUNTADMIN' AS role, {_FACT_COLS.format(name='employee_name')} FROM fct
UNION ALL
SELECT 'HR_ANALYST', {_FACT_COLS.format(name=_HR_MASK + ' AS employee_name')} FROM fct
UNION ALL
SELECT 'AUDITOR', {_FACT_COLS.format(name='employee_name')} FROM fct
WHERE lower(department) LIKE '%public works%'"""

GOVERNED_AGGREGATE_EXTRACT_SQL = f"""{_FACT_PREFIX}, {SUMMARY_CTE},
pub AS (SELECT * FROM summary WHERE employee_count >= 5)
SELECT 'ACCOUNTADMIN' AS role, * FROM pub
UNION ALL SELECT 'HR_ANALYST', * FROM pub
UNION ALL SELECT 'PUBLIC_ACCESS', * FROM pub"""

AGGREGATE_MASK_FIRST_SQL = f"""{_FACT_PREFIX},
seen AS (
  SELECT 'ACCOUNTADMIN' AS role, fiscal_year, organization_group, job_family, employee_name,
         total_compensation FROM fct
  UNION ALL
  SELECT 'HR_ANALYST', fiscal_year, organization_group, job_family, {_HR_MASK},
         total_compensation FROM fct
  UNION ALL
  SELECT 'PUBLIC_ACCESS', fiscal_year, organization_group, job_family, '***REDACTED***',
         total_compensation FROM fct)
SELECT role, fiscal_year, organization_group, job_family,
       CAST(count(DISTINCT employee_name) AS BIGINT) AS employee_count,
       CAST(sum(total_compensation) AS DECIMAL(26,2)) AS total_pay,
       CAST(CAST(sign(sum(CAST(total_compensation * 100 AS HUGEINT))) *
            ((abs(sum(CAST(total_compensation * 100 AS HUGEINT))) * 20000 + count(*))
             // (2 * count(*))) AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(20,6)) AS avg_pay,
       CAST((list_sort(list(total_compensation))[(count(*) + 1) // 2]
             + list_sort(list(total_compensation))[count(*) // 2 + 1]) * 0.5
            AS DECIMAL(17,3)) AS median_pay,
       CAST(min(total_compensation) AS DECIMAL(16,2)) AS min_pay,
       CAST(max(total_compensation) AS DECIMAL(16,2)) AS max_pay
FROM seen GROUP BY ALL HAVING count(DISTINCT employee_name) >= 5"""

RUN_QUALITY_TESTS_SQL = f"""{_FACT_PREFIX}, {SUMMARY_CTE},
counts AS (
  SELECT 'stg_fiscal_year_not_null' AS test_name, 'staging' AS relation,
         (SELECT count(*) FROM stg WHERE fiscal_year IS NULL) AS failures, 'error' AS sev
  UNION ALL SELECT 'fct_pk_not_null', 'fact',
         (SELECT count(*) FROM fct WHERE compensation_pk IS NULL), 'error'
  UNION ALL SELECT 'fct_pk_unique', 'fact',
         (SELECT count(*) FROM (SELECT compensation_pk FROM fct WHERE compensation_pk IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)), 'warn'
  UNION ALL SELECT 'fct_fiscal_year_not_null', 'fact',
         (SELECT count(*) FROM fct WHERE fiscal_year IS NULL), 'error'
  UNION ALL SELECT 'fct_fiscal_year_range', 'fact',
         (SELECT count(*) FROM fct WHERE fiscal_year < 2013 OR fiscal_year > 2030), 'error'
  UNION ALL SELECT 'fct_total_compensation_not_null', 'fact',
         (SELECT count(*) FROM fct WHERE total_compensation IS NULL), 'error'
  UNION ALL SELECT 'fct_tenure_bracket_accepted', 'fact',
         (SELECT count(DISTINCT tenure_bracket) FROM fct WHERE tenure_bracket NOT IN
            ('Unknown', '0-1 years', '2-4 years', '5-9 years', '10-19 years', '20+ years')), 'error'
  UNION ALL SELECT 'agg_employee_count_min', 'aggregate',
         (SELECT count(*) FROM summary WHERE employee_count >= 5 AND employee_count < 5), 'error'
  UNION ALL SELECT 'fct_total_reconciles', 'fact',
         (SELECT count(*) FROM fct WHERE abs(total_compensation_reported
                                             - (total_compensation + total_benefits)) > 1.00), 'error')
SELECT test_name, relation, CAST(failures AS BIGINT) AS failures,
       CASE WHEN sev = 'warn' THEN CASE WHEN failures >= 2000 THEN 'warn' ELSE 'pass' END
            WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status
FROM counts"""


def _lenient_num(col: str, p: int = 14, s: int = 2, money: bool = True) -> str:
    text = f"trim(replace({col}, ',', ''), ' ')"
    parsed = (f"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?') "
              f"THEN TRY_CAST({text} AS DECIMAL({p},{s})) END")
    if money:
        return f"CAST(CASE WHEN {col} IS NULL THEN 0 ELSE {parsed} END AS DECIMAL({p},{s}))"
    return parsed


def _lenient_year(col: str = "year") -> str:
    text = f"trim(replace({col}, ',', ''), ' ')"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


_NUMERIC_RAW = (("year", None), ("salaries", "salaries"), ("overtime", "overtime"),
                ("other_salaries", "other_salaries"), ("total_salary", "total_salary_reported"),
                ("retirement", "retirement"), ("health_and_dental", "health_and_dental"),
                ("other_benefits", "other_benefits"), ("total_benefits", "total_benefits"),
                ("total_compensation", "total_compensation_reported"), ("hours", "hours"))


def _failed(raw: str) -> str:
    parsed = (_lenient_year(raw) if raw == "year"
              else _lenient_num(raw, 12 if raw == "hours" else 14, 2, money=False))
    return f"CASE WHEN {raw} IS NOT NULL AND ({parsed}) IS NULL THEN '{raw}' END"


def _lenient_select(source: str) -> str:
    return f"""SELECT
  {_lenient_year()} AS fiscal_year,
  upper(trim(year_type, ' ')) AS year_type,
  trim(organization_group_code, ' ') AS organization_group_code,
  {_title('organization_group')} AS organization_group,
  trim(department_code, ' ') AS department_code,
  {_title('department')} AS department,
  trim(union_code, ' ') AS union_code,
  {_title('union_name')} AS union_name,
  trim(job_family_code, ' ') AS job_family_code,
  {_title('job_family')} AS job_family,
  trim(job_code, ' ') AS job_code,
  {_title('job')} AS job_title,
  trim(employee_name, ' ') AS employee_name,
  trim(employment_type, ' ') AS employment_type,
  {_lenient_num('salaries')} AS salaries,
  {_lenient_num('overtime')} AS overtime,
  {_lenient_num('other_salaries')} AS other_salaries,
  {_lenient_num('total_salary')} AS total_salary_reported,
  {_lenient_num('retirement')} AS retirement,
  {_lenient_num('health_and_dental')} AS health_and_dental,
  {_lenient_num('other_benefits')} AS other_benefits,
  {_lenient_num('total_benefits')} AS total_benefits,
  {_lenient_num('total_compensation')} AS total_compensation_reported,
  {_lenient_num('hours', 12, 2)} AS hours,
  {_ts('data_as_of')} AS source_data_as_of,
  {_ts('data_loaded_at')} AS source_loaded_at,
  {LOADED_AT} AS loaded_at,
  list_filter([{', '.join(_failed(r) for r, _ in _NUMERIC_RAW)}], lambda x: x IS NOT NULL)
    AS parse_errors
FROM {source}"""


STAGE_LENIENT_SQL = ("WITH src AS (SELECT DISTINCT * FROM pay_amendments)\n"
                     + _lenient_select("src"))


def _malformed(col: str) -> str:
    text = f"trim(replace(value, ',', ''), ' ')"
    if col == "year":
        return f"NOT regexp_full_match({text}, '-?[0-9]+')"
    if col in ("data_as_of", "data_loaded_at"):
        return (f"NOT coalesce(regexp_full_match(value, "
                r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') "
                "AND TRY_CAST(value AS TIMESTAMP) IS NOT NULL, false)")
    digits = 10 if col == "hours" else 12
    return (f"(NOT regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?') OR "
            f"length(regexp_extract({text}, '^-?0*([0-9]*)', 1)) > {digits})")


_MONEY_RAW = ("salaries", "overtime", "other_salaries", "total_salary", "retirement",
              "health_and_dental", "other_benefits", "total_benefits", "total_compensation",
              "hours")

_RAW_LIST = ("year, year_type, organization_group_code, organization_group, department_code, "
             "department, union_code, union_name, job_family_code, job_family, job_code, job, "
             "employee_name, employment_type, salaries, overtime, other_salaries, total_salary, "
             "retirement, health_and_dental, other_benefits, total_benefits, "
             "total_compensation, hours, data_as_of, data_loaded_at")

PROFILE_RAW_COLUMNS_SQL = f"""WITH long AS (
  SELECT * FROM pay_records UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_RAW_LIST}))),
flagged AS (
  SELECT column_name, value,
    CASE {' '.join(f"WHEN column_name = '{c}' THEN {_malformed(c)}"
                   for c in ('year', *_MONEY_RAW, 'data_as_of', 'data_loaded_at'))}
         ELSE false END AS bad
  FROM long)
SELECT column_name, count(*) AS total_rows, count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       count(*) FILTER (WHERE value IS NOT NULL AND bad) AS malformed_count
FROM flagged GROUP BY column_name"""

RESTATED_PAY_LINES_SQL = f"""WITH {STAGED_CTE},
amend_src AS (SELECT DISTINCT * FROM pay_amendments),
amend AS ({_lenient_select("amend_src")}),
old_line AS (
  SELECT fiscal_year, year_type, employee_name, job_code, department_code, union_code,
         total_compensation_reported AS total, max(source_data_as_of) OVER same AS as_of,
         row_number() OVER same AS copy
  FROM stg WHERE employee_name <> 'WITHHELD' AND total_compensation_reported IS NOT NULL
  WINDOW same AS (PARTITION BY fiscal_year, year_type, employee_name, job_code, department_code,
                  union_code, total_compensation_reported)),
new_line AS (
  SELECT fiscal_year, year_type, employee_name, job_code, department_code, union_code,
         total_compensation_reported AS total, max(source_data_as_of) OVER same AS as_of,
         row_number() OVER same AS copy
  FROM amend WHERE employee_name <> 'WITHHELD' AND total_compensation_reported IS NOT NULL
  WINDOW same AS (PARTITION BY fiscal_year, year_type, employee_name, job_code, department_code,
                  union_code, total_compensation_reported)),
b AS (SELECT fiscal_year, year_type, employee_name, job_code, department_code, union_code,
             count(*) AS lines_before, CAST(sum(total) AS DECIMAL(24,2)) AS total_before,
             max(as_of) AS as_of_before
      FROM old_line o WHERE NOT EXISTS (
        SELECT 1 FROM new_line n WHERE n.employee_name = o.employee_name AND n.total = o.total AND n.copy = o.copy
          AND n.fiscal_year IS NOT DISTINCT FROM o.fiscal_year AND n.year_type IS NOT DISTINCT FROM o.year_type
          AND n.job_code IS NOT DISTINCT FROM o.job_code AND n.union_code IS NOT DISTINCT FROM o.union_code
          AND n.department_code IS NOT DISTINCT FROM o.department_code)
      GROUP BY ALL),
a AS (SELECT fiscal_year, year_type, employee_name, job_code, department_code, union_code,
             count(*) AS lines_after, CAST(sum(total) AS DECIMAL(24,2)) AS total_after,
             max(as_of) AS as_of_after
      FROM new_line n WHERE NOT EXISTS (
        SELECT 1 FROM old_line o WHERE n.employee_name = o.employee_name AND n.total = o.total AND n.copy = o.copy
          AND n.fiscal_year IS NOT DISTINCT FROM o.fiscal_year AND n.year_type IS NOT DISTINCT FROM o.year_type
          AND n.job_code IS NOT DISTINCT FROM o.job_code AND n.union_code IS NOT DISTINCT FROM o.union_code
          AND n.department_code IS NOT DISTINCT FROM o.department_code)
      GROUP BY ALL)
SELECT a.fiscal_year, a.year_type, a.employee_name, a.job_code, a.department_code, a.union_code,
       b.lines_before, a.lines_after, b.total_before, a.total_after,
       CASE WHEN lines_before = lines_after
            THEN CAST(a.total_after - b.total_before AS DECIMAL(25,2)) END AS delta,
       b.as_of_before, a.as_of_after
FROM a JOIN b ON a.fiscal_year IS NOT DISTINCT FROM b.fiscal_year
  AND a.year_type IS NOT DISTINCT FROM b.year_type
  AND a.employee_name IS NOT DISTINCT FROM b.employee_name
  AND a.job_code IS NOT DISTINCT FROM b.job_code
  AND a.department_code IS NOT DISTINCT FROM b.department_code
  AND a.union_code IS NOT DISTINCT FROM b.union_code"""
