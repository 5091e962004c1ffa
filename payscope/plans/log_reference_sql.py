"""Reference SQL (DuckDB dialect) stating what the log jobs return.

Each constant is a complete query over ``query_history``, ``access_history``,
``credit_monitors``, ``role_limits`` and ``role_grants`` registered as views;
the session time zone is UTC. Tests run them and compare with the Spark jobs.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
POLL_AS_OF = "TIMESTAMPTZ '2026-12-31 23:45:00+00'"

_STATEMENTS = "stmts AS (SELECT DISTINCT * FROM query_history)"


def _daily(as_of: str) -> str:
    return f"""daily AS (
  SELECT user_name, role_name, CAST(start_time AS DATE) AS query_date,
         count(*) AS query_count, sum(rows_produced) AS rows_extracted,
         sum(bytes_scanned) AS bytes_scanned
  FROM stmts
  WHERE start_time >= {as_of} - INTERVAL 30 DAY AND start_time < {as_of}
    AND query_type IN ('SELECT', 'UNLOAD', 'COPY')
  GROUP BY ALL)"""


_SCORED = """scored AS (
  SELECT *,
         (rows_extracted - user_avg_rows) / nullif(user_stddev_rows, 0) AS z_score,
         CASE WHEN rows_extracted > user_avg_rows + 3 * user_stddev_rows THEN 'CRITICAL'
              WHEN rows_extracted > user_avg_rows + 2 * user_stddev_rows THEN 'WARNING'
              ELSE 'NORMAL' END AS anomaly_severity
  FROM (SELECT *, avg(rows_extracted) OVER (PARTITION BY user_name) AS user_avg_rows,
               stddev_samp(rows_extracted) OVER (PARTITION BY user_name) AS user_stddev_rows
        FROM daily))"""

DAILY_USER_VOLUME_SQL = f"WITH {_STATEMENTS}, {_daily(AS_OF)}\nSELECT * FROM daily"

VOLUME_ANOMALIES_SQL = f"WITH {_STATEMENTS}, {_daily(AS_OF)}, {_SCORED}\nSELECT * FROM scored"

VOLUME_ANOMALIES_FAN_OUT_SQL = f"""WITH {_STATEMENTS}, {_daily(AS_OF)}, {_SCORED}
SELECT s.* FROM scored s JOIN (SELECT user_name FROM daily) d USING (user_name)"""

EXPORT_ALERT_CHECK_SQL = f"""WITH {_STATEMENTS}, {_daily(POLL_AS_OF)}, {_SCORED}
SELECT count(*) > 0 AS alert, count(*) AS anomalies FROM scored
WHERE query_date = CAST({POLL_AS_OF} AS DATE)
  AND anomaly_severity IN ('WARNING', 'CRITICAL')"""

EXPORT_ALERT_BACKTEST_SQL = f"""WITH {_STATEMENTS},
daily AS (
  SELECT user_name, role_name, CAST(start_time AS DATE) AS query_date,
         sum(rows_produced) AS rows_extracted
  FROM stmts WHERE query_type IN ('SELECT', 'UNLOAD', 'COPY') GROUP BY ALL),
framed AS (
  SELECT *,
    avg(rows_extracted) OVER w AS m, stddev_samp(rows_extracted) OVER w AS s
  FROM daily
  WINDOW w AS (PARTITION BY user_name ORDER BY query_date
               RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)),
per_day AS (
  SELECT query_date,
    count(*) FILTER (WHERE rows_extracted > m + 3 * s) AS critical_rows,
    count(*) FILTER (WHERE rows_extracted > m + 2 * s AND NOT rows_extracted > m + 3 * s)
      AS warning_rows
  FROM framed GROUP BY query_date),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(start_time AS DATE)),
                                     max(CAST(start_time AS DATE)), INTERVAL 1 DAY)) AS DATE)
         AS alert_date FROM stmts)
SELECT d.alert_date, coalesce(p.warning_rows, 0) AS warning_rows,
       coalesce(p.critical_rows, 0) AS critical_rows,
       coalesce(p.warning_rows, 0) + coalesce(p.critical_rows, 0) > 0 AS alert
FROM days d LEFT JOIN per_day p ON p.query_date = d.alert_date"""

TOP_PERCENT_EXPORTERS_SQL = f"""WITH {_STATEMENTS}, {_daily(AS_OF)},
t AS (SELECT list_sort(list(rows_extracted))[CAST(ceil(count(rows_extracted) * 99 / 100.0) AS BIGINT)]
             AS threshold FROM daily WHERE rows_extracted IS NOT NULL)
SELECT d.*, t.threshold FROM daily d, t WHERE d.rows_extracted >= t.threshold"""

_PII_HITS = """hits AS (
  SELECT a.query_id, a.user_name, a.role_name, a.query_text, a.start_time
  FROM access_history a, unnest(a.direct_objects_accessed) AS u(o)
  WHERE o.objectName = 'PAYROLL_DB.MARTS.FCT_EMPLOYEE_COMPENSATION'
    AND list_contains(o.columns, 'EMPLOYEE_NAME'))"""

PII_COLUMN_ACCESS_SQL = f"WITH {_PII_HITS}\nSELECT * FROM hits ORDER BY start_time DESC, query_id"

PII_ACCESS_DAILY_SQL = f"""WITH {_PII_HITS},
stm AS (SELECT DISTINCT * FROM hits)
SELECT user_name, role_name, CAST(start_time AS DATE) AS access_date, count(*) AS pii_reads,
       min(start_time) AS first_read, max(start_time) AS last_read
FROM stm GROUP BY ALL"""

PII_ACCESS_SPIKES_SQL = f"""WITH {_PII_HITS},
stm AS (SELECT DISTINCT * FROM hits),
d AS (SELECT user_name, CAST(start_time AS DATE) AS access_date, count(*) AS reads
      FROM stm GROUP BY ALL),
s AS (SELECT *, avg(reads) OVER (PARTITION BY user_name) AS user_avg_reads,
             stddev_samp(reads) OVER (PARTITION BY user_name) AS user_stddev_reads FROM d)
SELECT *, (reads - user_avg_reads) / nullif(user_stddev_reads, 0) AS z_score,
       CASE WHEN reads > user_avg_reads + 3 * user_stddev_reads THEN 'CRITICAL'
            WHEN reads > user_avg_reads + 2 * user_stddev_reads THEN 'WARNING'
            ELSE 'NORMAL' END AS severity
FROM s"""

USER_ROLE_SWITCHES_SQL = f"""WITH {_STATEMENTS}
SELECT user_name, list_sort(list(DISTINCT role_name) FILTER (WHERE role_name IS NOT NULL)) AS roles,
       count(*) AS statements, count(*) FILTER (WHERE role_name IS NULL) AS null_role_statements
FROM stmts GROUP BY user_name
HAVING count(DISTINCT role_name) >= 2"""

BUDGET_CROSSINGS_SQL = f"""WITH {_STATEMENTS},
scoped AS (
  SELECT warehouse_name AS scope, start_time, credits FROM stmts
  UNION ALL SELECT 'ACCOUNT', start_time, credits FROM stmts),
mtd AS (
  SELECT scope, CAST(date_trunc('month', start_time) AS DATE) AS month, start_time,
         sum(credits) OVER (PARTITION BY scope, date_trunc('month', start_time)
                            ORDER BY start_time
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS to_date
  FROM scoped),
mons AS (SELECT DISTINCT scope, percent, action, quota * percent / 100 AS threshold
         FROM credit_monitors)
SELECT m.scope, t.month, m.percent, m.action, CAST(m.threshold AS DECIMAL(20,2)) AS threshold,
       min(t.start_time) AS crossed_at,
       CAST(arg_min(t.to_date, t.start_time) AS DECIMAL(22,2)) AS credits_to_date
FROM mtd t JOIN mons m ON t.scope = m.scope AND t.to_date >= m.threshold
GROUP BY m.scope, t.month, m.percent, m.action, m.threshold"""

TIMEOUT_BREACHES_SQL = f"""WITH {_STATEMENTS},
j AS (SELECT s.query_id, s.user_name, s.role_name, s.warehouse_name, s.start_time, s.elapsed_s,
             s.queued_s, CAST(coalesce(l.timeout_s, 3600) AS INTEGER) AS timeout_s
      FROM stmts s LEFT JOIN role_limits l ON s.role_name = l.role_name)
SELECT *, elapsed_s > timeout_s AS elapsed_breach, queued_s > 120 AS queue_breach
FROM j WHERE elapsed_s > timeout_s OR queued_s > 120"""

COST_BY_TAG_SQL = f"""WITH {_STATEMENTS},
t AS (SELECT CASE WHEN query_tag IS NULL OR trim(query_tag, ' ') = '' THEN 'untagged'
                  ELSE query_tag END AS tag, credits, elapsed_s FROM stmts),
g AS (SELECT tag, count(*) AS statements, CAST(sum(credits) AS DECIMAL(22,2)) AS credits,
             CAST(sum(elapsed_s) AS BIGINT) AS elapsed_s FROM t GROUP BY tag)
SELECT tag,
  CASE WHEN strpos(tag, ':') = 0 THEN tag ELSE substr(tag, 1, strpos(tag, ':') - 1) END AS app,
  CASE WHEN strpos(tag, ':') = 0 THEN NULL
       WHEN strpos(substr(tag, strpos(tag, ':') + 1), ':') = 0 THEN substr(tag, strpos(tag, ':') + 1)
       ELSE substr(substr(tag, strpos(tag, ':') + 1), 1,
                   strpos(substr(tag, strpos(tag, ':') + 1), ':') - 1) END AS workload,
  CASE WHEN strpos(tag, ':') = 0
         OR strpos(substr(tag, strpos(tag, ':') + 1), ':') = 0 THEN NULL
       ELSE substr(substr(tag, strpos(tag, ':') + 1),
                   strpos(substr(tag, strpos(tag, ':') + 1), ':') + 1) END AS detail,
  statements, credits, elapsed_s
FROM g"""

WAREHOUSE_DAILY_CREDITS_SQL = f"""WITH {_STATEMENTS}
SELECT warehouse_name, CAST(start_time AS DATE) AS usage_date, count(*) AS statements,
       CAST(sum(credits) AS DECIMAL(22,2)) AS credits, CAST(sum(elapsed_s) AS BIGINT) AS elapsed_s,
       CAST(sum(queued_s) AS BIGINT) AS queued_s
FROM stmts GROUP BY ALL"""

SLOW_QUERIES_BY_ROLE_SQL = f"""WITH {_STATEMENTS}
SELECT role_name, warehouse_name, count(*) AS statements,
       list_sort(list(elapsed_s))[CAST(ceil(count(*) * 50 / 100.0) AS BIGINT)] AS p50_elapsed_s,
       list_sort(list(elapsed_s))[CAST((count(*) * 95 + 99) // 100 AS BIGINT)] AS p95_elapsed_s,
       max(elapsed_s) AS max_elapsed_s
FROM stmts GROUP BY ALL"""

QUEUE_PRESSURE_HOURLY_SQL = f"""WITH {_STATEMENTS}
SELECT warehouse_name, date_trunc('hour', start_time) AS hour_start, count(*) AS statements,
       count(*) FILTER (WHERE queued_s > 0) AS queued_statements,
       CAST(sum(queued_s) AS BIGINT) AS queued_s, max(queued_s) AS max_queued_s,
       count(*) FILTER (WHERE queued_s > 120) AS over_limit
FROM stmts GROUP BY ALL"""

UNENTITLED_ACCESS_SQL = """WITH objs AS (
  SELECT a.query_id, a.user_name, a.role_name, a.privilege, o.objectName AS object_name,
         a.start_time
  FROM access_history a, unnest(a.direct_objects_accessed) AS u(o))
SELECT * FROM objs o
WHERE NOT EXISTS (SELECT 1 FROM role_grants g WHERE g.role_name = o.role_name
                  AND g.privilege = o.privilege AND g.object_name = o.object_name)"""

STAGE_CREATION_ATTEMPTS_SQL = """WITH st AS (
  SELECT * FROM access_history WHERE privilege = 'CREATE STAGE'),
objs AS (
  SELECT query_id, user_name, role_name, o.objectName AS object_name, start_time
  FROM st, unnest(st.direct_objects_accessed) AS u(o)
  UNION ALL
  SELECT query_id, user_name, role_name, NULL, start_time FROM st
  WHERE direct_objects_accessed IS NULL OR len(direct_objects_accessed) = 0)
SELECT o.*, EXISTS (SELECT 1 FROM role_grants g WHERE g.role_name = o.role_name
                    AND g.privilege = 'CREATE STAGE' AND g.object_name = o.object_name) AS entitled
FROM objs o"""

STREAMED_DAILY_USER_VOLUME_SQL = f"""WITH {_STATEMENTS}
SELECT user_name, role_name, CAST(start_time AS DATE) AS query_date, count(*) AS query_count,
       sum(rows_produced) AS rows_extracted, sum(bytes_scanned) AS bytes_scanned
FROM stmts WHERE query_type IN ('SELECT', 'UNLOAD', 'COPY') GROUP BY ALL"""

WAREHOUSE_UPTIME_SQL = f"""WITH {_STATEMENTS},
s AS (SELECT warehouse_name, epoch_us(start_time) AS a,
             epoch_us(start_time) + 1000000 * greatest(elapsed_s, 0) AS b FROM stmts),
spans AS (SELECT warehouse_name, a, b, 0 AS wait FROM s
          UNION ALL SELECT warehouse_name, a, b + 60000000, 60000000 FROM s),
marked AS (
  SELECT *, a <= max(b) OVER (PARTITION BY warehouse_name, wait ORDER BY a, b
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS goes_on FROM spans),
numbered AS (
  SELECT *, count_if(goes_on IS NOT TRUE) OVER (PARTITION BY warehouse_name, wait ORDER BY a, b
                                                ROWS UNBOUNDED PRECEDING) AS run FROM marked),
runs AS (SELECT warehouse_name, wait, min(a) AS a, max(b) AS b FROM numbered GROUP BY warehouse_name, wait, run),
days AS (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM runs WHERE b > a),
parts AS (
  SELECT *, least(b, (day + 1) * 86400000000) - greatest(a, day * 86400000000) AS us FROM days)
SELECT warehouse_name, DATE '1970-01-01' + CAST(day AS INTEGER) AS usage_date,
       CAST(CAST(sum(us) FILTER (WHERE wait > 0) AS DECIMAL(24,6)) / 1000000 AS DECIMAL(18,6)) AS running_s,
       CAST(CAST(sum(CASE WHEN wait > 0 THEN us ELSE -us END) AS DECIMAL(24,6)) / 1000000 AS DECIMAL(18,6)) AS idle_s,
       count_if(wait > 0 AND day = a // 86400000000) AS resumes
FROM parts GROUP BY warehouse_name, day"""

EXPORT_CASE_FILES_SQL = f"""WITH {_STATEMENTS}, {_daily(AS_OF)}, {_SCORED},
cases AS (SELECT user_name, role_name, query_date, anomaly_severity FROM scored WHERE anomaly_severity <> 'NORMAL'),
touched AS (
  SELECT c.*, a.query_id, a.privilege, unnest(CASE WHEN len(a.direct_objects_accessed) > 0
    THEN a.direct_objects_accessed ELSE [NULL] END) AS o
  FROM cases c JOIN access_history a ON a.user_name = c.user_name AND a.role_name IS NOT DISTINCT FROM c.role_name
    AND CAST(a.start_time AS DATE) = c.query_date),
objects AS (
  SELECT user_name, role_name, query_date, privilege, o.objectName AS object_name, query_id,
         coalesce(bool_or(list_contains(o.columns, 'EMPLOYEE_NAME')), false) AS names_read
  FROM touched GROUP BY ALL),
files AS (
  SELECT user_name, role_name, query_date, privilege, object_name, count(*) AS statements,
         sum((SELECT any_value(rows_produced) FROM stmts s WHERE s.query_id = o.query_id)) AS rows_produced,
         bool_or(names_read) AS names_read FROM objects o GROUP BY ALL)
SELECT c.user_name, c.role_name, c.query_date, c.anomaly_severity, f.privilege, f.object_name,
       coalesce(f.statements, 0) AS statements, f.rows_produced, coalesce(f.names_read, false) AS names_read
FROM cases c LEFT JOIN files f ON f.user_name = c.user_name AND f.role_name IS NOT DISTINCT FROM c.role_name
  AND f.query_date = c.query_date"""
