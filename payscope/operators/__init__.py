"""DataFrame -> DataFrame operators.

- ``staging``       exact-row dedup, strict and lenient staging, quarantine rows
- ``compensation``  tenure, the row-level fact, pay summaries and suppression
- ``quantiles``     exact order statistics without holding a group in memory
- ``quality``       data-quality assertions and the status report
- ``reports``       payroll reports over the fact and the landing table
- ``governance``    grants, row policies, name masks and governed reads
- ``monitoring``    statement and access-log monitoring (volumes, anomalies, PII reads)
- ``alerts``        the 15-minute export alert evaluated for every poll at once
- ``usage``         budgets, time limits, tags, grants and warehouse usage
- ``models``        learned baselines: export expectations, expected pay, forecasts
- ``joins``         join helpers (NULL-safe group keys, size-checked broadcasts)
- ``grouped``       bounded per-group pandas functions
"""
