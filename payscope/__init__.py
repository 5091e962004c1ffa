"""payscope: governed compensation analytics on Apache Spark.

The package turns a raw, all-text payroll landing table into a typed staging
relation, a row-level compensation fact and a published aggregate that
suppresses small groups; it runs data-quality assertions over those tables,
produces role-governed extracts (row filters and name masks), and analyses the
warehouse's statement and access logs for unusual exports, sensitive-column
reads, time-limit breaches and budget crossings.

Layout:

- ``payscope.functions``  Column -> Column building blocks (cleaning, parsing,
  keys, masks, scores).
- ``payscope.operators``  DataFrame -> DataFrame operators (dedup, staging,
  tenure, fact, aggregates, quality checks, governance, log analytics).
- ``payscope.sources``    readers and writers (Parquet tables, CSV landing,
  delivery ledger, stored tables).
- ``payscope.plans``      end-to-end jobs with the signature ``(spark, root)``
  that read the tables under ``root`` and return a DataFrame.
- ``payscope.streaming``  Structured Streaming jobs (ingest, alerts, audit).
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
