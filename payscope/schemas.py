"""Table schemas and column lists shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 text columns of a payroll delivery, in delivery order.
RAW_COLUMNS: tuple[str, ...] = (
    "year", "year_type", "organization_group_code", "organization_group",
    "department_code", "department", "union_code", "union_name",
    "job_family_code", "job_family", "job_code", "job", "employee_name",
    "employment_type", "salaries", "overtime", "other_salaries", "total_salary",
    "retirement", "health_and_dental", "other_benefits", "total_benefits",
    "total_compensation", "hours", "data_as_of", "data_loaded_at",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Raw money columns and the staged names they become.
MONEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("salaries", "salaries"),
    ("overtime", "overtime"),
    ("other_salaries", "other_salaries"),
    ("total_salary", "total_salary_reported"),
    ("retirement", "retirement"),
    ("health_and_dental", "health_and_dental"),
    ("other_benefits", "other_benefits"),
    ("total_benefits", "total_benefits"),
    ("total_compensation", "total_compensation_reported"),
)

# Columns that must parse as numbers: raw name -> (staged name, precision, scale).
# Year is an integer; the others are decimals.
NUMERIC_COLUMNS: tuple[tuple[str, str, int, int], ...] = (
    ("year", "fiscal_year", 10, 0),
    *((raw, staged, 14, 2) for raw, staged in MONEY_COLUMNS),
    ("hours", "hours", 12, 2),
)

STAGED_COLUMNS: tuple[str, ...] = (
    "fiscal_year", "year_type", "organization_group_code", "organization_group",
    "department_code", "department", "union_code", "union_name",
    "job_family_code", "job_family", "job_code", "job_title", "employee_name",
    "employment_type", "salaries", "overtime", "other_salaries",
    "total_salary_reported", "retirement", "health_and_dental", "other_benefits",
    "total_benefits", "total_compensation_reported", "hours",
    "source_data_as_of", "source_loaded_at", "loaded_at",
)

FACT_COLUMNS: tuple[str, ...] = (
    "compensation_pk", "fiscal_year", "year_type", "organization_group",
    "department", "job_family", "job_title", "union_name", "employee_name",
    "employment_type", "salaries", "overtime", "other_salaries",
    "total_compensation", "retirement", "health_and_dental", "other_benefits",
    "total_benefits", "total_compensation_reported", "hours",
    "years_of_service", "tenure_bracket", "source_data_as_of", "loaded_at",
)

FACT_TYPES: dict[str, str] = {
    "compensation_pk": "string", "fiscal_year": "int", "year_type": "string",
    "organization_group": "string", "department": "string", "job_family": "string",
    "job_title": "string", "union_name": "string", "employee_name": "string",
    "employment_type": "string", "salaries": "decimal(14,2)", "overtime": "decimal(14,2)",
    "other_salaries": "decimal(14,2)", "total_compensation": "decimal(16,2)",
    "retirement": "decimal(14,2)", "health_and_dental": "decimal(14,2)",
    "other_benefits": "decimal(14,2)", "total_benefits": "decimal(14,2)",
    "total_compensation_reported": "decimal(14,2)", "hours": "decimal(12,2)",
    "years_of_service": "bigint", "tenure_bracket": "string",
    "source_data_as_of": "timestamp_ntz", "loaded_at": "timestamp",
}

# The grain the fact's surrogate key hashes, in hashing order.
GRAIN_COLUMNS: tuple[str, ...] = (
    "fiscal_year", "year_type", "employee_name", "job_code", "department_code",
    "union_code",
)

AGGREGATE_KEYS: tuple[str, ...] = ("fiscal_year", "organization_group", "job_family")

# Statement log (one row per statement run on the warehouse).
QUERY_HISTORY_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("role_name", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("query_type", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("elapsed_s", T.LongType()),
    T.StructField("queued_s", T.LongType()),
    T.StructField("rows_produced", T.LongType()),
    T.StructField("bytes_scanned", T.LongType()),
    T.StructField("credits", T.DecimalType(12, 2)),
    T.StructField("query_tag", T.StringType()),
])

ACCESSED_OBJECT = T.StructType([
    T.StructField("objectName", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
])

# Access log (objects touched by each statement).
ACCESS_HISTORY_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("role_name", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("direct_objects_accessed", T.ArrayType(ACCESSED_OBJECT)),
    T.StructField("privilege", T.StringType()),
])

CREDIT_MONITORS_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("quota", T.DecimalType(18, 2)),
    T.StructField("percent", T.IntegerType()),
    T.StructField("action", T.StringType()),
])

ROLE_LIMITS_SCHEMA = T.StructType([
    T.StructField("role_name", T.StringType()),
    T.StructField("timeout_s", T.IntegerType()),
])

ROLE_GRANTS_SCHEMA = T.StructType([
    T.StructField("role_name", T.StringType()),
    T.StructField("privilege", T.StringType()),
    T.StructField("object_name", T.StringType()),
])
