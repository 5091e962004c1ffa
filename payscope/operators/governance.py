"""Role-governed reads: object grants, row policies and name masks.

Policies are plain Column expressions built from a role argument, so Catalyst
folds the role away and a governed read is ``Project(mask, Filter(policy,
scan))``. These are data-side policies: anyone holding the session or the
files can bypass them, so real separation writes one extract per role and
protects each with storage permissions (see :func:`write_role_extracts`).

Role matrix:

=============== ========== ========= ============================ ===============
role            fact table aggregate rows passed by the row policy employee_name
=============== ========== ========= ============================ ===============
ACCOUNTADMIN    yes        yes       all                          clear
HR_ANALYST      yes        yes       all                          partly masked
AUDITOR         yes        no        department has "public works" clear
PUBLIC_ACCESS   no         yes       all                          redacted
any other       no         no        none                         redacted
=============== ========== ========= ============================ ===============
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.masking import REDACTED, contains_any, partial_mask
from payscope.operators.compensation import pay_summary, public_aggregate
from payscope.operators.joins import join_on_keys
from payscope.schemas import AGGREGATE_KEYS
from payscope.sources.publish import publish_table

ACCOUNTADMIN = "ACCOUNTADMIN"
HR_ANALYST = "HR_ANALYST"
AUDITOR = "AUDITOR"
PUBLIC_ACCESS = "PUBLIC_ACCESS"
OTHER = "OTHER"

FACT_TABLE = "fct_employee_compensation"
AGGREGATE_VIEW = "agg_compensation_by_job_family"

# Which roles may select from which governed relation.
GRANTS: dict[str, frozenset[str]] = {
    FACT_TABLE: frozenset({ACCOUNTADMIN, HR_ANALYST, AUDITOR}),
    AGGREGATE_VIEW: frozenset({ACCOUNTADMIN, HR_ANALYST, PUBLIC_ACCESS}),
}

# Departments the auditor may see, matched as case-insensitive substrings.
AUDITOR_DEPARTMENTS: tuple[str, ...] = ("Public Works",)

ALL_ROLES: tuple[str, ...] = (ACCOUNTADMIN, HR_ANALYST, AUDITOR, PUBLIC_ACCESS, OTHER)


class AccessDenied(PermissionError):
    """The role holds no grant on the relation."""


def may_read(role: str | None, relation: str) -> bool:
    return role is not None and role in GRANTS.get(relation, frozenset())


def name_mask(col: Column, role: str | None) -> Column:
    """What ``role`` sees of a name: clear, partly masked or redacted."""
    if role in (ACCOUNTADMIN, AUDITOR):
        return col
    if role == HR_ANALYST:
        return partial_mask(col)
    return F.lit(REDACTED)


def row_policy(department: Column, role: str | None,
               departments: Iterable[str] = AUDITOR_DEPARTMENTS) -> Column:
    """Whether ``role`` may see a row, from its department; NULL hides the row."""
    if role in (ACCOUNTADMIN, HR_ANALYST, PUBLIC_ACCESS):
        return F.lit(True)
    if role == AUDITOR:
        return contains_any(department, departments)
    return F.lit(False)


def mask_column(df: DataFrame, col: str, role: str | None) -> DataFrame:
    return df.withColumn(col, name_mask(F.col(col), role))


def filter_rows(df: DataFrame, role: str | None, department_col: str = "department",
                departments: Iterable[str] = AUDITOR_DEPARTMENTS) -> DataFrame:
    return df.filter(row_policy(F.col(department_col), role, departments))


def read_fact_as(fact: DataFrame, role: str | None,
                 departments: Iterable[str] = AUDITOR_DEPARTMENTS) -> DataFrame:
    """The role's extract of the fact: refused without a grant, else filtered then masked."""
    if not may_read(role, FACT_TABLE):
        raise AccessDenied(f"role {role!r} may not read {FACT_TABLE}")
    return mask_column(filter_rows(fact, role, departments=departments), "employee_name", role)


def aggregate_as(fact: DataFrame, role: str | None, mask_first: bool = False,
                 keys: Sequence[str] = AGGREGATE_KEYS, k: int = 5) -> DataFrame:
    """The role's read of the published aggregate.

    Row policies of the fact apply beneath the aggregate. By default people are
    counted on clear names, which never reach the output; ``mask_first=True``
    counts the names as the role sees them, so masks that collide shrink the
    groups (and a redacting role sees no group at all).
    """
    rows = filter_rows(fact, role)
    if mask_first:
        rows = mask_column(rows, "employee_name", role)
    return public_aggregate(rows, keys, k=k)


def read_aggregate_as(fact: DataFrame, role: str | None, mask_first: bool = False) -> DataFrame:
    if not may_read(role, AGGREGATE_VIEW):
        raise AccessDenied(f"role {role!r} may not read {AGGREGATE_VIEW}")
    return aggregate_as(fact, role, mask_first=mask_first)


def tag_role(df: DataFrame, role: str) -> DataFrame:
    return df.select(F.lit(role).alias("role"), *df.columns)


def _passes_every_row(role: str | None) -> bool:
    return role in (ACCOUNTADMIN, HR_ANALYST, PUBLIC_ACCESS)


def governed_extracts(fact: DataFrame, relation: str, roles: Sequence[str] = ALL_ROLES,
                      mask_first: bool = False) -> DataFrame:
    """Every permitted role's read of a relation, tagged with the role.

    Refused roles contribute no rows. For the aggregate counted on clear names,
    roles whose row policy passes every row read the same result, so it is
    computed once and tagged for each of them.
    """
    permitted = [r for r in roles if may_read(r, relation)]
    if not permitted:
        raise AccessDenied(f"no listed role may read {relation}")
    frames = []
    if relation == AGGREGATE_VIEW and not mask_first:
        shared = [r for r in permitted if _passes_every_row(r)]
        if shared:
            agg = aggregate_as(fact, shared[0])
            tags = F.explode(F.array(*[F.lit(r) for r in shared])).alias("role")
            frames.append(agg.select(tags, *agg.columns))
        permitted = [r for r in permitted if r not in shared]
    for role in permitted:
        if relation == FACT_TABLE:
            frames.append(tag_role(read_fact_as(fact, role), role))
        else:
            frames.append(tag_role(read_aggregate_as(fact, role, mask_first), role))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def masked_aggregates(fact: DataFrame, roles: Sequence[str] = (ACCOUNTADMIN, HR_ANALYST,
                                                               PUBLIC_ACCESS),
                      keys: Sequence[str] = AGGREGATE_KEYS, k: int = 5) -> DataFrame:
    """The aggregate computed on masked names per role (names masked before counting).

    For roles that see every row only the distinct-name count depends on the
    role, so the pay statistics are computed once and the masked counts of all
    such roles come from one more aggregate; other roles are computed apart.
    """
    keys = list(keys)
    shared = [r for r in roles if _passes_every_row(r)]
    frames = []
    if shared:
        name = F.col("employee_name")
        counts = fact.groupBy(*keys).agg(*[
            F.count_distinct(name_mask(name, r)).alias(f"__count_{i}")
            for i, r in enumerate(shared)])
        stats = pay_summary(fact, keys).drop("employee_count")
        joined = join_on_keys(counts, stats, keys)
        per_role = F.explode(F.array(*[
            F.struct(F.lit(r).alias("role"), F.col(f"__count_{i}").alias("employee_count"))
            for i, r in enumerate(shared)])).alias("__r")
        tagged = joined.select(per_role, *joined.columns).select(
            F.col("__r.role").alias("role"), *keys,
            F.col("__r.employee_count").cast("long").alias("employee_count"),
            "total_pay", "avg_pay", "median_pay", "min_pay", "max_pay")
        frames.append(tagged.filter(F.col("employee_count") >= F.lit(k)))
    for role in roles:
        if role not in shared:
            frames.append(tag_role(aggregate_as(fact, role, mask_first=True, keys=keys, k=k), role))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_role_extracts(extracts: DataFrame, path: str) -> DataFrame:
    """Store role-tagged extracts, one folder per role, replacing earlier ones."""
    return publish_table(extracts, path, partition_by=("role",))
