"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key, so NULL and '' hash apart.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns' text joined by '-', NULL as a token.

    ``(2020, 'FISCAL', 'Jane Doe', '1001', 'DPW', '21')`` hashes to
    ``d0e19dffdd6e1cadc6fa399a2632e924``.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
