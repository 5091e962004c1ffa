"""Per-group pandas functions for ``applyInPandas``.

Used only where a group is bounded by construction (one user's quarter-hour
partials: at most 96 rows per role and day) and the logic -- scoring every
poll of every day -- is array work the DataFrame API cannot express without
expanding each group into all its polls. The module is shipped to the
Python workers by value, so executors need only pandas and numpy.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- sensitive-read polls

BUCKETS_PER_DAY = 96  # 15-minute polls per day
POLLS_AT_ONCE = 1000


def read_alerts(quarters: np.ndarray, reads: np.ndarray) -> dict[tuple[int, str], tuple[int, int, float]]:
    """First WARNING and CRITICAL poll of each day of one user's sensitive reads.

    ``quarters`` are the quarter hours since 1970 with reads, ascending, and
    ``reads`` their numbers. A poll scores each day's reads so far against the
    mean and sample deviation of all days with reads so far, which change only
    after a quarter hour with reads. Returns ``(day, severity)`` with the poll
    (as a quarter hour), the day's reads and its z-score there.
    """
    days, column = np.unique(quarters // BUCKETS_PER_DAY, return_inverse=True)
    before, found = np.zeros(len(days)), {}
    for at in range(0, len(quarters), POLLS_AT_ONCE):
        own = column[at:at + POLLS_AT_ONCE]
        x = np.zeros((len(own), len(days)))
        x[np.arange(len(own)), own] = reads[at:at + POLLS_AT_ONCE]
        x = before + np.cumsum(x, axis=0)
        before, n = x[-1], (x > 0).sum(axis=1)
        mean = x.sum(axis=1) / n
        square = np.where(x > 0, x - mean[:, None], 0) ** 2
        sd = np.sqrt(square.sum(axis=1) / np.maximum(n - 1, 1))
        critical = (x > (mean + 3.0 * sd)[:, None]) & (n > 1)[:, None]
        warning = (x > (mean + 2.0 * sd)[:, None]) & (n > 1)[:, None] & ~critical
        for severity, hit in (("CRITICAL", critical), ("WARNING", warning)):
            for d in np.flatnonzero(hit.any(axis=0)).tolist():
                poll = int(hit[:, d].argmax())
                found.setdefault((int(days[d]), severity), (
                    int(quarters[at + poll]) + 1, int(x[poll, d]), float((x[poll, d] - mean[poll]) / sd[poll])))
    return found


# ---------------------------------------------------------------- export-alert polls

WINDOW_DAYS = 30

POLL_INPUT_COLUMNS = ("user_name", "role_name", "day", "bucket", "cnt", "s", "nn", "target",
                      "last_poll")

POLL_ALERT_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("role_name", T.StringType()),
    T.StructField("query_date", T.DateType()),
    T.StructField("anomaly_severity", T.StringType()),
    T.StructField("poll", T.IntegerType()),
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("z_score", T.DoubleType()),
])


def _score_day(cnt, s, nn, d: int, last_poll: int):
    """Severity arrays for the rows dated day ``d`` at polls 1 .. last_poll.

    ``cnt``, ``s`` and ``nn`` are (roles, days, 96) arrays of one user's
    quarter-hour partials. Poll j's window holds day d's buckets before j,
    days d-1 .. d-29 whole and day d-30's buckets from j on; days before the
    first array day hold nothing.
    """
    polls = np.arange(1, min(last_poll, BUCKETS_PER_DAY - 1) + 1)
    if len(polls) == 0:
        return polls, None, None, None, None
    before = (np.arange(BUCKETS_PER_DAY)[None, :] < polls[:, None]).astype("float64")
    after = 1.0 - before
    first_full = max(d - WINDOW_DAYS + 1, 0)
    oldest_day = d - WINDOW_DAYS

    def window(a):
        today = a[:, d, :] @ before.T                                 # (roles, polls)
        middle = a[:, first_full:d, :].sum(axis=2)                    # (roles, <= 29)
        parts = [today[:, None, :], np.repeat(middle[:, :, None], len(polls), axis=2)]
        if oldest_day >= 0:
            parts.append((a[:, oldest_day, :] @ after.T)[:, None, :])
        return np.concatenate(parts, axis=1)                          # (roles, days, polls)

    wc, ws, wn = window(cnt), window(s), window(nn)
    has_x = (wc > 0) & (wn > 0)
    x = np.where(has_x, ws, np.nan)
    n_x = has_x.sum(axis=(0, 1))
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.nansum(x, axis=(0, 1)) / n_x
        dev = np.where(has_x, x - mean[None, None, :], 0.0)
        sd = np.sqrt((dev ** 2).sum(axis=(0, 1)) / (n_x - 1))
    sd = np.where(n_x >= 2, sd, np.nan)
    today_x = x[:, 0, :]
    with np.errstate(invalid="ignore"):
        critical = today_x > mean + 3.0 * sd
        warning = (today_x > mean + 2.0 * sd) & ~critical
        z = np.where(sd > 0, (today_x - mean) / np.where(sd > 0, sd, 1.0), np.nan)
    return polls, today_x, critical, warning, z


def user_poll_alerts(pdf: pd.DataFrame) -> pd.DataFrame:
    """First WARNING and CRITICAL poll of each of one user's (role, day) rows.

    Input: the user's 15-minute partials (``day``, ``bucket`` = quarter hour,
    ``cnt`` statements, ``s`` summed rows, ``nn`` non-null row counts) for the
    alert days to score (``target``) and the 30 days before each, with
    ``last_poll``, the last poll index of the row's day. Every (role, day) with
    a statement in a poll's window is one daily row; the user's mean and sample
    deviation of rows over those rows score the rows dated the poll's day.
    """
    user = pdf["user_name"].iloc[0]
    day0 = pdf["day"].min()
    offsets = np.array([(d - day0).days for d in pdf["day"]], dtype=np.int64)
    # Sorted roles (NULL first) fix the summation order, so reruns agree to the bit.
    present = pdf["role_name"].drop_duplicates().tolist()
    roles = pd.Index(sorted(present, key=lambda r: (r is not None, r or "")))
    r_idx = roles.get_indexer(pdf["role_name"])
    k = pdf["bucket"].to_numpy()
    shape = (len(roles), int(offsets.max()) + 1, BUCKETS_PER_DAY)
    cnt = np.zeros(shape)
    s = np.zeros(shape)
    nn = np.zeros(shape)
    np.add.at(cnt, (r_idx, offsets, k), pdf["cnt"].to_numpy(dtype="float64"))
    np.add.at(s, (r_idx, offsets, k), pdf["s"].fillna(0).to_numpy(dtype="float64"))
    np.add.at(nn, (r_idx, offsets, k), pdf["nn"].to_numpy(dtype="float64"))
    targets = pdf.loc[pdf["target"].to_numpy(dtype=bool), ["day", "last_poll"]] \
                 .groupby("day")["last_poll"].max()
    out = []
    for day, last_poll in targets.items():
        d = (day - day0).days
        polls, today_x, critical, warning, z = _score_day(cnt, s, nn, d, int(last_poll))
        if today_x is None:
            continue
        for label, hit in (("CRITICAL", critical), ("WARNING", warning)):
            for r in range(len(roles)):
                where = np.flatnonzero(hit[r])
                if len(where):
                    j = where[0]
                    out.append((user, roles[r], day, label, int(polls[j]), int(today_x[r, j]),
                                float(z[r, j]) if not np.isnan(z[r, j]) else None))
    return pd.DataFrame(out, columns=[f.name for f in POLL_ALERT_SCHEMA.fields])
