"""The all-polls export alert table against a poll-by-poll brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from payscope.operators.alerts import export_alert_table, pii_read_alerts
from payscope.operators.monitoring import  pii_access_spikes
from payscope.sources.tables import scan_query_history


def brute_force_alerts(root: str) -> dict:
    """Replay every 15-minute poll separately with the volume-anomaly rules."""
    log = pq.read_table(f"{root}/query_history.parquet").to_pandas()
    log = log.drop_duplicates("query_id")
    log["start_time"] = pd.to_datetime(log["start_time"], utc=True).dt.tz_localize(None)
    last = log["start_time"].max()
    reads = log[log["query_type"].isin(["SELECT", "UNLOAD", "COPY"])].copy()
    reads["day"] = reads["start_time"].dt.normalize()
    reads = reads.sort_values("start_time")
    times = reads["start_time"].to_numpy()
    first_b = log["start_time"].min().ceil("15min")
    polls = pd.date_range(first_b, last + pd.Timedelta(minutes=15), freq="15min")
    found = {}
    for b in polls:
        day = b.normalize()
        if day == b:
            continue  # a midnight poll sees nothing of its own day
        lo = np.searchsorted(times, np.datetime64(b - pd.Timedelta(days=30)), "left")
        hi = np.searchsorted(times, np.datetime64(b), "left")
        win = reads.iloc[lo:hi]
        if win.empty or not (win["day"] == day).any():
            continue
        daily = win.groupby(["user_name", "role_name", "day"], dropna=False)["rows_produced"] \
                   .agg(lambda v: v.sum() if v.notna().any() else np.nan).reset_index()
        stats = daily.groupby("user_name")["rows_produced"].agg(["mean", "std"])
        daily = daily.join(stats, on="user_name")
        today = daily[daily["day"] == day]
        for r in today.itertuples():
            x, m, s = r.rows_produced, r.mean, r.std
            if np.isnan(x) or np.isnan(s):
                continue
            sev = "CRITICAL" if x > m + 3 * s else "WARNING" if x > m + 2 * s else None
            if sev is None:
                continue
            key = (r.user_name, r.role_name, day.date(), sev)
            if key not in found:
                found[key] = (b.to_pydatetime(), int(x), (x - m) / s if s > 0 else None)
    return found


def test_alert_table_matches_poll_by_poll_replay(spark, sf001):
    rows = export_alert_table(scan_query_history(spark, sf001)).collect()
    got = {}
    for r in rows:
        at = r["first_alert_at"]
        if at.tzinfo is not None:
            at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        got[(r["user_name"], r["role_name"], r["query_date"], r["anomaly_severity"])] = (
            at, r["rows_extracted"], r["z_score"])
    want = brute_force_alerts(sf001)
    assert set(got) == set(want)
    for key, (at, x, z) in want.items():
        g_at, g_x, g_z = got[key]
        assert g_at == at and g_x == x
        assert (g_z is None and z is None) or abs(g_z - z) < 1e-9 * max(1.0, abs(z))
    assert len(want) > 0
