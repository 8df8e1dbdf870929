"""Small pandas/NumPy models of the analyses, written from their definitions.

They process one series at a time with plain loops, which makes them slow but
easy to check by eye; tests compare the Spark jobs with them on small inputs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

ACCEL = ["accel_x", "accel_y", "accel_z"]


def ordered_valid(rec: pd.DataFrame) -> pd.DataFrame:
    valid = rec.dropna(subset=ACCEL).copy()
    order = ["_time", "packet_id", "gyro_x", "gyro_y", "gyro_z", *ACCEL,
             "quat_x", "quat_y", "quat_z", "quat_w"]
    valid = valid.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    valid["m"] = np.sqrt(valid.accel_x ** 2 + valid.accel_y ** 2 + valid.accel_z ** 2) / 4096
    return valid


def change_scores(m: np.ndarray, width: int = 100, jump: int = 5) -> list[tuple[int, float]]:
    h = width // 2
    n = len(m)
    out = []
    for k in range(0, n):
        if k % jump == 0 and h <= k < n - h:
            diff = m[k - h:k].mean() - m[k:k + h].mean()
            out.append((k, (h / 2) * diff * diff))
    return out


def change_points(scores: list[tuple[int, float]], n_breaks: int = 5, order: int = 10):
    c = len(scores)
    rounded = [round(s, 9) for _, s in scores]
    peaks = []
    for i, (k, s) in enumerate(scores):
        neighbours = [rounded[(i + o) % c] for o in range(-order, order + 1) if o != 0]
        if all(rounded[i] > v for v in neighbours):
            peaks.append((rounded[i], k, s))
    peaks.sort(key=lambda p: (-p[0], -p[1]))
    return [(k, s) for _, k, s in peaks[:n_breaks]]


def zone_histogram(rec: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for rid, part in rec.groupby("recording_id"):
        v = ordered_valid(part)
        breaks = [k for k, _ in change_points(change_scores(v.m.to_numpy()))]
        v["zone"] = [sum(1 for b in breaks if b <= p) for p in range(len(v))]
        us = (v._time - pd.Timestamp("1970-01-01")) // pd.Timedelta(microseconds=1)
        v["b"] = us // 10_000
        occ = v.groupby("b").agg(ax=("accel_x", lambda s: (s / 4096).mean()),
                                 ay=("accel_y", lambda s: (s / 4096).mean()),
                                 az=("accel_z", lambda s: (s / 4096).mean()),
                                 zone=("zone", "mean"))
        buckets = np.arange(occ.index.min(), occ.index.max() + 1)
        filled = {c: np.interp(buckets, occ.index.to_numpy(), occ[c].to_numpy())
                  for c in ["ax", "ay", "az", "zone"]}
        mag = np.sqrt(filled["ax"] ** 2 + filled["ay"] ** 2 + filled["az"] ** 2)
        impact = (mag > 1).astype(int) + (mag > 2) + (mag > 3)
        zone = np.floor(filled["zone"]).astype(int)
        df = pd.DataFrame({"zone": zone, "impact": impact})
        for (z, i), n in df.groupby(["zone", "impact"]).size().items():
            rows.append((rid, int(z), int(i), int(n)))
    return pd.DataFrame(rows, columns=["recording_id", "zone", "impact", "buckets"])


def isclose(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None or (a != a and b != b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
