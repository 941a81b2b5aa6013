"""Monitoring rules compared with a direct, loop-based evaluation of their definitions."""

from __future__ import annotations

import json
import math

import pandas as pd

from hirelens.operators import metrics
from hirelens.sources.tables import read_table

STEP, LOOK = 15_000_000, 300_000_000


def _grid(us):
    lo = math.ceil(min(us) / STEP) * STEP
    hi = math.floor(max(us) / STEP) * STEP
    return list(range(lo, hi + 1, STEP))


def _runs(times_ok: dict, grid, alert, instance, seconds):
    out, start, peak, prev = [], None, None, None
    dur = seconds * 1_000_000
    for t in grid + [None]:
        if t is not None and t in times_ok:
            if start is None:
                start, peak = t, times_ok[t]
            peak = max(peak, times_ok[t])
            prev = t
            continue
        if start is not None:
            if prev - start >= dur:
                out.append((alert, instance, start, start + dur, prev, float(peak)))
            start = None
    return out


def brute(pdf: pd.DataFrame):
    pdf = pdf.drop_duplicates(["metric", "labels", "ts"])
    pdf = pdf.assign(us=pdf["ts"].map(lambda x: int(pd.Timestamp(x).value // 1000)))
    grid = _grid(pdf["us"].tolist())
    series = {}
    for (metric, labels), g in pdf.groupby(["metric", "labels"]):
        series[(metric, labels)] = sorted(zip(g["us"], g["value"]))

    def value_at(points, t):
        best = None
        for us, v in points:
            if t - LOOK < us <= t:
                best = v
        return best

    found = []
    for alert, metric, job, op, thr, secs in metrics.SUSTAINED_RULES:
        for (m, labels), pts in series.items():
            lab = json.loads(labels)
            if m != metric or (job is not None and lab.get("job") != job):
                continue
            ok = {}
            for t in grid:
                v = value_at(pts, t)
                if v is not None and ((op == "==" and v == thr) or (op == ">" and v > thr)):
                    ok[t] = v
            found += _runs(ok, grid, alert, lab.get("instance"), secs)
    alert, used, maxm, limit, secs = metrics.RATIO_RULE
    by_inst = {}
    for (m, labels), pts in series.items():
        if m in (used, maxm):
            by_inst.setdefault(json.loads(labels)["instance"], {})[m] = pts
    for inst, d in by_inst.items():
        ok = {}
        for t in grid:
            u = value_at(d.get(used, []), t)
            x = value_at(d.get(maxm, []), t)
            if u is not None and x is not None and x != 0 and u / x > limit:
                ok[t] = u / x
        found += _runs(ok, grid, alert, inst, secs)
    alert, metric, limit, secs = metrics.ERROR_RATE_RULE
    per_inst = {}
    for (m, labels), pts in series.items():
        if m == metric:
            lab = json.loads(labels)
            per_inst.setdefault(lab["instance"], []).append((lab.get("status", ""), pts))
    for inst, lst in per_inst.items():
        ok = {}
        for t in grid:
            bad = total = 0.0
            for status, pts in lst:
                inc = 0.0
                for (p_us, p_v), (c_us, c_v) in zip(pts, pts[1:]):
                    if t - LOOK < p_us <= t and t - LOOK < c_us <= t:
                        inc += (c_v - p_v) if c_v >= p_v else c_v
                total += inc
                if status.startswith("5"):
                    bad += inc
            if total != 0 and bad / total > limit:
                ok[t] = bad / total
        found += _runs(ok, grid, alert, inst, secs)
    return found


def test_breaches_match_direct_evaluation(spark, sf001):
    samples = read_table(spark, sf001, "metric_samples")
    got = []
    for df in (metrics.sustained_breaches(samples), metrics.ratio_breaches(samples),
               metrics.error_rate_breaches(samples)):
        for r in df.collect():
            got.append((r.alert, r.instance, int(pd.Timestamp(r.started_at).value // 1000),
                        int(pd.Timestamp(r.fired_at).value // 1000),
                        int(pd.Timestamp(r.ended_at).value // 1000), r.peak))
    expected = brute(samples.toPandas())
    def key(row):
        return row[0], row[1], row[2]

    assert sorted(got, key=key) == sorted(expected, key=key)
    assert got, "the test tables should raise some alerts"
