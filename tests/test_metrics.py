"""Run metrics against brute-force Python on small made-up runs with ties and odd rows."""

from __future__ import annotations

import math
import random

import pytest

from patentlens.operators.metrics import (clean_scores, exact_percentile, quantile_cut_metrics,
                                          rank_metrics, running_sums, topk_metrics)

SCHEMA = "run_id long, patent_id string, y int, score double, label_pct int"


def make_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for run in range(12):
        n = rng.choice([1, 2, 3, 5, 8, 13, 40])
        for i in range(n):
            score = rng.choice([0.1, 0.2, 0.2, 0.5, 0.9]) if run % 3 == 0 else round(rng.random(), 3)
            rows.append((run, f"p{i:03d}", int(rng.random() < 0.3), score, [5, 10, 15, 20][run % 4]))
    rows.append((99, "a", 1, 0.5, 10))
    rows.append((99, "b", 1, 0.5, 10))
    rows.append((98, "a", 0, float("nan"), 10))
    rows.append((98, "b", 1, None, 10))
    return rows


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None, None
    u = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    ap, prev = 0.0, 0.0
    for s in sorted({s for _, s in pairs}, reverse=True):
        sel = [y for y, t in pairs if t >= s]
        rec = sum(sel) / len(pos)
        ap += (rec - prev) * (sum(sel) / len(sel))
        prev = rec
    return u / (len(pos) * len(neg)), ap


def by_run(rows):
    runs = {}
    for r, pid, y, s, t in rows:
        if s is None or (isinstance(s, float) and math.isnan(s)):
            continue
        runs.setdefault(r, []).append((pid, y, s, t))
    return runs


def test_rank_metrics_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["run_id"]: r for r in rank_metrics(clean_scores(df, ["run_id"]), ["run_id"], n_buckets=3).collect()}
    runs = by_run(rows)
    assert set(got) == set(runs)
    for run, items in runs.items():
        auc, ap = brute_auc([(y, s) for _, y, s, _ in items])
        if auc is None:
            assert got[run]["auroc"] is None and got[run]["auprc"] is None
        else:
            assert got[run]["auroc"] == pytest.approx(auc, abs=1e-12)
            assert got[run]["auprc"] == pytest.approx(ap, abs=1e-12)


def test_reversed_scores_flip_auroc(spark):
    rows = [r for r in make_rows(3) if r[3] is not None and not math.isnan(r[3])]
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame([(r, p, y, -s, t) for r, p, y, s, t in rows], SCHEMA)
    ra = {r["run_id"]: r["auroc"] for r in rank_metrics(a, ["run_id"]).collect()}
    rb = {r["run_id"]: r["auroc"] for r in rank_metrics(b, ["run_id"]).collect()}
    for k, v in ra.items():
        if v is not None:
            assert rb[k] == pytest.approx(1 - v, abs=1e-12)


@pytest.mark.parametrize("rounding", ["half_even", "ceil"])
def test_topk_brute_force(spark, rounding):
    rows = make_rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["run_id"], r["k_pct"]): r for r in
           topk_metrics(clean_scores(df, ["run_id"]), ["run_id"], (5, 10, 15, 20, 50), rounding, n_buckets=2).collect()}
    for run, items in by_run(rows).items():
        order = sorted(items, key=lambda x: (-x[2], x[0]))
        n, n_pos = len(items), sum(y for _, y, _, _ in items)
        for k in (5, 10, 15, 20, 50):
            raw = n * k / 100
            m = max(1, round(raw) if rounding == "half_even" else math.ceil(raw))
            tp = sum(y for _, y, _, _ in order[:m])
            r = got[(run, k)]
            assert (r["m"], r["tp"], r["fp"], r["fn"], r["tn"]) == (m, tp, m - tp, n_pos - tp, n - m - (n_pos - tp))


def test_quantile_cut_brute_force(spark):
    rows = make_rows(5)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["run_id"]: r for r in quantile_cut_metrics(clean_scores(df, ["run_id"]), ["run_id"]).collect()}
    for run, items in by_run(rows).items():
        xs = sorted(s for _, _, s, _ in items)
        q = (100 - items[0][3]) / 100.0
        h = (len(xs) - 1) * q
        lo, hi = math.floor(h), math.ceil(h)
        thr = xs[lo] + (xs[hi] - xs[lo]) * (h - lo)
        tp = sum(1 for _, y, s, _ in items if s >= thr and y == 1)
        m = sum(1 for _, _, s, _ in items if s >= thr)
        assert got[run]["threshold"] == pytest.approx(thr, abs=1e-15)
        assert (got[run]["tp"], got[run]["fp"]) == (tp, m - tp)


def test_running_sums_with_tiebreak(spark):
    rows = [(k, float(v), f"id{i}", 1) for k in range(3) for i, v in enumerate([5, 3, 3, 9, 1, 3, 7])]
    df = spark.createDataFrame(rows, "k int, v double, id string, one int")
    got = running_sums(df, ["k"], "v", ["one"], n_buckets=3, tiebreak=["id"]).collect()
    for r in got:
        same_key = sorted([x for x in rows if x[0] == r["k"]], key=lambda x: (x[1], x[2]))
        assert r["cum_one"] == [x[2] for x in same_key].index(r["id"]) + 1


def test_exact_percentile(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, None), (2, 7.0)], "k int, v double")
    got = {r["k"]: r["v"] for r in exact_percentile(df, ["k"], "v", 0.5).collect()}
    assert got == {1: 2.0, 2: 7.0}


def test_equal_scores_are_cut_by_patent_id(spark):
    # ids of different lengths and with a common beginning, in an order of their own
    ids = [f"{p}{i}" for p in ("", "D", "RE", "1234567", "é") for i in range(40)]
    rows = [("r", i, int(n % 3 == 0), 0.5) for n, i in enumerate(ids)]
    df = spark.createDataFrame(rows, "run string, patent_id string, y int, score double")
    got = {r.k_pct: (r.m, r.tp) for r in topk_metrics(df, ["run"]).collect()}
    ordered = sorted(rows, key=lambda r: r[1].encode())
    assert got == {k: (2 * k, sum(r[2] for r in ordered[:2 * k])) for k in (5, 10, 15, 20)}
