"""Reports over scored runs, and per-field measures, against plain Python on small tables made up for the test."""

import datetime
import math
import random
from collections import defaultdict
from itertools import product
from statistics import mean, pstdev, stdev

import numpy as np
import pytest

from patentlens.plans import evaluation, fields, ingest
from patentlens.sources.tables import SCHEMAS

DAY = datetime.date(2010, 1, 5)
PCTS = (5, 10, 15, 20)


def rank_metrics(rows):
    pos, neg = ([s for _, y, s in rows if y == v] for v in (1, 0))
    if not pos or not neg:
        return None, None
    won = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    precision = [sum(p >= s for p in pos) / sum(r[2] >= s for r in rows) for s in pos]
    return won / len(pos) / len(neg), mean(precision)


def confusion(rows, chosen):
    tp, fp = (sum(r[1] == v for r in chosen) for v in (1, 0))
    fn, tn = (sum(r[1] == v for r in rows) - n for v, n in ((1, tp), (0, fp)))
    precision, recall = tp / (tp + fp) if tp + fp else 0.0, tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return {"precision": precision, "recall": recall, "f1": f1, "accuracy": (tp + tn) / len(rows), "dor": (tp + .5) * (tn + .5) / (fp + .5) / (fn + .5)}


def top_k(rows, pct, up=False):
    size = len(rows) * pct / 100
    m = max(1, math.ceil(size) if up else round(size))
    return confusion(rows, sorted(rows, key=lambda r: (-r[2], r[0]))[:m])


def quantile_cut(rows, pct):
    cut = np.percentile([s for _, _, s in rows], 100 - pct)
    return confusion(rows, [r for r in rows if r[2] >= cut])


def spread(values, f=stdev):
    values = [v for v in values if v is not None]
    return f(values) if len(values) > (f is stdev) else None


def average(values):
    values = [v for v in values if v is not None]
    return mean(values) if values else None


class Log:
    """A made-up prediction log and its runs with usable scores."""

    def __init__(self):
        self.rng, self.rows, self.runs = random.Random(9), [], []
        for model, seed, config in product(["RF", "SVM"], range(4), ["BIBLIO_ONLY", "a", "b", "b+a", "c"]):
            self.add("subset_search", "v0", 10, config, model, seed)
        for pct, model, seed, config in product([5, 20], ["RF", "SVM"], range(3), ["BIBLIO", "BIBLIO+25", "BIBLIO+6focal"]):
            self.add("threshold_sweep", "v0", pct, config, model, seed)
        for pct, field, model, seed, config in product([5], ["01", "02", "03"], ["RF", "SVM"], range(5), ["BIBLIO", "BIBLIO+6focal"]):
            self.add("per_field", "v0", pct, config, model, seed, field, worse=config == "BIBLIO" and field == "01")
        for version, model, seed, config in product(["v0", "v2a"], ["RF", "SVM"], range(4), ["FOCAL6"]):
            self.add("prompt_compare", version, 10, config, model, seed)

    def add(self, experiment, version, pct, config, model, seed, field=None, worse=False):
        run, n = len(self.runs) + 1, self.rng.randrange(12, 30)
        patents = self.rng.sample(range(40), n)
        score = lambda y: self.rng.randrange(0 if worse else 3 * y, 8) / 8
        rows = [(f"p{p:02d}", y, score(y)) for p in patents for y in [int(self.rng.random() < 0.3)]]
        lost = {7: None, 60: float("nan")}.get(run, 0)
        self.rows += [(run, experiment, version, pct, config, model, seed, field, p, y, s if lost == 0 else lost) for p, y, s in rows]
        self.runs.append({"experiment": experiment, "dataset": version, "label_pct": pct, "config": config, "model": model, "seed": seed, "field": field,
                          "rows": rows if lost == 0 else []})

    def groups(self, experiment, *keys):
        out = defaultdict(list)
        for run in self.runs:
            if run["experiment"] == experiment and run["rows"]:
                out[tuple(run[k] for k in keys)].append(run)
        return out

    def gains(self, experiment, treated, baseline, keys, value):
        """Differences by ``keys`` between runs that differ from each other in one attribute."""
        name = "dataset" if treated == "v2a" else "config"
        side = lambda v: {tuple(r[k] for k in (*keys, "seed")): value(r) for r in self.runs if r["experiment"] == experiment and r[name] == v and r["rows"]}
        old, out = side(baseline), defaultdict(list)
        for key, new in side(treated).items():
            if new is not None and old.get(key) is not None:
                out[key[:-1]].append(new - old[key])
        return out


@pytest.fixture(scope="module")
def log():
    return Log()


@pytest.fixture(scope="module")
def root(spark, log, tmp_path_factory):
    folder = tmp_path_factory.mktemp("log")
    spark.createDataFrame(log.rows, SCHEMAS["prediction_log"]).repartition(5).write.parquet(f"{folder}/prediction_log.parquet")
    patents = [(f"p{p:02d}", "utility", DAY, None, None, None, ["1", "01,02", None, "2"][p % 4]) for p in range(39)]
    spark.createDataFrame(patents, SCHEMAS["patent"]).write.parquet(f"{folder}/patent.parquet")
    return str(folder)


def auroc(run):
    return rank_metrics(run["rows"])[0]


def check(found, wanted, n_keys):
    """Compare rows by their first columns, numbers with a tolerance."""
    got = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in found.collect()}
    assert set(got) == set(wanted)
    for key, values in wanted.items():
        assert len(got[key]) == len(values)
        for a, b in zip(got[key], values):
            assert a == b if b is None or isinstance(b, str) else a == pytest.approx(b, abs=1e-9), key


def test_subset_slots(spark, root, log):
    slots = {}
    for (config,), runs in log.groups("subset_search", "config").items():
        for k in PCTS:
            found = [top_k(r["rows"], k) for r in runs]
            values = [f([m[name] for m in found]) for name in ("precision", "recall", "f1", "dor") for f in (average, spread)]
            slots[config, 0 if config == "BIBLIO_ONLY" else config.count("+") + 1, k] = (*values, len(runs))
    check(evaluation.subset_slot_metrics(spark, root), slots, 3)
    winners, places = {}, defaultdict(list)
    for k, (name, at) in product(PCTS, {"Precision": 0, "Recall": 2, "DOR": 6}.items()):
        in_slot = [(config, size, round(v[at], 5), round(v[at + 1], 5)) for (config, size, pct), v in slots.items() if pct == k]
        base = next(m for config, _, m, _ in in_slot if config == "BIBLIO_ONLY")
        for rank, (config, size, m, s) in enumerate(sorted(in_slot, key=lambda r: (-r[2], r[1], r[0])), 1):
            places[config, size].append(rank)
            winners[k, name, rank] = (config, size, m, s, base, m - base)
    check(evaluation.subset_slot_winners(spark, root), winners, 3)
    check(evaluation.subset_consensus(spark, root), {c: tuple(sum(r <= n for r in ranks) for n in (1, 3, 5)) for c, ranks in places.items()}, 2)


def test_forward_selection(spark, root, log):
    means = {frozenset() if c == "BIBLIO_ONLY" else frozenset(c.split("+")): (c, average(map(auroc, runs))) for (c,), runs in log.groups("subset_search", "config").items()}
    current, path = frozenset(), {}
    while more := [(-m, min(s - current), c, s) for s, (c, m) in means.items() if current < s and len(s) == len(current) + 1]:
        _, added, config, chosen = min(more, key=lambda r: r[:2])
        path[len(path) + 1,] = (added, config, means[chosen][1], means[chosen][1] - means[current][1])
        current = chosen
    check(evaluation.forward_selection_path(spark, root), path, 1)


def test_threshold_sweep(spark, root, log):
    want, names = {}, ["auroc", "auprc", "precision", "recall", "f1", "accuracy", "dor"]
    for key, runs in log.groups("threshold_sweep", "label_pct", "config", "model").items():
        found = [dict(zip(names, rank_metrics(r["rows"]))) | quantile_cut(r["rows"], key[0]) for r in runs]
        ys = [y for r in runs for _, y, _ in r["rows"]]
        want[key] = (100 * mean(ys), len(runs), *[f([m[n] for m in found]) for n in names for f in (average, spread)])
    check(evaluation.threshold_sweep_summary(spark, root), want, 3)
    gains = {(pct, model, config): d for config in ("BIBLIO+25", "BIBLIO+6focal")
             for (pct, model), d in log.gains("threshold_sweep", config, "BIBLIO", ["label_pct", "model"], auroc).items()}
    best = {}
    for pct in (5, 20):
        good = [(-mean(d), model, config, sum(x > 0 for x in d), len(d)) for (p, model, config), d in gains.items() if p == pct and mean(d) > 0]
        best[pct,] = (min(good)[1], min(good)[2], -min(good)[0], *min(good)[3:], True) if good else (None,) * 5 + (False,)
    check(evaluation.best_delta_per_threshold(spark, root), best, 1)
    signs = evaluation.sign_test_of_wins(spark, root).where("metric = 'auroc'").select("label_pct", "model", "config", "wins", "n", "p_sign")
    tail = lambda w, n: sum(math.comb(n, i) for i in range(w, n + 1)) / 2**n
    check(signs, {k: (sum(x > 0 for x in d), len(d), tail(sum(x > 0 for x in d), len(d))) for k, d in gains.items()}, 3)


def test_per_field_gains(spark, root, log):
    cells = {}
    for name, value in (("auroc", auroc), ("dor", lambda r: quantile_cut(r["rows"], r["label_pct"])["dor"])):
        for key, d in log.gains("per_field", "BIBLIO+6focal", "BIBLIO", ["label_pct", "field", "model"], value).items():
            std = spread(d)
            t = mean(d) / (std / math.sqrt(len(d))) if std else None
            cells[(name, *key)] = (mean(d), std, sum(x > 0 for x in d), len(d), t)
    tested = evaluation.per_field_delta_tests(spark, root)
    check(tested.select("metric", "label_pct", "field", "model", "delta_mean", "delta_std", "wins", "n_seeds", "t_stat"), cells, 4)
    rows = tested.collect()
    for name in ("auroc", "dor"):
        family = sorted((r for r in rows if r["metric"] == name and r.p_paired is not None), key=lambda r: r.p_paired)
        for i, r in enumerate(family):
            adjusted = min(1, *[q.p_paired * len(family) / (j + 1) for j, q in enumerate(family) if j >= i])
            assert r.p_bh == pytest.approx(adjusted) and (r.sig_bh_05, r.sig_bh_10) == (adjusted < 0.05, adjusted < 0.1)
    counts = {(name, 5): (len(c := [r for r in rows if r["metric"] == name]), sum(r.p_bh is not None for r in c), sum(r.sig_bh_05 for r in c),
                          sum(r.sig_bh_10 for r in c), mean(r.delta_mean for r in c)) for name in ("auroc", "dor")}
    check(evaluation.per_field_significance_counts(spark, root), counts, 2)
    thin = {}
    for (field,), runs in log.groups("per_field", "field").items():
        pos = [sum(y for _, y, _ in r["rows"]) for r in runs]
        noise = average([v[1] for k, v in cells.items() if k[0] == "auroc" and k[2] == field])
        thin[field,] = (mean(len(r["rows"]) for r in runs), sum(pos) / sum(len(r["rows"]) for r in runs), mean(pos), noise, len(runs))
    check(evaluation.thin_cell_diagnosis(spark, root), thin, 1)


def test_prompt_comparison(spark, root, log):
    want = {}
    for key, d in log.gains("prompt_compare", "v2a", "v0", ["config", "model"], auroc).items():
        wins, losses = sum(x > 0 for x in d), sum(x < 0 for x in d)
        lead = wins - losses or mean(d)
        want[key] = (mean(d), pstdev(d), wins, losses, d.count(0), len(d), "v2a" if lead > 0 else "v0" if lead < 0 else "tie")
    check(evaluation.prompt_head_to_head(spark, root), want, 2)
    cells = list(want.values())
    share = lambda x: sum(c[2] >= x * c[5] for c in cells)
    tally = (sum(c[0] > 0 for c in cells), sum(c[2] > c[3] for c in cells), sum(c[6] == "tie" for c in cells), share(0.5), share(0.6), share(0.7), mean(c[0] for c in cells))
    check(evaluation.prompt_consistency_tally(spark, root), {(len(cells),): tally}, 1)

    member = {f"p{p:02d}": [["01"], ["01", "02"], [], ["02"]][p % 4] for p in range(39)}
    slices, pairs = defaultdict(list), defaultdict(dict)
    for run in log.runs:
        for field in ("GLOBAL", "01", "02") if run["experiment"] == "prompt_compare" else ():
            if rows := [r for r in run["rows"] if field == "GLOBAL" or field in member.get(r[0], [])]:
                value = rank_metrics(rows)[0] if len(rows) >= 5 else None
                slices[run["dataset"], run["config"], run["model"], field].append((value, top_k(rows, 10, up=True)["precision"], len(rows)))
                pairs[field, run["config"], run["model"]][run["dataset"], run["seed"]] = value
    check(evaluation.per_field_global_slices(spark, root), {k: (average(a := [v[0] for v in s]), spread(a), mean(v[1] for v in s), sum(x is not None for x in a),
                                                                mean(v[2] for v in s)) for k, s in slices.items()}, 4)
    gains = {k: [v["v2a", s] - v["v0", s] for s in range(4) if None not in (v.get(("v2a", s)), v.get(("v0", s)))] for k, v in pairs.items()}
    check(evaluation.cross_dataset_field_delta(spark, root), {k: (mean(d), spread(d), sum(x > 0 for x in d), len(d)) for k, d in gains.items() if d}, 3)


def test_current_attempts_do_not_depend_on_batches(spark, tmp_path):
    rng, start = random.Random(1), datetime.datetime(2026, 1, 1)
    hours = lambda n: start + datetime.timedelta(hours=rng.randrange(n))
    rows = [(i, f"p{rng.randrange(12)}", rng.choice(["v0", "v2a"]), "t", hours(6), hours(900), None, None, rng.choice([None, 2]), None, None, None) for i in range(80)]
    spark.createDataFrame(rows + rows[::5], SCHEMAS["debate_trace"]).write.parquet(f"{tmp_path}/debate_trace.parquet")
    want = {}
    for key in {(r[1], r[2]) for r in rows}:
        seen = [r for r in rows if (r[1], r[2]) == key]
        best = max(seen, key=lambda r: (r[8] is not None, r[4], r[0]))
        want[key] = (best[0], best[4], best[8] is not None, len(seen))
    for batches in (1, 5):
        got = {tuple(r)[:2]: tuple(r)[2:] for r in ingest.debate_trace_upsert(spark, str(tmp_path), batches, f"{tmp_path}/out{batches}").collect()}
        assert got == want


def test_field_measures(spark, tmp_path):
    rng, ids = random.Random(3), [str(i) for i in range(30)]
    dates = {p: DAY + datetime.timedelta(weeks=rng.randrange(300)) for p in ids}
    member = {p: rng.choice([["01"], ["02"], ["01", "02"], []]) for p in ids}
    owners = {p: rng.sample("abcd", rng.randrange(3)) for p in ids}
    pairs = {(rng.choice(ids), rng.choice([*ids, "x1", "x2"])) for _ in range(220)}
    cohort, days = ids[:20], lambda a, b: (dates[a] - dates[b]).days
    save = lambda name, rows: spark.createDataFrame([(*r, *[None] * (len(SCHEMAS[name]) - len(r))) for r in rows], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    save("patent", [(p, "utility", dates[p], None, None, None, ", ".join(f.lstrip("0") for f in member[p]) or None) for p in ids])
    save("citation", [(a, i, f"0{b} ") for i, (a, b) in enumerate([*pairs, *list(pairs)[:20]])])
    save("patent_assignee", [(p, i, o) for p in ids for i, o in enumerate(owners[p])])
    save("other_reference", [(p, i, "r") for p in ids for i in range(int(p) % 3)])
    save("debate_trace", [(i, p, "v0") for i, p in enumerate([*cohort, "gone"])] + [(99, ids[25], "v2a")])

    pairs = {(a, b.lstrip("0")) for a, b in pairs}
    known = {(a, b) for a, b in pairs if b in dates}
    rates = {}
    for field in ("01", "02"):
        cited = [(a, b) for a, b in known if field in member[a]]
        own = sum(bool(set(owners[a]) & set(owners[b])) for a, b in cited)
        rates[field,] = (len(cited), own, own / len(cited))
    check(fields.field_self_citation_rate(spark, str(tmp_path)), rates, 1)

    end = lambda d: d.replace(year=d.year + 5)
    forward = {p: sum(b == p and dates[p] < dates[a] <= end(dates[p]) for a, b in known) for p in ids}
    cuts = {t: np.percentile(list(forward.values()), 100 - t) for t in PCTS}
    lag = {p: [days(a, b) for a, b in known if a == p] for p in ids}
    want = {}
    for field in ("01", "02"):
        inside = [p for p in cohort if field in member[p]]
        want[field,] = (len(inside), *[mean(int(forward[p] >= cuts[t]) for p in inside) for t in PCTS], mean(sum(a == p for a, _ in pairs) for p in inside),
                        mean(int(p) % 3 for p in inside), average([float(np.median(lag[p])) if lag[p] else None for p in inside]))
    check(fields.field_citation_covariates(spark, str(tmp_path)), want, 1)
