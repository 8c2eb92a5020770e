"""Selection reports on small tables whose results are worked out by hand or by brute force."""

import datetime
import random
from itertools import combinations, permutations

import pytest

from patentlens.plans import biblio, evaluation, ranking, selection

LOG = ("run_id long, experiment string, label_pct int, config string, model string, seed int, field string, "
       "patent_id string, y int, score double")
#: Scores of two good and two poor patents that give an AUROC of 0, 1/4, ... 1.
SCORES = [(1, 2, 3, 4), (1, 3, 2, 4), (1, 4, 2, 3), (2, 4, 1, 3), (3, 4, 1, 2)]


def search_log(runs):
    """Prediction rows of (config, model, seed, quarters of AUROC) runs."""
    return [(i, "subset_search", 10, config, model, seed, None, f"p{k}", int(k < 2), float(score) if quarters is not None else None)
            for i, (config, model, seed, quarters) in enumerate(runs) for k, score in enumerate(SCORES[quarters or 0])]


def test_contributions_are_shapley_values_and_sum_to_the_whole_gain(spark, tmp_path):
    rng, names = random.Random(4), ["b", "a", "H_c"]
    sets = [frozenset(s) for n in range(4) for s in combinations(names, n)]
    value = {(m, seed, s): rng.randrange(5) for m in ("RF", "GBT") for seed in (0, 42) for s in sets}
    runs = [("+".join(rng.sample(sorted(s), len(s))) or "BIBLIO_ONLY", m, seed, v) for (m, seed, s), v in value.items()]
    spark.createDataFrame(search_log(runs), LOG).write.parquet(f"{tmp_path}/prediction_log.parquet")
    got = {r.variable: r for r in evaluation.debate_variable_contribution(spark, str(tmp_path)).collect()}
    mean = lambda s: sum(v for (_, _, t), v in value.items() if t == s) / 16
    for name in names:
        gains = [mean(frozenset(order[:i + 1])) - mean(frozenset(order[:i])) for order in permutations(names) for i in [order.index(name)]]
        assert got[name].contribution == pytest.approx(sum(gains) / 6)
        assert got[name].alone_gain == pytest.approx(mean(frozenset([name])) - mean(frozenset()))
        assert got[name].n_pairs == 16
        assert got[name].wins == sum(v > value[m, seed, s - {name}] for (m, seed, s), v in value.items() if name in s)
    assert sum(r.contribution for r in got.values()) == pytest.approx(mean(frozenset(names)) - mean(frozenset()))


def test_contributions_leave_out_pairs_without_both_sides(spark, tmp_path):
    runs = [("BIBLIO_ONLY", "RF", 0, 1), ("a", "RF", 0, 3), ("a", "RF", 1, 4), ("b", "RF", 0, None), ("a+b", "RF", 0, 2)]
    spark.createDataFrame(search_log(runs), LOG).write.parquet(f"{tmp_path}/prediction_log.parquet")
    got = sorted(map(tuple, evaluation.debate_variable_contribution(spark, str(tmp_path)).collect()))
    assert got == [("a", 0.5, 0.5, 1, 1), ("b", None, -0.25, 0, 1)]


def test_group_coverage_ignores_the_case_of_names(spark, odd):
    plain = sorted(map(tuple, selection.taxonomy_group_coverage(spark, odd).collect()))
    assert sum(r[1] for r in plain) == 25 and sum(r[2] for r in plain) == 6 and sum(r[3] for r in plain) == 6
    loud = {k.upper(): g for k, g in selection.DEFAULT_GROUPS.items()} | {"NOT_MEASURED": "G_other"}
    other = selection.taxonomy_group_coverage(spark, odd, loud, [v.title() for v in selection.DEFAULT_PRESELECTED])
    assert sorted(map(tuple, other.collect())) == [*plain, ("G_other", 1, 0, 0)]


def test_words_that_give_away_the_domain(spark, tmp_path):
    rows = [("1", "An ENGINE, an engine", "Fuel-cell ev"), ("2", "Turbocharger devices", None), ("3", None, "ice")]
    spark.createDataFrame(rows, "patent_id string, title string, abstract string").write.parquet(f"{tmp_path}/patent.parquet")
    got = sorted(map(tuple, biblio.banned_token_check(spark, str(tmp_path)).collect()))
    assert got == [("1", ["engine", "ev", "fuel"], 4), ("3", ["ice"], 1)]


def test_young_patents_keep_their_rows_without_old_ones(spark, tmp_path, odd):
    for name in ("citation", "ipc_class", "patent_assignee", "patent_inventor", "other_reference"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    patents = spark.read.parquet(f"{odd}/patent.parquet").limit(5).withColumn("patent_date", ranking.F.lit(datetime.date(2020, 1, 7)))
    patents.write.parquet(f"{tmp_path}/patent.parquet")
    got = ranking.promising_patent_ranking(spark, str(tmp_path)).collect()
    assert [(r.score, r["rank"]) for r in sorted(got, key=lambda r: r.patent_id)] == [(0.0, i) for i in range(1, 6)]
