"""Gains by field on small prediction logs whose results are worked out by hand."""

import datetime
from itertools import product

import pytest

from patentlens.operators.stats import spearman
from patentlens.plans import evaluation, fields

LOG = ("run_id long, experiment string, label_pct int, config string, model string, seed int, field string, "
       "patent_id string, y int, score double")


def runs(experiment, cells, patents):
    """Prediction rows of runs: a cell is (label_pct, config, model, seed, field, scores of the patents)."""
    return [(hash((experiment, *cell[:5])), experiment, *cell[:5], p, y, s) for cell in cells for (p, y), s in zip(patents, cell[5])]


def test_groups_without_usable_rows_keep_their_row(spark):
    rows = [("a", float(i), float(i * i)) for i in range(5)] + [("a", None, 1.0), ("b", None, 1.0), ("c", 1.0, 2.0)]
    got = {r.g: (r.spearman_rho, r.p_value, r.n) for r in spearman(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y").collect()}
    assert got == {"a": (pytest.approx(1.0), pytest.approx(0.0, abs=1e-6), 5), "b": (None, None, 0), "c": (None, None, 1)}


def test_band_of_a_field_agrees_with_all_possible_draws(spark, tmp_path):
    right, tied, wrong = (0.9, 0.1), (0.5, 0.5), (0.1, 0.9)
    treated = [right, wrong, right, tied]
    cells = [(5, "BIBLIO", "RF", s, "01", tied) for s in range(4)] + [(5, "BIBLIO+6focal", "RF", s, "01", v) for s, v in enumerate(treated)]
    # a field with one seed, and a run without its counterpart
    cells += [(5, "BIBLIO", "RF", 0, "02", tied), (5, "BIBLIO+6focal", "RF", 0, "02", right), (5, "BIBLIO", "RF", 1, "02", tied)]
    spark.createDataFrame(runs("per_field", cells, [("1", 1), ("2", 0)]), LOG).write.parquet(f"{tmp_path}/prediction_log.parquet")
    first, again = (sorted(map(tuple, evaluation.field_gain_bootstrap(spark, str(tmp_path)).collect())) for _ in range(2))
    assert first == again
    (_, field, n, gain, low, high), other = first
    assert (field, n, gain) == ("01", 4, 0.125) and other == (5, "02", 1, 0.5, 0.5, 0.5)
    means = [sum(d) / 4 for d in product([0.5, -0.5, 0.5, 0.0], repeat=4)]
    for end, sign in ((low, 1), (high, -1)):
        assert sum(sign * m <= sign * end for m in means) >= 0.015 * len(means)
        assert sum(sign * m < sign * end for m in means) <= 0.035 * len(means)


def test_rule_on_patents_outside_the_home_fields(spark, tmp_path):
    day = datetime.date(2010, 1, 5)
    # 1 to 6 lie outside of field 01, which has runs of its own; 8 has no field
    ids = [str(i) for i in range(1, 9)]
    spark.createDataFrame([(p, day, {"7": "01,02", "8": None}.get(p, "02")) for p in ids],
                          "patent_id string, patent_date date, fields string").write.parquet(f"{tmp_path}/patent.parquet")
    spark.createDataFrame([(p, "v0") for p in ids], "patent_id string, prompt_version string").write.parquet(f"{tmp_path}/debate_trace.parquet")
    spark.createDataFrame([("1", c) for c in "abc"] + [("7", "a")], "patent_id string, citation_patent_id string").write.parquet(f"{tmp_path}/citation.parquet")
    patents = [(p, int(p in "123")) for p in ids[:7]]
    good, flat = (0.9, 0.9, 0.9, 0.1, 0.1, 0.1, 1.0), (0.5,) * 7
    cells = [(5, "BIBLIO", "RF", 0, None, flat), (5, "BIBLIO+6focal", "RF", 0, None, good), (10, "BIBLIO", "RF", 0, None, flat)]
    rows = runs("threshold_sweep", cells, patents) + runs("per_field", [(5, "BIBLIO", "RF", 0, "01", flat)], patents)
    spark.createDataFrame(rows, LOG).write.parquet(f"{tmp_path}/prediction_log.parquet")
    got = sorted(map(tuple, fields.external_cohort_check(spark, str(tmp_path)).collect()))
    assert got == [(5, 6, 0.5, "run", 0.5, 1), (10, 6, 0.5, "run", None, 0)]
