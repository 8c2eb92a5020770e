"""Ranking of young patents on the given tables."""

from patentlens.plans import ranking


def test_every_young_patent_has_one_rank(spark, odd, tmp_path):
    labels = ranking.labelled_by_age(spark, odd).collect()
    young = {r.patent_id for r in labels if r.y is None}
    got = sorted(ranking.promising_patent_ranking(spark, odd, f"{tmp_path}/out").collect(), key=lambda r: r["rank"])
    assert {r.patent_id for r in got} == young and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert [(-r.score, r.patent_id) for r in got] == sorted((-r.score, r.patent_id) for r in got)
    assert all(0 <= r.score <= 1 for r in got)
