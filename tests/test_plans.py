"""Plans on small tables whose results are worked out by hand; all texts are made up for the test."""

import datetime
import json
import statistics

import pytest

from patentlens.plans import biblio, features, ingest, outcomes, prompts


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory):
    """Patents X3 (3 owners) and X12 (12 owners) of 2010 share the earlier patents A and B."""
    root = tmp_path_factory.mktemp("portfolio")
    day = lambda y: datetime.date(y, 1, 5)
    patents = [("1", 2000), ("2", 2001), ("3", 2010), ("12", 2010), ("9", 2012), ("8", 2005)]
    spark.createDataFrame([(p, "utility", day(y), 1, "camshaft" if p == "1" else "chair", None, None) for p, y in patents],
                          "patent_id string, patent_type string, patent_date date, num_claims int, title string, abstract string, fields string").write.parquet(f"{root}/patent.parquet")
    owners = [("1", "o0"), ("2", "o1"), ("2", "o2")] + [("3", f"o{i}") for i in range(3)] + [("12", f"o{i}") for i in range(12)]
    spark.createDataFrame([(p, i, o, None, 2, None) for i, (p, o) in enumerate(owners)],
                          "patent_id string, assignee_sequence int, assignee_id string, organization string, assignee_type int, location_country string").write.parquet(f"{root}/patent_assignee.parquet")
    # patent 1 is cited before and after 2010, patent 2 only after it
    cites = [("8", "1"), ("9", "1"), ("9", "2"), ("9", "2")]
    spark.createDataFrame([(a, i, b, None, None) for i, (a, b) in enumerate(cites)],
                          "patent_id string, citation_sequence int, citation_patent_id string, citation_date date, citation_category string").write.parquet(f"{root}/citation.parquet")
    return str(root)


def test_portfolio_does_not_depend_on_the_number_of_owners(spark, portfolio):
    size = {r.patent_id: tuple(r)[1:] for r in biblio.assignee_portfolio_size(spark, portfolio).collect()}
    strength = {r.patent_id: tuple(r)[1:] for r in biblio.portfolio_forward_strength(spark, portfolio).collect()}
    # each of the two also has the other, granted on the same day, in its portfolio
    assert size["3"] == size["12"] == (3, 1, 2)
    assert strength["3"] == strength["12"] == (1, 1, 0)


def test_forward_citations_within_the_period(spark, portfolio):
    counts = {r.patent_id: r.forward_k for r in biblio.forward_counts(spark, portfolio, 5).collect()}
    # the last day of the period counts
    assert counts == {"1": 1, "2": 0, "3": 0, "12": 0, "9": 0, "8": 0}
    assert {r.patent_id: r.forward_k for r in biblio.forward_counts(spark, portfolio, 12).collect()} == counts | {"1": 2, "2": 1}


def test_replies_must_be_one_json_object(spark):
    good = {"prediction": 1, "confidence_for": 0.75, "confidence_against": 0.25, "reason": "ok"}
    text = json.dumps(good)
    cases = {text: [], f"```json\n{text}\n```": [], f"{text} {text}": ["json"], f"{text}, {text}": ["json"], f"{text} so {{done}}": ["json"], f"Well: {text}": ["json"],
             text.replace('"', "'"): ["json"], text[:30]: ["json"], "": ["json"], json.dumps(good | {"confidence_for": "NaN"}): ["confidence"],
             json.dumps(good | {"confidence_for": "0.75"}): ["confidence"], json.dumps(good | {"prediction": 2, "reason": 5}): ["prediction", "reason"],
             json.dumps({"actions": [{"reason": "inner"}]}): ["confidence", "prediction", "reason"]}
    rows = [(i, 1, 0, "User", t) for i, t in enumerate(cases)]
    got = ingest.parse_replies(spark.createDataFrame(rows, "reply_id long, trace_id long, round int, agent string, raw_text string")).collect()
    assert {r.raw_text: r.reasons for r in got} == cases
    assert all(r.confidence_for is None for r in got if r.reasons == ["confidence"])


def test_prompts_of_a_debate_with_two_rounds(spark):
    turn = lambda agent, reason: (agent, 1, 0.8, reason)
    agents = list(prompts.ROLES)
    debates = spark.createDataFrame([(7, " 1", "old title", [[turn(a, f"because {a}") for a in agents]] * 2)],
                                    "trace_id long, patent_id string, patent_title string, rounds array<array<struct<agent:string,prediction:int,confidence_for:double,reason:string>>>")
    patents = spark.createDataFrame([("1", " A {title} %s ", "With {abstract}")], "patent_id string, title string, abstract string")
    got = {(r["round"], r.agent): r.prompt for r in prompts.render_prompts(debates, patents).collect()}
    assert set(got) == {(i, a) for i in (0, 1) for a in agents} and len(set(got.values())) == 10
    assert all("Patent: A {title} %s\nWith {abstract}\n" in p for p in got.values())
    assert all((f"* {a} says yes (80% sure): because {a}" in got[i, b]) == (i == 1) for i in (0, 1) for a in agents for b in agents)


@pytest.mark.parametrize("table", [features.bibliometric_table, features.cohort_feature_frame, outcomes.study_dataset])
def test_no_stage_joins_all_variables(spark, sf001, capsys, table):
    """Sorted pieces of every joined table stay in a task's memory until its stage ends."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table(spark, sf001).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert plan.split("Exchange")[0].count("SortMergeJoin") <= 2
    # a union of parts that are dealt out by patent already would work them all out in one stage
    assert not any(step in plan.split("Union")[-1] for step in ("Exchange", "Join", "Aggregate"))


def test_values_are_imputed_and_scaled_in_one_join(spark, monkeypatch, capsys):
    """Each join of all values keeps a sorted piece of them in every task, so medians and ranges must come without one."""
    rows = [(f"p{i}", i % 3 % 2, None if i % 4 == 0 else float(i * i % 17), 5.0, None) for i in range(60)]
    frame = spark.createDataFrame(rows, "patent_id string, y_t10 int, a double, b double, c double")
    monkeypatch.setattr(features, "cohort_feature_frame", lambda *_: frame)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scaled = features.train_impute_scale(spark, "", ["a", "b", "c"])
        scaled.explain()
        got = scaled.where("seed = 42").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert capsys.readouterr().out.count("SortMergeJoin") <= 1
    train = [r.raw for r in got if r.feature == "a" and not r.in_test and r.raw is not None]
    middle, low, high = statistics.median(train), min(train), max(train)
    assert len(got) == 180 and low < high
    for r in got:
        value = middle if r.raw is None else r.raw
        want = {"a": (value, (value - low) / (high - low)), "b": (5.0, 0.0), "c": (None, None)}[r.feature]
        assert (r.imputed, r.scaled) == pytest.approx(want)
