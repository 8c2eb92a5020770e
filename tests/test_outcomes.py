"""Debates against outcomes and replies, field effects and the CSV dataset, on tables made up for the test."""

import datetime
import json
import math

import pytest

from pyspark.sql import functions as F

from patentlens.functions.columns import PERSONAS
from patentlens.plans import debate, fields, ingest, outcomes
from patentlens.sources.tables import SCHEMAS, read_delimited, write_delimited

DAY = datetime.date(2010, 1, 5)
HOUR = datetime.timedelta(hours=1)
START = datetime.datetime(2026, 1, 1)


def attempt(trace_id, patent_id, rounds, version="v0", started=START, complete=True):
    """A debate whose rounds list (persona, prediction, confidence) turns."""
    turns = [[(a, p, c, None if c is None else 1 - c, "why", 1, [1.0, 0.0], []) for a, p, c in r] for r in rounds]
    return (trace_id, patent_id, version, "t", started, started, turns, [], len(rounds) - 1 if complete else None, "unanimous", 1, 0.9)


def save(spark, folder, name, rows):
    schema = SCHEMAS[name]
    rows = [(*r, *[None] * (len(schema) - len(r))) for r in rows]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_votes_against_citations(spark, tmp_path):
    ids = [str(i) for i in range(1, 19)]
    save(spark, tmp_path, "patent", [(i, "utility", DAY) for i in ids] + [("100", "utility", DAY + datetime.timedelta(days=400))])
    save(spark, tmp_path, "citation", [("100", 0, "1"), ("100", 1, "2")])  # patents 1 and 2 are highly cited
    five = lambda *votes: [(a, p, 0.8) for a, p in zip(PERSONAS, votes)]
    save(spark, tmp_path, "debate_trace", [
        attempt(1, "1", [five(1, 1, 0, 0, 0), five(1, 1, 1, 0, 0)]),
        attempt(2, "1", [five(0, 0, 0, 0, 0)], started=START + HOUR, complete=False),
        attempt(3, "1", [five(0, 0, 0, 0, 0)], started=START - HOUR),
        attempt(4, "2", [[("Technology", 0, 0.8), ("Technology", 1, 0.8), ("User", None, 0.8), ("user", 1, 0.8)]]),  # a tie, and a repeated turn
        attempt(4, "2", [[("Technology", 0, 0.8), ("Technology", 1, 0.8), ("User", None, 0.8), ("user", 1, 0.8)]]),
        attempt(5, "3", [five(1, 1, 1, 1, 2)]), attempt(6, "not granted", [five(1, 1, 1, 1, 1)]), attempt(7, "3", [five(0, 0, 0, 0, 0)], "v2a")])
    got = {(r.prompt_version, r.stage, r.voter): r for r in outcomes.debate_outcome_accuracy(spark, str(tmp_path)).collect()}
    counts = {k: (r.tp, r.fp, r.fn, r.tn) for k, r in got.items()}
    assert all(r.n == r.tp + r.fp + r.fn + r.tn for r in got.values()) and len(got) == 24
    assert counts["v0", "first", "Technology"] == (1, 1, 1, 0) and counts["v0", "final", "User"] == (1, 1, 0, 0)
    assert counts["v0", "first", "majority"] == (0, 1, 1, 0) and counts["v0", "final", "majority"] == (1, 1, 0, 0)
    assert counts["v0", "first", "BusinessModel"] == (0, 0, 1, 0) and counts["v2a", "final", "majority"] == (0, 0, 0, 1)
    tech = got["v0", "first", "Technology"]
    assert (tech.precision, tech.recall, tech.f1) == (0.5, 0.5, 0.5) and tech.dor == pytest.approx(1.5 * 0.5 / (1.5 * 1.5))


def test_replies_against_recorded_turns(spark, tmp_path):
    def reply(number, trace, agent, prediction=1, confidence=0.8, minute=0, text=None):
        text = text or json.dumps({"prediction": prediction, "confidence_for": confidence, "confidence_against": 1 - confidence, "reason": "r"})
        return number, trace, "1", 0, agent, START + minute * HOUR / 60, text
    save(spark, tmp_path, "persona_reply", [
        reply(1, 1, " technology "), reply(1, 1, " technology "), reply(2, 1, "Technology", 0, minute=-1, text="{cut"), reply(3, 1, "TECHNOLOGY", 0, minute=5),
        reply(4, 1, "User", 0), reply(5, 1, "Ecosystem", 1, 0.7), reply(6, 1, "Application"),
        reply(7, 2, "User"), reply(8, 3, "User", text="no object")])
    first = [("Technology", 1, 0.8), ("User", 1, 0.8), ("user ", 0, 0.8), (None, 1, 0.8), ("Ecosystem", 1, None), ("BusinessModel", 1, 0.8)]
    save(spark, tmp_path, "debate_trace", [attempt(1, "1", [first, [("User", 1, 0.6)]])] * 2 + [attempt(9, "9", [first])])
    got = sorted(map(tuple, ingest.debate_trace_rebuild(spark, str(tmp_path), f"{tmp_path}/out").collect()))
    # missing: BusinessModel and the second round; extra: Application; conflicts: User's vote and Ecosystem's confidence
    assert got == [(1, True, 4, 2, 1, 2), (2, False, 1, 0, 1, 0), (3, False, 0, 0, 0, 0)]
    debates = {r.trace_id: r.rounds for r in spark.read.parquet(f"{tmp_path}/out/debates").collect()}
    assert set(debates) == {1, 2} and [t.reply_id for t in debates[1][0].turns] == [6, 5, 1, 4]


def test_field_effects(spark, tmp_path):
    save(spark, tmp_path, "patent", [(str(i), "utility", DAY, 1, "diesel" if i < 4 else "t", None, f) for i, f in enumerate(["01", "01,2", "01", "01", "02", "03"])])
    save(spark, tmp_path, "citation", [])
    save(spark, tmp_path, "patent_assignee", [(str(i), 0, f"o{i}") for i in range(4)] + [("0", 1, "o1"), ("0", 1, "o1")] + [("3", k, f"x{k}") for k in range(10)])
    sure, split = [[("User", 1, 1.0)]], [[("User", 1, 0.5)], [("User", 1, 1.0)]]
    save(spark, tmp_path, "debate_trace", [attempt(1, "0", sure), attempt(2, "1", split), attempt(3, "2", sure, complete=False), attempt(4, "3", sure, "v2a"), attempt(5, "4", sure, complete=False)])
    runs = [(r, "per_field", "v0", t, c, m, 0, "01", p, y, s) for r, (t, c, m, scores) in enumerate([
        (5, "BIBLIO", "RF", (0.9, 0.1)), (5, "BIBLIO", "SVM", (0.5, 0.5)), (10, "BIBLIO", "RF", (0.1, 0.9)), (10, "BIBLIO+25", "RF", (0.9, 0.1))]) for p, y, s in zip("01", (1, 0), scores)]
    save(spark, tmp_path, "prediction_log", runs)
    got = {r.field: r for r in fields.field_effect_covariates(spark, str(tmp_path)).collect()}
    assert set(got) == {"01", "02"} and (got["01"].n_debated, got["02"].n_debated) == (2, 1)
    assert got["01"].bl_auroc == pytest.approx((1 + 0.5 + 0) / 3) and got["02"].bl_auroc is None
    # patents 0, 1 and 2 are debated in v0; o1 owns two of their four pairs of patent and owner
    assert got["01"].top10_share == 1.0
    assert got["01"].ckh_mean == pytest.approx((1 + 1 + 0) / 3)  # 0 and 1 share owner o1
    assert (got["01"].h_final_mean, got["01"].delta_h_mean, got["02"].delta_h_mean) == (0.0, 0.5, 1.0)


def test_largest_owners_of_a_field(spark, tmp_path):
    save(spark, tmp_path, "patent_assignee", [(str(p), k, f"o{k}") for p in range(12) for k in range(p + 1)])
    members = spark.createDataFrame([(str(p), "01") for p in range(12)], "patent_id string, field string")
    row = fields.owner_weights(spark, str(tmp_path), members, [5, 10]).first()
    counts = range(12, 0, -1)
    assert row.top5_share == pytest.approx(sum(counts[:5]) / 78) and row.top10_share == pytest.approx(sum(counts[:10]) / 78)
    assert row.asg_hhi == pytest.approx(sum((c / 78) ** 2 for c in counts))


def test_delimited_text_gives_back_every_value(spark, tmp_path):
    texts = [None, "", " ", "007", ' a ', 'say "x"', '"', '""', "a,b;c\td", "line\nbreak", "\r\nboth\r", "back\\slash", '\\"', "\\", "é漢🙂", "﻿", "null", "#1", "'", "NaN"]
    numbers = [0.1, -0.0, 1e-320, 1.7976931348623157e308, 1 / 3, None, math.pi, float("inf"), float("nan")]
    rows = [(t, i, numbers[i % len(numbers)], texts[-i - 1], None if i % 3 else DAY) for i, t in enumerate(texts)]
    schema = "first string, n int, x double, last string, d date"
    df = spark.createDataFrame(rows, schema)
    write_delimited(df.withColumn("part", df.n % 2), f"{tmp_path}/out", by="part")
    files = sorted(tmp_path.glob("out/part=*/*.csv"))
    assert files and all(f.read_bytes().startswith(b"\xef\xbb\xbffirst,n,x,last,d\n") for f in files)
    back = read_delimited(spark, f"{tmp_path}/out", df.schema)
    assert sorted(map(repr, back.drop("part").collect())) == sorted(map(repr, df.withColumn("rejected", F.lit(None)).collect()))


def test_dataset_comes_back_from_csv(spark, odd, tmp_path):
    wanted, got = outcomes.study_dataset(spark, odd), outcomes.study_dataset_csv(spark, odd, str(tmp_path))
    assert got.columns == wanted.columns and got.count() > 0
    assert sorted(map(repr, got.collect())) == sorted(map(repr, wanted.collect()))
    both = debate.latest_complete_attempts(spark, odd, ("debate_trace", "debate_archive")).groupBy("prompt_version", "patent_id").count()
    assert both.where("count > 1").isEmpty()
