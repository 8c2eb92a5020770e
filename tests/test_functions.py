"""Column helpers on small hand-made rows, including edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from patentlens.functions import columns as C


def t_cdf_two_sided(t: float, df: int) -> float:
    """Reference two-sided p by numeric integration of the t density (plain Python)."""
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    a, n = abs(t), 20000
    h = a / n
    area = sum(c * (1 + ((i + 0.5) * h) ** 2 / df) ** (-(df + 1) / 2) for i in range(n)) * h
    return 1 - 2 * area


@pytest.mark.parametrize("t,df", [(0.0, 1), (1.0, 1), (2.5, 2), (-1.7, 3), (3.2, 4), (0.4, 7), (2.09, 19), (5.0, 30)])
def test_t_p_value_matches_integration(spark, t, df):
    got = spark.range(1).select(C.t_two_sided_p(F.lit(t), F.lit(df)).alias("p")).first()["p"]
    assert got == pytest.approx(t_cdf_two_sided(t, df), abs=1e-7)


def test_t_p_value_null_inputs(spark):
    row = spark.range(1).select(C.t_two_sided_p(F.lit(None).cast("double"), F.lit(5)).alias("a"),
                                C.t_two_sided_p(F.lit(1.0), F.lit(0)).alias("b")).first()
    assert row["a"] is None and row["b"] is None


@pytest.mark.parametrize("w,n", [(0, 5), (5, 5), (3, 5), (15, 20), (19, 20), (21, 20)])
def test_binomial_tail(spark, w, n):
    got = spark.range(1).select(C.binomial_upper_tail(F.lit(w), F.lit(n)).alias("p")).first()["p"]
    exact = sum(math.comb(n, i) for i in range(max(w, 0), n + 1)) / 2 ** n if w <= n else 0.0
    assert got == pytest.approx(exact, rel=1e-12)


def test_binary_entropy_edges(spark):
    rows = spark.createDataFrame([(0.0,), (1.0,), (0.5,), (1.3,), (None,)], "p double").select(
        C.binary_entropy("p").alias("h")).collect()
    assert [r["h"] for r in rows][:3] == [0.0, 0.0, 1.0]
    assert rows[3]["h"] is None and rows[4]["h"] is None


def test_field_tokens_normalise_and_strict(spark):
    # made-up field lists with the dirt the bulk data carries
    df = spark.createDataFrame([("8, 09",), ("",), (None,), ("x08,123, 5 ,05",), (" ,07",)], "fields string")
    norm = [sorted(r[0]) for r in df.select(C.field_tokens("fields")).collect()]
    assert norm == [["08", "09"], [], [], ["05"], ["07"]]
    strict = [sorted(r[0]) for r in df.select(C.field_tokens("fields", strict=True)).collect()]
    assert strict == [[" 09", "8"], [], [], [" 5 ", "05", "123", "x08"], [" ", "07"]]


def test_phrase_match_whole_words_any_case(spark):
    df = spark.createDataFrame([("A Spark  Plug holder",), ("sparkplug",), ("spark\nplug.",), ("xspark plug",),
                                ("spark plugs",), (None,)], "t string")
    got = [r[0] for r in df.select(C.contains_phrase("t", "spark plug")).collect()]
    assert got == [True, False, True, False, False, False]


def test_clean_cited_id(spark):
    df = spark.createDataFrame([(" 0123 ",), ("123\t",), ("D0456",)], "c string")
    assert [r[0] for r in df.select(C.clean_cited_id("c")).collect()] == ["123", "123", "D0456"]


def test_haldane_dor_zero_cells(spark):
    v = spark.range(1).select(C.haldane_dor(F.lit(0), F.lit(5), F.lit(1), F.lit(0))).first()[0]
    assert v == pytest.approx((0.5 * 5.5) / (1.5 * 0.5))
