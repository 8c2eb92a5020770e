"""Debate variables from recorded multi-persona debates about patents.

A debate attempt is one row of ``debate_trace``: ``rounds[r]`` holds the five
personas' turns of round r (prediction, confidence, reason vector and, from
round 1, one Support/Attack action per persona).  All per-debate variables
are computed row-locally with higher-order array functions, so after the
de-duplication by trace id there is no further shuffle: a debate is bounded
(six rounds of five turns) and never spread over tasks.

Notation: R = number of recorded rounds, D = R - 1, c = confidence_for,
pro turns predict 1 and anti turns 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.functions.columns import PERSONAS, binary_entropy, strip_ws
from patentlens.sources.tables import TURN, VALIDATION, read_table



def _empty(dtype) -> Column:
    return F.array().cast(dtype)


def _no_turns() -> Column:
    return _empty(T.ArrayType(TURN))


def _no_validations() -> Column:
    return _empty(T.ArrayType(VALIDATION))

# Debate variables in their reference order (25 columns).
DEBATE_VARIABLES = [
    "mean_conf_pro", "mean_conf_anti", "var_conf_pro", "var_conf_anti",
    "conf_gap_change", "H_final", "delta_H",
    "cross_domain_support", "cross_domain_attack", "same_domain_support", "same_domain_attack",
    "acceptability_gap", "fact_ratio_pro", "fact_ratio_anti",
    "final_prediction", "final_pred_technology", "final_pred_application", "final_pred_user",
    "final_pred_ecosystem", "final_pred_businessmodel",
    "prediction_volatility", "total_rounds", "term_unanimous", "term_extended_debate",
    "semantic_coherence",
]


# ------------------------------------------------------------------ inputs

def traces(spark: SparkSession, root: str, tables: Sequence[str] = ("debate_trace",)) -> DataFrame:
    """Distinct debate attempts with NULL rounds replaced by empty ones."""
    d = reduce(DataFrame.unionByName, [read_table(spark, root, t).dropDuplicates(["trace_id"]) for t in tables])
    return (d.withColumn("rounds", F.transform(F.coalesce("rounds", F.array().cast(T.ArrayType(T.ArrayType(TURN)))),
                                               lambda rd: F.coalesce(rd, _no_turns())))
            .withColumn("validations", F.transform(
                F.coalesce("validations", F.array().cast(T.ArrayType(T.ArrayType(VALIDATION)))),
                lambda v: F.coalesce(v, _no_validations())))
            .withColumn("n_rounds", F.size("rounds")))


def complete_traces(spark: SparkSession, root: str) -> DataFrame:
    return traces(spark, root).where(F.col("termination_round").isNotNull())


def latest_complete_attempts(spark: SparkSession, root: str, tables: Sequence[str] = ("debate_trace",)) -> DataFrame:
    """Per patent and prompt version, the complete attempt that started last, ties by larger trace_id."""
    complete = traces(spark, root, tables).where(F.col("termination_round").isNotNull()).withColumn("patent_id", strip_ws("patent_id"))
    newest = Window.partitionBy("patent_id", "prompt_version").orderBy(F.col("started_at").desc(), F.col("trace_id").desc())
    return complete.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r")


def _span(lo, hi) -> Column:
    """Integers lo..hi, empty when hi < lo."""
    lo = F.lit(lo) if isinstance(lo, int) else lo
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(_empty("array<int>"))


def _round(r) -> Column:
    """Turns of round r (0-based), empty when not recorded."""
    return F.coalesce(F.try_element_at(F.col("rounds"), (r + 1) if not isinstance(r, int) else F.lit(r + 1)),
                      _no_turns())


def _last_round() -> Column:
    return F.coalesce(F.try_element_at(F.col("rounds"), F.col("n_rounds")), _no_turns())


def _sum(arr: Column, f) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + f(x))


def _side_values(turns: Column, side: int) -> Column:
    return F.transform(F.filter(turns, lambda t: (t["prediction"] == side) & t["confidence_for"].isNotNull()),
                       lambda t: t["confidence_for"])


def _mean_or_zero(vals: Column) -> Column:
    n = F.size(vals)
    return F.when(n > 0, _sum(vals, lambda x: x) / n).otherwise(F.lit(0.0))


def _var_pop_or_zero(vals: Column) -> Column:
    n = F.size(vals)
    mean = _sum(vals, lambda x: x) / n
    return F.when(n > 1, _sum(vals, lambda x: (x - mean) * (x - mean)) / n).otherwise(F.lit(0.0))


def _gap(turns: Column) -> Column:
    return F.abs(_mean_or_zero(_side_values(turns, 1)) - _mean_or_zero(_side_values(turns, 0)))


def _mean_entropy(turns: Column) -> Column:
    hs = F.filter(F.transform(turns, lambda t: binary_entropy(t["confidence_for"])), lambda h: h.isNotNull())
    n = F.size(hs)
    return F.when(n > 0, _sum(hs, lambda h: h) / n)


def _count(turns: Column, pred) -> Column:
    return F.size(F.filter(turns, pred))


# ------------------------------------------------------------------ variables

def confidence_stats_cols() -> list[Column]:
    all_turns = F.flatten(F.col("rounds"))
    pro, anti = _side_values(all_turns, 1), _side_values(all_turns, 0)
    return [_mean_or_zero(pro).alias("mean_conf_pro"), _mean_or_zero(anti).alias("mean_conf_anti"),
            _var_pop_or_zero(pro).alias("var_conf_pro"), _var_pop_or_zero(anti).alias("var_conf_anti")]


def confidence_dynamics_cols() -> list[Column]:
    first, last = _round(0), _last_round()
    return [(_gap(first) - _gap(last)).alias("conf_gap_change"),
            _mean_entropy(last).alias("h_final"),
            (_mean_entropy(first) - _mean_entropy(last)).alias("delta_h")]


def _actions_with_prev_prediction() -> Column:
    """All actions of rounds 1..R-1 with the target's prediction in the round before."""
    def round_actions(r):
        prev = _round(r - 1)

        def turn_actions(t):
            acts = F.coalesce(t["actions"], F.array().cast(TURN["actions"].dataType))
            return F.transform(acts, lambda a: F.struct(
                t["agent"].alias("actor"), a["target_agent"].alias("target"),
                F.lower(a["action"]).alias("act"),
                F.try_element_at(F.filter(prev, lambda p: p["agent"] == a["target_agent"]), F.lit(1))
                ["prediction"].alias("target_prev")))

        return F.flatten(F.transform(_round(r), turn_actions))

    return F.flatten(F.transform(_span(1, F.col("n_rounds") - 1), round_actions))


def interaction_rate_cols() -> list[Column]:
    acts = _actions_with_prev_prediction()
    d = F.col("n_rounds") - 1

    def rate(pred) -> Column:
        return F.when(d > 0, F.size(F.filter(acts, pred)) / d).otherwise(F.lit(0.0))

    def sup(a):
        return a["act"] == "support"

    def att(a):
        return a["act"] == "attack"

    rp = F.size(F.filter(acts, lambda a: sup(a) & (a["target_prev"] == 1)))
    rn = F.size(F.filter(acts, lambda a: sup(a) & (a["target_prev"] == 0)))
    return [rate(lambda a: sup(a) & (a["actor"] != a["target"])).alias("cross_domain_support"),
            rate(lambda a: att(a) & (a["actor"] != a["target"])).alias("cross_domain_attack"),
            rate(lambda a: sup(a) & (a["actor"] == a["target"])).alias("same_domain_support"),
            rate(lambda a: att(a) & (a["actor"] == a["target"])).alias("same_domain_attack"),
            F.when(d > 0, (rp - rn) / d).otherwise(F.lit(0.0)).alias("acceptability_gap")]


def fact_ratio_cols() -> list[Column]:
    def verdicts(side: int) -> Column:
        def per_round(r):
            vals = F.coalesce(F.try_element_at(F.col("validations"), r + 1), _no_validations())
            mine = F.filter(_round(r), lambda t: t["prediction"] == side)
            return _sum(mine, lambda t: F.coalesce(
                F.try_element_at(F.filter(vals, lambda v: v["agent"] == t["agent"]), F.lit(1))["fact_based"],
                F.lit(0)))
        return F.aggregate(F.transform(_span(0, F.col("n_rounds") - 1), per_round), F.lit(0.0),
                           lambda acc, x: acc + x)

    r = F.col("n_rounds")
    return [F.when(r > 0, verdicts(1) / r).alias("fact_ratio_pro"),
            F.when(r > 0, verdicts(0) / r).alias("fact_ratio_anti")]


def final_prediction_cols() -> list[Column]:
    last = _last_round()
    cols = [F.col("final_prediction")]
    for p in PERSONAS:
        pick = F.try_element_at(F.filter(last, lambda t: t["agent"] == p), F.lit(1))["prediction"]
        cols.append(pick.alias(f"final_pred_{p.lower()}"))
    unanimous = (F.coalesce(F.col("termination_reason"), F.lit("")) == "unanimous").cast("int")
    cols += [F.col("termination_round").alias("total_rounds"), unanimous.alias("term_unanimous"),
             (1 - unanimous).alias("term_extended_debate")]
    return cols


def volatility_col() -> Column:
    rho = F.transform(F.col("rounds"), lambda rd: _count(rd, lambda t: t["prediction"] == 1) / 5.0)
    d = F.col("n_rounds") - 1
    total = F.aggregate(_span(1, d), F.lit(0.0),
                        lambda acc, i: acc + F.abs(F.element_at(rho, i + 1) - F.element_at(rho, i)))
    return F.when(d > 0, total / d).otherwise(F.lit(0.0)).alias("prediction_volatility")


def _cosine(a: Column, b: Column) -> Column:
    a = F.transform(a, lambda x: x.cast("double"))
    b = F.transform(b, lambda x: x.cast("double"))
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x * x))
    ok = a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)) & (na > 0) & (nb > 0)
    return F.when(ok, dot / (na * nb))


def semantic_coherence_col() -> Column:
    vecs = F.transform(_last_round(), lambda t: t["reason_vec"])
    n = F.size(vecs)
    pairs = F.flatten(F.transform(_span(1, n - 1), lambda i: F.transform(
        _span(i + 1, n), lambda j: _cosine(F.element_at(vecs, i), F.element_at(vecs, j)))))
    valid = F.filter(pairs, lambda c: c.isNotNull() & ~F.isnan(c))
    k = F.size(valid)
    return F.when(k > 0, _sum(valid, lambda c: c) / k).alias("semantic_coherence")


def termination_cols() -> list[Column]:
    """Stopping round, reason, final prediction and confidence from the rounds."""
    def agrees(r):
        rd = _round(r)
        return (_count(rd, lambda t: t["prediction"] == 1) >= 4) | (_count(rd, lambda t: t["prediction"] == 0) >= 4)

    last_scan = F.least(F.col("n_rounds") - 1, F.lit(5))
    stops = F.filter(_span(1, last_scan), agrees)
    first = F.try_element_at(stops, F.lit(1))
    stop_round = F.when(first.isNotNull(), first).when(F.col("n_rounds") >= 6, F.lit(5))
    reason = (F.when(first == 1, "unanimous").when(first.between(2, 4), "consensus_mid")
              .when(first == 5, "consensus_late").when(stop_round == 5, "forced_majority"))
    return [stop_round.cast("int").alias("stop_round"), reason.alias("stop_reason")]


def _final_from_stop(df: DataFrame) -> DataFrame:
    rd = F.coalesce(F.try_element_at(F.col("rounds"), F.col("stop_round") + 1), _no_turns())
    n = F.size(rd)
    ones = _count(rd, lambda t: t["prediction"] == 1)
    zeros = _count(rd, lambda t: t["prediction"] == 0)
    pred = (F.when(F.col("stop_round").isNull(), F.lit(None))
            .when(ones * 2 > n, F.lit(1)).when(zeros * 2 > n, F.lit(0)))
    df = df.withColumn("_fp", pred.cast("int"))
    side = F.transform(F.filter(rd, lambda t: (t["prediction"] == F.col("_fp")) & t["confidence_for"].isNotNull()),
                       lambda t: t["confidence_for"])
    k = F.size(side)
    return (df.withColumn("final_confidence_calc", F.when(F.col("_fp").isNotNull() & (k > 0), _sum(side, lambda x: x) / k))
            .withColumnRenamed("_fp", "final_prediction_calc"))


# ------------------------------------------------------------------ queries

def debate_confidence_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population variance of confidence on the pro and anti sides."""
    return complete_traces(spark, root).select("trace_id", *confidence_stats_cols())


def debate_confidence_dynamics(spark: SparkSession, root: str) -> DataFrame:
    """Change of the confidence gap and of mean entropy from the first to the final round."""
    return complete_traces(spark, root).select("trace_id", *confidence_dynamics_cols())


def debate_interaction_rates(spark: SparkSession, root: str) -> DataFrame:
    """Support and attack rates per round and the support gap between pro and anti targets."""
    return complete_traces(spark, root).select("trace_id", *interaction_rate_cols())


def debate_fact_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Validator-confirmed fact-based reasons per round on each side."""
    return complete_traces(spark, root).select("trace_id", *fact_ratio_cols())


def debate_final_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Final outcome, each persona's final-round prediction and termination indicators."""
    return complete_traces(spark, root).select("trace_id", *final_prediction_cols())


def prediction_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute change of the share of personas predicting 1 between rounds."""
    return complete_traces(spark, root).select("trace_id", volatility_col())


def semantic_coherence(spark: SparkSession, root: str) -> DataFrame:
    """Mean pairwise cosine of the personas' reason vectors in the final round."""
    return complete_traces(spark, root).select("trace_id", semantic_coherence_col())


def debate_termination(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed stopping rule compared with the recorded termination fields."""
    t = traces(spark, root).select("*", *termination_cols())
    t = _final_from_stop(t)
    matches = (F.col("stop_round").eqNullSafe(F.col("termination_round"))
               & F.col("stop_reason").eqNullSafe(F.col("termination_reason"))
               & F.col("final_prediction_calc").eqNullSafe(F.col("final_prediction")))
    return t.select("trace_id", "stop_round", "stop_reason",
                    F.col("final_prediction_calc").alias("final_prediction"),
                    F.col("final_confidence_calc").alias("final_confidence"), matches.alias("matches"))


def debate_variable_frame(t: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The 25 debate variables of each attempt row of ``t`` (one pass, no shuffle)."""
    extra = extra or []
    out = t.select("trace_id", *extra, *confidence_stats_cols(), *confidence_dynamics_cols(),
                   *interaction_rate_cols(), *fact_ratio_cols(), *final_prediction_cols(), volatility_col(),
                   semantic_coherence_col())
    return out.withColumnRenamed("h_final", "H_final").withColumnRenamed("delta_h", "delta_H").select(
        "trace_id", *extra, *DEBATE_VARIABLES)


def debate_features(spark: SparkSession, root: str) -> DataFrame:
    """The 25 debate variables of every complete debate attempt."""
    t = complete_traces(spark, root)
    return debate_variable_frame(t, ["patent_id", "prompt_version"])


def debate_feature_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Debates breaking each invariant of the debate variables."""
    t = complete_traces(spark, root)
    v = t.select("trace_id", "n_rounds", "termination_reason", *final_prediction_cols(),
                 *confidence_stats_cols(), *confidence_dynamics_cols(), volatility_col())
    reasons = ["unanimous", "consensus_mid", "consensus_late", "forced_majority"]
    rules = {
        "term_sum": (F.col("term_unanimous") + F.col("term_extended_debate")) == 1,
        "total_rounds_range": F.col("total_rounds").between(1, 5),
        "rounds_recorded": F.col("n_rounds") == F.col("total_rounds") + 1,
        "reason_known": F.col("termination_reason").isin(reasons),
        "volatility_range": F.col("prediction_volatility").between(0.0, 1.0),
        "var_nonneg": (F.col("var_conf_pro") >= 0) & (F.col("var_conf_anti") >= 0),
        "h_range": F.col("h_final").isNull() | F.col("h_final").between(0.0, 1.0),
    }
    agg = v.agg(F.count(F.lit(1)).alias("n_checked"),
                *[F.count_if(~F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    stack = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations"))
                                for name in rules]))
    return agg.select(stack.alias("_r"), "n_checked").select("_r.rule", "_r.violations", "n_checked")


def debate_cohort_profile(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, completeness and termination mix per prompt version."""
    t = traces(spark, root)
    per = t.groupBy("prompt_version", "termination_reason").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.countDistinct("patent_id").alias("n_patents"),
        F.avg("n_rounds").alias("mean_rounds"))
    tot = t.groupBy("prompt_version").agg(F.count(F.lit(1)).alias("_all"))
    return per.join(tot, "prompt_version").select(
        "prompt_version", "termination_reason", "n_attempts", "n_patents", "mean_rounds",
        (F.col("n_attempts") / F.col("_all")).alias("share"))

