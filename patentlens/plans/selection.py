"""Narrowing the 25 debate variables with variable-selection evidence.

Evidence per variable comes from permutation importance, mean absolute SHAP
attribution and a forward-selection path.  The tables reduce to one row per
variable (a fixed list of 25), so the global rankings here order a bounded
table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlens.operators.stats import min_rank
from patentlens.sources.tables import signals

# The six debate variables chosen before the selection runs.
DEFAULT_PRESELECTED = ["var_conf_pro", "H_final", "delta_H", "conf_gap_change", "cross_domain_attack",
                       "semantic_coherence"]

# Taxonomy group of each debate variable.
DEFAULT_GROUPS = {
    "cross_domain_attack": "A_interaction", "cross_domain_support": "A_interaction",
    "same_domain_attack": "A_interaction", "same_domain_support": "A_interaction",
    "conf_gap_change": "B_dynamic", "delta_H": "B_dynamic", "prediction_volatility": "B_dynamic",
    "mean_conf_pro": "C_individual", "mean_conf_anti": "C_individual", "var_conf_pro": "C_individual",
    "var_conf_anti": "C_individual", "H_final": "C_individual",
    "semantic_coherence": "D_consensus", "fact_ratio_pro": "D_consensus", "fact_ratio_anti": "D_consensus",
    "acceptability_gap": "D_consensus",
    "final_prediction": "E_prediction", "final_pred_technology": "E_prediction",
    "final_pred_application": "E_prediction", "final_pred_user": "E_prediction",
    "final_pred_ecosystem": "E_prediction", "final_pred_businessmodel": "E_prediction",
    "total_rounds": "F_meta", "term_unanimous": "F_meta", "term_extended_debate": "F_meta",
}

SIGNAL_COLUMNS = {"perm_importance": "perm", "shap_abs": "shap", "forward_uplift": "uplift",
                  "forward_step": "step"}


def narrowing_borda(spark: SparkSession, root: str) -> DataFrame:
    """Borda ranking of debate variables from four selection signals."""
    s = signals(spark, root)
    wide = s.groupBy("variable").agg(*[
        F.avg(F.when(F.col("signal") == sig, F.col("value"))).alias(name) for sig, name in SIGNAL_COLUMNS.items()])
    ranked = (wide.withColumn("rk_perm", min_rank("perm", ascending=False).cast("int"))
              .withColumn("rk_shap", min_rank("shap", ascending=False).cast("int"))
              .withColumn("rk_uplift", min_rank("uplift", ascending=False).cast("int"))
              .withColumn("rk_step", min_rank("step", ascending=True, nulls="bottom").cast("int")))
    ranks = F.array("rk_perm", "rk_shap", "rk_uplift", "rk_step")
    present = F.filter(ranks, lambda r: r.isNotNull())
    ranked = (ranked.withColumn("borda_sum", F.aggregate(present, F.lit(0.0), lambda acc, r: acc + r))
              .withColumn("n_signals", F.size(present).cast("int")))
    ranked = ranked.withColumn("borda_rank", F.rank().over(Window.orderBy("borda_sum")).cast("int"))
    return ranked.select("variable", "perm", "shap", "uplift", "step", "rk_perm", "rk_shap", "rk_uplift",
                         "rk_step", "borda_sum", "n_signals", "borda_rank")


def empirical_top(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    b = narrowing_borda(spark, root)
    w = Window.orderBy("borda_rank", "variable")
    return b.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k).select("variable")


def narrowing_overlap_verdict(spark: SparkSession, root: str,
                              preselected: Sequence[str] = DEFAULT_PRESELECTED) -> DataFrame:
    """Overlap of the empirical Borda top six with the pre-selected six, with a verdict."""
    top = empirical_top(spark, root).agg(F.collect_set("variable").alias("emp"))
    pre = F.array(*[F.lit(v) for v in preselected])
    both = F.array_sort(F.array_intersect("emp", pre))
    out = top.select(
        F.size(both).cast("int").alias("overlap"),
        (F.size(both) / 6.0).alias("overlap_rate"),
        F.when(F.size(both) >= 5, "STRONG").when(F.size(both) == 4, "MODERATE").otherwise("WEAK").alias("verdict"),
        both.alias("both"),
        F.array_sort(F.array_except("emp", pre)).alias("only_empirical"),
        F.array_sort(F.array_except(pre, "emp")).alias("only_preselected"))
    return out


def taxonomy_group_coverage(spark: SparkSession, root: str, groups: Mapping[str, str] | None = None,
                            preselected: Sequence[str] = DEFAULT_PRESELECTED) -> DataFrame:
    """Per taxonomy group: variables, pre-selected ones and ones in the empirical top six.

    Variable names compare ignoring case.
    """
    groups = sorted((DEFAULT_GROUPS if groups is None else groups).items())
    gmap = spark.createDataFrame(groups, "variable string, group string").withColumn("variable", F.lower("variable"))
    top = empirical_top(spark, root).select(F.lower("variable").alias("variable")).distinct().withColumn("_top", F.lit(1))
    d = gmap.join(F.broadcast(top), "variable", "left")  # six rows at most
    return d.groupBy("group").agg(
        F.count(F.lit(1)).alias("n_vars"),
        F.count_if(F.col("variable").isin([v.lower() for v in preselected])).alias("n_preselected"),
        F.count_if(F.col("_top") == 1).alias("n_top6"))


def importance_top_features(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top-n debate variables by mean absolute SHAP per threshold and model."""
    s = signals(spark, root).where((F.col("signal") == "shap_abs") & F.col("value").isNotNull())
    m = s.groupBy("label_pct", "model", "variable").agg(
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("std_value"),
        F.count(F.lit(1)).alias("n_seeds"))
    w = Window.partitionBy("label_pct", "model").orderBy(F.col("mean_value").desc(), "variable")
    r = m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return r.select("label_pct", "model", F.col("rank").cast("int").alias("rank"), "variable", "mean_value",
                    "std_value", "n_seeds")


IMPORTANCE_SIGNALS = ["perm_importance", "shap_abs"]


def importance_group_share(spark: SparkSession, root: str,
                           preselected: Sequence[str] = DEFAULT_PRESELECTED) -> DataFrame:
    """Share of the pre-selected variables in total positive importance."""
    s = signals(spark, root).where(F.col("signal").isin(IMPORTANCE_SIGNALS) & F.col("value").isNotNull())
    v = s.groupBy("signal", "label_pct", "variable").agg(F.avg("value").alias("v"))
    pos = F.greatest(F.col("v"), F.lit(0.0))
    g = v.groupBy("signal", "label_pct").agg(
        F.sum(F.when(F.col("variable").isin(list(preselected)), pos).otherwise(0.0)).alias("_pre"),
        F.sum(pos).alias("_all"), F.count(F.lit(1)).alias("n_vars"), F.count_if(F.col("v") > 0).alias("n_positive"))
    return g.select("signal", "label_pct", F.try_divide("_pre", "_all").alias("group_share"), "n_vars", "n_positive")


def importance_seed_spread(spark: SparkSession, root: str) -> DataFrame:
    """Spread of importance across seeds of per-seed model means, and within seeds across models."""
    s = signals(spark, root).where(F.col("signal").isin(IMPORTANCE_SIGNALS) & F.col("value").isNotNull())
    per_seed = s.groupBy("signal", "label_pct", "variable", "seed").agg(
        F.avg("value").alias("m"), F.stddev_samp("value").alias("s"))
    return per_seed.groupBy("signal", "label_pct", "variable").agg(
        F.avg("m").alias("mean_value"), F.stddev_samp("m").alias("between_seed_std"),
        F.avg("s").alias("within_seed_std"), F.count(F.lit(1)).alias("n_seeds"))
