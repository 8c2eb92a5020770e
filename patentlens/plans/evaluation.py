"""Evaluation of model runs recorded in the prediction log.

Per-run metrics (AUROC, average precision, top-k and quantile-cut confusion
metrics) feed the experiment reports: the subset search over debate
variables, the label-threshold sweep, the per-field sweep and the comparison
of two prompt versions.  Each report reads only the experiment it needs, so
the filter on ``experiment`` reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlens.functions.columns import binomial_upper_tail, field_tokens, subset_size
from patentlens.operators.metrics import (DEFAULT_PCTS, clean_scores, descending_histogram,
                                          quantile_cut_metrics, rank_metrics, topk_metrics)
from patentlens.operators.stats import bh_adjust, delta_summary, paired, paired_t
from patentlens.session import checkpoint_root
from patentlens.sources.tables import predictions, read_table

RUN_ATTRS = ["experiment", "dataset", "label_pct", "config", "model", "seed", "field"]
MODELS = ["LogReg", "RF", "GBT", "SVM", "FFN", "XGB"]


# --------------------------------------------------------------------------- runs

def experiment_rows(spark: SparkSession, root: str, experiment: str | None = None) -> DataFrame:
    pred = predictions(spark, root)
    if experiment is not None:
        pred = pred.where(F.col("experiment") == experiment)
    return pred


def run_attributes(pred: DataFrame) -> DataFrame:
    """One row per run with its grid coordinates (partial aggregation map-side)."""
    return pred.groupBy("run_id").agg(*[F.any_value(c).alias(c) for c in RUN_ATTRS])


def run_rank_table(pred: DataFrame) -> DataFrame:
    """run_id, n, n_pos, auroc, auprc for every run with usable scores."""
    return rank_metrics(clean_scores(pred, ["run_id"]), ["run_id"])


def run_quantile_table(pred: DataFrame) -> DataFrame:
    return quantile_cut_metrics(clean_scores(pred, ["run_id"]), ["run_id"], "label_pct")


def run_topk_table(pred: DataFrame, pcts: Sequence[int] = DEFAULT_PCTS,
                   rounding: str = "half_even", pct_name: str = "k_pct") -> DataFrame:
    return topk_metrics(clean_scores(pred, ["run_id"]), ["run_id"], pcts, rounding, pct_name)


def run_rank_metrics(spark: SparkSession, root: str) -> DataFrame:
    """AUROC and average precision of every run's scores."""
    return run_rank_table(experiment_rows(spark, root)).select("run_id", "n", "n_pos", "auroc", "auprc")


def run_topk_round_metrics(spark: SparkSession, root: str,
                           k_pcts: Sequence[int] = DEFAULT_PCTS) -> DataFrame:
    """Top-k % confusion metrics per run, k rows rounded half to even."""
    return run_topk_table(experiment_rows(spark, root), k_pcts, "half_even", "k_pct")


def run_topk_ceil_metrics(spark: SparkSession, root: str,
                          t_pcts: Sequence[int] = DEFAULT_PCTS) -> DataFrame:
    """Top-t % confusion metrics per run, positive count rounded up."""
    return run_topk_table(experiment_rows(spark, root), t_pcts, "ceil", "t_pct")


def run_quantile_cut_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics per run when scores at or above the (100 - T) percentile are positive."""
    return run_quantile_table(experiment_rows(spark, root))


def prediction_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """Runs, rows, label rate, seeds, patents and unusable runs per experiment."""
    d = experiment_rows(spark, root).dropDuplicates(["run_id", "patent_id"])
    bad = (d.groupBy("experiment", "run_id")
           .agg(F.max(F.col("score").isNotNull().cast("int")).alias("_ok"))
           .groupBy("experiment").agg(F.count_if(F.col("_ok") == 0).alias("bad_runs")))
    main = d.groupBy("experiment").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("y").alias("label_rate"),
        F.countDistinct("seed").alias("n_seeds"),
        F.sort_array(F.collect_set("seed")).alias("seeds"),
        F.countDistinct("patent_id").alias("n_patents"),
        F.countDistinct("config").alias("n_configs"),
        F.countDistinct("model").alias("n_models"),
    )
    return main.join(bad, "experiment").select(
        "experiment", "n_runs", "n_rows", "label_rate", "n_seeds", "seeds", "n_patents",
        "n_configs", "n_models", "bad_runs")


# ------------------------------------------------------------------ subset search

def _subset_runs(spark: SparkSession, root: str):
    pred = experiment_rows(spark, root, "subset_search")
    return pred, run_attributes(pred).select("run_id", "config")


def subset_slot_metrics(spark: SparkSession, root: str,
                        k_pcts: Sequence[int] = DEFAULT_PCTS) -> DataFrame:
    """Mean and sample std over runs of top-k metrics per feature subset and k."""
    pred, runs = _subset_runs(spark, root)
    m = run_topk_table(pred, k_pcts).join(runs, "run_id")
    aggs = []
    for c in ["precision", "recall", "f1", "dor"]:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    out = m.groupBy("config", "k_pct").agg(*aggs, F.count(F.lit(1)).alias("n_obs"))
    return out.select("config", subset_size("config").alias("subset_size"), "k_pct",
                      *[f"{c}_{s}" for c in ["precision", "recall", "f1", "dor"] for s in ["mean", "std"]],
                      "n_obs")


def subset_rank_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample std of AUROC and average precision per feature subset."""
    pred, runs = _subset_runs(spark, root)
    m = run_rank_table(pred).join(runs, "run_id")
    out = m.groupBy("config").agg(
        F.avg("auroc").alias("auroc_mean"), F.stddev_samp("auroc").alias("auroc_std"),
        F.avg("auprc").alias("auprc_mean"), F.stddev_samp("auprc").alias("auprc_std"),
        F.count("auroc").alias("n_obs"))
    return out.select("config", subset_size("config").alias("subset_size"), "auroc_mean",
                      "auroc_std", "auprc_mean", "auprc_std", "n_obs")


SLOT_METRICS = {"Precision": "precision", "Recall": "recall", "DOR": "dor"}


def subset_slot_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every subset ranked inside each slot (k_pct x metric) by rounded mean."""
    s = subset_slot_metrics(spark, root)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"),
                 F.col(f"{c}_mean").alias("_mean"), F.col(f"{c}_std").alias("_std"))
        for name, c in SLOT_METRICS.items()]))
    long = s.select("config", "subset_size", "k_pct", stack.alias("_s")).select(
        "config", "subset_size", "k_pct", "_s.metric",
        F.bround("_s._mean", 5).alias("value_mean"), F.bround("_s._std", 5).alias("value_std"))
    w = Window.partitionBy("k_pct", "metric").orderBy(
        F.col("value_mean").desc_nulls_last(), "subset_size", "config")
    base = Window.partitionBy("k_pct", "metric")
    return (long.withColumn("rank_in_slot", F.row_number().over(w))
            .withColumn("biblio_baseline",
                        F.max(F.when(F.col("config") == "BIBLIO_ONLY", F.col("value_mean"))).over(base)))


def subset_slot_winners(spark: SparkSession, root: str) -> DataFrame:
    """Top five subsets of each slot with their gain over the bibliometric-only baseline."""
    r = subset_slot_ranks(spark, root).where(F.col("rank_in_slot") <= 5)
    return r.select("k_pct", "metric", F.col("rank_in_slot").cast("int").alias("rank_in_slot"),
                    "config", "subset_size", "value_mean", "value_std", "biblio_baseline",
                    F.bround(F.col("value_mean") - F.col("biblio_baseline"), 5).alias("delta_vs_biblio"))


def subset_consensus(spark: SparkSession, root: str) -> DataFrame:
    """How often each subset ranks first, top three and top five over the 12 slots."""
    r = subset_slot_ranks(spark, root)
    out = r.groupBy("config", "subset_size").agg(
        F.count_if(F.col("rank_in_slot") <= 1).cast("int").alias("in_top1_count"),
        F.count_if(F.col("rank_in_slot") <= 3).cast("int").alias("in_top3_count"),
        F.count_if(F.col("rank_in_slot") <= 5).cast("int").alias("in_top5_count"))
    return out.where(F.col("in_top5_count") > 0)


def subset_auroc_top10(spark: SparkSession, root: str) -> DataFrame:
    """Ten subsets with the highest mean AUROC and their gain over BIBLIO_ONLY.

    The summary has one row per config of the fixed search grid, so the
    global ordering window works on a bounded table.
    """
    s = subset_rank_summary(spark, root)
    everything = Window.partitionBy(F.lit(0))
    w = everything.orderBy(F.col("auroc_mean").desc_nulls_last(), "subset_size", "config")
    base = F.max(F.when(F.col("config") == "BIBLIO_ONLY", F.col("auroc_mean"))).over(everything)
    top = (s.withColumn("_base", base).withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= 10))
    return top.select(
        F.col("rank").cast("int").alias("rank"), "config", "subset_size", "auroc_mean", "auroc_std",
        (F.col("auroc_mean") - F.col("_base")).alias("delta_vs_biblio"))


def forward_selection_path(spark: SparkSession, root: str) -> DataFrame:
    """Greedy forward selection over the subset-search table of mean AUROC.

    Starting from the empty set, each step adds the one variable whose
    superset config has the highest mean AUROC (ties by variable name).  The
    table has one row per config; a candidate is linked to its parent set by
    an equi-join on the sorted name key, so each step is a small join.
    """
    s = (subset_rank_summary(spark, root)
         .where(F.col("auroc_mean").isNotNull())
         .withColumn("names", F.when(F.col("config") == "BIBLIO_ONLY", F.array().cast("array<string>"))
                     .otherwise(F.array_sort(F.split("config", r"\+"))))
         .select("config", "names", F.size("names").alias("size"), "auroc_mean"))
    checkpoint_root(spark)
    s = s.checkpoint(eager=True)
    max_size = s.agg(F.max("size")).first()[0] or 0
    current = s.where(F.col("size") == 0).orderBy("config").limit(1).select(
        F.array_join("names", "+").alias("parent_key"), F.col("auroc_mean").alias("prev_auroc"))
    steps = []
    for step in range(1, max_size + 1):
        edges = (s.where(F.col("size") == step)
                 .select("config", "names", "auroc_mean", F.explode("names").alias("added_variable"))
                 .withColumn("parent_key", F.array_join(F.array_remove("names", F.col("added_variable")), "+")))
        cand = edges.join(current, "parent_key")
        best = cand.orderBy(F.col("auroc_mean").desc(), "added_variable", "config").limit(1)
        steps.append(best.select(F.lit(step).alias("step"), "added_variable", "config", "auroc_mean",
                                 (F.col("auroc_mean") - F.col("prev_auroc")).alias("uplift")))
        current = best.select(F.array_join("names", "+").alias("parent_key"),
                              F.col("auroc_mean").alias("prev_auroc"))
    if not steps:
        return spark.createDataFrame([], "step int, added_variable string, config string, "
                                         "auroc_mean double, uplift double")
    out = steps[0]
    for st in steps[1:]:
        out = out.unionByName(st)
    return out


def debate_variable_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Shapley value of each debate variable in the AUROC gain of the subset search.

    A subset is a bit mask over the sorted variable names.  Every run of a set
    meets, in one join for all variables, the runs of the same model and seed
    that lack exactly one of its variables.  Up to 63 variables fit a mask.
    """
    pred = experiment_rows(spark, root, "subset_search")
    runs = run_attributes(pred).select("run_id", "config", "model", "seed").join(
        run_rank_table(pred).where("auroc is not null").select("run_id", "auroc"), "run_id")
    runs = runs.withColumn("names", F.when(F.col("config") == "BIBLIO_ONLY", F.array().cast("array<string>"))
                           .otherwise(F.array_distinct(F.split("config", r"\+"))))
    # the grid's few variable names, as one array
    names = run_attributes(pred).where("config <> 'BIBLIO_ONLY'").select(F.explode(F.split("config", r"\+")).alias("v"))
    all_names = names.select(F.array_sort(F.collect_set("v"))).scalar()
    runs = runs.withColumn("all_names", all_names)
    bit = lambda name: F.call_function("shiftleft", F.lit(1).cast("long"), (F.array_position("all_names", name) - 1).cast("int"))
    mask = F.when(F.size("all_names") > 63, F.raise_error(F.lit("more than 63 variables"))).otherwise(
        F.aggregate("names", F.lit(0).cast("long"), lambda m, name: m.bitwiseOR(bit(name))))
    runs = runs.withColumn("mask", mask)
    larger = runs.select("model", "seed", "auroc", "mask", F.explode("names").alias("variable"), "all_names")
    larger = larger.select("model", "seed", "variable", F.col("auroc").alias("with_it"), F.col("mask").bitwiseXOR(bit(F.col("variable"))).alias("mask"))
    pairs = larger.join(runs.select("model", "seed", "mask", "auroc"), ["model", "seed", "mask"])
    gain = F.col("with_it") - F.col("auroc")
    by_size = pairs.groupBy("variable", F.bit_count("mask").alias("size")).agg(
        F.avg(gain).alias("gain"), F.count_if(gain > 0).alias("wins"), F.count(F.lit(1)).alias("n"))
    return by_size.groupBy("variable").agg(
        F.max(F.when(F.col("size") == 0, F.col("gain"))).alias("alone_gain"), F.avg("gain").alias("contribution"),
        F.sum("wins").alias("wins"), F.sum("n").alias("n_pairs"))


# ---------------------------------------------------------------- threshold sweep

def _metric_runs(pred: DataFrame, with_f1: bool = False) -> DataFrame:
    """Per run: grid coordinates, y rate inputs and auroc, auprc plus quantile-cut metrics.

    Both metric families read the same running-count histogram of the runs'
    scores; it is built once and its lineage cut with a reliable checkpoint
    (the session's shared ``spark.checkpoint.dir``), so the log is scanned and
    shuffled once instead of once per metric branch.
    """
    checkpoint_root(pred.sparkSession)
    attrs = run_attributes(pred)
    scored = clean_scores(pred, ["run_id"])
    hist = descending_histogram(scored, ["run_id"]).checkpoint(eager=True)
    rk = rank_metrics(scored, ["run_id"], hist=hist).select("run_id", "n", "n_pos", "auroc", "auprc")
    qc = quantile_cut_metrics(scored, ["run_id"], "label_pct", hist=hist).select(
        "run_id", "precision", "recall", "f1", "accuracy", "dor")
    return attrs.join(rk, "run_id").join(qc, "run_id")


def threshold_sweep_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample std over seeds of seven metrics per threshold, config and model."""
    runs = _metric_runs(experiment_rows(spark, root, "threshold_sweep"))
    metrics = ["auroc", "auprc", "precision", "recall", "f1", "accuracy", "dor"]
    aggs = []
    for c in metrics:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    out = runs.groupBy("label_pct", "config", "model").agg(
        (100.0 * F.sum("n_pos") / F.sum("n")).alias("y_rate_pct"),
        F.count(F.lit(1)).alias("n_seeds"), *aggs)
    return out


def _long_metrics(runs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics]))
    keep = [c for c in runs.columns if c not in metrics]
    return runs.select(*keep, stack.alias("_m")).select(*keep, "_m.metric", "_m.value")


def threshold_sweep_delta(spark: SparkSession, root: str, baseline: str = "BIBLIO") -> DataFrame:
    """Seed-paired AUROC and DOR gain of each enriched config over the baseline."""
    runs = _metric_runs(experiment_rows(spark, root, "threshold_sweep"))
    long = _long_metrics(runs.select("label_pct", "config", "model", "seed", "auroc", "dor"),
                         ["auroc", "dor"])
    treated = long.where(F.col("config") != baseline)
    base = long.where(F.col("config") == baseline)
    pairs = paired(treated, base, ["label_pct", "model", "seed", "metric"], "value")
    return delta_summary(pairs, ["label_pct", "model", "config", "metric"], std="pop").select(
        "label_pct", "model", "config", "metric", "delta_mean", "delta_std", "wins", "n")


def threshold_delta_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean AUROC gain per model and config, one column per label threshold."""
    d = threshold_sweep_delta(spark, root).where(F.col("metric") == "auroc")
    return d.groupBy("model", "config").agg(
        *[F.max(F.when(F.col("label_pct") == t, F.col("delta_mean"))).alias(f"t{t}") for t in DEFAULT_PCTS],
        F.sum("wins").alias("wins_total"), F.sum("n").alias("n_total"))


def best_delta_per_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per threshold, the model and config with the largest positive mean AUROC gain."""
    d = threshold_sweep_delta(spark, root).where(F.col("metric") == "auroc")
    pcts = d.select("label_pct").distinct()
    w = Window.partitionBy("label_pct").orderBy(F.col("delta_mean").desc(), "model", "config")
    best = (d.where(F.col("delta_mean") > 0).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1).drop("_r", "metric", "delta_std"))
    out = pcts.join(best, "label_pct", "left")
    return out.select("label_pct", "model", "config", "delta_mean", "wins", "n",
                      F.col("model").isNotNull().alias("found"))


def sign_test_of_wins(spark: SparkSession, root: str) -> DataFrame:
    """One-sided sign-test p-value of the seed wins of every threshold-sweep cell."""
    d = threshold_sweep_delta(spark, root)
    return d.select("label_pct", "model", "config", "metric", "wins", "n",
                    binomial_upper_tail(F.col("wins"), F.col("n")).alias("p_sign"))


# ------------------------------------------------------------------ per-field sweep

def per_field_sweep_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample std of AUROC, DOR and F1 per threshold, field, config and model."""
    runs = _metric_runs(experiment_rows(spark, root, "per_field"))
    return runs.groupBy("label_pct", "field", "config", "model").agg(
        F.count(F.lit(1)).alias("n_seeds"),
        (F.sum("n_pos") / F.sum("n")).alias("pos_rate"),
        F.avg("auroc").alias("auroc_mean"), F.stddev_samp("auroc").alias("auroc_std"),
        F.avg("dor").alias("dor_mean"), F.stddev_samp("dor").alias("dor_std"),
        F.avg("f1").alias("f1_mean"), F.stddev_samp("f1").alias("f1_std"))


def per_field_delta_tests(spark: SparkSession, root: str, treated: str = "BIBLIO+6focal",
                          baseline: str = "BIBLIO") -> DataFrame:
    """Per field and model: paired gain, t-test and BH-adjusted p within (metric, T)."""
    runs = _metric_runs(experiment_rows(spark, root, "per_field"))
    long = _long_metrics(runs.select("label_pct", "field", "config", "model", "seed", "auroc", "dor"),
                         ["auroc", "dor"])
    keys = ["metric", "label_pct", "field", "model", "seed"]
    pairs = paired(long.where(F.col("config") == treated), long.where(F.col("config") == baseline),
                   keys, "value")
    cells = delta_summary(pairs, ["metric", "label_pct", "field", "model"], std="samp", n_name="n_seeds")
    cells = paired_t(cells, n="n_seeds")
    cells = bh_adjust(cells, ["metric", "label_pct"], "p_paired", "p_bh")
    return cells.select(
        "metric", "label_pct", "field", "model", "delta_mean", "delta_std", "wins", "n_seeds",
        "t_stat", "p_paired", "p_bh",
        F.coalesce((F.col("p_bh") < 0.05).cast("int"), F.lit(0)).alias("sig_bh_05"),
        F.coalesce((F.col("p_bh") < 0.10).cast("int"), F.lit(0)).alias("sig_bh_10"))


def per_field_auroc_gains(spark: SparkSession, root: str, label_pct: int | None = None,
                          treated: str = "BIBLIO+6focal", baseline: str = "BIBLIO") -> DataFrame:
    """(label_pct, field, model, seed, delta): AUROC of the treated configuration minus the baseline's."""
    pred = experiment_rows(spark, root, "per_field")
    if label_pct is not None:
        pred = pred.where(F.col("label_pct") == label_pct)
    keys = ["label_pct", "field", "model", "seed"]
    runs = run_rank_table(pred).join(run_attributes(pred), "run_id").select(*keys, "config", "auroc")
    return paired(runs.where(F.col("config") == treated), runs.where(F.col("config") == baseline), keys, "auroc").select(*keys, "delta")


def field_gain_bootstrap(spark: SparkSession, root: str, resamples: int = 10_000) -> DataFrame:
    """95 % confidence band of each field's mean AUROC gain, by drawing its seeds anew.

    The draws come from a hash of threshold, field, resample and place, so a
    rerun gives the same band.  A field has one gain per seed of the fixed
    grid; its resamples are rows of their own and spread over all tasks.
    """
    cell = ["label_pct", "field"]
    seeds = per_field_auroc_gains(spark, root).groupBy(*cell, "seed").agg(F.avg("delta").alias("g"))
    cells = seeds.groupBy(*cell).agg(F.array_sort(F.collect_list(F.struct("seed", "g"))).alias("by_seed"))
    cells = cells.select(*cell, F.col("by_seed.g").alias("g"), F.size("by_seed").alias("n"))
    mean = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.col("n")
    draws = cells.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))).repartition(*cell, "resample")
    drawn = F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: F.get("g", F.pmod(F.xxhash64(*cell, "resample", i), F.col("n")).cast("int")))
    band = draws.select(*cell, mean(drawn).alias("m")).groupBy(*cell).agg(F.percentile("m", F.array(F.lit(0.025), F.lit(0.975))).alias("band"))
    # rounding of the sums must not carry an end past the extreme gains
    inside = lambda c: F.least(F.greatest(c, F.array_min("g")), F.array_max("g"))
    return cells.join(band, cell).select(*cell, F.col("n").cast("long").alias("n_seeds"), inside(mean(F.col("g"))).alias("gain"),
                                         inside(F.get("band", F.lit(0))).alias("low"), inside(F.get("band", F.lit(1))).alias("high"))


def per_field_significance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cells significant after FDR control, per metric and threshold."""
    d = per_field_delta_tests(spark, root)
    return d.groupBy("metric", "label_pct").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count("p_bh").alias("n_valid"),
        F.sum("sig_bh_05").cast("long").alias("sig_05"), F.sum("sig_bh_10").cast("long").alias("sig_10"),
        F.avg("delta_mean").alias("mean_delta"))


def field_model_delta_grid(spark: SparkSession, root: str) -> DataFrame:
    """Field x model grid of mean AUROC gain with the count of significant models."""
    d = per_field_delta_tests(spark, root).where(F.col("metric") == "auroc")
    in_grid = F.col("model").isin(MODELS)
    return d.groupBy("label_pct", "field").agg(
        *[F.max(F.when(F.col("model") == m, F.col("delta_mean"))).alias(m) for m in MODELS],
        F.sum(F.when(in_grid, F.col("sig_bh_05")).otherwise(0)).cast("int").alias("n_sig_05"),
        F.avg(F.when(in_grid, F.col("delta_mean"))).alias("row_mean"))


def thin_cell_diagnosis(spark: SparkSession, root: str, label_pct: int = 5) -> DataFrame:
    """Per field: rows and positives per run, label rate and noise of paired gains."""
    pred = experiment_rows(spark, root, "per_field").where(F.col("label_pct") == label_pct)
    rk = run_rank_table(pred).join(run_attributes(pred).select("run_id", "field"), "run_id")
    per_field = rk.groupBy("field").agg(
        F.avg("n").alias("n_rows_mean"), (F.sum("n_pos") / F.sum("n")).alias("pos_rate"),
        F.avg("n_pos").alias("n_pos_mean"), F.count(F.lit(1)).alias("n_runs"))
    noise = (per_field_delta_tests(spark, root)
             .where((F.col("metric") == "auroc") & (F.col("label_pct") == label_pct))
             .groupBy("field").agg(F.avg("delta_std").alias("delta_std_mean")))
    return per_field.join(noise, "field", "left").select(
        "field", "n_rows_mean", "pos_rate", "n_pos_mean", "delta_std_mean", "n_runs")


# --------------------------------------------------------------- prompt comparison

def _prompt_runs(spark: SparkSession, root: str) -> DataFrame:
    pred = experiment_rows(spark, root, "prompt_compare")
    return run_rank_table(pred).join(run_attributes(pred), "run_id")


def prompt_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Seed-paired AUROC of prompt v2a against v0 per config and model, with a winner."""
    runs = _prompt_runs(spark, root).select("dataset", "config", "model", "seed", "auroc")
    pairs = paired(runs.where(F.col("dataset") == "v2a"), runs.where(F.col("dataset") == "v0"),
                   ["config", "model", "seed"], "auroc")
    out = pairs.groupBy("config", "model").agg(
        F.avg("delta").alias("delta_mean"), F.stddev_pop("delta").alias("delta_std"),
        F.count_if(F.col("delta") > 0).alias("wins"), F.count_if(F.col("delta") < 0).alias("losses"),
        F.count_if(F.col("delta") == 0).alias("ties"), F.count(F.lit(1)).alias("n"))
    winner = (F.when(F.col("wins") > F.col("losses"), "v2a")
              .when(F.col("losses") > F.col("wins"), "v0")
              .when(F.col("delta_mean") > 0, "v2a")
              .when(F.col("delta_mean") < 0, "v0")
              .otherwise("tie"))
    return out.withColumn("winner", winner)


def prompt_consistency_tally(spark: SparkSession, root: str) -> DataFrame:
    """One-row tally of how consistently v2a wins across config x model cells."""
    h = prompt_head_to_head(spark, root)
    return h.agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("delta_mean") > 0).alias("better_by_delta"),
        F.count_if(F.col("wins") > F.col("losses")).alias("better_by_win"),
        F.count_if(F.col("winner") == "tie").alias("tied_cells"),
        F.count_if(F.col("wins") >= 0.5 * F.col("n")).alias("cells_win_half"),
        F.count_if(F.col("wins") >= 0.6 * F.col("n")).alias("cells_win_60"),
        F.count_if(F.col("wins") >= 0.7 * F.col("n")).alias("cells_win_70"),
        F.avg("delta_mean").alias("mean_delta"))


def slice_metrics(spark: SparkSession, root: str, min_rows: int = 5) -> DataFrame:
    """AUROC and precision at top 10 % of every prompt-comparison run and field slice.

    Slices: 'GLOBAL' (all valid rows of the run) and one per technology field
    of the row's patent.  A slice with fewer than ``min_rows`` rows or a
    single class gets a NULL AUROC.
    """
    pred = experiment_rows(spark, root, "prompt_compare")
    rows = clean_scores(pred, ["run_id"]).select("run_id", "patent_id", "y", "score")
    members = (read_table(spark, root, "patent")
               .select("patent_id", F.explode(field_tokens("fields")).alias("field")))
    sliced = (rows.withColumn("field", F.lit("GLOBAL"))
              .unionByName(rows.join(members, "patent_id")))
    keys = ["run_id", "field"]
    rk = rank_metrics(sliced, keys)
    top = topk_metrics(sliced, keys, [10], "ceil", "t_pct").select(*keys, "precision")
    guard = (F.col("n") >= min_rows) & (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n"))
    out = rk.join(top, keys).withColumn("auroc", F.when(guard, F.col("auroc")))
    return out.join(run_attributes(pred).select("run_id", "dataset", "config", "model", "seed"), "run_id")


def per_field_global_slices(spark: SparkSession, root: str) -> DataFrame:
    """Per prompt version, config, model and field slice: mean AUROC and precision."""
    s = slice_metrics(spark, root)
    return s.groupBy("dataset", "config", "model", "field").agg(
        F.avg("auroc").alias("auroc_mean"), F.stddev_samp("auroc").alias("auroc_std"),
        F.avg("precision").alias("precision_mean"), F.count("auroc").alias("n_runs"),
        F.avg("n").alias("n_rows_mean"))


def cross_dataset_field_delta(spark: SparkSession, root: str) -> DataFrame:
    """Per field slice, config and model: seed-paired AUROC difference v2a - v0."""
    s = slice_metrics(spark, root).select("dataset", "field", "config", "model", "seed", "auroc")
    pairs = paired(s.where(F.col("dataset") == "v2a"), s.where(F.col("dataset") == "v0"),
                   ["field", "config", "model", "seed"], "auroc")
    return delta_summary(pairs, ["field", "config", "model"], std="samp", n_name="n_pairs").select(
        "field", "config", "model", "delta_mean", "delta_std", "wins", "n_pairs")

