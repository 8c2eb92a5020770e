"""Technology-field views: memberships, field covariates and gain correlations.

A patent may belong to several fields; per-field aggregates explode the
membership once and then group by field, so a patent counts in each of its
fields.  Field-level tables are small (one row per field of a fixed code
list), which bounds every window and correlation computed over fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlens.functions.columns import DEFAULT_KEYWORDS, field_tokens, strip_ws
from patentlens.operators.metrics import clean_scores, rank_metrics
from patentlens.operators.stats import paired, pearson_agg, pearson_parts, spearman
from patentlens.plans import biblio, debate
from patentlens.plans.evaluation import MODELS, experiment_rows, per_field_auroc_gains, run_attributes, run_rank_table
from patentlens.session import work_dir
from patentlens.sources.tables import read_table

CITATION_COVARIATES = ["n", "y_rate_t5", "y_rate_t10", "y_rate_t15", "y_rate_t20", "pk_mean", "sk_mean",
                       "tct_mean"]
CONCENTRATION_COVARIATES = ["asg_hhi", "top5_share", "subclass_entropy", "subclass_distinct",
                            "subclass_top1_share", "tags_per_patent", "maingroup_entropy", "maingroup_distinct"]
MODEL_GROUPS = {"all": MODELS, "tree": ["RF", "GBT", "XGB"], "linear": ["LogReg", "SVM", "FFN"],
                **{m: [m] for m in MODELS}}


def field_membership(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Distinct (patent, field) memberships from the comma-separated field list."""
    pat = read_table(spark, root, "patent")
    toks = pat.select("patent_id", field_tokens("fields", strict).alias("_f"))
    return toks.select("patent_id", F.explode("_f").alias("field"), F.size("_f").cast("int").alias("n_fields"))


def debate_cohort(spark: SparkSession, root: str, version: str = "v0", tables: Sequence[str] = ("debate_trace",)) -> DataFrame:
    """Distinct patents with a debate attempt of ``version`` that are in ``patent``."""
    attempts = reduce(DataFrame.unionByName, [read_table(spark, root, t).select("patent_id", "prompt_version") for t in tables])
    ids = attempts.where(F.col("prompt_version") == version).select(strip_ws("patent_id").alias("patent_id")).distinct()
    return ids.join(read_table(spark, root, "patent").select("patent_id"), "patent_id")


def _cohort_members(spark: SparkSession, root: str) -> DataFrame:
    return field_membership(spark, root).select("patent_id", "field").join(debate_cohort(spark, root), "patent_id")


def field_citation_covariates(spark: SparkSession, root: str, only: Sequence[str] = CITATION_COVARIATES) -> DataFrame:
    """Per field: cohort size, label rates and mean citation measures.

    ``only`` names the covariates wanted; tables that only others need are not read.
    """
    d = _cohort_members(spark, root)
    if any(c.startswith("y_rate_") for c in only):
        labels = (biblio.forward_citation_label(spark, root)
                  .groupBy("patent_id").pivot("label_pct", list(biblio.DEFAULT_THRESHOLDS)).agg(F.max("y")))
        d = d.join(labels.select("patent_id", *[F.col(str(t)).alias(f"y_rate_t{t}") for t in biblio.DEFAULT_THRESHOLDS]), "patent_id")
    for measure, plan in (("pk", biblio.backward_citation_count), ("sk", biblio.non_patent_reference_count),
                          ("tct", biblio.technology_cycle_time)):
        if f"{measure}_mean" in only:
            d = d.join(plan(spark, root).select("patent_id", F.col(measure).alias(f"{measure}_mean")), "patent_id")
    return d.groupBy("field").agg(*[(F.count(F.lit(1)) if c == "n" else F.avg(c)).alias(c) for c in only])


def _shares(pairs: DataFrame, key: str) -> DataFrame:
    """Per (field, key): count of distinct (patent, key) pairs and its share in the field."""
    counts = pairs.groupBy("field", key).agg(F.count(F.lit(1)).alias("c"))
    in_field = Window.partitionBy("field")
    return counts.withColumn("share", F.col("c") / F.sum("c").over(in_field))


def owner_weights(spark: SparkSession, root: str, members: DataFrame, tops: Sequence[int]) -> DataFrame:
    """Per field with owners: asg_hhi, and top<n>_share of its n largest owners for each n of ``tops``.

    Tasks keep only the largest owners that they see of a field, so none ranks all of them.
    """
    owners = (read_table(spark, root, "patent_assignee")
              .select(strip_ws("patent_id").alias("patent_id"), "assignee_id").distinct())
    counts = members.join(owners, "patent_id").groupBy("field", "assignee_id").agg(F.count(F.lit(1)).alias("c"))
    total = counts.groupBy("field").agg(F.sum("c").alias("all"), F.sum(F.col("c") * F.col("c")).alias("squares"))
    by_size = Window.partitionBy("field").orderBy(F.col("c").desc(), "assignee_id")
    largest = counts.withColumn("_r", F.row_number().over(by_size)).where(F.col("_r") <= max(tops)).groupBy("field").agg(
        *[F.sum(F.when(F.col("_r") <= n, F.col("c")).otherwise(0)).alias(f"top{n}") for n in tops])
    return total.join(largest, "field").select("field", (F.col("squares") / F.col("all") / F.col("all")).alias("asg_hhi"),
                                               *[(F.col(f"top{n}") / F.col("all")).alias(f"top{n}_share") for n in tops])


def field_concentration_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Per field: owner concentration and classification diversity of cohort patents."""
    members = _cohort_members(spark, root)
    asg = owner_weights(spark, root, members, [5])

    classes = biblio.class_rows(spark, root)
    sub_pairs = members.join(classes.select("patent_id", "subclass_key").distinct(), "patent_id")
    sub = _shares(sub_pairs, "subclass_key").groupBy("field").agg(
        (-F.sum(F.col("share") * F.log(F.col("share")))).alias("subclass_entropy"),
        F.count(F.lit(1)).alias("subclass_distinct"),
        F.max("share").alias("subclass_top1_share"))
    tags = sub_pairs.groupBy("field").agg(
        (F.count(F.lit(1)) / F.countDistinct("patent_id")).alias("tags_per_patent"))
    grp_pairs = members.join(classes.where(F.col("group_key").isNotNull())
                             .select("patent_id", "group_key").distinct(), "patent_id")
    grp = _shares(grp_pairs, "group_key").groupBy("field").agg(
        (-F.sum(F.col("share") * F.log(F.col("share")))).alias("maingroup_entropy"),
        F.count(F.lit(1)).alias("maingroup_distinct"))
    fields = members.select("field").distinct()
    out = (fields.join(asg, "field", "left").join(sub, "field", "left").join(tags, "field", "left")
           .join(grp, "field", "left"))
    return out.fillna({"subclass_distinct": 0, "maingroup_distinct": 0}).select("field", *CONCENTRATION_COVARIATES)


def field_effect_covariates(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per field: AUROC of the bibliometric baseline, weight of the ten largest owners, and mean debate signals.

    Debate signals come from the latest complete v0 attempt of each patent; they
    are null for fields without any.
    """
    members = _cohort_members(spark, root)
    runs = experiment_rows(spark, root, "per_field").where("config = 'BIBLIO'")
    baseline = (run_rank_table(runs).join(run_attributes(runs), "run_id").groupBy("field", "label_pct", "model").agg(F.avg("auroc").alias("auroc"))
                .groupBy("field").agg(F.avg("auroc").alias("bl_auroc")))
    owners = owner_weights(spark, root, members, [10]).select("field", "top10_share")
    related = biblio.assignee_portfolio_size(spark, root, keywords).select("patent_id", "ckh")
    signals = ["h_final", "delta_h", "semantic_coherence"]
    attempts = debate.latest_complete_attempts(spark, root).where("prompt_version = 'v0'").select(
        "patent_id", F.lit(1).alias("debated"), *debate.confidence_dynamics_cols(), debate.semantic_coherence_col())
    patents = members.join(related, "patent_id", "left").join(attempts, "patent_id", "left")
    means = patents.groupBy("field").agg(F.count("debated").alias("n_debated"), F.avg("ckh").alias("ckh_mean"),
                                         *[F.avg(c).alias(f"{c}_mean") for c in signals])
    return means.join(baseline, "field", "left").join(owners, "field", "left").select(
        "field", "n_debated", "bl_auroc", "top10_share", "ckh_mean", *[f"{c}_mean" for c in signals])


def field_self_citation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per field: share of its patents' backward citations to a patent of a shared owner."""
    pat = read_table(spark, root, "patent").select("patent_id")
    pairs = (biblio.citation_pairs(spark, root).select("citing", "cited")
             .join(pat.withColumnRenamed("patent_id", "cited"), "cited"))
    owners = (read_table(spark, root, "patent_assignee")
              .select(strip_ws("patent_id").alias("patent_id"), "assignee_id").distinct())
    shared = (pairs.join(owners.withColumnRenamed("patent_id", "citing"), "citing")
              .join(owners.withColumnRenamed("patent_id", "cited"), ["cited", "assignee_id"])
              .select("citing", "cited").distinct().withColumn("is_self", F.lit(1)))
    flagged = pairs.join(shared, ["citing", "cited"], "left")
    members = field_membership(spark, root).select(F.col("patent_id").alias("citing"), "field")
    d = flagged.join(members, "citing")
    return d.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_citations"), F.coalesce(F.sum("is_self"), F.lit(0)).cast("long").alias("n_self"),
    ).withColumn("self_cite_rate", F.col("n_self") / F.col("n_citations"))


def approx_distinct_owners_by_field(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Per field: exact patent count and sketch-based distinct owner and inventor counts."""
    members = field_membership(spark, root).select("patent_id", "field")
    n = members.groupBy("field").agg(F.count(F.lit(1)).alias("n_patents"))
    asg = (members.join(read_table(spark, root, "patent_assignee")
                        .select(strip_ws("patent_id").alias("patent_id"), "assignee_id"), "patent_id")
           .groupBy("field").agg(F.approx_count_distinct("assignee_id", rsd).alias("approx_assignees")))
    inv = (members.join(read_table(spark, root, "patent_inventor")
                        .select(strip_ws("patent_id").alias("patent_id"), "inventor_id"), "patent_id")
           .groupBy("field").agg(F.approx_count_distinct("inventor_id", rsd).alias("approx_inventors")))
    out = n.join(asg, "field", "left").join(inv, "field", "left")
    return out.fillna({"approx_assignees": 0, "approx_inventors": 0}).select(
        "field", "n_patents", "approx_assignees", "approx_inventors")


# ----------------------------------------------------------- gain vs covariates

def field_covariates_long(spark: SparkSession, root: str) -> DataFrame:
    """(field, covariate, value) for every numeric field covariate."""
    cov = field_citation_covariates(spark, root).join(field_concentration_covariates(spark, root), "field", "full")
    names = CITATION_COVARIATES + CONCENTRATION_COVARIATES
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("value"))
                                for c in names]))
    return cov.select("field", stack.alias("_c")).select("field", "_c.covariate", "_c.value")


def field_covariate(spark: SparkSession, root: str, name: str) -> DataFrame:
    """(field, value) of one covariate."""
    table = (field_citation_covariates(spark, root, [name]) if name in CITATION_COVARIATES
             else field_concentration_covariates(spark, root))
    return table.select("field", F.col(name).cast("double").alias("value"))


def field_model_gain(spark: SparkSession, root: str, label_pct: int | None = None) -> DataFrame:
    """(label_pct, field, model, gain): mean over seeds of the per-field AUROC gain."""
    return (per_field_auroc_gains(spark, root, label_pct)
            .groupBy("label_pct", "field", "model").agg(F.avg("delta").alias("gain")))


def field_gain(spark: SparkSession, root: str, label_pct: int | None = None) -> DataFrame:
    """(label_pct, field, gain): mean over models of the per-field AUROC gain."""
    return field_model_gain(spark, root, label_pct).groupBy("label_pct", "field").agg(F.avg("gain").alias("gain"))


def field_delta_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rho across fields between AUROC gain and each covariate, per threshold."""
    d = field_gain(spark, root).join(field_covariates_long(spark, root), "field")
    r = spearman(d, ["label_pct", "covariate"], "value", "gain")
    return r.select("label_pct", "covariate", "spearman_rho", "p_value", F.col("n").alias("n_fields"))


def top_covariates_by_rho(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per threshold, the covariates with the largest |rho| against the gain."""
    c = field_delta_correlation(spark, root).where(F.col("spearman_rho").isNotNull())
    w = Window.partitionBy("label_pct").orderBy(F.abs("spearman_rho").desc(), "covariate")
    r = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return r.select("label_pct", F.col("rank").cast("int").alias("rank"), "covariate", "spearman_rho",
                    F.abs("spearman_rho").alias("abs_rho"), "p_value", "n_fields")


def leave_one_field_out_rho(spark: SparkSession, root: str, label_pct: int = 5,
                            covariate: str = "pk_mean") -> DataFrame:
    """Spearman rho of gain vs a covariate with each field left out in turn, plus all fields."""
    d = field_gain(spark, root, label_pct).join(field_covariate(spark, root, covariate), "field")
    everything = Window.partitionBy(F.lit(0))
    # the per-field table is small: give each row the list of fields and drop one at a time
    drops = (d.withColumn("_all", F.collect_set("field").over(everything))
             .withColumn("dropped_field", F.explode("_all"))
             .withColumn("value", F.when(F.col("field") != F.col("dropped_field"), F.col("value"))).drop("_all"))
    full = d.withColumn("dropped_field", F.lit(None).cast("string"))
    r = spearman(drops.unionByName(full), ["dropped_field"], "value", "gain")
    return r.select("dropped_field", "spearman_rho", "p_value", F.col("n").alias("n_fields"))


def robustness_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One record: full-sample rho and its leave-one-field-out range; also written as JSON."""
    loo = leave_one_field_out_rho(spark, root)
    full = F.max(F.when(F.col("dropped_field").isNull(), F.col("spearman_rho")))
    dropped = F.col("dropped_field").isNotNull() & F.col("spearman_rho").isNotNull()
    agg = loo.agg(
        full.alias("rho_full"),
        F.min(F.when(dropped, F.abs("spearman_rho"))).alias("loo_min_abs_rho"),
        F.max(F.when(dropped, F.abs("spearman_rho"))).alias("loo_max_abs_rho"),
        F.count_if(dropped).alias("n_loo"),
        F.collect_list(F.when(dropped, F.signum("spearman_rho"))).alias("_signs"))
    out = agg.select("rho_full", "loo_min_abs_rho", "loo_max_abs_rho", "n_loo",
                     F.forall("_signs", lambda s: s == F.signum(F.col("rho_full"))).alias("sign_stable"))
    target = out_dir or work_dir(spark, "robustness_summary")
    out.coalesce(1).write.mode("overwrite").json(target)
    return spark.read.schema(out.schema).json(target)


def model_subset_sensitivity(spark: SparkSession, root: str, label_pct: int = 5,
                             covariate: str = "pk_mean") -> DataFrame:
    """Spearman rho of gain vs a covariate when the gain averages different model groups."""
    groups = spark.createDataFrame([(g, m) for g, models in MODEL_GROUPS.items() for m in models],
                                   "model_group string, model string")
    # a group without any run keeps its row
    d = (groups.join(field_model_gain(spark, root, label_pct), "model", "left")
         .groupBy("model_group", "field").agg(F.avg("gain").alias("gain"))
         .join(field_covariate(spark, root, covariate), "field", "left"))
    r = spearman(d, ["model_group"], "value", "gain")
    return r.select("model_group", "spearman_rho", "p_value", F.col("n").alias("n_fields"))


def two_predictor_gain(spark: SparkSession, root: str, label_pct: int = 5, x1: str = "pk_mean",
                       x2: str = "asg_hhi") -> DataFrame:
    """Variance of the per-field gain explained by one covariate versus two."""
    g = field_gain(spark, root, label_pct)
    a, b = (field_covariate(spark, root, c).withColumnRenamed("value", x) for c, x in ((x1, "x1"), (x2, "x2")))
    d = g.join(a, "field").join(b, "field").where(
        F.col("gain").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull())
    d = pearson_parts(pearson_parts(pearson_parts(d, [], "gain", "x1", "_a"), [], "gain", "x2", "_b"),
                      [], "x1", "x2", "_c")
    agg = d.agg(F.count(F.lit(1)).alias("n_fields"), pearson_agg("_a").alias("r1"),
                pearson_agg("_b").alias("r2"), pearson_agg("_c").alias("r12"))
    ok = ((F.col("n_fields") >= 3) & F.col("r1").isNotNull() & F.col("r2").isNotNull()
          & F.col("r12").isNotNull() & (F.abs("r12") < 1))
    r1, r2, r12 = F.col("r1"), F.col("r2"), F.col("r12")
    two = (r1 * r1 + r2 * r2 - 2 * r1 * r2 * r12) / (1 - r12 * r12)
    return agg.select("n_fields", F.when(ok, r1).alias("r1"), F.when(ok, r2).alias("r2"),
                      F.when(ok, r12).alias("r12"), F.when(ok, r1 * r1).alias("r2_one"),
                      F.when(ok, two).alias("r2_two"), F.when(ok, two - r1 * r1).alias("gain"))


def decision_rule_check(spark: SparkSession, root: str, label_pct: int = 5, cut: float = 11.0) -> DataFrame:
    """Run-or-skip rule on the mean backward-citation count, checked against the observed gain."""
    g = field_gain(spark, root, label_pct).select("field", "gain")
    pk = field_citation_covariates(spark, root, ["pk_mean"])
    d = pk.join(g, "field")
    decision = F.when(F.col("pk_mean") < cut, "run").otherwise("skip")
    agrees = F.when(F.col("gain").isNull() | F.col("pk_mean").isNull(), F.lit(None)).otherwise(
        ((F.col("pk_mean") < cut) & (F.col("gain") > 0)) | ((F.col("pk_mean") >= cut) & (F.col("gain") <= 0)))
    return d.select("field", "pk_mean", "gain", F.when(F.col("pk_mean").isNotNull(), decision).alias("decision"),
                    agrees.alias("agrees"))


def external_cohort_check(spark: SparkSession, root: str, cut: float = 11.0, min_rows: int = 5) -> DataFrame:
    """The run-or-skip rule on patents outside the fields it was derived from.

    External patents are those of the cohort that have fields, none of which
    has runs of its own.  Per threshold: their mean backward-citation count, the
    decision, and the AUROC gain of the threshold-sweep runs on them alone.
    """
    home = experiment_rows(spark, root, "per_field").select("field").distinct().withColumn("home", F.lit(True))
    # at most one row per field code
    members = _cohort_members(spark, root).join(F.broadcast(home), "field", "left")
    external = members.groupBy("patent_id").agg(F.count("home").alias("n_home")).where("n_home = 0").select("patent_id")
    pk = external.join(biblio.backward_citation_count(spark, root), "patent_id").select(
        F.struct(F.count(F.lit(1)).alias("n_patents"), F.avg("pk").alias("pk_mean")))

    pred = experiment_rows(spark, root, "threshold_sweep")
    attrs = run_attributes(pred).select("run_id", "label_pct", "config", "model", "seed")
    scored = clean_scores(pred, ["run_id"]).withColumn("patent_id", strip_ws("patent_id")).join(external, "patent_id", "left_semi")
    auroc = rank_metrics(scored, ["run_id"]).where(F.col("n") >= min_rows).select("run_id", "auroc").join(attrs, "run_id")
    pairs = paired(auroc.where("config = 'BIBLIO+6focal'"), auroc.where("config = 'BIBLIO'"), ["label_pct", "model", "seed"], "auroc")
    gains = (pairs.groupBy("label_pct", "model").agg(F.avg("delta").alias("gain"), F.count(F.lit(1)).alias("n"))
             .groupBy("label_pct").agg(F.avg("gain").alias("gain"), F.sum("n").alias("n_pairs")))
    out = attrs.select("label_pct").distinct().join(gains, "label_pct", "left").withColumn("pk", pk.scalar()).select("*", "pk.*")
    decision = F.when(F.col("pk_mean") < cut, "run").when(F.col("pk_mean") >= cut, "skip")
    return out.select("label_pct", "n_patents", "pk_mean", decision.alias("decision"), "gain",
                      F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))
