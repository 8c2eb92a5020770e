"""Feature tables of the study cohort: splits, encodings, imputation and scaling.

The cohort is the set of patents with a recorded v0 debate.  Splits are
seeded and class-stratified without any per-class collect: each patent gets
a hash of (seed, patent id), and its position inside its (seed, class) is a
running count over that hash, computed in buckets so a large class spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.functions.columns import strip_ws
from patentlens.operators.metrics import histogram_percentile, running_sums
from patentlens.plans import biblio, debate
from patentlens.plans.fields import debate_cohort, field_membership
from patentlens.session import work_dir, written
from patentlens.sources.tables import read_table

SEEDS = [42, *range(19)]
BIBLIO_NUMERIC = ["cto", "sto", "tct", "pk", "sk", "ts", "nc", "col", "inv", "tkh", "ckh", "pkh", "tts",
                  "cts", "pts"]
FOCAL6 = ["var_conf_pro", "H_final", "delta_H", "conf_gap_change", "cross_domain_attack", "semantic_coherence"]


def cohort_labels(spark: SparkSession, root: str, label_pct: int = 10) -> DataFrame:
    """Cohort patents with their label y at threshold T."""
    lab = biblio.forward_citation_label(spark, root).where(F.col("label_pct") == label_pct)
    return debate_cohort(spark, root).join(lab.select("patent_id", "y"), "patent_id")


def stratified_assignment(df: DataFrame, seeds: Sequence[int] = SEEDS, test_share: float = 0.2,
                          by: Sequence[str] = ()) -> DataFrame:
    """Seeded, class-stratified test flags for rows (patent_id, y).

    Per seed and class, exactly ``round_half_even(n_c * test_share)`` rows are
    test: those with the smallest hash of 'seed:patent_id' (ties by id).  The
    choice depends only on the data, never on row order or partitioning.
    ``by`` names further columns that split the rows into independent
    populations (for example the label threshold).
    """
    by = list(by)
    per_seed = df.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
    hashed = per_seed.withColumn(
        "_h", F.conv(F.substring(F.md5(F.concat_ws(":", F.col("seed").cast("string"), "patent_id")), 1, 15),
                     16, 10).cast("long")).withColumn("_one", F.lit(1))
    pos = running_sums(hashed, [*by, "seed", "y"], "_h", ["_one"], tiebreak=["patent_id"])
    n_test = (df.groupBy(*by, "y").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_n_test", F.bround(F.col("_n") * test_share, 0)))
    # one row per (population, class): bounded by the few label thresholds
    out = pos.join(F.broadcast(n_test), [*by, "y"])
    return out.select(*by, "seed", "patent_id", "y", (F.col("cum__one") <= F.col("_n_test")).alias("in_test"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 train/test assignment of the debate cohort, stratified by the T=10 label."""
    return stratified_assignment(cohort_labels(spark, root, 10)).select(
        F.col("seed").cast("int").alias("seed"), "patent_id", F.col("y").cast("int").alias("y"), "in_test")


def top_group_one_hot(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Primary main group of cohort patents encoded as a top-ten vocabulary code or 'MF_other'."""
    tr = read_table(spark, root, "debate_trace").select(strip_ws("patent_id").alias("patent_id")).distinct()
    cohort = tr.join(read_table(spark, root, "patent").select("patent_id"), "patent_id")
    mf = cohort.join(biblio.primary_group_and_scope(spark, root).select("patent_id", "mf"), "patent_id")
    vocab = (mf.where(F.col("mf").isNotNull()).groupBy("mf").agg(F.count(F.lit(1)).alias("c"))
             .orderBy(F.col("c").desc(), "mf").limit(top_n).select("mf", F.lit(True).alias("in_vocab")))
    # the vocabulary holds at most top_n rows
    out = mf.join(F.broadcast(vocab), "mf", "left")
    in_vocab = F.coalesce(F.col("in_vocab"), F.lit(False))
    return out.select("patent_id", "mf", F.when(in_vocab, F.col("mf")).otherwise(F.lit("MF_other")).alias("mf_code"),
                      in_vocab.alias("in_vocab"))


def one_row_per_patent(parts: Sequence[DataFrame]) -> DataFrame:
    """The columns of all ``parts`` side by side; each part has patent_id and columns of its own.

    Every part is written before all are stacked and grouped.  Joins on the same
    key would run in one stage, and so would a union of parts that Spark has
    already dealt out by patent: each task then holds a piece of every part at once.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [written(p, "patent-columns") for p in parts])
    return stacked.groupBy("patent_id").agg(*[F.max(c).alias(c) for c in stacked.columns if c != "patent_id"])


BIBLIO_COLUMNS = ["cto", "sto", "tct", "pk", "sk", "mf", "ts", "nc", "col", "inv", "tkh", "ckh", "pkh", "tts", "cts", "pts"]


def _bibliometric_parts(spark: SparkSession, root: str, pairs: DataFrame) -> list[DataFrame]:
    port = biblio.portfolio_counts(spark, root, pairs=pairs).select(
        "patent_id", "tkh", "ckh", (F.col("tkh") - F.col("ckh")).alias("pkh"), "tts", "cts",
        (F.col("tts") - F.col("cts")).alias("pts"))
    return [biblio.backward_citation_count(spark, root, pairs), biblio.non_patent_reference_count(spark, root),
            biblio.technology_cycle_time(spark, root, pairs).select("patent_id", "tct"),
            biblio.cited_class_originality(spark, root, pairs), biblio.primary_group_and_scope(spark, root),
            biblio.team_features(spark, root), port]


def bibliometric_table(spark: SparkSession, root: str) -> DataFrame:
    """All bibliometric variables of every patent, one row per patent."""
    pairs = written(biblio.citation_pairs(spark, root), "citation-pairs")
    return one_row_per_patent(_bibliometric_parts(spark, root, pairs)).select("patent_id", *BIBLIO_COLUMNS)


def bibliometric_features(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen bibliometric variables, five-year forward count and label for universe patents.

    The label threshold is the 90th percentile of the forward count over the
    universe itself (ties at the cut-off are positive).
    """
    uni = biblio.patent_universe(spark, root).select("patent_id", "patent_date")
    fw = uni.join(biblio.forward_counts(spark, root), "patent_id")
    thr = biblio.exact_thresholds(fw, "forward_k", [10]).select("threshold")
    fw = fw.withColumn("label_pct", F.lit(10)).join(F.broadcast(thr.withColumn("label_pct", F.lit(10))),
                                                    "label_pct")
    out = fw.join(bibliometric_table(spark, root), "patent_id")
    return out.select("patent_id", "patent_date", F.col("forward_k").alias("forward5"),
                      (F.col("forward_k") >= F.col("threshold")).cast("int").alias("y"),
                      *BIBLIO_COLUMNS)


def cohort_feature_frame(spark: SparkSession, root: str, tables: Sequence[str] = ("debate_trace",)) -> DataFrame:
    """Bibliometric and debate variables, fields and labels per cohort patent; ``tables`` hold the debates."""
    cohort = written(debate_cohort(spark, root, tables=tables), "cohort")
    deb = debate.debate_variable_frame(
        debate.latest_complete_attempts(spark, root, tables).where(F.col("prompt_version") == "v0"), ["patent_id"])
    pairs = written(biblio.citation_pairs(spark, root), "citation-pairs")
    labels = (biblio.forward_citation_label(spark, root, pairs=pairs)
              .groupBy("patent_id").pivot("label_pct", list(biblio.DEFAULT_THRESHOLDS)).agg(F.max("y")))
    labels = labels.select("patent_id", *[F.col(str(t)).alias(f"y_t{t}") for t in biblio.DEFAULT_THRESHOLDS])
    fields = (field_membership(spark, root).groupBy("patent_id")
              .agg(F.array_sort(F.collect_list("field")).alias("field_list")))
    parts = [*_bibliometric_parts(spark, root, pairs), deb.drop("trace_id"), fields, labels]
    measures = one_row_per_patent([p.join(cohort, "patent_id", "left_semi") for p in parts])
    return cohort.join(measures, "patent_id").select(
        *cohort.columns, *BIBLIO_COLUMNS, *debate.DEBATE_VARIABLES, "field_list", *[c for c in labels.columns if c != "patent_id"])


def patent_feature_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one feature row per cohort patent (bibliometric, debate, fields, labels)."""
    target = out_dir or work_dir(spark, "patent_feature_table")
    cohort_feature_frame(spark, root).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def training_ranges(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Median, lowest and highest value at each place of the arrays ``x``, per training fold.

    Returns ``keys`` and ranges, an array of (at, median, low, high) as long as
    ``x``.  Nulls are skipped; a place without any value has nulls.
    """
    places = [*keys, "at"]
    # written, since three measures start from the counts
    counts = written(train.select(*keys, F.posexplode("x").alias("at", "value")).groupBy(*places, "value")
                     .agg(F.count(F.lit(1)).alias("cnt")), "value-counts")
    medians = histogram_percentile(counts.where("value is not null"), places, "value", 0.5).select(*places, F.col("value").alias("median"))
    bounds = counts.groupBy(*places).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    return written(bounds.join(medians, places, "left").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("at", "median", "low", "high"))).alias("ranges")), "training-ranges")


def scaled_value(value: F.Column, fold: F.Column) -> F.Column:
    """A value, or else the training median, on the scale of the training range; 0 where that is a single point."""
    span = fold["high"] - fold["low"]
    return F.when(span > 0, (F.coalesce(value, fold["median"]) - fold["low"]) / span).otherwise(F.lit(0.0))


def train_impute_scale(spark: SparkSession, root: str, features: Sequence[str] | None = None,
                       label_pct: int = 10) -> DataFrame:
    """Train-fold median imputation and min-max scaling per seed, applied to both folds.

    Output is long: seed, patent_id, in_test, feature, raw, imputed, scaled.
    A feature constant on the training fold scales to 0; test values are not
    clipped to [0, 1].
    """
    feats = list(features or [*BIBLIO_NUMERIC, *debate.DEBATE_VARIABLES])
    frame = written(cohort_feature_frame(spark, root), "cohort-features")
    split = written(stratified_assignment(frame.select("patent_id", F.col(f"y_t{label_pct}").alias("y"))), "split")
    rows = split.select("seed", "patent_id", "in_test").join(
        frame.select("patent_id", F.array(*[F.col(f).cast("double") for f in feats]).alias("x")), "patent_id")
    # one row per seed
    rows = rows.join(F.broadcast(training_ranges(rows.where("not in_test"), ["seed"])), "seed", "left")
    names = F.array(*[F.lit(f) for f in feats])
    long = rows.select("seed", "patent_id", "in_test", "ranges", F.posexplode("x").alias("at", "raw"))
    fold = F.get("ranges", F.col("at"))
    imputed = F.coalesce(F.col("raw"), fold["median"])
    return long.select("seed", "patent_id", "in_test", F.get(names, F.col("at")).alias("feature"), "raw", imputed.alias("imputed"),
                       F.when(imputed.isNotNull(), scaled_value(F.col("raw"), fold)).alias("scaled"))


def _stack_counts(agg: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("_name"), F.col(n).alias("_v")) for n in names]))
    return agg.select("*", stack.alias("_s")).select(F.col("_s._name").alias("_name"),
                                                      F.col("_s._v").alias(value), *[c for c in agg.columns
                                                                                      if c not in names])


def feature_invariant_check(spark: SparkSession, root: str) -> DataFrame:
    """Patents breaking each algebraic invariant of the bibliometric variables."""
    b = bibliometric_table(spark, root)
    classified = (biblio.class_rows(spark, root).where(F.col("group_key").isNotNull())
                  .select("patent_id").distinct().withColumn("_classified", F.lit(True)))
    b = b.join(classified, "patent_id", "left")
    rules = {
        "tkh_sum": F.col("tkh") == F.col("ckh") + F.col("pkh"),
        "tts_sum": F.col("tts") == F.col("cts") + F.col("pts"),
        "ckh_le_tkh": F.col("ckh") <= F.col("tkh"),
        "cts_le_tts": F.col("cts") <= F.col("tts"),
        "cto_range": F.col("cto").isNull() | F.col("cto").between(0.0, 1.0),
        "sto_range": F.col("sto").isNull() | F.col("sto").between(0.0, 1.0),
        "ts_ge_1_when_classified": F.col("_classified").isNull() | (F.col("ts") >= 1),
        "col_binary": F.col("col").isin(0, 1),
        "inv_nonneg": F.col("inv") >= 0,
    }
    agg = b.agg(*[F.count_if(~F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    return _stack_counts(agg, list(rules), "violations").select(F.col("_name").alias("rule"), "violations")


def missing_feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of patents whose CTO, STO or TCT is undefined (and any of them)."""
    cto = biblio.cited_class_originality(spark, root)
    tct = biblio.technology_cycle_time(spark, root).select("patent_id", "tct")
    d = cto.join(tct, "patent_id")
    nulls = {"CTO": F.col("cto").isNull(), "STO": F.col("sto").isNull(), "TCT": F.col("tct").isNull()}
    nulls["ANY"] = nulls["CTO"] | nulls["STO"] | nulls["TCT"]
    agg = d.agg(F.count(F.lit(1)).alias("n_patents"), *[F.count_if(c).alias(n) for n, c in nulls.items()])
    out = _stack_counts(agg, list(nulls), "n_null")
    return out.select(F.col("_name").alias("variable"), "n_patents", "n_null",
                      (F.col("n_null") / F.col("n_patents")).alias("null_share"))
