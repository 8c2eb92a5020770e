"""Bibliometric variables of patents from the bulk citation, class and owner tables.

Every query returns one row per patent of the ``patent`` table.  Citations
are first reduced to distinct (citing, cited) pairs with the cited id cleaned
(white space and leading zeros removed); heavily cited patents are handled by
partial aggregation before any join on the cited id, and by adaptive
skew-join splitting where a join on it remains.

Owner-portfolio variables (TKH, CKH, PKH, TTS, CTS, PTS) avoid the quadratic
self-join of a patent with all earlier patents of its owners: the union over
a patent's owners is counted by inclusion-exclusion over owner subsets, and
each subset's counts are running sums over its distinct dates, so the work is
linear in the data and a huge owner only adds rows per distinct date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlens.functions.columns import (DEFAULT_BANNED_TOKENS, DEFAULT_KEYWORDS, clean_cited_id,
                                          contains_phrase, count_phrase, phrase_regex, strip_leading_zeros,
                                          strip_ws)
from patentlens.session import written
from patentlens.sources.tables import read_table

DEFAULT_THRESHOLDS = (5, 10, 15, 20)
# Owner sets up to this size are expanded into subsets (2^n - 1 rows per patent);
# patents with more owners take an exact join path instead.
MAX_SUBSET_OWNERS = 10


# ------------------------------------------------------------------ shared inputs

def patents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patent")


def keyword_flag(keywords: Sequence[str] = DEFAULT_KEYWORDS) -> F.Column:
    """True when title or abstract names one of the keyword phrases."""
    inner = "|".join(phrase_regex(k)[len("(?i)"):] for k in keywords)
    pattern = "(?i)(?:" + inner + ")"
    return (F.coalesce(F.col("title").rlike(pattern), F.lit(False))
            | F.coalesce(F.col("abstract").rlike(pattern), F.lit(False)))


def citation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (citing, cited) pairs with the earliest recorded cited date.

    Measures that take ``pairs`` start from a written copy of them, where several are wanted.
    """
    c = read_table(spark, root, "citation")
    return (c.select(strip_ws("patent_id").alias("citing"),
                     clean_cited_id("citation_patent_id").alias("cited"), "citation_date")
            .groupBy("citing", "cited").agg(F.min("citation_date").alias("recorded_date")))


def _per_patent(pat: DataFrame, values: DataFrame, fill: dict | None = None) -> DataFrame:
    out = pat.select("patent_id").join(values, "patent_id", "left")
    return out.fillna(fill) if fill else out


def class_rows(spark: SparkSession, root: str) -> DataFrame:
    """Classification rows with subclass and main-group keys."""
    ipc = read_table(spark, root, "ipc_class")
    sub = F.concat(F.col("section"), F.col("ipc_class"), F.col("subclass"))
    mg = strip_leading_zeros("main_group")
    return ipc.select(
        strip_ws("patent_id").alias("patent_id"), "ipc_sequence", "section", "ipc_class", "subclass",
        sub.alias("subclass_key"),
        F.when(F.col("main_group").isNull(), None).otherwise(F.concat(sub, F.lit("/"), mg)).alias("group_key"),
        mg.alias("main_group_clean"))


def primary_class(spark: SparkSession, root: str) -> DataFrame:
    """Primary classification row per patent: smallest sequence, then smallest keys."""
    rows = class_rows(spark, root)
    order = F.struct("ipc_sequence", "section", "ipc_class", "subclass", "main_group_clean")
    return rows.groupBy("patent_id").agg(
        F.min_by(F.struct("subclass_key", "group_key"), order).alias("_p")).select(
        "patent_id", F.col("_p.subclass_key").alias("subclass_key"), F.col("_p.group_key").alias("group_key"))


# ------------------------------------------------------------------ simple counts

def backward_citation_count(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """PK: distinct cited ids per patent (0 if none)."""
    pk = (pairs or citation_pairs(spark, root)).groupBy(F.col("citing").alias("patent_id")).agg(
        F.count(F.lit(1)).alias("pk"))
    return _per_patent(patents(spark, root), pk, {"pk": 0})


def non_patent_reference_count(spark: SparkSession, root: str) -> DataFrame:
    """SK: rows of other_reference per patent (0 if none)."""
    ref = read_table(spark, root, "other_reference")
    sk = ref.groupBy(strip_ws("patent_id").alias("patent_id")).agg(F.count(F.lit(1)).alias("sk"))
    return _per_patent(patents(spark, root), sk, {"sk": 0})


def technology_cycle_time(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """TCT: median lag in days between a patent and the patents it cites."""
    pat = patents(spark, root)
    dates = pat.select("patent_id", "patent_date")
    pairs = pairs or citation_pairs(spark, root)
    lag = (pairs.join(dates.withColumnRenamed("patent_id", "citing")
                      .withColumnRenamed("patent_date", "citing_date"), "citing")
           .join(dates.withColumnRenamed("patent_id", "cited")
                 .withColumnRenamed("patent_date", "cited_grant"), "cited", "left")
           .withColumn("cited_date", F.coalesce("cited_grant", "recorded_date"))
           .where(F.col("cited_date").isNotNull())
           .select(F.col("citing").alias("patent_id"),
                   F.datediff("citing_date", "cited_date").alias("lag")))
    tct = lag.groupBy("patent_id").agg(F.median("lag").cast("double").alias("tct"),
                                       F.count(F.lit(1)).alias("n_dated"))
    return _per_patent(pat, tct, {"n_dated": 0})


def cited_class_originality(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """CTO and STO: 1 - sum of squared shares of cited patents' primary subclasses / groups."""
    pairs = (pairs or citation_pairs(spark, root)).select("citing", "cited")
    prim = primary_class(spark, root).withColumnRenamed("patent_id", "cited")
    cited = pairs.join(prim, "cited")

    def diversity(key: str, name: str) -> DataFrame:
        counts = (cited.where(F.col(key).isNotNull()).groupBy("citing", key)
                  .agg(F.count(F.lit(1)).alias("c")))
        tot = Window.partitionBy("citing")
        share = F.col("c") / F.sum("c").over(tot)
        return (counts.withColumn("s2", share * share).groupBy("citing")
                .agg((1 - F.sum("s2")).alias(name)).withColumnRenamed("citing", "patent_id"))

    out = _per_patent(patents(spark, root), diversity("subclass_key", "cto"))
    return out.join(diversity("group_key", "sto"), "patent_id", "left")


def primary_group_and_scope(spark: SparkSession, root: str) -> DataFrame:
    """MF: main group of the primary class; TS: distinct main groups (0 if none)."""
    mf = primary_class(spark, root).select("patent_id", F.col("group_key").alias("mf"))
    ts = (class_rows(spark, root).where(F.col("group_key").isNotNull())
          .groupBy("patent_id").agg(F.countDistinct("group_key").alias("ts")))
    out = _per_patent(patents(spark, root), mf).join(ts, "patent_id", "left")
    return out.fillna({"ts": 0}).select("patent_id", "mf", "ts")


def team_features(spark: SparkSession, root: str) -> DataFrame:
    """COL (two or more distinct owners), INV (distinct inventors) and NC (claims)."""
    pat = patents(spark, root)
    own = (read_table(spark, root, "patent_assignee")
           .groupBy(strip_ws("patent_id").alias("patent_id"))
           .agg(F.countDistinct("assignee_id").alias("_owners")))
    inv = (read_table(spark, root, "patent_inventor")
           .groupBy(strip_ws("patent_id").alias("patent_id"))
           .agg(F.countDistinct("inventor_id").alias("inv")))
    out = pat.select("patent_id", F.col("num_claims").alias("nc")) \
        .join(own, "patent_id", "left").join(inv, "patent_id", "left")
    return out.select("patent_id",
                      (F.coalesce(F.col("_owners"), F.lit(0)) >= 2).cast("int").alias("col"),
                      F.coalesce(F.col("inv"), F.lit(0)).cast("long").alias("inv"), "nc")


# ------------------------------------------------------------- owner portfolios

def _owner_sets(spark: SparkSession, root: str, keywords: Sequence[str]) -> DataFrame:
    """patent_id, patent_date, in_k, owners (sorted distinct assignee ids) for owned patents."""
    pat = patents(spark, root).select("patent_id", "patent_date", keyword_flag(keywords).alias("in_k"))
    own = (read_table(spark, root, "patent_assignee")
           .select(strip_ws("patent_id").alias("patent_id"), "assignee_id")
           .groupBy("patent_id").agg(F.array_sort(F.collect_set("assignee_id")).alias("owners")))
    return pat.join(own, "patent_id")


def _subsets(owners: str) -> F.Column:
    """All non-empty subsets of a small array column as (key, members, sign) structs."""
    subsets = F.expr(
        f"transform(sequence(1, cast(pow(2, size({owners})) as int) - 1), "
        f"m -> filter({owners}, (x, i) -> (shiftright(m, i) & 1) = 1))")
    return F.transform(subsets, lambda sub: F.struct(
        F.array_join(sub, "\u0001").alias("key"), sub.alias("members"),
        F.when(F.size(sub) % 2 == 1, F.lit(1)).otherwise(F.lit(-1)).alias("sign")))


def portfolio_counts(spark: SparkSession, root: str,
                     keywords: Sequence[str] = DEFAULT_KEYWORDS, pairs: DataFrame | None = None) -> DataFrame:
    """patent_id, tkh, ckh, tts, cts for every patent of ``patent`` (0 without owner)."""
    # written, since many steps below start from it and the keywords take long to look for
    sets = written(_owner_sets(spark, root, keywords), "owner-sets")
    small = sets.where(F.size("owners") <= MAX_SUBSET_OWNERS)
    subs = small.select("patent_id", "patent_date", "in_k",
                        F.explode(_subsets("owners")).alias("_s")).select(
        "patent_id", "patent_date", "in_k", F.col("_s.key").alias("key"),
        F.col("_s.members").alias("members"), F.col("_s.sign").alias("sign"))
    # every owned patent under every subset key it contains (patents with many
    # owners are matched against the keys that occur instead of expanded)
    all_subs = subs.select("key", "patent_id", "patent_date", "in_k").unionByName(
        _large_owner_keys(sets.where(F.size("owners") > MAX_SUBSET_OWNERS), subs))

    pat_dates = patents(spark, root).select("patent_id", "patent_date")
    pairs = (pairs or citation_pairs(spark, root)).select("citing", "cited")
    # citations received, pre-aggregated per (cited patent, citing date)
    received = (pairs.join(pat_dates.withColumnRenamed("patent_id", "citing")
                           .withColumnRenamed("patent_date", "citing_date"), "citing")
                .groupBy("cited", "citing_date").agg(F.count(F.lit(1)).alias("n_cites")))
    owned_events = (received.join(all_subs.withColumnRenamed("patent_id", "cited"), "cited")
                    .select("key", F.greatest("patent_date", "citing_date").alias("date"),
                            F.lit(0).alias("cnt"), F.lit(0).alias("cnt_k"),
                            F.col("n_cites").alias("ev"),
                            F.when(F.col("in_k"), F.col("n_cites")).otherwise(0).alias("ev_k")))
    patent_events = all_subs.select("key", F.col("patent_date").alias("date"), F.lit(1).alias("cnt"),
                                    F.col("in_k").cast("int").alias("cnt_k"), F.lit(0).alias("ev"),
                                    F.lit(0).alias("ev_k"))
    per_day = (patent_events.unionByName(owned_events).groupBy("key", "date")
               .agg(*[F.sum(c).cast("long").alias(c) for c in ["cnt", "cnt_k", "ev", "ev_k"]]))
    upto = Window.partitionBy("key").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_day.select("key", "date", *[F.sum(c).over(upto).alias(f"cum_{c}")
                                          for c in ["cnt", "cnt_k", "ev", "ev_k"]])
    union_counts = (subs.join(cum.withColumnRenamed("date", "patent_date"), ["key", "patent_date"])
                    .groupBy("patent_id").agg(
                        *[F.sum(F.col("sign") * F.col(f"cum_{c}")).alias(c) for c in ["cnt", "cnt_k", "ev", "ev_k"]]))
    # citations a patent received up to its own grant date (to remove itself)
    own_cites = (received.join(pat_dates.withColumnRenamed("patent_id", "cited"), "cited")
                 .where(F.col("citing_date") <= F.col("patent_date"))
                 .groupBy(F.col("cited").alias("patent_id")).agg(F.sum("n_cites").alias("self_ev")))
    small_out = (union_counts.join(small.select("patent_id", "in_k"), "patent_id")
                 .join(own_cites, "patent_id", "left")
                 .select("patent_id",
                         (F.col("cnt") - 1).alias("tkh"),
                         (F.col("cnt_k") - F.col("in_k").cast("int")).alias("ckh"),
                         (F.col("ev") - F.coalesce("self_ev", F.lit(0))).alias("tts"),
                         (F.col("ev_k") - F.when(F.col("in_k"), F.coalesce("self_ev", F.lit(0)))
                          .otherwise(0)).alias("cts")))
    large_out = _large_owner_portfolio(spark, root, sets.where(F.size("owners") > MAX_SUBSET_OWNERS),
                                       sets, received)
    out = patents(spark, root).select("patent_id").join(small_out.unionByName(large_out), "patent_id", "left")
    return out.select("patent_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ["tkh", "ckh", "tts", "cts"]])


def _large_owner_keys(large: DataFrame, subs: DataFrame) -> DataFrame:
    """Subset keys S contained in the owner set of patents with many owners.

    Such a patent belongs to key S exactly when every member of S is one of
    its owners: members are matched by an equi-join on the owner id and
    counted per (key, patent).
    """
    keys = subs.select("key", "members").distinct()
    key_members = keys.select("key", F.size("members").alias("_size"), F.explode("members").alias("owner"))
    owners = large.select("patent_id", "patent_date", "in_k", F.explode("owners").alias("owner"))
    hits = owners.join(key_members, "owner").groupBy("key", "_size", "patent_id", "patent_date", "in_k") \
        .agg(F.count(F.lit(1)).alias("_m"))
    return hits.where(F.col("_m") == F.col("_size")).select("key", "patent_id", "patent_date", "in_k")


def _large_owner_portfolio(spark: SparkSession, root: str, large: DataFrame, sets: DataFrame,
                           received: DataFrame) -> DataFrame:
    """Exact join path for the rare patents with more than MAX_SUBSET_OWNERS owners."""
    members = sets.select(F.explode("owners").alias("assignee_id"), F.col("patent_id").alias("p"),
                          F.col("patent_date").alias("p_date"), F.col("in_k").alias("p_in_k"))
    focal = large.select("patent_id", "patent_date", F.explode("owners").alias("assignee_id"))
    port = (focal.join(members, "assignee_id")
            .where((F.col("p_date") <= F.col("patent_date")) & (F.col("p") != F.col("patent_id")))
            .select("patent_id", "patent_date", "p", "p_in_k").distinct())
    # later citations don't count, but the portfolio patent that received them does
    cited = (port["p"] == received["cited"]) & (received["citing_date"] <= port["patent_date"])
    strength = (port.join(received, cited, "left")
                .groupBy("patent_id", "p", "p_in_k")
                .agg(F.coalesce(F.sum("n_cites"), F.lit(0)).alias("f")))
    return strength.groupBy("patent_id").agg(
        F.count(F.lit(1)).alias("tkh"), F.count_if(F.col("p_in_k")).alias("ckh"),
        F.sum("f").alias("tts"), F.sum(F.when(F.col("p_in_k"), F.col("f")).otherwise(0)).alias("cts"))


def assignee_portfolio_size(spark: SparkSession, root: str,
                            keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """TKH, CKH, PKH: size of the owners' prior portfolio, keyword and other part."""
    p = portfolio_counts(spark, root, keywords)
    return p.select("patent_id", "tkh", "ckh", (F.col("tkh") - F.col("ckh")).alias("pkh"))


def portfolio_forward_strength(spark: SparkSession, root: str,
                               keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """TTS, CTS, PTS: citations received up to the grant date by the prior portfolio."""
    p = portfolio_counts(spark, root, keywords)
    return p.select("patent_id", "tts", "cts", (F.col("tts") - F.col("cts")).alias("pts"))


# ------------------------------------------------------------------ forward label

def forward_counts(spark: SparkSession, root: str, years: int = 5, pairs: DataFrame | None = None) -> DataFrame:
    """patent_id, forward_k: distinct citing patents within (t, t + years] (0 if none)."""
    pat = patents(spark, root)
    dates = pat.select("patent_id", "patent_date")
    pairs = (pairs or citation_pairs(spark, root)).select("citing", "cited")
    # counted per cited patent and day first: one early patent holds a tenth of all citations
    fw = (pairs.join(dates.withColumnRenamed("patent_id", "citing")
                     .withColumnRenamed("patent_date", "z_date"), "citing")
          .groupBy("cited", "z_date").agg(F.count(F.lit(1)).alias("n_cites"))
          .join(dates.withColumnRenamed("patent_id", "cited")
                .withColumnRenamed("patent_date", "x_date"), "cited")
          .where((F.col("z_date") > F.col("x_date"))
                 & (F.col("z_date") <= F.add_months("x_date", 12 * years)))
          .groupBy(F.col("cited").alias("patent_id")).agg(F.sum("n_cites").alias("forward_k")))
    return _per_patent(pat, fw, {"forward_k": 0}).select(
        "patent_id", F.col("forward_k").cast("long").alias("forward_k"))


def exact_thresholds(values: DataFrame, col: str,
                     pcts: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Linear-interpolated percentile (100 - T) of an integer column, per T.

    The column is reduced to its histogram of distinct values first, so the
    ordering window only sees as many rows as there are distinct values.
    """
    hist = values.groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    everything = Window.partitionBy(F.lit(0))
    upto = everything.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_stop", F.sum("c").over(upto))
            .withColumn("_n", F.sum("c").over(everything))
            .withColumn("_start", F.col("_stop") - F.col("c")))
    hist = hist.withColumn("label_pct", F.explode(F.array(*[F.lit(int(t)) for t in pcts])))
    h = (F.col("_n") - 1) * ((100 - F.col("label_pct")) / 100.0)
    hist = hist.withColumn("_h", h).withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h"))
    picked = hist.groupBy("label_pct").agg(
        F.max(F.when((F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_stop")), F.col(col))).alias("_x_lo"),
        F.max(F.when((F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("_stop")), F.col(col))).alias("_x_hi"),
        F.max("_h").alias("_h"), F.max("_lo").alias("_lo"))
    return picked.select(
        "label_pct",
        (F.col("_x_lo").cast("double")
         + (F.col("_x_hi") - F.col("_x_lo")).cast("double") * (F.col("_h") - F.col("_lo"))).alias("threshold"))


def forward_citation_label(spark: SparkSession, root: str, years: int = 5,
                           thresholds: Sequence[int] = DEFAULT_THRESHOLDS, pairs: DataFrame | None = None) -> DataFrame:
    """Forward count within ``years`` of grant and top-T % labels, per patent and T."""
    fw = forward_counts(spark, root, years, pairs)
    thr = exact_thresholds(fw, "forward_k", thresholds)
    per_t = fw.withColumn("label_pct", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])))
    # one row per threshold: a broadcast equi-join on label_pct
    out = per_t.join(F.broadcast(thr), "label_pct")
    return out.select("patent_id", F.col("label_pct").cast("int").alias("label_pct"), "forward_k", "threshold",
                      (F.col("forward_k") >= F.col("threshold")).cast("int").alias("y"))


def label_rate_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Cut-off, positives and rate of the forward-citation label per threshold."""
    lab = forward_citation_label(spark, root)
    return lab.groupBy("label_pct", "threshold").agg(
        F.count(F.lit(1)).alias("n_patents"), F.sum("y").cast("long").alias("n_positive"),
        (100.0 * F.sum("y") / F.count(F.lit(1))).alias("y_rate_pct"),
        F.count_if(F.col("forward_k") == F.col("threshold")).alias("n_at_threshold"))


def approx_label_threshold(spark: SparkSession, root: str, accuracy: int = 100000,
                           thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Approximate top-T % cut-offs from a mergeable quantile sketch, exact positive counts."""
    fw = forward_counts(spark, root)
    probs = [(100 - t) / 100.0 for t in thresholds]
    cut = fw.agg(F.percentile_approx("forward_k", probs, accuracy).alias("q"))
    ts = F.array(*[F.lit(int(t)) for t in thresholds])
    cut = cut.select(F.posexplode("q").alias("i", "threshold")).select(
        F.element_at(ts, F.col("i") + 1).alias("label_pct"), F.col("threshold").cast("double").alias("threshold"))
    per_t = fw.withColumn("label_pct", F.explode(ts))
    # one row per threshold: a broadcast equi-join on label_pct
    counts = per_t.join(F.broadcast(cut), "label_pct").groupBy("label_pct", "threshold").agg(
        F.count_if(F.col("forward_k") >= F.col("threshold")).alias("n_positive"))
    return counts.select(F.col("label_pct").cast("int").alias("label_pct"), "threshold", "n_positive")


# ------------------------------------------------------------------ universe, text

def patent_universe(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                    cutoff: str = "2025-12-31") -> DataFrame:
    """Utility patents granted 1980-2020, keyword match, five-year window observable."""
    pat = patents(spark, root).where(
        (F.col("patent_type") == "utility")
        & F.col("patent_date").between(F.lit("1980-01-01").cast("date"), F.lit("2020-12-31").cast("date"))
        & (F.add_months("patent_date", 60) <= F.lit(cutoff).cast("date")))
    hits = [(contains_phrase("title", k) | contains_phrase("abstract", k)).cast("int") for k in keywords]
    n = hits[0]
    for h in hits[1:]:
        n = n + h
    out = pat.select("patent_id", "patent_date", n.cast("int").alias("n_keywords"))
    return out.where(F.col("n_keywords") >= 1)


def banned_token_check(spark: SparkSession, root: str,
                       tokens: Sequence[str] = DEFAULT_BANNED_TOKENS) -> DataFrame:
    """Patents whose title or abstract holds words that give away the domain."""
    pat = patents(spark, root)
    counts = [(count_phrase("title", t) + count_phrase("abstract", t)).alias(f"_c{i}")
              for i, t in enumerate(tokens)]
    d = pat.select("patent_id", *counts)
    matched = F.array(*[F.when(F.col(f"_c{i}") > 0, F.lit(t.lower())) for i, t in enumerate(tokens)])
    total = sum((F.col(f"_c{i}") for i in range(len(tokens))), F.lit(0))
    out = d.select("patent_id", F.array_sort(F.array_distinct(F.filter(matched, lambda x: x.isNotNull())))
                   .alias("tokens"), total.cast("long").alias("n_hits"))
    return out.where(F.col("n_hits") > 0)
