"""Exact ranking metrics of scored runs, computed without per-run collects.

A *run* is any group of scored rows identified by ``keys`` (for example
``run_id``, or ``run_id`` and ``field`` for per-field slices).  Every metric
starts from the score histogram of a run -- one row per distinct score with
its row and positive counts -- so heavy ties and huge runs shrink before any
shuffle.  Running sums over the histogram are computed in two levels:
approximate quantiles cut each run into score buckets (sketches merge
map-side), bucket totals give exact offsets, and a window inside each
(run, bucket) adds the rest.  A run holding a third of all rows is thus spread
over many tasks while the result stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.columns import f1, haldane_dor, ratio_or_zero

DEFAULT_PCTS = (5, 10, 15, 20)


def clean_scores(pred: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a usable score, one per (run, patent)."""
    usable = pred.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return usable.dropDuplicates([*keys, "patent_id"])


def score_histogram(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (run, distinct score): cnt rows, pos positives."""
    return (scored.groupBy(*keys, "score")
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum(F.col("y").cast("long")).alias("pos")))


def running_sums(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str],
                 n_buckets: int = 16, accuracy: int = 10000,
                 tiebreak: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums ``cum_<c>`` of ``cols`` over ``order_col`` ascending.

    Rows must be unique on ``keys + [order_col] + tiebreak``.  The result is
    exact for any bucket boundaries; the approximate quantiles only balance
    the work.
    """
    keys = list(keys)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.groupBy(*keys).agg(F.percentile_approx(order_col, probs, accuracy).alias("_cuts"))
    bucketed = (df.join(cuts, keys)
                .withColumn("_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(order_col))))
                .drop("_cuts"))
    totals = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(order_col, *tiebreak)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = bucketed.join(offsets, [*keys, "_bucket"])
    return joined.select(*df.columns, *[
        (F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in cols])


def descending_histogram(scored: DataFrame, keys: Sequence[str], n_buckets: int = 16) -> DataFrame:
    """Histogram with running counts from the highest score down.

    Columns: keys, score, cnt, pos, cum_cnt, cum_pos (rows / positives with a
    score at least this one).
    """
    h = score_histogram(scored, keys).withColumn("_desc", -F.col("score"))
    return running_sums(h, keys, "_desc", ["cnt", "pos"], n_buckets).drop("_desc")


def rank_metrics(scored: DataFrame, keys: Sequence[str], n_buckets: int = 16,
                 hist: DataFrame | None = None) -> DataFrame:
    """AUROC (Mann-Whitney with tied scores sharing ranks) and average precision.

    ``scored`` holds keys, patent_id, y and a non-null score, one row per
    (run, patent).  ``hist`` may pass its ``descending_histogram`` when it is
    shared with other metrics.  Output: keys, n, n_pos, auroc, auprc; both
    metrics NULL when a run has only one class.
    """
    d = hist if hist is not None else descending_histogram(scored, keys, n_buckets)
    neg = F.col("cnt") - F.col("pos")
    neg_above = (F.col("cum_cnt") - F.col("cum_pos")) - neg
    agg = d.groupBy(*keys).agg(
        F.sum("cnt").alias("n"),
        F.sum("pos").alias("n_pos"),
        F.sum(F.col("pos") * neg_above + 0.5 * F.col("pos") * neg).alias("_above_or_tied"),
        F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_cnt")).alias("_ap"),
    )
    n_neg = F.col("n") - F.col("n_pos")
    ok = (F.col("n_pos") > 0) & (n_neg > 0)
    pairs = F.col("n_pos").cast("double") * n_neg
    return agg.select(
        *keys, F.col("n").cast("long").alias("n"), F.col("n_pos").cast("long").alias("n_pos"),
        F.when(ok, (pairs - F.col("_above_or_tied")) / pairs).alias("auroc"),
        F.when(ok, F.col("_ap") / F.col("n_pos")).alias("auprc"),
    )


def _confusion(df: DataFrame, tp, m, n, n_pos) -> DataFrame:
    """Add fp, fn, tn and the rate metrics from tp, predicted positives m, n, n_pos."""
    df = (df.withColumn("tp", tp.cast("long"))
          .withColumn("fp", (m - F.col("tp")).cast("long"))
          .withColumn("fn", (n_pos - F.col("tp")).cast("long"))
          .withColumn("tn", (n - m - F.col("fn")).cast("long")))
    df = (df.withColumn("precision", ratio_or_zero(F.col("tp"), m))
          .withColumn("recall", ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))))
    return (df.withColumn("f1", f1("precision", "recall"))
            .withColumn("dor", haldane_dor("tp", "tn", "fp", "fn")))


def topk_metrics(scored: DataFrame, keys: Sequence[str], pcts: Sequence[int] = DEFAULT_PCTS,
                 rounding: str = "half_even", pct_name: str = "k_pct",
                 n_buckets: int = 16) -> DataFrame:
    """Confusion metrics when the top m rows of each run are called positive.

    m = max(1, n * k / 100) rounded half to even (``rounding='half_even'``)
    or rounded up (``'ceil'``); rows are ordered by score descending, ties by
    patent_id ascending.  Output: keys, <pct_name>, n, m, tp, fp, fn, tn,
    precision, recall, f1, dor.
    """
    keys = list(keys)
    d = descending_histogram(scored, keys, n_buckets)
    totals = d.groupBy(*keys).agg(F.sum("cnt").alias("n"), F.sum("pos").alias("n_pos"))
    raw = F.col("n") * F.col(pct_name) / 100.0
    m = F.bround(raw, 0) if rounding == "half_even" else F.ceil(raw)
    cuts = (totals.withColumn(pct_name, F.explode(F.array(*[F.lit(int(k)) for k in pcts])))
            .withColumn("m", F.greatest(m.cast("long"), F.lit(1))))
    # The boundary score group: rows above it are all positive, the group is cut at m.
    edge = (d.join(cuts, keys)
            .where((F.col("cum_cnt") - F.col("cnt") < F.col("m")) & (F.col("m") <= F.col("cum_cnt")))
            .select(*keys, pct_name, "n", "n_pos", "m", "score", "cnt", "pos",
                    (F.col("cum_pos") - F.col("pos")).alias("tp_above"),
                    (F.col("m") - (F.col("cum_cnt") - F.col("cnt"))).alias("take")))
    mixed = edge.where((F.col("pos") > 0) & (F.col("pos") < F.col("cnt")) & (F.col("take") < F.col("cnt")))
    by_id = Window.partitionBy(*keys, pct_name).orderBy("patent_id")
    tie_tp = (scored.select(*keys, "score", "patent_id", "y")
              .join(mixed.select(*keys, pct_name, "score", "take"), [*keys, "score"])
              .withColumn("_rn", F.row_number().over(by_id))
              .where(F.col("_rn") <= F.col("take"))
              .groupBy(*keys, pct_name).agg(F.sum(F.col("y").cast("long")).alias("_tie_tp")))
    simple_tp = (F.when(F.col("pos") == 0, F.lit(0))
                 .when(F.col("pos") == F.col("cnt"), F.col("take"))
                 .when(F.col("take") == F.col("cnt"), F.col("pos")))
    out = edge.join(tie_tp, [*keys, pct_name], "left")
    tp = F.col("tp_above") + F.coalesce(simple_tp, F.col("_tie_tp"), F.lit(0))
    out = _confusion(out, tp, F.col("m"), F.col("n"), F.col("n_pos"))
    return out.select(*keys, F.col(pct_name).cast("int").alias(pct_name),
                      F.col("n").cast("long").alias("n"), F.col("m").cast("long").alias("m"),
                      "tp", "fp", "fn", "tn", "precision", "recall", "f1", "dor")


def quantile_cut_metrics(scored: DataFrame, keys: Sequence[str], pct_col: str = "label_pct",
                         n_buckets: int = 16, hist: DataFrame | None = None) -> DataFrame:
    """Confusion metrics when every score at or above the run's (100 - T) percentile is positive.

    T comes from the run's ``pct_col``.  The percentile interpolates linearly
    between order statistics, like ``numpy.percentile``; ties at the
    threshold are all positive.  Output: keys, pct_col, threshold, n,
    accuracy, tp, fp, fn, tn, precision, recall, f1, dor.
    """
    keys = list(keys)
    run_pct = scored.groupBy(*keys).agg(F.max(pct_col).alias(pct_col))
    d = hist if hist is not None else descending_histogram(scored, keys, n_buckets)
    totals = (d.groupBy(*keys).agg(F.sum("cnt").alias("n"), F.sum("pos").alias("n_pos"))
              .join(run_pct, keys))
    h = (F.col("n") - 1) * ((100 - F.col(pct_col)) / 100.0)
    totals = (totals.withColumn("_h", h)
              .withColumn("_lo", F.floor("_h").cast("long"))
              .withColumn("_hi", F.ceil("_h").cast("long")))
    # ascending positions of a score group: [n - cum_cnt, n - cum_cnt + cnt)
    start = F.col("n") - F.col("cum_cnt")
    stop = start + F.col("cnt")
    j = d.join(totals, keys)
    picked = j.groupBy(*keys).agg(
        F.max(F.when((start <= F.col("_lo")) & (F.col("_lo") < stop), F.col("score"))).alias("_x_lo"),
        F.max(F.when((start <= F.col("_hi")) & (F.col("_hi") < stop), F.col("score"))).alias("_x_hi"),
    )
    thr = totals.join(picked, keys).withColumn(
        "threshold",
        F.col("_x_lo") + (F.col("_x_hi") - F.col("_x_lo")) * (F.col("_h") - F.col("_lo")))
    counts = (d.join(thr.select(*keys, "threshold"), keys)
              .groupBy(*keys).agg(
                  F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("cnt")).otherwise(0)).alias("_m"),
                  F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("pos")).otherwise(0)).alias("_tp")))
    out = thr.join(counts, keys)
    out = _confusion(out, F.col("_tp"), F.col("_m"), F.col("n"), F.col("n_pos"))
    out = out.withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("n"))
    return out.select(*keys, F.col(pct_col).cast("int").alias(pct_col), "threshold",
                      F.col("n").cast("long").alias("n"), "accuracy", "tp", "fp", "fn", "tn",
                      "precision", "recall", "f1", "dor")


def exact_percentile(df: DataFrame, keys: Sequence[str], value: str, q: float,
                     n_buckets: int = 16) -> DataFrame:
    """Linear-interpolated percentile q (0..1) of ``value`` per key, NULLs skipped.

    Works on the value histogram with running counts, so no group is ever
    collected into one task.  Output: keys, ``value`` (the percentile), n.
    """
    hist = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("cnt")))
    return histogram_percentile(hist, keys, value, q, n_buckets)


def histogram_percentile(hist: DataFrame, keys: Sequence[str], value: str, q: float,
                         n_buckets: int = 16) -> DataFrame:
    """``exact_percentile`` of a histogram: keys, ``value`` without NULLs, and cnt rows of each."""
    keys = list(keys)
    run = running_sums(hist, keys, value, ["cnt"], n_buckets)
    totals = hist.groupBy(*keys).agg(F.sum("cnt").alias("_n"))
    run = run.join(totals, keys)
    h = (F.col("_n") - 1) * q
    run = (run.withColumn("_h", h).withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h"))
           .withColumn("_start", F.col("cum_cnt") - F.col("cnt")))

    def inside(pos):
        return (F.col("_start") <= F.col(pos)) & (F.col(pos) < F.col("cum_cnt"))

    agg = run.groupBy(*keys).agg(
        F.max(F.when(inside("_lo"), F.col(value))).alias("_x_lo"),
        F.max(F.when(inside("_hi"), F.col(value))).alias("_x_hi"),
        F.max("_h").alias("_h"), F.max("_lo").alias("_lo"), F.max("_n").alias("n"))
    return agg.select(*keys, (F.col("_x_lo") + (F.col("_x_hi") - F.col("_x_lo")) * (F.col("_h") - F.col("_lo")))
                      .alias(value), "n")
