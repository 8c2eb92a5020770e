"""Statistics that compare feature sets across seeds and fields.

Inputs here are small per-run or per-cell metric tables (one row per run,
cell or field), so windows over a family of cells are bounded by design:
a family is a fixed grid of fields x models, never a data-sized group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.columns import safe_div, t_two_sided_p


def paired(treated: DataFrame, baseline: DataFrame, pair_keys: Sequence[str],
           value: str) -> DataFrame:
    """Join treated and baseline values on ``pair_keys``; delta = treated - baseline.

    Pairs with a missing side or a NULL value are dropped.
    """
    t = treated.where(F.col(value).isNotNull()).withColumnRenamed(value, "_treated")
    b = (baseline.where(F.col(value).isNotNull()).select(*pair_keys, value)
         .withColumnRenamed(value, "_base"))
    return t.join(b, list(pair_keys)).withColumn("delta", F.col("_treated") - F.col("_base"))


def delta_summary(pairs: DataFrame, cell_keys: Sequence[str], std: str = "samp",
                  n_name: str = "n") -> DataFrame:
    """Per cell: delta_mean, delta_std (population or sample), wins, n."""
    sd = F.stddev_pop("delta") if std == "pop" else F.stddev_samp("delta")
    return pairs.groupBy(*cell_keys).agg(
        F.avg("delta").alias("delta_mean"),
        sd.alias("delta_std"),
        F.count_if(F.col("delta") > 0).alias("wins"),
        F.count(F.lit(1)).alias(n_name),
    )


def paired_t(df: DataFrame, mean: str = "delta_mean", std: str = "delta_std",
             n: str = "n") -> DataFrame:
    """Add t_stat and two-sided p_paired (df = n - 1); NULL when n < 2 or std = 0."""
    ok = (F.col(n) >= 2) & F.col(std).isNotNull() & (F.col(std) != 0)
    t = F.col(mean) / (F.col(std) / F.sqrt(F.col(n).cast("double")))
    df = df.withColumn("t_stat", F.when(ok, t))
    return df.withColumn("p_paired", F.when(ok, t_two_sided_p(F.col("t_stat"), F.col(n) - 1)))


def bh_adjust(df: DataFrame, family: Sequence[str], p: str = "p_paired",
              out: str = "p_bh") -> DataFrame:
    """Benjamini-Hochberg adjusted p within each family over non-NULL p.

    adj_(i) = min over j >= i of p_(j) m / j, capped at 1; NULL p stays NULL
    and is not counted in m.
    """
    fam = list(family)
    valid = df.where(F.col(p).isNotNull())
    m = F.count(F.lit(1)).over(Window.partitionBy(*fam))
    rank = F.row_number().over(Window.partitionBy(*fam).orderBy(F.col(p).asc()))
    scaled = valid.withColumn("_scaled", F.col(p) * m / rank)
    tail = Window.partitionBy(*fam).orderBy(F.col(p).desc(), F.col("_scaled").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adj = scaled.withColumn(out, F.least(F.min("_scaled").over(tail), F.lit(1.0))).drop("_scaled")
    nulls = df.where(F.col(p).isNull()).withColumn(out, F.lit(None).cast("double"))
    return adj.unionByName(nulls)


def average_rank(col: str, partition: Sequence[str]) -> F.Column:
    """Ascending rank where tied values share the mean of their positions."""
    w = Window.partitionBy(*partition).orderBy(F.col(col).asc())
    ties = Window.partitionBy(*partition, col)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def pearson_parts(df: DataFrame, group: Sequence[str], x: str, y: str, prefix: str) -> DataFrame:
    """Centered sums for Pearson r per group: adds <prefix>_sxy, _sxx, _syy columns.

    Two-pass (means from a window, then centered products), safe when a side
    is constant; the groups are small tables of fields or cells.
    """
    g = list(group)
    w = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    dx = F.col(x) - F.avg(x).over(w)
    dy = F.col(y) - F.avg(y).over(w)
    return df.withColumn(f"{prefix}_dx", dx).withColumn(f"{prefix}_dy", dy)


def pearson_agg(prefix: str) -> F.Column:
    """Pearson r from the centered columns of :func:`pearson_parts` (NULL if a side is constant)."""
    dx, dy = F.col(f"{prefix}_dx"), F.col(f"{prefix}_dy")
    sxy, sxx, syy = F.sum(dx * dy), F.sum(dx * dx), F.sum(dy * dy)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def spearman(df: DataFrame, group: Sequence[str], x: str, y: str,
             min_n: int = 4) -> DataFrame:
    """Spearman rho (Pearson r of average ranks) and its t-approximation p.

    Rows with a NULL x or y are left out, but their group keeps its row.  p uses
    t = rho sqrt((n-2)/(1-rho^2)) with n - 2 degrees of freedom, p = 0 when
    |rho| = 1; rho and p are NULL when n < min_n or a side is constant.
    Output: group, spearman_rho, p_value, n.
    """
    g = list(group)
    usable = F.col(x).isNotNull() & F.col(y).isNotNull()
    d = df.select(*g, usable.alias("_ok"), F.when(usable, F.col(x)).alias("_x"), F.when(usable, F.col(y)).alias("_y"))
    d = d.select(*g, "_ok", "_x", "_y", *[F.when(F.col("_ok"), average_rank(c, [*g, "_ok"])).alias(f"_r{c}") for c in ("_x", "_y")])
    d = pearson_parts(d, g, "_r_x", "_r_y", "_p")
    agg = d.groupBy(*g).agg(
        F.count_if("_ok").alias("n"),
        pearson_agg("_p").alias("_r"),
        F.countDistinct("_x").alias("_dx"), F.countDistinct("_y").alias("_dy"),
    )
    ok = (F.col("n") >= min_n) & (F.col("_dx") > 1) & (F.col("_dy") > 1)
    rho = F.when(ok, F.least(F.greatest(F.col("_r"), F.lit(-1.0)), F.lit(1.0)))
    agg = agg.withColumn("spearman_rho", rho)
    t = F.col("spearman_rho") * F.sqrt(safe_div(F.col("n") - 2, 1 - F.pow(F.col("spearman_rho"), 2)))
    p = (F.when(F.col("spearman_rho").isNull(), F.lit(None).cast("double"))
         .when(F.abs(F.col("spearman_rho")) >= 1.0, F.lit(0.0))
         .otherwise(t_two_sided_p(t, F.col("n") - 2)))
    return agg.withColumn("p_value", p).select(*g, "spearman_rho", "p_value", "n")


def min_rank(col: str, ascending: bool, nulls: str = "keep",
             partition: Sequence[str] = ()) -> F.Column:
    """Competition rank (ties share the minimum rank).

    nulls='keep': NULL values get a NULL rank; nulls='bottom': they are
    ranked after every non-NULL value (sharing one rank).
    """
    c = F.col(col)
    order = c.asc_nulls_last() if ascending else c.desc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    r = F.rank().over(w)
    return F.when(c.isNull(), F.lit(None)).otherwise(r) if nulls == "keep" else r
