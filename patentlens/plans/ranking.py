"""Which young patents are likely to become highly cited.

Patents older than five years have a label: whether their forward citations
reach the top tenth.  A logistic regression on the bibliometric variables
learns from them and scores the patents that are too young for a label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.operators.metrics import rank_metrics, running_sums
from patentlens.plans import biblio
from patentlens.plans.features import BIBLIO_NUMERIC, bibliometric_table, stratified_assignment
from patentlens.session import work_dir

OBSERVED_MONTHS = 60


def _inputs(features: DataFrame) -> DataFrame:
    """Counts on a log scale, and a flag for each missing value."""
    number = lambda c: F.col(c).cast("double")
    # greatest() skips nulls, but a missing value must stay missing for the imputer
    values = [F.when(number(c).isNotNull(), F.log1p(F.greatest(number(c), F.lit(0.0)))).alias(c) for c in BIBLIO_NUMERIC]
    return features.select("patent_id", "patent_date", "y", *values, *[F.col(c).isNull().cast("double").alias(f"no_{c}") for c in BIBLIO_NUMERIC])


def labelled_by_age(spark: SparkSession, root: str) -> DataFrame:
    """patent_id, patent_date and y: 1 for the most cited tenth of the old patents, null for young ones."""
    forward = biblio.patents(spark, root).select("patent_id", "patent_date").join(biblio.forward_counts(spark, root), "patent_id")
    end = forward.select(F.max("patent_date")).scalar()
    forward = forward.withColumn("old", F.add_months("patent_date", OBSERVED_MONTHS) <= end)
    cut = biblio.exact_thresholds(forward.where("old"), "forward_k", [10]).select("threshold").scalar()
    return forward.select("patent_id", "patent_date", F.when(F.col("old"), (F.col("forward_k") >= cut).cast("int")).alias("y"))


def promising_patent_ranking(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Young patents by their predicted chance of reaching the most cited tenth.

    A fifth of the old patents stays out of training; the model's AUROC on them
    is written as JSON to ``<out_dir>/holdout``, beside the scores.  Without any
    old patent there is nothing to learn from, and every score is 0.
    """
    target = out_dir or work_dir(spark, "promising_patents")
    labels = labelled_by_age(spark, root)
    _inputs(labels.join(bibliometric_table(spark, root), "patent_id")).write.parquet(f"{target}/inputs")
    rows = spark.read.parquet(f"{target}/inputs")
    old, young = rows.where("y is not null"), rows.where("y is null")
    classes = [r.y for r in old.select("y").distinct().collect()]  # two at most

    if len(classes) == 2:
        split = stratified_assignment(old.select("patent_id", "y"), seeds=[0]).select("patent_id", "in_test")
        split = old.join(split, "patent_id")
        train = split.where("not in_test")
        known = [c for c, n in train.select([F.count(c).alias(c) for c in BIBLIO_NUMERIC]).first().asDict().items() if n]
        flags = [f"no_{c}" for c in BIBLIO_NUMERIC]
        model = Pipeline(stages=[
            Imputer(strategy="median", inputCols=known, outputCols=[f"filled_{c}" for c in known]),
            VectorAssembler(inputCols=[*[f"filled_{c}" for c in known], *flags], outputCol="features"),
            LogisticRegression(labelCol="y", regParam=0.001)]).fit(train)
        scored = lambda df: model.transform(df).withColumn("score", vector_to_array("probability")[1])
        rank_metrics(scored(split.where("in_test")).withColumn("model", F.lit("LogReg")), ["model"]).write.json(f"{target}/holdout")
    else:
        scored = lambda df: df.withColumn("score", F.lit(float(classes[0]) if classes else 0.0))

    scored(young).select("patent_id", "patent_date", "score", F.lit(0).alias("all"), F.lit(1).alias("one"),
                         (-F.col("score")).alias("order")).write.parquet(f"{target}/scores")
    # ranks are counted in buckets, so no task sorts all patents
    ranked = running_sums(spark.read.parquet(f"{target}/scores"), ["all"], "order", ["one"], tiebreak=["patent_id"])
    return ranked.select("patent_id", "patent_date", "score", F.col("cum_one").cast("long").alias("rank"))
