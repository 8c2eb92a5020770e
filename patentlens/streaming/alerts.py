"""Patents that become highly cited, reported while the weekly grants still arrive.

Grants and the citations that they make arrive as files, in any order and perhaps
more than once.  Every micro-batch is logged under its number, so a replayed one
replaces itself.  Then the alerts of all patents that it touches are worked out
anew from what has arrived so far: those that it brings, those that it cites, and
those cited by patents whose grant date has only now become known.  A late
delivery can thus move an alert to an earlier day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlens.functions.columns import clean_cited_id, strip_ws
from patentlens.sources.tables import SCHEMAS, read_optional
from patentlens.streaming.arrivals import FILES_PER_BATCH, merge_partitions, run_available

DELIVERY = "patent_id string, patent_date date, cited string"
ALERT = "patent_id string, patent_date date, alert_date date, n_citers long, days_to_alert int"


def citation_alerts(pairs: DataFrame, dates: DataFrame, cutoff: int = 6, years: int = 5) -> DataFrame:
    """The day on which each patent reaches ``cutoff`` citing patents within ``years`` of its grant.

    ``pairs`` are distinct (patent_id, cited), ``dates`` has patent_id and
    patent_date.  Citations are counted per day before the days are summed up.
    """
    citing = pairs.join(dates.withColumnRenamed("patent_date", "day"), "patent_id")
    own = dates.withColumnRenamed("patent_id", "cited")
    per_day = citing.groupBy("cited", "day").agg(F.count(F.lit(1)).alias("n")).join(own, "cited").where(
        (F.col("day") > F.col("patent_date")) & (F.col("day") <= F.add_months("patent_date", 12 * years)))
    so_far = Window.partitionBy("cited").orderBy("day")
    reached = per_day.withColumn("n_citers", F.sum("n").over(so_far)).where(F.col("n_citers") >= cutoff)
    first = reached.groupBy("cited", "patent_date").agg(F.min("day").alias("alert_date"), F.min("n_citers").alias("n_citers"))
    return first.select(F.col("cited").alias("patent_id"), "patent_date", "alert_date", "n_citers",
                        F.datediff("alert_date", "patent_date").alias("days_to_alert"))


def watch_citations(spark: SparkSession, patent_dir: str, citation_dir: str, table_dir: str, checkpoint_dir: str,
                    cutoff: int = 6, files_per_batch: int = FILES_PER_BATCH, n_buckets: int = 16) -> None:
    """Process all files that arrived since the last call and bring the alert table below ``table_dir`` up to date."""
    def arriving(table: str, folder: str) -> DataFrame:
        return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    grants = arriving("patent", patent_dir).select("patent_id", "patent_date", F.lit(None).cast("string").alias("cited"))
    citations = arriving("citation", citation_dir).select(
        strip_ws("patent_id").alias("patent_id"), F.lit(None).cast("date").alias("patent_date"), clean_cited_id("citation_patent_id").alias("cited"))
    log = f"{table_dir}/deliveries"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log)
        known = spark.read.schema(f"{DELIVERY}, batch long").parquet(log)
        new = known.where(F.col("batch") == batch_id)
        dates = known.where("patent_date is not null").select("patent_id", "patent_date").distinct()
        pairs = known.where("cited is not null").select("patent_id", "cited").distinct()
        granted = new.where("patent_date is not null").select("patent_id")
        touched = (new.where("cited is not null").select("cited").union(granted)
                   .union(pairs.join(granted, "patent_id", "left_semi").select("cited")).distinct())
        alerts = citation_alerts(pairs.join(touched, "cited", "left_semi"), dates, cutoff)
        bucket = F.pmod(F.xxhash64("patent_id"), F.lit(n_buckets)).cast("int")
        merge_partitions(spark, alerts.withColumn("bucket", bucket), f"{table_dir}/alerts", ["patent_id"], "bucket")

    run_available(grants.unionByName(citations).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge))


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current alerts: patent_id, patent_date, alert_date, n_citers and days_to_alert."""
    columns = spark.createDataFrame([], ALERT)
    return read_optional(spark, f"{table_dir}/alerts", columns.schema).select(columns.columns)
