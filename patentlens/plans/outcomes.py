"""Debates set against what became of the patents, and the whole study as one dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.functions.columns import PERSONAS, f1, haldane_dor, ratio_or_zero
from patentlens.plans import biblio, debate
from patentlens.plans.features import bibliometric_table, one_row_per_patent
from patentlens.session import work_dir
from patentlens.sources.tables import read_delimited, read_table, write_delimited

BIBLIO_COLUMNS = ["CTO", "STO", "PK", "SK", "TCT", "MF", "TS", "NC", "COL", "INV", "TKH", "CKH", "PKH", "TTS", "CTS", "PTS"]


def _votes(turns: F.Column) -> list[tuple[str, F.Column]]:
    """Prediction of each persona, and the one that more than half of the turns make."""
    said = lambda p: F.size(F.filter(turns, lambda t: t["prediction"] == p)) * 2 > F.size(turns)
    vote = lambda p: F.try_element_at(F.filter(turns, lambda t: t["agent"] == p), F.lit(1))["prediction"]
    return [*[(p, vote(p)) for p in PERSONAS], ("majority", F.when(said(1), 1).when(said(0), 0))]


def debate_outcome_accuracy(spark: SparkSession, root: str, label_pct: int = 10) -> DataFrame:
    """How well personas and their majority foresee highly cited patents, in the first and the final round."""
    attempts = debate.latest_complete_attempts(spark, root)
    rounds = {"first": F.try_element_at("rounds", F.lit(1)), "final": F.try_element_at("rounds", F.lit(-1))}
    votes = F.explode(F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(voter).alias("voter"), vote.alias("prediction"))
                                for stage, turns in rounds.items() for voter, vote in _votes(turns)]))
    voted = attempts.select("patent_id", "prompt_version", votes.alias("v")).select("patent_id", "prompt_version", "v.*").where("prediction in (0, 1)")
    labels = biblio.forward_citation_label(spark, root, thresholds=[label_pct]).select("patent_id", "y")
    cell = lambda p, y: F.count_if((F.col("prediction") == p) & (F.col("y") == y))
    counts = voted.join(labels, "patent_id").groupBy("prompt_version", "stage", "voter").agg(
        F.count(F.lit(1)).alias("n"), cell(1, 1).alias("tp"), cell(1, 0).alias("fp"), cell(0, 1).alias("fn"), cell(0, 0).alias("tn"))
    rates = counts.withColumn("precision", ratio_or_zero("tp", F.col("tp") + F.col("fp"))).withColumn("recall", ratio_or_zero("tp", F.col("tp") + F.col("fn")))
    return rates.withColumn("f1", f1("precision", "recall")).withColumn("dor", haldane_dor("tp", "tn", "fp", "fn"))


def study_dataset(spark: SparkSession, root: str) -> DataFrame:
    """One row per prompt version and debated patent: patent, label at T = 10, bibliometric and debate variables."""
    attempts = debate.latest_complete_attempts(spark, root, ("debate_trace", "debate_archive"))
    debates = debate.debate_variable_frame(attempts, ["patent_id", "prompt_version"])
    patents = read_table(spark, root, "patent").select("patent_id", "patent_date", "title", "fields")
    labels = biblio.forward_citation_label(spark, root, thresholds=[10]).select("patent_id", F.col("forward_k").alias("forward5"), F.col("y").alias("Y"))
    measures = bibliometric_table(spark, root).select("patent_id", *[F.col(c.lower()).alias(c) for c in BIBLIO_COLUMNS])
    joined = debates.join(one_row_per_patent([patents, labels, measures]), "patent_id")
    return joined.select(F.col("prompt_version").alias("dataset"), "patent_id", "patent_date", "title", "fields", "forward5", "Y",
                         *BIBLIO_COLUMNS, *debate.DEBATE_VARIABLES)


def study_dataset_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the study dataset as CSV, one folder per prompt version, and return what the files hold."""
    target = f"{out_dir or work_dir(spark, 'study_dataset')}/csv"
    data = study_dataset(spark, root)
    write_delimited(data.withColumn("prompt_version", F.col("dataset")), target, by="prompt_version")
    return read_delimited(spark, target, data.schema).drop("rejected", "prompt_version")
