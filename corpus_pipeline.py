"""From raw documents to token ids: filter, remove copies, clean and encode.

Each stage reads what the one before it kept.  ``run`` writes every stage as
Parquet below the session's checkpoint folder, so a lost executor costs no more
than a part of the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentlens.llm.byte_pairs import encode_documents
from patentlens.llm.decontamination import without_benchmark_passages
from patentlens.llm.pseudonyms import pseudonymise_documents
from patentlens.llm.quality import quality_verdicts, trusted_documents
from patentlens.llm.simhash import near_duplicate_groups
from patentlens.llm.worktables import WorkTables


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, judged beside the labelled good and toxic ones."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality_verdicts(docs, trusted_documents(labels), labels).where("kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicate_groups(docs, words=3, distance=3).where("first").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal values."""
    return pseudonymise_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal values", replace_personal_values),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    work, docs = WorkTables(spark, "corpus-pipeline"), spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.write(f"stage-{number}", stage(spark, docs, root))
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
