"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming its first free slot, until the
table is full, so all get the same number of slots give or take one.  When a
shard comes or goes, most slots keep their shard and most documents stay put.
A document needs one hash and one look into the table, which travels to the
executors with the plan.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: A prime, the same for any list of shards, so that a slot keeps its number when the list changes.
SLOTS = 65_537
DEFAULT_SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def slot_table(shards: list[str]) -> list[int]:
    """Index of the owning shard for every slot; there must be no more shards than slots."""
    if not 0 < len(set(shards)) == len(shards) <= SLOTS:
        raise ValueError(f"shard names must be given and differ, {SLOTS} at most")
    size = SLOTS
    digests = [sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(d[:8]) % size for d in digests]
    step = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    owner, free, turn = [-1] * size, size, 0
    while free:
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        owner[at[shard]] = shard
        free, turn = free - 1, turn + 1
    return owner


def shard_of(key: Column, shards: list[str]) -> tuple[Column, Column]:
    """Slot and shard name for a 64-bit hash."""
    table = slot_table(shards)
    slot = F.pmod(key, F.lit(len(table))).cast("int")
    owners = F.split(F.lit(",".join(map(str, table))), ",").cast("array<int>")
    return slot, F.get(F.split(F.lit("\n".join(shards)), "\n"), F.get(owners, slot))


def _key() -> Column:
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))


def place_documents(docs: DataFrame, shards: list[str] = DEFAULT_SHARDS) -> DataFrame:
    """Shard of every row of ``docs``: columns doc_id, slot, shard.

    Rows with the same doc_id share a shard.  Rows without doc_id are spread by
    their text; if that is missing too, they share one shard.  Other columns are
    left out; texts of any length cost one hash at most.
    """
    slot, shard = shard_of(_key(), list(shards))
    return docs.select("doc_id", slot.alias("slot"), shard.alias("shard"))


def write_shards(docs: DataFrame, path: str, shards: list[str] = DEFAULT_SHARDS, files_per_shard: int = 16) -> None:
    """Write ``docs`` as Parquet with one folder per shard and several files in each."""
    name = "shard" if "shard" not in docs.columns else "placed_shard"
    placed = docs.withColumn(name, shard_of(_key(), list(shards))[1])
    part = F.pmod(F.xxhash64("text", "doc_id"), F.lit(files_per_shard))
    placed.repartition(F.col(name), part).write.partitionBy(name).parquet(path)


def document_placement(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document."""
    return place_documents(spark.read.parquet(f"{root}/documents.parquet"))
