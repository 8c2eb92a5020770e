"""Near-duplicate documents by SimHash, with pigeonring filtering of the links.

Two documents are linked if their 64-bit fingerprints differ in few bits.  The
fingerprint is cut into a ring of segments, one more than the bits that may
differ.  On some start of the ring every chain of consecutive segments stays
within its share of the bits: the first segment is equal, the first two differ
in one bit at most, and so on.  The first two segments are the join key, so a
fingerprint meets only those that agree with it on half of all bits, give or
take one; longer chains are checked before the whole distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patentlens.llm.components import smallest_members
from patentlens.llm.worktables import WorkTables

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
PIECE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """Majority vote of the bits of all shingle hashes, as a signed 64-bit number."""
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return 0
    joined, words = b" ".join(tokens), min(words, len(tokens))
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths) + np.arange(len(tokens))
    starts, ends = (ends - lengths)[:len(tokens) - words + 1], ends[words - 1:]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), PIECE):
        pairs = zip(starts[i:i + PIECE].tolist(), ends[i:i + PIECE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view(np.int64)[0])


def _fingerprints(words: int):
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return of


def _segments(fp: Column, start: int, count: int, n: int) -> Column:
    """``count`` segments of the ring from segment ``start``, in one number."""
    width = 64 // n
    turned = F.shiftleft(fp, start * width).bitwiseOR(F.shiftrightunsigned(fp, 64 - start * width)) if start else fp
    return F.shiftrightunsigned(turned, 64 - count * width)


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b) of different values of ``fingerprint`` within ``distance`` bits.

    A pair may come up to ``distance + 1`` times.  ``distance`` is 1, 3 or 7,
    so that the segments divide the fingerprint evenly.
    """
    n = distance + 1
    if n not in (2, 4, 8):
        raise ValueError("distance must be 1, 3 or 7")
    width, budget = 64 // n, lambda segments: segments * distance // n
    flips = [0] + ([1 << b for b in range(width)] if budget(2) else [])
    starts = F.array(*[F.struct(F.lit(s).alias("start"), _segments(F.col("fingerprint"), s, 2, n).alias("key")) for s in range(n)])
    index = prints.select(F.col("fingerprint").alias("b"), F.inline(starts))
    probe = prints.select(F.col("fingerprint").alias("a"), F.inline(starts))
    probe = probe.select("a", "start", F.explode(F.array(*[F.col("key").bitwiseXOR(F.lit(f)) for f in flips])).alias("key"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(True)
    for s in range(n):
        for segments in range(3, n):
            chains &= (F.col("start") != s) | (F.bit_count(_segments(differ, s, segments, n)) <= budget(segments))
    near = (F.col("a") < F.col("b")) & chains & (F.bit_count(differ) <= distance)
    return probe.join(index, ["start", "key"]).where(near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 3, carry: list[str] | None = None) -> DataFrame:
    """Group the rows of ``docs`` that a chain of linked fingerprints connects.

    Returns one row per row of ``docs``: doc (a struct of the columns named in
    ``carry``, all by default, so no name can clash), fingerprint, component_id
    (the smallest doc_id of the group) and first (true for one row of each
    group, that with the smallest doc_id).  Texts without a word have
    fingerprint zero and link like any other.  Rows without doc_id come last in
    their group; a group without any doc_id has a null component_id.
    """
    work = WorkTables(docs.sparkSession, "simhash")
    rows = work.write("rows", docs.select(
        F.struct(*[docs[c] for c in carry or docs.columns]).alias("doc"), F.col("doc_id").alias("id"),
        F.monotonically_increasing_id().alias("row"), _fingerprints(words)("text").alias("fingerprint")))
    # the smallest doc_id of each fingerprint and one row that has it
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    prints = work.write("prints", rows.groupBy("fingerprint").agg(F.min(order).alias("least")))
    labels = smallest_members(fingerprint_links(prints.select("fingerprint"), distance))
    prints = prints.join(labels, F.col("fingerprint") == F.col("node"), "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = prints.groupBy("label").agg(F.min("least").alias("group"))
    groups = prints.join(least, "label").select("fingerprint", "group")
    return rows.join(groups, "fingerprint", "left").select(
        "doc", "fingerprint", F.col("group.id").alias("component_id"), (F.col("row") == F.col("group.row")).alias("first"))


def near_duplicate_digest(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), carry=["doc_id"])
    return groups.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
