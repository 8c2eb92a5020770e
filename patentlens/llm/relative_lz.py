"""Removal of copied word passages, with the earlier document that each was copied from.

A document is parsed into factors, each a copy from an earlier document, and
literal words.  The index of reference blocks is a Spark table: hashes of word
blocks that the text itself chooses lead to the documents that share them, and
hashes of whole windows lead to the earliest document that holds each.  Neighbouring windows whose earliest document is
the same make one factor.  This is simpler than a Lempel-Ziv parse, which would
look for the source with the longest match; the words removed are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patentlens.llm.windows import NONE, Hasher, anchors, fits, lowest, single_texts, text_blocks, word_hashes
from patentlens.llm.worktables import WorkTables

BLOCK = 20
BLOCKS = "key long, owner long, place int, block long"
WINDOWS = "key long, owner long, place int, window long, ask boolean"
FACTOR = pa.struct([("start", pa.int32()), ("until", pa.int32()), ("source", pa.int64())])
KEPT = "doc_id long, n_words long, factors array<struct<start:int,until:int,source:long>>, n_removed long, kept string"
NO_ID = 2**63 - 1


def _block_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = batch.column("key").to_numpy(), batch.column("owner").to_numpy()
            for first, data, bounds in text_blocks(batch.column("text")):
                _, _, words, bounds = word_hashes(data, bounds)
                blocks = np.where(fits(bounds, BLOCK), Hasher(words).windows(BLOCK), NONE)
                at = anchors(blocks, fits(bounds, window), window - BLOCK + 1)
                row = np.searchsorted(bounds, at, "right") - 1
                yield pa.record_batch({
                    "key": keys[first + row], "owner": owners[first + row],
                    "place": (at - bounds[row]).astype(np.int32), "block": blocks[at].view(np.int64)})
    return rows


def _window_rows(window: int):
    """Every window whose chosen block other documents share."""
    span = window - BLOCK + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = batch.column("key").to_numpy(), batch.column("owner").to_numpy()
            marks = batch.column("marks")
            for i, data in enumerate(single_texts(batch.column("text"))):
                words = word_hashes(data, np.array([0, len(data)]))[2]
                hasher, n = Hasher(words), len(words) - window + 1
                blocks, place = hasher.windows(BLOCK), marks[i].values.field("place").to_numpy()
                later = marks[i].values.field("later").to_numpy(zero_copy_only=False)
                low = lowest(blocks, span)[:n]
                shared = []
                for chosen in (place, place[later]):
                    marked = np.full(len(words), NONE)
                    marked[chosen] = blocks[chosen]
                    shared.append((lowest(marked, span)[:n] == low))
                sent = np.flatnonzero(shared[0])
                yield pa.record_batch({
                    "key": np.full(len(sent), keys[i]), "owner": np.full(len(sent), owners[i]),
                    "place": sent.astype(np.int32), "window": hasher.windows(window)[sent].view(np.int64),
                    "ask": shared[1][sent]})
    return rows


def _factors(place: np.ndarray, source: np.ndarray, window: int) -> list[dict]:
    """Greedy factors from the windows that have a source, sorted by place."""
    order = np.argsort(place, kind="stable")
    place, source = place[order], source[order]
    new = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(source, prepend=-1) != 0))
    last = np.append(new[1:], len(place)) - 1
    return [{"start": int(a), "until": int(b) + window, "source": int(s)}
            for a, b, s in zip(place[new], place[last], source[new])]


def _kept_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, firsts = batch.column("owner").to_numpy(), batch.column("first_owner").to_numpy()
            hits = batch.column("hits")
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = text.encode().split()
                keep = np.ones(len(words), bool)
                factors = []
                if owners[i] > firsts[i] and len(words) >= window:
                    factors = [{"start": 0, "until": len(words), "source": int(firsts[i])}]
                elif hits[i].is_valid:
                    hit = hits[i].values
                    factors = _factors(hit.field("place").to_numpy(), hit.field("source").to_numpy(), window)
                for f in factors:
                    keep[f["start"]:f["until"]] = False
                kept = b" ".join(w for w, k in zip(words, keep) if k) if factors else b" ".join(words)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(i, 1), "n_words": np.array([len(words)]),
                    "factors": pa.array([factors], pa.list_(FACTOR)), "n_removed": np.array([int((~keep).sum())]),
                    "kept": pa.array([kept.decode()])})
    return rows


def without_copied_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word inside a ``window``-word passage that an earlier document holds.

    Earlier means a smaller doc_id, so the first document of all that share a
    passage keeps it.  Returns one row per row of ``docs``: doc_id, n_words,
    factors (word ranges with their source document), n_removed and kept (the
    remaining words, joined by a space).  A null text counts as empty.  A row
    without doc_id comes after all others; rows with the same doc_id never cut
    each other.  Other columns of ``docs`` are left out.
    """
    if window < 2 * BLOCK:
        raise ValueError(f"window must be at least {2 * BLOCK} words")
    work = WorkTables(docs.sparkSession, "relative-lz")
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("key", F.xxhash64("text")).withColumn("owner", F.coalesce("doc_id", F.lit(NO_ID))))
    groups = texts.groupBy("key").agg(F.min("owner").alias("first_owner"))

    places = work.write("places", texts.select("key", "owner", "text").mapInArrow(_block_rows(window), BLOCKS))
    # written before the join, so that Spark can split the rows of a very common block
    index = work.write("index", places.groupBy("block").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
                       .where("first < last").select("block", "first"))
    marks = (places.join(index, "block").join(groups, "key").where("owner = first_owner")
             .groupBy("key", "owner").agg(F.collect_list(F.struct("place", (F.col("first") < F.col("owner")).alias("later"))).alias("marks")))
    marks = work.write("marks", marks)
    work.drop("places", "index")
    windows = work.write("windows", texts.join(marks, ["key", "owner"]).select("key", "owner", "text", "marks")
                         .mapInArrow(_window_rows(window), WINDOWS))
    work.drop("marks")
    sources = work.write("sources", windows.groupBy("window").agg(F.min("owner").alias("source"), F.max("owner").alias("last"))
                         .where("source < last").drop("last"))
    hits = (windows.where("ask").join(sources, "window").where("source < owner")
            .groupBy("key").agg(F.collect_set(F.struct("place", "source")).alias("hits")))
    hits = work.write("hits", hits.join(groups, "key", "right"))
    work.drop("windows", "sources")
    return (texts.join(hits, "key").select("doc_id", "text", "owner", "first_owner", "hits")
            .mapInArrow(_kept_rows(window), KEPT))


def copied_passage_digest(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document, with a digest of what is left."""
    out = without_copied_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
