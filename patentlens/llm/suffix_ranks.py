"""Removal of repeated byte passages by prefix doubling.

A suffix array tells which positions of a corpus begin with the same bytes.
Prefix doubling builds it in rounds: the rank of a prefix comes from the ranks
of its two halves, so offsets grow from 1 byte to 2, 4, 8 and so on, until a
position's rank is its own or the prefix is long enough.  Only equality matters
here, so a rank is a 64-bit hash of the pair of ranks.  Both halves lie in the
same text, so pairs form without a join; Spark groups the ranks of the whole
corpus at three lengths, and positions that are alone in theirs leave:

1. ``BLOCK`` bytes, at positions that the text itself chooses so that every
   window of ``window`` bytes holds one (about one byte in 37);
2. where that rank repeats, the stretch up to ``window`` bytes past the next
   chosen position: if it repeats, so does every window inside;
3. where only the first rank repeats, each single window.

So what is shuffled follows the repeated part of the corpus and not its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patentlens.llm.windows import BASE, BYTE_VALUES, NONE, anchors, fits, lowest, mixed, text_blocks
from patentlens.llm.worktables import WorkTables

BLOCK = 128
ANCHORS = "key long, place int, until int, block long, stretch long"
WINDOWS = "key long, start int, until int, window long, ask boolean"
KEPT = "doc_id long, n_bytes long, spans array<struct<start:int,until:int>>, kept binary"


class PrefixRanks:
    """Ranks of the prefixes that begin at each place of ``data``, each made from two ranks of shorter ones."""

    def __init__(self, data: np.ndarray) -> None:
        rank, length = BYTE_VALUES[data], 1
        while length < BLOCK:
            rank, length = self._pairs(rank[:-length], rank[length:]), 2 * length
        self.size, self.doubled = len(data), {BLOCK: mixed(rank)}

    @staticmethod
    def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pair = first * np.uint64(BASE)
        pair += second
        pair ^= pair >> np.uint64(32)
        return pair

    def _of_length(self, length: int) -> np.ndarray:
        if length not in self.doubled:
            half = self._of_length(length // 2)
            self.doubled[length] = self._pairs(half[:-(length // 2)], half[length // 2:])
        return self.doubled[length]

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rank of each range of ``BLOCK`` bytes or more, from the longest doubled prefixes at its start and its end; 0 for shorter ones."""
        out, lengths, length = np.zeros(len(start), np.uint64), end - start, BLOCK
        while (lengths >= length).any():
            here = np.flatnonzero((lengths >= length) & (lengths < 2 * length))
            if len(here):
                rank = self._of_length(length)
                out[here] = mixed(self._pairs(rank[start[here]], rank[end[here] - length]) + lengths[here].astype(np.uint64))
            length *= 2
        return out

    def blocks(self) -> np.ndarray:
        """Rank of the ``BLOCK`` bytes at every place; ``NONE`` where fewer follow."""
        rank = self.doubled[BLOCK]
        return np.concatenate([rank, np.full(self.size - len(rank), NONE)])


def _runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags; runs end where a row does."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[bounds] = True
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(flags & (~padded[:-2] | edge[:-1])), np.flatnonzero(flags & (~padded[2:] | edge[1:])) + 1


def _covered(start: np.ndarray, until: np.ndarray, size: int) -> np.ndarray:
    """Whether any of the ranges covers each place."""
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(until, minlength=size + 1))[:size] > 0


def _ranges(column: pa.ListArray, bounds: np.ndarray) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """All entries of a column of lists, with start and end moved to where the row's text lies."""
    values = column.flatten()
    base = np.repeat(bounds[:-1], column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return values, *(base + values.field(i).to_numpy() for i in (0, 1))


def _anchor_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, data, bounds in text_blocks(batch.column("text")):
                ranks = PrefixRanks(data)
                blocks = np.where(fits(bounds, BLOCK), ranks.blocks(), NONE)
                at = anchors(blocks, fits(bounds, window), window - BLOCK + 1)
                row = np.searchsorted(bounds, at, "right") - 1
                end = bounds[row + 1] - window + 1
                until = np.where(np.append(row[1:], -1) == row, np.append(at[1:], 0), end)
                until = np.clip(until, at, np.maximum(end, at))
                stretch = ranks.ranges(at, np.where(until > at, until + window - 1, at))
                yield pa.record_batch({
                    "key": keys[first + row],
                    "place": (at - bounds[row]).astype(np.int32),
                    "until": (until - bounds[row]).astype(np.int32),
                    "block": blocks[at].view(np.int64),
                    "stretch": stretch.view(np.int64)})
    return rows


def _window_rows(window: int):
    """Windows still to be ranked, and runs of windows that are known to repeat."""
    span = window - BLOCK + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, copied = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "copied"))
            for first, data, bounds in text_blocks(batch.column("text")):
                rows_here = len(bounds) - 1
                marks, place, until = _ranges(batch.column("marks").slice(first, rows_here), bounds)
                known, whole = marks.field("known").to_numpy(), fits(bounds, window)
                ranks = PrefixRanks(data)
                blocks = ranks.blocks()
                marked = np.full(len(data), NONE)
                marked[place] = blocks[place]
                open_ = whole & (lowest(marked, span) == lowest(blocks, span))
                repeated, skipped = (_covered(place[chosen], until[chosen], len(data)) for chosen in (known > 0, known == 2))
                sent = np.flatnonzero((open_ | repeated) & ~skipped)
                repeated |= whole & np.repeat(copied[first:first + rows_here], np.diff(bounds))
                start, end = _runs(repeated, bounds)
                at = np.concatenate([sent, start])
                row = np.searchsorted(bounds, at, "right") - 1
                yield pa.record_batch({
                    "key": keys[first + row],
                    "start": (at - bounds[row]).astype(np.int32),
                    "until": (np.concatenate([sent + window, end + window - 1]) - bounds[row]).astype(np.int32),
                    "window": pa.array(np.concatenate([ranks.ranges(sent, sent + window).view(np.int64), np.zeros(len(start), np.int64)]),
                                       mask=np.arange(len(at)) >= len(sent)),
                    "ask": np.concatenate([~repeated[sent], np.zeros(len(start), bool)])})
    return rows


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            rows_here = len(bounds) - 1
            gone = _covered(*_ranges(batch.column("spans").slice(first, rows_here), bounds)[1:], len(data))
            start, end = _runs(gone, bounds)
            base = bounds[np.searchsorted(bounds, start, "right") - 1]
            found = pa.StructArray.from_arrays([(start - base).astype(np.int32), (end - base).astype(np.int32)], ["start", "until"])
            kept = np.concatenate([[0], np.cumsum(~gone)])[bounds].astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(first, rows_here), "n_bytes": np.diff(bounds),
                "spans": pa.ListArray.from_arrays(np.searchsorted(start, bounds).astype(np.int32), found),
                "kept": pa.BinaryArray.from_buffers(pa.binary(), rows_here, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone].tobytes())])})


def without_repeated_passages(docs: DataFrame, window: int = 200) -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that also starts elsewhere.

    Returns one row per row of ``docs``: doc_id, n_bytes, spans (the removed
    byte ranges) and kept (the remaining bytes).  All copies of a passage go,
    the first too.  Matches never cross documents; passages may overlap
    themselves.  A null text counts as empty and loses nothing, repeated rows
    count as copies of each other, doc_id may be null or repeated, and other
    columns of ``docs`` are left out.
    """
    if window <= BLOCK:
        raise ValueError(f"window must be longer than {BLOCK} bytes")
    spark = docs.sparkSession
    work = WorkTables(spark, "suffix-ranks")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))

    places = work.write("places", texts.select("key", "text").mapInArrow(_anchor_rows(window), ANCHORS))
    # written before the join, so that Spark can split the rows of a very common block
    blocks = work.write("blocks", places.groupBy("block").count().where("count > 1").select("block"))
    shared = work.write("shared", places.join(blocks, "block").drop("block")
                        .withColumn("id", F.xxhash64("key", "place")))
    work.drop("places", "blocks")
    stretches = work.write("stretches", shared.where("until > place").groupBy("stretch")
                           .agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1"))
    # 0: the stretch is alone; 1: it repeats and stands for its copies; 2: another one stands for it
    known = F.when(F.col("n").isNull() | (F.col("until") <= F.col("place")), 0).when(F.col("id") == F.col("first"), 1).otherwise(2)
    marks = (shared.join(stretches, "stretch", "left").groupBy("key", "place", "until").agg(F.min(known).alias("known"))
             .groupBy("key").agg(F.collect_list(F.struct("place", "until", "known")).alias("marks")))
    groups = texts.groupBy("key").agg(F.min("doc_id").alias("first_doc"), (F.count("*") > 1).alias("copied"))
    marks = work.write("marks", marks.join(groups, "key"))
    work.drop("shared", "stretches")

    ranked = work.write("windows", texts.join(marks, "key").where(F.col("doc_id").eqNullSafe(F.col("first_doc")))
                        .select("key", "text", "copied", "marks").mapInArrow(_window_rows(window), WINDOWS))
    work.drop("marks")
    again = work.write("again", ranked.where("window is not null").groupBy("window").count().where("count > 1").select("window"))
    found = ranked.where("ask").join(again, "window").select("key", "start", "until")
    spans = work.write("spans", found.unionByName(ranked.where("window is null").select("key", "start", "until"))
                       .groupBy("key").agg(F.collect_list(F.struct("start", "until")).alias("spans")))
    work.drop("windows", "again")
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_kept_rows, KEPT)


def passage_removal_digest(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and spans removed from each document, with a digest of what is left."""
    out = without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    lengths = F.transform("spans", lambda s: (s["until"] - s["start"]).cast("long"))
    return out.select("doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
