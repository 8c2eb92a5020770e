"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed hashes the words at fixed offsets and ignores those between, so
a passage is still found after single words were replaced.  The two masks
catch every run of 13 words in which at most two words differ.  Shorter items
have masks for their own length, which leave out every choice of words that may
differ.  Hits only say where to look: around each, document and benchmark item are laid side by side
and their words compared.

Words are compared in lower case, without punctuation and symbols of any script.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patentlens.llm.windows import BYTE_VALUES, Hasher, mixed, single_texts, text_blocks
from patentlens.llm.worktables import WorkTables

#: For runs of ``LONG`` words and more.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 8, 9))
LONG = 13
OFFSET_VALUES = np.random.default_rng(8).integers(0, 2**63, 16).astype(np.uint64) | np.uint64(1)
#: The filter of benchmark seeds has so many bits, whatever the benchmark's size.
FILTER_BITS = 1 << 24
IS_WORD = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
#: Signs beyond ASCII that stand between words, such as typographic quotes and dashes.
BETWEEN = r"[\x{80}-\x{10FFFF}&&[^\p{L}\p{M}\p{N}]]+"
SEEDS = "key long, place int, times int, seed long"
OVERLAPS = "key long, doc_id long, item_id long, start int, until int, n_same int"


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the first word of each row."""
    inside, edge = IS_WORD[data], np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (~np.roll(inside, 1) | edge[:-1]))
    ends = np.flatnonzero(inside & (~np.roll(inside, -1) | edge[1:])) + 1
    return Hasher(BYTE_VALUES[data]).ranges(starts, ends), np.searchsorted(starts, bounds)


def short_masks(length: int, agree: float) -> list[tuple[int, ...]]:
    """Masks for a run of ``length`` words of which the share ``agree`` must be the same.

    Whichever of the other words differ, one mask has none of them: the run is
    cut into two blocks more than words may differ, and each mask is a pair of
    blocks.  If no word may differ, the one mask is the whole run.
    """
    wrong = length - ceil(agree * length)
    blocks = np.array_split(np.arange(length), wrong + 2 if wrong else 1)
    return [tuple(np.concatenate(pair).tolist()) for pair in combinations(blocks, min(2, len(blocks)))]


def _seeds(words: np.ndarray, bounds: np.ndarray, masks: dict[int, list], longest: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places where it fits into a row, and their hashes.

    ``masks`` has those for each length of a run.  With ``longest``, a row has
    only the seeds for its own length, or for ``longest`` if it has more words.
    """
    n_words = np.diff(bounds)
    row_end, run = np.repeat(bounds[1:], n_words), np.repeat(np.minimum(n_words, longest or 0), n_words)
    for length, group in masks.items():
        for number, mask in enumerate(group):
            span = length if length < LONG else mask[-1] + 1
            n = max(0, len(words) - span + 1)
            seed = np.full(n, length * 16 + number, np.uint64)
            for offset in mask:
                seed += words[offset:offset + n] * OFFSET_VALUES[offset]
            fits = np.arange(n) + span <= row_end[:n]
            at = np.flatnonzero(fits if longest is None else fits & (run[:n] == length))
            yield at, mixed(seed[at])


def _seed_rows(masks: dict[int, list], longest: int | None = None, bits: np.ndarray | None = None):
    """All seeds of each text, or those that the filter lets through.

    Where the same words go on and on, equal seeds follow each other; they are one
    row with the number of ``times``.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, data, bounds in text_blocks(batch.column("text")):
                words, bounds = _words(data, bounds)
                for at, seed in _seeds(words, bounds, masks, longest):
                    if bits is not None:
                        slot = seed % np.uint64(FILTER_BITS)
                        hit = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)) == 1
                        at, seed = at[hit], seed[hit]
                    row = np.searchsorted(bounds, at, "right") - 1
                    goes_on = (np.diff(at) == 1) & (np.diff(row) == 0) & (seed[1:] == seed[:-1])
                    head = np.flatnonzero(np.append(True, ~goes_on)[:len(at)])
                    times = np.diff(np.append(head, len(at))).astype(np.int32)
                    at, row, seed = at[head], row[head], seed[head]
                    yield pa.record_batch({"key": keys[first + row], "place": (at - bounds[row]).astype(np.int32), "times": times,
                                           "seed": seed.view(np.int64)})
    return rows


def _filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each benchmark seed; 2 MB at any size of the benchmark."""
    slot = F.pmod(F.col("seed"), F.lit(FILTER_BITS))  # the same residue as that of the unsigned value
    parts = seeds.groupBy(F.shiftright(slot, 6).alias("part")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(seed, {FILTER_BITS}) % 64 as int))")).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for part, value in parts:
        bits[part] = value
    return bits.view(np.uint64)


def _item_overlaps(words: np.ndarray, item: np.ndarray, shifts: np.ndarray, run: int, agree: float) -> list[tuple[int, int, int]]:
    """Stretches (start, until, n_same) of a text that repeat an item at one of the alignments; touching ones are joined."""
    length, out = min(run, len(item)), []
    for shift in shifts:
        start, until = max(0, shift), min(len(words), shift + len(item))
        if until - start < length:
            continue
        same = np.concatenate([[0], np.cumsum(words[start:until] == item[start - shift:until - shift])])
        good = np.flatnonzero(same[length:] - same[:-length] >= agree * length)
        if len(good):
            a, b = int(good[0]), int(good[-1]) + length
            out.append((start + a, start + b, int(same[b] - same[a])))
    joined: list[tuple[int, int, int]] = []
    for start, until, n_same in sorted(out):
        if joined and start <= joined[-1][1]:
            first, last, most = joined.pop()
            start, until, n_same = first, max(last, until), max(most, n_same)
        joined.append((start, until, n_same))
    return joined


def _overlap_rows(run: int, agree: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, data in enumerate(single_texts(batch.column("text"))):
                words, _ = _words(data, np.array([0, len(data)]))
                for found in batch.column("found")[i].as_py():
                    item = np.array(found["words"], np.int64).view(np.uint64)
                    shifts = np.unique(np.concatenate([np.arange(s["low"], s["high"] + 1) for s in found["shifts"]]))
                    out += [(batch.column("key")[i].as_py(), batch.column("doc_id")[i].as_py(), found["item_id"], *stretch)
                            for stretch in _item_overlaps(words, item, shifts, run, agree)]
            columns = list(zip(*out)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["key", "doc_id", "item_id", "start", "until", "n_same"])
    return rows


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [_words(d, np.array([0, len(d)]))[0].view(np.int64) for d in single_texts(batch.column("text"))]
        yield pa.record_batch({"key": batch.column("key"), "item_id": batch.column("item_id"),
                               "words": pa.array(words, pa.list_(pa.int64()))})


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, run: int = 13, agree: float = 0.8) -> DataFrame:
    """Where documents repeat benchmark items, word substitutions allowed.

    An overlap is a run of ``run`` words (or the whole item, if shorter) of
    which the share ``agree`` is the same word in both.  Returns one row per
    document, item and stretch: key (xxhash64 of the text), doc_id, item_id,
    start and until (words of the document) and n_same, the equal words of the
    best alignment there.  Items of fewer than
    five words match word for word only; null texts count as empty and items
    without words never match.
    Repeated rows and ids are reported once for each row of ``docs``; other
    columns of both tables are left out.
    """
    work = WorkTables(docs.sparkSession, "decontamination")
    plain = lambda text: F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), BETWEEN, " "))
    texts = docs.select("doc_id", plain("text").alias("text"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    items = (benchmark.select("item_id", plain("text").alias("text")).distinct()
             .withColumn("key", F.xxhash64("item_id", "text")))
    words = items.mapInArrow(_item_words, "key long, item_id long, words array<long>")
    longest = min(run, LONG)
    lengths = [n for n, in words.select(F.least(F.size("words"), F.lit(longest))).distinct().collect() if n]
    masks = {n: MASKS if n == LONG else short_masks(n, agree) for n in sorted(lengths)}
    seeds = work.write("seeds", items.select("key", "text").mapInArrow(_seed_rows(masks, longest), SEEDS))

    hits = texts.select("key", "text").mapInArrow(_seed_rows(masks, bits=_filter(seeds)), SEEDS)
    places = seeds.select("seed", F.col("key").alias("item"), F.col("place").alias("item_place"), F.col("times").alias("item_times"))
    # repeated seeds on both sides stand for a range of alignments
    shifts = F.struct((F.col("place") - F.col("item_place") - F.col("item_times") + 1).alias("low"),
                      (F.col("place") + F.col("times") - 1 - F.col("item_place")).alias("high"))
    found = (hits.join(places, "seed").groupBy("key", "item").agg(F.collect_set(shifts).alias("shifts"))
             .join(words.withColumnRenamed("key", "item"), "item")
             .groupBy("key").agg(F.collect_list(F.struct("item_id", "shifts", "words")).alias("found")))
    found = work.write("found", found)
    return texts.join(found, "key").select("key", "doc_id", "text", "found").mapInArrow(_overlap_rows(run, agree), OVERLAPS)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that repeat no benchmark item."""
    keys = benchmark_overlaps(docs, benchmark).select("key").distinct()
    return docs.join(keys, F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == keys["key"], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the words concerned."""
    out = benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return out.select("doc_id", "item_id", "start", "until", "n_same").distinct()
