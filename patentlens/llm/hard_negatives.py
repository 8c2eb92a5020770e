"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every vector is stored with one-bit codes.  Level by level, what the codes so
far leave of it is rotated, reduced to its signs, and its alignment with that
sign vector kept.  An anchor is rotated alike and written as bit planes, so
bit counts estimate its inner product with a whole block of codes.  The
Cauchy-Schwarz inequality bounds what codes and planes leave out, which gives
an interval that surely holds the true score.  Only rows whose interval can
still reach the result are scored with integers, so the result is exact.

Rows lie in blocks of bounded size and every anchor visits each block once;
a task holds one block and lets the anchors stream past.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from patentlens.llm.worktables import WorkTables

LEVELS = 6
PLANES = 8
#: Numbers in the vectors of one block.
BLOCK_VALUES = 1 << 19
ANY = (-(1 << 62), 1 << 62)
INDEX = "vec_id long, label string, vector array<long>, codes binary, aligned array<double>, rest double"
FOUND = "anchor_id long, band long, vec_id long, score long"


def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; numbers missing at its end count as 0."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _coded(width: int):
    turn = _rotation(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, codes, aligned = _matrix(batch["vector"], width).astype(float), [], []
            for _ in range(LEVELS):
                rest = rest @ turn
                positive = rest >= 0
                length = np.abs(rest).mean(axis=1, keepdims=True)
                rest -= np.where(positive, length, -length)
                codes.append(np.packbits(positive, axis=1))
                aligned.append(length[:, 0])
            codes = np.concatenate(codes, axis=1) if len(batch) else np.empty((0, 1), np.uint8)
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "label": batch["label"], "vector": batch["vector"],
                "codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                "aligned": pa.array(list(np.stack(aligned, axis=1)), pa.list_(pa.float64())),
                "rest": np.linalg.norm(rest, axis=1)})
    return run


def coded_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` (vec_id, label, vector of whole numbers) with codes, alignments and length of the rest."""
    columns = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("vector").cast("array<long>"))
    return columns.mapInArrow(_coded(width), INDEX)


class _Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    aligned: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, parts: list[pa.RecordBatch], width: int) -> _Block:
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: rows[name].combine_chunks()
        codes = np.frombuffer(b"".join(column("codes").to_pylist()), np.uint64).reshape(len(rows), LEVELS, width // 64)
        aligned = column("aligned").flatten().to_numpy().reshape(len(rows), LEVELS)
        return cls(column("vec_id").to_numpy(), column("label").to_numpy(zero_copy_only=False), _matrix(column("vector"), width),
                   np.ascontiguousarray(codes.transpose(1, 2, 0)), np.ascontiguousarray(aligned.T), column("rest").to_numpy())

    def interval(self, anchor: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner product of ``anchor`` with every row."""
        middle, spread = np.zeros(len(self.ids)), np.linalg.norm(anchor) * self.rest
        place = anchor.astype(float)
        for codes, aligned in zip(self.codes, self.aligned):
            place = place @ turn
            low = place.min()
            step = (place.max() - low) / (2**PLANES - 1) or 1.0
            whole = np.round((place - low) / step).astype(np.uint8)
            missed = np.linalg.norm(place - (low + step * whole)) * np.sqrt(len(place))
            ones, weighted = np.zeros(len(self.ids)), np.zeros(len(self.ids))
            for plane in range(PLANES):
                bits = np.packbits(whole >> plane & 1).view(np.uint64)
                for word, mask in zip(codes, bits):
                    weighted += np.bitwise_count(word & mask) * float(2**plane)
            for word in codes:
                ones += np.bitwise_count(word)
            middle += aligned * (step * (2 * weighted - whole.sum()) + low * (2 * ones - len(place)))
            spread += aligned * missed
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding of the sums above
        return middle - spread, middle + spread

    def best(self, anchor: dict, bands: list[dict], k: int, same: bool, turn: np.ndarray) -> Iterator[tuple]:
        """(band, vec_id, score) of the ``k`` best rows in each band of scores."""
        vector = np.zeros(self.vectors.shape[1], np.int64)
        vector[:len(anchor["vector"])] = anchor["vector"]
        fits = (self.labels == anchor["label"]) == same
        fits &= self.ids != anchor["vec_id"]
        if not fits.any():
            return
        lower, upper = self.interval(vector, turn)
        for band in bands:
            low, high = band["low"], band["high"]  # bounds of 100 times the score
            open_ = fits & (100 * upper >= low) & (100 * lower <= high)
            sure = lower[open_ & (100 * lower >= low) & (100 * upper <= high)]
            if len(sure) >= k:
                open_ &= upper >= np.partition(sure, -k)[-k]
            rows = np.flatnonzero(open_)
            scores = self.vectors[rows] @ vector
            inside = (100 * scores >= low) & (100 * scores <= high)
            rows, scores = rows[inside], scores[inside]
            for i in np.lexsort((self.ids[rows], -scores))[:k]:
                yield band["band"], int(self.ids[rows[i]]), int(scores[i])


def _visited(width: int, k: int, same: bool):
    turn = _rotation(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            places = np.stack([batch["block"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False)])
            cuts = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if places[0, start] != number:
                    number, parts, block = places[0, start], [], None
                if not places[1, start]:
                    parts.append(rows)
                elif parts:
                    block = block or _Block.of(parts, width)
                    found = [(anchor["vec_id"], *hit) for anchor in rows.select(["vec_id", "label", "vector", "bands"]).to_pylist()
                             for hit in block.best(anchor, anchor["bands"], k, same, turn)]
                    if found:
                        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["anchor_id", "band", "vec_id", "score"])
    return run


def best_in_bands(index: DataFrame, anchors: DataFrame, k: int, same: bool, width: int, blocks: int) -> DataFrame:
    """The ``k`` rows of ``index`` with the highest scores in each band of each anchor, ties by smaller vec_id.

    ``anchors`` has vec_id, label, vector and ``bands``, a short list of (band,
    low, high) with bounds for 100 times the score.  ``same`` asks for rows of the
    anchor's label, else for all others; the anchor itself is left out.
    Returns anchor_id, band, vec_id, score and rank.
    """
    rows = index.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("is_anchor", F.lit(False))
    visits = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("is_anchor", F.lit(True))
    dealt = (rows.unionByName(visits, allowMissingColumns=True).repartitionById(blocks, F.col("block"))
             .sortWithinPartitions("block", "is_anchor"))
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    found = dealt.mapInArrow(_visited(width, k, same), FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _bands(band, low, high) -> Column:
    return F.struct(*[F.lit(v).cast("long").alias(n) if isinstance(v, int) else v.cast("long").alias(n)
                      for n, v in (("band", band), ("low", low), ("high", high))])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_pct: int = 50, high_pct: int = 95, scale: int = 256) -> DataFrame:
    """The hardest admissible negatives for every anchor and positive.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id.  Numbers x count as floor(``scale`` * x), a score is the inner product
    of two such vectors, exact while it fits in 64 bits.  Positives of an anchor
    are the ``positives`` best other rows of its label.  Negatives of a positive
    are the ``negatives`` best rows of other labels that score ``low_pct`` to
    ``high_pct`` per cent of it.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null id, label, vector or number, or with a
    number that isn't finite, take no part.  Of rows that share a vec_id the
    smallest by label and vector counts.  In vectors of unequal length, missing
    numbers are 0.  Other columns are ignored; an empty table has no result.
    """
    spark = vectors.sparkSession
    number = lambda x: x.cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(number(x) * scale))
    clean = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
             .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("vec_id", "row.*"))
    work = WorkTables(spark, "hard-negatives")
    clean = work.write("clean", clean)
    size = clean.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width = max(1, -(-size["width"] // 64)) * 64
    blocks = max(1, -(-size["rows"] * width // BLOCK_VALUES))
    index = work.write("index", coded_vectors(clean, width))
    work.drop("clean")

    anchors = index.where(is_anchor).select("vec_id", "label", "vector")
    near = best_in_bands(index, anchors.withColumn("bands", F.array(_bands(0, *ANY))), positives, True, width, blocks)
    near = work.write("positives", near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    bands = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(_bands(
        F.col("positive_id"), low_pct * F.col("positive_score"), high_pct * F.col("positive_score"))).alias("bands"))
    hard = best_in_bands(index, anchors.join(bands, "vec_id"), negatives, False, width, blocks)
    return hard.withColumnRenamed("band", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
