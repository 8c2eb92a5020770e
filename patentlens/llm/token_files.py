"""Token ids of a corpus in compressed files that can be searched without unpacking them.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane of
bits for each binary digit, highest first, where every plane orders the ids by
the digits above it, zeros before ones.  With the number of ones before each
block of a plane at hand, a single id, the number of times that an id occurs,
and the places where it does are read off the planes.  Each shard is one Parquet
file of one row in a folder of its own, so Spark commits it whole or not at all.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from patentlens.operators.metrics import running_sums
from patentlens.session import work_dir

#: A shard is closed once it holds so many ids; a longer document has its own.
SHARD_TOKENS = 1 << 22
BLOCK_BITS = 4096
#: Words whose ids a Python worker remembers before it starts afresh, and their greatest length.
REMEMBERED, SHORT = 1_000_000, 60
SHARD = ("n_tokens long, doc_ids array<long>, ends array<long>, zeros array<long>, planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """A sequence of ids as planes of bits, with rank and select."""

    def __init__(self, size: int, zeros: Sequence[int], planes: Sequence[bytes], ones: Sequence[bytes]) -> None:
        self.size, self.zeros = size, list(zeros)
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, np.int64) for o in ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ones = [], [], []
        digits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in reversed(range(digits)):
            bits = (ids >> digit & 1).astype(bool)
            plane = np.packbits(bits)
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK_BITS // 8), dtype=np.int64) if len(plane) else []
            planes.append(plane.tobytes())
            ones.append(np.append(0, np.cumsum(counts)).astype(np.int64).tobytes())
            zeros.append(len(ids) - int(bits.sum()))
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(len(ids), zeros, planes, ones)

    def _bits(self, level: int, block: int) -> np.ndarray:
        start = block * BLOCK_BITS // 8
        return np.unpackbits(self.planes[level][start:start + BLOCK_BITS // 8])

    def _rank(self, level: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ones before each place, and the bit at it."""
        blocks = places // BLOCK_BITS
        rank, bit = self.ones[level][blocks], np.zeros(len(places), np.int64)
        for block in np.unique(blocks[places < self.size]):
            here, bits = (blocks == block) & (places < self.size), self._bits(level, block)
            inside = places[here] % BLOCK_BITS
            rank[here] += np.append(0, np.cumsum(bits, dtype=np.int64))[inside]
            bit[here] = bits[inside]
        if (last := places >= self.size).any():
            rank[last] = self.size - self.zeros[level]
        return rank, bit

    def _select(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Place of each of the given zeros or ones, counted from 0."""
        before = self.ones[level]
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.size) - before
        blocks = np.searchsorted(before, numbers, side="right") - 1
        places = np.empty(len(numbers), np.int64)
        for block in np.unique(blocks):
            here = blocks == block
            places[here] = block * BLOCK_BITS + np.flatnonzero(self._bits(level, block) == bit)[numbers[here] - before[block]]
        return places

    def at(self, places: np.ndarray) -> np.ndarray:
        """Ids at the given places."""
        places, ids = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            rank, bit = self._rank(level, places)
            ids, places = ids << 1 | bit, np.where(bit == 1, zeros + rank, places - rank)
        return ids

    def _range(self, token: int) -> np.ndarray:
        """Where the copies of an id begin and end below the last plane."""
        ends = np.array([0, self.size if token >> len(self.zeros) == 0 else 0])
        for level, zeros in enumerate(self.zeros):
            rank, _ = self._rank(level, ends)
            ends = zeros + rank if token >> (len(self.zeros) - 1 - level) & 1 else ends - rank
        return ends

    def count(self, token: int) -> int:
        start, end = self._range(token)
        return int(end - start)

    def places(self, token: int) -> np.ndarray:
        """All places of an id, in ascending order."""
        found = np.arange(*self._range(token))
        for level in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            found = self._select(level, bit, found - self.zeros[level] * bit)
        return found

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = np.unpackbits(plane, count=self.size).astype(bool)
            above = np.empty_like(ids)
            above[~bits], above[bits] = ids[:zeros], ids[zeros:] | ids.dtype.type(1 << digit)
            ids = above
        return ids.astype(np.uint32)


class _Words:
    """Encodes texts word by word and remembers the ids of short words.

    The tokenizer must treat blanks and line ends as borders that belong to no token.
    """

    def __init__(self, description: str) -> None:
        self.tokenizer, self.known = Tokenizer.from_str(description), {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for words in split for w in words if w not in self.known})
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        for word, encoding in zip(new, found):
            self.known[word] = np.array(encoding.ids, np.uint32).tobytes()
        ids = [np.frombuffer(b"".join([self.known[w] for w in words]), np.uint32) for words in split]
        for word in new:
            if len(word) > SHORT:
                del self.known[word]
        return ids


@lru_cache(1)
def _words(description: str) -> _Words:
    """The encoder of a tokenizer; the next tasks of the same worker find it filled."""
    return _Words(description)


def _shards(description: str, end: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        words, shard = _words(description), TaskContext.get().partitionId() << 32
        doc_ids, parts, size = [], [], 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(parts))
            columns = {"shard": shard, "n_tokens": size, "doc_ids": doc_ids, "ends": np.cumsum([len(p) for p in parts]), "zeros": matrix.zeros,
                       "planes": [p.tobytes() for p in matrix.planes], "ones": [o.tobytes() for o in matrix.ones]}
            return pa.record_batch({name: pa.array([value], pa.list_(pa.int64()) if name in ("doc_ids", "ends", "zeros") else None)
                                    for name, value in columns.items()})

        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), words.encode([t or "" for t in rows["text"].to_pylist()])):
                    doc_ids.append(doc_id)
                    parts.append(np.append(ids, np.uint32(end)))
                    size += len(ids) + 1
                    if size >= shard_tokens:
                        yield closed()
                        doc_ids, parts, size, shard = [], [], 0, shard + 1
        if parts:
            yield closed()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 1, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, each document closed by the id ``end``.

    Documents are ordered by doc_id, those without one first, then by text; every
    row counts, also if it repeats another.  Null and empty texts have only the
    closing id.  ``tokenizer`` is a file of the tokenizers library whose tokens
    hold no blanks; by default word_bpe_49k.json in the folder that TOKENIZER_DIR
    names.  Other columns are left out.  ``spark.sql.shuffle.partitions`` sets how
    many tasks write.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        description = f.read()
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_shards(description, end, shard_tokens), f"shard long, {SHARD}").write.partitionBy("shard").parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SHARD}, shard long").parquet(path)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """shard, n_tokens and start: the number of ids in all shards before it."""
    sizes = _read(spark, path).select("shard", "n_tokens", F.lit(0).alias("all"))
    return running_sums(sizes, ["all"], "shard", ["n_tokens"]).select("shard", "n_tokens", (F.col("cum_n_tokens") - F.col("n_tokens")).alias("start"))


def _from_shards(spark: SparkSession, path: str, found, schema: str) -> DataFrame:
    """Rows that ``found`` yields for the matrix, doc_ids and document ends of each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                matrix = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ones"])
                for columns in found(matrix, row["doc_ids"], np.array(row["ends"])):
                    size = len(next(iter(columns.values())))
                    yield pa.record_batch({"shard": np.full(size, row["shard"]), **columns})
    return _read(spark, path).mapInArrow(run, f"shard long, {schema}")


def shard_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the files: shard, doc_id, place in the shard, n_tokens, and ids as little-endian 32-bit numbers."""
    def found(matrix: WaveletMatrix, doc_ids: list, ends: np.ndarray) -> Iterator[dict]:
        ids, starts = matrix.ids().astype("<u4", copy=False), np.append(0, ends[:-1])
        for i in range(0, len(ends), 1000):
            spans = list(zip(starts[i:i + 1000], ends[i:i + 1000]))
            yield {"doc_id": pa.array(doc_ids[i:i + 1000], pa.int64()), "place": starts[i:i + 1000], "n_tokens": np.array([b - a for a, b in spans]),
                   "tokens": pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())}
    return _from_shards(spark, path, found, "doc_id long, place long, n_tokens long, tokens binary")


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Put ``start``, the number of ids in all documents before it, for shard and place of each document."""
    starts = shard_starts(documents.sparkSession, path).select("shard", F.col("start").alias("before"))
    return documents.join(starts, "shard").withColumn("start", F.col("before") + F.col("place")).drop("shard", "place", "before")


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """How often each of a few ids occurs: token, n."""
    def found(matrix: WaveletMatrix, *_) -> Iterator[dict]:
        yield {"token": np.array(tokens, np.int64), "n": np.array([matrix.count(t) for t in tokens], np.int64)}
    return _from_shards(spark, path, found, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of an id: doc_id and its place in the document, from 0."""
    def found(matrix: WaveletMatrix, doc_ids: list, ends: np.ndarray) -> Iterator[dict]:
        places = matrix.places(token)
        document = np.searchsorted(ends, places, side="right")
        yield {"doc_id": pa.array([doc_ids[d] for d in document], pa.int64()), "place": places - np.append(0, ends)[document]}
    return _from_shards(spark, path, found, "doc_id long, place long").drop("shard")


def tokens_at(spark: SparkSession, path: str, doc_id: int, places: Sequence[int]) -> DataFrame:
    """Ids at some places of a document: place, token; places beyond its end have no row."""
    def found(matrix: WaveletMatrix, doc_ids: list, ends: np.ndarray) -> Iterator[dict]:
        for number in [i for i, d in enumerate(doc_ids) if d == doc_id]:
            start = ends[number - 1] if number else 0
            inside = np.array([p for p in places if 0 <= p < ends[number] - start], np.int64)
            yield {"place": inside, "token": matrix.at(start + inside)}
    return _from_shards(spark, path, found, "place long, token long").drop("shard")


def token_file_digest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back, and give place, length and checksum of each document."""
    path = f"{out_dir or work_dir(spark, 'token-files')}/tokens"
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path)
    documents = shard_documents(spark, path).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return with_starts(documents, path).select("doc_id", "start", "n_tokens", "ids_crc32")
