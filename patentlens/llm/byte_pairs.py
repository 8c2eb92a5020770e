"""Byte-pair encoding and decoding of whole documents.

Reads a tokenizer file with normal forms, word pattern, byte-level alphabet,
word-end suffix and merge list, and encodes with its own merge loop: a word is
held as the boundaries of its parts and the rank of every pair of neighbours,
in two short arrays side by side.  The lowest rank is found by a scan, its
boundary deleted and the ranks beside it looked up again.  Words are short, so
the scan beats any heap; for unbroken runs of letters beyond ``LONG``
characters, where it would take quadratic time, a heap finds the same pairs.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

LONG = 400
#: Words whose encoding a task remembers before it starts afresh.
REMEMBERED = 200_000
NEVER = float("inf")
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
ENCODED = "doc_id long, ids array<int>, decoded string"


def _byte_letters() -> dict[int, str]:
    """A visible character for each byte: itself where printable, else from 256 on."""
    hidden = [b for b in range(256) if b not in PRINTABLE]
    return {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, description: str) -> None:
        parts = json.loads(description)
        model, added = parts["model"], parts["added_tokens"]
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in added}
        self.tokens = {i: t for t, i in (self.vocabulary | self.special).items()}
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else None
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def merged(self, word: str) -> list[str]:
        """Parts of a word, written in byte letters, after all merges."""
        if len(word) > LONG:
            return self._merged_long(word)
        bounds = [*range(len(word)), len(word) + len(self.end)]
        word += self.end
        rank = lambda i: self.ranks.get((word[bounds[i]:bounds[i + 1]], word[bounds[i + 1]:bounds[i + 2]]), NEVER)
        ranks = [rank(i) for i in range(len(bounds) - 2)]
        while ranks and (lowest := min(ranks)) != NEVER:
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(i - 1)
            if i < len(ranks):
                ranks[i] = rank(i)
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merged_long(self, word: str) -> list[str]:
        parts = [*word[:-1], word[-1] + self.end]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        rank = lambda i: self.ranks.get((parts[i], parts[after[i]]), NEVER)
        heap = [(rank(i), i, parts[i], parts[i + 1]) for i in range(len(parts) - 1) if rank(i) != NEVER]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue  # one of the two was merged meanwhile
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and rank(k) != NEVER:
                    heapq.heappush(heap, (rank(k), k, parts[k], parts[after[k]]))
        return [p for p in parts if p]

    def _word(self, word: str) -> bytes:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        parts = self.merged("".join(self.letters[b] for b in word.encode()))
        found = np.array([self.vocabulary[p] for p in parts if p in self.vocabulary], np.int32).tobytes()
        if len(word) <= LONG:
            self.known[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        found = []
        for i, piece in enumerate(self.cuts.split(text) if self.cuts else [text]):
            if i % 2:
                found.append(np.array([self.special[piece]], np.int32).tobytes())
                continue
            # a capital sigma becomes the same small letter everywhere, at word ends too
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            known, new = self.known.get, self._word
            found += [known(w) or new(w) for w in self.words.findall(piece)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Tokens of the ids, joined by a space; ids without a token are left out."""
        return " ".join([t for t in map(self.tokens.get, ids) if t is not None])


def _encoded_rows(description: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(description)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [pairs.encode(t or "") for t in part.column("text").to_pylist()]
                offsets = np.cumsum([0] + [len(ids) for ids in found]).astype(np.int32)
                yield pa.record_batch({"doc_id": part.column("doc_id"),
                                       "ids": pa.ListArray.from_arrays(offsets, np.concatenate(found)),
                                       "decoded": pa.array([pairs.decode(ids.tolist()) for ids in found], pa.string())})
    return rows


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text that they decode to.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.  The driver reads it, executors need no
    copy.  Returns one row per row of ``docs``: doc_id, ids, decoded.  A null
    or empty text has no ids and decodes to an empty text; the names of special
    tokens in a text become those tokens.  Other columns are left out.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        description = f.read()
    return docs.select("doc_id", "text").mapInArrow(_encoded_rows(description), ENCODED)


def token_digest(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and decoded text."""
    out = encode_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
