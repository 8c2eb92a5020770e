"""Passage removal against a brute-force version on rows made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from patentlens.llm import relative_lz, suffix_ranks

SCHEMA = "text string, doc_id long, owner string, key string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    word = lambda: rng.choice(["é", "ab", "the", "stone", "x" * 9, "ñu"]) + rng.choice("abcdefgh")
    passage = lambda n: " ".join(word() for _ in range(n))
    shared = [passage(n) for n in (49, 50, 51, 80, 300)]
    texts = [passage(rng.randrange(5, 120)) + "\n" + rng.choice(shared) + "\t " + passage(rng.randrange(1, 90)) for _ in range(50)]
    texts += [None, "", " ", "a", "tick tock " * 200, "tick tock " * 90, texts[3], texts[3], texts[9] + " end", passage(40) + "  " + shared[4][100:900]]
    texts += ["x" * 199, "x" * 200, "y" * 201, "z" * 50_000]
    rows = [(t, i * 3 % 101, "o", "k") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (texts[7], None, None, None), (None, None, None, None), (passage(70), 3, None, None)]


def expected_bytes(rows, width=200):
    data = [(r[0] or "").encode() for r in rows]
    count = {}
    for d in data:
        for i in range(len(d) - width + 1):
            count[d[i:i + width]] = count.get(d[i:i + width], 0) + 1
    out = []
    for r, d in zip(rows, data):
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if count[d[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        spans = len(re.findall(b"\1+", gone))
        out.append((r[1], len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


def expected_words(rows, width=50):
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[0] or "") for r in rows]
    ids = [2**63 if r[1] is None else r[1] for r in rows]
    first = {}
    for i, w in zip(ids, words):
        for p in range(len(w) - width + 1):
            k = tuple(w[p:p + width])
            first[k] = min(i, first.get(k, i))
    out = []
    for r, i, w in zip(rows, ids, words):
        gone = set()
        for p in range(len(w) - width + 1):
            if first[tuple(w[p:p + width])] < i:
                gone.update(range(p, p + width))
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((r[1], len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("query, expected", [(suffix_ranks.passage_removal_digest, expected_bytes),
                                             (relative_lz.copied_passage_digest, expected_words)])
def test_removal_equals_brute_force(spark, rows, tmp_path, query, expected):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert ordered(query(spark, str(tmp_path)).collect()) == ordered(expected(rows))


@pytest.mark.parametrize("query", [suffix_ranks.passage_removal_digest, relative_lz.copied_passage_digest])
def test_empty_table(spark, tmp_path, query):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert query(spark, str(tmp_path)).count() == 0


def test_factors_name_their_sources(spark):
    text = " ".join(f"w{i}" for i in range(120))
    other = " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, other), (3, f"new {text} {other}")], "doc_id long, text string")
    factors = {r.doc_id: [tuple(f) for f in r.factors] for r in relative_lz.without_copied_passages(docs).collect()}
    assert factors == {1: [], 2: [], 3: [(1, 121, 1), (121, 181, 2)]}


def test_ranks_are_equal_only_for_equal_bytes():
    # few different bytes and a doubling pattern, which weak combinations of ranks confuse
    turns = np.array([bin(i).count("1") % 2 for i in range(4096)], np.uint8)
    data = np.concatenate([turns, 1 - turns, np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint8), turns[:700]])
    ranks = suffix_ranks.PrefixRanks(data)
    for length in (128, 129, 200, 256, 271, 600):
        start = np.arange(len(data) - length + 1)
        found = ranks.ranges(start, start + length)
        texts = [data[i:i + length].tobytes() for i in start]
        assert len(set(zip(texts, found.tolist()))) == len(set(texts)) == len(set(found.tolist()))
    assert (suffix_ranks.PrefixRanks(data[:100]).blocks() == suffix_ranks.NONE).all()
