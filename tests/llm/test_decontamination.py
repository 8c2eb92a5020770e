"""Benchmark overlaps against a brute-force version on rows made up for the test."""

import random
import re
from itertools import combinations

from patentlens.llm import decontamination

DOCS = "doc_id long, text string, item_id string, key string"
ITEMS = "item_id long, text string, doc_id string"


def made_up_rows():
    rng = random.Random(11)
    words = [a + b for a in ("Wind", "é", "salt", "ash") for b in "abcdefghijklmnop"]
    passage = lambda n: [rng.choice(words) for _ in range(n)]
    items = [passage(n) for n in (8, 12, 13, 20, 60, 60, 5, 10, 9, 3)]
    docs = []
    for item in items * 6:
        copy = list(item)
        for _ in range(rng.randrange(0, 5)):
            copy[rng.randrange(len(copy))] = "other"
        cut = rng.randrange(0, max(1, len(copy) - 12)) if rng.random() < 0.5 else 0
        docs.append(" ".join(passage(rng.randrange(30)) + [w + rng.choice(["", "!!", "***"]) for w in copy[cut:]] + passage(30)))
    docs += [None, "", "  ", " ".join(passage(500))]
    rows = [(i, t, None, "k") for i, t in enumerate(docs)] + [(3, docs[3], None, "k"), (None, docs[2], None, None)]
    return rows, [(i, " ".join(t), None) for i, t in enumerate(items)] + [(90, None, None), (91, "", None), (0, " ".join(items[0]), None)]


def expected(rows, items, run=13):
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    out = set()
    for r in rows:
        doc = split(r[1])
        for item_id, text, _ in items:
            item = split(text)
            length = min(run, len(item))
            if length and any(sum(x == y for x, y in zip(doc[a:a + length], item[b:b + length])) >= 0.8 * length
                                   for a in range(len(doc) - length + 1) for b in range(len(item) - length + 1)):
                out.add((r[0], item_id))
    return out


def test_overlaps_equal_brute_force(spark):
    rows, items = made_up_rows()
    got = decontamination.benchmark_overlaps(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    pairs, want = {(r.doc_id, r.item_id) for r in got}, expected(rows, items)
    assert pairs == want
    assert len(pairs) > 20


def test_short_masks_avoid_all_words_that_may_differ():
    for length in range(1, 13):
        masks = decontamination.short_masks(length, 0.8)
        for wrong in combinations(range(length), length // 5):
            assert any(not set(mask) & set(wrong) for mask in masks)


def test_clean_rows_stay_with_all_columns(spark):
    rows, items = made_up_rows()
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    kept = decontamination.without_benchmark_passages(docs, benchmark)
    bad = {r.doc_id for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((r for r in rows if r[0] not in bad), key=repr)


def test_typographic_signs_part_words(spark):
    item = "the old mill stands by the river and turns when the water of spring is high enough"
    curly = " ".join(f"\u201c{w}\u201d" if i % 4 == 0 else w for i, w in enumerate(item.split()))
    texts = [curly, item.replace(" ", "\u00a0\u2014 "), item.replace(" ", "\u2019"), item.replace(" ", "")]
    docs, benchmark = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS), spark.createDataFrame([(7, item, None)], ITEMS)
    got = sorted((r.doc_id, r.start, r.until, r.n_same) for r in decontamination.benchmark_overlaps(docs, benchmark).collect())
    assert got == [(i, 0, 17, 17) for i in range(3)]


def test_repetitive_texts_give_one_row(spark):
    docs = [(0, "so " * 60_000, None, None), (1, "a start " + "so " * 70 + "an end " * 60 + "so " * 20, None, None), (2, "so on " * 5_000, None, None)]
    items = [(1, "so " * 60, None), (2, "on so " * 20, None)]
    got = decontamination.benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    # two stretches of the second text lie further apart than the item is long
    assert [(r.doc_id, r.item_id) for r in sorted(got, key=lambda r: (r.doc_id, r.start))] == [(0, 1), (1, 1), (1, 1), (2, 2)]
    assert {(r.start, r.until) for r in got if r.doc_id != 1} == {(0, 60_000), (0, 10_000)}


def test_empty_tables(spark):
    rows, items = made_up_rows()
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    assert decontamination.benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
