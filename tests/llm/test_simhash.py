"""SimHash groups against a brute-force version on rows made up for the test."""

import random
import re

import xxhash

from patentlens.llm import simhash
from patentlens.llm.components import smallest_members

SCHEMA = "doc_id long, text string, fingerprint string, row string"


def expected_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(rows):
    prints = [expected_print(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for r, g in zip(rows, group):
        if r[0] is not None:
            least[g] = min(r[0], least.get(g, r[0]))
    return sorted(((r[0], f"{p:016x}", least.get(g)) for r, p, g in zip(rows, prints, group)), key=repr)


def made_up_rows():
    rng = random.Random(3)
    vocabulary = [a + b for a in ("Stone", "river", "É", "moss") for b in "abcdefghijkl"]
    long = [[rng.choice(vocabulary) for _ in range(400)] for _ in range(8)]
    texts = [None, "", " \t", "one", "ONE", "two words", "a b c"]
    for words in long:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i * 5 % 103, t, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[9], rows[9], (None, texts[9], None, None), (None, "alone without id", None, None)]


def test_groups_equal_brute_force(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = simhash.near_duplicate_digest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == expected_groups(rows)


def test_one_row_of_each_group_is_first(spark):
    rows = made_up_rows()
    groups = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    first = [r for r in groups if r["first"]]
    assert len(first) == len({(r[1], r[2]) for r in expected_groups(rows) if r[2] is None} | {r[2] for r in expected_groups(rows) if r[2] is not None})
    assert all(r.doc.doc_id == r.component_id for r in first)


def test_links_equal_brute_force_at_every_distance(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {b ^ sum(1 << x for x in rng.sample(range(64), rng.randrange(9))) for b in base for _ in range(12)}
    signed = [v - (v >> 63 << 64) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for distance in (1, 3, 7):
        got = {tuple(r) for r in simhash.fingerprint_links(prints, distance).collect()}
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (201, 200), (200, 201)]
    got = dict(map(tuple, smallest_members(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 50)} | {201: 200}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert simhash.near_duplicate_digest(spark, str(tmp_path)).count() == 0
