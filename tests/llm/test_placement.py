"""Placement of documents on shards."""

from collections import Counter
from hashlib import sha256

import pytest

from patentlens.llm import placement

SCHEMA = "doc_id long, text string, slot string, shard string"


def filled_by_turns(shards):
    """The table filled slot by slot from each shard's written-out order of preference."""
    size, orders = placement.SLOTS, []
    for name in shards:
        digest = sha256(name.encode()).digest()
        first, step = int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1
        orders.append(iter([(first + i * step) % size for i in range(size)]))
    owner = {}
    while len(owner) < size:
        for number, order in enumerate(orders):
            if len(owner) < size:
                owner[next(slot for slot in order if slot not in owner)] = number
    return [owner[slot] for slot in range(size)]


def test_slots_are_shared_evenly():
    shards = [f"s{i}" for i in range(20)]
    table = placement.slot_table(shards)
    count = Counter(table)
    assert table == filled_by_turns(shards)
    assert set(count) == set(range(20)) and max(count.values()) - min(count.values()) <= 1


def test_most_documents_stay_when_a_shard_comes_or_goes(spark):
    shards = [f"s{i}" for i in range(20)]
    keys = spark.range(20_000).select("id", placement.F.xxhash64("id").alias("key"))
    at = {n: keys.select("id", placement.shard_of(placement.F.col("key"), s)[1].alias("s")).toPandas().set_index("id")["s"]
          for n, s in (("all", shards), ("less", shards[:7] + shards[8:]), ("more", shards + ["new"]))}
    assert all(part.notna().all() and part.value_counts().max() < 1_200 for part in at.values())
    assert (at["all"] == at["less"]).mean() >= 0.9 and (at["all"] == at["more"]).mean() >= 0.9
    assert "s7" not in set(at["less"])


def test_odd_rows_and_written_shards(spark, tmp_path):
    rows = [(i, f"t{i}", None, None) for i in range(300)] + [(5, None, None, None)] * 2 + [(None, f"n{i}", "x", "y") for i in range(50)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = placement.place_documents(docs, ["a", "b", "c"]).collect()
    assert len(placed) == len(rows) and {r.shard for r in placed} == {"a", "b", "c"}
    assert len({r.shard for r in placed if r.doc_id == 5}) == 1
    assert len({r.shard for r in placed if r.doc_id is None}) == 3
    placement.write_shards(docs, f"{tmp_path}/out", ["a", "b", "c"], 2)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(map(repr, back.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
    assert placement.place_documents(docs.limit(0)).count() == 0


def test_shard_names_must_differ():
    for names in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            placement.slot_table(names)
