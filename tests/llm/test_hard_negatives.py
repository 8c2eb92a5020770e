"""Hard negatives against a plain search over vectors made up for the test."""

import math

import numpy as np
import pytest

from patentlens.llm import hard_negatives
from patentlens.llm.hard_negatives import F, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, block string"


def plain_search(rows):
    """All pairs, scored one by one."""
    kept = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            kept[vec_id] = min(kept.get(vec_id, (label, whole)), (label, whole))
    out = set()
    for anchor, (label, vector) in kept.items():
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in kept.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(n, i) for n, i, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


def made_up_vectors():
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 20))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + 0.4 * rng.standard_normal(20)).tolist(), "x", None) for i in range(400)]
    # coarse vectors bring many ties
    rows += [(i, i % 3, [float(x) for x in rng.integers(0, 2, 20)], None, None) for i in range(400, 600)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [0.0] * 20, [1.0] * 90, [-3.5, 2.0]]
    rows += [(1000 + 5 * i, 1, v, None, "y") for i, v in enumerate(odd)]
    return rows + [(None, 1, [1.0] * 20, None, None), (1100, None, [1.0] * 20, None, None), rows[5], (10, 0, rows[3][2], None, None)]


@pytest.mark.parametrize("block_values", [1 << 19, 6000])
def test_equals_plain_search(spark, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    rows = made_up_vectors()
    found = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(rows)


def test_intervals_hold_the_score_and_rule_most_rows_out():
    rng = np.random.default_rng(3)
    width = 128
    vectors = np.floor(256 * rng.standard_normal((500, width)) / np.sqrt(width)).astype(np.int64)
    batch = hard_negatives.pa.record_batch({"vec_id": range(500), "label": ["a"] * 500, "vector": list(vectors)})
    block = hard_negatives._Block.of(list(hard_negatives._coded(width)([batch])), width)
    for anchor in vectors[:50]:
        low, high = block.interval(anchor, hard_negatives._rotation(width))
        true = vectors @ anchor
        assert (low <= true).all() and (true <= high).all()
        assert (high >= np.sort(low)[-5]).mean() < 0.5


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
