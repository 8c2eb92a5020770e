"""Fill-in-the-middle texts against plain string slices of texts made up for the test."""

import hashlib
import random
from collections import Counter

from patentlens.llm import fill_in_middle

SCHEMA = "text string, doc_id long, form string, n string"


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def made_up_documents():
    rng = random.Random(5)
    signs = ["a", "é", "漢", "🙂", "\n", "\0", "<", "<S", "P>", " ", "é", " ", "$1", "\\"]
    texts = [None, "", "x", "<P>", "a<M>b", "<<S", "<s>", "🙂" * 5, "long " * 400_000, *["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(400)]]
    rows = [(t, i, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[20], ("no id", None, None, "y"), (None, None, None, None)]


def test_equals_plain_slices(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "STEP_BYTES", 300)
    rows = made_up_documents()
    found = [tuple(r) for r in fill_in_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=repr) == sorted((plain_version(r[1], r[0]) for r in rows), key=repr)
    assert set(Counter(r[2] for r in found)) == {"plain", "psm", "spm"}


def test_texts_come_back(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    found = fill_in_middle.fill_in_middle_digest(spark, str(tmp_path)).select("doc_id", "restored_sha256", "output_sha256").collect()
    want = [(r[1], sha(r[0]), sha(plain_version(r[1], r[0])[-1])) for r in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_empty_table(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
