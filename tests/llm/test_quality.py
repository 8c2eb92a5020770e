"""Quality measures and scores against a brute-force version on rows made up for the test."""

import random
import re
from collections import Counter

from patentlens.llm import quality

DOCS = "doc_id long, text string, words string, score string"
LABELS = "doc_id long, quality int, toxic int"


def made_up_rows():
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice(["stone", "river", "éa", "moss", "of", "the"]) + rng.choice(["", "", ",", ".\n", "a"]) for _ in range(n))
    junk = lambda n: " ".join(rng.choice(["of", "the", "moss"]) + rng.choice(["###", "$$$", "|<>"]) for _ in range(n))
    texts = [prose(rng.randrange(1, 300)) for _ in range(40)] + [junk(rng.randrange(40, 200)) for _ in range(15)]
    texts += [None, "", " \t\n", "\n", "one", "a b", "a b c", "a b c a b c", "x " * 80, "a\nb\na\n \n\r\na\n", "\v\f one\x85two three", "re\npeat\n" * 50]
    rows = [(i, t, None, "s") for i, t in enumerate(texts)]
    labels = [(i, int(i < 40), 0) for i in range(0, 55, 2)] + [(None, 1, 0), (3, None, None), (0, 1, 0)]
    return rows + [rows[1], (None, texts[1], None, None), (4, texts[2], None, None)], labels


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_measures_equal_brute_force(spark, tmp_path):
    rows, labels = made_up_rows()
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    got = quality.document_quality(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:7] for r in got), key=repr) == sorted(((r[0], *expected(r[1])) for r in rows), key=repr)
    verdicts = {r.doc_id: r.kept for r in got if not r.base_failed}
    assert all(kept == (doc_id < 40) for doc_id, kept in verdicts.items() if doc_id is not None) and len(verdicts) > 30


def test_ratios_equal_counts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c"), (3, None)], "doc_id long, text string")
    ratios = quality.log_ratios(docs, spark.createDataFrame([(1,)], "doc_id long"))
    bucket = lambda *t: spark.range(1).select(quality.F.pmod(quality.F.xxhash64(*map(quality.F.lit, t)), quality.F.lit(quality.BUCKETS))).first()[0]
    # a: two of four tokens, so one expected among the two trusted ones; c: half a token expected
    assert ratios[bucket("a")] == 0 and abs(ratios[bucket("c")] - quality.log(1 / 1.5)) < 1e-4


def test_without_documents_or_trusted_ones(spark):
    rows, labels = made_up_rows()
    docs, trusted = spark.createDataFrame(rows, DOCS), quality.trusted_documents(spark.createDataFrame(labels, LABELS))
    assert quality.quality_verdicts(docs.limit(0), trusted).count() == 0
    assert all(r.score == 0 and r.kept != r.base_failed for r in quality.quality_verdicts(docs, trusted.limit(0)).collect())


def test_few_insults_reject_a_document(spark):
    rng = random.Random(4)
    words = [a + b for a in ("stone", "river", "moss", "wind") for b in "abcdefghijklmnop"]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    # "zorgle" and "quabbit" are insults made up for the test; every fifth document has two of them in 200 words
    rows = [(i, " ".join(prose(100) + (["zorgle", "quabbit"] if i % 5 == 0 else []) + prose(100)), None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], LABELS)
    kept = {r.doc_id for r in quality.quality_verdicts(docs, quality.trusted_documents(labels), labels).where("kept").select("doc.doc_id").collect()}
    assert kept == {i for i in range(400) if i % 5}


def test_word_order_counts(spark):
    words = [f"w{i}" for i in range(60)]
    # made up for the test: the same words forwards in trusted documents and half of the others, backwards in the rest
    docs = spark.createDataFrame([(i, " ".join(words if i < 20 else words[::-1]), None, None) for i in range(40)], DOCS)
    scores = {r.doc_id: r.score for r in quality.quality_verdicts(docs, spark.range(10).toDF("doc_id")).select("doc.doc_id", "score").collect()}
    assert min(scores[i] for i in range(20)) > max(scores[i] for i in range(20, 40)) + 0.5


def test_every_trusted_document_counts(spark):
    # made up for the test: more trusted documents than fit a small list, each with a word that they share
    docs = spark.range(50_000).selectExpr("id as doc_id", "if(id < 25000, 'moss', 'stone') as text")
    ratios = quality.log_ratios(docs, spark.range(25_000).toDF("doc_id"))
    assert max(ratios) == round(quality.log(25_001 / 12_501), 5)
