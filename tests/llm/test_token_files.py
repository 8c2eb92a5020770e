"""Token files against the tokenizers library and plain lists, on texts made up for the test."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from patentlens.llm import token_files

SCHEMA = "text string, doc_id long, shard string, n_tokens string"


def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def made_up_documents():
    rng = random.Random(6)
    signs = ["Stone", "ing", " ", " ", "\n", "\t", "é", "é", "́", "'s", "Σ", "İ", "\x1c", "\x85", "　", "🙂", "12", "<|endoftext|>", "...", "\r\n", "\0"]
    texts = [None, "", " ", "\n\n", "word " * 30_000, "a" * 5000, *["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(400)]]
    rows = [(t, 7 * i % 1009, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[30], ("no id", None, None, "y"), (None, None, None, None)]


def test_files_hold_what_the_library_gives(spark, tmp_path):
    rows, tokenizer = made_up_documents(), library()
    docs = spark.createDataFrame(rows, SCHEMA)
    token_files.write_token_files(docs, f"{tmp_path}/tokens", shard_tokens=2000)
    assert token_files.shard_starts(spark, f"{tmp_path}/tokens").count() > 4
    want, start = [], 0
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0] is not None, (r[0] or "").encode()))
    ids = [tokenizer.encode(r[0] or "", add_special_tokens=False).ids + [1] for r in ordered]
    for row, tokens in zip(ordered, ids):
        want.append((row[1], start, len(tokens), np.array(tokens, "<u4").tobytes()))
        start += len(tokens)
    found = token_files.with_starts(token_files.shard_documents(spark, f"{tmp_path}/tokens"), f"{tmp_path}/tokens").select("doc_id", "start", "n_tokens", "tokens").collect()
    assert sorted(((r[0], r[1], r[2], bytes(r[3])) for r in found), key=lambda r: r[1]) == want

    asked = [1, ids[40][0], 48_000, 10**7]
    counts = {r.token: r.n for r in token_files.count_tokens(spark, f"{tmp_path}/tokens", asked).collect()}
    assert counts == {t: sum(d.count(t) for d in ids) for t in asked}
    places = sorted((r.doc_id, r.place) for r in token_files.find_token(spark, f"{tmp_path}/tokens", asked[1]).where("doc_id is not null").collect())
    assert places == sorted((row[1], i) for row, d in zip(ordered, ids) if row[1] is not None for i, t in enumerate(d) if t == asked[1])
    number = next(i for i, d in enumerate(ids) if len(d) == 30_001)
    some = token_files.tokens_at(spark, f"{tmp_path}/tokens", ordered[number][1], [0, 17, 30_000, 30_001]).collect()
    assert {r.place: r.token for r in some} == {p: ids[number][p] for p in (0, 17, 30_000)}


def test_wavelet_matrix_equals_a_plain_list():
    rng = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 1), (1, 9), (4096, 2), (4097, 70), (20_000, 49_408)):
        ids = rng.integers(0, top, size).astype(np.uint32)
        built = token_files.WaveletMatrix.of(ids)
        matrix = token_files.WaveletMatrix(size, built.zeros, [p.tobytes() for p in built.planes], [o.tobytes() for o in built.ones])
        assert (matrix.ids() == ids).all() and (matrix.at(np.arange(size)) == ids).all()
        for token in {0, 1, top, 2**20, *ids[:5].tolist()}:
            assert (matrix.places(token) == np.flatnonzero(ids == token)).all() and matrix.count(token) == (ids == token).sum()


def test_digest_of_documents(spark, tmp_path):
    spark.createDataFrame([("Two words", 4, None, None), ("", 2, None, None)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    ids = library().encode("Two words", add_special_tokens=False).ids + [1]
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert sorted(map(tuple, token_files.token_file_digest(spark, str(tmp_path)).collect())) == [(2, 0, 1, crc([1])), (4, 1, len(ids), crc(ids))]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_files.token_file_digest(spark, str(tmp_path)).count() == 0
