"""Byte-pair encoding against the tokenizers library on texts made up for the test."""

import hashlib
import os
import random

from tokenizers import Tokenizer

from patentlens.llm import byte_pairs

SCHEMA = "text string, doc_id long, ids string, decoded string"


def made_up_texts():
    rng = random.Random(2)
    odd = ["'s", "'LL", "Σ", "ΟΔΥΣΣΕΥΣ", "İ", "ß", "é", "é", "\x1c", "\x85", "᠎", "​", " ", "½", "٣", "12345", "中文字", "🙂", "👩‍👩‍👧",
           "!!??", "###", "_", "\0", "\t", " ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "don't", "x" * 30, "ﬁ", "﻿", "ǅ"]
    texts = [None, "", "   ", "\n", *odd, "a" * 3000, "ab" * 700 + "c", "Erth thinly " * 5000]
    for _ in range(300):
        texts.append("".join(rng.choice(odd + ["Stone", "ing", " ", " ", "tion", ".", "den"]) for _ in range(rng.randrange(60))))
    return texts


def test_ids_and_decoded_text_equal_the_library(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    texts = made_up_texts()
    rows = [(t, i if i % 7 else None, "x", None) for i, t in enumerate(texts)]
    rows.append(rows[9])
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for text, doc_id, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    got = [tuple(r) for r in byte_pairs.token_digest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_long_words_merge_like_short_ones():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        pairs = byte_pairs.BytePairs(f.read())
    rng = random.Random(4)
    for _ in range(200):
        word = "".join(rng.choice("aaestinor") for _ in range(rng.randrange(1, 60)))
        assert pairs._merged_long(word) == pairs.merged(word)
        ids = pairs.encode(word).tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids
        assert pairs.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_pairs.token_digest(spark, str(tmp_path)).count() == 0
