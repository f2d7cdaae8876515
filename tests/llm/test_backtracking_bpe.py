"""The backtracking encoder against the public tokenizer library."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from rows import documents, none, sorted_rows
from tokenizers import Tokenizer

from filingspark.llm import backtracking_bpe, splitting


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], backtracking_bpe.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return backtracking_bpe.read_vocabulary(path)


@pytest.fixture(scope="module")
def public(path):
    return Tokenizer.from_file(path)


def test_ids_are_those_of_the_public_tokenizer(vocabulary, public):
    rng = random.Random(2)
    # Made-up texts: syllables that overlap in many tokens, all kinds of white space, special tokens, young letters.
    syllables = ["in", "er", "th", "an", "a", "e", "t", "ing", "ed", "re", "s"]
    signs = [*"aaabcdeéñ  \n\t\r'12½日😀\x1c\x85\xa0　 .,!==\U0003d005՘", "'s", "'ll", " <|endoftext|>", "<|endof", "ÃÂ"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40)))
             for letters in (syllables, signs, "abcdefghijklmnopqrstuvwxyz") for _ in range(4000)]
    for text in texts:
        assert vocabulary.encoder.encode(text).tolist() == public.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("unit", ["=", "ab", "acgtta", "é", "x y "])
def test_long_repeats_take_time_in_proportion(vocabulary, public, unit):
    text = unit * (500_000 // len(unit))
    start = time.process_time()
    ids = vocabulary.encoder.encode(text).tolist()
    assert time.process_time() - start < 20
    assert ids == public.encode(text, add_special_tokens=False).ids


def test_blocks_split_like_the_whole_text(monkeypatch):
    monkeypatch.setattr(splitting, "BLOCK_CHARS", 5)
    split = splitting.splitter(splitting.PATTERN)
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices("ab1!'s \n\t", k=30))
        assert [p for block in splitting.blocks(text) for p in split(block)] == split(text)


def test_decoding_restores_every_text(spark, vocabulary):
    docs = documents(spark).withColumn("ids", F.lit("clash"))
    rows = backtracking_bpe.decode(backtracking_bpe.encode(docs, vocabulary), vocabulary)
    assert sorted_rows(rows.select("doc_id", "decoded")) == sorted_rows(docs.select("doc_id", F.coalesce("text", F.lit(""))))
    assert sorted_rows(backtracking_bpe.encode_and_decode(docs, vocabulary)) == sorted_rows(rows)
    assert backtracking_bpe.encode(none(spark), vocabulary).count() == 0


def test_decoding_odd_ids(spark, vocabulary, public):
    # The third row ends within a letter of two bytes.
    said = [[], None, vocabulary.encoder.encode_piece("é".encode()[:1]), [vocabulary.special["<|endoftext|>"], 64]]
    rows = spark.createDataFrame(list(enumerate(said)), "doc_id long, ids array<int>")
    got = {r.doc_id: r.decoded for r in backtracking_bpe.decode(rows, vocabulary).collect()}
    assert got == {n: public.decode(ids or [], skip_special_tokens=False) for n, ids in enumerate(said)}


def test_job_reports_ids_and_texts(spark, sf001, public):
    import hashlib

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in backtracking_bpe.encodings_job(spark, sf001).collect():
        ids = public.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(texts[row.doc_id]))
