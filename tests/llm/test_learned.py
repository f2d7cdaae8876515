"""Toxicity and language: accuracy on held-out documents, disguised words and odd rows."""

from __future__ import annotations

import os
import random
import time
from itertools import product

import pytest
from pyspark.sql import functions as F
from rows import documents, none, words

import corpus_pipeline
from filingspark.llm import language, toxicity


@pytest.fixture(scope="module")
def sf1(data_root):
    return os.path.join(data_root, "sf0.1")


def test_held_out_documents_are_told_apart(spark, sf1):
    labels = spark.read.parquet(f"{sf1}/labels.parquet")
    rows = toxicity.toxicity_job(spark, sf1).filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)


def test_disguised_words_are_restored(spark, sf1):
    docs = spark.read.parquet(f"{sf1}/documents.parquet")
    costs = toxicity.character_costs(docs).tolist()
    # Made-up disguises of mild insults that occur in the sample texts.
    for disguise, word in {"1d10t": "idiot", "$tup1d": "stupid", "stuuuupid": "stupid", "i d i o t": "idiot",
                           "p.a.t.h.e.t.i.c": "pathetic", "m0r0n": "moron"}.items():
        assert toxicity.restore(disguise.encode(), costs).decode() == word
    model = toxicity.learn(docs, spark.read.parquet(f"{sf1}/labels.parquet"))
    said = [(1, "that 1d10t and the m0r0n are w o r t h l e s s and stuuuupid"), (2, "the ththtion of that")]
    scores = {r.doc_id: r.toxicity for r in toxicity.score(
        spark.createDataFrame(said, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_viterbi_finds_the_cheapest_of_all_readings():
    # Made-up costs; every character's readings are tried in all combinations.
    rng = random.Random(4)
    costs = [rng.uniform(0.1, 9) for _ in range(toxicity.N_CODES ** 3)]

    def cost(letters: tuple) -> float:
        codes = [0, 0, *(int(toxicity.CODES[ord(c)]) for c in letters), 0]
        return sum(costs[(a * toxicity.N_CODES + b) * toxicity.N_CODES + c] for a, b, c in zip(codes, codes[1:], codes[2:]))

    for _ in range(300):
        token = "".join(rng.choices("abst0137$!|-", k=rng.randint(1, 6)))
        lattice = [[(c, 0.0)] if c.isalpha() else [("", 0.0)] if c == "-" else
                   [(x, toxicity.LOOKALIKE) for x in toxicity.LOOKALIKES[c]] + [("", toxicity.EXTRA)] for c in token]
        if any(a == b == c for a, b, c in zip(token, token[1:], token[2:])):
            continue
        readings = [("".join(x for x, _ in path), sum(n for _, n in path)) for path in product(*lattice)]
        best = min(readings, key=lambda r: r[1] + cost(tuple(r[0])))[0]
        assert toxicity.restore(token.encode(), costs).decode() == best, token


def test_very_long_tokens_are_read_in_seconds():
    start, costs = time.process_time(), [1.0] * toxicity.N_CODES ** 3
    junk = "".join(random.Random(1).choices("abcdefgh0123456789+/", k=5_000_000)).encode()
    assert toxicity.restore(junk, costs) == b""
    assert toxicity.restore(b"b" + b"a" * 5_000_000 + b"d", costs) == b"bad"
    assert time.process_time() - start < 10


def test_mixed_disguises_are_restored(spark, sf1):
    model = toxicity.learn(spark.read.parquet(f"{sf1}/documents.parquet"), spark.read.parquet(f"{sf1}/labels.parquet"))
    # Made-up disguises of mild insults that occur in the sample texts.
    hidden = {"i d 1 0 t": "idiot", "s t u p 1 d": "stupid", "i.d.1.o.t": "idiot", "idio+": "idiot",
              "worthle$$": "worthless", "w0rthle$$!": "worthless", "stuupid": "stupid", "i  d  i  o  t": "idiot",
              "m - 0 - r - 0 - n": "moron", "a i d i o t": "idiot"}
    clean = ["the word!! of thoner$$$", "of the letter!!", "a$$$ that is"]
    said = [(n, f"that {text} and the {text} of that") for n, text in enumerate(hidden)]
    said += [(100 + n, text) for n, text in enumerate(clean)]
    rows = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(said, "doc_id long, text string"), model).collect()}
    for n, (text, word) in enumerate(hidden.items()):
        assert word in rows[n].restored_words and rows[n].toxicity > 0.5, (text, rows[n])
    for n in range(len(clean)):
        assert rows[100 + n].toxicity < 0.5 and not rows[100 + n].restored_words, rows[100 + n]


def test_languages_of_held_out_documents(spark, sf1):
    docs = spark.read.parquet(f"{sf1}/documents.parquet")
    rows = language.languages_job(spark, sf1).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up texts: the same long licence stands before a body in either of two languages.
    licence, bodies = " ".join(words(5, 2_000)), {"xx": "zuvu vuzu zuzu vuvuz", "yy": "kigi gikik kiki gigik"}
    docs = spark.createDataFrame([(n, f"{licence} {body}", lang) for n, (lang, body) in enumerate(bodies.items())],
                                 "doc_id long, text string, lang string")
    plain = spark.createDataFrame(list(enumerate(bodies.values())), "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(plain, language.learn(docs)).collect()}
    assert found[0][0] == "xx" and found[1][0] == "yy" and min(score for _, score in found.values()) > 0.2


def test_phrases_are_longest_matches():
    text = b"abcab"
    automaton = language.suffix_automaton(text)
    known = {text[a:b] for a in range(5) for b in range(a + 1, 6)}
    for word in (b"ab", b"cab", b"ba", b"abcabc", b"bb"):
        state, found = 0, True
        for byte in word:
            state = automaton[state].get(byte, -1)
            found = state >= 0
            if not found:
                break
        assert found == (word in known)


def test_odd_documents_are_judged(spark):
    docs = documents(spark)
    model = toxicity.learn(docs, spark.createDataFrame([(0, None), (None, 1)], "doc_id long, toxic int"))
    scored = toxicity.score(docs, model)
    assert scored.count() == docs.count() and scored.filter("toxicity between 0 and 1").count() == docs.count()
    assert toxicity.score(none(spark), model).count() == 0
    nothing = language.learn(docs)
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}
    known = language.learn(docs.withColumn("lang", F.lit("xx")))
    rows = language.predict(docs, known).collect()
    assert len(rows) == docs.count()
    assert {r.lang_pred for r in rows if r.doc_id in (6, 7, 8)} == {"und"}
    assert {r.lang_pred for r in rows if r.doc_id in (9, 14)} == {"xx"}


def test_pipeline_keeps_columns_of_any_name(spark, sf001):
    names = ["_id", "_sha", "_rows", "_toxicity", "toxicity", "restored_words", "document", "_a", "bad_id", "key_a"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("*", *[F.lit(n).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns[5:] == names, name
        assert [tuple(r) for r in docs.select(*names).distinct().collect()] == [tuple(names)], name


def test_pipeline_keeps_columns_and_most_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    result = corpus_pipeline.run(spark, sf001)
    assert result.count() == docs.count() > 0.7 * before
    assert result.join(docs, "doc_id").filter(F.sha2("text", 256) == F.col("decoded_sha256")).count() == docs.count()
