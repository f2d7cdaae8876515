"""Language identification by cross-parsing.

A suffix automaton of sample text per language knows every string that occurs
in the sample. A text is parsed word by word into the longest phrases that the
automaton knows; text in another language breaks into more of them. The number
of phrases, normalised by the sample's size, estimates the cross-entropy, and
the language that needs the fewest wins.

Learning takes ``SAMPLE_DOCUMENTS`` documents for each language, chosen by
hash, and reads them whole. It takes the words that more than ``RARE_PERCENT``
of a language's sampled texts use, each for the language that has it in the most
texts, so quotations and mislabelled texts do not teach one language the words
of another. All texts are judged whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm import hashing
from filingspark.llm.frames import documents
from filingspark.session import ship_package

SAMPLE_DOCUMENTS = 200
RARE_PERCENT = 1
UNKNOWN = "und"
LETTERS = hashing.byte_classes(bytes([*range(0x00, 0x61), *range(0x7B, 0x80)]), lower=True)


class Languages(NamedTuple):
    """Names, automata as ``states x codes`` tables (0: no such string), phrase costs and byte codes."""

    names: list[str]
    tables: list[np.ndarray]
    costs: np.ndarray
    codes: np.ndarray


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every suffix of ``text``; state 0 is the start."""
    then: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(then)
        then.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in then[state]:
            then[state][byte] = new
            state = link[state]
        if state >= 0:
            old = then[state][byte]
            if length[old] == length[state] + 1:
                link[new] = old
            else:
                copy = len(then)
                then.append(dict(then[old]))
                length.append(length[state] + 1)
                link.append(link[old])
                while state >= 0 and then[state].get(byte) == old:
                    then[state][byte] = copy
                    state = link[state]
                link[old] = link[new] = copy
        last = new
    return then


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, one per row."""
    for batch in batches:
        texts = batch.column("text")
        for words in hashing.read_words(texts, LETTERS):
            for row, (first, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                _, at = np.unique(words.hash[first:end], return_index=True)
                found = [words.text[a:b].tobytes() for a, b in
                         zip(words.start[first + at].tolist(), words.end[first + at].tolist())]
                key = batch.slice(words.row + row, 1).select(["lang", "sampled", "id_hash", "key_a", "key_b"])
                same = key.take(pa.array(np.zeros(len(found), np.int64)))
                yield same.append_column("word", pa.array(found, pa.binary()))


def learn(docs: DataFrame) -> Languages:
    """Automata for the non-NULL values of ``lang`` in ``docs`` (``doc_id, text, lang``)."""
    ship_package(docs.sparkSession)
    key = ["lang", "id_hash", "key_a", "key_b"]
    rank = "row_number() over (partition by lang order by id_hash, key_a, key_b)"
    keyed = docs.filter("lang is not null and text is not null").select(
        "lang", F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("doc_id", "text").alias("key_a"),
        F.hash("text", "doc_id").alias("key_b"), "text")
    sample = keyed.select(key).withColumn("rank", F.expr(rank)).filter(F.col("rank") <= SAMPLE_DOCUMENTS)
    # Repeated rows share a key; each is taken once.
    chosen = sample.select(key).distinct().withColumn("sampled", F.expr("count(*) over (partition by lang)"))
    words = (keyed.join(F.broadcast(chosen), key).mapInArrow(
        _distinct_words, "lang string, sampled long, id_hash long, key_a long, key_b int, word binary")
             .distinct().groupBy("lang", "sampled", "word").agg(F.count(F.lit(1)).alias("texts")))
    own = (words.withColumn("most", F.expr("max(texts) over (partition by word)"))
           .filter((F.col("texts") == F.col("most")) & (100 * F.col("texts") > RARE_PERCENT * F.col("sampled")))
           .orderBy("lang", F.xxhash64("word"), "word").select("lang", "word").collect())
    samples: dict[str, list[bytes]] = {}
    for row in own:
        samples.setdefault(row.lang, []).append(bytes(row.word))
    return _automata({name: b"\0".join(found) for name, found in samples.items()})


def _automata(samples: dict[str, bytes]) -> Languages:
    codes = np.zeros(256, np.int64)
    used = sorted(set(b"".join(samples.values())) - {0})
    codes[used] = np.arange(1, len(used) + 1)
    tables = []
    for sample in samples.values():
        automaton = suffix_automaton(sample)
        table = np.zeros((len(automaton), len(used) + 1), np.int32)
        for state, moves in enumerate(automaton):
            for byte, to in moves.items():
                if byte:
                    table[state, codes[byte]] = to
        tables.append(table)
    costs = np.array([np.log2(len(sample) + 1) for sample in samples.values()])
    return Languages(list(samples), tables, costs, codes)


def _parse_costs(words: hashing.Words, languages: Languages) -> np.ndarray:
    """Normalised phrases of each text, by language; infinite in spare rows, of which there is at least one."""
    # Each distinct word is parsed once.
    _, place, number = np.unique(words.hash, return_index=True, return_inverse=True)
    coded = languages.codes[words.text]
    costs = np.full((len(languages.names) + 1, len(words.first) - 1), np.inf)
    for n, table in enumerate(languages.tables):
        phrases = count_phrases(coded, words.start[place], words.end[place], table)[number]
        total = np.concatenate(([0], np.cumsum(phrases)))
        costs[n] = np.diff(total[words.first]) * languages.costs[n]
    return costs


def count_phrases(text: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each byte range of coded ``text`` is parsed into, longest match first."""
    phrases = np.ones(len(start), np.int64)
    state = np.zeros(len(start), np.int32)
    at, left = start.copy(), np.arange(len(start))
    while len(left):
        code = text[at[left]]
        then = table[state[left], code]
        broken = (then == 0) & (at[left] > start[left])
        phrases[left] += broken
        state[left] = np.where(then == 0, table[0, code], then)
        at[left] += 1
        left = left[at[left] < end[left]]
    return phrases


def predict(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id, lang_pred, score``: one row per input row.

    ``score`` says how many fewer phrases the language needs than the
    runner-up, from 0 (as many) to 1. Texts that are NULL or have no letter
    are ``und`` with score 0, and so is everything if no language was
    learned; ties go to the name that sorts first. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = known.value.names
        for batch in batches:
            texts = batch.column("text")
            for words in hashing.read_words(texts, LETTERS):
                rows = len(words.first) - 1
                costs = _parse_costs(words, known.value)
                best = np.argmin(costs, axis=0)
                two = np.partition(costs, 1, axis=0)[:2] if names else costs.repeat(2, axis=0)
                plain = np.concatenate(([0], np.cumsum(words.text[words.start] < 0x80)))
                lettered = np.diff(plain[words.first]) > 0
                for row in np.flatnonzero(~lettered & (np.diff(words.first) > 0)).tolist():
                    lettered[row] = any(c.isalpha() for c in texts[words.row + row].as_py())
                lettered &= bool(names)
                with np.errstate(invalid="ignore", divide="ignore"):
                    score = np.where(lettered, 1 - two[0] / two[1], 0.0)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(words.row, rows),
                    "lang_pred": pa.array([names[b] if on else UNKNOWN for b, on in zip(best.tolist(), lettered)],
                                          pa.string()),
                    "score": pa.array(score)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """One id in three is never learned from; nor is a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = documents(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    return (predict(docs, learn(docs.filter(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
