"""Toxicity scores that see through disguised words.

Words written in disguise (``1d10t``, ``stuuupid``, ``i d i o t``) are treated
as the output of a noisy channel. Each character stands for a lattice of
letters it may have been, a repeated letter or separator may be extra, and the
Viterbi path through the lattice, under a character trigram model of the whole
corpus, is the restored word. Restored words are scored with the others.

Some spellings are ordinary as often as not: a double letter (``stuupid``, but
``letter``), signs at a word's end (``idio+``, but ``word!!``). There the words
of the corpus decide: such a token is restored only to a word that is in use,
and that is more likely than the token as it stands.

The score is learned from labelled documents: how much more often each word
occurs in toxic than in clean ones, and a logistic model over a document's
most telling words. For the logistic model, each half of the labelled sample
is weighed with the words of the other half. The sample has at most
``SAMPLE_ROWS`` documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm import hashing
from filingspark.llm.frames import documents, stored
from filingspark.session import ship_package

SAMPLE_ROWS = 20_000
WORD_BITS = 20
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = 1.0
RESTORED_WORDS = 1 << 17
#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Costs in nats of a lookalike, of one that is no letter at all, and of a repeated letter.
LOOKALIKE, EXTRA, REPEATED = 0.5, 10.0, 0.5
#: How much more frequent a word must be than its spelling with one letter doubled, to be meant by it.
DOUBLED = 20
#: Weight of readings that count only if a disguise says no word in use without them.
LAST_RESORT = 1e-4
#: Strings of more letters, repeated ones aside, are no words with a letter doubled.
LONGEST_WORD = 64
#: Longer tokens, such as embedded files, hide no word, unless they only draw out some letters.
LONGEST_TOKEN = 512

_NOT_LETTERS = bytes([*range(0x00, 0x61), *range(0x7B, 0x80)])
LETTERS = hashing.byte_classes(_NOT_LETTERS, lower=True)
TOKENS = hashing.byte_classes(hashing.SPACES, lower=True)
#: Letters and their lookalikes; all other ASCII separates.
SPELLED = hashing.byte_classes(bytes(b for b in _NOT_LETTERS if chr(b) not in LOOKALIKES), lower=True)
_SIGNS = bytes(b for b in _NOT_LETTERS if not 48 <= b < 58)
_REPEATS = re.compile(rb"(.)\1+", re.DOTALL)
_DRAWN_OUT = re.compile(rb"(.)\1{3,}", re.DOTALL)
_PUNCTUATION = bytes(b for b in _SIGNS if chr(b) not in LOOKALIKES)
#: Codes of the character model: 0 between words, a-z, then groups of bytes of other letters.
CODES = np.zeros(256, np.int32)
CODES[97:123] = np.arange(1, 27)
CODES[128:255] = 27 + np.arange(127) % 32
N_CODES = 59
_IS_LETTER = CODES > 0
_IS_LOOKALIKE = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_IS_DIGIT = np.isin(np.arange(256), np.arange(48, 58))


class Model(NamedTuple):
    """Character costs, word counts and weights by hash bucket, and the logistic model."""

    characters: np.ndarray
    seen: np.ndarray
    words: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    factors: np.ndarray


def character_costs(docs: DataFrame) -> np.ndarray:
    """Cost of each letter after two others, in nats, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_CODES ** 3, np.int64)
        for batch in batches:
            for _, raw, _ in hashing.text_runs(batch.column("text")):
                code = np.pad(CODES[LETTERS[raw]], (2, 1))
                total += np.bincount((code[:-2] * N_CODES + code[1:-1]) * N_CODES + code[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch({"triple": pa.array(found), "n": pa.array(total[found])})

    rows = (docs.select("text").mapInArrow(count, "triple long, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full(N_CODES ** 3, 0.1)
    counts[rows["triple"].to_numpy()] += rows["n"].to_numpy()
    counts = counts.reshape(-1, N_CODES)
    return -np.log(counts / counts.sum(axis=1, keepdims=True)).ravel()


def restore(token: bytes, costs: list[float]) -> bytes:
    """The likeliest word behind a lower-cased token: the Viterbi path through its lattice.

    Tokens of more than ``LONGEST_TOKEN`` bytes, letters drawn out aside, give no word.
    """
    if len(token) > LONGEST_TOKEN:
        token = _DRAWN_OUT.sub(rb"\1\1\1", token)
        if len(token) > LONGEST_TOKEN:
            return b""
    paths = {(0, 0): (0.0, b"")}
    for at, byte in enumerate(token):
        if _IS_LETTER[byte]:
            # A double letter is spelling; of three or more, some may be extra.
            drawn_out = at > 0 and token[at - 1] == byte and bytes([byte]) * 3 in token
            readings = [(byte, 0.0)] + [(None, REPEATED)] * drawn_out
        elif chr(byte) in LOOKALIKES:
            readings = [(ord(c), LOOKALIKE) for c in LOOKALIKES[chr(byte)]] + [(None, EXTRA)]
        else:
            readings = [(None, 0.0)]
        then: dict[tuple[int, int], tuple[float, bytes]] = {}
        for (a, b), (cost, word) in paths.items():
            for letter, noise in readings:
                if letter is None:
                    state, new = (a, b), (cost + noise, word)
                else:
                    code = int(CODES[letter])
                    state = (b, code)
                    new = (cost + noise + costs[(a * N_CODES + b) * N_CODES + code], word + bytes([letter]))
                if state not in then or new < then[state]:
                    then[state] = new
        paths = then
    return min((cost + costs[(a * N_CODES + b) * N_CODES], word) for (a, b), (cost, word) in paths.items())[1]


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all texts, less what an average rare word adds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << WORD_BITS, np.int64)
        for batch in batches:
            for words in hashing.read_words(batch.column("text"), LETTERS):
                total += np.bincount(_buckets(words.hash), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found), "n": pa.array(total[found])})

    rows = (docs.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << WORD_BITS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return np.maximum(counts - np.median(counts), 0).astype(np.float32)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _without_doubles(word: bytes) -> set[bytes]:
    """The word with one, all, or all but one of its repeated letters written once, the others at most twice."""
    once, twice = _REPEATS.sub(rb"\1", word), _REPEATS.sub(rb"\1\1", word)
    if once == word or len(once) > LONGEST_WORD:
        return set()
    found = {once, twice}
    for n, double in enumerate(_REPEATS.finditer(twice)):
        at = double.start()
        found |= {twice[:at] + twice[at + 1:], once[:at - n] + once[at - n:at - n + 1] + once[at - n:]}
    return found - {word}


def _spaced(words: hashing.Words) -> Iterator[tuple[int, int, bytes]]:
    """Text row, position and bytes of runs of three or more single characters, whatever separates them.

    Where gaps differ in width, the stretches of equal gaps are runs as well:
    a wider gap may end a word.
    """
    length = words.end - words.start
    single = (length == 1) | ((length == 2) & (words.text[words.start] >= 0xC3))
    pair = single[:-1] & single[1:]
    inner = words.first[1:-1]
    pair[inner[(inner > 0) & (inner <= len(pair))] - 1] = False
    gap = np.where(pair, words.start[1:] - words.end[:-1], 0)
    found = set()
    for key in (pair.astype(np.int64), gap):
        edges = np.flatnonzero(np.diff(key, prepend=0, append=0))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if high - low >= 2 and pair[low]:
                found.add((low, high))
    for low, high in sorted(found):
        piece = words.text[words.start[low]:words.end[high]]
        if _IS_LETTER[piece].any():
            yield int(np.searchsorted(words.first, low, "right")) - 1, int(words.start[low]), piece.tobytes()


def _disguised(tokens: hashing.Words, words: hashing.Words, spelled: hashing.Words) -> list[tuple[int, bytes, bool]]:
    """Text row and bytes of what may hide a word, and whether it is a disguise by its looks alone."""
    # Texts lie side by side; two separators keep the letters of one from counting as neighbours in the next.
    begins = np.unique(tokens.start[tokens.first[:-1][tokens.first[:-1] < len(tokens.start)]])
    text = np.concatenate(([0, 0], np.insert(tokens.text, np.repeat(begins, 2), 0)))
    added = np.repeat(begins, 2) + np.arange(2 * len(begins))
    here, letter, looks = text[2:-2], _IS_LETTER[text], _IS_LOOKALIKE[text]
    one, two = letter[1:-3], letter[3:-1]
    sign = looks[2:-2] & (two | (_IS_DIGIT[here] & one))
    again = letter[2:-2] & (here == text[1:-3]) & (here == text[:-4])
    apart = (letter[2:-2] & ~one & ~two & letter[:-4] & letter[4:] & (text[1:-3] != 0) & (text[3:-1] != 0))
    late = looks[2:-2] & one & ~two & ~_IS_DIGIT[here]
    found = _containing(tokens, np.delete(sign | again | apart, added), True)
    found += _containing(tokens, np.delete(late, added), False)
    found += _containing(words, _IS_LETTER[words.text[1:]] & (words.text[1:] == words.text[:-1]), False)
    return found + [(row, piece, True) for row, _, piece in sorted({*_spaced(words), *_spaced(spelled)})]


def _containing(words: hashing.Words, marks: np.ndarray, sure: bool) -> list[tuple[int, bytes, bool]]:
    """Text row and bytes of the words in which a byte is marked."""
    chosen = np.unique(np.searchsorted(words.start, np.flatnonzero(marks), "right") - 1)
    rows = np.searchsorted(words.first, chosen, "right") - 1
    return [(row, words.text[start:end].tobytes(), sure) for row, start, end in
            zip(rows.tolist(), words.start[chosen].tolist(), words.end[chosen].tolist())]


class Reader:
    """Reads texts as hash buckets of their words, restored words included."""

    def __init__(self, characters: np.ndarray, seen: np.ndarray):
        self.costs = characters.tolist()
        self.seen = seen
        self.known: dict[tuple[bytes, bool], tuple[bytes, int] | None] = {}

    def readings(self, token: bytes, sure: bool) -> dict[bytes, float]:
        """What the token may say, by how readily it is read so; first as it stands."""
        if token.isalpha() and not sure:
            return {token: 1.0} | dict.fromkeys(_without_doubles(token), 1 / DOUBLED)
        # Signs at the end are letters or punctuation; exclamation marks are mostly the latter.
        core, ended = token.rstrip(_SIGNS), token.rstrip(_PUNCTUATION)
        plain = restore(core, self.costs) if sure else core.translate(None, _NOT_LETTERS)
        words = {plain: 1.0 if sure or not ended[len(core):].strip(b"!") else 0.0}
        signs = [end[len(core):] for end in (ended, ended.rstrip(b"!")) if len(end) > len(core)]
        for end in signs:
            words.setdefault(restore(core + end, self.costs), 1.0)
        for shorter in _without_doubles(plain):
            words.setdefault(shorter, LAST_RESORT)
        for shorter in _without_doubles(core) if signs else ():
            for end in signs:
                words.setdefault(restore(shorter + end, self.costs), LAST_RESORT)
        if 0 in token:
            # A word of one letter may stand before or after the spaced one.
            for part in (token.partition(b"\0")[2], token.rpartition(b"\0")[0]):
                words.setdefault(restore(part, self.costs), LAST_RESORT)
        return words

    def restore_all(self, found: list[tuple[int, bytes, bool]]) -> list[tuple[int, bytes, int]]:
        """Text row, restored word and its bucket of all that is a disguise; remembered for what comes again."""
        new = {(token, sure) for _, token, sure in found} - self.known.keys()
        if len(self.known) + len(new) > RESTORED_WORDS:
            self.known.clear()
            new = {(token, sure) for _, token, sure in found}
        readings = [(key, self.readings(*key)) for key in new]
        words = [word for _, says in readings for word in says]
        end = np.cumsum([len(word) for word in words], dtype=np.int64)
        start = end - np.array([len(word) for word in words], np.int64)
        text = np.frombuffer(b"".join(words) + bytes(8), np.uint8)
        bucket = _buckets(hashing.hash_ranges(text, start, end))
        counts, bucket, at = self.seen[bucket].tolist(), bucket.tolist(), 0
        for key, says in readings:
            value = [n * ease if n >= LEAST_DOCUMENTS else 0.0 for n, ease in zip(counts[at:at + len(says)], says.values())]
            best = value.index(max(value))
            # As it stands, only a token that looks like a disguise is one.
            self.known[key] = (list(says)[best], bucket[at + best]) if best or key[1] else None
            at += len(says)
        return [(row, *word) for row, token, sure in found if (word := self.known[token, sure]) and word[0]]

    def read(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list]]:
        """Runs of texts as (first row, row of each word, its bucket, words per text, restored words)."""
        for tokens, words, spelled in zip(*[hashing.read_words(texts, c) for c in (TOKENS, LETTERS, SPELLED)]):
            rows = len(words.first) - 1
            row = np.repeat(np.arange(rows), np.diff(words.first))
            bucket = _buckets(words.hash)
            found = self.restore_all(_disguised(tokens, words, spelled))
            if found:
                row = np.concatenate((row, np.array([r for r, _, _ in found])))
                bucket = np.concatenate((bucket, np.array([b for _, _, b in found])))
            yield words.row, row, bucket, np.diff(words.first), found


def evidence(row: np.ndarray, bucket: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per text: the largest weight, the mean of the three largest, the share and the mean of weighted words."""
    weight = weights[bucket]
    on = np.flatnonzero(weight)
    order = on[np.lexsort((-weight[on], row[on]))]
    row, weight = row[order], weight[order]
    begins = np.searchsorted(row, np.arange(len(counts) + 1))
    place = np.arange(len(row)) - begins[row]
    total = np.maximum(counts, 1)
    add = lambda keep, value: np.bincount(row[keep], value[keep], minlength=len(counts))
    return np.stack([add(place == 0, weight), add(place < 3, weight) / 3,
                     np.bincount(row, minlength=len(counts)) / total, add(place >= 0, weight) / total], axis=1)


def _probability(features: np.ndarray, model: Model) -> np.ndarray:
    value = (features - model.mean) / model.scale @ model.factors[:-1] + model.factors[-1]
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _logistic(features: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, scale and factors of a logistic model, by Newton's method with a small penalty."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / scale, np.ones(len(label))])
    factors = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        slope = x.T @ (p - label) / len(label) + 1e-3 * factors
        factors -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(label) + 1e-3 * np.eye(len(factors)), slope)
    return mean, scale, factors


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on the texts of ``docs`` and the non-NULL ``toxic`` labels (0 or 1) of ``labels``.

    Character and word counts cover all of ``docs``. Of the labels, the ``SAMPLE_ROWS``
    ids with the smallest hash are used; an id labelled both ways is toxic.
    Without labels of both kinds every text scores the share of toxic labels.
    """
    ship_package(docs.sparkSession)
    sample = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                      .select("toxic", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
                              .alias("half"), "text"), "toxicity-sample")
    characters, seen = character_costs(docs), word_counts(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(characters, seen)
        for batch in batches:
            toxic, half = np.asarray(batch.column("toxic")) > 0, np.asarray(batch.column("half"))
            for first, row, bucket, _, _ in reader.read(batch.column("text")):
                once = np.unique(row << WORD_BITS | bucket)
                text = first + (once >> WORD_BITS)
                kind = half[text] * 2 + toxic[text]
                found, n = np.unique((once & (1 << WORD_BITS) - 1) * 4 + kind, return_counts=True)
                yield pa.record_batch({"bucket": pa.array(found // 4), "kind": pa.array(found % 4), "n": pa.array(n)})

    size = np.zeros(4)
    for r in labelled.groupBy((F.col("half") * 2 + F.col("toxic")).alias("kind")).agg(F.count(F.lit(1)).alias("n")).collect():
        size[r.kind] = r.n
    counted = (labelled.mapInArrow(count, "bucket long, kind long, n long").groupBy("bucket")
               .agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(4)])
               .filter(f"n1 + n3 > 0 and n0 + n1 + n2 + n3 >= {LEAST_DOCUMENTS}").toArrow())
    bucket, counts = counted["bucket"].to_numpy(), np.stack([counted[f"n{k}"].to_numpy() for k in range(4)])

    def weights(kinds: list[int]) -> np.ndarray:
        """Log odds of each bucket from the (clean, toxic) counts of some halves."""
        clean, toxic = counts[kinds[::2]].sum(axis=0), counts[kinds[1::2]].sum(axis=0)
        odds = (np.log((toxic + 0.5) / (size[kinds[1::2]].sum() + 1))
                - np.log((clean + 0.5) / (size[kinds[::2]].sum() + 1)))
        out = np.zeros(1 << WORD_BITS, np.float32)
        out[bucket] = np.where((odds >= LEAST_WEIGHT) & (toxic > 0) & (clean + toxic >= LEAST_DOCUMENTS), odds, 0)
        return out

    halves = weights([2, 3]), weights([0, 1])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(characters, seen)
        for batch in batches:
            half = np.asarray(batch.column("half"))
            for first, row, bucket, counts, _ in reader.read(batch.column("text")):
                one, two = (evidence(row, bucket, counts, w) for w in halves)
                found = np.where(half[first:first + len(counts), None] == 0, one, two)
                yield pa.record_batch({"toxic": batch.column("toxic").slice(first, len(counts)),
                                       **{f"f{n}": pa.array(found[:, n]) for n in range(4)}})

    # At most SAMPLE_ROWS rows of five numbers.
    rows = labelled.mapInArrow(
        weigh, "toxic int, f0 double, f1 double, f2 double, f3 double").toArrow()
    label = rows["toxic"].to_numpy() > 0
    if 0 < label.sum() < len(label):
        fitted = _logistic(np.column_stack([rows[f"f{n}"].to_numpy() for n in range(4)]), label)
    else:
        share = (size[1::2].sum() + 0.5) / (size.sum() + 1)
        fitted = np.zeros(4), np.ones(4), np.array([0, 0, 0, 0, math.log(share / (1 - share))])
    return Model(characters, seen, weights([0, 1, 2, 3]), *fitted)


def score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, from 0 to 1, and ``restored_words``, the words read out of disguises.

    Columns that have these names already are replaced; all others are kept as
    they are, row by row. NULL and empty texts get the score of a text without
    any telling word. Whole texts are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = spark.sparkContext.broadcast(model)
    docs = docs.drop(column, "restored_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        reader = Reader(model.characters, model.seen)
        for batch in batches:
            for first, row, bucket, counts, found in reader.read(batch.column("text")):
                restored: list[list[str]] = [[] for _ in counts]
                for r, word, _ in found:
                    restored[r].append(word.decode(errors="replace"))
                part = batch.slice(first, len(counts))
                yield (part.append_column(column, pa.array(_probability(
                    evidence(row, bucket, counts, model.words), model)))
                    .append_column("restored_words", pa.array(restored, pa.list_(pa.string()))))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}{', ' if schema else ''}`{column}` double, restored_words array<string>")


def is_held_out(doc_id: Column) -> Column:
    """One id in five is never learned from; nor is a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = score(docs, learn(docs, labels.filter(~is_held_out(F.col("doc_id")))))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
                         F.size("restored_words").alias("n_restored"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with the columns they had."""
    # Scoring adds columns; numbers as names keep the documents' own ones apart from them.
    names = {name: name if name == "text" else str(n) for n, name in enumerate(docs.columns)}
    scored = score(docs.toDF(*names.values()), learn(docs, labels))
    return scored.filter(F.col("toxicity") < threshold).select(*[F.col(f"`{n}`").alias(c) for c, n in names.items()])
