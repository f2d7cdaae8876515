"""Removing passages that occur more than once in the corpus.

A passage is any window of ``WINDOW`` consecutive words. Hashing every window
of every document would shuffle one row per word, so candidates are found by
anchors first: shorter windows that start at the positions of a difference
cover. A difference cover of a period P is a set of residues in which every
difference modulo P occurs; two equal passages therefore have an anchor at the
same distance from their start, wherever they lie in their documents. Anchors
have ``WINDOW - P + 1`` words, so that this anchor lies inside the passage.

Anchors that occur twice are extended to the windows around them, and windows
that occur twice are removed. Tasks merge equal hashes among their own rows:
a passage that very many documents share reaches the shuffle once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm import hashing
from filingspark.llm.frames import documents, with_document_key
from filingspark.session import ship_package

WINDOW = 35
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
ANCHOR = WINDOW - PERIOD + 1
CLASSES = hashing.byte_classes(hashing.SPACES, lower=False)
_PLACES = "hash long, key_a long, place long"


def _at_cover(position: np.ndarray) -> np.ndarray:
    covered = np.zeros(PERIOD, bool)
    covered[list(COVER)] = True
    return covered[position % PERIOD]


def _places(hashes: np.ndarray, key_a: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows for the search for equal hashes, merged within the batch.

    A hash that occurs once gives one row. One that occurs again gives a row
    without a place, to be met by other batches, and a row per place that has
    its document's key as hash: its answer is known, it only has to go home.
    """
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    alone = new.copy()
    alone[:-1] &= new[1:]
    again = np.zeros(len(order), bool)
    again[order] = ~alone
    signals = sorted_hashes[new & ~alone]
    key = np.where(again, key_a, hashes)
    missing = np.concatenate((np.zeros(len(key), bool), np.ones(len(signals), bool)))
    pad = np.zeros(len(signals), np.uint64)
    column = lambda a: pa.array(np.concatenate((a, pad)).view(np.int64), mask=missing)
    return pa.record_batch({"hash": hashing.signed(np.concatenate((key, signals))),
                            "key_a": column(key_a), "place": column(place)})


def _document_places(batch: pa.RecordBatch, choose: Callable, length: int) -> pa.RecordBatch:
    """Hashes of the windows of ``length`` words that ``choose(words)`` names, with where they are."""
    key_a = np.asarray(batch.column("key_a")).view(np.uint64)
    key_b = np.asarray(batch.column("key_b")).astype(np.uint64)
    found = [[np.zeros(0, np.uint64)] * 3]
    for words in hashing.read_words(batch.column("text"), CLASSES):
        start = choose(words)
        row = np.searchsorted(words.first, start, "right") - 1
        position = (start - words.first[row]).astype(np.uint64)
        found.append([hashing.windows(words.hash, length)[start] if len(start) else words.hash[:0],
                      key_a[words.row + row], key_b[words.row + row] << np.uint64(32) | position])
    return _places(*(np.concatenate(x) for x in zip(*found)))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def choose(words: hashing.Words) -> np.ndarray:
        start = hashing.fitting(words.first, ANCHOR)
        position = start - words.first[np.searchsorted(words.first, start, "right") - 1]
        # Anchors of documents shorter than a passage can't lie in one.
        long = np.repeat(np.diff(words.first) >= WINDOW, np.maximum(np.diff(words.first) - ANCHOR + 1, 0))
        return start[_at_cover(position) & long]

    for batch in batches:
        yield _document_places(batch, choose, ANCHOR)


def _mark(words: hashing.Words, places: pa.Array, before: int, after: int) -> np.ndarray:
    """Words from ``before`` ahead of each listed position to ``after`` (exclusive) behind it."""
    lists = places.slice(words.row, len(words.first) - 1)
    counts = np.asarray(lists.value_lengths().fill_null(0))
    position = np.asarray(lists.flatten()) 
    first, last = np.repeat(words.first[:-1], counts), np.repeat(words.first[1:], counts)
    edges = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edges, np.maximum(first + position - before, first), 1)
    np.add.at(edges, np.minimum(first + position + after, last), -1)
    return np.cumsum(edges)[:-1] > 0


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = batch.column("places")

        def choose(words: hashing.Words) -> np.ndarray:
            start = hashing.fitting(words.first, WINDOW)
            return start[_mark(words, places, PERIOD - 1, 1)[start]]

        yield _document_places(batch, choose, WINDOW)


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashing.read_words(batch.column("text"), CLASSES):
            rows = len(words.first) - 1
            kept = ~_mark(words, batch.column("places"), 0, WINDOW)
            # Kept words, each behind one space; the first space of a text is left out.
            start, length = words.start[kept], (words.end - words.start)[kept] + 1
            source = hashing.spread(start - 1, length)
            ends = np.concatenate(([0], np.cumsum(length)))
            text = words.text[source]
            text[text == 0xFF] = 0
            text[ends[:-1]] = 0x20
            cuts = ends[np.concatenate(([0], np.cumsum(kept)))[words.first]]
            full = np.diff(cuts) > 0
            text = np.delete(text, cuts[:-1][full])
            cuts = cuts - np.concatenate(([0], np.cumsum(full)))
            count = np.diff(words.first)
            removed = count - np.diff(np.concatenate(([0], np.cumsum(kept)))[words.first])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(words.row, rows),
                "n_words": pa.array(count), "n_removed": pa.array(removed),
                "kept_text": pa.Array.from_buffers(pa.string(), rows, [
                    None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text)])})


def _repeated(places: DataFrame) -> DataFrame:
    """``key_a, key_b, places``: per document, the places whose hash occurs again."""
    return (places.withColumn("n", F.expr("count(*) over (partition by hash)"))
            .filter("place is not null and (hash = key_a or n > 1)")
            .groupBy("key_a", F.shiftright("place", 32).cast("int").alias("key_b"))
            .agg(F.collect_list(F.expr("cast(place & 4294967295 as int)")).alias("places")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: one row per input row.

    Removes every word that lies in a window of ``WINDOW`` words whose word
    sequence also starts elsewhere, in the same document or another; all
    occurrences go, and windows are judged on the input. Words end at ASCII
    white space and are compared as they are. The kept words are joined by
    single spaces. NULL, empty and short texts lose nothing. Repeated rows
    are copies of one another, so all their long passages go. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Places are many, so they carry 16 bits of the second key: 80 bits tell documents apart.
    texts = with_document_key(docs).withColumn("key_b", F.col("key_b").bitwiseAND(F.lit(0xFFFF)))
    anchors = _repeated(texts.mapInArrow(_anchors, _PLACES))
    windows = _repeated(texts.join(anchors, ["key_a", "key_b"]).mapInArrow(_extended, _PLACES))
    return texts.join(windows, ["key_a", "key_b"], "left").mapInArrow(
        _remaining, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    rows = remove_repeated_passages(documents(spark, data_dir))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
