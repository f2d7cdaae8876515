"""Benchmark decontamination: finding benchmark passages inside training documents.

Winnowing picks fingerprints: of every run of ``SPAN - GRAM + 1`` consecutive
word k-grams, the smallest hash. Two texts that share ``SPAN`` consecutive
words share the run's k-grams and so its fingerprint; no shared passage of
that length escapes. Fingerprints of documents are joined with those of the
items, and each hit is extended to the whole window of ``SPAN`` words, which
must be equal too. Items shorter than ``SPAN`` words form one window of their
own length, with fingerprints chosen to guarantee that length.

Only fingerprints that can occur in an item leave the scan of the documents:
a fixed-size bit set of the items' fingerprints drops the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm import hashing
from filingspark.llm.frames import documents, in_bits, membership_bits, stored
from filingspark.session import ship_package

SPAN = 10
GRAM = 5
NEARLY_ALL = 0.9
CLASSES = hashing.byte_classes(hashing.NOT_ALPHANUMERIC, lower=True)


def _fingerprints(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each window of ``span`` words, its smallest k-gram hash."""
    gram = min(GRAM, span)
    grams = hashing.windows(hashes, gram)
    lowest, width, size = grams, span - gram + 1, 1
    while size * 2 <= width:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), size * 2
    return np.minimum(lowest[:len(lowest) - (width - size)], lowest[width - size:])


def _windows(words: hashing.Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and hash of every window of ``span`` words within one text."""
    starts = hashing.fitting(words.first, span)
    if not len(starts):
        return starts, words.hash[:0], words.hash[:0]
    return (starts, _fingerprints(words.hash, span)[starts],
            hashing.windows(words.hash, span)[starts])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashing.read_words(batch.column("text"), CLASSES):
            counts = np.diff(words.first)
            for span in range(1, SPAN + 1):
                begin, anchor, window = _windows(words, span)
                row = np.searchsorted(words.first, begin, "right") - 1
                own = np.minimum(counts[row], SPAN) == span
                yield pa.record_batch({
                    "item_id": batch.column("item_id").take(pa.array(words.row + row[own])),
                    "span": pa.array(np.full(int(own.sum()), span, np.int32)),
                    "anchor": hashing.signed(anchor[own]), "window": hashing.signed(window[own])})


def item_windows(items: DataFrame) -> DataFrame:
    """``span, anchor, window, item_ids``: each distinct window of the items with the items it is in."""
    ship_package(items.sparkSession)
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _item_windows, "item_id string, span int, anchor long, window long")
    return rows.groupBy("span", "anchor", "window").agg(F.collect_set("item_id").alias("item_ids"))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where each document repeats an item: ``doc_id, text_key, n_words, spans, item_ids``.

    One row per input row. ``spans`` lists ``(start, length)`` of the windows
    found, in words, sorted; ``item_ids`` the items that hold them, as sorted
    strings. A NULL or empty text has no words and no spans; repeated rows are
    judged one by one; items without words match nothing, and an item without
    an id marks spans but is not listed. Other columns are ignored.
    """
    windows = stored(item_windows(items), "benchmark-windows")
    spans = sorted(r.span for r in windows.select("span").distinct().collect())
    anchors = membership_bits(windows, "anchor")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashing.read_words(batch.column("text"), CLASSES):
                found = [(span, *_windows(words, span)) for span in spans]
                hits = [(start[on], np.full(int(on.sum()), span, np.int32), anchor[on], window[on])
                        for span, start, anchor, window in found
                        if (on := in_bits(anchors.value, anchor)).any()]
                start, span, anchor, window = (np.concatenate(x) for x in zip(*hits)) if hits else (
                    np.zeros(0, np.int64), np.zeros(0, np.int32), *[np.zeros(0, np.uint64)] * 2)
                order = np.argsort(start, kind="stable")
                start = start[order]
                row = np.searchsorted(words.first, start, "right") - 1
                rows = len(words.first) - 1
                ends = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
                hit = pa.StructArray.from_arrays(
                    [pa.array((start - words.first[row]).astype(np.int32)), pa.array(span[order]),
                     hashing.signed(anchor[order]), hashing.signed(window[order])],
                    ["start", "span", "anchor", "window"])
                yield pa.record_batch({
                    "row": batch.column("row").slice(words.row, rows),
                    "doc_id": batch.column("doc_id").slice(words.row, rows),
                    "text_key": batch.column("text_key").slice(words.row, rows),
                    "n_words": pa.array(np.diff(words.first)),
                    "hits": pa.ListArray.from_arrays(pa.array(ends), hit)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                          F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        scan, f"row long, doc_id {kind}, text_key long, n_words long, "
              "hits array<struct<start:int,span:int,anchor:long,window:long>>")
    # Rows without hits get a span of 0 and spread keys, so that they don't meet in one partition.
    hits = (scanned.select("row", "doc_id", "text_key", "n_words", F.explode_outer("hits").alias("hit"))
            .select("row", "doc_id", "text_key", "n_words", "hit.start",
                    F.coalesce("hit.span", F.lit(0)).alias("span"),
                    F.coalesce("hit.anchor", F.xxhash64("row")).alias("anchor"),
                    F.coalesce("hit.window", F.lit(0)).alias("window")))
    place = F.when(F.col("item_ids").isNotNull(), F.struct("start", F.col("span").alias("length")))
    return (hits.join(windows, ["span", "anchor", "window"], "left")
            .groupBy("row", "doc_id", "text_key", "n_words")
            .agg(F.sort_array(F.collect_set(place)).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
            .drop("row"))


def covered_words(spans: str):
    """Number of words that lie in at least one of the sorted spans."""
    def add(total, span):
        end = span["start"] + span["length"]
        return F.struct(F.greatest(total["until"], end).alias("until"),
                        (total["n"] + F.greatest(F.lit(0), end - F.greatest(total["until"], span["start"])))
                        .alias("n"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("until"), F.lit(0).alias("n")), add,
                       lambda total: total["n"].cast("long"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_passages(documents(spark, data_dir), items)
    return found.select("doc_id", "n_words", covered_words("spans").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, least_words: int = 1) -> DataFrame:
    """The documents that repeat no window of an item, all columns kept.

    Clean texts hold very short items, such as a one-word answer, by chance.
    Items of fewer than ``least_words`` words count only in documents that
    consist of items: where those found cover ``NEARLY_ALL`` of the words.
    """
    long = F.exists("spans", lambda span: span["length"] >= min(least_words, SPAN))
    found = find_passages(docs, items).filter(F.size("spans") > 0).filter(
        long | (covered_words("spans") >= NEARLY_ALL * F.col("n_words")))
    bad = found.select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"])
                     & (F.xxhash64(docs["text"]) == bad["bad_key"]), "left_anti")
