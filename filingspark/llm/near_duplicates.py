"""Near-duplicate groups: documents whose word shingles overlap by four fifths or more.

Min-max hashing: each of ``PERMUTATIONS`` hash functions gives two values of a
document's shingle set, its smallest and its largest hash, so half the
functions give a full signature. Bands of ``BAND_SIZE`` values put documents
into buckets; two sets of similarity 0.8 share none of the ``BANDS`` buckets
with a chance of about 3 in a million. Every link is confirmed on the full sets.

Equal sets are merged first and take part once. Each member of a bucket is
compared with the bucket's first one. Members without a link to it, the strays,
are then compared with the whole bucket: in blocks of about ``BLOCK`` members
or ``BLOCK_SHINGLES`` shingles each, inside tasks that return the few links that
join groups. That finds the same groups as comparing all pairs, since another
link inside one group cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm import hashing
from filingspark.llm.frames import documents, in_bits, membership_bits, stored, with_document_key
from filingspark.operators.graph import connected_components
from filingspark.session import ship_package

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 80
PERMUTATIONS = 48
BAND_SIZE = 4
BANDS = 2 * PERMUTATIONS // BAND_SIZE
BLOCK = 512
BLOCK_SHINGLES = 1 << 20
CLASSES = hashing.byte_classes(hashing.SPACES, lower=True)
_FACTORS = np.random.default_rng(7).integers(1 << 62, size=PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(words: hashing.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text one after the other, sorted, and where each text begins.

    A text of fewer than ``size`` words has its whole word sequence as its one shingle.
    """
    counts = np.diff(words.first)
    whole = hashing.windows(words.hash, size)
    sets = []
    for first, count in zip(words.first[:-1].tolist(), counts.tolist()):
        if count >= size:
            found = np.sort(whole[first:first + count - size + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(hashing.windows(words.hash[first:first + count], count) if count else words.hash[:0])
    begins = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return np.concatenate(sets), begins


def _bands(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Bucket of each text in each band; texts without shingles must be left out."""
    low, high = np.empty((2, PERMUTATIONS, len(begins) - 1), np.uint64)
    for n, factor in enumerate(_FACTORS):
        hashed = shingles * factor
        low[n] = np.minimum.reduceat(hashed, begins[:-1])
        high[n] = np.maximum.reduceat(hashed, begins[:-1])
    bands = []
    for band in range(BANDS):
        # Half minima, half maxima, each from another function.
        at = np.arange(BAND_SIZE) + band * BAND_SIZE
        values = [low[n % PERMUTATIONS] if (n + n // PERMUTATIONS) % 2 else high[n % PERMUTATIONS] for n in at]
        out = np.full(len(begins) - 1, band, np.uint64)
        for value in values:
            out = hashing.mix(out, value)
        bands.append(out)
    return np.stack(bands, axis=1)


def sketches(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``key_a, key_b, doc_id, n_shingles, set_a, set_b, bands`` for each row of ``docs``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashing.read_words(batch.column("text"), CLASSES):
                shingles, begins = _shingle_sets(words, size)
                counts = np.diff(begins)
                full = counts > 0
                rows = len(counts)
                sums = np.zeros((2, rows), np.uint64)
                bands = np.zeros(0, np.uint64)
                if full.any():
                    starts = begins[:-1][full]
                    for n in range(2):
                        sums[n, full] = np.add.reduceat(hashing.mix(shingles, np.uint64(n + 1)), starts)
                    bands = _bands(shingles, np.append(starts, begins[-1])).ravel()
                ends = np.concatenate(([0], np.cumsum(full * BANDS))).astype(np.int32)
                yield pa.record_batch({
                    **{c: batch.column(c).slice(words.row, rows) for c in ("key_a", "key_b", "doc_id")},
                    "n_shingles": pa.array(counts), "set_a": hashing.signed(sums[0]),
                    "set_b": hashing.signed(sums[1]),
                    "bands": pa.ListArray.from_arrays(pa.array(ends), hashing.signed(bands))})

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_document_key(docs).mapInArrow(
        sketch, f"key_a long, key_b int, doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def _full_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``node, n_shingles, shingles`` of the classes in ``members``, read from one document each."""
    wanted = membership_bits(members, "key_a")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("key_a")).view(np.uint64)
            batch = batch.filter(pa.array(in_bits(wanted.value, keys)))
            for words in hashing.read_words(batch.column("text"), CLASSES):
                shingles, begins = _shingle_sets(words, size)
                rows = len(begins) - 1
                yield pa.record_batch({
                    **{c: batch.column(c).slice(words.row, rows) for c in ("key_a", "key_b")},
                    "shingles": pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)),
                                                         hashing.signed(shingles))})

    found = with_document_key(docs).select("key_a", "key_b", "text").mapInArrow(
        read, "key_a long, key_b int, shingles array<long>")
    return (found.groupBy("key_a", "key_b").agg(F.first("shingles").alias("shingles"))
            .join(members, ["key_a", "key_b"]).select("node", "n_shingles", "shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of classes whose full sets are similar enough."""
    sizes = sets.select("node", "n_shingles")
    one = sizes.select(F.col("node").alias("a"), F.col("n_shingles").alias("na"))
    two = sizes.select(F.col("node").alias("b"), F.col("n_shingles").alias("nb"))
    sized = (pairs.join(one, "a").join(two, "b")
             .filter(100 * F.least("na", "nb") >= SIMILARITY_PERCENT * F.greatest("na", "nb")))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (sized.join(left, "a").join(right, "b")
            .filter(100 * shared >= SIMILARITY_PERCENT * (F.col("na") + F.col("nb") - shared)).select("a", "b"))


def _joining_links(block: pa.Table) -> pa.Table:
    """Links between members of a block that are in different groups, as many as it takes to join these."""
    shingles = block["shingles"].combine_chunks()
    size, rows = np.asarray(shingles.value_lengths()), block.num_rows
    owner = np.repeat(np.arange(rows), size)
    _, token, uses = np.unique(np.asarray(shingles.flatten()), return_inverse=True, return_counts=True)
    common = np.flatnonzero(uses[token] > 1)
    token, owner = (np.cumsum(uses > 1) - 1)[token[common]], owner[common]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    shared, width = np.zeros((rows, rows), np.float32), 4096
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        part = slice(*np.searchsorted(token, (low, low + width)))
        has = np.zeros((rows, width), np.float32)
        has[owner[part], token[part] - low] = 1
        shared += has @ has.T
    linked = 100 * shared >= SIMILARITY_PERCENT * (size[:, None] + size[None] - shared)
    group, links = block["component"].to_numpy().copy(), []
    for row in range(rows):
        others = np.flatnonzero(linked[row] & (group != group[row]))
        if len(others):
            joined, first = np.unique(group[others], return_index=True)
            links += [(row, other) for other in others[first].tolist()]
            group[np.isin(group, joined)] = group[row]
    node, ends = block["node"].to_numpy(), np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": node[ends[:, 0]], "b": node[ends[:, 1]]})


def _remaining_links(buckets: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within buckets that have members without a link to the first one."""
    linked = links.select(F.col("a").alias("low"), F.col("b").alias("node"), F.lit(True).alias("linked"))
    labelled = (buckets.filter("members > 2").join(linked, ["low", "node"], "left")
                .withColumn("component", F.when(F.col("linked"), F.col("low")).otherwise(F.col("node")))
                .withColumn("stray", F.col("component") != F.col("low")))

    def blocks(chosen: Column) -> Column:
        members, shingles = F.count_if(chosen), F.sum(F.when(chosen, F.col("n_shingles")))
        return F.greatest(F.ceil(members / BLOCK), F.ceil(shingles / BLOCK_SHINGLES))

    mixed = (labelled.groupBy("bucket").agg(blocks(F.col("stray")).alias("strays"), blocks(~F.col("stray")).alias("rest"))
             .filter("strays > 0"))
    # Strays have the first block numbers. Members linked to the first one need no comparison with each other.
    hashed = F.xxhash64("node")
    own = F.when(F.col("stray"), F.pmod(hashed, "strays")).otherwise(F.col("strays") + F.pmod(hashed, "rest"))
    met = F.when(F.col("stray"), F.col("strays") + F.col("rest")).otherwise(F.col("strays"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), met - 1), lambda n: n != own)
    placed = (labelled.join(stored(mixed, "near-mixed"), "bucket")
              .select("bucket", "node", "component", own.alias("own"), F.explode(others).alias("other"))
              .select("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                      "node", "component"))
    return (placed.join(sets.select("node", "shingles"), "node").groupBy("bucket", "one", "two")
            .applyInArrow(_joining_links, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``key_a, key_b, doc_id, n_shingles, component_id``: one row per row of ``docs``.

    Words end at ASCII white space, with A-Z lower-cased. ``component_id`` is
    the smallest ``doc_id`` that can be reached over links, the own one
    included. Documents without words have no shingles and no links. Rows that
    repeat id and text are linked like other copies. NULL ids are passed over
    when the smallest id is chosen. Other columns are ignored.
    """
    sketched = stored(sketches(docs, size).withColumn("node", F.monotonically_increasing_id()), "near-sketches")
    classes = (sketched.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
               .agg(F.min(F.struct("node", "key_a", "key_b")).alias("one"), F.min("doc_id").alias("smallest"))
               .select("set_a", "set_b", "n_shingles", "one.*", "smallest"))

    ends = sketched.join(classes.select("node"), "node", "left_semi").select(
        "node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = stored(ends.groupBy("bucket").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("members"))
                    .filter("members > 1"), "near-shared")
    buckets = stored(ends.join(shared, "bucket"), "near-buckets")
    members = buckets.select("node").distinct().join(
        classes.select("node", "key_a", "key_b", "n_shingles"), "node")
    sets = stored(_full_sets(docs, members, size), "near-sets")

    pairs = buckets.filter("node <> low").select(F.col("low").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets), "near-links")
    groups = connected_components(links.unionByName(_remaining_links(buckets, links, sets)))

    placed = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = placed.join(smallest, "component").select("set_a", "set_b", "n_shingles", "component_id")
    return (sketched.join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("key_a", "key_b", "doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document among near copies; the smallest id of a group stays."""
    return near_duplicate_groups(documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near copies, all columns kept; texts without words stay."""
    groups = near_duplicate_groups(docs, size)
    dropped = (groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
               .select(F.col("key_a").alias("_a"), F.col("key_b").alias("_b")).distinct())
    return docs.join(dropped, (F.xxhash64(docs["doc_id"], docs["text"]) == dropped["_a"])
                     & (F.hash(docs["text"], docs["doc_id"]) == dropped["_b"]), "left_anti")
