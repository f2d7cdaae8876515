"""How quality filters interact: what each one removes in every order in which they could run.

Filters are judged once per document. What fails is kept in posting lists, as
search engines keep words: for each part of the corpus and each range of
document ids, one sorted list per filter. How many documents a filter removes
behind some others follows from these lists alone, by merges that gallop
through the longer list. Ranges don't overlap, so their sizes add up, and no
text is read again for another order or another question.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm.frames import documents, stored
from filingspark.session import ship_package

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 200
#: In percent: fewest distinct words of all words, most capitals of all characters.
LEAST_DISTINCT, MOST_CAPITALS = 50, 3
SYMBOLS = "[#$%&*|]"
FILTERS = "ABCDE"
MARKS = ["good", "toxic"]


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id, part, A, B, C, D, E``: which filters each document fails; one row per input row.

    A: too few words. B: too few of them distinct. C: too many capitals. D: has
    symbols of code or tables. E: the text of a smaller ``doc_id`` again, in
    any part. ``part`` is the language, empty if NULL; a NULL text is empty; a
    row without id never fails E, and rows that repeat id and text don't
    either. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                       F.split(text, SPACE).alias("words"))
    # White space at either end leaves an empty word there.
    ends = sum((F.element_at("words", n) == "").cast("int") for n in (1, -1))
    edges = F.when(F.size("words") == 1, F.least(ends, F.lit(1))).otherwise(ends)
    distinct = F.size(F.array_distinct("words")) - F.least(ends, F.lit(1))
    rows = rows.select("doc_id", "part", "text", (F.size("words") - edges).alias("n"), distinct.alias("distinct"))
    judged = stored(rows.select(
        "doc_id", "part", (F.col("n") < LEAST_WORDS).alias("A"), (F.col("distinct") * 100 < F.col("n") * LEAST_DISTINCT).alias("B"),
        (F.regexp_count("text", F.lit("[A-Z]")) * 100 > F.length("text") * MOST_CAPITALS).alias("C"),
        F.col("text").rlike(SYMBOLS).alias("D"), F.unhex(F.sha2("text", 256)).alias("digest")), "judged-documents")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    # Rows meet under id and digest together, so a large group of copies is spread like other rows.
    same = (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    return judged.join(first, same, "left").select(
        "doc_id", "part", *"ABCD", (F.col("first_id").isNull() & F.col("doc_id").isNotNull()).alias("E"))


def posting_lists(rows: DataFrame, lists: list[str]) -> DataFrame:
    """``part, ids`` and a list for each boolean column in ``lists``: one row per part and range of ids.

    ``ids`` holds the sorted ids of a range of some thousand documents; the lists hold the
    places in ``ids`` at which the column is true, so rows that repeat an id stay apart.
    """
    ship_package(rows.sparkSession)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.asarray(batch.column("part").dictionary_encode().indices)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low < high:
                    run = batch.slice(low, high - low)
                    yield pa.record_batch(
                        {"part": run.column("part").slice(0, 1),
                         "ids": pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()), run.column("doc_id"))}
                        | {name: pa.array([np.flatnonzero(run.column(name).to_numpy(zero_copy_only=False))],
                                          pa.list_(pa.int32())) for name in lists})

    columns = rows.select("part", "doc_id", *lists).sortWithinPartitions("part", "doc_id")
    return columns.mapInArrow(index, f"part string, ids array<{kind}>, " + ", ".join(f"`{n}` array<int>" for n in lists))


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """What ``ids`` has and ``others`` lacks, both sorted: the shorter list's entries are sought in the longer one."""
    if not len(ids) or not len(others):
        return ids
    if len(ids) <= len(others):
        at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
        return ids[others[at] != ids]
    at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
    return np.delete(ids, at[ids[at] == others])


def removals(lists: dict[str, np.ndarray], filters: str) -> dict[tuple[str, str], np.ndarray]:
    """For each filter and each set of others: what fails it and none of the set. Sets are written in order."""
    found = {}
    for name in filters:
        left = {"": lists[name]}
        for other in filters.replace(name, ""):
            left |= {earlier + other: without(ids, lists[other]) for earlier, ids in left.items()}
        found |= {(name, earlier): ids for earlier, ids in left.items()}
    return found


def set_sizes(postings: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """``part, filter, earlier, n`` and a count for each of ``marks``.

    ``n`` is how many documents ``filter`` removes where the filters in
    ``earlier`` ran before it. Without a filter, it is how many fail any of
    ``earlier``; with NULL for both, how many documents the part has.
    """
    ship_package(postings.sparkSession)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lists = {name: batch.column(name)[row].values.to_numpy() for name in [*filters, *marks]}
                removed = removals(lists, filters)
                found = [(name, earlier, len(ids), *(len(ids) - len(without(ids, lists[m])) for m in marks))
                         for (name, earlier), ids in removed.items()]
                union = {"": 0}
                for name in filters:
                    union |= {earlier + name: n + len(removed[name, earlier]) for earlier, n in union.items()}
                none = [0] * len(marks)
                found += [("", earlier, n, *none) for earlier, n in union.items()]
                found.append((None, None, len(batch.column("ids")[row]), *none))
                columns = dict(zip(["filter", "earlier", "n", *marks], map(pa.array, zip(*found))))
                yield pa.record_batch({"part": pa.array([batch.column("part")[row].as_py()] * len(found), pa.string())} | columns)

    counted = postings.mapInArrow(
        sizes, "part string, filter string, earlier string, n long, " + ", ".join(f"`{m}` long" for m in marks))
    return counted.groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in ["n", *marks]])


def all_orders(sizes: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from :func:`set_sizes` with the marks good and toxic.

    ``kept`` counts documents left after the step, ``removed`` those that its
    filter takes out, ``redundant`` those that fail it but are gone already,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the marked ones among the removed. ``shapley`` is the sum of
    ``removed`` over all orders, at whatever step the filter stands.
    """
    key = F.concat_ws("|", F.coalesce("filter", F.lit("all")), "earlier")
    tables = sizes.groupBy("part").agg(F.map_from_entries(
        F.collect_list(F.struct(key, F.struct("n", *MARKS)))).alias("sizes"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = (tables.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))))
    name = F.expr("substring(filter_order, step, 1)")

    def among(first: str, names: str) -> Column:
        """Those of the first filters in this order, written as in the keys."""
        return F.concat(*[F.when(F.expr(f"instr(substring(filter_order, 1, {first}), '{f}') > 0"), f).otherwise("")
                          for f in names])

    def size(filter_name: Column, earlier: Column) -> Column:
        return F.col("sizes")[F.concat_ws("|", filter_name, earlier)]

    removed = size(name, among("step - 1", filters))
    rows = steps.select(
        "part", "filter_order", "step", name.alias("name"),
        (F.col("sizes")["all"]["n"] - size(F.lit(""), among("step", filters))["n"]).alias("kept"),
        removed["n"].alias("removed"), (size(name, F.lit(""))["n"] - removed["n"]).alias("redundant"),
        size(name, F.replace(F.lit(filters), name, F.lit("")))["n"].alias("unique_fails"),
        removed["good"].alias("good_lost"), removed["toxic"].alias("toxic_lost"))
    shapley = rows.groupBy(F.col("part").alias("p"), F.col("name").alias("f")).agg(F.sum("removed").alias("shapley"))
    return rows.join(shapley, (F.col("part") == F.col("p")) & (F.col("name") == F.col("f"))).drop("p", "f", "name")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of the five filters of :func:`judge` on ``docs`` in all orders; see :func:`all_orders`.

    A document is good or toxic if ``labels`` has a row for its id with ``quality`` or ``toxic`` 1.
    """
    marked = (labels.groupBy(F.col("doc_id").alias("labelled"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    rows = judge(docs).join(marked, F.col("doc_id") == F.col("labelled"), "left")
    rows = rows.select("doc_id", "part", *FILTERS, *[F.coalesce(m, F.lit(False)).alias(m) for m in MARKS])
    postings = stored(posting_lists(rows, [*FILTERS, *MARKS]), "filter-postings")
    return all_orders(set_sizes(postings, FILTERS, MARKS), FILTERS)


def filter_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from the documents of each language, in every order."""
    return audit(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
