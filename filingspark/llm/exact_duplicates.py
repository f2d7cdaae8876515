"""Exact deduplication that no group of copies can overload.

Texts are compared in full at every step; digests only decide where rows meet.

1. Each task merges the copies among its own rows.
2. What is left of a text is merged in ``SALTS`` groups, told apart by the
   task it came from, so the copies of one text are spread over many tasks.
3. The at most ``SALTS`` winners of a text are merged into one.

After that every row looks up its group by the SHA-256 digest of its text. A
digest that stood for two different texts would stop the job with an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm.frames import documents, stored

SALTS = 32
# White space that is not already one plain space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def even_spaces(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def copy_groups(docs: DataFrame) -> DataFrame:
    """``text_sha256, keep_id, group_size``: one row per distinct text."""
    text = even_spaces(F.col("text"))
    salt = F.pmod(F.spark_partition_id(), F.lit(SALTS))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("text_sha256"), salt.alias("salt"))
    salted = (rows.groupBy("text_sha256", "salt", "text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    merged = (salted.groupBy("text_sha256", "text")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    two_texts = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("one digest stands for two texts")))
    return (merged.groupBy("text_sha256")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                 two_texts.cast("string").alias("error"))
            .filter(F.col("error").isNull()).drop("error"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, text_sha256, keep_id, group_size, copy, kept``.

    Of equal texts the smallest ``doc_id`` is kept (NULL ids only if there is
    no other). Rows that repeat both id and text are numbered by ``copy`` from
    1, and only the first can be kept, so exactly one row of a group stays. A
    NULL text counts as empty. Other columns are ignored.
    """
    digest = F.sha2(even_spaces(F.col("text")), 256)
    rows = (docs.select("doc_id", digest.alias("text_sha256")).groupBy("doc_id", "text_sha256")
            .agg(F.count(F.lit(1)).alias("n")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    # A stored table lets adaptive execution split the rows of a large group in this join.
    return (rows.join(stored(copy_groups(docs), "copy-groups"), "text_sha256")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("n")
            .withColumn("kept", kept))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, all columns kept.

    Rows meet under id and digest together, so a large group of copies is
    spread like other rows.
    """
    digest = F.sha2(even_spaces(F.col("text")), 256)
    rows = (docs.select(F.col("doc_id").alias("_row_id"), digest.alias("_row_sha")).groupBy("_row_id", "_row_sha")
            .agg(F.count(F.lit(1)).alias("_rows")))
    groups = copy_groups(docs).select(F.col("keep_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    kept = stored(groups.join(rows, F.col("_id").eqNullSafe(F.col("_row_id")) & (F.col("_sha") == F.col("_row_sha")))
                  .select("_id", "_sha", "_rows"), "copies-kept")
    # A document's own columns stay inside one, so their names can't clash.
    sha = F.sha2(even_spaces(F.col("document.text")), 256)
    found = docs.select(F.struct("*").alias("document")).join(
        kept, F.col("document.doc_id").eqNullSafe(F.col("_id")) & (sha == F.col("_sha")))
    once = found.filter("_rows = 1")
    repeated = found.filter("_rows > 1").dropDuplicates(["_id", "_sha"])
    return once.unionByName(repeated).select("document.*")


def copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another, and which one of each group stays."""
    return mark_copies(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
