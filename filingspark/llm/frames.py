"""DataFrame helpers shared by the text operators: document keys, stored tables, membership bits."""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.session import run_dir, ship_package

FILTER_BITS = 26


def with_document_key(docs: DataFrame) -> DataFrame:
    """``key_a, key_b, doc_id, text``: 96 bits taken from the row's id and text, never NULL.

    The key depends on nothing but the row, so separate reads of a table agree
    on it, also after executors were lost. Repeated rows share it.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("key_a"),
                       F.hash("text", "doc_id").alias("key_b"), "doc_id", "text")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: short lineage, computed once."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership_bits(df: DataFrame, column: str) -> Broadcast:
    """A bit set that holds every value of a hash column, of 8 MB whatever the input's size.

    Tasks use it to leave out rows that cannot find a partner in a later join.
    It has false positives (more, the more values it holds) but never drops a
    value that is in ``column``, so the join decides and results don't depend on it.
    """
    ship_package(df.sparkSession)
    slot = F.shiftrightunsigned(F.col(column), 64 - FILTER_BITS)
    words = (df.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("bits"))
             .toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def in_bits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the set made by :func:`membership_bits`."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
