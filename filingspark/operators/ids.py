"""Gapless ascending surrogate ids in a stated order, computed in parallel.

A window ``row_number()`` without a partition would send every row to one
task. Instead the rows are range-partitioned and sorted by the order,
checkpointed (so the partitioning is fixed and survives a lost executor),
counted per partition, and each row's id is its partition's offset plus its
position inside the partition. Only one count per partition reaches a
broadcast, so the broadcast is bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.session import checkpoint_root


def assign_ids(df: DataFrame, order: list[Column | str], start: int | Column = 1,
               id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order`` (ties in any order)."""
    checkpoint_root(df.sparkSession)
    cols = df.columns
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    first = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part")
            .select((first.cast("long") + F.col("_offset") + F.col("_pos")).alias(id_col), *cols))
