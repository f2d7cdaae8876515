"""Tables written batch by batch, visible only once a batch is committed.

A micro-batch can run again after a restart (its output written, its
progress not yet saved). Each run of a batch writes its rows to a fresh
folder ``data/<name>/batch=<tag>``; the batch becomes visible when its row is
appended to the commit log. The log knows a batch by the stream's id and the
batch id, so streams with checkpoints of their own can feed one table. A batch
that is in the log is never written again. Rows of an interrupted run are
never read, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = "stream string, batch_id bigint, batch string, committed_at timestamp"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream and keeps in its checkpoint folder."""
    text = spark.read.text(f"{checkpoint.rstrip('/')}/metadata")
    return text.select(F.get_json_object("value", "$.id")).first()[0]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class CommittedBatches:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"

    def has(self, stream: str, batch_id: int) -> bool:
        """Whether the batch is committed, so that running it again must change nothing."""
        return not self.committed().filter(
            (F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty()

    def write(self, stream: str, batch_id: int, outputs: dict[str, DataFrame],
              partition_by: dict[str, list[str]] | None = None) -> str:
        tag = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        for name, df in outputs.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{self.path}/data/{name}/batch={tag}")
        (self.spark.range(1).select(F.lit(stream).alias("stream"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                                    F.lit(tag).alias("batch"), F.current_timestamp().alias("committed_at"))
         .write.mode("append").parquet(self.log_path))
        return tag

    def committed(self) -> DataFrame:
        """One row per committed batch."""
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def read(self, name: str, schema: T.StructType,
             partition_columns: list[T.StructField] | None = None) -> DataFrame:
        """Committed rows of output ``name`` with the given row schema."""
        folder = f"{self.path}/data/{name}"
        visible = T.StructType(list(schema.fields) + list(partition_columns or []))
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], visible)
        full = T.StructType([f for f in visible.fields if f.name != "batch"]
                            + [T.StructField("batch", T.StringType())])
        rows = self.spark.read.schema(full).option("basePath", folder).parquet(folder)
        return rows.join(self.committed().select("batch"), "batch", "left_semi").select(*visible.fieldNames())
