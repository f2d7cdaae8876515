"""Quarterly ZIP archives to member rows.

An archive arrives as bytes: from ``spark.read.format("binaryFile")`` over a
folder of ``.zip`` files, or from :func:`filingspark.plans.discovery.fetch_urls`.
Each archive is one row, so unpacking is spread over tasks archive by
archive; every member becomes its own row in the same layout as the
``filing_files`` table (``path, archive_name, member_name, modified, length,
content``), ready for :mod:`filingspark.sources.members`.

ZIP is a Python codec here (Spark has none), so unpacking runs in
``mapInArrow`` tasks. A task holds one archive and one member at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("archive_name", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _unpack(batches):
    import datetime as dt
    import io
    import zipfile

    import pyarrow as pa

    schema = pa.schema([("path", pa.string()), ("archive_name", pa.string()),
                        ("member_name", pa.string()), ("modified", pa.timestamp("us", tz="UTC")),
                        ("length", pa.int64()), ("content", pa.binary())])
    for batch in batches:
        for location, data in zip(batch.column("location").to_pylist(),
                                  batch.column("content").to_pylist()):
            if data is None:
                continue
            archive_name = location.rstrip("/").rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(data)) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    body = archive.read(info)
                    stamp = dt.datetime(*info.date_time, tzinfo=dt.timezone.utc)
                    yield pa.RecordBatch.from_pylist([{
                        "path": f"{location}!/{info.filename}", "archive_name": archive_name,
                        "member_name": info.filename, "modified": stamp,
                        "length": len(body), "content": body}], schema=schema)


def unpack_archives(archives: DataFrame, location: str = "path",
                    content: str = "content") -> DataFrame:
    """One row per member of every archive row (``location`` names the archive's path or URL).

    Archives are spread over tasks by their location first, so large
    archives do not queue behind each other in one task.
    """
    from filingspark.session import ship_package

    ship_package(archives.sparkSession)
    rows = (archives.select(F.col(location).alias("location"), F.col(content).alias("content"))
            .filter(F.col("content").isNotNull()))
    parts = archives.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parts, "location").mapInArrow(_unpack, MEMBER_SCHEMA)


def read_archives(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Members of the ZIP archives in ``folder`` (read with the ``binaryFile`` source)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path", "content"))
    return unpack_archives(files)
