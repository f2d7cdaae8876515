"""ZIP sink: the CSV that :func:`write_csv_bom` writes, packed in one archive per partition.

Spark has no ZIP codec. Spark itself formats the lines, with the options of
the CSV writer, so an archive holds the same bytes as the CSV part. Each task
streams its partition into the target folder under a hidden temporary name,
through the file system that the folder's URI names, and returns one small row.
The driver renames the archives of the successful attempts, so a retried or
speculative attempt never leaves a visible duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.session import local_path, ship_package
from filingspark.sources.csv import BOM, TEXT_OPTIONS, plain_numbers


def _archive_writer(folder: str, member: str, header: str):
    def write(batches):
        import uuid
        import zipfile

        import pyarrow as pa
        from pyarrow import fs
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        temporary, rows = f"_tmp-{part:05d}-{uuid.uuid4().hex}.zip", 0
        with store.open_output_stream(f"{path}/{temporary}") as sink, \
                zipfile.ZipFile(sink, "w", zipfile.ZIP_DEFLATED, allowZip64=True) as archive, \
                archive.open(member, "w", force_zip64=True) as out:
            out.write(f"{header}\n".encode())
            for batch in batches:
                out.write("".join(f"{line}\n" for line in batch.column(0).to_pylist()).encode())
                rows += batch.num_rows
        yield pa.RecordBatch.from_pylist(
            [{"temporary": temporary, "final": f"part-{part:05d}.zip", "rows": rows}])
    return write


def write_zip_csv(df: DataFrame, path: str, member: str) -> int:
    """Write ``df`` as ZIP archives of ``;`` UTF-8 CSV with a byte-order mark, in row order.

    ``path`` must hold no archives yet; each partition becomes
    ``part-NNNNN.zip`` with one CSV member named ``member``. It may be a plain
    path or a URI that both Hadoop and Arrow know (``file``, ``hdfs``, ``s3a``).
    Returns the number of rows written.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(folder) and any(f.getPath().getName().endswith(".zip") for f in store.listStatus(folder)):
        raise FileExistsError(f"{path} already holds archives")
    ship_package(spark)
    out = plain_numbers(df)
    names = F.struct(*[F.lit(c).alias(f"c{n}") for n, c in enumerate(out.columns)])
    header = BOM + spark.range(1).select(F.to_csv(names, TEXT_OPTIONS)).first()[0]
    # Arrow calls the S3 scheme by its own name and takes local folders as plain paths.
    target = local_path(path).replace("s3a://", "s3://", 1)
    parts = (out.select(F.to_csv(F.struct(*out.columns), TEXT_OPTIONS).alias("line"))
             .mapInArrow(_archive_writer(target, member, header), "temporary string, final string, rows long")
             .collect())
    for p in parts:
        if not store.rename(jvm.org.apache.hadoop.fs.Path(folder, p.temporary),
                            jvm.org.apache.hadoop.fs.Path(folder, p.final)):
            raise OSError(f"cannot rename {p.temporary} to {p.final} in {path}")
    return sum(p.rows for p in parts)
