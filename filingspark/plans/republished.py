"""A stored claims ledger that follows the portal: archives that are new or changed replace their lines.

Each publication stores the lines of its changed archives only, with a digest
of every changed archive. Of each archive, the newest stored lines count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.functions import is_claims
from filingspark.sources import members
from filingspark.streaming.commits import CommittedBatches

ARCHIVES = T.StructType().add("archive_name", "string").add("digest", "string")
LINES = (T.StructType().add("path", "string").add("line_no", "long").add("REG_ANS", "string")
         .add("DESCRICAO", "string").add("VL_SALDO_FINAL", "string"))
STREAM = "publications"
_ARCHIVE, _BATCH = T.StructField("archive_name", T.StringType()), T.StructField("batch", T.StringType())


def archive_digests(files: DataFrame) -> DataFrame:
    """``archive_name, digest``: equal if an archive's members have the same paths and contents."""
    member = F.struct("path", F.sha2("content", 256).alias("sha"))
    return (files.select("archive_name", member.alias("member")).groupBy("archive_name")
            .agg(F.sha2(F.to_json(F.array_sort(F.collect_list("member"))), 256).alias("digest")))


def _newest_archives(table: CommittedBatches) -> DataFrame:
    """``archive_name, digest, batch, publicacao`` of the newest stored lines of each archive."""
    stored = table.read("archives", ARCHIVES, [_BATCH]).join(table.committed().select("batch", "batch_id"), "batch")
    newest = F.max_by(F.struct("digest", "batch", "batch_id"), "batch_id").alias("newest")
    return stored.groupBy("archive_name").agg(newest).select(
        "archive_name", "newest.digest", "newest.batch", F.col("newest.batch_id").cast("int").alias("publicacao"))


def refresh_ledger(table: CommittedBatches, files: DataFrame) -> DataFrame:
    """Bring the stored ledger up to date with the members that the portal has now; return it.

    Only archives that differ from what is stored are parsed and written. A
    publication without differences writes nothing. Archives that the portal
    has withdrawn stay.
    """
    known = _newest_archives(table).select("archive_name", "digest")
    changed = archive_digests(files).join(known, ["archive_name", "digest"], "left_anti").persist()
    if not changed.isEmpty():
        fields = ["REG_ANS", "DESCRICAO", "VL_SALDO_FINAL"]
        lines = members.bind_fields(members.member_lines(files.join(changed, "archive_name", "left_semi")), fields)
        claims = lines.filter(F.array_contains("columns", "DESCRICAO") & is_claims("DESCRICAO"))
        number = table.committed().count() + 1
        table.write(STREAM, number, {"lines": claims.select("archive_name", *LINES.names), "archives": changed},
                    {"lines": ["archive_name"]})
    changed.unpersist()
    return read_ledger(table)


def read_ledger(table: CommittedBatches) -> DataFrame:
    """The stored lines that count, each with the publication it was loaded from."""
    newest = _newest_archives(table).select("archive_name", "batch", "publicacao")
    return (table.read("lines", LINES, [_ARCHIVE, _BATCH]).join(newest, ["archive_name", "batch"])
            .select("path", "archive_name", "line_no", "REG_ANS", "DESCRICAO", "VL_SALDO_FINAL", "publicacao"))


def refresh_republished_archives(spark: SparkSession, publications: list[DataFrame], target: str) -> DataFrame:
    """Load the portal's members as they stood at each publication, one after the other."""
    table = CommittedBatches(spark, target)
    for files in publications:
        refresh_ledger(table, files)
    return read_ledger(table)
