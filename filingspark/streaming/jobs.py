"""Incremental ingestion with Structured Streaming.

Each job reads a folder of Parquet files as a file stream (new files are
picked up as they land; the checkpoint records which files were consumed),
so a stop and restart resumes where it left off. Jobs run with an
``availableNow`` trigger: they process everything that has landed, in as
many micro-batches as the source options allow, and stop.

* ``ingest_account_lines``: deduplicated ledger table; a repeat is never
  written twice, however late it arrives.
* ``claims_totals``: running claims totals per archive and registration.
* ``parse_filing_members``: ledger rows from filing members, each member
  path parsed once.
* ``load_expense_files``: typed fact rows and a quarantine of bad rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.functions import MONEY_SUM, is_claims, normalize_registration, parse_amount
from filingspark.plans.ledger import LEDGER_COLUMNS, dedupe_account_lines
from filingspark.sources import members, tables
from filingspark.streaming.commits import CommittedBatches, is_directory, stream_id

TOTALS_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("registro", T.StringType()),
    T.StructField("total", T.DecimalType(25, 2)),
    T.StructField("n_linhas", T.LongType()),
    T.StructField("ultima_chegada", T.TimestampType()),
])


def read_stream(spark: SparkSession, path: str, max_files: int | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """File stream over the Parquet files at ``path`` (a folder, or one file)."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def finish(query) -> None:
    """Wait until a query has read all that has landed; raise what stopped it, if anything did."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------------------
# Deduplicated ledger
# ---------------------------------------------------------------------------

def ingest_account_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Append new distinct ledger lines to ``target``; return the ledger table.

    Each micro-batch is deduplicated, then anti-joined (NULL-safe, all ten
    columns) with the committed lines of the archives and members it touches.
    The table is partitioned by archive and each batch is written sorted by
    member and line, so the filter on the batch's archives prunes partitions
    and the filter on its members lets the Parquet reader skip row groups.
    Only the batch's distinct archive names and its first and last member name
    reach the driver; the filters only prune reads, the anti-join decides what
    is new. A batch that was committed before a stop is not written again.
    """
    table = CommittedBatches(spark, target)
    schema = spark.read.parquet(source).select(*LEDGER_COLUMNS).schema
    archive = [T.StructField("archive_name", T.StringType())]
    row_schema = T.StructType([f for f in schema.fields if f.name != "archive_name"])

    def existing() -> DataFrame:
        return table.read("lines", row_schema, archive).select(*LEDGER_COLUMNS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        if table.has(stream, batch_id):
            return
        fresh = dedupe_account_lines(batch).persist()
        archives = [r.archive_name for r in fresh.select("archive_name").distinct().collect()]
        first, last = fresh.agg(F.min("member_name"), F.max("member_name")).first()
        seen = existing().filter(
            (F.col("archive_name").isin([a for a in archives if a is not None])
             | (F.col("archive_name").isNull() if None in archives else F.lit(False)))
            & (F.col("member_name").between(first, last) | F.col("member_name").isNull()))
        cond = [fresh[c].eqNullSafe(seen[c]) for c in LEDGER_COLUMNS]
        keys = ["archive_name", "member_name", "line_no"]
        new = (fresh.join(seen, cond, "left_anti")
               .repartitionByRange(*keys).sortWithinPartitions(*keys))
        table.write(stream, batch_id, {"lines": new}, {"lines": ["archive_name"]})
        fresh.unpersist()

    query = (read_stream(spark, source, max_files, schema).writeStream
             .foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finish(query)
    return existing()


# ---------------------------------------------------------------------------
# Running claims totals
# ---------------------------------------------------------------------------

def claims_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Claims totals per archive and registration, kept in streaming state.

    There is no watermark: a restatement that lands months after its archive
    still updates that archive's totals. State holds one row per (archive,
    registration), which grows with filers, not with lines. Every batch
    writes the totals that it changed; the last one of each key counts.
    """
    table = CommittedBatches(spark, target)
    lines = read_stream(spark, source, max_files)
    totals = (lines.filter(is_claims("descricao"))
              .select("archive_name", normalize_registration("reg_ans").alias("registro"),
                      parse_amount("vl_saldo_final").alias("valor"), "received_at")
              .filter(F.col("registro").isNotNull())
              .groupBy("archive_name", "registro")
              .agg(F.sum("valor").cast(MONEY_SUM).alias("total"),
                   F.count(F.lit(1)).alias("n_linhas"),
                   F.max("received_at").alias("ultima_chegada")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        if not table.has(stream, batch_id):
            table.write(stream, batch_id, {"totals": batch})

    query = (totals.writeStream.outputMode("update").foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finish(query)
    return latest_totals(table)


def latest_totals(table: CommittedBatches) -> DataFrame:
    """Each key's totals as the newest committed batch that changed them wrote them."""
    keys = ["archive_name", "registro"]
    values = [f.name for f in TOTALS_SCHEMA if f.name not in keys]
    rows = table.read("totals", TOTALS_SCHEMA, [T.StructField("batch", T.StringType())])
    newest = F.max_by(F.struct(*values), F.struct("committed_at", "batch_id")).alias("newest")
    return (rows.join(table.committed(), "batch").groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"newest.{v}") for v in values]))


# ---------------------------------------------------------------------------
# Filing members
# ---------------------------------------------------------------------------

def parse_filing_members(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Ledger rows of every CSV member as member files land; each path parsed once.

    ``dropDuplicates`` on the member path keeps one state row per path, so a
    member landing again is skipped. The Parquet file sink commits each batch
    exactly once through its own log.
    """
    files = read_stream(spark, source, max_files).dropDuplicates(["path"])
    rows = members.scan_filing_members(files)
    query = (rows.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    finish(query)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Expense load files
# ---------------------------------------------------------------------------

def load_expense_files(spark: SparkSession, source: str, operators: DataFrame, target: str,
                       checkpoint: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed fact rows and quarantined rows of load files, each input row handled once.

    Returns ``(facts, quarantine)`` as committed so far.
    """
    from filingspark.plans import warehouse

    table = CommittedBatches(spark, target)
    keys = operators.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        if table.has(stream, batch_id):
            return
        classified = warehouse.classified_loads(batch, keys).cache()
        valid = classified.filter(F.col("rule").isNull()).select(
            "load_file", "line_no", "cnpj", F.col("_ano").alias("ano"),
            F.col("_tri").alias("trimestre"), F.col("_valor").alias("valor_despesas"))
        bad = classified.filter(F.col("rule").isNotNull()).select(
            "load_file", "line_no", "cnpj", "ano", "trimestre", "valor_despesas", "rule")
        table.write(stream, batch_id, {"facts": valid, "quarantine": bad})
        classified.unpersist()

    query = (read_stream(spark, source, max_files).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finish(query)
    return committed_loads(table)


FACT_LOAD_SCHEMA = T.StructType([
    T.StructField("load_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("cnpj", T.StringType()), T.StructField("ano", T.IntegerType()),
    T.StructField("trimestre", T.IntegerType()),
    T.StructField("valor_despesas", T.DecimalType(15, 2)),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("load_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("cnpj", T.StringType()), T.StructField("ano", T.StringType()),
    T.StructField("trimestre", T.StringType()), T.StructField("valor_despesas", T.StringType()),
    T.StructField("rule", T.StringType()),
])


def committed_loads(table: CommittedBatches) -> tuple[DataFrame, DataFrame]:
    return table.read("facts", FACT_LOAD_SCHEMA), table.read("quarantine", QUARANTINE_SCHEMA)


# ---------------------------------------------------------------------------
# Jobs over the stored tables (one pass over everything that has landed)
# ---------------------------------------------------------------------------

def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    from filingspark.session import run_dir

    out = run_dir(spark, job)
    return f"{out}/table", f"{out}/checkpoint"


def stream_ingest_account_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _folders(spark, "stream_ingest_account_lines")
    return ingest_account_lines(spark, tables.table_path(data_dir, tables.ACCOUNT_LINES), target, ckpt)


def stream_claims_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _folders(spark, "stream_claims_totals")
    return claims_totals(spark, tables.table_path(data_dir, tables.ACCOUNT_LINES), target, ckpt)


def stream_filing_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _folders(spark, "stream_filing_members")
    return parse_filing_members(spark, tables.table_path(data_dir, tables.FILING_FILES), target, ckpt)


def stream_load_expense_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _folders(spark, "stream_load_expense_files")
    facts, _ = load_expense_files(spark, tables.table_path(data_dir, tables.EXPENSE_LOADS),
                                  tables.plan_operators(spark, data_dir), target, ckpt)
    return facts


# Reference statement of the final totals (DuckDB, tables as views).
STREAM_CLAIMS_TOTALS_SQL = """
SELECT archive_name, trim(regexp_replace(reg_ans, '\\.0$', '')) AS registro,
       sum(CASE WHEN vl_saldo_final IS NULL THEN NULL ELSE coalesce(
         CASE WHEN regexp_full_match(translate(trim(vl_saldo_final), ',.', '.'),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN try_cast(translate(trim(vl_saldo_final), ',.', '.') AS DECIMAL(15,2)) END,
         0::DECIMAL(15,2)) END) AS total,
       count(*) AS n_linhas, max(received_at) AS ultima_chegada
FROM account_lines
WHERE (upper(descricao) LIKE '%EVENTOS%' OR upper(descricao) LIKE '%SINISTROS%')
  AND trim(regexp_replace(reg_ans, '\\.0$', '')) IS NOT NULL
GROUP BY 1, 2
"""
