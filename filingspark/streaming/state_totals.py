"""Claims totals per state and quarter, kept current by signed changes as ledger lines arrive.

What a later archive says of an account's quarter replaces what earlier ones
said. Each batch therefore works out, for the accounts and quarters that it
touches only, what counted before and what counts now, and adds the difference
to the stored totals. The order in which archives arrive doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.functions import (MONEY_SUM, archive_quarter, archive_year, is_archive_name, is_claims,
                                   normalize_registration, parse_amount, period_key, reference_date)
from filingspark.plans.accounts import CODE
from filingspark.sources import tables
from filingspark.streaming.commits import CommittedBatches, stream_id
from filingspark.streaming.jobs import finish, read_stream

ACCOUNT = ["registro", CODE, "periodo"]
LINES = "member_name string, line_no long, registro string, cd_conta_contabil string, arquivo int, valor decimal(15,2)"
TOTALS = "uf string, periodo int, total decimal(25,2), n_registros long"


def claims_balances(ledger: DataFrame) -> DataFrame:
    """Claims lines with the quarter they speak of (``periodo``) and that of their archive (``arquivo``)."""
    day = reference_date("data")
    return (ledger.filter(is_claims("descricao") & F.col("reg_ans").isNotNull() & F.col(CODE).isNotNull()
                          & is_archive_name("archive_name") & day.isNotNull())
            .select("member_name", "line_no", normalize_registration("reg_ans").alias("registro"), CODE,
                    period_key(archive_year("archive_name"), archive_quarter("archive_name")).alias("arquivo"),
                    F.coalesce(parse_amount("vl_saldo_final"), F.lit(0)).cast("decimal(15,2)").alias("valor"),
                    period_key(F.year(day), F.quarter(day)).alias("periodo"))
            .distinct())


def counted(lines: DataFrame) -> DataFrame:
    """What counts of each account and quarter: the sum of its lines in the latest archive."""
    sums = lines.groupBy(*ACCOUNT, "arquivo").agg(F.sum("valor").alias("valor"))
    return sums.groupBy(*ACCOUNT).agg(F.max_by("valor", "arquivo").alias("valor"))


def changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``registro, periodo, total, n_registros``: what ``new`` lines add to the totals or take back.

    ``stored`` has all lines that came before of the quarters in ``new``.
    """
    touched = new.select(*ACCOUNT).distinct()
    before = stored.join(touched, ACCOUNT, "left_semi")
    after = counted(before.unionByName(new))
    difference = (after.unionByName(counted(before).withColumn("valor", -F.col("valor")))
                  .groupBy("registro", "periodo").agg(F.sum("valor").alias("total")))
    known = stored.select("registro", "periodo").distinct().withColumn("known", F.lit(1))
    return (difference.join(known, ["registro", "periodo"], "left")
            .select("registro", "periodo", "total", F.when(F.col("known").isNull(), 1).otherwise(0).alias("n_registros")))


def registration_states(registry: DataFrame) -> DataFrame:
    """``registro, uf``: each registration's smallest state."""
    return registry.groupBy(normalize_registration("registro_operadora").alias("registro")).agg(F.min("uf").alias("uf"))


def current_totals(table: CommittedBatches) -> DataFrame:
    """The totals as the newest committed batch left them."""
    schema = T.StructType.fromDDL(TOTALS)
    newest = table.committed().agg(F.max(F.struct("committed_at", "batch_id", "batch"))["batch"]).scalar()
    rows = table.read("totals", schema, [T.StructField("batch", T.StringType())])
    return rows.filter(F.col("batch") == newest).drop("batch")


def maintain_state_totals(spark: SparkSession, source: str, registry: DataFrame, target: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Bring the totals in ``target`` up to date with the ledger files at ``source``; return them.

    Lines are stored by quarter beside the totals, so that a batch reads the
    quarters it touches and a line that comes again changes nothing. Lines and
    totals become visible together. A registration counts in the state that the
    registry gives it when its lines arrive; start a new target after a
    registry change that should count backwards.
    """
    table = CommittedBatches(spark, target)
    schema, quarter = T.StructType.fromDDL(LINES), [T.StructField("periodo", T.IntegerType())]
    states = registration_states(registry)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        if table.has(stream, batch_id):
            return
        lines = claims_balances(batch).persist()
        # A few numbers: the quarters that the batch speaks of.
        quarters = [r.periodo for r in lines.select("periodo").distinct().collect()]
        stored = table.read("lines", schema, quarter).filter(F.col("periodo").isin(quarters))
        new = lines.join(stored, lines.columns, "left_anti").persist()
        added = (changes(stored, new).join(states, "registro", "left")
                 .select("uf", "periodo", "total", "n_registros"))
        totals = (current_totals(table).unionByName(added).groupBy("uf", "periodo")
                  .agg(F.sum("total").cast(MONEY_SUM).alias("total"), F.sum("n_registros").alias("n_registros")))
        table.write(stream, batch_id, {"lines": new, "totals": totals}, {"lines": ["periodo"]})
        new.unpersist()
        lines.unpersist()

    finish(read_stream(spark, source, max_files).writeStream.foreachBatch(on_batch)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return current_totals(table)


def maintain_state_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """State totals of everything that has landed."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "maintain_state_totals")
    return maintain_state_totals(spark, tables.table_path(data_dir, tables.ACCOUNT_LINES),
                                 tables.operator_registry(spark, data_dir), f"{out}/table", f"{out}/checkpoint")
