"""Alerts for operators that filed one quarter and not the next by its deadline.

Time is that of the lines' arrival: a deadline has passed once any operator's
line arrives on a later day, so an alert doesn't wait for the late one itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.functions import (archive_quarter, archive_year, is_archive_name, normalize_registration, period_key,
                                   quarter_index)
from filingspark.sources import tables
from filingspark.streaming.commits import CommittedBatches, stream_id
from filingspark.streaming.jobs import finish, read_stream

#: Days after a quarter's last day by which it is to be filed.
DAYS_TO_FILE = 75
FILINGS = T.StructType().add("registro", "string").add("q", "integer").add("recebido_em", "timestamp")
CLOCK = T.StructType().add("now", "timestamp")
ALERTS = T.StructType().add("registro", "string").add("periodo", "integer").add("prazo", "date")


def deadline(quarter: Column) -> Column:
    """Last day on which a quarter, given by its consecutive number, is in time."""
    following = F.make_date(F.floor((quarter + 1) / 4).cast("int"), ((quarter + 1) % 4 * 3 + 1).cast("int"), F.lit(1))
    return F.date_add(following, DAYS_TO_FILE - 1)


def utc_day(moment: Column) -> Column:
    """Day of a moment in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def first_receipts(ledger: DataFrame) -> DataFrame:
    """``registro, q, recebido_em``: when each operator's first line of a quarter's archive arrived."""
    quarter = quarter_index(archive_year("archive_name"), archive_quarter("archive_name"))
    return (ledger.filter(is_archive_name("archive_name") & F.col("reg_ans").isNotNull())
            .groupBy(normalize_registration("reg_ans").alias("registro"), quarter.alias("q"))
            .agg(F.min("received_at").alias("recebido_em")))


def due_alerts(filings: DataFrame, clock: DataFrame) -> DataFrame:
    """``registro, periodo, prazo, recebido_em`` of all alerts that are due at the latest time in ``clock``."""
    known = filings.groupBy("registro", "q").agg(F.min("recebido_em").alias("recebido_em"))
    # Each filing is looked at beside that of the quarter after it, if there is one.
    after = known.select("registro", (F.col("q") - 1).alias("q"), F.col("recebido_em").alias("after"))
    quarter = F.col("q") + 1
    rows = known.join(after, ["registro", "q"], "left").withColumn("prazo", deadline(quarter))
    late = F.col("after").isNull() | (utc_day(F.col("after")) > F.col("prazo"))
    passed = utc_day(clock.agg(F.max("now")).scalar()) > F.col("prazo")
    return rows.filter((utc_day(F.col("recebido_em")) <= F.col("prazo")) & late & passed).select(
        "registro", period_key(F.floor(quarter / 4), quarter % 4 + 1).cast("int").alias("periodo"), "prazo",
        F.col("after").alias("recebido_em"))


def alert_late_filers(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Read the ledger files that have arrived at ``source``, in order of arrival; return all alerts so far.

    Each batch stores the filings it is the first to show and the alerts that
    it makes due; an alert is stored once. ``recebido_em`` is filled in when
    the operator files after all. Stored are operators and quarters, not lines.
    """
    table = CommittedBatches(spark, target)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        if table.has(stream, batch_id):
            return
        known = table.read("filings", FILINGS)
        new = first_receipts(batch).join(
            known.groupBy("registro", "q").agg(F.min("recebido_em").alias("earlier")), ["registro", "q"], "left")
        new = new.filter("earlier is null or recebido_em < earlier").select(*FILINGS.names).persist()
        clock = batch.agg(F.max("received_at").alias("now"))
        due = due_alerts(known.unionByName(new), table.read("clock", CLOCK).unionByName(clock))
        alerts = due.select(*ALERTS.names).join(table.read("alerts", ALERTS), ["registro", "periodo"], "left_anti")
        table.write(stream, batch_id, {"filings": new, "clock": clock, "alerts": alerts.select(*ALERTS.names)})
        new.unpersist()

    finish(read_stream(spark, source, max_files).writeStream.foreachBatch(on_batch)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    due = due_alerts(table.read("filings", FILINGS), table.read("clock", CLOCK))
    return due.join(table.read("alerts", ALERTS).select("registro", "periodo"), ["registro", "periodo"], "left_semi")


def late_filer_alerts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts over everything that has landed."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "late_filer_alerts")
    return alert_late_filers(spark, tables.table_path(data_dir, tables.ACCOUNT_LINES), f"{out}/table", f"{out}/checkpoint")
