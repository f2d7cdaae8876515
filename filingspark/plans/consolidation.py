"""Consolidating the claims lines of the newest quarterly archives.

Discovery picks the newest archives from the portal's listing pages; the
members of those archives are read by header name, claims lines are kept
and tagged with their archive's quarter and year, and the ledger is written
as ``;`` UTF-8 CSV with a byte-order mark and packed into ZIP archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions import is_claims, quarter_label, year_label
from filingspark.plans.discovery import latest_quarters
from filingspark.sources import members, tables

LEDGER_OUTPUT = ["REG_ANS", "DESCRICAO", "VL_SALDO_FINAL", "Trimestre", "Ano"]


def consolidate_members(files: DataFrame) -> DataFrame:
    """Claims lines of the given members as the five-column consolidated ledger.

    Non-CSV members and members without a description column are skipped;
    a member without an amount or registration column yields NULL there.
    """
    lines = members.bind_fields(members.member_lines(files),
                                ["REG_ANS", "DESCRICAO", "VL_SALDO_FINAL"])
    kept = lines.filter(F.array_contains("columns", "DESCRICAO") & is_claims("DESCRICAO"))
    return kept.select("REG_ANS", "DESCRICAO", "VL_SALDO_FINAL",
                       quarter_label("archive_name").alias("Trimestre"),
                       year_label("archive_name").alias("Ano"))


def consolidate_expenses(pages: DataFrame, files: DataFrame, n: int = 3) -> DataFrame:
    """The consolidated claims ledger of the ``n`` newest archives on the portal.

    At most ``n`` archive names reach the driver; they filter the member
    table at the scan, so only the chosen archives' bytes are read. With no
    qualifying archive or member the result is empty with the full schema.
    """
    names = [r.archive_name for r in latest_quarters(pages, n).select("archive_name").collect()]
    chosen = files.filter(F.col("archive_name").isin(names))
    return consolidate_members(chosen)


def consolidate_from_portal(pages: DataFrame, n: int = 3, timeout: float = 60.0,
                            attempts: int = 3) -> DataFrame:
    """Consolidated claims ledger straight from the portal: fetch, unpack, read.

    The newest ``n`` archive URLs are fetched in parallel tasks, unpacked
    into member rows archive by archive, and read like stored members. If an
    archive cannot be fetched, the job fails with its URL and error.
    """
    from filingspark.plans.discovery import fetch_urls
    from filingspark.sources.archives import unpack_archives

    fetched = fetch_urls(latest_quarters(pages, n), timeout=timeout, attempts=attempts)
    failed = F.raise_error(F.concat(F.lit("cannot fetch "), "url", F.lit(": "), "error"))
    fetched = fetched.withColumn("content", F.when(F.col("error").isNotNull(), failed).otherwise(F.col("content")))
    return consolidate_members(unpack_archives(fetched, location="url"))


def scan_filing_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.scan_filing_members(tables.filing_files(spark, data_dir))


def member_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.member_inventory(tables.filing_files(spark, data_dir))


def consolidate_expenses_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             n: int = 3) -> DataFrame:
    """Consolidate the stored members of the newest archives; see :func:`publish_ledger`."""
    from filingspark.session import run_dir

    ledger = consolidate_expenses(tables.listing_pages(spark, data_dir),
                                  tables.filing_files(spark, data_dir), n)
    return publish_ledger(ledger, out_dir or run_dir(spark, "consolidate_expenses"))


def publish_ledger(ledger: DataFrame, out: str) -> DataFrame:
    """Store a consolidated ledger as Parquet under ``out``, export it as CSV and ZIP, return it."""
    from filingspark.plans.claims import export_files

    ledger.write.mode("errorifexists").parquet(f"{out}/ledger")
    stored = ledger.sparkSession.read.schema(ledger.schema).parquet(f"{out}/ledger")
    export_files(stored, out, "consolidado_despesas")
    return stored
