"""Reading the Parquet tables the jobs start from.

Each table is ``<data_dir>/<name>.parquet`` (a file or a folder of parts).
Reads are lazy; Catalyst prunes the columns a job does not use and pushes
its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, as landed by the ingestion side.
LISTING_PAGES = "listing_pages"
FILING_FILES = "filing_files"
ACCOUNT_LINES = "account_lines"
OPERATOR_REGISTRY = "operator_registry"
PLAN_OPERATORS = "plan_operators"
EXPENSE_FACTS = "expense_facts"
EXPENSE_LOADS = "expense_loads"
REGISTRY_SNAPSHOTS = "registry_snapshots"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ledger, the largest table."""
    return read_table(spark, data_dir, ACCOUNT_LINES)


def operator_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OPERATOR_REGISTRY)


def expense_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPENSE_FACTS)


def plan_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAN_OPERATORS)


def expense_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPENSE_LOADS)


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_PAGES)


def filing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILING_FILES)
