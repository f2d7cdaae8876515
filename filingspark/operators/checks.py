"""Integrity rules of the warehouse tables, as jobs that return offending rows.

Parquet tables enforce types but not keys, ranges or required columns, so
each rule is a DataFrame that lists what breaks it. Rules over several
columns are evaluated in one pass: each row yields the array of columns it
breaks, which is then exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_columns(df: DataFrame, columns: list[str]) -> Column:
    """Array of the names of ``columns`` that are NULL in the row."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def check_not_null(df: DataFrame, columns: list[str], table: str, key: Column | str) -> DataFrame:
    """One row per (row, required column left NULL): ``tabela, chave, coluna``."""
    k = F.col(key) if isinstance(key, str) else key
    return (df.select(k.cast("string").alias("chave"), null_columns(df, columns).alias("_c"))
            .select(F.lit(table).alias("tabela"), "chave", F.explode("_c").alias("coluna")))


def check_range(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``low..high``."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).between(low, high))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys on more than one row, with row count and distinct full rows."""
    full = F.struct(*[F.col(c) for c in df.columns])
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_linhas"), F.countDistinct(full).alias("n_distintas"))
            .filter(F.col("n_linhas") > 1))


def known_keys(parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of a parent table."""
    return parent.select(key).filter(F.col(key).isNotNull()).distinct()


def missing_parent(child: DataFrame, parent: DataFrame, key: str = "cnpj") -> DataFrame:
    """Child rows whose non-NULL key exists in no parent row (exact text match)."""
    return child.filter(F.col(key).isNotNull()).join(known_keys(parent, key), key, "left_anti")


def with_parent_flag(child: DataFrame, parent: DataFrame, key: str = "cnpj",
                     flag: str = "_known") -> DataFrame:
    """Child rows with ``flag`` true when the key exists in the parent, else false."""
    keys = known_keys(parent, key).withColumn(flag, F.lit(True))
    return (child.join(keys, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
