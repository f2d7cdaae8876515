"""Delimited text in and out: registry and ledger CSV readers, BOM writer.

Every reader reads all columns as text; nothing infers types. Quotes inside
quoted fields are doubled (``escape='"'``), as the filings and load files write
them. A line break inside quotes belongs to its field, as a line feed. One file
is therefore read by one task: large inputs come as several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
# Options shared by every ';' file these jobs read.
SEMICOLON_CSV = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "multiLine": "true"}
# How values are written: as they are, with NULL as an empty field.
TEXT_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "nullValue": "",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A value no load file contains, so a quoted empty field stays an empty text.
UNUSED_NULL_MARKER = "\u0000\u0001null\u0001\u0000"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Upper-case and strip every column name."""
    return df.toDF(*[c.strip().upper() for c in df.columns])


def scan_registry_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Operator registry report: Latin-1 ``;`` CSV with a header, all columns as text."""
    df = (spark.read.options(**SEMICOLON_CSV).option("encoding", encoding)
          .option("inferSchema", "false").csv(path))
    return normalize_headers(df)


def scan_consolidated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Consolidated ledger written by :func:`write_csv_bom`; the byte-order mark is dropped."""
    df = (spark.read.options(**SEMICOLON_CSV).option("encoding", "UTF-8")
          .option("inferSchema", "false").csv(path))
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def plain_numbers(df: DataFrame) -> DataFrame:
    """Doubles as plain decimals, so the text never holds exponent notation."""
    return df.select(*[F.col(f.name).cast("decimal(38,10)").alias(f.name)
                       if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
                       for f in df.schema.fields])


def write_csv_bom(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``;`` CSV in UTF-8 with a byte-order mark and a header in every part.

    The mark is written as the first character of the first column name, so
    each part file starts with it. Values are not trimmed, quotes are doubled
    and NULL is an empty field.
    """
    out = plain_numbers(df)
    first = out.columns[0]
    (out.withColumnRenamed(first, BOM + first)
        .write.mode(mode).options(**TEXT_OPTIONS)
        .option("header", "true").option("encoding", "UTF-8")
        .csv(path))


# Registry report columns the jobs use; the key column has had two names.
REGISTRY_KEYS = ("REGISTRO_OPERADORA", "REGISTRO_ANS")
REGISTRY_ATTRIBUTES = ("CNPJ", "RAZAO_SOCIAL", "NOME_FANTASIA", "MODALIDADE", "UF")


def project_registry(df: DataFrame) -> DataFrame:
    """Registry report (upper-case headers) in the registry table's layout.

    The key is ``REGISTRO_OPERADORA`` when present, else ``REGISTRO_ANS``;
    the choice is made once from the schema. A missing trade name is NULL.
    """
    up = normalize_headers(df)
    names = set(up.columns)
    key = next((k for k in REGISTRY_KEYS if k in names), None)
    if key is None:
        raise ValueError(f"registry has none of the key columns {REGISTRY_KEYS}")
    cols = [F.col(key).alias("registro_operadora")]
    for c in REGISTRY_ATTRIBUTES:
        cols.append(F.col(c).alias(c.lower()) if c in names
                    else F.lit(None).cast("string").alias(c.lower()))
    return up.select(*cols)


def consolidated_as_ledger(df: DataFrame) -> DataFrame:
    """Consolidated ledger (``REG_ANS, DESCRICAO, VL_SALDO_FINAL, Trimestre, Ano``) as ledger lines.

    The archive name is rebuilt from the quarter and year labels, so the
    ledger jobs can run on a consolidated export as well as on landed lines.
    """
    return df.select(F.col("REG_ANS").alias("reg_ans"), F.col("DESCRICAO").alias("descricao"),
                     F.col("VL_SALDO_FINAL").alias("vl_saldo_final"),
                     F.concat(F.col("Trimestre"), F.col("Ano"), F.lit(".zip")).alias("archive_name"))


def union_by_name(frames: list[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """UNION ALL of frames by column name; a column a frame lacks is NULL there.

    With no frames, returns an empty frame with ``schema`` (required then).
    """
    if not frames:
        if schema is None:
            raise ValueError("an empty union needs a schema")
        from pyspark.sql import SparkSession
        return SparkSession.getActiveSession().createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
