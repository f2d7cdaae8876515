"""Dated registry snapshots: the history of every operator, and claims by the registry of the time."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingspark.functions import (MONEY_SUM, archive_quarter, archive_year, clean_cnpj, is_archive_name,
                                   is_claims, normalize_registration, parse_amount, quarter_index,
                                   strip_space)
from filingspark.sources import tables

ATTRIBUTES = ["cnpj", "razao_social", "nome_fantasia", "modalidade", "uf"]


def _smallest(columns: list[str]) -> Column:
    """Aggregate: the smallest values of ``columns`` together, NULL last."""
    key = F.struct(*[x for c in columns for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))])
    return F.min(key).alias("v")


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """``snapshot_date, registro`` and attributes: one row per registration and report."""
    rows = snapshots.select("snapshot_date", normalize_registration("registro_operadora").alias("registro"),
                            clean_cnpj("cnpj").alias("cnpj"), *ATTRIBUTES[1:])
    return rows.groupBy("snapshot_date", "registro").agg(_smallest(ATTRIBUTES)).select(
        "snapshot_date", "registro", *[F.col(f"v.{c}") for c in ATTRIBUTES])


def operator_history(snapshots: DataFrame) -> DataFrame:
    """One row per version: a run of successive snapshots that list an operator unchanged.

    A version ends at the first snapshot without it; a return starts a new one.
    """
    dates = snapshots.select("snapshot_date").distinct()
    # One row per report date, so this window stays small.
    dates = dates.withColumn("next", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))
    rows = snapshot_rows(snapshots).join(dates, "snapshot_date")
    order = Window.partitionBy("registro").orderBy("snapshot_date")
    attributes = F.struct(*ATTRIBUTES)
    goes_on = F.lag("next").over(order).eqNullSafe(F.col("snapshot_date")) & F.lag(attributes).over(order).eqNullSafe(attributes)
    runs = rows.withColumn("new", (~goes_on).cast("int")).withColumn("run", F.sum("new").over(order))
    return (runs.groupBy("registro", "run", *ATTRIBUTES)
            .agg(F.min("snapshot_date").alias("valido_de"), F.max_by("next", "snapshot_date").alias("valido_ate"))
            .select("registro", *ATTRIBUTES, "valido_de", "valido_ate", F.col("valido_ate").isNull().alias("atual")))


def merge_snapshot(history: DataFrame, snapshot: DataFrame, day: datetime.date) -> DataFrame:
    """The history with one more report, dated ``day``, which is not older than those merged before.

    Current versions that the report does not repeat end at ``day``; what it
    lists anew or changed starts there. Merging a report again changes nothing.
    """
    listed = snapshot_rows(snapshot).select(F.col("registro").alias("r"), F.struct(*ATTRIBUTES).alias("v"))
    current = history.filter("atual")
    same = (F.col("registro") == F.col("r")) & F.struct(*ATTRIBUTES).eqNullSafe(F.col("v"))
    ended = (current.join(listed, same, "left_anti").withColumn("valido_ate", F.lit(day)).withColumn("atual", F.lit(False)))
    started = listed.join(current, same, "left_anti").select(
        F.col("r").alias("registro"), "v.*", F.lit(day).alias("valido_de"),
        F.lit(None).cast("date").alias("valido_ate"), F.lit(True).alias("atual"))
    return (history.filter("not atual").unionByName(current.join(listed, same, "left_semi"))
            .unionByName(ended).unionByName(started))


def claims_by_registry_of_the_time(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Claims per archive, state and kind, with each operator as the registry listed it at quarter's end.

    Claims are summed per registration and archive first. Sums and registry
    entries of a registration are then put in order of time, and each sum
    takes the last entry before it.
    """
    archive = quarter_index(archive_year("archive_name"), archive_quarter("archive_name"))
    claims = (ledger.filter(is_claims("descricao") & is_archive_name("archive_name"))
              .select("archive_name", normalize_registration("reg_ans").alias("registro"),
                      parse_amount("vl_saldo_final").alias("valor")).filter("valor > 0")
              .groupBy("archive_name", "registro").agg(F.sum("valor").alias("s"), F.count(F.lit(1)).alias("n"))
              .withColumn("q", archive))
    listed = (snapshots.select("snapshot_date", normalize_registration("registro_operadora").alias("registro"),
                               "uf", "modalidade")
              .groupBy("snapshot_date", "registro").agg(_smallest(["uf", "modalidade"]))
              .groupBy("registro", quarter_index(F.year("snapshot_date"), F.quarter("snapshot_date")).alias("q"))
              .agg(F.max_by(F.struct("v.uf", "v.modalidade"), "snapshot_date").alias("entry")))
    order = Window.partitionBy("registro").orderBy("q", F.col("entry").isNull())
    placed = (claims.unionByName(listed, allowMissingColumns=True)
              .withColumn("entry", F.last("entry", ignorenulls=True).over(order)).filter("archive_name is not null"))
    return (placed.groupBy("archive_name", F.col("entry").isNotNull().alias("encontrado"),
                           F.col("entry.uf").alias("uf"), F.col("entry.modalidade").alias("modalidade"))
            .agg(F.sum("s").cast(MONEY_SUM).alias("total"), F.sum("n").alias("n_linhas"),
                 F.count("registro").alias("n_registros")))


def active_operators_over_time(snapshots: DataFrame) -> DataFrame:
    """``snapshot_date, uf, ativos, entradas, saidas``: operators per state and report, and who came and went.

    Every listing counts on its own date, and on the next one as having been
    there before. Where only one of the two holds, an operator came or went.
    """
    dates = snapshots.select("snapshot_date").distinct()
    # One row per report date, so this window stays small.
    dates = dates.withColumn("next", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))
    listed = (snapshots.groupBy("snapshot_date", normalize_registration("registro_operadora").alias("registro"))
              .agg(F.min(F.upper(strip_space("uf"))).alias("uf")).join(dates, "snapshot_date"))
    seen = F.explode(F.array(F.struct(F.col("snapshot_date").alias("day"), F.lit(1).alias("now"), F.lit(0).alias("before")),
                             F.struct(F.col("next").alias("day"), F.lit(0).alias("now"), F.lit(1).alias("before"))))
    states = (listed.select("registro", "uf", seen.alias("seen")).filter("seen.day is not null")
              .groupBy("registro", "uf", F.col("seen.day").alias("snapshot_date"))
              .agg(F.max("seen.now").alias("now"), F.max("seen.before").alias("before")))
    return states.groupBy("snapshot_date", "uf").agg(
        F.count_if(F.col("now") == 1).alias("ativos"), F.count_if(F.col("now") > F.col("before")).alias("entradas"),
        F.count_if(F.col("now") < F.col("before")).alias("saidas"))


def operator_history_snapshots_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the history of all reports but the newest, then merge that one into it."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "operator_history")
    snapshots = tables.read_table(spark, data_dir, tables.REGISTRY_SNAPSHOTS)
    newest = snapshots.agg(F.max("snapshot_date")).first()[0]
    earlier = operator_history(snapshots.filter(F.col("snapshot_date") < F.lit(newest)))
    earlier.write.mode("errorifexists").parquet(f"{out}/before")
    stored = spark.read.schema(earlier.schema).parquet(f"{out}/before")
    merged = merge_snapshot(stored, snapshots.filter(F.col("snapshot_date") == F.lit(newest)), newest)
    merged.write.mode("errorifexists").parquet(f"{out}/history")
    return spark.read.schema(merged.schema).parquet(f"{out}/history")


def claims_by_registry_of_the_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_by_registry_of_the_time(tables.account_lines(spark, data_dir),
                                          tables.read_table(spark, data_dir, tables.REGISTRY_SNAPSHOTS))


def active_operators_over_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_operators_over_time(tables.read_table(spark, data_dir, tables.REGISTRY_SNAPSHOTS))
