"""Checks of the filed accounts: restated balances, account totals, gaps, and facts against the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingspark.functions import (MONEY_SUM, archive_quarter, archive_year, clean_cnpj, is_archive_name,
                                   is_claims, normalize_registration, parse_amount, period_key, quarter_index,
                                   reference_date)
from filingspark.plans.claims import registry_rows
from filingspark.sources import tables

DIFFERENCE = "decimal(26,2)"
CODE = "cd_conta_contabil"


def filed_amounts(ledger: DataFrame) -> DataFrame:
    """``archive_name, registro, cd_conta_contabil, data, valor`` of each filed line, copies once."""
    line = ["archive_name", "member_name", "line_no", "reg_ans", CODE, "data", "vl_saldo_final"]
    return (ledger.filter(F.col("reg_ans").isNotNull() & F.col(CODE).isNotNull())
            .select(*line).dropDuplicates()
            .select("archive_name", normalize_registration("reg_ans").alias("registro"), CODE, "data",
                    F.coalesce(parse_amount("vl_saldo_final"), F.lit(0)).alias("valor")))


def current_ledger_balances(ledger: DataFrame) -> DataFrame:
    """Balance of each account and quarter as last reported, beside the first report.

    What a later archive says of an account's quarter replaces all that
    earlier archives said of it.
    """
    day = reference_date("data")
    lines = filed_amounts(ledger.filter(is_archive_name("archive_name"))).withColumn("day", day).filter("day is not null")
    key = ["registro", CODE, "periodo"]
    filed = period_key(archive_year("archive_name"), archive_quarter("archive_name"))
    reports = (lines.withColumn("periodo", period_key(F.year("day"), F.quarter("day")))
               .groupBy(*key, "archive_name").agg(F.sum("valor").cast(MONEY_SUM).alias("saldo"))
               .withColumn("filed", filed))
    return (reports.groupBy(*key)
            .agg(F.max_by(F.struct("archive_name", "saldo"), "filed").alias("last"),
                 F.min_by("saldo", "filed").alias("saldo_original"), F.count(F.lit(1)).alias("n_arquivos"))
            .select(*key, "last.archive_name", F.col("last.saldo").alias("saldo_atual"), "saldo_original",
                    "n_arquivos"))


def account_hierarchy_check(ledger: DataFrame) -> DataFrame:
    """Each parent account's balance beside the sum of the accounts right below it.

    An account's parent is the longest shorter code that begins it and that
    the same operator filed in the same archive.
    """
    balances = (filed_amounts(ledger).groupBy("archive_name", "registro", CODE)
                .agg(F.sum("valor").cast(MONEY_SUM).alias("saldo")))
    above = F.transform(F.sequence(F.lit(0), F.length(CODE) - 1), lambda n: F.substring(F.col(CODE), F.lit(1), n))
    children = (balances.filter(F.length(CODE) > 0)
                .select("archive_name", "registro", CODE, F.col("saldo").alias("filha"), F.explode(above).alias("pai")))
    parents = balances.select(F.col("archive_name").alias("a"), F.col("registro").alias("r"), F.col(CODE).alias("c"),
                              "saldo")
    same = (F.col("archive_name").eqNullSafe(F.col("a")) & (F.col("registro") == F.col("r"))
            & (F.col("pai") == F.col("c")))
    placed = (children.join(parents, same).groupBy("archive_name", "registro", CODE)
              .agg(F.max_by(F.struct("pai", "saldo", "filha"), F.length("pai")).alias("p")))
    return (placed.groupBy("archive_name", "registro", F.col("p.pai").alias(CODE), F.col("p.saldo").alias("saldo"))
            .agg(F.sum("p.filha").cast(MONEY_SUM).alias("soma_filhas"), F.count(F.lit(1)).alias("n_filhas"))
            .select("archive_name", "registro", CODE, "saldo", "soma_filhas", "n_filhas",
                    (F.col("saldo") - F.col("soma_filhas")).cast(DIFFERENCE).alias("diferenca")))


def _period(index: Column) -> Column:
    """``year * 10 + quarter`` of a consecutive quarter number."""
    return (F.floor(index / 4) * 10 + index % 4 + 1).cast("int")


def missing_account_quarters(ledger: DataFrame) -> DataFrame:
    """Runs of quarters in which an operator left out an account that it had reported before."""
    lines = ledger.filter(F.col("reg_ans").isNotNull() & F.col(CODE).isNotNull() & is_archive_name("archive_name"))
    quarter = quarter_index(archive_year("archive_name"), archive_quarter("archive_name"))
    filed = lines.select(normalize_registration("reg_ans").alias("registro"), CODE, quarter.alias("q")).distinct()
    newest = lines.select(quarter.alias("q")).agg(F.max("q")).scalar()
    following = F.lead("q").over(Window.partitionBy("registro", CODE).orderBy("q"))
    gaps = (filed.withColumn("next", following)
            .select("registro", CODE, (F.col("q") + 1).alias("first"),
                    (F.coalesce("next", newest + 1) - 1).alias("last"), F.col("next").isNull().alias("em_aberto")))
    return gaps.filter("last >= first").select(
        "registro", CODE, _period(F.col("first")).alias("inicio"), _period(F.col("last")).alias("fim"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("n_trimestres"), "em_aberto")


def reconcile_facts_with_ledger(ledger: DataFrame, registry: DataFrame, facts: DataFrame) -> DataFrame:
    """Totals and rows per tax id and quarter in the ledger's claims lines and in the warehouse facts."""
    claims = (ledger.filter(is_claims("descricao") & is_archive_name("archive_name"))
              .select(normalize_registration("reg_ans").alias("registro"), archive_year("archive_name").alias("ano"),
                      archive_quarter("archive_name").alias("trimestre"), parse_amount("vl_saldo_final").alias("v"))
              .filter("registro is not null and v is not null")
              .groupBy("registro", "ano", "trimestre").agg(F.sum("v").alias("total"), F.count("v").alias("n")))
    tax_ids = (registry_rows(registry).select("registro", clean_cnpj("cnpj").alias("cnpj"))
               .filter("cnpj is not null and cnpj <> ''"))
    key, none = ["cnpj", "ano", "trimestre"], F.lit(0)
    filed = claims.join(tax_ids, "registro").select(
        *key, F.col("total").alias("tl"), none.alias("tf"), F.col("n").alias("nl"), none.alias("nf"))
    stored = (facts.select(*key, "valor_despesas").dropna().groupBy(*key)
              .agg(F.sum("valor_despesas").alias("total"), F.count(F.lit(1)).alias("n"))
              .select(*key, none.alias("tl"), F.col("total").alias("tf"), none.alias("nl"), F.col("n").alias("nf")))
    sums = [F.sum(c).cast(kind).alias(name) for c, name, kind in (
        ("tl", "total_ledger", MONEY_SUM), ("tf", "total_fatos", MONEY_SUM),
        ("nl", "n_ledger", "bigint"), ("nf", "n_fatos", "bigint"))]
    return filed.unionByName(stored).groupBy(*key).agg(*sums).withColumn(
        "diferenca", (F.col("total_fatos") - F.col("total_ledger")).cast(DIFFERENCE))


def current_ledger_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ledger_balances(tables.account_lines(spark, data_dir))


def account_hierarchy_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_hierarchy_check(tables.account_lines(spark, data_dir))


def missing_account_quarters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_account_quarters(tables.account_lines(spark, data_dir))


def reconcile_facts_with_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_facts_with_ledger(tables.account_lines(spark, data_dir),
                                       tables.operator_registry(spark, data_dir),
                                       tables.expense_facts(spark, data_dir))
