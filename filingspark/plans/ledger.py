"""Monitoring and cleaning jobs over the landed ledger lines (``account_lines``).

The ledger is the largest table. Per-archive and per-account reports
aggregate in two steps: first by (group, registration), which partial
aggregation shrinks on the map side whatever the skew, then by group alone,
which counts distinct registrations without a second pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingspark.functions import (MONEY_SUM, archive_quarter, archive_year, is_claims,
                                   is_claims_flag, normalize_registration, parse_amount,
                                   period_key, quarter_index, quarter_label, reference_date,
                                   year_label)
from filingspark.plans import sql_text as sql
from filingspark.sources import tables

LEDGER_COLUMNS = ["archive_name", "member_name", "line_no", "data", "reg_ans",
                  "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final",
                  "received_at"]


def archive_line_counts(ledger: DataFrame) -> DataFrame:
    """Per archive: lines, claims lines, distinct registrations and parsed claims total."""
    claims = is_claims_flag("descricao")
    per_reg = (ledger.select("archive_name", normalize_registration("reg_ans").alias("registro"),
                             claims.alias("c"), parse_amount("vl_saldo_final").alias("valor"))
               .groupBy("archive_name", "registro")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("c").alias("nc"),
                    F.sum(F.when(F.col("c"), F.col("valor"))).alias("s")))
    return (per_reg.groupBy("archive_name")
            .agg(F.sum("n").alias("n_linhas"), F.sum("nc").alias("n_sinistros"),
                 F.count("registro").alias("n_registros"),
                 F.sum("s").cast(MONEY_SUM).alias("total_sinistros")))


def claims_by_account_quarter(ledger: DataFrame) -> DataFrame:
    """Claims balances per archive and account code, with line and filer counts."""
    per_reg = (ledger.filter(is_claims("descricao"))
               .select("archive_name", "cd_conta_contabil",
                       normalize_registration("reg_ans").alias("registro"),
                       parse_amount("vl_saldo_final").alias("valor"))
               .groupBy("archive_name", "cd_conta_contabil", "registro")
               .agg(F.sum("valor").alias("s"), F.count(F.lit(1)).alias("n")))
    return (per_reg.groupBy("archive_name", "cd_conta_contabil")
            .agg(F.sum("s").cast(MONEY_SUM).alias("total"), F.sum("n").alias("n_linhas"),
                 F.count("registro").alias("n_registros")))


def account_prefix_rollup(ledger: DataFrame) -> DataFrame:
    """Closing balances rolled up along the account-code hierarchy per archive.

    Lines are first reduced to one row per (archive, code); only those rows
    are expanded into every prefix of the code, so the expansion is over the
    chart of accounts, not over the lines.
    """
    per_code = (ledger.filter(F.col("cd_conta_contabil").isNotNull())
                .select("archive_name", "cd_conta_contabil",
                        parse_amount("vl_saldo_final").alias("valor"))
                .groupBy("archive_name", "cd_conta_contabil")
                .agg(F.sum("valor").alias("s"), F.count(F.lit(1)).alias("n")))
    code = F.col("cd_conta_contabil")
    prefixes = F.transform(F.sequence(F.lit(1), F.length(code)), lambda k: F.substring(code, 1, k))
    return (per_code.filter(F.length(code) > 0)
            .select("archive_name", F.explode(prefixes).alias("prefixo"), "s", "n")
            .groupBy("archive_name", "prefixo")
            .agg(F.sum("s").cast(MONEY_SUM).alias("total"), F.sum("n").alias("n_linhas")))


def parse_amounts(ledger: DataFrame) -> DataFrame:
    """Every distinct closing-balance text with its parsed amount."""
    return (ledger.select(F.col("vl_saldo_final").alias("raw")).filter(F.col("raw").isNotNull())
            .distinct().select("raw", parse_amount("raw").alias("valor")))


def coerce_period_dates(ledger: DataFrame) -> DataFrame:
    """Every distinct reference-date text as a date with its year and quarter."""
    d = (ledger.select(F.col("data").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
         .withColumn("data_ref", reference_date("raw")))
    return d.select("raw", "data_ref", F.year("data_ref").alias("ano"),
                    F.quarter("data_ref").alias("trimestre"))


def parse_archive_periods(ledger: DataFrame) -> DataFrame:
    """Quarter and year labels and numbers of every archive name in the ledger."""
    a = ledger.select("archive_name").distinct()
    q, y = archive_quarter("archive_name"), archive_year("archive_name")
    return a.select("archive_name", quarter_label("archive_name").alias("trimestre_txt"),
                    year_label("archive_name").alias("ano_txt"),
                    q.alias("trimestre"), y.alias("ano"), period_key(y, q).alias("periodo"))


def duplicate_account_lines(ledger: DataFrame) -> DataFrame:
    """Lines that arrived more than once, identical in all ten columns.

    Most lines are there once, so counting them before the shuffle would hold
    nearly all that a task reads in memory and save nothing. They are sorted
    after it instead, which can go to disk; line numbers first, as they differ most.
    """
    equal = Window.partitionBy("line_no", *[c for c in LEDGER_COLUMNS if c != "line_no"]).orderBy("line_no")
    every = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (ledger.select(*LEDGER_COLUMNS)
            .withColumns({"copias": F.count(F.lit(1)).over(every), "copy_no": F.row_number().over(equal)})
            .filter("copias > 1 AND copy_no = 1")
            .select("member_name", "line_no", "reg_ans", "vl_saldo_final", "copias"))


def dedupe_account_lines(ledger: DataFrame) -> DataFrame:
    """The ledger with exact repeated lines removed (NULL equal to NULL).

    Copies are equal in every column, so they share archive, member and line.
    Range-partitioning on those three keys puts copies in one partition and
    already satisfies the distribution the distinct needs, so there is one
    shuffle; sampling splits a large archive over several partitions, and
    each partition holds a contiguous run of archives for the write.
    """
    keys = ["archive_name", "member_name", "line_no"]
    return ledger.select(*LEDGER_COLUMNS).repartitionByRange(*keys).distinct()


def restated_lines(ledger: DataFrame) -> DataFrame:
    """Lines whose reference date falls in a quarter before their archive's quarter."""
    ref = reference_date("data")
    aq, ay = archive_quarter("archive_name"), archive_year("archive_name")
    lines = ledger.select("member_name", "line_no", "reg_ans",
                          ay.alias("ay"), aq.alias("aq"),
                          F.year(ref).alias("ly"), F.quarter(ref).alias("lq"))
    lag = quarter_index("ay", "aq") - quarter_index("ly", "lq")
    return (lines.filter(F.col("ly").isNotNull() & F.col("ay").isNotNull() & (lag > 0))
            .select("member_name", "line_no", "reg_ans",
                    period_key("ay", "aq").alias("periodo_arquivo"),
                    period_key("ly", "lq").alias("periodo_linha"),
                    lag.cast("int").alias("atraso")))


def approx_distinct_registrations(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct registrations per archive with mergeable HLL sketches.

    With ``lg_config_k = 14`` the relative standard error is about 0.8%; small
    counts are kept as exact coupon lists inside the sketch.
    """
    return (ledger.select("archive_name", normalize_registration("reg_ans").alias("registro"))
            .groupBy("archive_name")
            .agg((F.hll_sketch_estimate(F.hll_sketch_agg("registro", lg_config_k))
                  # The sketch passes over empty text, which is a registration like others.
                  + F.coalesce(F.max((F.col("registro") == "").cast("long")), F.lit(0)))
                 .alias("n_registros_aprox")))



# Chart-of-accounts codes of the loss ratio: net claims incurred and earned premiums.
NET_CLAIMS_ACCOUNT = "41"
EARNED_PREMIUMS_ACCOUNT = "31"


def loss_ratio_by_operator(ledger: DataFrame) -> DataFrame:
    """Claims over premiums per archive quarter and registration (the loss ratio).

    Uses the two top-level accounts only, because the chart lists parent and
    child accounts side by side and summing every level would count amounts
    twice. Repeated copies of a line (same member and line number) count once.
    The ratio is NULL when premiums are zero or missing.
    """
    code = F.col("cd_conta_contabil")
    lines = (ledger.filter(code.isin(NET_CLAIMS_ACCOUNT, EARNED_PREMIUMS_ACCOUNT))
             .select("archive_name", "member_name", "line_no", "cd_conta_contabil",
                     normalize_registration("reg_ans").alias("registro"),
                     parse_amount("vl_saldo_final").alias("valor"))
             .filter(F.col("registro").isNotNull())
             .dropDuplicates(["archive_name", "member_name", "line_no"]))
    per = (lines.groupBy("archive_name", "registro")
           .agg(F.sum(F.when(code == NET_CLAIMS_ACCOUNT, F.col("valor"))).cast(MONEY_SUM)
                .alias("sinistros"),
                F.sum(F.when(code == EARNED_PREMIUMS_ACCOUNT, F.col("valor"))).cast(MONEY_SUM)
                .alias("contraprestacoes")))
    ratio = F.when(F.col("contraprestacoes") != 0,
                   F.col("sinistros").cast("double") / F.col("contraprestacoes").cast("double"))
    return per.withColumn("sinistralidade", ratio)

def write_deduplicated_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated ledger partitioned by archive and read it back."""
    dedupe_account_lines(ledger).write.mode("errorifexists").partitionBy("archive_name").parquet(path)
    return (ledger.sparkSession.read.schema(ledger.select(*LEDGER_COLUMNS).schema).parquet(path)
            .select(*LEDGER_COLUMNS))


# ---------------------------------------------------------------------------
# Jobs over the stored tables
# ---------------------------------------------------------------------------

def archive_line_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_line_counts(tables.account_lines(spark, data_dir))


def claims_by_account_quarter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_by_account_quarter(tables.account_lines(spark, data_dir))


def account_prefix_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_prefix_rollup(tables.account_lines(spark, data_dir))


def parse_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_amounts(tables.account_lines(spark, data_dir))


def coerce_period_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_period_dates(tables.account_lines(spark, data_dir))


def parse_archive_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_archive_periods(tables.account_lines(spark, data_dir))


def duplicate_account_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_account_lines(tables.account_lines(spark, data_dir))


def dedupe_account_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate the ledger into a table under the run folder and return that table."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "dedupe_account_lines")
    return write_deduplicated_ledger(tables.account_lines(spark, data_dir), f"{out}/ledger")


def restated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_lines(tables.account_lines(spark, data_dir))


def loss_ratio_by_operator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_ratio_by_operator(tables.account_lines(spark, data_dir))


def approx_distinct_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_registrations(tables.account_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB, tables registered as views)
# ---------------------------------------------------------------------------

_CLAIMS = sql.claims("descricao")
_REG = sql.norm_reg("reg_ans")
_AMOUNT = sql.amount("vl_saldo_final")

ARCHIVE_LINE_COUNTS_SQL = f"""
SELECT archive_name, count(*) AS n_linhas,
       count(*) FILTER (WHERE coalesce({_CLAIMS}, false)) AS n_sinistros,
       count(DISTINCT {_REG}) AS n_registros,
       sum(CASE WHEN coalesce({_CLAIMS}, false) THEN {_AMOUNT} END) AS total_sinistros
FROM account_lines GROUP BY archive_name
"""

CLAIMS_BY_ACCOUNT_QUARTER_SQL = f"""
SELECT archive_name, cd_conta_contabil, sum({_AMOUNT}) AS total, count(*) AS n_linhas,
       count(DISTINCT {_REG}) AS n_registros
FROM account_lines WHERE {_CLAIMS} GROUP BY archive_name, cd_conta_contabil
"""

ACCOUNT_PREFIX_ROLLUP_SQL = f"""
SELECT archive_name, substr(cd_conta_contabil, 1, k) AS prefixo, sum({_AMOUNT}) AS total,
       count(*) AS n_linhas
FROM account_lines, range(1, 64) r(k)
WHERE cd_conta_contabil IS NOT NULL AND k <= length(cd_conta_contabil)
GROUP BY archive_name, prefixo
"""

PARSE_AMOUNTS_SQL = f"""
SELECT raw, {sql.amount('raw')} AS valor
FROM (SELECT DISTINCT vl_saldo_final AS raw FROM account_lines WHERE vl_saldo_final IS NOT NULL)
"""

COERCE_PERIOD_DATES_SQL = """
WITH d AS (
  SELECT raw, coalesce(
    CASE WHEN regexp_full_match(trim(raw), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(trim(raw), '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_full_match(trim(raw), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN try_strptime(trim(raw), '%d/%m/%Y')::DATE END) AS data_ref
  FROM (SELECT DISTINCT data AS raw FROM account_lines WHERE data IS NOT NULL)
)
SELECT raw, data_ref, year(data_ref)::INT AS ano, quarter(data_ref)::INT AS trimestre FROM d
"""

PARSE_ARCHIVE_PERIODS_SQL = """
WITH a AS (
  SELECT archive_name,
         regexp_full_match(archive_name, '[1-4]T[0-9]{4}\\.zip') AS ok FROM (SELECT DISTINCT archive_name FROM account_lines)
)
SELECT archive_name, substr(archive_name, 1, 2) AS trimestre_txt, substr(archive_name, 3, 4) AS ano_txt,
       CASE WHEN ok THEN substr(archive_name, 1, 1)::INT END AS trimestre,
       CASE WHEN ok THEN substr(archive_name, 3, 4)::INT END AS ano,
       CASE WHEN ok THEN substr(archive_name, 3, 4)::INT * 10 + substr(archive_name, 1, 1)::INT END AS periodo
FROM a
"""

DUPLICATE_ACCOUNT_LINES_SQL = """
SELECT member_name, line_no, reg_ans, vl_saldo_final, count(*) AS copias
FROM account_lines
GROUP BY archive_name, member_name, line_no, data, reg_ans, cd_conta_contabil, descricao,
         vl_saldo_inicial, vl_saldo_final, received_at
HAVING count(*) > 1
"""

DEDUPE_ACCOUNT_LINES_SQL = """
SELECT DISTINCT archive_name, member_name, line_no, data, reg_ans, cd_conta_contabil, descricao,
       vl_saldo_inicial, vl_saldo_final, received_at
FROM account_lines
"""

RESTATED_LINES_SQL = """
WITH l AS (
  SELECT member_name, line_no, reg_ans,
         CASE WHEN regexp_full_match(archive_name, '[1-4]T[0-9]{4}\\.zip') THEN substr(archive_name, 3, 4)::INT END AS ay,
         CASE WHEN regexp_full_match(archive_name, '[1-4]T[0-9]{4}\\.zip') THEN substr(archive_name, 1, 1)::INT END AS aq,
         coalesce(
           CASE WHEN regexp_full_match(trim(data), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(data), '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(trim(data), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(trim(data), '%d/%m/%Y')::DATE END) AS d
  FROM account_lines
)
SELECT member_name, line_no, reg_ans, ay * 10 + aq AS periodo_arquivo,
       (year(d) * 10 + quarter(d))::INT AS periodo_linha,
       ((ay * 4 + aq) - (year(d) * 4 + quarter(d)))::INT AS atraso
FROM l WHERE d IS NOT NULL AND ay IS NOT NULL AND (ay * 4 + aq) > (year(d) * 4 + quarter(d))
"""

LOSS_RATIO_BY_OPERATOR_SQL = f"""
WITH l AS (
  SELECT archive_name, cd_conta_contabil AS c, {_REG} AS registro, {_AMOUNT} AS valor,
         row_number() OVER (PARTITION BY archive_name, member_name, line_no) AS k
  FROM account_lines WHERE cd_conta_contabil IN ('41', '31') AND {_REG} IS NOT NULL
), g AS (
  SELECT archive_name, registro, sum(CASE WHEN c = '41' THEN valor END) AS sinistros,
         sum(CASE WHEN c = '31' THEN valor END) AS contraprestacoes
  FROM l WHERE k = 1 GROUP BY archive_name, registro
)
SELECT *, CASE WHEN contraprestacoes <> 0
               THEN sinistros::DOUBLE / contraprestacoes::DOUBLE END AS sinistralidade
FROM g
"""
