"""Claims lines of the landed ledger and their enrichment from the operator registry.

The ledger (``account_lines``) is the large input: one row per account line
of every filing. The registry is small. Jobs here filter claims lines, parse
their amounts and match them to registry rows on the normalized registration
number. Where a job only needs totals, the ledger is aggregated per
registration *before* the registry join, so only partial aggregates cross
the network and a registration that files a large share of all lines costs
no more than any other (map-side combine absorbs it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions import (MONEY_SUM, clean_cnpj, is_archive_name, is_claims,
                                   is_valid_cnpj, normalize_registration, parse_amount,
                                   quarter_label, year_label)
from filingspark.functions.periods import archive_year
from filingspark.functions.text import CLAIMS_WORDS
from filingspark.plans import sql_text as sql
from filingspark.sources import tables

# Registry attributes that identify one summary group, in output order.
SUMMARY_KEYS = ["razao_social", "uf", "cnpj", "registro", "modalidade"]
SUMMARY_NAMES = {"razao_social": "RazaoSocial", "uf": "UF", "cnpj": "CNPJ",
                 "registro": "RegistroANS", "modalidade": "MODALIDADE"}


def claims_lines(ledger: DataFrame) -> DataFrame:
    """Ledger lines whose description names a claims account (NULL never matches)."""
    return ledger.filter(is_claims("descricao"))


def filter_claims(ledger: DataFrame) -> DataFrame:
    """Claims lines tagged with the quarter and year labels of their archive."""
    return claims_lines(ledger).select(
        "member_name", "line_no",
        F.col("reg_ans").alias("REG_ANS"),
        F.col("descricao").alias("DESCRICAO"),
        F.col("vl_saldo_final").alias("VL_SALDO_FINAL"),
        quarter_label("archive_name").alias("Trimestre"),
        year_label("archive_name").alias("Ano"))


def registry_rows(registry: DataFrame) -> DataFrame:
    """Registry rows with their join key; rows without a registration never match."""
    return (registry
            .withColumn("registro", normalize_registration("registro_operadora"))
            .filter(F.col("registro").isNotNull()))


def enrich_with_registry(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Every claims line left-joined to every registry row of its registration.

    Unmatched lines keep one row with NULL registry columns; repeated registry
    rows multiply lines. ``CNPJ_VALIDO`` is computed once per registry row,
    not once per line.
    """
    lines = claims_lines(ledger).select(
        "member_name", "line_no",
        F.col("reg_ans").alias("REG_ANS"),
        quarter_label("archive_name").alias("Trimestre"),
        year_label("archive_name").alias("Ano"),
        parse_amount("vl_saldo_final").alias("valor"),
        normalize_registration("reg_ans").alias("registro"))
    reg = registry_rows(registry).select(
        "registro",
        F.col("cnpj").alias("CNPJ"),
        F.col("razao_social").alias("RAZAO_SOCIAL"),
        F.col("modalidade").alias("MODALIDADE"),
        F.col("uf").alias("UF"),
        is_valid_cnpj("cnpj").alias("CNPJ_VALIDO"))
    joined = lines.join(reg, "registro", "left")
    return joined.select(
        "member_name", "line_no", "REG_ANS", "Trimestre", "Ano", "valor",
        "CNPJ", "RAZAO_SOCIAL", "MODALIDADE", "UF",
        F.coalesce("CNPJ_VALIDO", F.lit(False)).alias("CNPJ_VALIDO"))


def positive_claims(ledger: DataFrame, extra: list | None = None) -> DataFrame:
    """Claims lines with a registration and a parsed amount above zero.

    These are the lines every expense summary keeps: a line whose registry
    match has no legal name, or whose amount is zero, negative or missing,
    never reaches a total.
    """
    cols = [normalize_registration("reg_ans").alias("registro"),
            parse_amount("vl_saldo_final").alias("valor")] + (extra or [])
    return (claims_lines(ledger).select(*cols)
            .filter(F.col("registro").isNotNull() & (F.col("valor") > 0)))


def registration_stats(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per registration (and ``by``): line count, exact total and population variance.

    Partial aggregation runs before the shuffle, so a hot registration is
    reduced to one row per task.
    """
    keys = ["registro"] + (by or [])
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("valor").alias("s"),
        F.var_pop(F.col("valor").cast("double")).alias("vp"))


def summary_groups(registry: DataFrame) -> DataFrame:
    """Distinct summary groups of the registry with their multiplicity ``k``.

    A group is (legal name, state, tax id, registration, kind) exactly as
    stored; groups with a NULL in any of them are dropped. ``k`` counts the
    registry rows of the group, each of which repeats the registration's lines.
    """
    return (registry_rows(registry)
            .dropna(subset=SUMMARY_KEYS)
            .groupBy(*SUMMARY_KEYS)
            .agg(F.count(F.lit(1)).alias("k"),
                 F.first(is_valid_cnpj("cnpj")).alias("cnpj_valido")))


def summarize_groups(stats: DataFrame, groups: DataFrame) -> DataFrame:
    """Combine per-registration statistics with registry groups.

    Repeating each of n lines k times keeps the mean, multiplies the total by
    k and turns the squared deviations M2 = n * var_pop into k * M2 over
    k * n - 1 degrees of freedom.
    """
    joined = stats.join(groups, "registro")
    kn = F.col("k") * F.col("n")
    m2 = F.col("vp") * F.col("n")
    return joined.select(
        *[F.col(c).alias(SUMMARY_NAMES[c]) for c in SUMMARY_KEYS],
        (F.col("s") * F.col("k")).cast(MONEY_SUM).alias("Total_Despesas"),
        (F.col("s").cast("double") / F.col("n")).alias("Media_Trimestral"),
        F.when(kn > 1, F.sqrt(F.col("k") * m2 / (kn - 1))).alias("Desvio_Padrao"))


def sort_summary(summary: DataFrame) -> DataFrame:
    """Largest total first; ties broken by the group columns ascending."""
    return summary.orderBy(F.col("Total_Despesas").desc(),
                           *[F.col(SUMMARY_NAMES[c]).asc_nulls_last() for c in SUMMARY_KEYS])


def expense_summary(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Per-operator claims expense: total, mean per line and sample deviation.

    One row per registry group with at least one positive claims line;
    sorted by total descending.
    """
    stats = registration_stats(positive_claims(ledger))
    return sort_summary(summarize_groups(stats, summary_groups(registry)))


def expense_summary_from_claims(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """The same summary from claims lines already projected to ``registro, valor``.

    Lets a job that reads the ledger once (see the scheduled refresh) build
    the summary and the warehouse tables from one projection.
    """
    positive = (claims.filter(F.col("registro").isNotNull() & (F.col("valor") > 0))
                .select("registro", "valor"))
    return sort_summary(summarize_groups(registration_stats(positive), summary_groups(registry)))


def newest_archives(ledger: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` newest well-formed archive names present in the ledger.

    Ordered by year, then name, both descending. Only the distinct names are
    aggregated, and at most ``n`` of them reach the driver.
    """
    names = (ledger.select("archive_name").filter(is_archive_name("archive_name"))
             .distinct()
             .orderBy(archive_year("archive_name").desc(), F.col("archive_name").desc())
             .limit(n))
    return [r.archive_name for r in names.collect()]


def ledger_of_archives(ledger: DataFrame, archives: list[str]) -> DataFrame:
    """Ledger lines of the given archives; the filter reaches the Parquet scan."""
    return ledger.filter(F.col("archive_name").isin(archives))


def consolidated_ledger(ledger: DataFrame) -> DataFrame:
    """Claims lines in the five-column consolidated layout."""
    return filter_claims(ledger).drop("member_name", "line_no")


def cnpj_expense_summary(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Claims expense per cleaned tax id, named by its prevalent legal name."""
    from filingspark.plans.registry import prevalent_legal_name

    stats = (positive_claims(ledger).groupBy("registro")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s")))
    reg = (registry_rows(registry)
           .filter(F.col("razao_social").isNotNull())
           .select("registro", clean_cnpj("cnpj").alias("cnpj_limpo"))
           .filter(F.col("cnpj_limpo").isNotNull() & (F.col("cnpj_limpo") != "")))
    per_cnpj = (stats.join(reg, "registro")
                .groupBy("cnpj_limpo")
                .agg(F.sum("s").cast(MONEY_SUM).alias("total"),
                     F.sum("n").alias("n_linhas")))
    names = prevalent_legal_name(registry).select(
        F.col("cnpj").alias("cnpj_limpo"), "razao_social")
    from filingspark.functions import is_valid_cnpj_clean
    return (per_cnpj.join(names, "cnpj_limpo", "left")
            .select(F.col("cnpj_limpo").alias("cnpj"), "razao_social", "total", "n_linhas",
                    (F.col("total").cast("double") / F.col("n_linhas")).alias("media"),
                    is_valid_cnpj_clean("cnpj_limpo").alias("cnpj_valido")))


def invalid_cnpj_expenses(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Claims expense carried by registry tax ids that fail validation, per tax id text."""
    stats = (positive_claims(ledger).groupBy("registro")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s")))
    reg = (registry_rows(registry)
           .filter(F.col("razao_social").isNotNull() & ~is_valid_cnpj("cnpj"))
           .select("registro", F.col("cnpj").alias("CNPJ")))
    return (stats.join(reg, "registro")
            .groupBy("CNPJ")
            .agg(F.sum("n").alias("n_linhas"),
                 F.sum("s").cast(MONEY_SUM).alias("total"),
                 F.array_sort(F.collect_set("registro")).alias("registros")))


def modality_claims_summary(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Claims expense per operator kind and year with the number of operators."""
    stats = (positive_claims(ledger, [year_label("archive_name").alias("Ano")])
             .groupBy("registro", "Ano")
             .agg(F.sum("valor").alias("s")))
    reg = (registry_rows(registry).filter(F.col("razao_social").isNotNull())
           .select("registro", F.col("modalidade").alias("MODALIDADE"), F.col("cnpj").alias("CNPJ")))
    per = (stats.join(reg, "registro")
           .groupBy("MODALIDADE", "Ano")
           .agg(F.sum("s").cast(MONEY_SUM).alias("total"),
                F.countDistinct("CNPJ").alias("n_operadoras")))
    return per.withColumn(
        "media_por_operadora",
        F.when(F.col("n_operadoras") > 0, F.col("total").cast("double") / F.col("n_operadoras")))


def unmatched_registrations(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Registrations filing claims lines with no registry row, with their volume."""
    per_reg = (claims_lines(ledger)
               .select(normalize_registration("reg_ans").alias("registro"),
                       parse_amount("vl_saldo_final").alias("valor"))
               .filter(F.col("registro").isNotNull())
               .groupBy("registro")
               .agg(F.count(F.lit(1)).alias("n_linhas"),
                    F.sum("valor").cast(MONEY_SUM).alias("total")))
    known = registry_rows(registry).select("registro").distinct()
    return per_reg.join(known, "registro", "left_anti")


def registry_without_filings(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered operators with no claims line in the ledger."""
    filers = (claims_lines(ledger)
              .select(normalize_registration("reg_ans").alias("registro"))
              .filter(F.col("registro").isNotNull())
              .distinct())
    per_reg = (registry_rows(registry).groupBy("registro")
               .agg(F.count(F.lit(1)).alias("n_cadastro")))
    return per_reg.join(filers, "registro", "left_anti")



def registry_match_rate(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Per archive: claims lines and amounts whose registration is in the registry.

    Lines whose registration has no registry row drop out of every summary,
    so this is the share of each quarter's claims that the summaries cover.
    Lines are reduced per (archive, registration) before the registry keys
    are attached, so the join sees one row per filer and quarter.
    """
    per_reg = (claims_lines(ledger)
               .select("archive_name", normalize_registration("reg_ans").alias("registro"),
                       parse_amount("vl_saldo_final").alias("valor"))
               .filter(F.col("registro").isNotNull())
               .groupBy("archive_name", "registro")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s")))
    known = registry_rows(registry).select("registro").distinct().withColumn("_known", F.lit(True))
    flagged = per_reg.join(known, "registro", "left")
    matched = F.coalesce(F.col("_known"), F.lit(False))
    out = (flagged.groupBy("archive_name")
           .agg(F.sum("n").alias("n_sinistros"),
                F.sum(F.when(matched, F.col("n")).otherwise(0)).alias("n_casados"),
                F.sum("s").cast(MONEY_SUM).alias("total"),
                F.sum(F.when(matched, F.col("s"))).cast(MONEY_SUM).alias("total_casado")))
    return out.withColumn("taxa_linhas", F.col("n_casados") / F.col("n_sinistros"))

# ---------------------------------------------------------------------------
# Jobs over the stored tables
# ---------------------------------------------------------------------------

def filter_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_claims(tables.account_lines(spark, data_dir))


def enrich_with_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_registry(tables.account_lines(spark, data_dir),
                                tables.operator_registry(spark, data_dir))


def cnpj_expense_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnpj_expense_summary(tables.account_lines(spark, data_dir),
                                tables.operator_registry(spark, data_dir))


def invalid_cnpj_expenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_cnpj_expenses(tables.account_lines(spark, data_dir),
                                 tables.operator_registry(spark, data_dir))


def modality_claims_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modality_claims_summary(tables.account_lines(spark, data_dir),
                                   tables.operator_registry(spark, data_dir))


def unmatched_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_registrations(tables.account_lines(spark, data_dir),
                                   tables.operator_registry(spark, data_dir))


def registry_match_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_match_rate(tables.account_lines(spark, data_dir),
                               tables.operator_registry(spark, data_dir))


def registry_without_filings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_without_filings(tables.account_lines(spark, data_dir),
                                    tables.operator_registry(spark, data_dir))


def export_files(df: DataFrame, folder: str, name: str) -> dict:
    """Write ``df`` as ``;`` UTF-8 CSV with a byte-order mark and as ZIP archives of it."""
    from filingspark.sources.csv import write_csv_bom
    from filingspark.sources.zipcsv import write_zip_csv

    write_csv_bom(df, f"{folder}/{name}_csv")
    rows = write_zip_csv(df, f"{folder}/{name}_zip", member=f"{name}.csv")
    return {"csv": f"{folder}/{name}_csv", "zip": f"{folder}/{name}_zip", "rows": rows}


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to Parquet and read it back, cutting the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def expense_summary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary over all ledger quarters, written as a table, CSV and ZIP.

    The claims lines are stored once; the summary and the enriched lines are
    made from them. The summary is exported from its stored copy, and its size
    logged. The enriched lines go to ``validity`` with a flag for their tax
    id's check digits. Returns the summary, largest total first.
    """
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "expense_summary")
    registry = tables.operator_registry(spark, data_dir)
    lines = claims_lines(tables.account_lines(spark, data_dir)).select(
        "archive_name", "member_name", "line_no", "reg_ans", "descricao", "vl_saldo_final")
    # Descriptions are long; what is left to say is that these are claims.
    claims = _materialize(lines.withColumn("descricao", F.lit(CLAIMS_WORDS[0])), f"{out}/claims")
    enrich_with_registry(claims, registry).write.mode("errorifexists").parquet(f"{out}/validity")
    return publish_summary(expense_summary(claims, registry), out)


def publish_summary(summary: DataFrame, out: str) -> DataFrame:
    """Store a summary as Parquet under ``out``, export it as CSV and ZIP, log its size."""
    import logging

    stored = _materialize(summary, f"{out}/summary")
    written = export_files(sort_summary(stored), out, "despesas_agregadas")
    logging.getLogger(__name__).info("expense summary: %d operators", written["rows"])
    return sort_summary(stored)


def summarize_exports(exports: list[str], registry: DataFrame, out: str) -> DataFrame:
    """Expense summary over consolidated ledgers that were exported as CSV, one folder each.

    An export may lack columns that others have; its lines are NULL there.
    """
    from filingspark.sources.csv import consolidated_as_ledger, scan_consolidated_csv, union_by_name

    ledgers = [scan_consolidated_csv(registry.sparkSession, path) for path in exports]
    return publish_summary(expense_summary(consolidated_as_ledger(union_by_name(ledgers)), registry), out)


def latest_quarters_expense_summary_job(spark: SparkSession, data_dir: str,
                                        out_dir: str | None = None, n: int = 3) -> DataFrame:
    """Both stages on the newest ``n`` archives: consolidated ledger and summary, exported."""
    from filingspark.session import run_dir
    from filingspark.sources.csv import consolidated_as_ledger

    out = out_dir or run_dir(spark, "latest_quarters_expense_summary")
    ledger = tables.account_lines(spark, data_dir)
    recent = ledger_of_archives(ledger, newest_archives(ledger, n))
    consolidated = _materialize(consolidated_ledger(recent), f"{out}/ledger")
    export_files(consolidated, out, "consolidado_despesas")
    # The summary reads the stored consolidated ledger, not the ledger again.
    summary = expense_summary(consolidated_as_ledger(consolidated),
                              tables.operator_registry(spark, data_dir))
    return publish_summary(summary, out)


# Reference statement of the summary (DuckDB, tables as views).
EXPENSE_SUMMARY_SQL = f"""
WITH lines AS (
  SELECT {sql.norm_reg('reg_ans')} AS registro, {sql.amount('vl_saldo_final')} AS valor
  FROM account_lines WHERE {sql.claims('descricao')}
), reg AS (
  SELECT {sql.norm_reg('registro_operadora')} AS registro, razao_social, uf, cnpj, modalidade
  FROM operator_registry
)
SELECT r.razao_social AS RazaoSocial, r.uf AS UF, r.cnpj AS CNPJ, r.registro AS RegistroANS,
       r.modalidade AS MODALIDADE, sum(l.valor) AS Total_Despesas,
       avg(l.valor::DOUBLE) AS Media_Trimestral, stddev_samp(l.valor::DOUBLE) AS Desvio_Padrao
FROM lines l JOIN reg r ON l.registro = r.registro
WHERE r.razao_social IS NOT NULL AND l.valor > 0 AND r.uf IS NOT NULL AND r.cnpj IS NOT NULL
  AND r.modalidade IS NOT NULL
GROUP BY ALL
ORDER BY Total_Despesas DESC, RazaoSocial, UF, CNPJ, RegistroANS, MODALIDADE
"""

# Reference statement of the newest-three-archives summary.
LATEST_QUARTERS_EXPENSE_SUMMARY_SQL = EXPENSE_SUMMARY_SQL.replace(
    "FROM account_lines WHERE", """FROM account_lines WHERE archive_name IN (
    SELECT archive_name FROM (SELECT DISTINCT archive_name FROM account_lines
      WHERE regexp_full_match(archive_name, '[1-4]T[0-9]{4}\\.zip'))
    ORDER BY substr(archive_name, 3, 4) DESC, archive_name DESC LIMIT 3) AND""")

_REG = sql.norm_reg("reg_ans")
_AMOUNT = sql.amount("vl_saldo_final")
_CLAIMS = sql.claims("descricao")
_REG_KEY = sql.norm_reg("registro_operadora")

FILTER_CLAIMS_SQL = f"""
SELECT member_name, line_no, reg_ans AS REG_ANS, descricao AS DESCRICAO,
       vl_saldo_final AS VL_SALDO_FINAL, substr(archive_name, 1, 2) AS Trimestre,
       substr(archive_name, 3, 4) AS Ano
FROM account_lines WHERE {_CLAIMS}
"""

ENRICH_WITH_REGISTRY_SQL = f"""
WITH l AS (
  SELECT member_name, line_no, reg_ans, archive_name, {_AMOUNT} AS valor, {_REG} AS registro
  FROM account_lines WHERE {_CLAIMS}
), r AS (SELECT *, {_REG_KEY} AS registro FROM operator_registry)
SELECT l.member_name, l.line_no, l.reg_ans AS REG_ANS, substr(l.archive_name, 1, 2) AS Trimestre,
       substr(l.archive_name, 3, 4) AS Ano, l.valor, r.cnpj AS CNPJ, r.razao_social AS RAZAO_SOCIAL,
       r.modalidade AS MODALIDADE, r.uf AS UF,
       CASE WHEN r.cnpj IS NULL THEN false ELSE {sql.valid_cnpj('r.cnpj')} END AS CNPJ_VALIDO
FROM l LEFT JOIN r ON r.registro = l.registro
"""

_POSITIVE_LINES = f"""
  SELECT {_REG} AS registro, {_AMOUNT} AS valor, archive_name FROM account_lines WHERE {_CLAIMS}
"""

CNPJ_EXPENSE_SUMMARY_SQL = f"""
WITH l AS ({_POSITIVE_LINES}),
j AS (
  SELECT {sql.clean_cnpj('r.cnpj')} AS cnpj, l.valor
  FROM l JOIN operator_registry r ON {sql.norm_reg('r.registro_operadora')} = l.registro
  WHERE r.razao_social IS NOT NULL AND l.valor > 0
),
names AS (
  SELECT cnpj, razao_social FROM (
    SELECT {sql.clean_cnpj('cnpj')} AS cnpj, razao_social, count(*) AS n,
           row_number() OVER (PARTITION BY {sql.clean_cnpj('cnpj')} ORDER BY count(*) DESC,
                              razao_social) AS k
    FROM operator_registry WHERE razao_social IS NOT NULL GROUP BY 1, 2) WHERE k = 1
)
SELECT j.cnpj, n.razao_social, sum(j.valor) AS total, count(*) AS n_linhas,
       sum(j.valor)::DOUBLE / count(*) AS media, {sql.valid_cnpj('j.cnpj')} AS cnpj_valido
FROM j LEFT JOIN names n ON n.cnpj = j.cnpj
WHERE j.cnpj IS NOT NULL AND j.cnpj <> ''
GROUP BY j.cnpj, n.razao_social
"""

INVALID_CNPJ_EXPENSES_SQL = f"""
WITH l AS ({_POSITIVE_LINES})
SELECT r.cnpj AS CNPJ, count(*) AS n_linhas, sum(l.valor) AS total,
       list_sort(list(DISTINCT l.registro)) AS registros
FROM l JOIN operator_registry r ON {sql.norm_reg('r.registro_operadora')} = l.registro
WHERE r.razao_social IS NOT NULL AND l.valor > 0
  AND NOT (CASE WHEN r.cnpj IS NULL THEN false ELSE {sql.valid_cnpj('r.cnpj')} END)
GROUP BY r.cnpj
"""

MODALITY_CLAIMS_SUMMARY_SQL = f"""
WITH l AS ({_POSITIVE_LINES})
SELECT r.modalidade AS MODALIDADE, substr(l.archive_name, 3, 4) AS Ano, sum(l.valor) AS total,
       count(DISTINCT r.cnpj) AS n_operadoras,
       CASE WHEN count(DISTINCT r.cnpj) > 0 THEN sum(l.valor)::DOUBLE / count(DISTINCT r.cnpj) END
         AS media_por_operadora
FROM l JOIN operator_registry r ON {sql.norm_reg('r.registro_operadora')} = l.registro
WHERE r.razao_social IS NOT NULL AND l.valor > 0
GROUP BY 1, 2
"""

UNMATCHED_REGISTRATIONS_SQL = f"""
WITH l AS ({_POSITIVE_LINES})
SELECT registro, count(*) AS n_linhas, sum(valor) AS total FROM l
WHERE registro IS NOT NULL
  AND registro NOT IN (SELECT {_REG_KEY} FROM operator_registry WHERE {_REG_KEY} IS NOT NULL)
GROUP BY registro
"""

REGISTRY_WITHOUT_FILINGS_SQL = f"""
SELECT {_REG_KEY} AS registro, count(*) AS n_cadastro FROM operator_registry
WHERE {_REG_KEY} IS NOT NULL
  AND {_REG_KEY} NOT IN (SELECT {_REG} FROM account_lines WHERE {_CLAIMS} AND {_REG} IS NOT NULL)
GROUP BY 1
"""

REGISTRY_MATCH_RATE_SQL = f"""
WITH l AS (
  SELECT archive_name, {_REG} AS registro, {_AMOUNT} AS valor FROM account_lines WHERE {_CLAIMS}
), k AS (SELECT DISTINCT {_REG_KEY} AS registro FROM operator_registry WHERE {_REG_KEY} IS NOT NULL)
SELECT archive_name, count(*) AS n_sinistros,
       count(*) FILTER (WHERE k.registro IS NOT NULL) AS n_casados, sum(valor) AS total,
       sum(valor) FILTER (WHERE k.registro IS NOT NULL) AS total_casado,
       (count(*) FILTER (WHERE k.registro IS NOT NULL))::DOUBLE / count(*) AS taxa_linhas
FROM l LEFT JOIN k USING (registro)
WHERE l.registro IS NOT NULL
GROUP BY archive_name
"""
