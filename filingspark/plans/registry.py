"""Operator registry jobs: tax-id validation, registration keys, names and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingspark.functions import (clean_cnpj, is_valid_cnpj_clean, normalize_registration,
                                   reference_date)
from filingspark.operators.graph import connected_components
from filingspark.plans import sql_text as sql
from filingspark.sources import tables


def cnpj_validation(registry: DataFrame) -> DataFrame:
    """Each distinct tax id text (NULL included), cleaned and check-digit validated."""
    return (registry.select("cnpj").distinct()
            .withColumn("cnpj_limpo", clean_cnpj("cnpj"))
            .withColumn("cnpj_valido", is_valid_cnpj_clean("cnpj_limpo")))


def normalize_registrations(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalized form of every raw registration text of the ledger and the registry.

    Both sides are reduced to distinct texts (map-side) before the union, so
    the ledger contributes one row per text and task, not one per line.
    """
    led = (ledger.select(F.col("reg_ans").alias("raw")).filter(F.col("raw").isNotNull())
           .distinct().select("raw", F.lit(True).alias("em_ledger"), F.lit(False).alias("em_cadastro")))
    cad = (registry.select(F.col("registro_operadora").alias("raw")).filter(F.col("raw").isNotNull())
           .distinct().select("raw", F.lit(False).alias("em_ledger"), F.lit(True).alias("em_cadastro")))
    return (led.unionByName(cad).groupBy("raw")
            .agg(F.max("em_ledger").alias("em_ledger"), F.max("em_cadastro").alias("em_cadastro"))
            .select("raw", normalize_registration("raw").alias("normalized"),
                    "em_ledger", "em_cadastro"))


def prevalent_legal_name(registry: DataFrame) -> DataFrame:
    """The most frequent legal name of each cleaned tax id; ties go to the smallest name.

    ``mode`` keeps one counter per distinct name and merges partial counts,
    so a tax id listed many times is not gathered into one task.
    """
    return (registry.select(clean_cnpj("cnpj").alias("cnpj"), "razao_social")
            .filter(F.col("cnpj").isNotNull())
            .groupBy("cnpj")
            .agg(F.mode("razao_social", deterministic=True).alias("razao_social"),
                 F.countDistinct("razao_social").alias("n_nomes")))


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Registrations listed more than once and tax ids listed with differing attributes."""
    base = registry.select(
        normalize_registration("registro_operadora").alias("registro"),
        clean_cnpj("cnpj").alias("cnpj_limpo"), "razao_social", "modalidade", "uf")
    variant = F.struct("cnpj_limpo", "razao_social", "modalidade", "uf")
    by_reg = (base.filter(F.col("registro").isNotNull()).groupBy("registro")
              .agg(F.count(F.lit(1)).alias("n_linhas"), F.countDistinct(variant).alias("n_variantes"))
              .filter(F.col("n_linhas") > 1)
              .select(F.lit("registro").alias("kind"), F.col("registro").alias("chave"),
                      "n_linhas", "n_variantes"))
    by_cnpj = (base.filter(F.col("cnpj_limpo").isNotNull()).groupBy("cnpj_limpo")
               .agg(F.count(F.lit(1)).alias("n_linhas"), F.countDistinct(variant).alias("n_variantes"))
               .filter(F.col("n_variantes") > 1)
               .select(F.lit("cnpj").alias("kind"), F.col("cnpj_limpo").alias("chave"),
                       "n_linhas", "n_variantes"))
    return by_reg.unionByName(by_cnpj)


def operator_entity_groups(registry: DataFrame) -> DataFrame:
    """Registrations grouped by shared tax-id roots (first 8 digits), taken transitively.

    Registrations and roots are the two kinds of node of one graph; a root
    links every registration listed with it. Node ids are prefixed by kind so
    the smallest node of a component is always a registration.
    """
    reg = registry.select(normalize_registration("registro_operadora").alias("registro"),
                          clean_cnpj("cnpj").alias("c")).filter(F.col("registro").isNotNull())
    reg_node = F.concat(F.lit("0|"), F.col("registro"))
    edges = (reg.filter(F.col("c").rlike(r"\A[0-9]{14}\z"))
             .select(reg_node.alias("a"), F.concat(F.lit("1|"), F.substring("c", 1, 8)).alias("b"))
             .distinct())
    nodes = reg.select(reg_node.alias("node")).distinct()
    comps = (connected_components(edges, nodes)
             .filter(F.col("node").startswith("0|"))
             .select(F.substring("node", 3, 1 << 30).alias("registro"),
                     F.substring("component", 3, 1 << 30).alias("grupo")))
    sizes = comps.groupBy("grupo").agg(F.count(F.lit(1)).alias("n_registros"))
    return comps.join(sizes, "grupo").select("registro", "grupo", "n_registros")


HISTORY_ATTRIBUTES = ["cnpj", "razao_social", "nome_fantasia", "modalidade", "cidade", "uf"]


def operator_history(registry: DataFrame) -> DataFrame:
    """Dated attribute versions per registration (type-2 history).

    Every registry row is an observation of its registration's attributes on
    its registration date. Consecutive observations with equal attributes
    form one version; a version is valid from its first date until the next
    version starts, and the last version is current. Rows without a readable
    date come first.
    """
    obs = registry.select(normalize_registration("registro_operadora").alias("registro"),
                          reference_date("data_registro_ans").alias("data"),
                          clean_cnpj("cnpj").alias("cnpj"),
                          *[c for c in HISTORY_ATTRIBUTES if c != "cnpj"]).filter(
        F.col("registro").isNotNull()).distinct()
    order = [F.col("data").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in HISTORY_ATTRIBUTES]
    v = Window.partitionBy("registro").orderBy(*order)
    attrs = F.struct(*HISTORY_ATTRIBUTES)
    previous = F.lag(attrs).over(v)
    starts = obs.withColumn("_new", previous.isNull() | ~previous.eqNullSafe(attrs)).filter("_new")
    return starts.select(
        "registro", *HISTORY_ATTRIBUTES,
        F.col("data").alias("valido_de"),
        F.lead("data").over(v).alias("valido_ate"),
        F.row_number().over(v).cast("int").alias("versao"),
        F.lead(F.lit(1)).over(v).isNull().alias("atual"))


def upsert_operator_dimension(dimension: DataFrame, registry: DataFrame) -> DataFrame:
    """Merge the registry's loadable operators into the dimension, with the action taken.

    A tax id in the snapshot replaces its dimension rows (``updated``, or
    ``unchanged`` when they already equal it); a new tax id is ``inserted``;
    dimension rows whose tax id the snapshot lacks stay as they are.
    """
    from filingspark.plans.warehouse import OPERATOR_COLUMNS, build_operator_dimension

    snap = build_operator_dimension(registry)
    attrs = [c for c in OPERATOR_COLUMNS if c != "cnpj"]
    cur = dimension.select(*OPERATOR_COLUMNS)
    cmp = F.lit(True)
    for c in attrs:
        cmp = cmp & cur[c].eqNullSafe(snap[c])
    per = (cur.join(snap, "cnpj")
           .groupBy("cnpj").agg(F.count(F.lit(1)).alias("n"), F.count_if(cmp).alias("same")))
    acao = (F.when(F.col("n").isNull(), "inserted")
            .when(F.col("n") == F.col("same"), "unchanged").otherwise("updated"))
    merged = snap.join(per, "cnpj", "left").select(*OPERATOR_COLUMNS, acao.alias("acao"))
    untouched = (cur.join(snap.select("cnpj"), "cnpj", "left_anti")
                 .select(*OPERATOR_COLUMNS, F.lit("unchanged").alias("acao")))
    return merged.unionByName(untouched)


REPORT_COLUMNS = ["cnpj", "razao_social", "nome_fantasia", "modalidade", "cidade", "uf", "data_registro_ans"]


def import_registry_report(spark: SparkSession, report: str, table: str) -> DataFrame:
    """Load the regulator's operator report into a new registry table and return it.

    ``report`` is a Latin-1 ``;`` CSV file or folder with a header. Columns are
    bound by name, whatever their case, order and outer spaces; further columns
    are dropped and missing ones are NULL. Values stay as written, except that
    the registration is normalized and an empty field is NULL. A report without
    a registration column is an error, and no table is written.
    """
    from filingspark.sources.csv import REGISTRY_KEYS, scan_registry_csv

    rows = scan_registry_csv(spark, report)
    key = next((k for k in REGISTRY_KEYS if k in rows.columns), None)
    if key is None:
        raise ValueError(f"{report} has none of the columns {', '.join(REGISTRY_KEYS)}")

    def column(name: str):
        return F.nullif(name.upper(), F.lit("")) if name.upper() in rows.columns else F.lit(None).cast("string")

    loaded = rows.select(normalize_registration(F.nullif(key, F.lit(""))).alias("registro_operadora"),
                         *[column(c).alias(c) for c in REPORT_COLUMNS])
    loaded.write.mode("errorifexists").parquet(table)
    return spark.read.schema(loaded.schema).parquet(table)


def operator_entity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_entity_groups(tables.operator_registry(spark, data_dir))


def operator_history_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_history(tables.operator_registry(spark, data_dir))


def upsert_operator_dimension_job(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Write the merged dimension as a new table version and return it."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "operator_dimension_upsert")
    merged = upsert_operator_dimension(tables.plan_operators(spark, data_dir),
                                       tables.operator_registry(spark, data_dir))
    merged.write.mode("errorifexists").parquet(f"{out}/operators")
    return spark.read.parquet(f"{out}/operators")


def cnpj_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnpj_validation(tables.operator_registry(spark, data_dir))


def normalize_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_registrations(tables.account_lines(spark, data_dir),
                                   tables.operator_registry(spark, data_dir))


def prevalent_legal_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prevalent_legal_name(tables.operator_registry(spark, data_dir))


def registry_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_conflicts(tables.operator_registry(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB, tables registered as views)
# ---------------------------------------------------------------------------

_CLEAN = sql.clean_cnpj("cnpj")
_REG_KEY = sql.norm_reg("registro_operadora")

CNPJ_VALIDATION_SQL = f"""
SELECT cnpj, {_CLEAN} AS cnpj_limpo,
       CASE WHEN cnpj IS NULL THEN false ELSE {sql.valid_cnpj('cnpj')} END AS cnpj_valido
FROM (SELECT DISTINCT cnpj FROM operator_registry)
"""

NORMALIZE_REGISTRATIONS_SQL = f"""
WITH raw AS (
  SELECT reg_ans AS raw, true AS l, false AS c FROM account_lines WHERE reg_ans IS NOT NULL
  UNION ALL
  SELECT registro_operadora, false, true FROM operator_registry WHERE registro_operadora IS NOT NULL
)
SELECT raw, {sql.norm_reg('raw')} AS normalized, bool_or(l) AS em_ledger, bool_or(c) AS em_cadastro
FROM raw GROUP BY raw
"""

PREVALENT_LEGAL_NAME_SQL = f"""
WITH c AS (SELECT {_CLEAN} AS cnpj, razao_social FROM operator_registry WHERE {_CLEAN} IS NOT NULL),
ranked AS (
  SELECT cnpj, razao_social,
         row_number() OVER (PARTITION BY cnpj ORDER BY count(*) DESC, razao_social) AS k
  FROM c WHERE razao_social IS NOT NULL GROUP BY cnpj, razao_social
)
SELECT c.cnpj, any_value(r.razao_social) AS razao_social, count(DISTINCT c.razao_social) AS n_nomes
FROM c LEFT JOIN ranked r ON r.cnpj = c.cnpj AND r.k = 1
GROUP BY c.cnpj
"""

REGISTRY_CONFLICTS_SQL = f"""
WITH b AS (
  SELECT {_REG_KEY} AS registro, {_CLEAN} AS cnpj_limpo, razao_social, modalidade, uf
  FROM operator_registry
)
SELECT 'registro' AS kind, registro AS chave, count(*) AS n_linhas,
       count(DISTINCT (cnpj_limpo, razao_social, modalidade, uf)) AS n_variantes
FROM b WHERE registro IS NOT NULL GROUP BY registro HAVING count(*) > 1
UNION ALL
SELECT 'cnpj', cnpj_limpo, count(*), count(DISTINCT (cnpj_limpo, razao_social, modalidade, uf))
FROM b WHERE cnpj_limpo IS NOT NULL GROUP BY cnpj_limpo
HAVING count(DISTINCT (cnpj_limpo, razao_social, modalidade, uf)) > 1
"""
