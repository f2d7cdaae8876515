"""Warehouse tables: the operator dimension, expense facts and expense summaries.

The three tables are built from the landed ledger and the registry (the
bridge between the claims stages and the warehouse), or loaded from raw
``;`` load-file rows. Every table rule (required columns, key uniqueness,
quarter range, operator reference, text lengths and number types) is a
check job; loads either fail on the first violation or set offending rows
aside in a quarantine with the rule they break. All checks run before any
table is written, because Parquet tables have no multi-table transaction.

Tables are written under a run folder on the shared checkpoint storage:
facts partitioned by year and quarter (so period filters prune files),
dimension and summaries as plain Parquet.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions import (MONEY, MONEY_SUM, archive_quarter, archive_year, clean_cnpj,
                                   is_archive_name, is_claims, normalize_registration,
                                   parse_amount, parse_int_text, parse_point_decimal)
from filingspark.functions.amounts import INTEGER_TEXT, POINT_DECIMAL
from filingspark.operators import checks
from filingspark.operators.ids import assign_ids
from filingspark.plans.claims import (SUMMARY_KEYS, registration_stats, registry_rows,
                                      summary_groups)
from filingspark.plans import sql_text as sql
from filingspark.sources import tables

log = logging.getLogger(__name__)

OPERATOR_COLUMNS = ["cnpj", "razao_social", "nome_fantasia", "modalidade", "uf"]
# Physical layout of each warehouse table: facts are partitioned by period so
# period filters prune files; the other two are small and stay unpartitioned.
TABLE_PARTITIONS = {"operadoras": [], "despesas_consolidadas": ["ano", "trimestre"],
                    "despesas_agregadas": []}
FACT_COLUMNS = ["id", "cnpj", "ano", "trimestre", "valor_despesas"]
CNPJ_MAX = 14
UF_MAX = 2
MAX_INTEGER_DIGITS = 13


# ---------------------------------------------------------------------------
# Operator dimension
# ---------------------------------------------------------------------------

def _with_key_count(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_n``, how many share the key; NULL for a NULL key.

    Counts are combined before they are shuffled, and rows without a key match
    nothing, so that neither meets in one task as it would in a window.
    """
    return rows.join(rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")), key, "left")


def operator_candidates(registry: DataFrame) -> DataFrame:
    """Distinct registry rows keyed by cleaned tax id, each with its rule breach (or NULL)."""
    cands = registry.select(clean_cnpj("cnpj").alias("cnpj"), "razao_social", "nome_fantasia",
                            "modalidade", "uf").distinct()
    rule = (F.when(F.col("cnpj").isNull() | (F.col("cnpj") == ""), "not_null")
            .when(F.length("cnpj") > CNPJ_MAX, "length")
            .when(F.col("_n") > 1, "conflict")
            .when(F.col("razao_social").isNull(), "not_null")
            .when(F.length("uf") > UF_MAX, "length"))
    return _with_key_count(cands, "cnpj").withColumn("rule", rule).drop("_n")


def build_operator_dimension(registry: DataFrame) -> DataFrame:
    """One row per loadable cleaned tax id with its registry attributes."""
    return operator_candidates(registry).filter(F.col("rule").isNull()).select(*OPERATOR_COLUMNS)


def rejected_operators(registry: DataFrame) -> DataFrame:
    """Registry rows set aside from the dimension, with the rule they break."""
    return operator_candidates(registry).filter(F.col("rule").isNotNull())


# ---------------------------------------------------------------------------
# Expense facts and summaries from the ledger
# ---------------------------------------------------------------------------

def projected_claims(ledger: DataFrame) -> DataFrame:
    """Claims lines narrowed to what the warehouse needs: key, amount, archive, member, line.

    Both the fact table and the summary table are built from this one
    projection, so a load reads the ledger (and its long descriptions) once.
    """
    return (ledger.filter(is_claims("descricao"))
            .select(normalize_registration("reg_ans").alias("registro"),
                    parse_amount("vl_saldo_final").alias("valor"),
                    "archive_name", "member_name", "line_no"))


def fact_rows_from_claims(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """Projected claims lines linked through their registration to every registry tax id.

    This join is per line, so it cannot be pre-aggregated; the registry is
    broadcast when it is small, otherwise adaptive execution splits the
    partitions of registrations that file many lines.
    """
    lines = (claims.filter(is_archive_name("archive_name") & F.col("registro").isNotNull())
             .select("registro",
                     archive_year("archive_name").alias("ano"),
                     archive_quarter("archive_name").alias("trimestre"),
                     F.col("valor").alias("valor_despesas"),
                     "member_name", "line_no"))
    reg = registry_rows(registry).select("registro", clean_cnpj("cnpj").alias("cnpj"))
    joined = lines.join(reg, "registro")
    return joined.filter(F.col("cnpj").isNotNull() & (F.col("cnpj") != "")
                         & F.col("valor_despesas").isNotNull())


def expense_fact_rows(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Claims lines linked through their registration to every registry tax id, typed."""
    return fact_rows_from_claims(projected_claims(ledger), registry)


FACT_ORDER = ["ano", "trimestre", "cnpj", "member_name", "line_no", "valor_despesas"]


def build_expense_facts(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Fact rows with ids 1..n ordered by period, tax id, member, line and amount."""
    return assign_ids(expense_fact_rows(ledger, registry), FACT_ORDER).select(*FACT_COLUMNS)


def aggregates_from_claims(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """Summary table rows from projected claims lines (see :func:`build_expense_aggregates`)."""
    positive = claims.filter(F.col("registro").isNotNull() & (F.col("valor") > 0))
    stats = registration_stats(positive.select("registro", "valor"))
    joined = stats.join(summary_groups(registry), "registro")
    per = joined.select(*SUMMARY_KEYS, (F.col("s") * F.col("k")).cast(MONEY_SUM).alias("total_despesas"),
                        (F.col("s") * 100).cast("decimal(38,0)").alias("_c"), F.col("n").alias("_n"))
    # Mean rounded half-up to cents on whole cents with integer division: exact.
    mean = (F.signum("_c") * F.expr("(2 * abs(_c) + _n) div (2 * _n)") / 100)
    shaped = per.select(*SUMMARY_KEYS, "total_despesas", mean.cast(MONEY).alias("media_despesas"))
    order = [F.col("total_despesas").desc()] + [F.col(c).asc_nulls_last() for c in SUMMARY_KEYS]
    with_ids = assign_ids(shaped, order)
    return with_ids.select("id", clean_cnpj("cnpj").alias("cnpj"), "uf", "total_despesas", "media_despesas")


def build_expense_aggregates(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Summary table rows: cleaned tax id, state, total and mean, ids by total descending.

    A total sums many amounts, so its column is wider than theirs: ``decimal(25,2)``.
    """
    return aggregates_from_claims(projected_claims(ledger), registry)


# ---------------------------------------------------------------------------
# Raw load files
# ---------------------------------------------------------------------------

def _integer_digits(c: Column) -> Column:
    return F.length(F.regexp_extract(c, r"\A[+-]?([0-9]+)", 1))


def typed_loads(loads: DataFrame) -> DataFrame:
    """Load rows with typed values (NULL when the text does not fit the column type)."""
    v = F.col("valor_despesas")
    valor = F.when(_integer_digits(v) <= MAX_INTEGER_DIGITS, parse_point_decimal(v))
    return loads.select("*", parse_int_text("ano").alias("_ano"),
                        parse_int_text("trimestre").alias("_tri"), valor.alias("_valor"))


def load_rule(typed: DataFrame) -> Column:
    """The first rule a typed load row breaks, or NULL (needs the ``_known`` flag)."""
    req = ["cnpj", "ano", "trimestre", "valor_despesas"]
    any_null = F.lit(False)
    for c in req:
        any_null = any_null | F.col(c).isNull()
    bad_type = ((F.length("cnpj") > CNPJ_MAX) | F.col("_ano").isNull() | F.col("_tri").isNull()
                | F.col("_valor").isNull())
    return (F.when(F.col("extra").isNotNull(), "extra_column")
            .when(any_null, "not_null")
            .when(bad_type, "type")
            .when(~F.col("_tri").between(1, 4), "range")
            .when(~F.col("_known"), "foreign_key"))


def classified_loads(loads: DataFrame, operators: DataFrame) -> DataFrame:
    """Every load row with its typed values and first broken rule."""
    flagged = checks.with_parent_flag(typed_loads(loads), operators, "cnpj")
    return flagged.withColumn("rule", load_rule(flagged))


def load_expense_file(loads: DataFrame, operators: DataFrame) -> DataFrame:
    """Valid load rows typed as facts, with their file and line."""
    return (classified_loads(loads, operators).filter(F.col("rule").isNull())
            .select("load_file", "line_no", "cnpj", F.col("_ano").alias("ano"),
                    F.col("_tri").alias("trimestre"), F.col("_valor").alias("valor_despesas")))


def quarantine_expense_loads(loads: DataFrame, operators: DataFrame) -> DataFrame:
    """Invalid load rows, raw text unchanged, each with the first rule it breaks."""
    return (classified_loads(loads, operators).filter(F.col("rule").isNotNull())
            .select("load_file", "line_no", "cnpj", "ano", "trimestre", "valor_despesas", "rule"))


def check_types(loads: DataFrame) -> DataFrame:
    """Raw load values that do not fit their column's type or length, one row per value."""
    v = F.col("valor_despesas")
    bad_valor = ~v.rlike(POINT_DECIMAL) | (_integer_digits(v) > MAX_INTEGER_DIGITS)
    offences = {
        "cnpj": F.length("cnpj") > CNPJ_MAX,
        "ano": ~F.col("ano").rlike(INTEGER_TEXT) | F.col("ano").try_cast("int").isNull(),
        "trimestre": ~F.col("trimestre").rlike(INTEGER_TEXT)
        | F.col("trimestre").try_cast("int").isNull(),
        "valor_despesas": bad_valor,
    }
    cells = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & cond, F.struct(F.lit(c).alias("coluna"),
                                                     F.col(c).alias("valor")))
        for c, cond in offences.items()]))
    return (loads.select("load_file", "line_no", F.explode(cells).alias("_o"))
            .select("load_file", "line_no", "_o.coluna", "_o.valor"))


def assign_load_ids(loads: DataFrame) -> DataFrame:
    """Ids 1..n for every load row, repeats included, in a reproducible order."""
    order = [F.col(c).asc_nulls_last() for c in
             ["load_file", "line_no", "cnpj", "valor_despesas", "ano", "trimestre", "extra"]]
    return assign_ids(loads, order).select("id", "load_file", "line_no")


# ---------------------------------------------------------------------------
# Checks over stored warehouse tables
# ---------------------------------------------------------------------------

def fact_null_violations(facts: DataFrame, operators: DataFrame) -> DataFrame:
    fact_rows = checks.check_not_null(facts, ["cnpj", "ano", "trimestre", "valor_despesas"],
                                      "expense_facts", "id")
    op_rows = checks.check_not_null(operators, ["cnpj", "razao_social"], "plan_operators", "cnpj")
    return fact_rows.unionByName(op_rows)


def quarter_range_violations(facts: DataFrame) -> DataFrame:
    return checks.check_range(facts, "trimestre", 1, 4).select("id", "cnpj", "ano", "trimestre")


def duplicate_operator_keys(operators: DataFrame) -> DataFrame:
    return checks.check_primary_key(operators, "cnpj")


def unknown_operator_facts(facts: DataFrame, operators: DataFrame) -> DataFrame:
    """Fact tax ids absent from the dimension, with row counts and totals.

    Facts are reduced per tax id first, so the anti join sees one row per id.
    """
    per = (facts.filter(F.col("cnpj").isNotNull()).groupBy("cnpj")
           .agg(F.count(F.lit(1)).alias("n_linhas"), F.sum("valor_despesas").alias("total")))
    return checks.missing_parent(per, operators, "cnpj")


def fact_quality_summary(facts: DataFrame, operators: DataFrame) -> DataFrame:
    """Violation counts per warehouse rule over facts and operators, zeros included."""
    flagged = checks.with_parent_flag(facts.select("cnpj", "ano", "trimestre", "valor_despesas"),
                                      operators, "cnpj")
    null_fact = (F.col("cnpj").isNull() | F.col("ano").isNull() | F.col("trimestre").isNull()
                 | F.col("valor_despesas").isNull())
    fact_counts = flagged.agg(
        F.count_if(null_fact).alias("fact_not_null"),
        F.count_if(F.col("trimestre").isNotNull() & ~F.col("trimestre").between(1, 4))
        .alias("fact_quarter_range"),
        F.count_if(F.col("cnpj").isNotNull() & ~F.col("_known")).alias("fact_foreign_key"))
    ops = _with_key_count(operators, "cnpj").withColumn("_dup", F.coalesce(F.col("_n") > 1, F.lit(False)))
    op_counts = ops.agg(
        F.count_if(F.col("cnpj").isNull() | F.col("razao_social").isNull()).alias("operator_not_null"),
        F.count_if("_dup").alias("operator_duplicate_key"),
        F.count_if((F.length("cnpj") > CNPJ_MAX) | (F.length("uf") > UF_MAX)).alias("operator_length"))

    def rows(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "regra", "violacoes")

    return rows(fact_counts).unionByName(rows(op_counts))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def build_operator_dimension_job(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Write the dimension and the set-aside tax ids with their rule; return the dimension."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "operator_dimension")
    registry = tables.operator_registry(spark, data_dir)
    rejected = _write(rejected_operators(registry), f"{out}/operator_rejects")
    log.info("operator dimension: %d rows set aside", rejected.count())
    return _write(build_operator_dimension(registry), f"{out}/operators")


def _reference_report(child: DataFrame, dimension: DataFrame, table: str) -> DataFrame:
    missing = checks.missing_parent(child.select("cnpj").distinct(), dimension, "cnpj")
    return missing.select(F.lit(table).alias("tabela"), "cnpj")


def build_expense_facts_job(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write facts partitioned by year and quarter and check their operator reference."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "expense_facts")
    ledger, registry = tables.account_lines(spark, data_dir), tables.operator_registry(spark, data_dir)
    facts = _write(build_expense_facts(ledger, registry), f"{out}/facts", ["ano", "trimestre"])
    dimension = build_operator_dimension(registry)
    report = _write(_reference_report(facts, dimension, "expense_facts"), f"{out}/missing_operators")
    log.info("expense facts: %d tax ids without an operator row", report.count())
    return facts.select(*FACT_COLUMNS)


def build_expense_aggregates_job(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Write the summary table and check its operator reference."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "expense_aggregates")
    ledger, registry = tables.account_lines(spark, data_dir), tables.operator_registry(spark, data_dir)
    summary = _write(build_expense_aggregates(ledger, registry), f"{out}/aggregates")
    dimension = build_operator_dimension(registry)
    report = _write(_reference_report(summary, dimension, "expense_aggregates"),
                    f"{out}/missing_operators")
    log.info("expense aggregates: %d tax ids without an operator row", report.count())
    return summary


def load_expense_file_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate load rows, write the quarantine and append valid rows to a fact table."""
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "load_expense_file")
    loads, ops = tables.expense_loads(spark, data_dir), tables.plan_operators(spark, data_dir)
    classified = _write(classified_loads(loads, ops).drop("_known"), f"{out}/classified")
    classified.filter(F.col("rule").isNotNull()).select(
        "load_file", "line_no", "cnpj", "ano", "trimestre", "valor_despesas", "rule") \
        .write.mode("append").parquet(f"{out}/quarantine")
    valid = classified.filter(F.col("rule").isNull()).select(
        "load_file", "line_no", "cnpj", F.col("_ano").alias("ano"),
        F.col("_tri").alias("trimestre"), F.col("_valor").alias("valor_despesas"))
    # A rebalance by period gives each period few files, and splits large ones.
    (valid.hint("rebalance", "ano", "trimestre").write.mode("append")
     .partitionBy("ano", "trimestre").parquet(f"{out}/facts"))
    return spark.read.schema(valid.schema).parquet(f"{out}/facts").select(*valid.columns)


def quarantine_expense_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_expense_loads(tables.expense_loads(spark, data_dir),
                                    tables.plan_operators(spark, data_dir))


def check_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_types(tables.expense_loads(spark, data_dir))


def assign_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_load_ids(tables.expense_loads(spark, data_dir))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_null_violations(tables.expense_facts(spark, data_dir),
                                tables.plan_operators(spark, data_dir))


def check_quarter_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_range_violations(tables.expense_facts(spark, data_dir))


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_operator_keys(tables.plan_operators(spark, data_dir))


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_operator_facts(tables.expense_facts(spark, data_dir),
                                  tables.plan_operators(spark, data_dir))


def fact_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_quality_summary(tables.expense_facts(spark, data_dir),
                                tables.plan_operators(spark, data_dir))


# ---------------------------------------------------------------------------
# Merging load batches into a fact table
# ---------------------------------------------------------------------------

class FactTable:
    """A fact table that grows by committed batches under one folder.

    Rows live in ``rows/batch=<id>``; ``batches`` lists each committed batch
    with the load files it merged. A batch is committed by appending its log
    entry after its rows are written, so a run stopped in between leaves rows
    that no reader sees, and a rerun merges the same load files again under a
    new batch id. Readers see only committed batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_path = f"{self.path}/rows"
        self.log_path = f"{self.path}/batches"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def log(self) -> DataFrame:
        if not self._exists(self.log_path):
            return self.spark.createDataFrame([], "batch string, load_file string")
        return self.spark.read.parquet(self.log_path)

    def read(self) -> DataFrame:
        if not self._exists(self.rows_path):
            return self.spark.createDataFrame(
                [], "id bigint, cnpj string, ano int, trimestre int, valor_despesas decimal(15,2)")
        committed = self.log().select("batch").distinct()
        rows = self.spark.read.parquet(self.rows_path)
        return rows.join(committed, "batch", "left_semi").select(*FACT_COLUMNS)

    def append(self, rows: DataFrame, load_files: DataFrame) -> str:
        import uuid

        batch = uuid.uuid4().hex
        rows.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(
            f"{self.rows_path}/batch={batch}")
        (load_files.select(F.lit(batch).alias("batch"), "load_file")
         .write.mode("append").parquet(self.log_path))
        return batch


def merge_expense_loads(table: FactTable, base_facts: DataFrame, loads: DataFrame,
                        operators: DataFrame) -> DataFrame:
    """Append the valid rows of load files not merged before, with ids after the largest.

    The first merge seeds the table with ``base_facts``. Load files already in
    the table's log are skipped, so rerunning a batch appends nothing.
    """
    if not table._exists(table.log_path):
        table.append(base_facts, base_facts.sparkSession.createDataFrame(
            [("base",)], "load_file string"))
    merged = table.log().select("load_file").distinct()
    new = loads.join(merged, "load_file", "left_anti")
    valid = load_expense_file(new, operators)
    if valid.limit(1).count() == 0:
        return table.read()
    current_max = table.read().agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    order = [F.col(c).asc_nulls_last() for c in ["load_file", "line_no", "valor_despesas"]]
    with_ids = assign_ids(valid, order, start=current_max + 1)
    table.append(with_ids, new.select("load_file").distinct())
    return table.read()


def merge_expense_loads_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the load batch into a fact table seeded from the stored facts."""
    from filingspark.session import run_dir

    table = FactTable(spark, out_dir or run_dir(spark, "merged_facts"))
    return merge_expense_loads(table, tables.expense_facts(spark, data_dir),
                               tables.expense_loads(spark, data_dir),
                               tables.plan_operators(spark, data_dir))


# ---------------------------------------------------------------------------
# Loading the three warehouse tables from the ledger
# ---------------------------------------------------------------------------

class LoadError(RuntimeError):
    """A warehouse load found rows that break a table rule."""


def write_warehouse_table(df: DataFrame, out_dir: str, table: str) -> str:
    """Write one warehouse table in its layout under ``out_dir``; returns its path."""
    path = f"{out_dir}/{table}"
    writer = df.write.mode("errorifexists")
    if TABLE_PARTITIONS[table]:
        # Sorted by tax id within each period, so that a lookup skips most row groups.
        keys = TABLE_PARTITIONS[table]
        writer = df.sortWithinPartitions(*keys, "cnpj").write.mode("errorifexists").partitionBy(*keys)
    writer.parquet(path)
    return path


def with_fact_rules(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """``facts`` with ``regras``, the rules that each row breaks.

    A row breaks ``not_null`` when a required column is NULL, ``range`` when
    its quarter lies outside 1..4 and ``foreign_key`` when its tax id is not
    in the dimension.
    """
    required = checks.null_columns(facts, ["cnpj", "ano", "trimestre", "valor_despesas"])
    broken = F.array_compact(F.array(
        F.when(F.size(required) > 0, F.lit("not_null")),
        F.when(F.col("trimestre").isNotNull() & ~F.col("trimestre").between(1, 4), F.lit("range")),
        F.when(F.col("cnpj").isNotNull() & ~F.col("_known"), F.lit("foreign_key"))))
    return (checks.with_parent_flag(facts, dimension, "cnpj")
            .select(*facts.columns, broken.alias("regras")))


def with_summary_rules(aggregates: DataFrame, dimension: DataFrame) -> DataFrame:
    """Summary rows with ``regras``: a missing value, or a tax id without an operator."""
    required = checks.null_columns(aggregates, ["cnpj", "total_despesas", "media_despesas"])
    broken = F.array_compact(F.array(
        F.when(F.size(required) > 0, F.lit("not_null")),
        F.when(F.col("cnpj").isNotNull() & ~F.col("_known"), F.lit("foreign_key"))))
    return (checks.with_parent_flag(aggregates, dimension, "cnpj")
            .select(*aggregates.columns, broken.alias("regras")))


def load_warehouse(spark: SparkSession, ledger: DataFrame, registry: DataFrame, out_dir: str,
                   on_error: str = "quarantine", claims: DataFrame | None = None) -> DataFrame:
    """Build, check and write ``operadoras``, ``despesas_consolidadas`` and ``despesas_agregadas``.

    Facts and summaries are staged once as Parquet, each row with the rules it
    breaks, before any table is written. With ``on_error="fail"`` any broken
    rule raises :class:`LoadError` and no table is written; with
    ``"quarantine"`` the rows that break one go to ``quarantine/<table>``, whole
    and with their rules, and the rest is loaded.
    Returns one report row per table: rows loaded and rows set aside.
    ``claims`` may pass in an already stored :func:`projected_claims` of the
    ledger, so a caller that needs it too reads the ledger once.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    from filingspark.session import run_dir

    staging = run_dir(spark, "warehouse_staging")
    dimension = _write(build_operator_dimension(registry), f"{staging}/operadoras")
    rejects = _write(rejected_operators(registry), f"{staging}/rejeitadas")
    if claims is None:
        # Facts and summaries both start from this narrow projection, and sorting reads it twice.
        claims = _write(projected_claims(ledger), f"{staging}/claims")
    facts = assign_ids(fact_rows_from_claims(claims, registry), FACT_ORDER).select(*FACT_COLUMNS)
    staged = {
        "despesas_consolidadas": _write(with_fact_rules(facts, dimension), f"{staging}/facts"),
        "despesas_agregadas": _write(with_summary_rules(aggregates_from_claims(claims, registry), dimension),
                                     f"{staging}/aggregates"),
    }
    counts = {name: df.agg(F.count_if(F.size("regras") == 0).alias("good"),
                           F.count_if(F.size("regras") > 0).alias("bad")).first()
              for name, df in staged.items()}
    if on_error == "fail" and any(c.bad for c in counts.values()):
        sample = [tuple(r) for df in staged.values() for r in df.filter(F.size("regras") > 0).limit(3).collect()]
        raise LoadError(f"{sum(c.bad for c in counts.values())} rows break a rule, for example {sample}")
    write_warehouse_table(dimension, out_dir, "operadoras")
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/quarantine/operadoras")
    report = [("operadoras", f"{out_dir}/operadoras", dimension.count(), rejects.count())]
    for name, df in staged.items():
        df.filter(F.size("regras") > 0).write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{name}")
        good = df.filter(F.size("regras") == 0).drop("regras")
        write_warehouse_table(good, out_dir, name)
        report.append((name, f"{out_dir}/{name}", counts[name].good, counts[name].bad))
    return spark.createDataFrame(report, "tabela string, caminho string, linhas bigint, rejeitadas bigint")


def load_warehouse_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the warehouse from the ledger and registry, quarantining rule breaches."""
    from filingspark.session import run_dir

    return load_warehouse(spark, tables.account_lines(spark, data_dir),
                          tables.operator_registry(spark, data_dir),
                          out_dir or run_dir(spark, "warehouse"))


def index_warehouse_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store facts and operators in the order of their lookups; returns the stored facts.

    Facts lie in a folder per year and quarter, sorted by tax id; operators are
    sorted by state. Readers then skip the row groups that a lookup cannot match.
    """
    from filingspark.session import run_dir

    out = out_dir or run_dir(spark, "indexed_tables")
    facts, ops = tables.expense_facts(spark, data_dir), tables.plan_operators(spark, data_dir)
    ops.repartitionByRange("uf").sortWithinPartitions("uf").write.mode("errorifexists").parquet(f"{out}/operadoras")
    path = write_warehouse_table(facts.repartitionByRange("ano", "trimestre", "cnpj"), out, "despesas_consolidadas")
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


# ---------------------------------------------------------------------------
# Loading the three tables from ';' CSV load files
# ---------------------------------------------------------------------------

# Columns of each load file, in file order (the files have a header and no id).
OPERATOR_FILE_COLUMNS = ["cnpj", "razao_social", "nome_fantasia", "modalidade", "uf"]
FACT_FILE_COLUMNS = ["cnpj", "ano", "trimestre", "valor_despesas"]
SUMMARY_FILE_COLUMNS = ["cnpj", "uf", "total_despesas", "media_despesas"]


def read_load_file(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A ``;`` UTF-8 load file bound by position, every value as text.

    One more column than the table has catches lines with a surplus field;
    an unquoted empty field is NULL and a quoted empty field stays empty.
    The source file of each row is kept for the quarantine.
    """
    from pyspark.sql import types as T

    from filingspark.sources.csv import SEMICOLON_CSV, UNUSED_NULL_MARKER

    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns + ["extra"]])
    return (spark.read.schema(schema).options(**SEMICOLON_CSV).option("encoding", "UTF-8")
            .option("nullValue", UNUSED_NULL_MARKER).option("emptyValue", "")
            .option("mode", "PERMISSIVE").csv(path)
            .withColumn("load_file", F.input_file_name()))


def classify_operator_rows(ops: DataFrame) -> DataFrame:
    """Operator load rows with the first rule each breaks (NULL when loadable)."""
    rule = (F.when(F.col("extra").isNotNull(), "extra_column")
            .when(F.col("cnpj").isNull() | F.col("razao_social").isNull(), "not_null")
            .when((F.length("cnpj") > CNPJ_MAX) | (F.length("uf") > UF_MAX), "type")
            .when(F.col("_n") > 1, "primary_key"))
    return _with_key_count(ops, "cnpj").withColumn("rule", rule).drop("_n")


def classify_summary_rows(summary: DataFrame, operators: DataFrame) -> DataFrame:
    """Summary load rows typed, with the first rule each breaks (NULL when loadable)."""
    mean, total = F.col("media_despesas"), F.col("total_despesas")
    typed = summary.select("*", F.when(total.rlike(POINT_DECIMAL), total.try_cast(MONEY_SUM)).alias("_total"),
                           F.when(_integer_digits(mean) <= MAX_INTEGER_DIGITS, parse_point_decimal(mean)).alias("_media"))
    flagged = checks.with_parent_flag(typed, operators, "cnpj")
    bad_type = ((F.length("cnpj") > CNPJ_MAX) | (F.length("uf") > UF_MAX)
                | (F.col("total_despesas").isNotNull() & F.col("_total").isNull())
                | (F.col("media_despesas").isNotNull() & F.col("_media").isNull()))
    rule = (F.when(F.col("extra").isNotNull(), "extra_column")
            .when(F.col("cnpj").isNull(), "not_null")
            .when(bad_type, "type")
            .when(~F.col("_known"), "foreign_key"))
    return flagged.withColumn("rule", rule)


def load_warehouse_files(spark: SparkSession, operators_path: str, facts_path: str,
                         summary_path: str, out_dir: str, on_error: str = "fail") -> DataFrame:
    """Load ``operadoras``, ``despesas_consolidadas`` and ``despesas_agregadas`` from load files.

    The dimension is checked first and only its loadable rows serve as the
    parent of the other two. Every rule is checked before anything is
    written: with ``on_error="fail"`` any breach raises :class:`LoadError`;
    with ``"quarantine"`` offending rows go to ``quarantine/<table>`` with
    their rule. Surrogate ids follow a stated order (tax id, period, amount),
    not file order, so a reload assigns the same ids.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    from filingspark.session import checkpoint_root

    checkpoint_root(spark)
    ops = classify_operator_rows(read_load_file(spark, operators_path, OPERATOR_FILE_COLUMNS)) \
        .checkpoint(eager=True)
    dimension = ops.filter(F.col("rule").isNull()).select(*OPERATOR_COLUMNS)
    facts = classified_loads(read_load_file(spark, facts_path, FACT_FILE_COLUMNS), dimension) \
        .checkpoint(eager=True)
    summary = classify_summary_rows(read_load_file(spark, summary_path, SUMMARY_FILE_COLUMNS),
                                    dimension).checkpoint(eager=True)
    bad = {"operadoras": ops.filter(F.col("rule").isNotNull()),
           "despesas_consolidadas": facts.filter(F.col("rule").isNotNull()),
           "despesas_agregadas": summary.filter(F.col("rule").isNotNull())}
    counts = {name: df.count() for name, df in bad.items()}
    if on_error == "fail" and any(counts.values()):
        raise LoadError(f"rule violations per table: {counts}")
    for name, df in bad.items():
        df.drop("_known", "_ano", "_tri", "_valor", "_total", "_media") \
            .write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{name}")
    write_warehouse_table(dimension, out_dir, "operadoras")
    fact_rows = facts.filter(F.col("rule").isNull()).select(
        "cnpj", F.col("_ano").alias("ano"), F.col("_tri").alias("trimestre"),
        F.col("_valor").alias("valor_despesas"))
    write_warehouse_table(assign_ids(fact_rows, ["cnpj", "ano", "trimestre", "valor_despesas"])
                          .select(*FACT_COLUMNS), out_dir, "despesas_consolidadas")
    summary_rows = summary.filter(F.col("rule").isNull()).select(
        "cnpj", "uf", F.col("_total").alias("total_despesas"), F.col("_media").alias("media_despesas"))
    order = [F.col(c).asc_nulls_last() for c in ["cnpj", "uf", "total_despesas", "media_despesas"]]
    write_warehouse_table(assign_ids(summary_rows, order)
                          .select("id", "cnpj", "uf", "total_despesas", "media_despesas"),
                          out_dir, "despesas_agregadas")
    report = [(name, f"{out_dir}/{name}", spark.read.parquet(f"{out_dir}/{name}").count(), counts[name])
              for name in bad]
    return spark.createDataFrame(report, "tabela string, caminho string, linhas bigint, rejeitadas bigint")


# ---------------------------------------------------------------------------
# Reference statements (DuckDB, tables registered as views)
# ---------------------------------------------------------------------------

_REG = sql.norm_reg("reg_ans")
_AMOUNT = sql.amount("vl_saldo_final")

BUILD_OPERATOR_DIMENSION_SQL = f"""
WITH c AS (
  SELECT DISTINCT {sql.clean_cnpj('cnpj')} AS cnpj, razao_social, nome_fantasia, modalidade, uf
  FROM operator_registry
), n AS (SELECT *, count(*) OVER (PARTITION BY cnpj) AS k FROM c)
SELECT cnpj, razao_social, nome_fantasia, modalidade, uf FROM n
WHERE cnpj IS NOT NULL AND cnpj <> '' AND length(cnpj) <= 14 AND k = 1
  AND razao_social IS NOT NULL AND (uf IS NULL OR length(uf) <= 2)
"""

BUILD_EXPENSE_FACTS_SQL = f"""
WITH l AS (
  SELECT {_REG} AS registro, substr(archive_name, 3, 4)::INT AS ano,
         substr(archive_name, 1, 1)::INT AS trimestre, {_AMOUNT} AS valor_despesas,
         member_name, line_no
  FROM account_lines
  WHERE {sql.claims('descricao')} AND regexp_full_match(archive_name, '[1-4]T[0-9]{{4}}\\.zip')
), j AS (
  SELECT {sql.clean_cnpj('r.cnpj')} AS cnpj, l.*
  FROM l JOIN operator_registry r ON {sql.norm_reg('r.registro_operadora')} = l.registro
)
SELECT row_number() OVER (ORDER BY ano, trimestre, cnpj, member_name, line_no, valor_despesas) AS id,
       cnpj, ano, trimestre, valor_despesas
FROM j WHERE cnpj IS NOT NULL AND cnpj <> '' AND valor_despesas IS NOT NULL
"""

BUILD_EXPENSE_AGGREGATES_SQL = f"""
WITH l AS (
  SELECT {_REG} AS registro, {_AMOUNT} AS valor FROM account_lines WHERE {sql.claims('descricao')}
), g AS (
  SELECT r.razao_social, r.uf, r.cnpj, l.registro, r.modalidade, sum(l.valor) AS s, count(*) AS n
  FROM l JOIN operator_registry r ON {sql.norm_reg('r.registro_operadora')} = l.registro
  WHERE l.valor > 0 AND r.razao_social IS NOT NULL AND r.uf IS NOT NULL AND r.cnpj IS NOT NULL
    AND r.modalidade IS NOT NULL
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY s DESC, razao_social, uf, cnpj, registro, modalidade) AS id,
       {sql.clean_cnpj('cnpj')} AS cnpj, uf, s::DECIMAL(25,2) AS total_despesas,
       CAST(sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)) / 100 AS DECIMAL(15,2))
         AS media_despesas
FROM g
"""

_LOAD_CHECKS = """
  SELECT *,
    CASE WHEN regexp_full_match(ano, '[+-]?[0-9]+') THEN TRY_CAST(ano AS INTEGER) END AS a,
    CASE WHEN regexp_full_match(trimestre, '[+-]?[0-9]+') THEN TRY_CAST(trimestre AS INTEGER) END AS t,
    CASE WHEN regexp_full_match(valor_despesas, '[+-]?[0-9]+(\\.[0-9]+)?')
          AND length(regexp_extract(valor_despesas, '^[+-]?([0-9]+)', 1)) <= 13
         THEN TRY_CAST(valor_despesas AS DECIMAL(15,2)) END AS v,
    cnpj IN (SELECT cnpj FROM plan_operators WHERE cnpj IS NOT NULL) AS known
  FROM expense_loads
"""

_LOAD_RULE = """
    CASE WHEN extra IS NOT NULL THEN 'extra_column'
         WHEN cnpj IS NULL OR ano IS NULL OR trimestre IS NULL OR valor_despesas IS NULL THEN 'not_null'
         WHEN length(cnpj) > 14 OR a IS NULL OR t IS NULL OR v IS NULL THEN 'type'
         WHEN t NOT BETWEEN 1 AND 4 THEN 'range'
         WHEN NOT known THEN 'foreign_key' END
"""

LOAD_EXPENSE_FILE_SQL = f"""
WITH c AS ({_LOAD_CHECKS})
SELECT load_file, line_no, cnpj, a AS ano, t AS trimestre, v AS valor_despesas
FROM c WHERE ({_LOAD_RULE}) IS NULL
"""

QUARANTINE_EXPENSE_LOADS_SQL = f"""
WITH c AS ({_LOAD_CHECKS})
SELECT load_file, line_no, cnpj, ano, trimestre, valor_despesas, {_LOAD_RULE} AS rule
FROM c WHERE ({_LOAD_RULE}) IS NOT NULL
"""

CHECK_TYPES_SQL = """
SELECT load_file, line_no, 'cnpj' AS coluna, cnpj AS valor FROM expense_loads
  WHERE length(cnpj) > 14
UNION ALL
SELECT load_file, line_no, 'ano', ano FROM expense_loads
  WHERE ano IS NOT NULL AND (NOT regexp_full_match(ano, '[+-]?[0-9]+') OR TRY_CAST(ano AS INTEGER) IS NULL)
UNION ALL
SELECT load_file, line_no, 'trimestre', trimestre FROM expense_loads
  WHERE trimestre IS NOT NULL
    AND (NOT regexp_full_match(trimestre, '[+-]?[0-9]+') OR TRY_CAST(trimestre AS INTEGER) IS NULL)
UNION ALL
SELECT load_file, line_no, 'valor_despesas', valor_despesas FROM expense_loads
  WHERE valor_despesas IS NOT NULL
    AND (NOT regexp_full_match(valor_despesas, '[+-]?[0-9]+(\\.[0-9]+)?')
         OR length(regexp_extract(valor_despesas, '^[+-]?([0-9]+)', 1)) > 13)
"""

ASSIGN_IDS_SQL = """
SELECT row_number() OVER (ORDER BY load_file NULLS LAST, line_no NULLS LAST, cnpj NULLS LAST,
                          valor_despesas NULLS LAST, ano NULLS LAST, trimestre NULLS LAST,
                          extra NULLS LAST) AS id, load_file, line_no
FROM expense_loads
"""

CHECK_NOT_NULL_SQL = """
SELECT 'expense_facts' AS tabela, id::VARCHAR AS chave, c AS coluna
FROM expense_facts, unnest(['cnpj', 'ano', 'trimestre', 'valor_despesas']) u(c)
WHERE (c = 'cnpj' AND cnpj IS NULL) OR (c = 'ano' AND ano IS NULL)
   OR (c = 'trimestre' AND trimestre IS NULL) OR (c = 'valor_despesas' AND valor_despesas IS NULL)
UNION ALL
SELECT 'plan_operators', cnpj, 'cnpj' FROM plan_operators WHERE cnpj IS NULL
UNION ALL
SELECT 'plan_operators', cnpj, 'razao_social' FROM plan_operators WHERE razao_social IS NULL
"""

CHECK_QUARTER_RANGE_SQL = """
SELECT id, cnpj, ano, trimestre FROM expense_facts
WHERE trimestre IS NOT NULL AND trimestre NOT BETWEEN 1 AND 4
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT cnpj, count(*) AS n_linhas,
       count(DISTINCT (cnpj, razao_social, nome_fantasia, modalidade, uf)) AS n_distintas
FROM plan_operators WHERE cnpj IS NOT NULL GROUP BY cnpj HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT cnpj, count(*) AS n_linhas, sum(valor_despesas) AS total
FROM expense_facts
WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM plan_operators WHERE cnpj IS NOT NULL)
GROUP BY cnpj
"""

FACT_QUALITY_SUMMARY_SQL = """
WITH k AS (SELECT DISTINCT cnpj FROM plan_operators WHERE cnpj IS NOT NULL),
d AS (SELECT cnpj, count(*) AS n FROM plan_operators WHERE cnpj IS NOT NULL GROUP BY cnpj)
SELECT 'fact_not_null' AS regra, count(*) AS violacoes FROM expense_facts
  WHERE cnpj IS NULL OR ano IS NULL OR trimestre IS NULL OR valor_despesas IS NULL
UNION ALL SELECT 'fact_quarter_range', count(*) FROM expense_facts
  WHERE trimestre IS NOT NULL AND trimestre NOT BETWEEN 1 AND 4
UNION ALL SELECT 'fact_foreign_key', count(*) FROM expense_facts
  WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM k)
UNION ALL SELECT 'operator_not_null', count(*) FROM plan_operators
  WHERE cnpj IS NULL OR razao_social IS NULL
UNION ALL SELECT 'operator_duplicate_key', coalesce(sum(n), 0) FROM d WHERE n > 1
UNION ALL SELECT 'operator_length', count(*) FROM plan_operators
  WHERE length(cnpj) > 14 OR length(uf) > 2
"""
