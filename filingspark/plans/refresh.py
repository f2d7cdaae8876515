"""Scheduled refresh: every stage in order, each reading what the previous one wrote.

1. discovery: newest archives on the portal's listing pages;
2. consolidation: claims lines of those archives' members, exported as CSV and ZIP;
3. summary: per-operator expense summary over the landed ledger, exported;
4. warehouse: operator, fact and summary tables loaded under all rules;
5. reports: top growth operators, top states and operators above the mean,
   computed from the freshly loaded warehouse tables.

The refresh returns one report row per step with its output and row count.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from filingspark.plans import analytics, claims, consolidation, discovery, warehouse
from filingspark.session import checkpoint_root, run_dir
from filingspark.sources import tables

REPORT_SCHEMA = "etapa string, caminho string, linhas bigint, segundos double"


def _listing(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(root, True)
    out = []
    while files.hasNext():
        st = files.next()
        name = st.getPath().toString()
        if not st.getPath().getName().startswith(("_", ".")):
            out.append((name, st.getLen()))
    return out


def export_summary_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the consolidated ledger and the summary as BOM CSV and ZIP; list the files."""
    out = out_dir or run_dir(spark, "export_summary_files")
    claims.latest_quarters_expense_summary_job(spark, data_dir, out)
    rows = [(kind, fmt, path, size)
            for kind in ("consolidado_despesas", "despesas_agregadas")
            for fmt in ("csv", "zip")
            for path, size in _listing(spark, f"{out}/{kind}_{fmt}")]
    return spark.createDataFrame(rows, "conteudo string, formato string, caminho string, bytes bigint")


def end_to_end_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "refresh")
    checkpoint_root(spark)
    report = []

    def step(name: str, path: str, df: DataFrame, started: float) -> None:
        report.append((name, path, df.count(), round(time.time() - started, 3)))

    t = time.time()
    newest = discovery.latest_quarters(tables.listing_pages(spark, data_dir))
    newest.write.parquet(f"{out}/latest_quarters")
    step("discovery", f"{out}/latest_quarters", spark.read.parquet(f"{out}/latest_quarters"), t)

    t = time.time()
    ledger = consolidation.consolidate_expenses_job(spark, data_dir, f"{out}/consolidation")
    step("consolidation", f"{out}/consolidation", ledger, t)

    # The ledger is read once: its claims projection feeds the summary and the warehouse.
    t = time.time()
    ledger, registry = tables.account_lines(spark, data_dir), tables.operator_registry(spark, data_dir)
    projection = warehouse.projected_claims(ledger).checkpoint(eager=True)
    summary = claims.publish_summary(claims.expense_summary_from_claims(projection, registry),
                                     f"{out}/summary")
    step("summary", f"{out}/summary", summary, t)

    t = time.time()
    loaded = warehouse.load_warehouse(spark, ledger, registry, f"{out}/warehouse",
                                      claims=projection)
    step("warehouse", f"{out}/warehouse", loaded, t)

    facts = spark.read.parquet(f"{out}/warehouse/despesas_consolidadas")
    operators = spark.read.parquet(f"{out}/warehouse/operadoras")
    for name, df in [("top_growth_operators", analytics.top_growth_operators(facts, operators)),
                     ("top_states", analytics.top_states(facts, operators)),
                     ("operators_above_mean", analytics.operators_above_mean(facts))]:
        t = time.time()
        df.write.parquet(f"{out}/reports/{name}")
        step(name, f"{out}/reports/{name}", spark.read.parquet(f"{out}/reports/{name}"), t)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def export_summary_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_summary_files(spark, data_dir)


def end_to_end_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return end_to_end_refresh(spark, data_dir)
