"""Whole jobs over the sample tables: exports, warehouse load, consolidation and refresh."""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filingspark.plans import claims, consolidation, discovery, refresh, warehouse
from filingspark.session import local_path
from filingspark.sources import tables


def test_export_summary_files(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    files = refresh.export_summary_files(spark, sf001, out).collect()
    kinds = {(r.conteudo, r.formato) for r in files}
    assert kinds == {("consolidado_despesas", "csv"), ("consolidado_despesas", "zip"),
                     ("despesas_agregadas", "csv"), ("despesas_agregadas", "zip")}
    summary_rows = 0
    for r in files:
        path = local_path(r.caminho)
        if r.formato == "zip" and r.conteudo == "despesas_agregadas":
            with zipfile.ZipFile(path) as z:
                text = z.read("despesas_agregadas.csv").decode("utf-8")
            assert text.startswith("\ufeffRazaoSocial;UF;CNPJ;RegistroANS;MODALIDADE;")
            summary_rows += len(list(csv.reader(io.StringIO(text)))) - 1
        if r.formato == "csv":
            assert open(path, "rb").read(3) == b"\xef\xbb\xbf"
    expected = claims.latest_quarters_expense_summary_job(spark, sf001).count()
    assert summary_rows == expected


def test_load_warehouse_report_adds_up(spark, sf001, scratch_dir):
    ledger, registry = tables.account_lines(spark, sf001), tables.operator_registry(spark, sf001)
    out = os.path.join(scratch_dir, "wh")
    report = {r.tabela: r for r in warehouse.load_warehouse(spark, ledger, registry, out).collect()}
    built_facts = warehouse.build_expense_facts(ledger, registry).count()
    facts = report["despesas_consolidadas"]
    assert facts.linhas + facts.rejeitadas == built_facts
    loaded = spark.read.parquet(os.path.join(out, "despesas_consolidadas"))
    dimension = spark.read.parquet(os.path.join(out, "operadoras"))
    assert loaded.join(dimension, "cnpj", "left_anti").count() == 0
    assert loaded.filter(~F.col("trimestre").between(1, 4)).count() == 0
    with pytest.raises(warehouse.LoadError):
        warehouse.load_warehouse(spark, ledger, registry, os.path.join(scratch_dir, "wh2"),
                                 on_error="fail")
    assert not os.path.exists(os.path.join(scratch_dir, "wh2", "operadoras"))


def nulls_first(row):
    return tuple((v is not None, v or "") for v in row)


def test_consolidation_matches_python(spark, sf01, data_root):
    got = sorted((tuple(r) for r in consolidation.consolidate_expenses(
        tables.listing_pages(spark, sf01), tables.filing_files(spark, sf01)).collect()),
        key=nulls_first)
    newest = {r.archive_name for r in discovery.latest_quarters(tables.listing_pages(spark, sf01))
              .collect()}
    expected = []
    for row in pq.read_table(os.path.join(sf01, "filing_files.parquet")).to_pylist():
        if row["archive_name"] not in newest or not row["member_name"].lower().endswith(".csv"):
            continue
        lines = row["content"].decode("latin-1").replace("\r\n", "\n").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        records = list(csv.reader(lines, delimiter=";"))
        header = [h.strip().upper() for h in records[0]]
        if "DESCRICAO" not in header:
            continue

        def field(rec, name):
            if name not in header or header.index(name) >= len(rec):
                return None
            return rec[header.index(name)] or None
        for rec in records[1:]:
            d = field(rec, "DESCRICAO")
            if d and re.search("EVENTOS|SINISTROS", d, re.IGNORECASE):
                a = row["archive_name"]
                expected.append((field(rec, "REG_ANS"), d, field(rec, "VL_SALDO_FINAL"), a[:2], a[2:6]))
    assert got == sorted(expected, key=nulls_first)
