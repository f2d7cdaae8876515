"""Small hand-built inputs with known answers: listing pages, archives, registry, warehouse.

All rows here are invented for the tests.
"""

from __future__ import annotations

import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from filingspark.operators import checks
from filingspark.plans import claims, consolidation, discovery, warehouse
from filingspark.sources import csv as csvio
from filingspark.sources import members

BASE = "https://portal.test/ledger/"

ROOT_HTML = """<html><body>
<a href="../">up</a> <a href="2024/">2024</a> <A HREF='2025/'>2025</A> <a href="2023">no slash</a>
<a href="docs/">docs</a> <a href="/old/2022/">old</a> <a name="x">no href</a>
<!-- <a href="2021/">commented</a> -->
<script>var s = '<a href="2020/">in script</a>';</script>
</body></html>"""
Y2025_HTML = """<a href="1T2025.zip">1T2025.zip</a> <a href="2T2025.zip">2T2025.zip</a>
<a href="5T2025.zip">x</a> <a href="3t2025.zip">x</a> <a href="4T2025.ZIP">x</a>"""
Y2024_HTML = '<a href="3T2024.zip">3T2024.zip</a> <a href="4T2024.zip">4T2024.zip</a>'


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(BASE, ROOT_HTML), (BASE + "2025/", Y2025_HTML),
                                  (BASE + "2024/", Y2024_HTML)], "url string, html string")


MEMBERS = [
    ("4T2024.zip", "a.csv",
     "REG_ANS;DESCRICAO;VL_SALDO_FINAL;EXTRA\r\n100001;EVENTOS INDENIZÁVEIS;1.000,00;x\r\n"
     "100002;Sinistros a liquidar;500,00;x\r\n100001;RECEITAS;9.999,99;x\r\n100003;;7,00;x\r\n"),
    ("1T2025.zip", "B.CSV",
     "vl_saldo_final ; reg_ans;Descricao\n2.000,00;100001.0;eventos\n0,00;100002;EVENTOS\n"
     "-50,00;100002;EVENTOS\n300,00;999999;EVENTOS\n"),
    ("1T2025.zip", "no_description.csv", "REG_ANS;VL_SALDO_FINAL\n100001;1,00\n"),
    ("1T2025.zip", "notes.txt", "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n100001;EVENTOS;1,00\n"),
    ("2T2025.zip", "sub/d.csv",
     'REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n100001;"EVENTOS; ""avisados""";3.000,00\r\n'
     "100003;SINISTROS;750,50\r\n100003;SINISTROS;abc\r\n100004;EVENTOS;40,00\r\n"),
    ("2T2025.zip", "no_amount.csv", "REG_ANS;DESCRICAO\n100002;EVENTOS\n"),
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(f"{BASE}{a[2:6]}/{a}!/{m}", a, m, text.encode("latin-1")) for a, m, text in MEMBERS]
    return spark.createDataFrame(rows, "path string, archive_name string, member_name string, "
                                       "content binary")


REGISTRY = """REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF
100001;11222333000181;ALFA SAÚDE;Medicina de Grupo;SP
100002;01234567000195;BETA;Cooperativa Médica;RJ
100003;11222333000180;GAMA;Autogestão;MG
100004;11222334000126;DELTA;Filantropia;
100005;11222335000170;ÔMEGA;Seguradora;BA
"""


def test_year_and_archive_links(spark, pages):
    years = sorted(r.year_dir for r in discovery.year_links(pages).collect())
    assert years == ["2024/", "2025/"]
    names = sorted(r.archive_name for r in discovery.archive_links(pages).collect())
    assert names == ["1T2025.zip", "2T2025.zip", "3T2024.zip", "4T2024.zip"]
    latest = discovery.latest_quarters(pages).orderBy("rank").collect()
    assert [(r.rank, r.archive_name) for r in latest] == [
        (1, "2T2025.zip"), (2, "1T2025.zip"), (3, "4T2024.zip")]
    assert latest[0].url == BASE + "2025/2T2025.zip"


def test_consolidation_binds_by_header_and_skips_members(spark, pages, files):
    ledger = consolidation.consolidate_expenses(pages, files)
    rows = ledger.collect()
    assert ledger.columns == ["REG_ANS", "DESCRICAO", "VL_SALDO_FINAL", "Trimestre", "Ano"]
    assert len(rows) == 11
    per = {}
    for r in rows:
        per[(r.Trimestre, r.Ano)] = per.get((r.Trimestre, r.Ano), 0) + 1
    assert per == {("4T", "2024"): 2, ("1T", "2025"): 4, ("2T", "2025"): 5}
    assert sum(1 for r in rows if r.VL_SALDO_FINAL is None) == 1
    assert any(r.DESCRICAO == 'EVENTOS; "avisados"' for r in rows)
    assert any(r.REG_ANS == "100001.0" for r in rows)


def test_consolidation_of_nothing_keeps_schema(spark, files):
    empty_pages = spark.createDataFrame([(BASE, "<p>none</p>")], "url string, html string")
    ledger = consolidation.consolidate_expenses(empty_pages, files)
    assert ledger.count() == 0
    assert ledger.columns == ["REG_ANS", "DESCRICAO", "VL_SALDO_FINAL", "Trimestre", "Ano"]


def test_member_inventory(spark, files):
    inv = {r.member_name: r for r in members.member_inventory(files).collect()}
    assert inv["notes.txt"].is_csv is False and inv["notes.txt"].data_lines == 0
    assert inv["B.CSV"].columns == ["VL_SALDO_FINAL", "REG_ANS", "DESCRICAO"]
    assert inv["no_description.csv"].has_descricao is False
    assert inv["no_amount.csv"].has_valor is False
    assert (inv["sub/d.csv"].data_lines, inv["sub/d.csv"].claims_lines) == (4, 4)
    assert (inv["a.csv"].data_lines, inv["a.csv"].claims_lines) == (4, 2)


def _registry(spark, scratch_dir, text):
    path = os.path.join(scratch_dir, "registry.csv")
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    return csvio.project_registry(csvio.scan_registry_csv(spark, path))


def test_summary_over_consolidated_export(spark, pages, files, scratch_dir):
    ledger = consolidation.consolidate_expenses(pages, files)
    csvio.write_csv_bom(ledger, os.path.join(scratch_dir, "ledger"))
    back = csvio.consolidated_as_ledger(
        csvio.scan_consolidated_csv(spark, os.path.join(scratch_dir, "ledger")))
    registry = _registry(spark, scratch_dir, REGISTRY)
    rows = [tuple(r) for r in claims.expense_summary(back, registry).collect()]
    assert rows == [
        ("ALFA SAÚDE", "SP", "11222333000181", "100001", "Medicina de Grupo",
         Decimal("6000.00"), 2000.0, 1000.0),
        ("GAMA", "MG", "11222333000180", "100003", "Autogestão", Decimal("750.50"), 750.5, None),
        ("BETA", "RJ", "01234567000195", "100002", "Cooperativa Médica", Decimal("500.00"),
         500.0, None),
    ]


def test_repeated_registry_row_and_other_key_name(spark, pages, files, scratch_dir):
    ledger = csvio.consolidated_as_ledger(consolidation.consolidate_expenses(pages, files))
    text = REGISTRY.replace("REGISTRO_OPERADORA", "REGISTRO_ANS") + \
        "100002;01234567000195;BETA;Cooperativa Médica;RJ\n"
    registry = _registry(spark, scratch_dir, text)
    beta = [r for r in claims.expense_summary(ledger, registry).collect() if r.RazaoSocial == "BETA"]
    assert [(r.Total_Despesas, r.Media_Trimestral, r.Desvio_Padrao) for r in beta] == [
        (Decimal("1000.00"), 500.0, 0.0)]


def test_enriched_lines_carry_validity_flag(spark, pages, files, scratch_dir):
    ledger = csvio.consolidated_as_ledger(consolidation.consolidate_expenses(pages, files)) \
        .withColumn("member_name", F.lit("m")).withColumn("line_no", F.lit(1).cast("long"))
    registry = _registry(spark, scratch_dir, REGISTRY)
    flags = {(r.REG_ANS, r.CNPJ_VALIDO) for r in claims.enrich_with_registry(ledger, registry).collect()}
    assert ("100003", False) in flags and ("100002", True) in flags and ("999999", False) in flags


# Warehouse: one letter is both the tax id and the legal name of an operator.
OPERATORS = [("A", "A", None, None, "SP"), ("B", "B", None, None, "SP"), ("C", "C", None, None, "RJ"),
             ("D", "D", None, None, None), ("E", "E", None, None, "MG"), ("F", "F", None, None, "BA")]
FACTS = [("A", 2024, 4, "100"), ("A", 2024, 4, "200"), ("A", 2025, 2, "300"), ("B", 2025, 1, "400"),
         ("B", 2025, 2, "100"), ("C", 2024, 4, "0"), ("C", 2025, 2, "900"), ("D", 2025, 1, "50"),
         ("E", 2025, 1, "500"), ("E", 2025, 1, "450")]


@pytest.fixture(scope="module")
def warehouse_tables(spark):
    ops = spark.createDataFrame(OPERATORS, "cnpj string, razao_social string, nome_fantasia string, "
                                           "modalidade string, uf string")
    facts = spark.createDataFrame([(i + 1, c, a, t, Decimal(v)) for i, (c, a, t, v) in enumerate(FACTS)],
                                  "id long, cnpj string, ano int, trimestre int, "
                                  "valor_despesas decimal(15,2)")
    return facts, ops


def test_rule_violations_are_caught(spark, warehouse_tables):
    facts, ops = warehouse_tables
    bad_ops = ops.unionByName(spark.createDataFrame(
        [("G", None, None, None, "SP"), ("A", "Other", None, None, "RJ"),
         ("123456789012345", "Long", None, None, "SP")], ops.schema))
    assert {r.coluna for r in checks.check_not_null(bad_ops, ["cnpj", "razao_social"], "o", "cnpj")
            .collect()} == {"razao_social"}
    assert [r.cnpj for r in warehouse.duplicate_operator_keys(bad_ops).collect()] == ["A"]
    extra = spark.createDataFrame([(11, "A", 2025, 1, None), (12, "A", 2025, 5, Decimal("1.00")),
                                   (13, "Z", 2025, 1, Decimal("1.00"))], facts.schema)
    more = facts.unionByName(extra)
    assert [r.coluna for r in checks.check_not_null(more, ["valor_despesas"], "f", "id").collect()] \
        == ["valor_despesas"]
    assert [r.id for r in warehouse.quarter_range_violations(more).collect()] == [12]
    assert [r.cnpj for r in warehouse.unknown_operator_facts(more, ops).collect()] == ["Z"]
    loads = spark.createDataFrame(
        [("f", 1, "A", "2025", "1T", "1.00", None), ("f", 2, "A", "2025", "1", "10000000000000", None),
         ("f", 3, "123456789012345", "2025", "1", "1.00", None), ("f", 4, "A", "2025", "1", "1.00", "x"),
         ("f", 5, "A", " 2025", "1", "1,00", None)],
        "load_file string, line_no long, cnpj string, ano string, trimestre string, "
        "valor_despesas string, extra string")
    offences = {(r.line_no, r.coluna) for r in warehouse.check_types(loads).collect()}
    assert offences == {(1, "trimestre"), (2, "valor_despesas"), (3, "cnpj"), (5, "ano"),
                        (5, "valor_despesas")}
    rules = {r.line_no: r.rule for r in warehouse.quarantine_expense_loads(loads, ops).collect()}
    assert rules == {1: "type", 2: "type", 3: "type", 4: "extra_column", 5: "type"}


def test_zip_and_bom_sinks(spark, scratch_dir):
    # Invented rows with a separator, quotes and accents inside values.
    df = spark.createDataFrame([("a;b", 'say "hi"', "ção", 1.5), ("x", None, "", 12345678.9)],
                               "c1 string, c2 string, c3 string, v double").coalesce(1)
    from filingspark.sources.zipcsv import write_zip_csv
    csvio.write_csv_bom(df, os.path.join(scratch_dir, "csv"))
    part = [f for f in os.listdir(os.path.join(scratch_dir, "csv")) if f.endswith(".csv")][0]
    raw = open(os.path.join(scratch_dir, "csv", part), "rb").read()
    assert raw.startswith("\ufeffc1;c2;c3;v".encode("utf-8"))
    assert '"a;b";"say ""hi""";ção;1.5' in raw.decode("utf-8")
    assert "E7" not in raw.decode("utf-8")
    write_zip_csv(df, os.path.join(scratch_dir, "zip"), member="out.csv")
    archives = sorted(f for f in os.listdir(os.path.join(scratch_dir, "zip")) if f.endswith(".zip"))
    assert archives == ["part-00000.zip"]
    with zipfile.ZipFile(os.path.join(scratch_dir, "zip", archives[0])) as z:
        assert z.namelist() == ["out.csv"]
        assert z.getinfo("out.csv").compress_type == zipfile.ZIP_DEFLATED
        text = z.read("out.csv").decode("utf-8")
    assert text.encode("utf-8") == raw
    back = list(__import__("csv").reader(io.StringIO(text.lstrip("\ufeff")), delimiter=";"))
    assert back[1][:3] == ["a;b", 'say "hi"', "ção"]


def test_fetch_records_content_and_errors(spark, scratch_dir):
    path = os.path.join(scratch_dir, "1T2025.zip")
    with open(path, "wb") as fh:
        fh.write(b"PK-made-up-bytes")
    manifest = spark.createDataFrame([("file://" + path,), ("file:///nonexistent/x.zip",)], "url string")
    got = {r.url: r for r in discovery.fetch_urls(manifest, partitions=2, attempts=1).collect()}
    assert got["file://" + path].content == b"PK-made-up-bytes"
    assert got["file://" + path].error is None
    assert got["file:///nonexistent/x.zip"].content is None
    assert got["file:///nonexistent/x.zip"].error


def test_prevalent_name_ties_go_to_the_smallest(spark):
    from filingspark.plans import registry
    rows = [("1", "11.222.333/0001-81", "b"), ("2", "11222333000181", "a"),
            ("3", "11222333000181 ", None), ("4", "11222333000181", None)]
    reg = spark.createDataFrame(rows, "registro_operadora string, cnpj string, razao_social string")
    got = [tuple(r) for r in registry.prevalent_legal_name(reg).collect()]
    assert got == [("11222333000181", "a", 2)]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from filingspark.sources import tables
    ledger, registry_ = tables.account_lines(spark, sf001), tables.operator_registry(spark, sf001)
    base = sorted(map(tuple, claims.expense_summary(ledger, registry_).collect()))
    for parts in (1, 7, 31):
        again = claims.expense_summary(ledger.repartition(parts), registry_.repartition(parts))
        got = sorted(map(tuple, again.collect()))
        assert [r[:6] for r in got] == [r[:6] for r in base]
        for g, b in zip(got, base):
            assert abs(g[6] - b[6]) <= 1e-9 * max(1.0, abs(b[6]))
            assert (g[7] is None) == (b[7] is None)
            assert g[7] is None or abs(g[7] - b[7]) <= 1e-6 * max(1.0, abs(b[7]))


def test_archives_unpack_to_member_rows(spark, pages, scratch_dir):
    from filingspark.sources import archives
    folder = os.path.join(scratch_dir, "portal")
    os.makedirs(folder)
    for name in ("4T2024.zip", "1T2025.zip", "2T2025.zip"):
        with zipfile.ZipFile(os.path.join(folder, name), "w", zipfile.ZIP_DEFLATED) as z:
            for a, member, text in MEMBERS:
                if a == name:
                    z.writestr(member, text.encode("latin-1"))
            z.writestr("sub/", b"")
    files = archives.read_archives(spark, folder)
    rows = {(r.archive_name, r.member_name): r for r in files.collect()}
    assert sorted(rows) == sorted((a, m) for a, m, _ in MEMBERS)
    assert rows[("2T2025.zip", "sub/d.csv")].content == MEMBERS[4][2].encode("latin-1")
    ledger = consolidation.consolidate_expenses(pages, files)
    assert ledger.count() == 11


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([("1", "x")], "REG_ANS string, DESCRICAO string")
    b = spark.createDataFrame([("5,00", "2.0")], "VL_SALDO_FINAL string, REG_ANS string")
    rows = sorted(tuple(r) for r in csvio.union_by_name([a, b]).collect())
    assert rows == [("1", "x", None), ("2.0", None, "5,00")]
    empty = csvio.union_by_name([], a.schema)
    assert empty.count() == 0 and empty.columns == ["REG_ANS", "DESCRICAO"]


def test_consolidation_from_portal_urls(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ledger") + "/"
    for name in ("4T2024.zip", "1T2025.zip", "2T2025.zip", "3T2024.zip"):
        year = os.path.join(root, name[2:6])
        os.makedirs(year, exist_ok=True)
        with zipfile.ZipFile(os.path.join(year, name), "w", zipfile.ZIP_DEFLATED) as z:
            for a, member, text in MEMBERS:
                if a == name:
                    z.writestr(member, text.encode("latin-1"))
    base = "file://" + root
    local_pages = spark.createDataFrame([(base, ROOT_HTML), (base + "2025/", Y2025_HTML),
                                         (base + "2024/", Y2024_HTML)], "url string, html string")
    ledger = consolidation.consolidate_from_portal(local_pages, attempts=1)
    assert ledger.count() == 11


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_load_files_into_warehouse(spark, scratch_dir):
    # Load files follow the hand-built warehouse example; bad rows are made up for the test.
    ops = _write(os.path.join(scratch_dir, "ops.csv"),
                 "cnpj;razao_social;nome_fantasia;modalidade;uf\n"
                 + "".join(f"{c};{c};;;{u or ''}\n" for c, _, _, _, u in OPERATORS))
    facts = _write(os.path.join(scratch_dir, "facts.csv"),
                   "cnpj;ano;trimestre;valor_despesas\n"
                   + "".join(f"{c};{a};{t};{v}.00\n" for c, a, t, v in FACTS))
    summary = _write(os.path.join(scratch_dir, "summary.csv"),
                     "cnpj;uf;total_despesas;media_despesas\nA;SP;600.00;200.00\nB;SP;500.00;250.00\n")
    report = {r.tabela: (r.linhas, r.rejeitadas) for r in warehouse.load_warehouse_files(
        spark, ops, facts, summary, os.path.join(scratch_dir, "ok")).collect()}
    assert report == {"operadoras": (6, 0), "despesas_consolidadas": (10, 0),
                      "despesas_agregadas": (2, 0)}
    loaded = spark.read.parquet(os.path.join(scratch_dir, "ok", "despesas_consolidadas"))
    assert sorted(r.id for r in loaded.collect()) == list(range(1, 11))

    bad_ops = _write(os.path.join(scratch_dir, "ops2.csv"), open(ops).read()
                     + "G;;;;SP\nA;Other;;;RJ\n123456789012345;Long;;;SP\n")
    bad_facts = _write(os.path.join(scratch_dir, "facts2.csv"), open(facts).read()
                       + "A;2025;1;\nA;2025;5;1.00\nZ;2025;1;1.00\nA;2025;1T;1.00\n"
                       + "A;2025;1;10000000000000\nA;2025;1;1.00;x\n")
    bad_summary = _write(os.path.join(scratch_dir, "summary2.csv"), open(summary).read()
                         + "Z;SP;1.00;1.00\n")
    with pytest.raises(warehouse.LoadError):
        warehouse.load_warehouse_files(spark, bad_ops, bad_facts, bad_summary,
                                       os.path.join(scratch_dir, "fail"))
    assert not os.path.exists(os.path.join(scratch_dir, "fail", "operadoras"))
    out = os.path.join(scratch_dir, "q")
    report = {r.tabela: (r.linhas, r.rejeitadas) for r in warehouse.load_warehouse_files(
        spark, bad_ops, bad_facts, bad_summary, out, on_error="quarantine").collect()}
    # Operator A appears twice, so both its rows are set aside, and A's facts lose their parent.
    assert report["operadoras"] == (5, 4)
    rules = {r.rule for r in spark.read.parquet(os.path.join(out, "quarantine",
                                                             "despesas_consolidadas")).collect()}
    assert rules == {"not_null", "range", "foreign_key", "type", "extra_column"}
    assert report["despesas_agregadas"][1] == 2
