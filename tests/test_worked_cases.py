"""Small made-up inputs whose results are worked out by hand."""

from __future__ import annotations

import glob
import os
import zipfile

from pyspark.sql import functions as F

from filingspark.plans import discovery, ledger, warehouse
from filingspark.sources import csv, members, tables, zipcsv

FACTS = "id long, cnpj string, ano int, trimestre int, valor_despesas decimal(15,2)"


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def facts(spark):
    from decimal import Decimal

    data = [("a", 2024, 1, 100), ("a", 2024, 1, 50), ("a", 2024, 3, 150), ("b", 2023, 4, 10), ("b", 2024, 1, 40),
            ("c", 2024, 2, 7), ("d", 2024, 1, 0), ("d", 2024, 2, 9), ("e", 2024, 1, None)]
    return spark.createDataFrame([(n, c, y, q, None if v is None else Decimal(v))
                                  for n, (c, y, q, v) in enumerate(data)], FACTS)


def test_year_links_need_an_exact_href(spark):
    page = ('<a href="2019/ old">x</a><a title="see href=2018/">x</a><a class=y HREF=\'2020/\' >x</a>'
            '<a href=2021/>x</a><a title="a > b" href = "2022/">x</a><a data-href="2017/">x</a>')
    found = discovery.year_links(spark.createDataFrame([("u/", page)], "url string, html string"))
    assert [r.year_dir for r in found.orderBy("year_dir").collect()] == ["2020/", "2021/", "2022/"]


def test_headers_may_be_empty(spark):
    line = spark.createDataFrame([("data; Reg_Ans ;",)], "line string")
    assert line.select(members.header_names("line")).first()[0] == ["DATA", "REG_ANS", ""]


def test_blank_registrations_count(spark):
    lines = spark.createDataFrame([("1T2024.zip", r) for r in ("", " ", "1", "1.0", None)],
                                  "archive_name string, reg_ans string")
    assert rows(ledger.approx_distinct_registrations(lines)) == [("1T2024.zip", 2)]


def test_zip_holds_the_bytes_of_the_csv(spark, scratch_dir):
    data = [(n, t) for n, t in enumerate(['plain', 'a;b', 'say "x"', '', None, ' é ', 'two\nlines'])]
    df = spark.createDataFrame(data, "n int, t string").repartitionByRange(3, "n").sortWithinPartitions("n")
    csv.write_csv_bom(df, f"{scratch_dir}/csv")
    assert zipcsv.write_zip_csv(df, f"file://{scratch_dir}/zip", "x.csv") == len(data)
    plain = [open(p, "rb").read() for p in sorted(glob.glob(f"{scratch_dir}/csv/part-*.csv"))]
    packed = [zipfile.ZipFile(p).read("x.csv") for p in sorted(glob.glob(f"{scratch_dir}/zip/part-*.zip"))]
    assert packed == plain and len(plain) == 3


def test_rejected_rows_are_kept_whole(spark, sf001, scratch_dir):
    lines, registry = tables.account_lines(spark, sf001), tables.operator_registry(spark, sf001)
    out = os.path.join(scratch_dir, "warehouse")
    warehouse.load_warehouse(spark, lines, registry, out)
    built = warehouse.build_expense_facts(lines, registry).drop("id")
    kept = [spark.read.parquet(f"{out}/{p}despesas_consolidadas").select(*built.columns) for p in ("", "quarantine/")]
    assert kept[1].count() > 0
    assert rows(kept[0].unionByName(kept[1])) == rows(built)


def test_empty_ledger_gives_empty_tables(spark, sf001, scratch_dir):
    lines, registry = tables.account_lines(spark, sf001).limit(0), tables.operator_registry(spark, sf001)
    report = {r.tabela: r.linhas for r in warehouse.load_warehouse(
        spark, lines, registry, os.path.join(scratch_dir, "none")).collect()}
    assert report["despesas_consolidadas"] == report["despesas_agregadas"] == 0 < report["operadoras"]
    stored = ledger.write_deduplicated_ledger(lines, os.path.join(scratch_dir, "ledger"))
    assert stored.count() == 0 and set(stored.columns) == set(ledger.LEDGER_COLUMNS)


def test_a_failed_download_fails_the_consolidation(spark, scratch_dir):
    import pytest

    from filingspark.plans.consolidation import consolidate_from_portal

    # A made-up portal in a folder that lacks the archive it links to.
    base = f"file://{scratch_dir}/"
    pages = spark.createDataFrame([(base, '<a href="2024/">'), (f"{base}2024/", "1T2024.zip")], "url string, html string")
    with pytest.raises(Exception, match="cannot fetch"):
        consolidate_from_portal(pages, attempts=1).collect()
    os.makedirs(f"{scratch_dir}/2024")
    with zipfile.ZipFile(f"{scratch_dir}/2024/1T2024.zip", "w") as archive:
        archive.writestr("a.csv", "REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n1;Eventos;2,00\r\n1;other;3,00\r\n")
    assert rows(consolidate_from_portal(pages)) == [("1", "Eventos", "2,00", "1T", "2024")]


def test_operators_of_one_season_share_a_cluster(spark):
    from decimal import Decimal

    from filingspark.plans import peers

    spent = [("a", 1, 5), ("b", 1, 900), ("c", 4, 7), ("d", 4, 300), ("d", 1, 1)]
    data = spark.createDataFrame([(n, c, 2024, q, Decimal(v)) for n, (c, q, v) in enumerate(spent)]
                                 + [(9, "a", 20244, 1, Decimal(1))], FACTS)
    names = spark.createDataFrame([("a", "A")], "cnpj string, razao_social string")
    found = {r.cnpj: r.cluster for r in peers.operator_expense_clusters(data, names, k=2).collect()}
    assert found["a"] == found["b"] != found["c"] == found["d"]


def test_upsert_takes_the_values_of_the_report(spark):
    from filingspark.plans import registry

    columns = "cnpj string, razao_social string, nome_fantasia string, modalidade string, uf string"
    stored = spark.createDataFrame([("11222333000181", "X", None, "k", "SP"), ("11444777000161", "Y", None, "k", "SP"),
                                    ("00000000000191", "Z", None, "k", "AC")], columns)
    report = spark.createDataFrame([("1", "11.222.333/0001-81", "X", None, "k", "RJ"),
                                    ("2", "11444777000161", "Y", None, "k", "SP")], "registro_operadora string, " + columns)
    merged = registry.upsert_operator_dimension(stored, report).select("cnpj", "uf", "acao")
    assert rows(merged) == [("00000000000191", "AC", "unchanged"), ("11222333000181", "RJ", "updated"),
                            ("11444777000161", "SP", "unchanged")]
