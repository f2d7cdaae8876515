"""Jobs that read CSV: records with line breaks, ledgers exported one by one, totals of any size."""

from __future__ import annotations

from decimal import Decimal

from filingspark.plans import claims, registry, warehouse
from filingspark.sources import csv

LEDGER = "archive_name string, member_name string, line_no long, reg_ans string, descricao string, vl_saldo_final string"
REGISTRY = "registro_operadora string, razao_social string, uf string, cnpj string, modalidade string"


def test_a_line_break_in_quotes_stays_in_its_record(spark, scratch_dir):
    # Invented report with both kinds of line breaks in names, doubled quotes and a separator.
    text = ('CNPJ; registro_ans ;Razao_Social;UF\r\n11;100.0;"ALFA\r\nSAUDE";SP\r\n'
            '22;200;"A ""B"";\nC";\r\n33;300;"NA";RJ\r\n')
    with open(f"{scratch_dir}/report.csv", "wb") as report:
        report.write(text.encode("latin-1"))
    rows = registry.import_registry_report(spark, f"{scratch_dir}/report.csv", f"{scratch_dir}/registry").collect()
    assert [(r.registro_operadora, r.cnpj, r.razao_social, r.uf) for r in rows] == [
        ("100", "11", "ALFA\nSAUDE", "SP"), ("200", "22", 'A "B";\nC', None), ("300", "33", "NA", "RJ")]


def test_exported_ledgers_are_summed_together(spark, scratch_dir):
    ledgers = [[("1T2025.zip", "a", 2, "100", "EVENTOS\nAVISADOS", "10,50")],
               [("2T2025.zip", "b", 2, "100.0", "Sinistros; outros", "1,50"), ("2T2025.zip", "b", 3, "900", "EVENTOS", "7")]]
    for n, rows in enumerate(ledgers):
        csv.write_csv_bom(claims.consolidated_ledger(spark.createDataFrame(rows, LEDGER)), f"{scratch_dir}/{n}")
    known = spark.createDataFrame([("100", "ALFA", "SP", "11", "Grupo")], REGISTRY)
    rows = claims.summarize_exports([f"{scratch_dir}/0", f"{scratch_dir}/1"], known, f"{scratch_dir}/out").collect()
    assert [(r.RegistroANS, r.Total_Despesas, r.Media_Trimestral) for r in rows] == [("100", Decimal("12.00"), 6.0)]


def test_summary_table_holds_totals_of_any_size(spark, scratch_dir):
    # Twenty of the largest amounts that one line can have.
    lines = spark.createDataFrame([("1T2025.zip", "a", n, "100", "EVENTOS", "9999999999999,99") for n in range(20)], LEDGER)
    known = spark.createDataFrame([("100", "ALFA", "SP", "11", "Grupo", "F")], REGISTRY + ", nome_fantasia string")
    report = {r.tabela: r for r in warehouse.load_warehouse(spark, lines, known, f"{scratch_dir}/w").collect()}
    assert report["despesas_agregadas"].rejeitadas == 0
    (row,) = spark.read.parquet(report["despesas_agregadas"].caminho).collect()
    assert (row.total_despesas, row.media_despesas) == (Decimal("199999999999999.80"), Decimal("9999999999999.99"))
