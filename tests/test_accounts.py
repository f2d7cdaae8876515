"""Account checks and registry history on small made-up filings, worked out by hand."""

from __future__ import annotations

import datetime

from filingspark.plans import accounts, snapshots, warehouse
from filingspark.sources import tables

LINES = ("archive_name string, member_name string, line_no long, data string, reg_ans string, "
         "cd_conta_contabil string, descricao string, vl_saldo_final string")


def rows(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def ledger(spark, *lines):
    """Lines given as (archive, date, registration, account, amount); the last one is filed twice."""
    made = [(a, "m.csv", n, d, r, c, "EVENTOS", v) for n, (a, d, r, c, v) in enumerate(lines)]
    return spark.createDataFrame([*made, made[-1]], LINES)


def test_later_archives_replace_balances(spark):
    lines = ledger(spark, ("4T2023.zip", "2023-12-31", "1.0", "41", "5,00"), ("1T2024.zip", "31/12/2023", "1", "41", "7,00"),
                   ("1T2024.zip", "2023-12-31", "1", "41", "abc"), ("1T2024.zip", "2024-02-30", "1", "41", "1,00"),
                   ("1T2024.zip", "2024-03-31", " 1", "41", "3,00"))
    assert [(p, a, str(now), str(then), n) for p, a, now, then, n in rows(
        accounts.current_ledger_balances(lines), "periodo", "archive_name", "saldo_atual", "saldo_original", "n_arquivos")] == [
        (20234, "1T2024.zip", "7.00", "5.00", 2), (20241, "1T2024.zip", "3.00", "3.00", 1)]


def test_parents_are_the_longest_filed_prefix(spark):
    a = "1T2024.zip"
    lines = ledger(spark, (a, None, "1", "4", "10,00"), (a, None, "1", "411", "6,00"), (a, None, "1", "4111", "6,00"),
                   (a, None, "1", "42", "3,00"), (a, None, "2", "41", "1,00"), (a, None, "1", "42", "2,00"))
    assert [(c, str(s), str(f), n, str(d)) for c, s, f, n, d in rows(
        accounts.account_hierarchy_check(lines), "cd_conta_contabil", "saldo", "soma_filhas", "n_filhas", "diferenca")] == [
        ("4", "10.00", "11.00", 2, "-1.00"), ("411", "6.00", "6.00", 1, "0.00")]


def test_gaps_run_over_year_ends(spark):
    lines = ledger(spark, ("3T2023.zip", None, "1", "4", None), ("2T2024.zip", None, "1.0", "4", None),
                   ("1T2024.zip", None, "1", "5", None), ("3T2024.zip", None, "2", "4", None))
    assert rows(accounts.missing_account_quarters(lines)) == [
        ("1", "4", 20234, 20241, 2, False), ("1", "4", 20243, 20243, 1, True), ("1", "5", 20242, 20243, 2, True)]


def test_facts_equal_the_ledger_they_were_built_from(spark, sf001):
    lines, registry = tables.account_lines(spark, sf001), tables.operator_registry(spark, sf001)
    built = warehouse.build_expense_facts(lines, registry)
    result = accounts.reconcile_facts_with_ledger(lines, registry, built)
    assert result.count() > 0 and result.filter("diferenca <> 0 or n_ledger <> n_fatos").count() == 0
    alone = accounts.reconcile_facts_with_ledger(lines.limit(0), registry, built)
    assert alone.filter("total_ledger <> 0 or n_ledger <> 0").count() == 0 < alone.count()


def registry(spark, *listed):
    """Reports given as (day of January 2024, registration, state)."""
    return spark.createDataFrame([(datetime.date(2024, 1, d), r, "1/1", "x", None, "k", uf) for d, r, uf in listed],
                                 "snapshot_date date, registro_operadora string, cnpj string, razao_social string, "
                                 "nome_fantasia string, modalidade string, uf string")


def test_history_ends_with_absence_and_change(spark):
    reports = registry(spark, (1, "1", "SP"), (2, "1.0", "SP"), (2, "1", "ZZ"), (3, "2", "RJ"), (4, "1", "SP"), (4, "2", None))
    day = lambda d: datetime.date(2024, 1, d)
    expected = [("1", "SP", day(1), day(3), False), ("1", "SP", day(4), None, True),
                ("2", "RJ", day(3), day(4), False), ("2", None, day(4), None, True)]
    columns = ["registro", "uf", "valido_de", "valido_ate", "atual"]
    assert rows(snapshots.operator_history(reports), *columns) == sorted(expected, key=repr)
    history = snapshots.operator_history(reports.filter("snapshot_date = '2024-01-01'"))
    for n in (2, 2, 3, 4, 4):
        history = snapshots.merge_snapshot(history, reports.filter(f"snapshot_date = '2024-01-0{n}'"), day(n))
    assert rows(history, *columns) == sorted(expected, key=repr)


def test_claims_take_the_entry_of_their_time(spark):
    lines = ledger(spark, ("4T2023.zip", None, "1", "4", "1,00"), ("1T2024.zip", None, "1.0", "4", "2,00"),
                   ("3T2024.zip", None, "1", "4", "4,00"), ("1T2024.zip", None, None, "4", "8,00"))
    reports = registry(spark, (1, "1", "SP"), (2, "1", "RJ"), (2, "1", "ZZ"), (3, "2", "AC"))
    found = snapshots.claims_by_registry_of_the_time(lines, reports)
    assert [(a, e, u, int(t), n, r) for a, e, u, t, n, r in rows(
        found, "archive_name", "encontrado", "uf", "total", "n_linhas", "n_registros")] == [
        ("1T2024.zip", False, None, 16, 2, 0), ("1T2024.zip", True, "RJ", 2, 1, 1),
        ("3T2024.zip", True, "RJ", 4, 1, 1), ("4T2023.zip", False, None, 1, 1, 1)]


def test_indexed_facts_keep_every_row(spark, sf001):
    facts = tables.expense_facts(spark, sf001)
    stored = warehouse.index_warehouse_tables_job(spark, sf001)
    assert facts.exceptAll(stored).isEmpty() and stored.count() == facts.count()


def test_registry_report_binds_columns_by_name(spark, scratch_dir):
    import pytest

    from filingspark.plans.registry import import_registry_report

    # A made-up report with reordered columns, odd header text and one column too many.
    with open(f"{scratch_dir}/report.csv", "wb") as out:
        out.write(' uf ;Registro_ANS;OUTRA;RAZAO_SOCIAL;cnpj\n SP;12.0;x;"São ""A""; B";001\n;13;;NA;""\n'.encode("latin-1"))
    table = import_registry_report(spark, f"{scratch_dir}/report.csv", f"{scratch_dir}/registry")
    assert rows(table, "registro_operadora", "uf", "razao_social", "cnpj", "cidade") == [
        ("12", " SP", 'São "A"; B', "001", None), ("13", None, "NA", None, None)]
    with open(f"{scratch_dir}/other.csv", "w") as out:
        out.write("uf;cnpj\nSP;1\n")
    with pytest.raises(ValueError):
        import_registry_report(spark, f"{scratch_dir}/other.csv", f"{scratch_dir}/none")
