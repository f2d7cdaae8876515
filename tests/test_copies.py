"""Stored copies of ledgers: comparing two of them, and keeping one up to date with the portal."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from filingspark.plans import copies, republished
from filingspark.sources import tables
from filingspark.streaming.commits import CommittedBatches

FILES = "path string, archive_name string, member_name string, modified timestamp, length long, content binary"


def test_only_differing_lines_are_found(spark, sf001, scratch_dir):
    ledger = tables.account_lines(spark, sf001).distinct()
    whole = ledger.filter("line_no <> 7")
    # Made-up changes: an empty text for NULL, one for another, one line gone and one new.
    edited = (ledger.filter("line_no <> 9").withColumn("descricao", F.when(F.col("line_no") == 11, "").otherwise(F.col("descricao")))
              .withColumn("data", F.when(F.col("line_no") == 11, None).otherwise(F.col("data"))))
    copies.store_copy(whole, f"{scratch_dir}/a")
    copies.store_copy(edited.repartition(5), f"{scratch_dir}/b")
    old, new = ({(r.member_name, r.line_no): r.asDict() for r in df.collect()} for df in (whole, edited))
    expected = {}
    for key in {*old, *new}:
        if key not in new or key not in old:
            expected[key] = ("missing" if key in old else "added", None)
        elif old[key] != new[key]:
            expected[key] = "changed", ",".join(c for c in ledger.columns if old[key][c] != new[key][c])
    rows = copies.compare_copies(spark, f"{scratch_dir}/a", f"{scratch_dir}/b").collect()
    assert {(r.member_name, r.line_no): (r.tipo, r.colunas) for r in rows} == expected and len(rows) == len(expected)
    assert copies.compare_copies(spark, f"{scratch_dir}/a", f"{scratch_dir}/a").count() == 0


def test_groups_without_differences_are_not_read(spark, sf001, scratch_dir):
    ledger = tables.account_lines(spark, sf001).distinct()
    member = ledger.agg(F.min("member_name")).first()[0]
    copies.store_copy(ledger, f"{scratch_dir}/a")
    copies.store_copy(ledger.filter((F.col("member_name") != member) | (F.col("line_no") != 3)), f"{scratch_dir}/b")
    digests = [spark.read.parquet(f"{scratch_dir}/{name}/digests") for name in "ab"]
    assert [r.line_range for r in copies.differing_groups(*digests).collect()] == [0]
    assert [tuple(r) for r in copies.compare_copies(spark, f"{scratch_dir}/a", f"{scratch_dir}/b").collect()] == [
        (member, 3, "missing", None)]


def test_repeated_lines_are_stored_once_with_one_shuffle(spark, sf001, scratch_dir):
    ledger = tables.account_lines(spark, sf001)
    copies.store_copy(ledger.unionByName(ledger), f"{scratch_dir}/a")
    stored = spark.read.parquet(f"{scratch_dir}/a/lines").select(ledger.columns)
    assert stored.exceptAll(ledger.distinct()).isEmpty() and ledger.distinct().exceptAll(stored).isEmpty()
    plan = copies.arranged_lines(ledger)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_changed_archives_replace_their_lines(spark, scratch_dir):
    def files(*members):
        rows = [(f"{a}!/{m}", a, m, datetime(2025, 1, 1), len(text), text.encode("latin-1")) for a, m, text in members]
        return spark.createDataFrame(rows, FILES)

    # Invented members: 1T stays, 2T loses its claims, 3T gets a further member, 4T is new.
    head = "REG_ANS; descricao ;VL_SALDO_FINAL\r\n"
    first = [("1T2025.zip", "a.csv", head + "1;EVENTOS;5,00\r\n2;CAIXA;1\r\n"), ("2T2025.zip", "b.csv", head + "1;EVENTOS;\r\n"),
             ("3T2025.zip", "c.csv", head + "3;x\r\n4;Sinistros é;7\r\n")]
    second = [first[0], ("2T2025.zip", "b.csv", head + "1;CAIXA;\r\n"), first[2], ("3T2025.zip", "d.CSV", head + "5;EVENTOS;8"),
              ("4T2025.zip", "e.csv", head + "6;EVENTOS;9"), ("4T2025.zip", "f.csv", "REG_ANS\r\nEVENTOS"), ("4T2025.zip", "g.txt", "EVENTOS")]
    target = f"{scratch_dir}/ledger"
    republished.refresh_republished_archives(spark, [files(*first)], target)
    rows = republished.refresh_republished_archives(spark, [files(*second), files(*second[::-1])], target).collect()
    assert sorted((r.archive_name, r.path[-5:], r.line_no, r.REG_ANS, r.DESCRICAO, r.VL_SALDO_FINAL, r.publicacao) for r in rows) == [
        ("1T2025.zip", "a.csv", 2, "1", "EVENTOS", "5,00", 1), ("3T2025.zip", "c.csv", 3, "4", "Sinistros é", "7", 2),
        ("3T2025.zip", "d.CSV", 2, "5", "EVENTOS", "8", 2), ("4T2025.zip", "e.csv", 2, "6", "EVENTOS", "9", 2)]
    assert CommittedBatches(spark, target).committed().count() == 2
