"""Physical plan shape: what runs in the JVM, how often tables are scanned, what is pushed down."""

from __future__ import annotations

import re

from filingspark.plans import claims
from filingspark.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")


def plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.sparkPlan().toString() + "\n" + qe.optimizedPlan().toString()


def test_summary_reads_only_needed_ledger_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    ledger, registry = tables.account_lines(spark, sf001), tables.operator_registry(spark, sf001)
    text = claims.expense_summary(ledger, registry)._jdf.queryExecution().sparkPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in text.splitlines() if "account_lines" in line][0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["descricao", "reg_ans",
                                                                 "vl_saldo_final"]


def test_archive_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    ledger = tables.account_lines(spark, sf001)
    text = claims.ledger_of_archives(ledger, ["4T2025.zip", "3T2025.zip"])._jdf.queryExecution() \
        .sparkPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PushedFilters: \[[^\]]*In\(archive_name", text), text


def test_large_dimension_is_not_broadcast(spark, sf001):
    ledger, registry = tables.account_lines(spark, sf001), tables.operator_registry(spark, sf001)
    small = sorted(map(tuple, claims.expense_summary(ledger, registry).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = claims.expense_summary(ledger, registry)
        text = df._jdf.queryExecution().sparkPlan().toString()
        large = sorted(map(tuple, df.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in text and "SortMergeJoin" in text
    assert [r[:6] for r in large] == [r[:6] for r in small]


def test_dedupe_shuffles_the_ledger_once(spark, sf001):
    from filingspark.plans import ledger
    raw = tables.read_table(spark, sf001, tables.ACCOUNT_LINES)
    text = ledger.dedupe_account_lines(raw)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("Exchange") == 1 and "rangepartitioning" in text


def test_repeats_are_counted_after_the_shuffle(spark, sf001):
    from collections import Counter

    from filingspark.plans import ledger
    raw = tables.read_table(spark, sf001, tables.ACCOUNT_LINES)
    twice = raw.unionByName(raw.filter("line_no % 3 = 0"))
    found = ledger.duplicate_account_lines(twice)
    expected = Counter((r.member_name, r.line_no, r.reg_ans, r.vl_saldo_final, n)
                       for r, n in Counter(twice.collect()).items() if n > 1)
    assert Counter(map(tuple, found.collect())) == expected
    # Below the shuffle, an aggregate would keep nearly every line of a task in memory.
    text = ledger.duplicate_account_lines(raw)._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1 and "Aggregate" not in text.split("Exchange")[1]
