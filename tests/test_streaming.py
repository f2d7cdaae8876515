"""Streaming jobs over ledger files that land in several pieces, with stops and restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from filingspark.plans import ledger, warehouse
from filingspark.sources import members, tables
from filingspark.streaming import jobs, late_filers, state_totals
from support import assert_same_rows, spark_rows


def same_rows(got, expected):
    cols, rows = spark_rows(expected)
    assert_same_rows(got, cols, rows)


def land_in_pieces(df, order_col, pieces, folder, staging):
    """Write ``df`` as ``pieces`` single files ordered by ``order_col``; return their paths."""
    tagged = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, pieces + 1):
        out = os.path.join(staging, f"piece{p}")
        tagged.filter(F.col("_piece") == p).drop("_piece").coalesce(1).write.parquet(out)
        paths.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    os.makedirs(folder, exist_ok=True)
    return paths


@pytest.fixture()
def ledger_pieces(spark, sf001, scratch_dir):
    lines = tables.account_lines(spark, sf001)
    landing = os.path.join(scratch_dir, "landing")
    return lines, landing, land_in_pieces(lines, "received_at", 4, landing,
                                          os.path.join(scratch_dir, "staging"))


def test_ingest_survives_restart_and_late_repeats(spark, ledger_pieces, scratch_dir):
    lines, landing, pieces = ledger_pieces
    target, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for i, p in enumerate(pieces[:2]):
        shutil.copy(p, os.path.join(landing, f"p{i}.parquet"))
    first = jobs.ingest_account_lines(spark, landing, target, ckpt, max_files=1).count()
    assert first > 0
    for i, p in enumerate(pieces[2:], start=2):
        shutil.copy(p, os.path.join(landing, f"p{i}.parquet"))
    shutil.copy(pieces[0], os.path.join(landing, "late_repeat.parquet"))
    result = jobs.ingest_account_lines(spark, landing, target, ckpt, max_files=2)
    same_rows(result, ledger.dedupe_account_lines(lines))


def test_batches_are_deduplicated_after_the_shuffle(spark, sf001, scratch_dir, monkeypatch):
    frame, plans = type(spark.range(0)), []
    persist = frame.persist

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return persist(df, *args)

    monkeypatch.setattr(frame, "persist", noted)
    source = tables.table_path(sf001, tables.ACCOUNT_LINES)
    result = jobs.ingest_account_lines(spark, source, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    same_rows(result, ledger.dedupe_account_lines(tables.account_lines(spark, sf001)))
    # Below the shuffle, an aggregate would keep nearly every line of a task in memory.
    assert len(plans) == 1 and plans[0].count("Exchange") == 1 and "Aggregate" not in plans[0].split("Exchange")[1]


def test_claims_totals_after_restart_equal_batch(spark, ledger_pieces, scratch_dir):
    lines, landing, pieces = ledger_pieces
    target, ckpt = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ckpt2")
    shutil.copy(pieces[0], os.path.join(landing, "p0.parquet"))
    jobs.claims_totals(spark, landing, target, ckpt, max_files=1)
    for i, p in enumerate(pieces[1:], start=1):
        shutil.copy(p, os.path.join(landing, f"p{i}.parquet"))
    got = jobs.claims_totals(spark, landing, target, ckpt, max_files=1)
    from filingspark.functions import is_claims, normalize_registration, parse_amount
    expected = (lines.filter(is_claims("descricao"))
                .select("archive_name", normalize_registration("reg_ans").alias("registro"),
                        parse_amount("vl_saldo_final").alias("v"), "received_at")
                .filter(F.col("registro").isNotNull())
                .groupBy("archive_name", "registro")
                .agg(F.sum("v").cast("decimal(25,2)").alias("total"),
                     F.count(F.lit(1)).alias("n_linhas"),
                     F.max("received_at").alias("ultima_chegada")))
    same_rows(got, expected)


def test_load_files_stream_splits_valid_and_quarantine(spark, sf001, scratch_dir):
    loads, ops = tables.expense_loads(spark, sf001), tables.plan_operators(spark, sf001)
    landing = os.path.join(scratch_dir, "loads")
    pieces = land_in_pieces(loads, "load_file", 3, landing, os.path.join(scratch_dir, "stage"))
    target, ckpt = os.path.join(scratch_dir, "facts"), os.path.join(scratch_dir, "ckpt3")
    shutil.copy(pieces[0], os.path.join(landing, "a.parquet"))
    jobs.load_expense_files(spark, landing, ops, target, ckpt, max_files=1)
    for i, p in enumerate(pieces[1:]):
        shutil.copy(p, os.path.join(landing, f"b{i}.parquet"))
    facts, quarantine = jobs.load_expense_files(spark, landing, ops, target, ckpt, max_files=1)
    same_rows(facts, warehouse.load_expense_file(loads, ops))
    same_rows(quarantine, warehouse.quarantine_expense_loads(loads, ops))


def test_member_stream_parses_each_path_once(spark, sf001, scratch_dir):
    files = tables.filing_files(spark, sf001)
    landing = os.path.join(scratch_dir, "members")
    pieces = land_in_pieces(files, "modified", 2, landing, os.path.join(scratch_dir, "stage2"))
    target, ckpt = os.path.join(scratch_dir, "rows"), os.path.join(scratch_dir, "ckpt4")
    shutil.copy(pieces[0], os.path.join(landing, "a.parquet"))
    jobs.parse_filing_members(spark, landing, target, ckpt)
    shutil.copy(pieces[1], os.path.join(landing, "b.parquet"))
    shutil.copy(pieces[0], os.path.join(landing, "again.parquet"))
    got = jobs.parse_filing_members(spark, landing, target, ckpt)
    same_rows(got, members.scan_filing_members(files))


def test_merge_twice_appends_once(spark, sf001, scratch_dir):
    table = warehouse.FactTable(spark, os.path.join(scratch_dir, "merged"))
    facts = tables.expense_facts(spark, sf001)
    loads, ops = tables.expense_loads(spark, sf001), tables.plan_operators(spark, sf001)
    first = warehouse.merge_expense_loads(table, facts, loads, ops).collect()
    second = warehouse.merge_expense_loads(table, facts, loads, ops).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    valid = warehouse.load_expense_file(loads, ops).count()
    assert len(first) == facts.count() + valid
    top = facts.agg(F.max("id")).collect()[0][0]
    assert sorted(r.id for r in first if r.id > top) == list(range(top + 1, top + valid + 1))


def test_a_committed_batch_is_not_written_again(spark, ledger_pieces, scratch_dir):
    lines, landing, pieces = ledger_pieces
    target, ckpt = os.path.join(scratch_dir, "replayed"), os.path.join(scratch_dir, "ckpt-replay")
    for i, p in enumerate(pieces):
        shutil.copy(p, os.path.join(landing, f"p{i}.parquet"))
    jobs.ingest_account_lines(spark, landing, target, ckpt, max_files=2)
    # As if the stream had stopped between the table's commit and its own.
    last = max(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    os.remove(os.path.join(ckpt, "commits", f".{os.path.basename(last)}.crc"))
    result = jobs.ingest_account_lines(spark, landing, target, ckpt, max_files=2)
    same_rows(result, ledger.dedupe_account_lines(lines))


def test_two_streams_feed_one_table(spark, ledger_pieces, scratch_dir):
    lines, landing, pieces = ledger_pieces
    other = os.path.join(scratch_dir, "landing2")
    os.makedirs(other)
    for i, p in enumerate(pieces):
        shutil.copy(p, os.path.join(landing if i < 2 else other, f"p{i}.parquet"))
    target = os.path.join(scratch_dir, "shared")
    jobs.ingest_account_lines(spark, landing, target, os.path.join(scratch_dir, "one"))
    result = jobs.ingest_account_lines(spark, other, target, os.path.join(scratch_dir, "two"))
    same_rows(result, ledger.dedupe_account_lines(lines))


def test_state_totals_don_t_depend_on_the_order_of_arrival(spark, ledger_pieces, scratch_dir, sf001):
    from test_patterns import claims_lines, registration

    _, landing, pieces = ledger_pieces
    registry, states = tables.operator_registry(spark, sf001), {}
    for r in registry.collect():
        key = registration(r.registro_operadora)
        states[key] = min((s for s in (states.get(key), r.uf) if s is not None), default=None)
    latest = {}
    for key, account, about, filed, value in claims_lines(spark, sf001):
        newest, total = latest.get((key, account, about), (filed, 0))
        if filed >= newest:
            latest[key, account, about] = filed, value + (total if filed == newest else 0)
    expected = {}
    for (key, _, about), (_, value) in latest.items():
        total, known = expected.setdefault((states.get(key), about // 4 * 10 + about % 4 + 1), [0, set()])
        expected[states.get(key), about // 4 * 10 + about % 4 + 1][0] = total + value
        known.add(key)
    # The newest lines arrive first, the oldest come twice, and the stream stops in between.
    target, checkpoint = os.path.join(scratch_dir, "states"), os.path.join(scratch_dir, "states-ckpt")
    for at, piece in enumerate([pieces[3], pieces[0], pieces[1], pieces[0], pieces[2]]):
        shutil.copy(piece, os.path.join(landing, f"s{at}.parquet"))
        if at in (1, 4):
            rows = state_totals.maintain_state_totals(spark, landing, registry, target, checkpoint, max_files=1).collect()
    assert {(r.uf, r.periodo): (int(r.total * 100), r.n_registros) for r in rows} == {
        key: (total, len(known)) for key, (total, known) in expected.items()}


def test_late_filers_are_reported_once_whatever_the_batches(spark, ledger_pieces, scratch_dir):
    import re
    from datetime import date, timedelta

    from test_patterns import registration

    lines, landing, pieces = ledger_pieces
    rows = lines.select("reg_ans", "archive_name", F.unix_micros("received_at").alias("at")).collect()
    filed, newest = {}, max(r.at for r in rows)
    for r in rows:
        if r.reg_ans is not None and re.fullmatch(r"[1-4]T\d{4}\.zip", r.archive_name):
            key = registration(r.reg_ans), int(r.archive_name[2:6]) * 4 + int(r.archive_name[0]) - 1
            filed[key] = min(filed.get(key, r.at), r.at)
    day, expected = 86_400_000_000, {}
    for (key, before), at in filed.items():
        year, quarter = divmod(before + 1, 4)
        last = date(year + quarter // 3, (quarter * 3 + 3) % 12 + 1, 1) - timedelta(1)
        limit = last + timedelta(75)
        end = (limit - date(1970, 1, 1)).days
        after = filed.get((key, before + 1))
        if at // day <= end and (after is None or after // day > end) and newest // day > end:
            expected[key, year * 10 + quarter + 1] = limit, after
    target, checkpoint = os.path.join(scratch_dir, "late"), os.path.join(scratch_dir, "late-ckpt")
    for at, piece in enumerate([*pieces, pieces[1]]):
        shutil.copy(piece, os.path.join(landing, f"l{at}.parquet"))
        os.utime(os.path.join(landing, f"l{at}.parquet"), (1_700_000_000 + at, 1_700_000_000 + at))
        if at in (1, 4):
            alerts = late_filers.alert_late_filers(spark, landing, target, checkpoint, max_files=1)
    got = alerts.withColumn("recebido_em", F.unix_micros("recebido_em")).collect()
    assert {(r.registro, r.periodo): (r.prazo, r.recebido_em) for r in got} == expected and len(got) == len(expected) > 0
