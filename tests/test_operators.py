"""Operators checked against brute force: ids, connected components, member scan, approximations."""

from __future__ import annotations

import csv
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filingspark.operators.graph import connected_components
from filingspark.operators.ids import assign_ids
from filingspark.plans import ledger, peers, registry
from filingspark.sources import members, tables


def test_assign_ids_is_gapless_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string, i int").repartition(13)
    got = assign_ids(df, [F.col("k"), F.col("s").asc_nulls_last(), F.col("i")], start=5).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(5, 5 + len(rows)))
    by_id = [(r.k, r.s is None, r.s or "", r.i) for r in sorted(got, key=lambda r: r.id)]
    assert by_id == sorted(by_id)


def union_find_components(edges, nodes):
    parent = {n: n for n in nodes}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150, 199)]  # one long path
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(
        df, spark.createDataFrame([(n,) for n in nodes], "node string")).collect()}
    assert got == union_find_components(edges, nodes)


def brute_member_rows(path):
    out = []
    for r in pq.read_table(path).to_pylist():
        if not r["member_name"].lower().endswith(".csv"):
            continue
        lines = r["content"].decode("latin-1").replace("\r\n", "\n").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        rows = list(csv.reader(lines, delimiter=";", quotechar='"'))
        header = [h.strip().upper() for h in rows[0]]
        for i, row in enumerate(rows[1:], start=2):
            rec = [r["archive_name"], r["member_name"], i]
            for f in members.MEMBER_FIELDS:
                j = header.index(f) if f in header else None
                v = row[j] if j is not None and j < len(row) else None
                rec.append(v if v != "" else None)
            out.append(tuple(rec))
    return sorted(out, key=lambda t: (t[1], t[2]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_member_scan_matches_csv_module(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = sorted((tuple(r) for r in members.scan_filing_members(tables.filing_files(spark, d))
                  .collect()), key=lambda t: (t[1], t[2]))
    assert got == brute_member_rows(os.path.join(d, "filing_files.parquet"))


def test_approx_distinct_within_bound(spark, sf01):
    lines = tables.account_lines(spark, sf01)
    exact = {r.archive_name: r.n for r in lines.select(
        "archive_name", F.regexp_replace(F.regexp_replace("reg_ans", r"\.0\z", ""),
                                         r"(?U)\A\s+|\s+\z", "").alias("r"))
        .groupBy("archive_name").agg(F.countDistinct("r").alias("n")).collect()}
    approx = {r.archive_name: r.n_registros_aprox
              for r in ledger.approx_distinct_registrations(lines).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n


def test_history_versions_are_contiguous(spark, data_root):
    hist = registry.operator_history(tables.operator_registry(spark, os.path.join(data_root, "sf0.1")))
    rows = hist.collect()
    by_reg = {}
    for r in rows:
        by_reg.setdefault(r.registro, []).append(r)
    for versions in by_reg.values():
        versions.sort(key=lambda r: r.versao)
        assert [v.versao for v in versions] == list(range(1, len(versions) + 1))
        assert [v.atual for v in versions] == [False] * (len(versions) - 1) + [True]
        for a, b in zip(versions, versions[1:]):
            assert a.valido_ate == b.valido_de


def test_upsert_actions(spark, sf01):
    merged = registry.upsert_operator_dimension(tables.plan_operators(spark, sf01),
                                                tables.operator_registry(spark, sf01))
    rows = merged.collect()
    assert {r.acao for r in rows} <= {"inserted", "updated", "unchanged"}
    snapshot = {r.cnpj for r in registry.upsert_operator_dimension(
        tables.plan_operators(spark, sf01).limit(0), tables.operator_registry(spark, sf01)).collect()}
    assert {r.cnpj for r in rows if r.acao != "unchanged"} <= snapshot


def test_clusters_cover_every_profiled_operator(spark, sf01):
    facts, ops = tables.expense_facts(spark, sf01), tables.plan_operators(spark, sf01)
    out = peers.operator_expense_clusters(facts, ops).collect()
    shaped, _ = peers.quarterly_shapes(facts)
    assert sorted(r.cnpj for r in out) == sorted(r.cnpj for r in shaped.collect())
    assert all(0 <= r.cluster < 4 for r in out)


def test_restated_lines_agree_with_python(spark, sf01):
    import datetime as dt
    got = sorted((r.member_name, r.line_no, r.atraso) for r in
                 ledger.restated_lines(tables.account_lines(spark, sf01)).collect())
    exp = []
    for r in pq.read_table(os.path.join(sf01, "account_lines.parquet")).to_pylist():
        m = re.fullmatch(r"([1-4])T([0-9]{4})\.zip", r["archive_name"] or "")
        text = (r["data"] or "").strip()
        day = None
        for fmt, pat in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}")):
            if day is None and re.fullmatch(pat, text):
                try:
                    day = dt.datetime.strptime(text, fmt).date()
                except ValueError:
                    pass
        if m and day:
            lag = (int(m.group(2)) * 4 + int(m.group(1))) - (day.year * 4 + (day.month - 1) // 3 + 1)
            if lag > 0:
                exp.append((r["member_name"], r["line_no"], lag))
    assert got == sorted(exp)


def test_clusters_of_no_facts_are_empty(spark, sf001):
    facts = tables.expense_facts(spark, sf001).limit(0)
    out = peers.operator_expense_clusters(facts, tables.plan_operators(spark, sf001))
    assert out.count() == 0
    assert out.columns == ["cnpj", "razao_social", "cluster", "n_trimestres", "total"]


def test_member_inventory_matches_csv_module(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    got = {r.member_name: (r.is_csv, r.columns, r.has_descricao, r.has_valor, r.data_lines,
                           r.claims_lines)
           for r in members.member_inventory(tables.filing_files(spark, d)).collect()}
    expected = {}
    for r in pq.read_table(os.path.join(d, "filing_files.parquet")).to_pylist():
        if not r["member_name"].lower().endswith(".csv"):
            expected[r["member_name"]] = (False, None, False, False, 0, 0)
            continue
        lines = r["content"].decode("latin-1").replace("\r\n", "\n").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        rows = list(csv.reader(lines, delimiter=";", quotechar='"'))
        header = [h.strip().upper() for h in rows[0]]
        i = header.index("DESCRICAO") if "DESCRICAO" in header else None
        claims = sum(1 for row in rows[1:] if i is not None and i < len(row)
                     and re.search("EVENTOS|SINISTROS", row[i], re.IGNORECASE))
        expected[r["member_name"]] = (True, header, "DESCRICAO" in header,
                                      "VL_SALDO_FINAL" in header, len(rows) - 1, claims)
    assert got == expected
