"""Renamed operators, account patterns, state histories and claims projections against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from statistics import median

import pytest

from filingspark.plans import account_patterns, renamed, snapshots
from filingspark.sources import tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def registration(text: str) -> str:
    return (text[:-2] if text.endswith(".0") else text).strip()


def quarter(day: str) -> int | None:
    for form, size in (("%Y-%m-%d", 10), ("%d/%m/%Y", 10)):
        try:
            if len(day.strip()) == size:
                found = datetime.strptime(day.strip(), form)
                return found.year * 4 + (found.month - 1) // 3
        except ValueError:
            pass
    return None


def cents(text: str | None) -> int:
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    try:
        value = Decimal((text or "").strip().replace(".", "").replace(",", "."))
        value = int((value * 100).quantize(Decimal(1), ROUND_HALF_UP)) if value.is_finite() else 0
    except InvalidOperation:
        return 0
    return value if abs(value) < 10**15 else 0


def test_names_within_a_quarter_of_edits_meet(spark):
    rng = random.Random(6)
    # Made-up names of few letters, so that many are similar; some of them are edited copies.
    names = {"".join(rng.choices("ab é", k=rng.randint(1, 14))) for _ in range(150)}
    for name in [n for n in names if len(n) > 7]:
        at = rng.randrange(len(name))
        names |= {name[:at] + "xy" + name[at:], name[:at] + name[at + 2:], name[1:] + "z"}
    first, second = sorted(names)[::2], sorted(names)[::3]
    got = renamed.similar_names(spark.createDataFrame([(n,) for n in first], "a string"),
                                spark.createDataFrame([(n,) for n in second], "b string")).collect()
    expected = {(a, b, edits(a, b)) for a in first for b in second if 4 * edits(a, b) <= max(len(a), len(b))}
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected and len(expected) > 100


def test_names_are_compared_without_case_accents_and_signs():
    assert renamed.plain_name("  São José - SAÚDE_S/A. ") == "sao jose saude s a"
    assert renamed.plain_name("--") == ""


def test_renamed_operators_match_comparing_all(spark, sf01):
    reports = tables.read_table(spark, sf01, tables.REGISTRY_SNAPSHOTS)
    names, days = defaultdict(set), defaultdict(set)
    for r in reports.collect():
        key = registration(r.registro_operadora)
        days[key].add(r.snapshot_date)
        if r.razao_social is not None and renamed.plain_name(r.razao_social):
            names[key].add(renamed.plain_name(r.razao_social))
    newest, expected = max(max(d) for d in days.values()), set()
    for old in (k for k in names if max(days[k]) < newest):
        for new in (k for k in names if min(days[k]) > max(days[old])):
            found = [edits(a, b) for a in names[old] for b in names[new] if 4 * edits(a, b) <= max(len(a), len(b))]
            if found:
                expected.add((old, new, min(found), max(days[old]), min(days[new])))
    assert {tuple(r) for r in renamed.link_renamed_operators(reports).collect()} == expected


def test_operators_come_and_go_between_reports(spark, sf01):
    reports = tables.read_table(spark, sf01, tables.REGISTRY_SNAPSHOTS)
    listed = defaultdict(lambda: defaultdict(set))
    for r in reports.collect():
        listed[r.snapshot_date][registration(r.registro_operadora)].add(r.uf and r.uf.strip().upper())
    expected, before = set(), {}
    for day in sorted(listed):
        now = {key: min((s for s in states if s is not None), default=None) for key, states in listed[day].items()}
        for uf in {*now.values(), *before.values()}:
            own, earlier = ({k for k, v in d.items() if v == uf} for d in (now, before))
            expected.add((day, uf, len(own), len(own - earlier), len(earlier - own)))
        before = now
    assert {tuple(r) for r in snapshots.active_operators_over_time(reports).collect()} == expected


def test_missing_accounts_match_counting_all_rules(spark, sf01, scratch_dir):
    filings = defaultdict(set)
    for r in tables.account_lines(spark, sf01).select("reg_ans", "archive_name", "cd_conta_contabil").distinct().collect():
        if r.reg_ans is not None and r.cd_conta_contabil is not None:
            filings[registration(r.reg_ans), r.archive_name].add(r.cd_conta_contabil)
    having, together = Counter(), Counter()
    for codes in filings.values():
        for rule in [*combinations(sorted(codes), 1), *combinations(sorted(codes), 2)]:
            having[rule] += 1
            together.update((rule, c) for c in codes - {*rule})
    rules = {key: n / having[key[0]] for key, n in together.items()
             if 100 * n >= 5 * len(filings) and 100 * n >= 90 * having[key[0]]}
    expected = {}
    for filing, codes in filings.items():
        for (rule, code), share in rules.items():
            if code not in codes and codes.issuperset(rule):
                best, n = expected.get((*filing, code), (0, 0))
                expected[*filing, code] = max(best, share), n + 1
    rows = account_patterns.accounts_filed_together_job(spark, sf01, scratch_dir).collect()
    assert {tuple(r)[:3]: (pytest.approx(r.confianca), r.n_regras) for r in rows} == expected and expected
    assert spark.read.parquet(f"{scratch_dir}/rules").count() == len(rules)


def test_rules_need_filings(spark):
    none = spark.createDataFrame([], "reg_ans string, archive_name string, cd_conta_contabil string")
    filings = account_patterns.filed_accounts(none)
    assert account_patterns.missing_accounts(filings, account_patterns.account_rules(filings)).count() == 0


def test_levels_match_trying_all_splits():
    rng = random.Random(8)
    for _ in range(150):
        n = rng.randint(1, 17)
        values = [rng.choice([0, 5, 50]) + rng.randint(0, 6) for _ in range(n)]
        step = math.log(n) * sum(abs(a - b) for a, b in zip(values, values[1:])) / max(n - 1, 1)
        tried = []
        for count in range(max(n // 4, 1)):
            for cuts in combinations(range(4, n - 3), count):
                levels = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
                if count == 0 or min(map(len, levels)) >= 4:
                    tried.append((sum(abs(v - median(level)) for level in levels for v in level) + count * step, count, cuts))
        assert tuple(account_patterns.level_starts(values)) == min(tried)[2], values


def claims_lines(spark, folder):
    """Distinct claims lines as (registration, account, quarter spoken of, quarter of the archive, cents)."""
    for r in tables.account_lines(spark, folder).distinct().collect():
        about = quarter(r.data or "")
        if (r.descricao and any(w in r.descricao.upper() for w in ("EVENTOS", "SINISTROS")) and r.reg_ans is not None
                and r.cd_conta_contabil is not None and about is not None):
            yield (registration(r.reg_ans), r.cd_conta_contabil, about,
                   int(r.archive_name[2:6]) * 4 + int(r.archive_name[0]) - 1, cents(r.vl_saldo_final))


def test_projected_claims_match_a_plain_triangle(spark, sf001):
    sums = defaultdict(Counter)
    for key, account, about, filed, value in claims_lines(spark, sf001):
        if 0 <= filed - about <= 4:
            sums[key, account, about][filed - about] += value
    last = max(about + age for (_, _, about), ages in sums.items() for age in ages)
    known = defaultdict(lambda: [0] * 5)
    for (_, _, about), ages in sums.items():
        for k in range(5):
            until = [age for age in ages if age <= k]
            known[about][k] += ages[max(until)] if until else 0

    def factor(k: int) -> float:
        old = [v for about, v in known.items() if about + k + 1 <= last]
        return sum(v[k + 1] for v in old) / sum(v[k] for v in old) if sum(v[k] for v in old) else 1

    expected = {}
    for about, values in known.items():
        age = min(last - about, 4)
        expected[about // 4 * 10 + about % 4 + 1] = (
            age, values[age] / 100, pytest.approx(values[age] / 100 * math.prod(factor(k) for k in range(age, 4))))
    rows = account_patterns.project_final_claims(tables.account_lines(spark, sf001)).collect()
    assert {r.periodo: (r.idade, float(r.conhecido), r.projetado) for r in rows} == expected
