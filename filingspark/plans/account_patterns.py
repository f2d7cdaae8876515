"""Patterns in the filed accounts: accounts that go together, lasting shifts, and how claims develop."""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions import (MONEY_SUM, archive_quarter, archive_year, is_archive_name, is_claims,
                                   normalize_registration, period_key, quarter_index, reference_date)
from filingspark.plans.accounts import CODE, current_ledger_balances, filed_amounts
from filingspark.session import run_dir, ship_package
from filingspark.sources import tables

#: A rule's accounts occur together in this percentage of all filings, and of those with its condition, at least.
LEAST_SUPPORT, LEAST_CONFIDENCE = 5, 90
#: Quarters that a level lasts, at least.
LEAST_QUARTERS = 4
#: Quarters after which claims are taken for final.
FINAL_AGE = 4


# ---------------------------------------------------------------------------
# Accounts filed together
# ---------------------------------------------------------------------------

def filed_accounts(ledger: DataFrame) -> DataFrame:
    """``registro, archive_name, codes``: the distinct accounts of each filing."""
    return (ledger.filter(F.col("reg_ans").isNotNull() & F.col(CODE).isNotNull())
            .groupBy(normalize_registration("reg_ans").alias("registro"), "archive_name")
            .agg(F.collect_set(CODE).alias("codes")))


def _has(batch: pa.RecordBatch, codes: list[str]) -> np.ndarray:
    """Which filing (row) has which of ``codes`` (column)."""
    lists = batch.column("codes")
    row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
    column = lists.flatten().dictionary_encode()
    place = np.array([codes.index(c) if c in codes else -1 for c in column.dictionary.to_pylist()] or [-1])
    place = place[column.indices.to_numpy()]
    found = np.zeros((batch.num_rows, len(codes)), bool)
    found[row[place >= 0], place[place >= 0]] = True
    return found


def account_rules(filings: DataFrame) -> DataFrame:
    """``se, entao, n_juntos, confianca``: filings with the accounts ``se`` (one or two) nearly always have ``entao``.

    Only accounts in ``LEAST_SUPPORT`` percent of the filings can be part of a rule. There are
    at most 100 / ``LEAST_SUPPORT`` times as many of them as accounts in an average filing, so
    counts of all their triples fit in a task and are added up over the tasks.
    """
    spark = filings.sparkSession
    ship_package(spark)
    n = filings.count()
    counts = filings.select(F.explode("codes").alias("code")).groupBy("code").count()
    codes = sorted(r.code for r in counts.filter(F.col("count") * 100 >= LEAST_SUPPORT * n).collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(codes),) * 3, np.int64)
        for batch in batches:
            has = _has(batch, codes)
            for a in range(len(codes)):
                both = has[has[:, a]].astype(np.float64)
                total[a] += (both.T @ both).astype(np.int64)
        a, b, c = np.nonzero(total)
        yield pa.record_batch({"a": pa.array(a), "b": pa.array(b), "c": pa.array(c), "n": pa.array(total[a, b, c])})

    triples = (filings.select("codes").mapInArrow(count, "a long, b long, c long, n long").filter("a <= b")
               .groupBy("a", "b", "c").agg(F.sum("n").alias("n")))
    # Where the third account is the second again, the row counts the condition alone.
    having = triples.filter("b = c").select("a", "b", F.col("n").alias("n_having"))
    name = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")
    first, second, third = (F.get(name, F.col(c).cast("int")) for c in "abc")
    return (triples.filter("c <> a and c <> b").join(having, ["a", "b"])
            .filter((F.col("n") * 100 >= LEAST_SUPPORT * n) & (F.col("n") * 100 >= LEAST_CONFIDENCE * F.col("n_having")))
            .select(F.array_distinct(F.array(first, second)).alias("se"), third.alias("entao"),
                    F.col("n").alias("n_juntos"), (F.col("n") / F.col("n_having")).alias("confianca")))


def missing_accounts(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """Accounts that a filing lacks against ``rules``: the highest confidence, and how many rules say so.

    The rules reach the driver; see :func:`account_rules` for their bound.
    """
    ship_package(filings.sparkSession)
    known = rules.select("se", "entao", "confianca").collect()
    codes = sorted({c for r in known for c in [*r.se, r.entao]})
    place = {c: n for n, c in enumerate(codes)}
    by_code = {}
    for r in known:
        by_code.setdefault(r.entao, []).append((place[r.se[0]], place[r.se[-1]], r.confianca))
    by_code = {place[c]: [np.array(column) for column in zip(*found)] for c, found in by_code.items()}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has = _has(batch, codes)
            for code, (first, second, confidence) in by_code.items():
                lacking = np.flatnonzero(~has[:, code])
                broken = has[lacking][:, first] & has[lacking][:, second]
                found = broken.any(axis=1)
                rows = pa.array(lacking[found])
                yield pa.record_batch({
                    "registro": batch.column("registro").take(rows), "archive_name": batch.column("archive_name").take(rows),
                    CODE: pa.array([codes[code]] * len(rows), pa.string()),
                    "confianca": pa.array((broken[found] * confidence).max(axis=1, initial=0)),
                    "n_regras": pa.array(broken[found].sum(axis=1))})

    return filings.mapInArrow(
        apply, f"registro string, archive_name string, {CODE} string, confianca double, n_regras long")


def accounts_filed_together_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the rules that hold, and return the accounts that filings lack against them."""
    out = out_dir or run_dir(spark, "accounts_filed_together")
    filings = filed_accounts(tables.account_lines(spark, data_dir))
    filings.write.mode("errorifexists").parquet(f"{out}/filings")
    stored = spark.read.schema(filings.schema).parquet(f"{out}/filings")
    rules = account_rules(stored)
    rules.write.mode("errorifexists").parquet(f"{out}/rules")
    return missing_accounts(stored, spark.read.schema(rules.schema).parquet(f"{out}/rules"))


# ---------------------------------------------------------------------------
# Lasting shifts of an account's level
# ---------------------------------------------------------------------------

def level_starts(values: list[int]) -> list[int]:
    """Where new levels begin in a series, by dynamic programming.

    Each level lasts ``LEAST_QUARTERS`` at least. The sum of all distances from
    the median of their level, plus ln(n) times the mean step between neighbours
    for each further level, is as small as possible. Fewer levels, then earlier
    starts, win ties.
    """
    n = len(values)
    if n < 2 * LEAST_QUARTERS:
        return []
    spread: dict[tuple[int, int], int] = {}
    for start in range(n - LEAST_QUARTERS + 1):
        level: list[int] = []
        for end in range(start + 1, n + 1):
            insort(level, values[end - 1])
            spread[start, end] = sum(level[(len(level) + 1) // 2:]) - sum(level[:len(level) // 2])
    # Per number of levels: the least sum from each place to the end, and where the next level begins.
    best = [{start: (spread[start, n], n) for start in range(n - LEAST_QUARTERS + 1)}]
    for levels in range(2, n // LEAST_QUARTERS + 1):
        rest = best[-1]
        best.append({start: min((spread[start, cut] + rest[cut][0], cut)
                                for cut in range(start + LEAST_QUARTERS, n - (levels - 1) * LEAST_QUARTERS + 1))
                     for start in range(n - levels * LEAST_QUARTERS + 1)})
    step = math.log(n) * sum(abs(b - a) for a, b in zip(values, values[1:])) / (n - 1)
    further = min(range(len(best)), key=lambda count: (best[count][0][0] + count * step, count))
    starts, at = [], 0
    for count in range(further, 0, -1):
        at = best[count][at][1]
        starts.append(at)
    return starts


def _median(values: list[int]) -> float:
    ordered, half = sorted(values), len(values) // 2
    return (ordered[half] + ordered[-half - 1]) / 2


def account_level_shifts(ledger: DataFrame) -> DataFrame:
    """``registro, cd_conta_contabil, inicio, mediana_antes, mediana_depois``: one row per new level of an account.

    Balances are those last reported. A series has one value a quarter, so it fits in a row.
    """
    ship_package(ledger.sparkSession)
    quarter = F.struct("periodo", (F.col("saldo_atual") * 100).cast("decimal(27,0)").alias("centavos"))
    series = (current_ledger_balances(ledger).groupBy("registro", CODE)
              .agg(F.array_sort(F.collect_list(quarter)).alias("quarters"))
              .select("registro", CODE, "quarters.periodo", "quarters.centavos"))

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, (periods, cents) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("periodo", "centavos")))):
                values = [int(v) for v in cents]
                starts = [0, *level_starts(values), len(values)]
                for before, start, end in zip(starts, starts[1:], starts[2:]):
                    found.append((row, periods[start], _median(values[before:start]) / 100, _median(values[start:end]) / 100))
            if found:
                row, start, before, after = zip(*found)
                yield pa.record_batch({
                    "registro": batch.column("registro").take(pa.array(row)), CODE: batch.column(CODE).take(pa.array(row)),
                    "inicio": pa.array(start, pa.int32()), "mediana_antes": pa.array(before), "mediana_depois": pa.array(after)})

    return series.mapInArrow(
        shifts, f"registro string, {CODE} string, inicio int, mediana_antes double, mediana_depois double")


# ---------------------------------------------------------------------------
# How claims develop until they are final
# ---------------------------------------------------------------------------

def project_final_claims(ledger: DataFrame) -> DataFrame:
    """``periodo, idade, conhecido, projetado``: each quarter's claims so far, and what restatements should make of them.

    Claims known k quarters after their own grow by the factor that earlier
    quarters showed between k and k + 1, up to ``FINAL_AGE``.
    """
    day = reference_date("data")
    rows = filed_amounts(ledger.filter(is_claims("descricao") & is_archive_name("archive_name"))).withColumn("day", day)
    quarter = quarter_index(F.year("day"), F.quarter("day"))
    filed = quarter_index(archive_year("archive_name"), archive_quarter("archive_name"))
    balances = (rows.withColumn("age", filed - quarter).filter(F.col("age").between(0, FINAL_AGE))
                .groupBy("registro", CODE, quarter.alias("q"), "age").agg(F.sum("valor").alias("saldo")))
    # The balance that counts at each age is that of the last report until then.
    known = [F.max_by(F.when(F.col("age") <= age, F.col("saldo")), F.when(F.col("age") <= age, F.col("age"))).alias(f"k{age}")
             for age in range(FINAL_AGE + 1)]
    newest = F.max(F.col("q") + F.col("age"))
    accounts = balances.groupBy("registro", CODE, "q").agg(*known, newest.alias("newest"))
    quarters = accounts.groupBy("q").agg(
        *[F.coalesce(F.sum(f"k{age}"), F.lit(0)).cast(MONEY_SUM).alias(f"k{age}") for age in range(FINAL_AGE + 1)],
        F.max("newest").alias("newest"))
    # One row per quarter from here on.
    factors = quarters.agg(F.max("newest").alias("last"), F.collect_list(F.struct("q", *[f"k{a}" for a in range(FINAL_AGE + 1)])).alias("all"))
    rows = factors.select("last", "all", F.explode("all").alias("own"))

    def total(age: int, known_at: int):
        seen = F.filter("all", lambda p: p["q"] + age + 1 <= F.col("last"))
        return F.aggregate(seen, F.lit(0).cast("decimal(38,2)"), lambda s, p: (s + p[f"k{known_at}"]).cast("decimal(38,2)"))

    age = F.least(F.col("last") - F.col("own.q"), F.lit(FINAL_AGE)).cast("int")
    projected = F.element_at(F.array(*[F.col(f"own.k{a}") for a in range(FINAL_AGE + 1)]), age + 1)
    factor = F.lit(1.0)
    for step in range(FINAL_AGE):
        grown = F.when(total(step, step) != 0, total(step, step + 1).cast("double") / total(step, step).cast("double"))
        factor = factor * F.when(age <= step, F.coalesce(grown, F.lit(1.0))).otherwise(1.0)
    return rows.select(period_key(F.floor(F.col("own.q") / 4), F.col("own.q") % 4 + 1).cast("int").alias("periodo"),
                       age.alias("idade"), projected.cast(MONEY_SUM).alias("conhecido"),
                       (projected.cast("double") * factor).alias("projetado"))


def account_level_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_level_shifts(tables.account_lines(spark, data_dir))


def project_final_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_final_claims(tables.account_lines(spark, data_dir))
