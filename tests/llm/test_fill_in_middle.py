"""Fill-in-the-middle texts against string slicing, and restored exactly."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from rows import documents, none, sorted_rows

from filingspark.llm import fill_in_middle
from filingspark.llm.fill_in_middle import Rates, Sentinels


def by_slicing(doc_id: int | None, text: str | None, seed: int, rates: Rates, marks: Sentinels) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[n:n + 8], 16) for n in (0, 8, 16, 24))
    if not text or any(m in text for m in marks) or three % 100 >= rates.rearranged:
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    first, then = marks.prefix + prefix, marks.suffix + suffix
    form = "spm" if four % 100 < rates.suffix_first else "psm"
    output = (then + first if form == "spm" else first + then) + marks.middle + middle
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize("seed, rates, marks", [
    (42, Rates(), Sentinels()), (7, Rates(100, 50), Sentinels("<|fim_é|>", "<|s|>", "<|m|>"))])
def test_parts_change_places_and_back(spark, seed, rates, marks):
    # Made-up texts: pieces of sentinels, letters of several bytes, white space at the ends.
    texts = ["a b", "<P", "S> x <", "é 日本 😀\n", "  a\t\tb  ", " ", "M><P M", "word " * 500, "<P>", "x<M>y", "<|s|>", "", None]
    docs = (spark.createDataFrame([(n, t) for n, t in enumerate(texts * 20)], "doc_id long, text string")
            .unionByName(documents(spark).select("doc_id", "text")).withColumn("form", F.lit("clash")))
    rows = fill_in_middle.restore(fill_in_middle.rearrange(docs, seed, rates, marks), marks)
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(
        repr(by_slicing(r.doc_id, r.text, seed, rates, marks)) for r in docs.collect())


def test_tables_without_rows_and_sentinels_that_overlap(spark):
    assert fill_in_middle.restore(fill_in_middle.rearrange(none(spark))).count() == 0
    for marks in (Sentinels("<P>", "<P>", "<M>"), Sentinels("aba", "x", "y"), Sentinels("", "x", "y"), Sentinels("ab", "bc", "d")):
        with pytest.raises(ValueError):
            fill_in_middle.rearrange(none(spark), marks=marks)


def test_blocks_are_exchanged_in_place():
    buffer = bytearray(b"..abcXY!")
    fill_in_middle.exchange(buffer, 2, 5, 7)
    assert buffer == b"..XYabc!"


def test_job_digests_what_it_made(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = fill_in_middle.fill_in_middle_job(spark, sf001)
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    assert sorted_rows(rows.select("doc_id", "restored_sha256")) == sorted_rows(texts)
    assert {r.form for r in rows.select("form").distinct().collect()} == {"plain", "psm", "spm"}
