"""Finished reports of the text jobs, digests included, against brute force over stored tables with odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from rows import documents, sorted_rows, words

from filingspark.llm import decontamination, exact_duplicates, near_duplicates, repeated_passages

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = {n: n + 32 for n in range(65, 91)}
ITEMS = [("b9", " ".join(words(1, 200)[20:45])), ("b10", "One, TWO"), ("c", "日本語"), ("d", None), ("e", "..."),
         ("f", " ".join(words(9, 12)))]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def rows(spark):
    return [(r.doc_id, r.text or "") for r in documents(spark).select("doc_id", "text").collect()]


def smallest(ids: list):
    return min((i for i in ids if i is not None), default=None)


def test_copies(spark, tables, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(SPACE, " ", text)].append(doc_id)
    expected = [(doc_id, smallest(ids), len(ids), digest(text)) for text, ids in groups.items() for doc_id in ids]
    found = exact_duplicates.copies_job(spark, tables)
    assert sorted_rows(found.select("doc_id", "keep_id", "group_size", "text_sha256")) == sorted(expected, key=repr)
    kept = [(r.doc_id, r.text_sha256) for r in found.filter("kept").collect()]
    assert sorted(kept, key=repr) == sorted(((smallest(ids), digest(text)) for text, ids in groups.items()), key=repr)


def test_near_copies_keep_the_smallest_id(spark, tables):
    found = near_duplicates.near_duplicates_job(spark, tables).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    by_id = {r.doc_id: r for r in found if r.doc_id in (0, 1, 2, 3, 5, 7)}
    assert [by_id[n].component_id for n in (0, 1, 2, 3, 5, 7)] == [0, 0, 0, 0, 5, 7]


def test_repeated_passages(spark, tables, rows):
    size, uses, found = 35, Counter(), [re.findall(WORD, text) for _, text in rows]
    for said in found:
        uses.update(tuple(said[n:n + size]) for n in range(len(said) - size + 1))
    expected = []
    for (doc_id, _), said in zip(rows, found):
        removed = {k for n in range(len(said) - size + 1) if uses[tuple(said[n:n + size])] > 1
                   for k in range(n, n + size)}
        kept = " ".join(w for n, w in enumerate(said) if n not in removed)
        expected.append((doc_id, len(said), len(removed), digest(kept)))
    got = repeated_passages.repeated_passages_job(spark, tables)
    assert sorted_rows(got.select("doc_id", "n_words", "n_removed", "kept_sha256")) == sorted(expected, key=repr)


def test_benchmark_passages(spark, tables, rows):
    windows = defaultdict(set)
    for item, text in ITEMS:
        said = re.findall(LETTERS, (text or "").translate(LOWER))
        span = min(10, len(said))
        for n in range(len(said) - span + 1 if span else 0):
            windows[tuple(said[n:n + span])].add(item)
    expected = []
    for doc_id, text in rows:
        said, hit, items = re.findall(LETTERS, text.translate(LOWER)), set(), set()
        for span in {len(w) for w in windows}:
            for n in range(len(said) - span + 1):
                if found := windows.get(tuple(said[n:n + span])):
                    hit.update(range(n, n + span))
                    items |= found
        expected.append((doc_id, len(said), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)))
    assert sum(row[5] for row in expected) > 3
    got = decontamination.contamination_job(spark, tables)
    assert sorted_rows(got.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")) == sorted(
        expected, key=repr)
