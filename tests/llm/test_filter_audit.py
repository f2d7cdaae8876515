"""The filter audit against plain sets, in every order of the filters."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
from rows import documents, none, words

from filingspark.llm import filter_audit


def failed(text: str, copied: bool) -> str:
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(found) < 200, "B": 2 * len(set(found)) < len(found),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text), "E": copied}
    return "".join(name for name, fails in tests.items() if fails)


def expected(docs: list, labels: dict) -> dict:
    first, judged, out, shapley = {}, [], {}, Counter()
    for row in docs:
        if row.doc_id is not None:
            text = row.text or ""
            first[text] = min(first.get(text, row.doc_id), row.doc_id)
    for row in docs:
        text = row.text or ""
        copied = row.doc_id is not None and first[text] < row.doc_id
        judged.append((row.lang or "", failed(text, copied), *labels.get(row.doc_id, (0, 0))))
    for part in {j[0] for j in judged}:
        own = [j for j in judged if j[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [j for j in left if name in j[1]], [j for j in left if name not in j[1]]
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in j[1] for j in own) - len(gone), sum(name == j[1] for j in own),
                    sum(j[2] for j in gone), sum(j[3] for j in gone))
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_every_order_counts_like_plain_sets(spark):
    long = " ".join(words(1, 250))
    # Made-up texts around each filter's bounds; ids 1 and 2 are copies in different parts.
    texts = [(1, "en", long), (2, "pt", long), (3, "en", long + " #"), (4, "en", " " + " ".join(["a", "b"] * 100) + "\t"),
             (5, "en", "A" * 3 + "b" * 97), (6, "en", "A" * 4 + "b" * 96), (7, None, None), (8, "", ""), (9, "pt", " \n"),
             (10, "en", long.upper()), (10, "en", long.upper()), (10, "en", "x"), (None, "en", long), (11, "pt", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, lang string, text string").selectExpr("*", "'clash' as part", "1 as A")
    labels = spark.createDataFrame([(1, 1, 0), (4, 1, 1), (4, 0, None), (10, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(docs, labels).collect()}
    assert got == expected(docs.collect(), {1: (1, 0), 4: (1, 1), 10: (0, 1)})


def test_odd_documents_are_counted(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(docs, labels).collect()}
    assert got == expected(docs.collect(), {})
    assert filter_audit.audit(none(spark), labels).count() == 0


def test_postings_lead_back_to_their_documents(spark):
    rows = spark.range(30_000).selectExpr("id as doc_id", "if(id < 20000, 'big', 'small') as part", "id % 7 = 0 as A")
    found = [(r.part, r.ids[n]) for r in filter_audit.posting_lists(rows, ["A"]).collect() for n in r.A]
    assert sorted(found) == [("big" if n < 20_000 else "small", n) for n in range(0, 30_000, 7)]


def test_sorted_lists_are_subtracted():
    random = np.random.default_rng(5)
    for sizes in ((0, 9), (9, 0), (5, 200), (200, 5), (80, 80)):
        a, b = (np.sort(random.choice(300, n, replace=False)) for n in sizes)
        assert filter_audit.without(a, b).tolist() == sorted({*a.tolist()} - {*b.tolist()})
