"""Exact copies, near copies, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from rows import documents, none, sorted_rows, texts, words

from filingspark.llm import decontamination, exact_duplicates, near_duplicates, repeated_passages

SPACE = r"[\x20\x09-\x0D]+"
LOWER = {n: n + 32 for n in range(65, 91)}


def pairs(df) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_one_row_of_each_group_of_copies_stays(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for doc_id, text in pairs(docs):
        groups[re.sub(SPACE, " ", text)].append(doc_id)
    marks = exact_duplicates.mark_copies(docs).collect()
    assert len(marks) == docs.count()
    assert sum(r.kept for r in marks) == len(groups)
    smallest = {min((i for i in ids if i is not None), default=None) for ids in groups.values()}
    assert {r.keep_id for r in marks} == smallest
    assert sorted(r.group_size for r in marks) == sorted(len(g) for g in groups.values() for _ in g)
    kept = exact_duplicates.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def near_groups(rows: list[tuple], size: int) -> list[tuple]:
    """Groups by comparing all pairs."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        sets.append({tuple(found[n:n + size]) for n in range(max(1, len(found) - size + 1))} if found else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None)
                for g in set(group)}
    return sorted(((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group)), key=repr)


def test_near_copies_match_comparing_all_pairs(spark):
    docs = documents(spark)
    base = words(5, 150)
    # Copies with up to eight changed words: some are close to the first, some only to one another.
    edited = [(100 + n, " ".join("new%d" % n if k in range(n, 150, 150 // (1 + n % 8)) else w
                                 for k, w in enumerate(base))) for n in range(40)]
    docs = docs.unionByName(spark.createDataFrame(edited, "doc_id long, text string"), allowMissingColumns=True)
    got = near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted_rows(got) == near_groups(pairs(docs), 4)


def test_members_that_differ_from_the_first_are_still_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = words(6, 100)
    chain = [(n, " ".join([*(f"x{k}" for k in range(4 * n)), *base[4 * n:]])) for n in range(12)]
    docs = spark.createDataFrame(chain, "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted_rows(got) == near_groups(chain, 4)
    assert {r.component_id for r in got.collect()} == {0}


def test_many_loosely_similar_texts_are_grouped_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    base = words(8, 60)
    # Every text changes three words of one template, two texts in ten the same ones and one more.
    rows = []
    for n in range(1500):
        text, one = list(base), n - (n % 10 == 1)
        text[one % 55:one % 55 + 3] = [f"a{one}", f"b{one}", f"c{one}"]
        if n != one:
            text[-1] = f"d{n}"
        rows.append((n, " ".join(text)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted_rows(got.select("doc_id", "n_shingles", "component_id")) == near_groups(rows, 4)


def test_repeated_passages_match_counting_all_windows(spark):
    docs = documents(spark)
    shared = words(7, 35)
    more = [(200, " ".join([*words(8, 40), *shared, *words(9, 3)])), (201, " ".join([*words(10, 7), *shared])),
            (202, " ".join([*words(11, 50), *shared[:34]]))]
    docs = docs.unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    found = [(i, re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in pairs(docs)]
    count = Counter(tuple(w[n:n + 35]) for _, w in found for n in range(len(w) - 34))
    expected = []
    for doc_id, w in found:
        gone = {k for n in range(len(w) - 34) if count[tuple(w[n:n + 35])] > 1 for k in range(n, n + 35)}
        expected.append((doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted_rows(repeated_passages.remove_repeated_passages(docs)) == sorted(expected, key=repr)
    assert (202, 84, 0) in {e[:3] for e in expected} and (201, 42, 35) in {e[:3] for e in expected}


def test_benchmark_passages_match_searching_every_window(spark):
    docs = documents(spark)
    base = texts()[0].split()
    items = [("b", " ".join(base[5:40])), ("a", "ONE, two!"), ("c", None), ("d", "?!"), (None, " ".join(base[90:100])),
             ("e", " ".join(words(12, 50))), ("a", "ñandú")]
    table = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item_id, text in items:
        w = split(text)
        for n in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[n:n + min(10, len(w))])].add(item_id)
    expected = []
    for doc_id, text in pairs(docs):
        w, hit, ids = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for n in range(len(w) - size + 1):
                if tuple(w[n:n + size]) in windows:
                    hit |= set(range(n, n + size))
                    ids |= windows[tuple(w[n:n + size])]
        expected.append((doc_id, len(w), len(hit), sorted(ids - {None})))
    found = decontamination.find_passages(docs, table)
    got = found.select("doc_id", "n_words", decontamination.covered_words("spans"), "item_ids")
    assert sorted_rows(got) == sorted(expected, key=repr)
    clean = decontamination.without_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(not e[2] for e in expected)


def test_short_items_can_be_passed_over(spark):
    docs = spark.createDataFrame([(1, "yes it is"), (2, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "Yes"), ("b", "two three four five six")], "item_id string, text string")
    assert decontamination.without_contaminated(docs, items).count() == 0
    assert [r.doc_id for r in decontamination.without_contaminated(docs, items, least_words=5).collect()] == [1]


def test_documents_made_of_short_items_are_dropped(spark):
    items = spark.createDataFrame([(1, "blue whale"), (2, "forty two"), (3, "paris")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Paris"), (2, "blue whale, forty two; Paris"), (3, "we saw a blue whale near Paris"),
                                  (4, ""), (5, None)], "doc_id long, text string")
    kept = decontamination.without_contaminated(docs, items, least_words=5)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def test_empty_tables_give_empty_results(spark):
    docs, items = none(spark), spark.createDataFrame([], "item_id string, text string")
    assert exact_duplicates.mark_copies(docs).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    assert decontamination.find_passages(docs, items).count() == 0
    full = documents(spark)
    assert decontamination.find_passages(full, items).filter(F.size("spans") > 0).count() == 0
