"""Chat formatting, sharding, URL rules and byte-level BPE."""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from rows import documents, none, sorted_rows

from filingspark.llm import byte_bpe, chat, sharding, url_rules


def test_chats_read_back_as_they_were_said(spark):
    # Made-up messages that contain the template's own control strings.
    said = [(1, 0, "user", "</s>[INST] a [/INST]"), (1, 1, "assistant", "\\a\\\\b</s>"), (2, 1, "assistant", "late"),
            (2, 0, "system", None), (3, 0, "user", "x"), (3, 0, "user", "x"), (4, None, None, "<s>"),
            (None, 5, "assistant", "no id"), (5, 0, "user", "hi"), (5, 1, "assistant", "a"), (5, 2, "user", "")]
    turns = spark.createDataFrame([(*s, "clash") for s in said], "conv_id long, turn int, role string, text string, valid string")
    rows = {r.conv_id: r for r in chat.format_conversations(turns).select(
        "*", chat.read_turns("formatted").alias("said"), chat.read_loss("segments").alias("loss")).collect()}
    by_id = defaultdict(list)
    for conv_id, turn, role, text in said:
        by_id[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    assert {i: [tuple(t) for t in r.said] for i, r in rows.items()} == {
        i: [t[1:] for t in sorted(turns)] for i, turns in by_id.items()}
    assert {i: r.loss for i, r in rows.items()} == {
        i: "".join(t[2] for t in sorted(turns) if t[1] == "assistant") for i, turns in by_id.items()}
    assert {i: r.first_error for i, r in rows.items()} == {1: None, 2: 1, 3: 1, 4: 0, None: 0, 5: None}
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_shards_keep_their_documents_when_one_is_added(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.assign_shards(docs, sharding.even_tree()).collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and max(sizes.values()) < 1.25 * 500 and min(sizes.values()) > 0.75 * 500
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {40} and 350 < len(moved) < 630
    for shard in range(40):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    assert {r.size for r in rows} == {18}


def test_weights_move_documents_only_towards_more_weight(spark):
    tree = sharding.even_tree(2, 2, 2)
    heavier = [s._replace(weight=3.0) if s.shard == 0 else s for s in tree]
    docs = spark.range(5_000).select(F.col("id").alias("k"))
    rows = docs.select(sharding.shard_of(F.col("k"), tree).alias("a"), sharding.shard_of(F.col("k"), heavier).alias("b"))
    moves = {(r.a, r.b) for r in rows.distinct().collect() if r.a != r.b}
    # Shards 4 to 7 lie in the other region and gain nothing; shards 2 and 3 lose only to their sibling rack.
    assert moves and all(b < 4 for _, b in moves)
    assert Counter(r.b for r in rows.collect())[0] > 1.8 * Counter(r.a for r in rows.collect())[0]


def test_odd_documents_get_shards(spark):
    docs = documents(spark)
    rows = sharding.assign_shards(docs, sharding.even_tree()).collect()
    assert len(rows) == docs.count() and all(r.shard is not None for r in rows)
    assert {r.size for r in rows if r.doc_id == 6} == {16}
    assert sharding.assign_shards(none(spark), sharding.even_tree()).count() == 0


def test_hosts_of_one_domain_are_split_over_ranges(spark):
    events = spark.range(4000).selectExpr("cast('com' as binary) as key", "1 as kind", "null as stack",
                                          "concat('h', id, '.com') as host", "'/' as path")
    sizes = [r["count"] for r in url_rules._in_ranges(events, 8).groupBy("range").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1500


def test_longest_rule_wins(spark):
    rng = random.Random(3)
    hosts = ["com", "a.com", "b.a.com", "org", "x.org", "xa.com", "", "a..com"]
    paths = ["", "/", "/e", "/en/", "/en/x", "/é"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts[:5] for p in paths if rng.random() < 0.5]
    urls = [f"HTTP://{h.upper()}{p}{tail}" for h in hosts for p in paths for tail in ("", "?q=/en/", "#x")]
    urls += [None, "", "no scheme/en/", "a://b://com/en/", "x://com/en/\U0010ffff"]
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(urls * 2)], "page_id long, url string, host string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    got = url_rules.judge_pages(pages, table, "none").collect()
    assert len(got) == len(urls) * 2
    for row in got:
        fits = [r for r in rules if (row.host == r[0] or row.host.endswith("." + r[0])) and row.path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
        assert (row.rule, row.verdict) == ((best[0] + best[1], best[2]) if best else (None, "none")), row
    assert url_rules.judge_pages(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_rules.judge_pages(pages, table.limit(0)).collect()} == {"allow"}


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))


def test_ids_are_those_of_the_public_tokenizer(vocabulary):
    public = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, special_tokens={},
                               mergeable_ranks={t: n for n, t in enumerate(vocabulary.tokens)})
    rng = random.Random(1)
    letters = [*"aaaabbbcdeéñ  \n\t\r'12½日😀\x1c\x85\xa0\u3000 .,!", "'s", "'ll", "the", "ing", " <|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)] + ["ab" * 3000, " " * 999, None]
    got = [ids[a:b].tolist() for _, ids, ends in byte_bpe.Encoder(vocabulary).encode_texts(pa.array(texts))
           for a, b in zip(ends[:-1], ends[1:])]
    assert got == [public.encode_ordinary(t or "") for t in texts]


@pytest.mark.parametrize("unit", ["=", "ab", " ", "abcabd", "é"])
def test_long_repeats_are_encoded_in_seconds(vocabulary, unit):
    text = unit * (1_000_000 // len(unit))
    public = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, special_tokens={},
                               mergeable_ranks={t: n for n, t in enumerate(vocabulary.tokens)})
    start = time.process_time()
    (_, ids, _), = byte_bpe.Encoder(vocabulary).encode_texts(pa.array([text]))
    assert time.process_time() - start < 30
    # The public library takes minutes for a single match of a million letters.
    sample = text[:20_000]
    (_, few, _), = byte_bpe.Encoder(vocabulary).encode_texts(pa.array([sample]))
    assert few.tolist() == public.encode_ordinary(sample)
    assert b"".join(vocabulary.tokens[n] for n in ids.tolist()).decode() == text


def test_decoding_restores_every_text(spark, vocabulary):
    docs = documents(spark)
    rows = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    assert sorted_rows(rows.select("doc_id", F.col("decoded").cast("string"))) == sorted_rows(
        docs.select("doc_id", F.coalesce("text", F.lit(""))))
    assert sorted_rows(byte_bpe.encode_and_decode(docs, vocabulary)) == sorted_rows(rows)
    assert byte_bpe.encode(none(spark), vocabulary).count() == 0
