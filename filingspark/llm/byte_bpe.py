"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Texts are split into pieces by the vocabulary's pattern, and each distinct
piece of a run of texts is encoded once, all of them together: an inverted
index maps each mergeable pair to the places where it occurs, and merges are
replayed in rank order over all pieces at once. A merge touches only its two
neighbours, whose new pairs go back into the index. Within a piece the first
of several equal pairs is merged before the next one is looked at, so the ids
are those of encoding each piece on its own. Pieces longer than a word, such as
lines of one sign, have an index of their own: a heap of places in order of rank.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm.frames import documents
from filingspark.llm.hashing import spread
from filingspark.llm.splitting import PATTERN, splitter
from filingspark.session import ship_package

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
NO_MERGE = 2**31 - 1
#: Longer pieces are encoded one by one.
WORD_BYTES = 64
RUN_BYTES = 12 << 20
OUTPUT_PIECES = 1 << 19


class Vocabulary(NamedTuple):
    """Token bytes by id, and the pairs of ids that merge into another id."""

    pattern: str
    tokens: list[bytes]
    pairs: np.ndarray
    merged: np.ndarray


def read_vocabulary(path: str, pattern: str = PATTERN) -> Vocabulary:
    """Read a rank file: a base64 token and its rank per line, ranks from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.array(sorted(pairs), np.int64)
    return Vocabulary(pattern, sorted(ranks, key=ranks.get), keys,
                      np.array([pairs[k] for k in keys.tolist()], np.int32))


class Encoder:
    """Encodes lists of distinct pieces by replaying the merges over all of them."""

    def __init__(self, vocabulary: Vocabulary):
        self.split = splitter(vocabulary.pattern)
        self.ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.edge = np.int32(len(vocabulary.tokens))
        self.pairs, self.merged = vocabulary.pairs, vocabulary.merged
        self.merges = dict(zip(zip((self.pairs >> 32).tolist(), (self.pairs & 0xFFFFFFFF).tolist()), self.merged.tolist()))

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each pair merges into, or NO_MERGE."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], NO_MERGE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after the other, and where each piece begins."""
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int32)
        merged = [n for n in np.flatnonzero(whole < 0).tolist() if len(pieces[n]) <= WORD_BYTES]
        tokens, starts = self._replay([pieces[n] for n in merged])
        alone = {n: self._replay_one(p) for n, p in enumerate(pieces) if whole[n] < 0 and len(p) > WORD_BYTES}
        counts = np.ones(len(pieces), np.int64)
        counts[merged] = np.diff(starts)
        counts[list(alone)] = [len(found) for found in alone.values()]
        begins = np.concatenate(([0], np.cumsum(counts)))
        ids = np.empty(int(begins[-1]), np.int32)
        ids[begins[:-1][whole >= 0]] = whole[whole >= 0]
        ids[spread(begins[:-1][merged], counts[merged])] = tokens
        for n, found in alone.items():
            ids[begins[n]:begins[n + 1]] = found
        return ids, begins

    def _replay_one(self, piece: bytes) -> np.ndarray:
        # An edge token at each end merges with nothing.
        token = np.concatenate(([self.edge], self.byte_ids[np.frombuffer(piece, np.uint8)], [self.edge])).astype(np.int32)
        rank = np.append(self.merge_rank(token[:-1], token[1:]), np.int32(NO_MERGE))
        found = np.flatnonzero(rank != NO_MERGE)
        # In order of rank and then of place, which is a heap already.
        waiting = np.sort(rank[found].astype(np.int64) << 32 | found).tolist()
        token, rank = array("i", token.tobytes()), array("i", rank.tobytes())
        after, before = array("i", range(1, len(token) + 1)), array("i", range(-1, len(token) - 1))
        while waiting:
            now, at = divmod(heapq.heappop(waiting), 1 << 32)
            if rank[at] != now:
                continue
            gone = after[at]
            token[at], token[gone], rank[gone] = now, -1, NO_MERGE
            after[at] = after[gone]
            before[after[at]] = at
            for place in (before[at], at):
                rank[place] = fresh = self.merges.get((token[place], token[after[place]]), NO_MERGE)
                if fresh != NO_MERGE:
                    heapq.heappush(waiting, fresh << 32 | place)
        left = np.array(token, np.int32)[1:-1]
        return left[left >= 0]

    def _replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # All pieces in one row of tokens, with an edge token around each that merges with nothing.
        lengths = np.array([len(p) for p in pieces], np.int64)
        begins = np.concatenate(([0], np.cumsum(lengths + 1)))
        size = int(begins[-1]) + 1
        inside = spread(begins[:-1] + 1, lengths)
        token = np.full(size, self.edge, np.int32)
        token[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.zeros(size, np.int32)
        piece[inside] = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        after = np.arange(1, size + 1, dtype=np.int32)
        before = np.arange(-1, size - 1, dtype=np.int32)
        rank = np.full(size, NO_MERGE, np.int32)
        rank[:-1] = self.merge_rank(token[:-1], token[1:])

        # The index: where each merge was possible at first, and where it became so later.
        found = np.flatnonzero(rank != NO_MERGE).astype(np.int32)
        found = found[np.argsort(rank[found], kind="stable")]
        ranks, cuts = np.unique(rank[found], return_index=True)
        early = dict(zip(ranks.tolist(), np.split(found, cuts[1:]) if len(cuts) else []))
        late: defaultdict[int, list[int]] = defaultdict(list)
        waiting = ranks.tolist()
        while waiting:
            now = heapq.heappop(waiting)
            at = np.array(late.pop(now, ()), np.int32)
            if now in early:
                at = np.concatenate((early.pop(now), at))
            at = np.sort(at[rank[at] == now])
            at = at[np.diff(at, prepend=-1) > 0]
            if not len(at):
                continue
            own = piece[at]
            leading = np.ones(len(at), bool)
            leading[1:] = own[1:] != own[:-1]
            if not leading.all():
                late[now] = at[~leading].tolist()
                heapq.heappush(waiting, now)
                at = at[leading]
            gone = after[at]
            follower = after[gone]
            token[at], token[gone] = now, -1
            rank[gone] = NO_MERGE
            after[at], before[follower] = follower, at
            changed = np.concatenate((before[at], at))
            fresh = self.merge_rank(token[changed], token[after[changed]])
            rank[changed] = fresh
            useful = fresh != NO_MERGE
            for r, place in zip(fresh[useful].tolist(), changed[useful].tolist()):
                if r not in late and r not in early:
                    heapq.heappush(waiting, r)
                late[r].append(place)
        left = np.flatnonzero((token >= 0) & (token != self.edge))
        counts = np.bincount(piece[left], minlength=len(pieces)) if len(pieces) else np.zeros(0, np.int64)
        return token[left], np.concatenate(([0], np.cumsum(counts)))

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of texts as (first row, ids, offsets)."""
        ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + RUN_BYTES, "right")))
            for row, ids, cuts in self._encode_run(texts.slice(low, high - low)):
                yield low + row, ids, cuts
            low = high

    def _encode_run(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        class Numbers(dict):
            def __missing__(self, piece: str) -> int:
                self[piece] = number = len(self)
                return number

        numbers = Numbers()
        codes = []
        for low in range(0, len(texts), 256):
            for text in texts.slice(low, 256).to_pylist():
                codes.append(np.fromiter(map(numbers.__getitem__, self.split(text or "")), np.int32))
        tokens, begins = self.encode_pieces([p.encode() for p in numbers])
        del numbers
        counts, row = np.diff(begins), 0
        while row < len(codes):
            end, pieces = row + 1, len(codes[row])
            while end < len(codes) and pieces + len(codes[end]) <= OUTPUT_PIECES:
                pieces, end = pieces + len(codes[end]), end + 1
            used = np.concatenate(codes[row:end])
            ends = np.concatenate(([0], np.cumsum(counts[used])))
            cuts = np.cumsum([0, *(len(c) for c in codes[row:end])])
            yield row, tokens[spread(begins[used], counts[used])], ends[cuts].astype(np.int32)
            codes[row:end] = [codes[row][:0]] * (end - row)
            row = end


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in batches:
        for row, ids, ends in encoder.encode_texts(batch.column("text")):
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(row, len(ends) - 1),
                                   "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))})


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    text = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
    length = np.array([len(t) for t in vocabulary.tokens])
    start = np.cumsum(length) - length
    for batch in batches:
        # A few rows at a time, as their bytes are put together by index.
        for low in range(0, batch.num_rows, 256):
            part = batch.slice(low, 256)
            ids = np.asarray(part.column("ids").flatten())
            counts = np.asarray(part.column("ids").value_lengths().fill_null(0))
            ends = np.concatenate(([0], np.cumsum(length[ids])))[np.concatenate(([0], np.cumsum(counts)))]
            joined = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text[spread(start[ids], length[ids])])])
            yield part.append_column("decoded", joined)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids``: the token ids of each row's whole text, one row per input row.

    Ids are those of encoding each match of the split pattern separately;
    strings that look like special tokens are ordinary text. A NULL or empty
    text has no ids. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(batches, known.value), f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that ``ids`` stand for.

    NULL or no ids give no bytes; an id that the vocabulary lacks is an error.
    """
    ship_package(encoded.sparkSession)
    known = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, known.value), f"doc_id {kind}, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """What :func:`decode` makes of :func:`encode`, in one pass through Python."""
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, known.value), known.value),
        f"doc_id {kind}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each text, encoded and decoded again."""
    return encode_and_decode(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> Vocabulary:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(documents(spark, data_dir), default_vocabulary())
