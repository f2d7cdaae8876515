"""BPE encoding that finds each token once, without replaying merges.

The ids are those that merging in order of rank would give. Whether two tokens
can stand next to each other depends on these two alone: no merge across their
border may come before the merges that made them. A text's encoding is the one
row of tokens in which all neighbours pass. The encoder takes the longest token
at each place (an Aho-Corasick automaton finds them in one pass), a shorter one
if the last token doesn't allow it, and goes back one token if none fits. A
place that led nowhere is never entered again, so time grows in proportion to
the text, whatever it repeats.

Decoding looks up each id's bytes in a table of offsets.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm.frames import documents
from filingspark.llm.splitting import PATTERN, blocks, splitter
from filingspark.session import ship_package

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces and pairs of tokens that a worker remembers; longer pieces are encoded each time.
REMEMBERED = 1 << 19
REMEMBERED_CHARS = 32
RUN_TOKENS = 1 << 20
RUN_TEXTS = 256
NEVER = 1 << 31
#: Stands before the first token of a piece; no merge takes it in.
START = -1


@dataclass
class Vocabulary:
    """Token bytes by id, the merges (left, right, merged) in their order, and special tokens by their text."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    @cached_property
    def encoder(self) -> Encoder:
        """Made once in each Python worker, which keeps it from task to task."""
        return Encoder(self)

    def __reduce__(self) -> tuple:
        """Workers get the tables and make their own encoder."""
        return Vocabulary, (self.tokens, self.merges, self.special)


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary, with its merges and special tokens, from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as lines:
        stored = json.load(lines)
    letters, ids = _byte_letters(), stored["model"]["vocab"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    if any(t[flag] for t in stored["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError("special tokens that depend on the text around them are not supported")
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for text, n in ids.items():
        tokens[n] = bytes(letters[c] for c in text)
    for text, n in special.items():
        tokens[n] = text.encode()
    merges = []
    for merge in stored["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges.append((ids[left], ids[right], ids[left + right]))
    if len({merged for _, _, merged in merges}) < len(merges):
        raise ValueError("two merges make the same token")
    return Vocabulary(tokens, merges, special)


class Neighbours(dict):
    """Maps two token ids to whether merging leaves these tokens side by side."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        super().__init__()
        self.parts = {merged: (left, right, rank) for rank, (left, right, merged) in enumerate(merges)}
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}

    def _borders(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """What stood at one end of a token while it was merged, and the rank of the merge that took it in."""
        taken = NEVER
        while True:
            yield token, taken
            if token not in self.parts:
                return
            taken, token = self.parts[token][2], self.parts[token][side]

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        after, fits = list(self._borders(pair[1], 0)), True
        for a, until_a in self._borders(pair[0], 1):
            for b, until_b in after:
                rank = self.ranks.get((a, b), NEVER)
                # Of two equal pairs that overlap, the left one is merged.
                if rank < until_a and rank <= until_b:
                    fits = False
        self[pair] = fits
        return fits


class Encoder(dict):
    """Maps a piece of text to its ids; remembers short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.split = splitter(PATTERN)
        self.special = vocabulary.special
        self.cuts = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self.fits = Neighbours(vocabulary.merges)
        self.length = [len(t) for t in vocabulary.tokens]
        self.own = {t: n for n, t in enumerate(vocabulary.tokens) if n in self.fits.parts or len(t) == 1}
        # The longest token that begins another one; -1 where there is none.
        self.shorter = [next((self.own[t[:end]] for end in range(len(t) - 1, 0, -1) if t[:end] in self.own), -1)
                        for t in vocabulary.tokens]
        # Tokens are written backwards, as a piece read backwards shows where each token begins.
        self.found = ahocorasick.Automaton()
        for token, n in self.own.items():
            self.found.add_word(token[::-1].decode("latin-1"), n)
        self.found.make_automaton()

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.encode_piece(piece.encode()))
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.own:
            return [self.own[piece]]
        fits, length, shorter, size = self.fits, self.length, self.shorter, len(piece)
        longest = array("i", bytes(4 * size + 4))
        for end, token in self.found.iter(piece[::-1].decode("latin-1")):
            # The longest of several comes first; ids are kept with 1 added.
            if not longest[end]:
                longest[end] = token + 1
        longest.reverse()
        ids, at, closed = [START], 0, bytearray(size + 1)
        token = longest[1] - 1
        while at < size:
            while token >= 0 and (closed[at + length[token]] or not fits[ids[-1], token]):
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at += length[token]
                token = longest[at + 1] - 1 if at < size else -1
            else:
                closed[at] = 1
                token = ids.pop()
                at -= length[token]
                token = shorter[token]
        return ids[1:]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; the texts of special tokens stand for these tokens."""
        found, low = [], 0
        for cut in self.cuts.finditer(text) if any(s in text for s in self.special) else ():
            found += [self._plain(text[low:cut.start()]), np.array([self.special[cut.group()]], np.int32)]
            low = cut.end()
        return np.concatenate([*found, self._plain(text[low:])])

    def _plain(self, text: str) -> np.ndarray:
        return np.concatenate([np.fromiter(chain.from_iterable(map(self.__getitem__, self.split(b))), np.int32)
                               for b in blocks(text)])


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = vocabulary.encoder

    def rows(ids: list[np.ndarray], doc_ids: pa.Array) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.record_batch({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(
            pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))})

    for batch in batches:
        ids, total, low = [], 0, 0
        for n, text in enumerate(batch.column("text")):
            ids.append(encoder.encode(text.as_py() or ""))
            total += len(ids[-1])
            if total >= RUN_TOKENS or len(ids) >= RUN_TEXTS:
                yield rows(ids, batch.column("doc_id").slice(low, len(ids)))
                ids, total, low = [], 0, n + 1
        if ids:
            yield rows(ids, batch.column("doc_id").slice(low))


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    table = pa.array(vocabulary.tokens, pa.binary())
    for batch in batches:
        for low in range(0, batch.num_rows, RUN_TEXTS):
            part = batch.slice(low, RUN_TEXTS)
            ids = part.column("ids")
            ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).astype(np.int32)
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), table.take(ids.flatten())), b"")
            try:
                texts = joined.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([t.decode(errors="replace") for t in joined.to_pylist()])
            yield part.append_column("decoded", texts)


def _run(df: DataFrame, columns: list[str], step, added: str) -> DataFrame:
    ship_package(df.sparkSession)
    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select(*columns).mapInArrow(step, f"doc_id {kind}, ids array<int>{added}")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids``: the token ids of each row's whole text, one row per input row.

    A special token's text is read as that token; nothing is added before or
    after a text. A NULL or empty text has no ids. Other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return _run(docs, ["doc_id", "text"], lambda batches: _encoded(batches, known.value), "")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids, decoded``: the text that ``ids`` stand for, special tokens included.

    NULL or no ids give an empty text, bytes that are no UTF-8 the replacement
    character; an id that the vocabulary lacks is an error.
    """
    known = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return _run(encoded, ["doc_id", "ids"], lambda batches: _decoded(batches, known.value), ", decoded string")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """What :func:`decode` makes of :func:`encode`, in one pass through Python."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return _run(docs, ["doc_id", "text"], lambda batches: _decoded(_encoded(batches, known.value), known.value),
                ", decoded string")


def encodings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return encode_and_decode(documents(spark, data_dir), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
