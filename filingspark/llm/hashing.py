"""Words of Arrow text columns as 64-bit hashes, computed with numpy inside tasks.

Splitting is defined on UTF-8 bytes, which is exact for every word class whose
separators are ASCII: bytes of longer characters never look like ASCII. Texts
are handled in runs of two megabytes, so memory follows the longest text and
not the size of an Arrow batch. Equal words always get equal hashes; different
words (or windows of words) share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 2 << 20
SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_FIRST = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts: byte ranges in ``text``, hashes, and where each text begins."""

    row: int
    text: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def byte_classes(separators: bytes, lower: bool) -> np.ndarray:
    """Table from byte to the byte it is read as; 0 stands for a separator.

    ``lower`` reads A-Z as a-z (before separators apply). A NUL that belongs
    to words is read as 0xFF, which UTF-8 never uses.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    table[list(separators)] = 0
    if lower:
        table[65:91] = table[97:123]
    return table


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Hash of the pair (a, b), order included."""
    out = a * _FIRST
    out ^= out >> _HALF
    out += b
    out *= _SECOND
    out ^= out >> _HALF
    return out


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (first row, bytes, offsets); a NULL text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + RUN_BYTES, "right")) - 1)
        yield low, raw[ends[low]:ends[high]], ends[low:high + 1] - ends[low]
        low = high


def read_words(texts: pa.Array, classes: np.ndarray) -> Iterator[Words]:
    """Words of every text, run by run."""
    for row, raw, offsets in text_runs(texts):
        size = len(raw)
        text = np.zeros(size + 8, np.uint8)
        text[:size] = classes[raw]
        inside = text[:size] != 0
        before = np.zeros(size, bool)
        before[1:] = inside[:-1]
        before[offsets[:-1][offsets[:-1] < size]] = False
        start = np.flatnonzero(inside > before)
        before[:] = False
        before[:-1] = inside[1:]
        before[offsets[1:][offsets[1:] > 0] - 1] = False
        end = np.flatnonzero(inside > before) + 1
        yield Words(row, text, np.searchsorted(start, offsets), start, end,
                    hash_ranges(text, start, end))


def hash_ranges(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range; ``text`` has 8 spare bytes at its end."""
    eights = np.ndarray((len(text) - 7,), "<u8", buffer=text, strides=(1,))
    length = end - start
    out = mix(eights[start] & _LOW_BYTES[np.minimum(length, 8)], length.astype(np.uint64))
    long, done = np.flatnonzero(length > 8), 8
    while len(long):
        left = length[long] - done
        out[long] = mix(out[long], eights[start[long] + done] & _LOW_BYTES[np.minimum(left, 8)])
        long, done = long[left > 8], done + 8
    return out


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` consecutive hashes, by its first position."""
    count = len(hashes) - length + 1
    if count <= 0:
        return hashes[:0]
    piece, size, out, done = hashes, 1, None, 0
    while True:
        if length & size:
            part = piece[done:done + count]
            out = part if out is None else mix(out, part)
            done += size
        if done == length:
            return mix(out, np.uint64(length))
        piece, size = mix(piece[:-size], piece[size:]), 2 * size


def fitting(first: np.ndarray, length: int) -> np.ndarray:
    """First positions of the windows of ``length`` words that stay within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return spread(first[:-1], counts)


def spread(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... (counts[0] of them), then the same for the next, and so on."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(begin - (ends - counts), counts)


def signed(hashes: np.ndarray) -> pa.Array:
    """The hashes as an Arrow column of 64-bit integers."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))
