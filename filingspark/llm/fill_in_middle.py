"""Fill-in-the-middle training texts: the middle of a text moves to its end, behind the rest.

A text is cut into prefix, middle and suffix at two places between words, drawn
by a hash of its id. Sentinels go in front of the three parts, inside one byte
buffer, and parts change places by rotation: two neighbouring blocks are
exchanged by reversing each of them and then both together. The same rotation
undoes the exchange, so the text can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm.frames import documents
from filingspark.llm.hashing import SPACES
from filingspark.session import ship_package

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
RUN_BYTES = 8 << 20
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


class Sentinels(NamedTuple):
    """What stands in front of the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Rates(NamedTuple):
    """Percent of texts that are rearranged, and percent of these that begin with the suffix."""

    rearranged: int = 50
    suffix_first: int = 80


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends: a word with the white space before it, or white space at the end."""
    inside = ~_IS_SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    return ends if not len(text) or inside[-1] else np.append(ends, len(text))


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks ``start:middle`` and ``middle:end`` by three reversals."""
    for low, high in ((start, middle), (middle, end), (start, end)):
        buffer[low:high] = buffer[low:high][::-1]


def rearranged(text: bytes, first: int, second: int, form: str, marks: list[bytes]) -> bytes:
    """The text cut at ``first`` and ``second``, with sentinels, in the order that ``form`` names."""
    buffer = bytearray(text)
    prefix, suffix, middle = marks
    for place, mark in ((second, suffix), (first, middle), (0, prefix)):
        buffer[place:place] = mark
    at_middle = first + len(prefix)
    at_suffix = second + len(prefix) + len(middle)
    exchange(buffer, at_middle if form == PREFIX_FIRST else 0, at_suffix, len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str, marks: list[bytes]) -> bytes:
    """The text from which ``output`` was made."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    prefix, suffix, middle = marks
    exchange(buffer, buffer.find(suffix), buffer.find(middle if form == PREFIX_FIRST else prefix), len(buffer))
    for mark in (suffix, middle, prefix):
        place = buffer.find(mark)
        del buffer[place:place + len(mark)]
    return bytes(buffer)


def _encoded(marks: Sentinels) -> list[bytes]:
    """The sentinels as bytes; they must be such that text beside one never makes up another."""
    found = [m.encode() for m in marks]
    for n, a in enumerate(found):
        if not a or any(a in b for b in found[:n] + found[n + 1:]) or any(
                b.endswith(a[:size]) for b in found for size in range(1, len(a))):
            raise ValueError(f"sentinels can't be told apart: {marks}")
    return found


def rearrange(docs: DataFrame, seed: int = 42, rates: Rates = Rates(), marks: Sentinels = Sentinels()) -> DataFrame:
    """``doc_id, n_units, form, prefix_chars, middle_chars, output``: one row per input row.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle)
    or ``spm`` (suffix, prefix, middle). Empty and NULL texts and texts that
    contain a sentinel stay plain; lengths are NULL there. All draws depend on
    ``seed`` and ``doc_id`` only (a NULL id counts as empty), so rows with the
    same id and text come out alike. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sentinels = _encoded(marks)

    def one(text: bytes, draws: str) -> tuple[int, str, int | None, int | None, bytes]:
        ends = np.append(0, unit_ends(text))
        one, two, three, four = (int(draws[at:at + 8], 16) for at in (0, 8, 16, 24))
        if not text or three % 100 >= rates.rearranged or any(mark in text for mark in sentinels):
            return len(ends) - 1, PLAIN, None, None, text
        first, second = sorted((int(ends[one % len(ends)]), int(ends[two % len(ends)])))
        form = SUFFIX_FIRST if four % 100 < rates.suffix_first else PREFIX_FIRST
        return (len(ends) - 1, form, _characters(text[:first]), _characters(text[first:second]),
                rearranged(text, first, second, form, sentinels))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch, "text"):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                found = [one(text or b"", draws) for text, draws in zip(texts, part.column("draws").to_pylist())]
                n, form, prefix, middle, output = zip(*found)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_units": pa.array(n, pa.int64()), "form": pa.array(form),
                    "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                    "output": pa.array(output, pa.binary()).cast(pa.string())})

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", draws.alias("draws")).mapInArrow(
        rows, f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restore(rows: DataFrame, marks: Sentinels = Sentinels()) -> DataFrame:
    """``rows`` with ``restored``, rebuilt from ``output`` and ``form`` alone; an earlier column of that name is replaced."""
    ship_package(rows.sparkSession)
    sentinels = _encoded(marks)
    rows = rows.drop("restored")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch, "output"):
                outputs = part.column("output").cast(pa.binary()).to_pylist()
                found = [restored(output, form, sentinels) for output, form in zip(outputs, part.column("form").to_pylist())]
                yield part.append_column("restored", pa.array(found, pa.binary()).cast(pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(texts, f"{schema}, restored string")


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of some megabytes of text, one row at least."""
    low, size = 0, 0
    for n, text in enumerate(batch.column(column)):
        size += len(text.as_buffer() or b"") if text.is_valid else 0
        if size >= RUN_BYTES or n + 1 == batch.num_rows:
            yield batch.slice(low, n + 1 - low)
            low, size = n + 1, 0


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text restored from it."""
    return restore(rearrange(documents(spark, data_dir))).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
