"""Small made-up documents: copies, near copies, odd rows and clashing column names."""

from __future__ import annotations

import random

DOCS = ("doc_id long, text string, lang string, source string, row long, key_a string, node int, "
        "hash string, toxicity string, salt int")


def words(seed: int, count: int) -> list[str]:
    """Random short words; the same seed gives the same words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 7))) for _ in range(count)]


def texts() -> list[str | None]:
    base = words(1, 200)
    near = [*base[:60], "changed", *base[61:]]
    half = [*base[:100], *words(2, 100)]
    return [" ".join(base), " ".join(base), "\t\n ".join(base), " ".join(near), " ".join(half),
            " ".join(words(3, 30) * 9), None, "", " \n\t ", "one", "One two", "one  two", "one two three",
            "\0 nul \0", "ñandú 日本語 😀 ½", "x" * 5000, " ".join(words(4, 20_000)), "word " * 300]


def documents(spark):
    """One row per text, a repeated row, a repeated id and a NULL id; other columns only get in the way."""
    rows = [(n, t) for n, t in enumerate(texts())]
    rows += [(0, texts()[0]), (4, "another text under the same id"), (None, "no id"), (None, texts()[0])]
    return spark.createDataFrame([(i, t, None, "s", 1, "k", 2, "h", "t", 3) for i, t in rows], DOCS)


def none(spark):
    return spark.createDataFrame([], DOCS)


def sorted_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
