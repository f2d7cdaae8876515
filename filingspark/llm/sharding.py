"""Sharding by a hierarchical weighted hash tree.

A document walks down the tree: region, rack, shard. At each level every child
draws a number from the document's id and its own name, ``-ln(u) / weight``,
and the smallest draw wins, so a child is chosen in proportion to its weight
and independently of its siblings. When weights change, documents move only
towards subtrees that gained weight or away from those that lost it; all other
subtrees keep theirs. A shard that is added as a region of its own therefore
takes documents from everywhere and causes no other move.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm.frames import documents

REGIONS, RACKS, SHARDS = 4, 2, 5
ROW_BYTES = 16
SLOT_GROUPS = 256


class Shard(NamedTuple):
    """A leaf of the tree with the names of the levels above it."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(regions: int = REGIONS, racks: int = RACKS, shards: int = SHARDS) -> list[Shard]:
    """Equal weights: ``regions`` x ``racks`` x ``shards`` leaves, numbered from 0."""
    return [Shard(n // (racks * shards), n // shards % racks, n) for n in range(regions * racks * shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, alone in a new region, so that only it gains documents."""
    return [*tree, Shard(1 + max(s.region for s in tree), 0, 1 + max(s.shard for s in tree), weight)]


def _winner(key: Column, level: str, parent: tuple, weights: dict[int, float]) -> Column:
    """The child with the smallest draw; the same key and names always draw the same."""
    draws = []
    for name, weight in weights.items():
        place = "/".join(map(str, (level, *parent, name)))
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(place)), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(unit) / weight).alias("draw"), F.lit(name).alias("name")))
    return F.least(*draws)["name"] if len(draws) > 1 else F.lit(next(iter(weights)))


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that a key belongs to. Shards of weight 0 get nothing."""
    levels: dict[int, dict[int, dict[int, float]]] = {}
    for s in tree:
        if s.weight > 0:
            levels.setdefault(s.region, {}).setdefault(s.rack, {})[s.shard] = s.weight
    racks = {r: {k: sum(v.values()) for k, v in inner.items()} for r, inner in levels.items()}
    region = _winner(key, "region", (), {r: sum(w.values()) for r, w in racks.items()})

    def in_rack(r: int) -> Column:
        rack = _winner(key, "rack", (r,), racks[r])
        return F.element_at(F.create_map(*[
            x for k in levels[r] for x in (F.lit(k), _winner(key, "shard", (r, k), levels[r][k]))]), rack)

    chosen = None
    for r in levels:
        chosen = F.when(region == r, in_rack(r)) if chosen is None else chosen.when(region == r, in_rack(r))
    return chosen


def assign_shards(docs: DataFrame, tree: list[Shard], key: str = "doc_id") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` for every row.

    The key and the tree alone decide the shard; ``grown_shard`` is the shard
    in the tree with one more. Rows with the same key, or with a NULL key,
    share a shard. ``size`` is the text's UTF-8 length plus ``ROW_BYTES``; a
    NULL text has no bytes. ``slot`` numbers the rows of a shard from 0
    without gaps: rows are numbered in ``SLOT_GROUPS`` groups per shard, and
    the counts of earlier groups are added, so no task holds a whole shard.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"),
                       (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.select("*", shard_of(F.col("doc_id"), tree).alias("shard"),
                       shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
                       F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(SLOT_GROUPS)).alias("part"))
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = "sum(n) over (partition by shard order by part rows between unbounded preceding and 1 preceding)"
    offsets = counts.select("shard", "part", F.coalesce(F.expr(earlier), F.lit(0)).alias("offset"))
    place = "row_number() over (partition by shard, part order by doc_id, text_crc32, size)"
    # At most SLOT_GROUPS rows for each shard.
    return (rows.withColumn("place", F.expr(place)).join(F.broadcast(offsets), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 40 equal ones, and where one more shard would leave it."""
    rows = assign_shards(documents(spark, data_dir), even_tree())
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                       "grown_shard")
