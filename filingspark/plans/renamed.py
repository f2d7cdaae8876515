"""Operators that left the registry and seem to have come back under a similar name.

Names are compared by edit distance, without comparing all of them with each
other. If at most k edits turn one name into another, then of k + 1 parts of
the first at least one stands unchanged in the second, near its old place. Names
meet where a part and its place agree, and are compared there. (Li et al.,
"Pass-Join: A Partition-based Method for Similarity Joins", VLDB 2012.)
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.functions import normalize_registration
from filingspark.session import checkpoint_root, ship_package
from filingspark.sources import tables

#: Similar names differ by one edit for every four characters of the longer one, at most.
CHARACTERS_PER_EDIT = 4


def plain_name(name: str) -> str:
    """Lower case without accents; each run of other characters than letters and digits is one space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return re.sub(r"[\W_]+", " ", letters).strip()


@F.pandas_udf(T.StringType())
def _plain_names(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for names in batches:
        yield names.map(plain_name)


def _edits(length: Column) -> Column:
    return F.floor(length / CHARACTERS_PER_EDIT).cast("int")


def _parts(names: DataFrame) -> DataFrame:
    """``names`` with ``edits, n, start, size`` of each part, for names of ``length`` characters."""
    count = F.col("edits") + 1
    return (names.withColumn("n", F.explode(F.sequence(F.lit(0), "edits")))
            .withColumn("start", F.floor(F.col("n") * F.col("length") / count).cast("int"))
            .withColumn("size", F.floor((F.col("n") + 1) * F.col("length") / count).cast("int") - F.col("start")))


def similar_names(first: DataFrame, second: DataFrame, keep: Column | None = None) -> DataFrame:
    """``a, b, distance``: the names ``a`` of the first table and ``b`` of the second that are similar.

    Names must be distinct and not empty. ``keep`` is a further condition on the columns of both.
    """
    lengths, own = F.length("b"), F.length("a")
    # A partner may be longer, which allows for more edits.
    places = _parts(second.withColumn("length", lengths).withColumn("edits", F.explode(F.sequence(
        _edits(lengths), F.floor(lengths / (CHARACTERS_PER_EDIT - 1)).cast("int")))))
    places = places.select(*second.columns, "length", "edits", "n", F.expr("substring(b, start + 1, size)").alias("part"))

    longest = F.floor(own * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)).cast("int")
    sought = (first.withColumn("length", F.explode(F.sequence((own - _edits(own)), longest)))
              .withColumn("edits", _edits(F.greatest("length", own))).withColumn("shift", own - F.col("length"))
              .filter(F.abs("shift") <= F.col("edits")))
    left = F.col("edits") - F.col("n")
    lowest = F.greatest(F.lit(0), F.col("start") - F.col("n"), F.col("start") + F.col("shift") - left)
    highest = F.least(own - F.col("size"), F.col("start") + F.col("n"), F.col("start") + F.col("shift") + left)
    sought = (_parts(sought).withColumn("low", lowest).withColumn("high", highest).filter("low <= high")
              .withColumn("at", F.explode(F.sequence("low", "high")))
              .select(*first.columns, "length", "edits", "n", F.expr("substring(a, at + 1, size)").alias("part")).distinct())

    met = sought.join(places, ["length", "edits", "n", "part"])
    if keep is not None:
        met = met.filter(keep)
    distance = F.expr("levenshtein(a, b, edits)")
    return met.filter(distance >= 0).select("a", "b", distance.alias("distance")).distinct()


def link_renamed_operators(snapshots: DataFrame) -> DataFrame:
    """``antigo, novo, distancia, saida, entrada``: who left, and who first came later with a similar name.

    Operators that the newest report lists have not left. All names that an
    operator ever had are compared; the closest two count.
    """
    spark = snapshots.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = snapshots.select("snapshot_date", normalize_registration("registro_operadora").alias("registro"), "razao_social")
    stays = rows.groupBy("registro").agg(F.min("snapshot_date").alias("entrada"), F.max("snapshot_date").alias("saida"))
    names = rows.filter("razao_social is not null").select("registro", "razao_social").distinct()
    named = (names.select("registro", _plain_names("razao_social").alias("name")).filter("name <> ''").distinct()
             .join(stays, "registro").checkpoint())
    newest = rows.select("snapshot_date").agg(F.max("snapshot_date")).scalar()
    left = named.filter(F.col("saida") < newest).select(F.col("registro").alias("antigo"), F.col("name").alias("a"), "saida")
    came = named.select(F.col("registro").alias("novo"), F.col("name").alias("b"), "entrada")
    pairs = similar_names(left.groupBy("a").agg(F.min("saida").alias("first_left")),
                          came.groupBy("b").agg(F.max("entrada").alias("last_came")), F.col("last_came") > F.col("first_left"))
    return (left.join(pairs, "a").join(came, "b").filter("entrada > saida")
            .groupBy("antigo", "novo", "saida", "entrada").agg(F.min("distance").alias("distancia"))
            .select("antigo", "novo", "distancia", "saida", "entrada"))


def link_renamed_operators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_renamed_operators(tables.read_table(spark, data_dir, tables.REGISTRY_SNAPSHOTS))
