"""Finding the lines that differ between two stored copies of the ledger, through a tree of digests.

A copy is stored in ranges of line numbers, and within these in groups of
members. Each group has a digest of its lines, and those of a range add up to
the range's own. Two copies are compared by ranges, then by the groups of
ranges that differ, and only the lines of groups that differ are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY = ["member_name", "line_no"]
PLACE = ["line_range", "member_group"]
LINES_PER_RANGE = 256
GROUPS = 64
DIGEST = ["n", "total", "mixed"]


def arranged_lines(ledger: DataFrame) -> DataFrame:
    """The ledger's distinct lines in the partitions and order of a stored copy.

    The partitions that the files need also bring equal lines together, so the
    lines are shuffled once, and one sort serves both the files and the repeats.
    """
    placed = ledger.withColumns({
        "line_range": F.floor(F.col("line_no") / LINES_PER_RANGE).cast("int"),
        "member_group": F.pmod(F.xxhash64("member_name"), F.lit(GROUPS)).cast("int")})
    equal = Window.partitionBy(*PLACE, *KEY, *[c for c in ledger.columns if c not in KEY]).orderBy("line_no")
    return (placed.repartitionByRange(*PLACE, "member_name").withColumn("copy_no", F.row_number().over(equal))
            .filter("copy_no = 1").drop("copy_no").sortWithinPartitions(*PLACE))


def store_copy(ledger: DataFrame, path: str) -> None:
    """Store a ledger with its digests under a new ``path``.

    Lines equal in every column are stored once; ``member_name`` and ``line_no`` identify those that stay.
    """
    lines = arranged_lines(ledger)
    # Sorted by group, so that readers skip the row groups of others.
    lines.write.mode("errorifexists").partitionBy("line_range").parquet(f"{path}/lines")
    stored = ledger.sparkSession.read.schema(lines.schema).parquet(f"{path}/lines")
    # Hash functions pass over NULLs, so it counts separately where they are.
    whole = [*ledger.columns, *[F.col(c).isNull() for c in ledger.columns]]
    digests = stored.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*whole).cast("decimal(38,0)")).alias("total"),
        F.bit_xor(F.xxhash64(F.lit("mixed"), *whole)).alias("mixed"))
    digests.coalesce(1).write.mode("errorifexists").parquet(f"{path}/digests")


def differing_groups(first: DataFrame, second: DataFrame) -> DataFrame:
    """``line_range, member_group`` of the groups whose digests differ, found from the ranges down."""
    def ranges(digests: DataFrame) -> DataFrame:
        return digests.groupBy("line_range").agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                                 F.bit_xor("mixed").alias("mixed"))

    def differing(a: DataFrame, b: DataFrame, key: list[str]) -> DataFrame:
        every = [*key, *DIGEST]
        return a.select(every).exceptAll(b.select(every)).unionByName(b.select(every).exceptAll(a.select(every))).select(key).distinct()

    split = differing(ranges(first), ranges(second), ["line_range"])
    return differing(first.join(split, "line_range"), second.join(split, "line_range"), ["line_range", "member_group"])


def compare_copies(spark: SparkSession, first: str, second: str) -> DataFrame:
    """``member_name, line_no, tipo, colunas``: one row per line that the two copies don't share unchanged.

    ``tipo`` is ``missing`` (only the first has it), ``added`` or ``changed``;
    ``colunas`` names the columns that changed, in their order.
    """
    # Groups are few, whatever the ledger's size: GROUPS for each range of line numbers.
    groups = differing_groups(*[spark.read.parquet(f"{path}/digests") for path in (first, second)])
    found = [(r.line_range, r.member_group) for r in groups.collect()]
    here = F.lit(False)
    for line_range in sorted({r for r, _ in found}):
        here |= (F.col("line_range") == line_range) & F.col("member_group").isin([g for r, g in found if r == line_range])

    def lines(path: str) -> DataFrame:
        return spark.read.parquet(f"{path}/lines").filter(here).drop("line_range", "member_group")

    old, new = lines(first), lines(second)
    values = [c for c in old.columns if c not in KEY]
    pairs = old.select(*KEY, F.struct(*values).alias("old")).join(
        new.select(*KEY, F.struct(*values).alias("new")), KEY, "full")
    changed = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in values])
    kind = (F.when(F.col("new").isNull(), "missing").when(F.col("old").isNull(), "added")
            .when(changed != "", "changed"))
    return pairs.select(*KEY, kind.alias("tipo"), F.when(kind == "changed", changed).alias("colunas")).filter("tipo is not null")
