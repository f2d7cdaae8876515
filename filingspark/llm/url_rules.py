"""URL filtering by host and path rules, as a sorted sweep over intervals.

A rule names a host and a path prefix. Written with its host reversed and
followed by the path, it covers one interval of the sorted keys, and any two
such intervals are nested or apart. An address may also fit the rules of the
domains above its host, so it is looked up once under each domain that has rules.

The sweep sorts interval ends and addresses together. Every interval end
carries the stack of rules that are open from there on, and an address takes
the stack of the nearest end before it; the top is its longest rule. Sorting
is by range, down to the single address, so one host or domain with a large
share of all addresses is split over many tasks; only the last stack of each range is handed on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingspark.llm.frames import stored

DEFAULT_VERDICT = "allow"
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, _PARTS, n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _key(host: Column, path: Column) -> Column:
    """Labels in reverse order, then the path; as bytes, so that 0xFF sorts after any text."""
    labels = F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")
    return F.concat(labels, F.lit("\0"), path).cast("binary")


def _open_rules(rules: DataFrame) -> DataFrame:
    """Each distinct rule with the stack of rules that hold inside it: outermost first, itself last."""
    rows = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"),
                        F.coalesce("path", F.lit("")).alias("path"), "verdict").filter("host is not null")
    rows = rows.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    lengths = F.sequence(F.lit(0), F.length("path"))
    prefixes = rows.select("host", "path", F.explode(lengths).alias("n")).select(
        "host", "path", F.expr("left(path, n)").alias("outer_path"))
    outer = rows.select("host", F.col("path").alias("outer_path"), "verdict")
    rule = F.struct(F.length("outer_path").alias("length"), F.concat("host", "outer_path").alias("rule"),
                    "verdict")
    return (prefixes.join(outer, ["host", "outer_path"]).groupBy("host", "path")
            .agg(F.sort_array(F.collect_list(rule)).alias("stack")))


def _in_ranges(events: DataFrame, parts: int) -> DataFrame:
    """The events with the number of their ``range``; addresses that share a key may lie in several."""
    return (events.repartitionByRange(parts, "key", "kind", "host", "path")
            .withColumn("range", F.spark_partition_id()))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` for each distinct host and path of ``addresses``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all hosts
    below it if the path starts with the rule's. Of the fitting rules the one
    with the longest host wins, then the longest path. Without a rule, ``rule``
    and ``verdict`` are NULL. A rule without a host is ignored, one without a
    path covers the host; of contradicting rules the verdict that sorts last
    holds (block before allow).
    """
    spark = addresses.sparkSession
    urls = addresses.select("host", "path").distinct()
    labels = F.split("host", r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    open_rules = _open_rules(rules)
    looked_up = (urls.select("host", "path", F.explode(domains).alias("domain"))
                 .join(open_rules.select(F.col("host").alias("domain")).distinct(), "domain", "left_semi"))
    rule_key = _key(F.col("host"), F.col("path"))
    top = F.size("stack")
    begins = open_rules.select(rule_key.alias("key"), F.lit(0).alias("kind"), "stack")
    ends = open_rules.select(F.concat(rule_key, F.lit(bytearray(b"\xff"))).alias("key"), F.lit(2).alias("kind"),
                             F.slice("stack", F.lit(1), top - 1).alias("stack"))
    points = looked_up.select(_key(F.col("domain"), F.col("path")).alias("key"), F.lit(1).alias("kind"),
                              "host", "path")
    events = begins.unionByName(ends).unionByName(points, allowMissingColumns=True)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = stored(_in_ranges(events, parts), "url-sweep")
    sweep = Window.partitionBy("range").orderBy("key", "kind")
    # One row for each range: the stack that is open at its end, and so where the next begins.
    last = (ranges.filter("stack is not null").groupBy("range")
            .agg(F.max_by("stack", F.struct("key", "kind")).alias("stack")))
    carried = (spark.range(parts).select(F.col("id").cast("int").alias("range")).join(last, "range", "left")
               .select("range", F.last("stack", ignorenulls=True).over(
                   Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("carried")))
    swept = (ranges.withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
             .filter("kind = 1").join(F.broadcast(carried), "range")
             .withColumn("open", F.coalesce("open", "carried")).filter(F.size("open") > 0)
             .withColumn("top", F.element_at("open", -1)))
    best = swept.groupBy("host", "path").agg(
        F.max_by("top", F.struct(F.length("top.rule") - F.col("top.length"), "top.length")).alias("top"))
    return urls.join(best, ["host", "path"], "left").select("host", "path", "top.rule", "top.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page; ``default`` where no rule fits."""
    host, path = split_url("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    return (rows.join(match_rules(rows, rules), ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the sample rules on every page."""
    rows = [F.struct(*[F.lit(v).alias(c) for c, v in zip(("host", "path", "verdict"), rule)]) for rule in RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return judge_pages(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), rules)
