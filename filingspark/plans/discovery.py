"""Finding the quarterly archives on the filings portal.

The portal is a tree of HTML directory listings: a base page linking year
folders (``2024/``), and one page per year linking archives (``3T2024.zip``).
Listing pages are rows of a table (``url``, ``html``), so discovery is a
DataFrame job: anchors and archive names are extracted with regular
expressions, and only the chosen archive URLs are fetched, in parallel tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.functions import quarter_label, year_label
from filingspark.functions.text import ARCHIVE, HREF, YEAR_DIR
from filingspark.sources import tables

# Markup whose anchors are not links: HTML comments and script blocks.
COMMENT = r"(?s)<!--.*?-->"
SCRIPT = r"(?is)<script\b.*?</script\s*>"
YEAR_PAGE = r"[0-9]{4}/\z"


def visible_markup(html) -> F.Column:
    """HTML without comments and script blocks."""
    return F.regexp_replace(F.regexp_replace(html, COMMENT, ""), SCRIPT, "")


def base_page(pages: DataFrame) -> DataFrame:
    """The listing page with the shortest url: the portal's base folder."""
    return (pages.agg(F.min_by(F.struct("url", "html"), F.length("url")).alias("p"))
            .select("p.url", "p.html").filter(F.col("url").isNotNull()))


def year_links(pages: DataFrame) -> DataFrame:
    """Year folders (``dddd/``) linked from the base page, outside comments and scripts."""
    base = base_page(pages)
    hrefs = base.select("url", F.explode(
        F.regexp_extract_all(visible_markup(F.col("html")), F.lit(HREF), 1)).alias("href"))
    hrefs = hrefs.withColumn("href", F.regexp_replace("href", """\\A["']|["']\\z""", ""))
    return (hrefs.filter(F.col("href").rlike(YEAR_DIR))
            .select(F.col("href").alias("year_dir"), F.concat("url", "href").alias("url"))
            .distinct())


def archive_links_by_page(pages: DataFrame) -> DataFrame:
    """Distinct archive names per year page, found anywhere in its text."""
    year_pages = pages.filter(F.col("url").rlike(YEAR_PAGE))
    names = year_pages.select(F.col("url").alias("page_url"), F.explode(
        F.regexp_extract_all("html", F.lit(ARCHIVE), 1)).alias("archive_name")).distinct()
    return names.select(
        "page_url", F.substring("page_url", -5, 5).alias("year_dir"), "archive_name",
        F.concat("page_url", "archive_name").alias("url"),
        quarter_label("archive_name").alias("trimestre"),
        year_label("archive_name").alias("ano"))


def archive_links(pages: DataFrame) -> DataFrame:
    return archive_links_by_page(pages).drop("page_url")


def latest_quarters(pages: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest archives across year folders, ranked from 1 (newest).

    Only year folders linked from the base page that have a page of their
    own take part. ``limit`` bounds the result before ranking, so the final
    window runs over at most ``n`` rows.
    """
    years = year_links(pages).select(F.col("url").alias("page_url"))
    linked = archive_links_by_page(pages).join(years, "page_url", "left_semi")
    order = [F.col("year_dir").desc(), F.col("archive_name").desc()]
    newest = linked.orderBy(*order).limit(n)
    return newest.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "archive_name", "url", "trimestre", "ano")


FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])


def _fetch_batches(timeout: float, attempts: int):
    def fetch(batches):
        import time
        import urllib.request

        import pyarrow as pa

        for batch in batches:
            urls = batch.column("url").to_pylist()
            contents, sizes, errors = [], [], []
            for url in urls:
                body, err = None, None
                for attempt in range(attempts):
                    try:
                        with urllib.request.urlopen(url, timeout=timeout) as resp:
                            body = resp.read()
                        err = None
                        break
                    except Exception as exc:
                        err = f"{type(exc).__name__}: {exc}"
                        time.sleep(min(2 ** attempt, 8) * 0.1)
                contents.append(body)
                sizes.append(len(body) if body is not None else None)
                errors.append(err)
            yield pa.RecordBatch.from_arrays(
                [pa.array(urls, pa.string()), pa.array(contents, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(errors, pa.string())],
                names=["url", "content", "bytes", "error"])
    return fetch


def fetch_urls(manifest: DataFrame, partitions: int | None = None, timeout: float = 60.0,
               attempts: int = 3) -> DataFrame:
    """Download every ``url`` of ``manifest`` in parallel tasks, one result row per url.

    Each url is fetched with a timeout and retries; the row carries the
    content or the last error. Urls are hash-partitioned so archives spread
    over tasks; each archive is held in memory by its task.
    """
    from filingspark.session import ship_package

    ship_package(manifest.sparkSession)
    parts = partitions or manifest.sparkSession.sparkContext.defaultParallelism
    urls = manifest.select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.repartition(parts, "url").mapInArrow(_fetch_batches(timeout, attempts), FETCH_SCHEMA)


def year_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_links(tables.listing_pages(spark, data_dir))


def archive_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_links(tables.listing_pages(spark, data_dir))


def latest_quarters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_quarters(tables.listing_pages(spark, data_dir))


def fetch_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the newest three archives found on the portal pages."""
    return fetch_urls(latest_quarters(tables.listing_pages(spark, data_dir)), timeout=20.0)


# Reference statements (DuckDB). Comments and scripts are removed before anchors are read.
_VISIBLE = ("regexp_replace(regexp_replace(html, '<!--(.|\\n)*?-->', '', 'g'), "
            "'(?i)<script\\b(.|\\n)*?</script\\s*>', '', 'g')")

YEAR_LINKS_SQL = f"""
WITH b AS (SELECT url, html FROM listing_pages ORDER BY length(url) LIMIT 1),
h AS (
  SELECT url, unnest(regexp_extract_all({_VISIBLE},
    '(?i)<a\\s(?:[^>]*?\\s)?href\\s*=\\s*["'']?([^"''\\s>]+)', 1)) AS href FROM b
)
SELECT DISTINCT href AS year_dir, url || href AS url FROM h WHERE regexp_full_match(href, '[0-9]{{4}}/')
"""

ARCHIVE_LINKS_SQL = """
WITH n AS (
  SELECT DISTINCT url AS page_url, unnest(regexp_extract_all(html, '([1-4]T[0-9]{4}\\.zip)', 1)) AS archive_name
  FROM listing_pages WHERE regexp_matches(url, '[0-9]{4}/$')
)
SELECT right(page_url, 5) AS year_dir, archive_name, page_url || archive_name AS url,
       substr(archive_name, 1, 2) AS trimestre, substr(archive_name, 3, 4) AS ano
FROM n
"""

LATEST_QUARTERS_SQL = f"""
WITH b AS (SELECT url, html FROM listing_pages ORDER BY length(url) LIMIT 1),
h AS (
  SELECT url, unnest(regexp_extract_all({_VISIBLE},
    '(?i)<a\\s(?:[^>]*?\\s)?href\\s*=\\s*["'']?([^"''\\s>]+)', 1)) AS href FROM b
),
y AS (SELECT DISTINCT url || href AS page_url FROM h WHERE regexp_full_match(href, '[0-9]{{4}}/')),
n AS (
  SELECT DISTINCT url AS page_url,
         unnest(regexp_extract_all(html, '([1-4]T[0-9]{{4}}\\.zip)', 1)) AS archive_name
  FROM listing_pages WHERE regexp_matches(url, '[0-9]{{4}}/$')
),
j AS (
  SELECT right(page_url, 5) AS year_dir, archive_name, page_url || archive_name AS url
  FROM n WHERE page_url IN (SELECT page_url FROM y)
)
SELECT (row_number() OVER (ORDER BY year_dir DESC, archive_name DESC))::INT AS rank, archive_name,
       url, substr(archive_name, 1, 2) AS trimestre, substr(archive_name, 3, 4) AS ano
FROM j ORDER BY rank LIMIT 3
"""
