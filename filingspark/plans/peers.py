"""Operator peers: clusters of operators with a similar quarterly expense profile.

Each operator's quarterly totals are turned into a shape: its share of its
own total in each calendar quarter present in the facts (missing quarters are
zero), so operators of very different size but similar seasonality and trend
land together. Shapes are clustered with Spark ML's k-means, which trains
over the distributed feature vectors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions import quarter_index
from filingspark.sources import tables


FIRST_YEAR, LAST_YEAR = 1990, 2100


def quarterly_shapes(facts: DataFrame) -> tuple[DataFrame, list[int]]:
    """Per operator: share of its total in each quarter, plus the quarter list.

    Operators whose total is zero or negative have no shape and are left out.
    The quarter list is the set of calendar quarters in the facts from
    ``FIRST_YEAR`` to ``LAST_YEAR``, which become the feature columns; other
    years are typing errors.
    """
    q = (facts.filter(F.col("cnpj").isNotNull() & F.col("ano").between(FIRST_YEAR, LAST_YEAR)
                      & F.col("trimestre").between(1, 4))
         .groupBy("cnpj", quarter_index("ano", "trimestre").alias("t"))
         .agg(F.coalesce(F.sum("valor_despesas"), F.lit(0)).cast("double").alias("v")))
    quarters = sorted(r.t for r in q.select("t").distinct().collect())
    totals = q.groupBy("cnpj").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("n_trimestres"))
    wide = q.groupBy("cnpj").pivot("t", quarters).agg(F.first("v")).na.fill(0.0)
    shaped = (wide.join(totals.filter(F.col("total") > 0), "cnpj")
              .select("cnpj", "total", "n_trimestres",
                      *[(F.col(str(t)) / F.col("total")).alias(f"q{t}") for t in quarters]))
    return shaped, quarters


def operator_expense_clusters(facts: DataFrame, operators: DataFrame, k: int = 4,
                              seed: int = 42) -> DataFrame:
    """Cluster id per operator, with its legal name, quarters present and total."""
    shaped, quarters = quarterly_shapes(facts)
    if not quarters or shaped.limit(1).count() == 0:
        return facts.sparkSession.createDataFrame(
            [], "cnpj string, razao_social string, cluster int, n_trimestres bigint, total double")
    features = VectorAssembler(inputCols=[f"q{t}" for t in quarters], outputCol="features")
    data = features.transform(shaped).select("cnpj", "total", "n_trimestres", "features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    clustered = model.transform(data).select("cnpj", F.col("cluster").cast("int"),
                                             "n_trimestres", "total")
    names = operators.groupBy("cnpj").agg(F.min("razao_social").alias("razao_social"))
    return (clustered.join(names, "cnpj", "left")
            .select("cnpj", "razao_social", "cluster", "n_trimestres", "total"))


def operator_expense_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_expense_clusters(tables.expense_facts(spark, data_dir),
                                     tables.plan_operators(spark, data_dir))
