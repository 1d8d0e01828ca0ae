"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ruletag.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it reaches, for every node of ``links`` (a, b) but the roots.

    Each pass points all neighbours of a node at the least of them, first the
    greater neighbours, then the smaller ones, until every component is a star
    around its root.  The number of passes grows with the logarithm of a
    component's length.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = F.least("a", F.min("b").over(Window.partitionBy("a")))
        greater = both.withColumn("low", low).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = greater.withColumn("low", F.min("b").over(Window.partitionBy("a")))
        links = saved(
            least.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*")
            .where("a <> b")
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
