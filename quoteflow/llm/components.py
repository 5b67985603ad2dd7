"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import fresh_dir


def connect(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is its smallest node.

    Every node's neighbours are linked to the smallest of them, first the larger and then the
    smaller neighbours, until all links are stars. Minima are aggregated before the shuffle and
    joined back, so a node with very many links doesn't need a task of its own, and each pass is
    written to the shared work folder.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")

    def pass_on(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        joined = both.join(least, "a").withColumn("least", F.least("a", "least"))
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(joined.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, number = None, 0
    while True:
        edges.write.parquet(f"{folder}/{number}")
        edges = spark.read.parquet(f"{folder}/{number}")
        now = summary(edges)
        if now == before:
            break
        before, number = now, number + 1
        edges = pass_on(pass_on(edges, larger=True), larger=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
