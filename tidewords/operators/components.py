"""Connected components of a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, workspace: str) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``), where ``component`` is
    the smallest node reachable.

    Each round ties all larger neighbours of a node to the smallest node around it, then
    all smaller ones; chains shorten to stars in few rounds. A node's neighbours are never
    gathered, only their minimum is. The minima are written to ``workspace`` before they
    are joined back, so that Spark can split the links of a node that has very many.
    """
    spark = links.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{workspace}/{name}")
        return spark.read.parquet(f"{workspace}/{name}")

    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    before, turn = None, 0
    while True:
        edges = kept(edges.distinct(), f"links-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = kept(both.groupBy("u").agg(F.min("v").alias("m")).withColumn(
            "m", F.least("u", "m")), f"least-{turn}")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = kept(large.groupBy("u").agg(F.min("v").alias("m")), f"lowest-{turn}")
        edges = large.join(lowest, "u").where("v != m").select(
            F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            lowest.select("u", F.col("m").alias("v")))
        before, turn = state, turn + 1
