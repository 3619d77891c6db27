"""Approximate nearest neighbours by largest inner product, with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest
first. Near vectors see them in nearly the same order. Every block of vectors keeps an
inverted file for each pivot: the vectors that have it among their first ones, and at
which place. Summing over the files of a query's pivots gives the footrule distance
(how far apart the places are) to all vectors of the block; the closest share is ranked
again by the true inner product.

Blocks of vectors meet parts of the queries in tiles of bounded size, one task each, and
a tile hands on only its best few for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewords.session import new_workspace, table_path

PIVOTS = 512
PREFIX = 48
# Of each block, the share and the least number of vectors compared exactly.
RERANKED_SHARE = 0.25
LEAST_RERANKED = 1_000
BLOCK_VECTORS = 16_384
PART_QUERIES = 4_096


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors (``id, vector``) that can be compared: not null, not zero, and every component
    a finite number. Components become doubles. Of rows with one id, that with the smallest
    vector counts."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(sound, F.lit(False))
        & F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def usual_length(vectors: DataFrame) -> int:
    """The most common length of the vectors, or 0 if there are none."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").limit(1).collect()
    return usual[0].length if usual else 0


class Index:
    """The inverted files of one block. ``lift`` is the largest norm of all vectors: a
    component that fills every vector up to it turns the largest inner product into the
    smallest distance."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, lift: float):
        self.vectors, self.pivots, self.lift = vectors, pivots, lift
        self.largest = np.abs(vectors).max()
        self.prefix = min(PREFIX, len(pivots))
        order = self.places(self.lifted(vectors))
        flat = order.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.members, ranks = np.divmod(by_pivot, self.prefix)
        self.weights = (self.prefix - ranks).astype(float)
        self.starts = np.searchsorted(flat[by_pivot], np.arange(len(pivots) + 1))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        room = self.lift ** 2 - np.square(vectors).sum(1)
        return np.column_stack([vectors, np.sqrt(np.maximum(room, 0))])

    def places(self, lifted: np.ndarray) -> np.ndarray:
        pivots = self.lifted(self.pivots)
        return np.argsort(-(lifted @ pivots.T), axis=1, kind="stable")[:, :self.prefix]

    def near(self, queries: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """The ``count`` vectors at the smallest footrule distance from each query; of
        equally distant ones, those that come first in the block.

        A pivot that both have at places i and j brings them closer by
        ``prefix - max(i, j)``, twice; pivots that only one has count alike for all.
        """
        own = np.column_stack([queries, np.zeros(len(queries))])
        for places in self.places(own):
            spans = [slice(self.starts[p], self.starts[p + 1]) for p in places]
            members = np.concatenate([self.members[s] for s in spans])
            shared = np.concatenate([np.minimum(self.weights[s], self.prefix - place)
                                     for place, s in enumerate(spans)])
            closeness = np.bincount(members, shared, len(self.vectors))
            if count < len(closeness):
                key = closeness * len(closeness) - np.arange(len(closeness))
                yield np.argpartition(-key, count)[:count]
            else:
                yield np.arange(len(closeness))

    def promising(self, query: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Those of the vectors ``near`` that may have one of the ``most`` largest inner
        products with the query.

        A matrix product is quick, but rounds in an order of its own. So vectors that miss the
        limit by no more than rounding can explain stay in.
        """
        if len(near) <= most:
            return near
        lag = -(np.take(self.vectors, near, axis=0) @ query)
        rounding = 4 * len(query) * np.finfo(float).eps * self.largest * np.abs(query).sum()
        return near[~(lag > np.partition(lag, most - 1)[most - 1] + rounding)]


def search(vectors: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest vectors found for each query: ``query_id, rank, id, score``.

    Both tables have ``id, vector``. A query never finds the vector with its own id;
    equal scores are ranked by id. Unusable vectors, and those of another length than most
    ``vectors`` have, find nothing and are never found.
    """
    spark, workspace = vectors.sparkSession, new_workspace(vectors.sparkSession, "neighbours")
    # Several steps need them, and making them shuffles every vector.
    usable(vectors).write.parquet(f"{workspace}/vectors")
    usable(queries).write.parquet(f"{workspace}/queries")
    vectors, queries = (spark.read.parquet(f"{workspace}/{t}") for t in ("vectors", "queries"))
    length = usual_length(vectors)
    vectors, queries = (v.where(F.size("vector") == length) for v in (vectors, queries))
    told = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square")).first()
    pivots = np.array([r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(
        PIVOTS).collect()])
    blocks, lift = told.n // BLOCK_VECTORS + 1, float(told.square or 0) ** 0.5
    parts = queries.count() // PART_QUERIES + 1
    names = ["query_id", "id", "score"]

    def tile(table: pa.Table) -> pa.Table:
        def side(query: bool) -> tuple[np.ndarray, np.ndarray]:
            rows = table.filter(pc.equal(table["is_query"], query)).sort_by("id")
            values = np.array(rows["vector"].combine_chunks().flatten())
            return rows["id"].to_numpy(), values.reshape(len(rows), len(values) // max(len(rows), 1))

        (ids, block), (asked, wanted) = side(False), side(True)
        out = [(np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0))]
        if len(ids) and len(asked):
            index = Index(block, pivots, lift)
            count = max(LEAST_RERANKED, int(len(ids) * RERANKED_SHARE))
            for query_id, query, near in zip(asked, wanted, index.near(wanted, count)):
                near = index.promising(query, near[ids[near] != query_id], most)
                # Row by row, so that equal vectors have equal scores wherever they lie.
                scores = (block[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:most]
                out.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], names=names)

    def spread(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def share(count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    met = vectors.select("*", F.lit(False).alias("is_query"), share(blocks).alias("block"),
                         spread(parts).alias("part")).unionByName(
        queries.select("*", F.lit(True).alias("is_query"), share(parts).alias("part"),
                               spread(blocks).alias("block")))
    found = met.groupBy("block", "part").applyInArrow(
        tile, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= most).select("query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(vectors, vectors.where("id % 20 = 0"), 20).withColumnRenamed("id", "vec_id")
