"""Count-Min sketch as an ordinary table (Cormode and Muthukrishnan, 2005).

A sketch of ``depth`` rows and ``width`` buckets is the cell table
``(hash_row int, bucket int, cnt bigint)`` holding only positive cells, plus
its parameters (depth, width, seed, hash family, key type). Cells are at most
``depth * width`` rows whatever the input size, so joining against them as a
broadcast side is always bounded.

* build:    one counter per row of the sketch for every key, summed per cell.
            The map-side partial aggregate collapses each task's input to at
            most ``depth * width`` rows before the shuffle.
* estimate: the minimum of a key's ``depth`` counters (a missing cell is 0).
            An estimate never undercounts; it overcounts by at most
            ``2/width`` of the total with probability ``1 - 2^-depth``.
* merge:    cell-wise sum of sketches with equal parameters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewords.functions import hashing

CELLS_SCHEMA = T.StructType([
    T.StructField("hash_row", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("cnt", T.LongType()),
])

PARAMS_SCHEMA = T.StructType([
    T.StructField("depth", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("hash_family", T.StringType()),
    T.StructField("key_type", T.StringType()),
    T.StructField("total", T.LongType()),
])

# Cell tables up to this many cells are broadcast to the estimate join.
MAX_BROADCAST_CELLS = 4_000_000


@dataclass(frozen=True)
class SketchParams:
    """Shape and hashing of a Count-Min sketch."""

    depth: int = 20
    width: int = 100
    seed: int = 10
    hash_family: str = hashing.MD5_DOUBLE
    key_type: str = hashing.STRING_KEY

    def __post_init__(self):
        if self.depth < 1 or self.width < 1:
            raise ValueError("depth and width must be positive")
        if self.hash_family not in hashing.FAMILIES:
            raise ValueError(f"unknown hash family {self.hash_family!r}")
        if self.key_type not in hashing.KEY_TYPES:
            raise ValueError(f"unknown key type {self.key_type!r}")

    @classmethod
    def from_accuracy(cls, eps: float, confidence: float, seed: int = 10,
                      **kw) -> "SketchParams":
        """Shape for a relative error ``eps`` and a per-key ``confidence``:
        ``width = ceil(2/eps)``, ``depth = ceil(-log2(1 - confidence))``."""
        if not 0 < eps < 1 or not 0 < confidence < 1:
            raise ValueError("eps and confidence must lie in (0, 1)")
        width = math.ceil(2.0 / eps - 1e-9)
        depth = math.ceil(-math.log2(1.0 - confidence) - 1e-9)
        return cls(depth=depth, width=width, seed=seed, **kw)

    @property
    def relative_error(self) -> float:
        return 2.0 / self.width

    @property
    def confidence(self) -> float:
        return 1.0 - 2.0 ** (-self.depth)

    def compatible(self, other: "SketchParams") -> bool:
        return (self.depth, self.width, self.seed, self.hash_family) == (
            other.depth, other.width, other.seed, other.hash_family)


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch: its parameters and its (lazy) cell table."""

    params: SketchParams
    cells: DataFrame

    def estimate(self, keys: DataFrame, key_col: str, out_col: str = "estimate") -> DataFrame:
        return estimate(self, keys, key_col, out_col)

    def lookup(self, requests: DataFrame, key_col: str, out_col: str = "estimate") -> DataFrame:
        return lookup(self, requests, key_col, out_col)


def bucket_rows(df: DataFrame, key_col: str, params: SketchParams) -> DataFrame:
    """Explode each row into its ``depth`` cells: adds ``hash_row``, ``bucket``."""
    return hashing.explode_positions(df, key_col, params.key_type, params.seed, params.depth,
                                     params.width, params.hash_family,
                                     index_col="hash_row", pos_col="bucket")


def _checked_weight(weight: F.Column) -> F.Column:
    return F.when(weight < 0, F.raise_error(F.lit("Count-Min weights must not be negative"))) \
        .otherwise(weight).cast("bigint")


def build(df: DataFrame, key_col: str, params: SketchParams = SketchParams(),
          weight_col: str | None = None) -> CountMinSketch:
    """Sketch of ``key_col`` over ``df``: each row adds its weight (1 when
    ``weight_col`` is None) to one counter per sketch row.

    A negative weight fails the job; zero weights and null keys add nothing.
    Pass an already counted ``(key, count)`` table with ``weight_col='count'``
    to hash each distinct key once.
    """
    weight = F.lit(1).cast("bigint") if weight_col is None else _checked_weight(F.col(weight_col))
    keyed = (df.select(F.col(key_col).alias("__key"), weight.alias("__w"))
             .where(F.col("__key").isNotNull() & (F.col("__w") != 0)))
    cells = (bucket_rows(keyed, "__key", params)
             .groupBy("hash_row", "bucket")
             .agg(F.sum("__w").cast("bigint").alias("cnt"))
             .where(F.col("cnt") > 0))
    return CountMinSketch(params, cells)


def from_cells(cells: DataFrame, params: SketchParams) -> CountMinSketch:
    return CountMinSketch(params, cells.select(
        F.col("hash_row").cast("int"), F.col("bucket").cast("int"), F.col("cnt").cast("bigint")))


def _cells_for_join(sketch: CountMinSketch) -> DataFrame:
    cells = sketch.cells.select(F.col("hash_row").alias("cm_row"),
                                F.col("bucket").alias("cm_bucket"), "cnt")
    if sketch.params.depth * sketch.params.width <= MAX_BROADCAST_CELLS:
        return F.broadcast(cells)
    return cells


def estimate(sketch: CountMinSketch, keys: DataFrame, key_col: str,
             out_col: str = "estimate") -> DataFrame:
    """``(key_col, out_col)`` for each distinct non-null key of ``keys``.

    The keys are exploded into their cells, left-joined to the (bounded,
    broadcast) cell table and reduced with ``min``; a missing cell counts 0.
    When ``keys`` is already partitioned by the key (as after a group-by),
    the final ``min`` needs no further shuffle.
    """
    distinct = keys.select(key_col).where(F.col(key_col).isNotNull())
    exploded = bucket_rows(distinct, key_col, sketch.params)
    cells = _cells_for_join(sketch)
    joined = exploded.join(
        cells, (F.col("hash_row") == F.col("cm_row")) & (F.col("bucket") == F.col("cm_bucket")),
        "left")
    return (joined.groupBy(key_col)
            .agg(F.min(F.coalesce(F.col("cnt"), F.lit(0).cast("bigint"))).alias(out_col)))


def lookup(sketch: CountMinSketch, requests: DataFrame, key_col: str,
           out_col: str = "estimate") -> DataFrame:
    """Answer every row of ``requests`` (rows with a null key are dropped).

    Keys are used as given: no case folding or trimming. Each distinct key is
    estimated once and joined back, so repeated keys get equal answers.
    """
    present = requests.where(F.col(key_col).isNotNull())
    est = estimate(sketch, present.select(key_col).distinct(), key_col, "__est")
    return present.join(est, key_col, "left").withColumn(
        out_col, F.coalesce(F.col("__est"), F.lit(0).cast("bigint"))).drop("__est")


def total(sketch: CountMinSketch) -> DataFrame:
    """One row: the sketch's total weight (the sum of any one sketch row)."""
    return sketch.cells.where(F.col("hash_row") == 0).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("total"))


def summary(sketch: CountMinSketch) -> DataFrame:
    """One row: total, depth, width, relative_error, confidence."""
    p = sketch.params
    return total(sketch).select(
        "total",
        F.lit(p.depth).cast("int").alias("depth"),
        F.lit(p.width).cast("int").alias("width"),
        F.lit(p.relative_error).cast("double").alias("relative_error"),
        F.lit(p.confidence).cast("double").alias("confidence"))


def merge(sketches: list[CountMinSketch]) -> CountMinSketch:
    """Cell-wise sum of sketches; all must share depth, width, seed and hash
    family. Merging nothing is an error."""
    if not sketches:
        raise ValueError("nothing to merge: no sketches given")
    first = sketches[0].params
    for s in sketches[1:]:
        if not first.compatible(s.params):
            raise ValueError(f"cannot merge sketches of different shape or hashing: "
                             f"{first} and {s.params}")
    union = reduce(DataFrame.unionByName, [s.cells for s in sketches])
    cells = (union.groupBy("hash_row", "bucket")
             .agg(F.sum("cnt").cast("bigint").alias("cnt"))
             .where(F.col("cnt") > 0))
    return CountMinSketch(first, cells)


def merge_table(cells: DataFrame, params: DataFrame) -> CountMinSketch:
    """Merge the many sketches of one table in one aggregation.

    ``params`` holds one parameter row per sketch and ``cells`` the cells of
    all of them (any extra column naming the part is ignored). All sketches
    must share depth, width, seed and hash family, checked with one small
    aggregate over the parameter rows; an empty parameter table is an error.
    """
    shape = shared_params(params)
    merged = (cells.groupBy("hash_row", "bucket")
              .agg(F.sum("cnt").cast("bigint").alias("cnt"))
              .where(F.col("cnt") > 0))
    return from_cells(merged, shape)


def shared_params(params: DataFrame) -> SketchParams:
    """The shape and hashing that all sketches of a parameter table have in common."""
    shapes = params.select("depth", "width", "seed", "hash_family", "key_type").distinct()
    found = shapes.limit(2).collect()
    if not found:
        raise ValueError("nothing to merge: no sketches given")
    if len(found) > 1:
        raise ValueError(f"cannot merge sketches of different shape or hashing: {found}")
    return SketchParams(**found[0].asDict())


def lookup_each(cells: DataFrame, params: DataFrame, requests: DataFrame, key_col: str,
                part_col: str) -> DataFrame:
    """Answer every row of ``requests`` from each of many sketches: adds ``part_col``,
    naming the sketch, and ``estimate``. Rows with a null key are dropped.

    ``params`` has one row per sketch and ``cells`` the cells of all. Each distinct key
    is hashed once; its estimates travel to the requests as one small map.
    """
    shape = shared_params(params)
    parts = [r[0] for r in params.select(part_col).distinct().orderBy(part_col).collect()]
    present = requests.where(F.col(key_col).isNotNull())
    placed = bucket_rows(present.select(key_col).distinct(), key_col, shape)
    # A sketch that lacks one of a key's cells has not seen the key.
    seen = placed.join(cells, ["hash_row", "bucket"]).groupBy(key_col, part_col).agg(
        F.min("cnt").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == shape.depth)
    by_key = seen.groupBy(key_col).agg(F.map_from_entries(F.collect_list(
        F.struct(part_col, "least"))).alias("__seen"))
    return (present.join(by_key, key_col, "left")
            .withColumn(part_col, F.explode(F.array(*map(F.lit, parts))))
            .withColumn("estimate", F.coalesce(F.col("__seen")[F.col(part_col)], F.lit(0))
                        .cast("bigint")).drop("__seen"))


def params_frame(spark: SparkSession, sketch: CountMinSketch) -> DataFrame:
    """The one-row parameter table, with the total computed by Spark."""
    p = sketch.params
    return total(sketch).select(
        F.lit(p.depth).cast("int").alias("depth"),
        F.lit(p.width).cast("int").alias("width"),
        F.lit(p.seed).cast("int").alias("seed"),
        F.lit(p.hash_family).alias("hash_family"),
        F.lit(p.key_type).alias("key_type"),
        "total")


def save(sketch: CountMinSketch, path: str, mode: str = "errorifexists") -> None:
    """Write the sketch under ``path``: ``cells/`` then ``params/``.

    The parameter row is written last and carries the total, so a reader that
    finds it knows the cells are complete.
    """
    spark = sketch.cells.sparkSession
    sketch.cells.repartition(1).write.mode(mode).parquet(f"{path}/cells")
    saved = from_cells(spark.read.schema(CELLS_SCHEMA).parquet(f"{path}/cells"), sketch.params)
    params_frame(spark, saved).coalesce(1).write.mode(mode).parquet(f"{path}/params")


def load(spark: SparkSession, path: str) -> CountMinSketch:
    """Read a sketch written by :func:`save`; fails if the parameter row is
    missing or not exactly one row."""
    try:
        rows = spark.read.schema(PARAMS_SCHEMA).parquet(f"{path}/params").take(2)
    except Exception as exc:
        raise FileNotFoundError(f"no sketch parameter row under {path}") from exc
    if len(rows) != 1:
        raise ValueError(f"expected one sketch parameter row under {path}, found {len(rows)}")
    r = rows[0]
    params = SketchParams(depth=r.depth, width=r.width, seed=r.seed,
                          hash_family=r.hash_family, key_type=r.key_type)
    return from_cells(spark.read.schema(CELLS_SCHEMA).parquet(f"{path}/cells"), params)
