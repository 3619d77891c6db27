"""Bloom filter as an ordinary table (Bloom, 1970).

A filter of ``bits`` bits and ``hashes`` hash functions is stored as 32-bit
words: ``(word_idx bigint, bits bigint)``, one row per word with a set bit,
where ``word_idx = bit div 32`` and ``bits`` holds ``2^(bit mod 32)`` for each
set bit of that word. A key sets, and is tested on, the positions of the
portable double hash (``tidewords.functions.hashing``).

* build:    positions of every distinct key, OR-ed per word. The map-side
            partial aggregate leaves at most ``bits / 32`` rows per task.
* contains: a key is present when every one of its positions is set; a
            missing word means zero bits, so the test is a left join.
* merge:    word-wise OR of filters with equal shape and hashing.

The word table is at most ``ceil(bits / 32)`` rows, known from the parameters
before anything runs, so whether it may be broadcast is decided from the
parameters and never from the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewords.functions import hashing

WORDS_SCHEMA = T.StructType([
    T.StructField("word_idx", T.LongType()),
    T.StructField("bits", T.LongType()),
])

PARAMS_SCHEMA = T.StructType([
    T.StructField("bits", T.LongType()),
    T.StructField("hashes", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("hash_family", T.StringType()),
    T.StructField("key_type", T.StringType()),
])

# Word tables up to this many rows (64 Mbit filters) are broadcast to joins.
MAX_BROADCAST_WORDS = 2_000_000


@dataclass(frozen=True)
class BloomParams:
    """Size, hash count and hashing of a Bloom filter."""

    bits: int
    hashes: int
    seed: int = 10
    hash_family: str = hashing.MD5_DOUBLE
    key_type: str = hashing.STRING_KEY

    def __post_init__(self):
        if self.bits < 1 or self.hashes < 1:
            raise ValueError("bits and hashes must be positive")
        if self.hash_family not in hashing.FAMILIES:
            raise ValueError(f"unknown hash family {self.hash_family!r}")
        if self.key_type not in hashing.KEY_TYPES:
            raise ValueError(f"unknown key type {self.key_type!r}")

    @classmethod
    def for_rate(cls, keys: int, rate: float, seed: int = 10, **kw) -> "BloomParams":
        """Optimal shape for ``keys`` keys at false-positive ``rate``:
        ``m = ceil(-n ln p / (ln 2)^2)``, ``k = max(1, round(m/n ln 2))``
        with halves rounded up."""
        if not 0 < rate < 1:
            raise ValueError("rate must lie in (0, 1)")
        n = max(int(keys), 1)
        bits = max(1, math.ceil(-n * math.log(rate) / (math.log(2) ** 2)))
        hashes = max(1, math.floor(bits / n * math.log(2) + 0.5))
        return cls(bits=bits, hashes=hashes, seed=seed, **kw)

    @property
    def words(self) -> int:
        return (self.bits + 31) // 32

    def compatible(self, other: "BloomParams") -> bool:
        return (self.bits, self.hashes, self.seed, self.hash_family) == (
            other.bits, other.hashes, other.seed, other.hash_family)


@dataclass(frozen=True)
class BloomFilter:
    """A filter: its parameters and its (lazy) word table."""

    params: BloomParams
    words: DataFrame


def _bit_rows(df: DataFrame, key_col: str, params: BloomParams) -> DataFrame:
    """Each row's ``hashes`` positions as ``word_idx`` and one-bit ``mask``."""
    exploded = hashing.explode_positions(df, key_col, params.key_type, params.seed,
                                         params.hashes, params.bits, params.hash_family,
                                         index_col="__i", pos_col="__bit")
    bit = F.col("__bit").cast("bigint")
    return exploded.select(
        *[F.col(c) for c in df.columns],
        F.floor(bit / 32).cast("bigint").alias("word_idx"),
        F.expr("shiftleft(1L, CAST(pmod(__bit, 32) AS INT))").alias("mask"))


def build(keys: DataFrame, key_col: str, params: BloomParams) -> BloomFilter:
    """Filter over the distinct non-null values of ``key_col``."""
    distinct = keys.select(F.col(key_col).alias("__key")).where(
        F.col("__key").isNotNull()).distinct()
    words = (_bit_rows(distinct, "__key", params)
             .groupBy("word_idx")
             .agg(F.bit_or("mask").cast("bigint").alias("bits")))
    return BloomFilter(params, words)


def _words_for_join(bloom: BloomFilter) -> DataFrame:
    words = bloom.words.select(F.col("word_idx").alias("__widx"), F.col("bits").alias("__bits"))
    if bloom.params.words <= MAX_BROADCAST_WORDS:
        return F.broadcast(words)
    return words


def membership(bloom: BloomFilter, keys: DataFrame, key_col: str,
               out_col: str = "present") -> DataFrame:
    """``(key_col, out_col)`` for every row of ``keys`` (expected distinct and
    non-null): whether all of the key's bits are set.

    When ``keys`` is already partitioned by the key (as after a group-by),
    the final per-key reduction reuses that partitioning.
    """
    bits = _bit_rows(keys.select(key_col), key_col, bloom.params)
    joined = bits.join(_words_for_join(bloom), F.col("word_idx") == F.col("__widx"), "left")
    hit = F.coalesce(F.col("__bits"), F.lit(0).cast("bigint")).bitwiseAND(F.col("mask")) != 0
    return joined.groupBy(key_col).agg(F.bool_and(hit).alias(out_col))


def contains(bloom: BloomFilter, requests: DataFrame, key_col: str,
             out_col: str = "present") -> DataFrame:
    """Every row of ``requests`` with a non-null key, plus ``out_col``.

    Each distinct key is tested once and joined back, so equal keys get
    equal answers.
    """
    present = requests.where(F.col(key_col).isNotNull())
    answers = membership(bloom, present.select(key_col).distinct(), key_col, "__present")
    return present.join(answers, key_col, "left").withColumn(
        out_col, F.coalesce(F.col("__present"), F.lit(False))).drop("__present")


def set_bits(bloom: BloomFilter) -> DataFrame:
    """One row: ``set_bits``, the number of bits set."""
    return bloom.words.agg(
        F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("bigint").alias("set_bits"))


def expected_fpp(hashes: int, bits_per_key: float) -> float:
    """Theoretical false-positive rate ``(1 - e^(-k/b))^k`` at ``b`` bits per key."""
    return (1.0 - math.exp(-hashes / bits_per_key)) ** hashes


def summary(bloom: BloomFilter, capacity: int) -> DataFrame:
    """One row: bits, hashes, set_bits, unset_bits and the expected
    false-positive rate at the configured ``capacity`` (keys)."""
    p = bloom.params
    per_key = p.bits // max(capacity, 1)
    fpp = expected_fpp(p.hashes, per_key) if per_key > 0 else 1.0
    return set_bits(bloom).select(
        F.lit(p.bits).cast("bigint").alias("bits"),
        F.lit(p.hashes).cast("int").alias("hashes"),
        "set_bits",
        (F.lit(p.bits).cast("bigint") - F.col("set_bits")).alias("unset_bits"),
        F.lit(fpp).cast("double").alias("expected_fpp"))


def merge(filters: list[BloomFilter]) -> BloomFilter:
    """Union by bitwise OR; all filters must share bits, hashes, seed and
    hash family. Merging nothing is an error."""
    if not filters:
        raise ValueError("nothing to merge: no filters given")
    first = filters[0].params
    for f in filters[1:]:
        if not first.compatible(f.params):
            raise ValueError(f"cannot merge filters of different shape or hashing: "
                             f"{first} and {f.params}")
    union = reduce(DataFrame.unionByName, [f.words for f in filters])
    words = union.groupBy("word_idx").agg(F.bit_or("bits").cast("bigint").alias("bits"))
    return BloomFilter(first, words)


def params_frame(spark: SparkSession, params: BloomParams) -> DataFrame:
    return spark.createDataFrame(
        [(params.bits, params.hashes, params.seed, params.hash_family, params.key_type)],
        PARAMS_SCHEMA)


def save(bloom: BloomFilter, path: str, mode: str = "errorifexists") -> None:
    """Write the filter under ``path``: ``words/`` first, then the one-row
    ``params/``, so a reader that finds the parameters finds complete words."""
    spark = bloom.words.sparkSession
    bloom.words.write.mode(mode).parquet(f"{path}/words")
    params_frame(spark, bloom.params).coalesce(1).write.mode(mode).parquet(f"{path}/params")


def load(spark: SparkSession, path: str) -> BloomFilter:
    """Read a filter written by :func:`save`; fails when the parameter row is
    missing or not exactly one row."""
    try:
        rows = spark.read.schema(PARAMS_SCHEMA).parquet(f"{path}/params").take(2)
    except Exception as exc:
        raise FileNotFoundError(f"no filter parameter row under {path}") from exc
    if len(rows) != 1:
        raise ValueError(f"expected one filter parameter row under {path}, found {len(rows)}")
    r = rows[0]
    params = BloomParams(bits=r.bits, hashes=r.hashes, seed=r.seed,
                         hash_family=r.hash_family, key_type=r.key_type)
    return BloomFilter(params, spark.read.schema(WORDS_SCHEMA).parquet(f"{path}/words"))
