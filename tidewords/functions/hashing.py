"""Portable bucket hashing for the Count-Min sketch and the Bloom filter.

Default family ``md5_double`` (double hashing, Kirsch and Mitzenmacher 2006):

    d  = lower-case hex MD5 of the UTF-8 string  seed ':' key
    h1 = hex digits 1-8 of d,  h2 = hex digits 9-16 of d   (as longs)
    position(i) = ((h1 + i * h2) mod 2147483647) mod size,  i = 0, 1, ...

Long keys are hashed as their decimal string, binary keys as lower-case hex.
The prime modulus keeps the positions of different rows from collapsing onto
``size**2`` patterns. Every step is a built-in Spark expression, so the same
positions can be recomputed in any SQL engine and checked.

Second family ``xxhash64``: ``pmod(xxhash64(seed, i, key), size)``, faster but
tied to Spark's hash implementation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mersenne prime 2^31 - 1: the double-hashing modulus.
PRIME = 2147483647

MD5_DOUBLE = "md5_double"
XXHASH64 = "xxhash64"
FAMILIES = (MD5_DOUBLE, XXHASH64)

STRING_KEY = "string"
LONG_KEY = "long"
BINARY_KEY = "binary"
KEY_TYPES = (STRING_KEY, LONG_KEY, BINARY_KEY)


def key_string(key: Column, key_type: str) -> Column:
    """The string that is hashed for ``key`` of the given key type."""
    if key_type == STRING_KEY:
        return key.cast("string")
    if key_type == LONG_KEY:
        return key.cast("bigint").cast("string")
    if key_type == BINARY_KEY:
        return F.lower(F.hex(key.cast("binary")))
    raise ValueError(f"unknown key type {key_type!r}")


def long_as_binary(value: Column) -> Column:
    """A long as its 8 big-endian bytes (two's complement), for use as a
    binary key: its hashed form is those bytes as 16 lower-case hex digits."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def md5_halves(key_str: Column, seed: int) -> tuple[Column, Column]:
    """``(h1, h2)`` of the md5 family for an already stringified key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_str))
    h1 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    h2 = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint")
    return h1, h2


def explode_positions(df: DataFrame, key_col: str, key_type: str, seed: int, count: int,
                      size: int, family: str = MD5_DOUBLE, index_col: str = "hash_row",
                      pos_col: str = "position") -> DataFrame:
    """One row per (input row, i) for i in 0..count-1, with ``index_col`` = i
    and ``pos_col`` = position(i) of ``key_col``; other columns are kept.

    The digest halves are projected once per input row, before the rows are
    multiplied: the generator explodes the constant ``sequence(0, count-1)``,
    so no filter inferred from the generator can drag the hashing below an
    aggregate or a join.
    """
    key_str = key_string(F.col(key_col), key_type)
    keep = [F.col(c) for c in df.columns]
    idx = F.col(index_col).cast("bigint")
    if family == MD5_DOUBLE:
        h1, h2 = md5_halves(key_str, seed)
        staged = df.select(*keep, h1.alias("__h1"), h2.alias("__h2"))
        exploded = staged.select(*keep, "__h1", "__h2",
                                 F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(index_col))
        pos = F.pmod(F.pmod(F.col("__h1") + idx * F.col("__h2"), F.lit(PRIME)), F.lit(size))
    elif family == XXHASH64:
        staged = df.select(*keep, key_str.alias("__ks"))
        exploded = staged.select(*keep, "__ks",
                                 F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(index_col))
        pos = F.pmod(F.xxhash64(F.lit(seed), F.col(index_col), F.col("__ks")), F.lit(size))
    else:
        raise ValueError(f"unknown hash family {family!r}")
    pos = pos.cast("int") if size <= PRIME else pos
    return exploded.select(*keep, F.col(index_col).cast("int").alias(index_col), pos.alias(pos_col))
