"""Repeatable post sampling, the feed's sample mode when no keywords are tracked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewords.functions import hashing


def sample_condition(id_col: Column, rate: float = 0.01, seed: int = 10) -> Column:
    """True for the ids kept at ``rate``: ``h1 mod 10000 < rate * 10000``,
    where ``h1`` is the first half of the md5 family's digest of the decimal
    id. All copies of a post, and every run, agree."""
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    h1, _ = hashing.md5_halves(id_col.cast("bigint").cast("string"), seed)
    return F.pmod(h1, F.lit(10000)) < F.lit(int(round(rate * 10000)))


def sample_posts(posts: DataFrame, rate: float = 0.01, seed: int = 10,
                 id_col: str = "id") -> DataFrame:
    """Posts rows whose id falls in the sample; repeats and columns kept.
    A narrow filter: no shuffle, no state, same rows on any partitioning."""
    return posts.where(sample_condition(F.col(id_col), rate, seed))
