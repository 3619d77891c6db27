"""Top-k rankings over sketch estimates or exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewords.operators.common import rank_top


def heavy_hitters(estimates: DataFrame, k: int = 5, term_col: str = "term",
                  value_col: str = "estimate") -> DataFrame:
    """The ``k`` terms with the highest value, ties by term (code point order).

    Output ``rank`` (1..k), ``term_col``, ``value_col``; fewer rows when there
    are fewer terms.
    """
    ranked = rank_top(estimates.select(term_col, value_col),
                      [F.col(value_col).desc(), F.col(term_col).asc()], k)
    return ranked.select("rank", term_col, value_col)


def top_k_floor(estimates: DataFrame, k: int = 5, term_col: str = "term",
                value_col: str = "estimate") -> DataFrame:
    """The last of the top ``k``: the least frequent member of the ranking,
    the head of a min-heap of size ``k``. No row when there are no terms."""
    top = heavy_hitters(estimates, k, term_col, value_col)
    return top.orderBy(F.col("rank").desc()).limit(1).select(term_col, value_col)
