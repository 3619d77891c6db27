"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on a runtime check.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check runs ``limit(max_rows + 1).count()``, which stops reading as
    soon as the bound is exceeded, so it costs little even on a large input.
    Beyond the bound the join falls back to whatever the planner chooses
    (a shuffled join), so nothing unbounded is ever broadcast.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def rank_top(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    Plans as ``TakeOrderedAndProject`` (a bounded heap per partition and one
    merge of ``k`` rows each), then numbers those ``k`` rows.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_top_per_group(df: DataFrame, group: list, order: list, k: int,
                       rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
