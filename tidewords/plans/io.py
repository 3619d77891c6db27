"""Writing job outputs and spreading small inputs.

Each kept table is written once, then read back, which also cuts the lineage
of everything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def write_then_read(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the table read back."""
    schema = schema or df.schema
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin when its scan yields fewer partitions
    than the cluster runs tasks at once, else ``df`` unchanged.

    A large table is already read in many splits, so this adds no shuffle
    there; it only keeps a table held in one file or row group from running
    the whole tokenizing stage in a single task. Call it after projecting
    the needed columns, so only those are moved.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
