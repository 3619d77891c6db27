"""Batch readers of the input tables, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords import schemas
from tidewords.session import table_path


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed posts table, in arrival order, repeats included."""
    return spark.read.schema(schemas.POST).parquet(table_path(data_dir, "posts"))


def read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's raw lines, one ``value`` string per received line."""
    return spark.read.schema(schemas.RAW_POST).parquet(table_path(data_dir, "raw_posts"))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop words, one distinct ``term`` per row, exactly as stored.

    No trimming or case folding: ``'The'`` and ``'the'`` are two terms and the
    empty string is a term of its own.
    """
    return (spark.read.schema(schemas.STOP_WORDS)
            .parquet(table_path(data_dir, "stop_words"))
            .where(F.col("term").isNotNull())
            .distinct())


def read_tracked_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TRACKED_PHRASES).parquet(
        table_path(data_dir, "tracked_phrases"))


def read_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.COUNT_REQUESTS).parquet(
        table_path(data_dir, "count_requests"))


def read_search_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search clauses, one row per (query_id, clause_id); copies dropped."""
    return (spark.read.schema(schemas.SEARCH_CLAUSES)
            .parquet(table_path(data_dir, "search_clauses"))
            .dropDuplicates(["query_id", "clause_id"]))
