"""Keeps the first of all documents with the same text, whatever their white space.

Texts are grouped by a 128-bit hash of their content. Equal hashes alone don't prove equal
texts, so the texts of every group with several documents are compared byte by byte: Spark
groups them by hash and text together. Copies meet their like within each task already, so
a text that a third of all documents have costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.operators.common import broadcast_if_small
from tidewords.session import new_workspace, table_path

# Runs of white space other than a single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def even_spaces(text: Column) -> Column:
    """``text`` with one space for every run of ASCII white space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def content_hash(text: Column) -> Column:
    """128 bits of MD5."""
    return F.unhex(F.md5(text))


def group_copies(docs: DataFrame, workspace: str, key=content_hash) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs``.

    ``keep_id`` is the smallest id with an equal text and ``group_size`` the number of rows
    that have it. Null, empty and blank texts are texts like any other. Rows that repeat an
    id stay or go together; a row without an id only stays if none of its copies has one.
    Texts that ``key`` wrongly puts together are told apart.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", even_spaces(F.col("text")).alias("text")).withColumn(
        "content", key(F.col("text")))
    texts.select("doc_id", "content", F.sha2("text", 256).alias("text_sha256")).write.parquet(
        f"{workspace}/marked")
    marked = spark.read.parquet(f"{workspace}/marked")

    marked.groupBy("content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias(
        "group_size")).where("group_size > 1").write.parquet(f"{workspace}/groups")
    groups = spark.read.parquet(f"{workspace}/groups")
    repeated = groups.select("content")
    few = broadcast_if_small(repeated)
    # Too many to send to every task: then comparing all texts moves no more than a join.
    compared = texts if few is repeated else texts.join(few, "content", "left_semi")
    different = compared.groupBy("content", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    different.groupBy("content").agg(F.count("*").alias("n")).where("n > 1").select(
        "content").write.parquet(f"{workspace}/mixed")
    mixed = spark.read.parquet(f"{workspace}/mixed")

    found = marked.join(broadcast_if_small(groups), "content", "left")
    if not mixed.isEmpty():
        apart = different.join(mixed, "content", "left_semi").select(
            F.sha2("text", 256).alias("text_sha256"), "content", "text", "keep_id", "group_size")
        members = texts.join(mixed, "content", "left_semi").join(apart, ["content", "text"])
        found = found.join(mixed, "content", "left_anti").unionByName(members.drop("text"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def keep_first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each one, and whether it is that one itself."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return group_copies(docs, new_workspace(spark, "copies"))


KEEP_FIRST_COPIES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
               FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)"""
