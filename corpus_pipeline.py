"""Turns a table of documents into packed training sequences.

``run`` takes the documents through ``STAGES`` in order. Each stage is written as
Parquet to the shared folder and read again by the next, so a lost executor costs one
stage's tasks at most. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.llm import mixing, packing, pseudonyms, quality, shingle_join
from tidewords.session import new_workspace

# Pieces that one task packs: fewer than without their token ids.
_GROUP_PIECES = 5_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = quality.judge(docs, new_workspace(spark, "quality"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(
        docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id."""
    groups = shingle_join.near_duplicates(docs, new_workspace(spark, "shingle-join"))
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal values."""
    key = spark.conf.get("spark.tidewords.pseudonymKey", "no secret")
    return pseudonyms.pseudonymize(docs, key, count=None).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents cut or repeated so that the sources meet their weights."""
    return mixing.mix(docs, new_workspace(spark, "mixing"), None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in training sequences."""
    pieces = packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(pieces, docs.count() // _GROUP_PIECES + 1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal values", replace_personal_values),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
