"""The whole live system as one stream: raw lines in; posts, rejected lines, entities, a search
index and the current top words out.

A batch of lines is parsed once, and everything is made from what was parsed. All outputs of a
batch are written under one attempt and appear together with its single commit row. A crash
between any two writes leaves only folders that nobody reads, and the batch is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords import schemas
from tidewords.operators import search
from tidewords.operators.docstore import DOCUMENTS_SCHEMA, POSTINGS_SCHEMA
from tidewords.operators.entities import entities_of_unique_posts
from tidewords.operators.ingest import REJECT_SCHEMA, accepted_posts, parse_lines, rejected_lines
from tidewords.operators.words import kept_words, term_counts
from tidewords.session import new_workspace
from tidewords.sources.tables import read_stop_words
from tidewords.streaming import jobs, state


def first_deliveries(posts: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each of ``posts`` once, without those whose id is in ``earlier``.

    Ids grow with time, so only the part of ``earlier`` in the same span of ids is read: the
    cost of a batch doesn't grow with all that came before it.
    """
    span = posts.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    if span.low is None:
        return posts
    known = earlier.where(F.col("id").between(span.low, span.high)).select("id")
    return posts.dropDuplicates(["id"]).join(known, "id", "left_anti")


def apply_live_batch(lines: DataFrame, batch_id: int, root: str, stop_words: DataFrame,
                     k: int = jobs.TOP_K) -> None:
    """Take one batch of raw lines into every output, unless it is in them already."""
    spark = lines.sparkSession
    if state.is_committed(spark, root, batch_id):
        return
    attempt = state.new_attempt()

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(state.write_part(df, root, name, batch_id, attempt))

    parsed = kept(parse_lines(lines), "parsed")
    posts = kept(accepted_posts(parsed), "posts")
    kept(rejected_lines(parsed), "rejects")
    kept(entities_of_unique_posts(first_deliveries(posts, live_posts(spark, root))), "entities")
    kept(search.build_postings(kept(search.build_documents(posts), "documents")), "postings")
    counts = kept(term_counts(kept_words(posts.select("id", "text"), stop_words)), "counts")
    jobs.write_sketch_version(counts, batch_id, attempt, root, k=k)
    state.commit(spark, root, batch_id, attempt)


def run_live_feed(lines: DataFrame, stop_words: DataFrame, root: str) -> None:
    """Run the live system over a stream of raw lines (``value``) until it is used up. Called
    again with the same ``root``, it goes on where it stopped."""
    jobs.run_batches(lines, lambda batch, batch_id: apply_live_batch(batch, batch_id, root, stop_words),
                     root)


def live_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted post, repeated deliveries included."""
    return state.read_appended(spark, root, "posts", schemas.POST)


def live_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``value, reason`` of every rejected line."""
    return state.read_appended(spark, root, "rejects", REJECT_SCHEMA)


def live_entities(spark: SparkSession, root: str) -> DataFrame:
    """The entities of every post, once however often it was delivered."""
    return state.read_appended(spark, root, "entities", schemas.ENTITY)


def live_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per distinct text, with the number of posts that have it."""
    return state.read_appended(spark, root, "documents", DOCUMENTS_SCHEMA).groupBy(
        *search.SCOPE, "doc_key").agg(F.min("text").alias("text"), F.sum("count").alias("count"))


def live_postings(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of those documents."""
    return state.read_appended(spark, root, "postings", POSTINGS_SCHEMA).dropDuplicates(
        [*search.SCOPE, "term", "doc_key"])


def stream_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current top five words after the whole raw feed went through the live system."""
    root = new_workspace(spark, "stream_live_feed")
    lines = jobs.table_stream(spark, data_dir, "raw_posts", schemas.RAW_POST)
    run_live_feed(lines, read_stop_words(spark, data_dir), root)
    return jobs.latest_top(spark, root)
