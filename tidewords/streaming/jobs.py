"""Streaming jobs over file streams of posts, raw lines, count requests and
search clauses.

Each job is ``run_*(source, state_root, ...)``: a streaming DataFrame in, its
state and outputs under ``state_root`` (which must be on shared storage),
the Structured Streaming checkpoint in ``state_root/_checkpoint``. Running
it again with the same root resumes from the checkpoint. The registered
``stream_*(spark, data_dir)`` functions stream the tables of ``data_dir``
into a fresh root until no input is left and return the final table.

Where repeated deliveries of a post must count once, the stream is
de-duplicated by post id with Spark's state store before anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewords import schemas
from tidewords.functions.text import explode_words
from tidewords.operators import bloom, countmin, docstore
from tidewords.operators import search as S
from tidewords.operators.countmin import CELLS_SCHEMA, SketchParams
from tidewords.operators.entities import entities_of_unique_posts
from tidewords.operators.ingest import accepted_posts, parse_lines, rejected_lines
from tidewords.operators.sampling import sample_posts
from tidewords.operators.topk import heavy_hitters
from tidewords.operators.tracking import matching_posts
from tidewords.operators.words import kept_words, term_counts
from tidewords.plans.filters import stored_stop_filter
from tidewords.plans.search import index_store, search_store, top_store_hits
from tidewords.session import new_workspace, stream_path
from tidewords.sources.tables import read_stop_words, read_tracked_phrases
from tidewords.streaming import state

TRENDING_SKETCH = SketchParams(depth=20, width=100, seed=10)
TOP_K = 5
# Input of one micro-batch. Each batch has a fixed cost, so its size must not follow from how
# the feed cuts its files.
BATCH_BYTES = 512 * 1024 * 1024


# ---------------------------------------------------------------------------
# Sources and running
# ---------------------------------------------------------------------------

def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a file stream. A micro-batch takes as many files as fit
    into ``max_bytes``, and one at least."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
            .parquet(stream_path(spark, data_dir, name)))


def run_batches(stream: DataFrame, handler, state_root: str) -> None:
    """Feed every micro-batch to ``handler(batch_df, batch_id)`` until the
    available input is used up."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{state_root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_files(stream: DataFrame, path: str, state_root: str) -> None:
    """Append the stream to Parquet files at ``path`` (exactly once through
    the file sink's own log) until the available input is used up."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", path)
             .option("checkpointLocation", f"{state_root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def unique_posts(posts: DataFrame) -> DataFrame:
    """The stream with each post id once, however often and late it arrives."""
    return posts.dropDuplicates(["id"])


# ---------------------------------------------------------------------------
# Versioned Count-Min sketch with a top-k list
# ---------------------------------------------------------------------------

def top_schema(key_col: str) -> T.StructType:
    return T.StructType([T.StructField("rank", T.IntegerType()),
                         T.StructField(key_col, T.StringType()),
                         T.StructField("estimate", T.LongType())])


def write_sketch_version(counts: DataFrame, batch_id: int, attempt: str, state_root: str,
                         params: SketchParams = TRENDING_SKETCH, k: int | None = None,
                         key_col: str = "term") -> None:
    """Write the sketch that has one more batch of ``(key_col, count)``, as version ``batch_id``
    once ``attempt`` is committed.

    The new cells are the previous committed version's plus this batch's;
    with ``k``, the top list is re-ranked from the previous top ``k`` and
    this batch's keys, all estimated against the new cells. Any key whose
    true count exceeds the final k-th estimate is therefore kept: when it
    last arrived it was estimated at least at its true count, and only keys
    estimated at least as high can have pushed it out. State is the cells
    and ``k`` rows, whatever the vocabulary.
    """
    spark = counts.sparkSession
    prev = state.previous_version(spark, state_root, batch_id)
    delta = countmin.build(counts, key_col, params, weight_col="count").cells
    cells = state.summed([state.read_version(spark, state_root, "cells", CELLS_SCHEMA, prev),
                          delta], ["hash_row", "bucket"], ["cnt"])
    written = state.write_part(cells, state_root, "cells", batch_id, attempt)
    if k is not None:
        sketch = countmin.from_cells(spark.read.schema(CELLS_SCHEMA).parquet(written), params)
        previous_top = state.read_version(spark, state_root, "top", top_schema(key_col), prev)
        candidates = previous_top.select(key_col).unionByName(counts.select(key_col)).distinct()
        top = heavy_hitters(countmin.estimate(sketch, candidates, key_col), k, term_col=key_col)
        state.write_part(top, state_root, "top", batch_id, attempt)


def apply_sketch_batch(counts: DataFrame, batch_id: int, state_root: str,
                       params: SketchParams = TRENDING_SKETCH, k: int | None = None,
                       key_col: str = "term") -> None:
    """Add one batch's ``(key_col, count)`` to the sketch, unless it is in it already."""
    spark = counts.sparkSession
    if state.is_committed(spark, state_root, batch_id):
        return
    attempt = state.new_attempt()
    write_sketch_version(counts, batch_id, attempt, state_root, params, k, key_col)
    state.commit(spark, state_root, batch_id, attempt)


def latest_cells(spark: SparkSession, state_root: str) -> DataFrame:
    return state.read_latest(spark, state_root, "cells", CELLS_SCHEMA)


def latest_top(spark: SparkSession, state_root: str, key_col: str = "term") -> DataFrame:
    return state.read_latest(spark, state_root, "top", top_schema(key_col))


def run_word_sketch(posts: DataFrame, stop_words: DataFrame, state_root: str,
                    k: int | None = None,
                    choose: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Keep the word sketch (and, with ``k``, the top words) over a post stream, of the
    posts that ``choose`` takes from each batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        chosen = choose(batch.select("id", "text"))
        counts = term_counts(kept_words(chosen, stop_words)).persist()
        apply_sketch_batch(counts, batch_id, state_root, k=k)
        counts.unpersist()
    run_batches(posts.select("id", "text"), handle, state_root)


def run_bloom_stop_sketch(posts: DataFrame, stop_filter: bloom.BloomFilter, state_root: str,
                          k: int = TOP_K) -> None:
    """Keep the word sketch and top words over a post stream, dropping the
    words the stop filter holds (false positives included), as the live
    trending job filters. Each batch's words are counted first, so every
    distinct word is tested against the broadcast filter once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both the filter and the join need the counted words.
        counts = term_counts(explode_words(batch.select("id", "text"))).persist()
        present = bloom.membership(stop_filter, counts, "term")
        kept = counts.join(present, "term").where(~F.col("present")).select(
            "term", "count").persist()
        apply_sketch_batch(kept, batch_id, state_root, k=k)
        kept.unpersist()
        counts.unpersist()
    run_batches(posts.select("id", "text"), handle, state_root)


def run_hashtag_sketch(posts: DataFrame, state_root: str, k: int = TOP_K) -> None:
    """Keep the hashtag sketch and top hashtags over a post stream, each
    post's lower-cased hashtags counted once per post id."""
    tags = unique_posts(posts.select("id", "hashtags")).select(
        F.explode(F.array_distinct(F.filter(
            F.transform(F.coalesce("hashtags", F.array()), lambda h: F.lower(h["text"])),
            lambda t: t.isNotNull()))).alias("hashtag"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hashtag").agg(
            F.count(F.lit(1)).cast("bigint").alias("count")).persist()
        apply_sketch_batch(counts, batch_id, state_root, k=k, key_col="hashtag")
        counts.unpersist()
    run_batches(tags, handle, state_root)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "posts", schemas.POST)


def stream_cms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time word sketch's cells after the whole post stream."""
    root = new_workspace(spark, "stream_cms")
    run_word_sketch(_posts(spark, data_dir), read_stop_words(spark, data_dir), root)
    return latest_cells(spark, root)


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five words after the whole post stream."""
    root = new_workspace(spark, "stream_trending_terms")
    run_word_sketch(_posts(spark, data_dir), read_stop_words(spark, data_dir), root, k=TOP_K)
    return latest_top(spark, root)


def stream_top_k_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least frequent member of the running top five words after the
    whole post stream: the last row of the latest top list."""
    root = new_workspace(spark, "stream_top_k_floor")
    run_word_sketch(_posts(spark, data_dir), read_stop_words(spark, data_dir), root, k=TOP_K)
    return latest_top(spark, root).orderBy(F.col("rank").desc()).limit(1).select(
        "term", "estimate")


def stream_trending_terms_bloom_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five words after the whole post stream, stop words removed
    by the stored stop-word Bloom filter."""
    root = new_workspace(spark, "stream_trending_terms_bloom_stop")
    stop = stored_stop_filter(spark, data_dir, "stream_trending_terms_bloom_stop_filter")
    run_bloom_stop_sketch(_posts(spark, data_dir), stop, root)
    return latest_top(spark, root)


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five hashtags after the whole post stream."""
    root = new_workspace(spark, "stream_trending_hashtags")
    run_hashtag_sketch(_posts(spark, data_dir), root)
    return latest_top(spark, root, "hashtag")


# ---------------------------------------------------------------------------
# Exact running counts
# ---------------------------------------------------------------------------

COUNTS_SCHEMA = T.StructType([T.StructField("term", T.StringType()),
                              T.StructField("count", T.LongType())])


def run_exact_term_counts(posts: DataFrame, stop_words: DataFrame, state_root: str) -> None:
    """Exact word counts, rewritten as a new version after every batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, state_root, batch_id):
            return
        attempt = state.new_attempt()
        prev = state.previous_version(spark, state_root, batch_id)
        delta = term_counts(kept_words(batch.select("id", "text"), stop_words))
        counts = state.summed([state.read_version(spark, state_root, "counts", COUNTS_SCHEMA,
                                                  prev), delta], ["term"], ["count"])
        state.write_part(counts, state_root, "counts", batch_id, attempt)
        state.commit(spark, state_root, batch_id, attempt)
    run_batches(posts.select("id", "text"), handle, state_root)


def stream_exact_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream_exact_term_counts")
    run_exact_term_counts(_posts(spark, data_dir), read_stop_words(spark, data_dir), root)
    return state.read_latest(spark, root, "counts", COUNTS_SCHEMA)


ENTITY_COUNT_SCHEMA = T.StructType([T.StructField("entity_type", T.StringType()),
                                    T.StructField("entity_name", T.StringType()),
                                    T.StructField("posts", T.LongType())])


def run_entity_counts(posts: DataFrame, state_root: str) -> None:
    """Per-batch post counts per entity, each post id counted once."""
    entities = entities_of_unique_posts(unique_posts(posts))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, state_root, batch_id):
            return
        attempt = state.new_attempt()
        delta = batch.groupBy("entity_type", "entity_name").agg(
            F.count(F.lit(1)).cast("bigint").alias("posts"))
        state.write_part(delta, state_root, "deltas", batch_id, attempt)
        state.commit(spark, state_root, batch_id, attempt)
    run_batches(entities, handle, state_root)


def entity_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Running counts: the committed per-batch deltas summed."""
    deltas = state.read_appended(spark, state_root, "deltas", ENTITY_COUNT_SCHEMA)
    return deltas.groupBy("entity_type", "entity_name").agg(
        F.sum("posts").cast("bigint").alias("posts"))


def stream_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream_entity_counts")
    run_entity_counts(_posts(spark, data_dir), root)
    return entity_counts(spark, root)


# ---------------------------------------------------------------------------
# Row streams: de-duplication, entities, keyword tracking, ingest
# ---------------------------------------------------------------------------

def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post once, whatever batches its copies arrive in."""
    root = new_workspace(spark, "stream_dedupe_posts")
    run_files(unique_posts(_posts(spark, data_dir)), f"{root}/posts", root)
    return spark.read.schema(schemas.POST).parquet(f"{root}/posts")


def stream_extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity table appended as posts arrive, each post's entities once."""
    root = new_workspace(spark, "stream_extract_entities")
    run_files(entities_of_unique_posts(unique_posts(_posts(spark, data_dir))),
              f"{root}/entities", root)
    return spark.read.schema(schemas.ENTITY).parquet(f"{root}/entities")


def stream_tracked_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five words of posts that match a tracked phrase, kept current."""
    root = new_workspace(spark, "stream_tracked_trending_terms")
    phrases = read_tracked_phrases(spark, data_dir)
    run_word_sketch(_posts(spark, data_dir), read_stop_words(spark, data_dir), root, k=TOP_K,
                    choose=lambda batch: matching_posts(batch, phrases))
    return latest_top(spark, root)


def stream_sampled_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five words of the repeatable one-percent sample, kept current."""
    root = new_workspace(spark, "stream_sampled_trending_terms")
    run_word_sketch(_posts(spark, data_dir), read_stop_words(spark, data_dir), root, k=TOP_K,
                    choose=sample_posts)
    return latest_top(spark, root)


def run_track_keywords(posts: DataFrame, phrases: DataFrame, state_root: str) -> None:
    """Append each batch's rows that match a tracked phrase."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, state_root, batch_id):
            return
        attempt = state.new_attempt()
        batch.persist()
        state.write_part(matching_posts(batch, phrases), state_root, "matches", batch_id, attempt)
        batch.unpersist()
        state.commit(spark, state_root, batch_id, attempt)
    run_batches(posts, handle, state_root)


def stream_track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream_track_keywords")
    run_track_keywords(_posts(spark, data_dir), read_tracked_phrases(spark, data_dir), root)
    return state.read_appended(spark, root, "matches", schemas.POST)


def run_ingest(raw: DataFrame, state_root: str) -> None:
    """Parse each batch of raw lines into accepted posts and rejects."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, state_root, batch_id):
            return
        attempt = state.new_attempt()
        parsed = spark.read.parquet(
            state.write_part(parse_lines(batch), state_root, "parsed", batch_id, attempt))
        state.write_part(accepted_posts(parsed), state_root, "posts", batch_id, attempt)
        state.write_part(rejected_lines(parsed), state_root, "rejects", batch_id, attempt)
        state.commit(spark, state_root, batch_id, attempt)
    run_batches(raw, handle, state_root)


def stream_ingest_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream_ingest_raw_posts")
    run_ingest(table_stream(spark, data_dir, "raw_posts", schemas.RAW_POST), root)
    return state.read_appended(spark, root, "posts", schemas.POST)


# ---------------------------------------------------------------------------
# Document store and lookups
# ---------------------------------------------------------------------------

def run_index(posts: DataFrame, store_root: str, state_root: str) -> None:
    """Apply each batch's documents (repeat counts) and postings as a delta.

    The state folder names the feed, so several streams may fill one store."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = S.build_documents(batch)
        docstore.write_delta(store_root, batch_id, docs, S.build_postings(docs), state_root)
    run_batches(posts.select("text"), handle, state_root)


def stream_index_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream_index_posts")
    run_index(_posts(spark, data_dir), f"{root}/store", root)
    return docstore.read_documents(spark, f"{root}/store")


ANSWER_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                              T.StructField("key", T.StringType()),
                              T.StructField("estimate", T.LongType())])


def run_count_lookup(requests: DataFrame, sketch_root: str, state_root: str,
                     params: SketchParams = TRENDING_SKETCH) -> None:
    """Answer each batch of requests from the latest committed sketch version."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, state_root, batch_id):
            return
        attempt = state.new_attempt()
        sketch = countmin.from_cells(latest_cells(spark, sketch_root), params)
        answers = countmin.lookup(sketch, batch, "key").select("request_id", "key", "estimate")
        state.write_part(answers, state_root, "answers", batch_id, attempt)
        state.commit(spark, state_root, batch_id, attempt)
    run_batches(requests, handle, state_root)


def stream_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests answered as they arrive, after the word sketch has
    taken in every post."""
    root = new_workspace(spark, "stream_count_lookup")
    run_word_sketch(_posts(spark, data_dir), read_stop_words(spark, data_dir), f"{root}/sketch")
    run_count_lookup(table_stream(spark, data_dir, "count_requests", schemas.COUNT_REQUESTS),
                     f"{root}/sketch", f"{root}/lookup")
    return state.read_appended(spark, f"{root}/lookup", "answers", ANSWER_SCHEMA)


HIT_SCHEMA = T.StructType([T.StructField("query_id", T.LongType()),
                           T.StructField("doc_key", T.StringType()),
                           T.StructField("text", T.StringType()),
                           T.StructField("count", T.LongType())])
QUERY_IDS = T.StructType([T.StructField("query_id", T.LongType())])


def run_search(clauses: DataFrame, store_root: str, state_root: str,
               top_k: int | None = None) -> None:
    """Answer each query touched by a batch of clause rows, on all of its
    clauses received so far, against the latest committed index: with all its hits
    or, given ``top_k``, only with so many of the best-scored ones."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, state_root, batch_id):
            return
        attempt = state.new_attempt()
        batch.persist()
        earlier = state.read_appended(spark, state_root, "clauses", schemas.SEARCH_CLAUSES)
        state.write_part(batch.select(*schemas.SEARCH_CLAUSES.fieldNames()), state_root,
                         "clauses", batch_id, attempt)
        touched = batch.select("query_id").distinct()
        current = (earlier.unionByName(batch.select(*schemas.SEARCH_CLAUSES.fieldNames()))
                   .dropDuplicates(["query_id", "clause_id"])
                   .join(touched, "query_id", "left_semi"))
        state.write_part(touched, state_root, "answered", batch_id, attempt)
        if top_k is None:
            found = search_store(spark, store_root, current, keep=["text", "count"])
            state.write_part(found.drop(*S.SCOPE), state_root, "hits", batch_id, attempt)
        else:
            state.write_part(top_store_hits(spark, store_root, current, top_k), state_root, "top",
                             batch_id, attempt)
        batch.unpersist()
        state.commit(spark, state_root, batch_id, attempt)
    run_batches(clauses, handle, state_root)


RANKED_SCHEMA = T.StructType([T.StructField("query_id", T.LongType()),
                              T.StructField("rank", T.IntegerType()),
                              T.StructField("doc_key", T.StringType()),
                              T.StructField("score", T.DoubleType())])


def search_answers(spark: SparkSession, state_root: str, table: str = "hits",
                   schema: T.StructType = HIT_SCHEMA) -> DataFrame:
    """Each query's rows of ``table`` from the last batch that answered it."""
    answered = state.read_appended(spark, state_root, "answered", QUERY_IDS, with_batch=True)
    last = answered.groupBy("query_id").agg(F.max("batch_id").alias("batch_id"))
    rows = state.read_appended(spark, state_root, table, schema, with_batch=True)
    return rows.join(last, ["query_id", "batch_id"], "left_semi").drop("batch_id")


def stream_top_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scored hits of each query, for search clauses arriving
    as a stream, against the index of all posts."""
    store = index_store(spark, data_dir, "stream_top_hits")
    root = new_workspace(spark, "stream_top_hits")
    run_search(table_stream(spark, data_dir, "search_clauses", schemas.SEARCH_CLAUSES),
               store, root, top_k=k)
    return search_answers(spark, root, "top", RANKED_SCHEMA)


def stream_search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search clauses answered as they arrive, against the index of all posts."""
    store = index_store(spark, data_dir, "stream_search_posts")
    root = new_workspace(spark, "stream_search_posts")
    run_search(table_stream(spark, data_dir, "search_clauses", schemas.SEARCH_CLAUSES),
               store, root)
    return search_answers(spark, root)
