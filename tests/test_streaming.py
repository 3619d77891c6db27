"""Streams replayed from several files equal the batch jobs, survive a
restart and count a replayed batch once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import posts_frame
from tidewords import schemas
from tidewords.operators import bloom
from tidewords.plans import entities, trending
from tidewords.plans import tracking as tracking_plans
from tidewords.sources.tables import read_posts
from tidewords.streaming import jobs


@pytest.fixture(scope="module")
def posts_files(spark, sf0001):
    """sf0.001 posts split into three files by id % 3, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="stream-posts-")
    posts = spark.read.schema(schemas.POST).parquet(f"{sf0001}/posts.parquet")
    for part in range(3):
        posts.where(F.pmod("id", F.lit(3)) == part).coalesce(1).write.parquet(
            f"{folder}/part{part}")
    return folder


def _stream_from(spark, folder, parts):
    """A streaming source over the given part folders' files (copied into
    one input folder as they 'land')."""
    return spark.readStream.schema(schemas.POST).option("maxFilesPerTrigger", 1).parquet(folder)


def _land(src, dst, part):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(f"{src}/part{part}"):
        if name.endswith(".parquet"):
            os.link(f"{src}/part{part}/{name}", f"{dst}/part{part}-{name}")


def test_a_replayed_batch_is_counted_once(spark, scratch):
    counts = spark.createDataFrame([("a", 3), ("b", 1)], "term string, count long")
    root = f"{scratch}/replay"
    jobs.apply_sketch_batch(counts, 0, root, k=5)
    jobs.apply_sketch_batch(counts, 0, root, k=5)
    jobs.apply_sketch_batch(counts, 1, root, k=5)
    totals = jobs.latest_cells(spark, root).where("hash_row = 0").agg(F.sum("cnt")).first()[0]
    assert totals == 8


def test_dedupe_and_entities_stream_across_files(spark, sf0001, posts_files, scratch):
    inbox = f"{scratch}/inbox"
    for part in range(3):
        _land(posts_files, inbox, part)
    root = f"{scratch}/ents"
    jobs.run_entity_counts(_stream_from(spark, inbox, [0, 1, 2]), root)
    got = sorted(jobs.entity_counts(spark, root).collect())
    want = sorted(entities.entity_posts(entities.entity_table(spark, sf0001)).collect())
    assert got == want


def test_hashtags_count_each_post_once_when_a_file_arrives_twice(spark, sf0001, posts_files,
                                                                  scratch):
    inbox = f"{scratch}/inbox"
    for part in range(3):
        _land(posts_files, inbox, part)
    for name in os.listdir(f"{posts_files}/part0"):
        if name.endswith(".parquet"):
            os.link(f"{posts_files}/part0/{name}", f"{inbox}/again-{name}")
    root = f"{scratch}/tags"
    jobs.run_hashtag_sketch(_stream_from(spark, inbox, [0, 1, 2, 0]), root)
    exact = {r.hashtag: r.posts for r in entities.hashtag_counts(spark, sf0001).collect()}
    total = jobs.latest_cells(spark, root).where("hash_row = 0").agg(F.sum("cnt")).first()[0]
    assert total == sum(exact.values())
    top = {r.hashtag: r.estimate for r in jobs.latest_top(spark, root, "hashtag").collect()}
    assert all(exact[t] <= e for t, e in top.items())
    assert all(t in top for t, c in exact.items() if c > min(top.values()))


def test_chosen_posts_trend_alike_after_restart_and_replay(spark, scratch, sf0001):
    phrases = jobs.read_tracked_phrases(spark, sf0001)
    stop = jobs.read_stop_words(spark, sf0001)
    want = jobs.stream_tracked_trending_terms(spark, sf0001).collect()
    assert want == tracking_plans.tracked_trending_terms(spark, sf0001).collect()
    assert (jobs.stream_sampled_trending_terms(spark, sf0001).collect()
            == trending.sampled_trending_terms(spark, sf0001).collect())

    def choose(batch):
        return jobs.matching_posts(batch, phrases)

    posts = read_posts(spark, sf0001).select("id", "text")
    for _ in range(2):
        jobs.run_word_sketch(jobs._posts(spark, sf0001), stop, scratch, k=5, choose=choose)
        counts = jobs.term_counts(jobs.kept_words(choose(posts), stop))
        jobs.apply_sketch_batch(counts, 0, scratch, k=5)
    assert jobs.latest_top(spark, scratch).collect() == want


def test_filtered_sketch_reads_each_batch_once(spark, scratch):
    posts_frame(spark, [(1, "love the rain"), (2, "the love"), (3, "spark")]).coalesce(1).write.parquet(f"{scratch}/in")
    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    stop = bloom.build(spark.createDataFrame([("the",)], "term string"), "term",
                       bloom.BloomParams(bits=4096, hashes=4))
    posts = _stream_from(spark, f"{scratch}/in", [0]).withColumn("text", F.udf(seen, "string")("text"))
    jobs.run_bloom_stop_sketch(posts, stop, f"{scratch}/state")
    top = jobs.latest_top(spark, f"{scratch}/state").collect()
    assert [(r.term, r.estimate) for r in top] == [("love", 2), ("rain", 1), ("spark", 1)]
    assert read.value == 3
