"""Conversations: posts grouped by following replies and reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.operators.components import connected_components
from tidewords.plans.io import write_then_read
from tidewords.session import new_workspace
from tidewords.sources.tables import read_posts


def post_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, thread_id, thread_posts`` of every post.

    A thread holds all posts joined by any chain of replies and reposts, also through
    posts that are missing here. It is named after its smallest post id, and
    ``thread_posts`` counts those of its posts that are present.
    """
    folder = new_workspace(spark, "post_threads")
    posts = read_posts(spark, data_dir).select(
        "id", "in_reply_to_status_id", F.col("retweeted_status.id").alias("reposted"))
    targets = F.array(F.when(F.col("in_reply_to_status_id") > 0, F.col("in_reply_to_status_id")),
                      F.col("reposted"))
    links = posts.select(F.col("id").alias("a"), F.explode(targets).alias("b")).where("b is not null")
    components = connected_components(links, f"{folder}/links")
    threads = write_then_read(
        posts.select("id").distinct().join(components, F.col("id") == F.col("node"), "left")
        .select("id", F.coalesce("component", "id").alias("thread_id")), f"{folder}/threads")
    # Written first, so that the posts of a very large thread can be split in the join.
    sizes = write_then_read(threads.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("thread_posts")), f"{folder}/sizes")
    return threads.join(sizes, "thread_id").select("id", "thread_id", "thread_posts")
