"""Small tables built by the tests: six short posts about love and hate,
with the stop words i, the, and, in, a. All content is made up."""

from __future__ import annotations

import datetime as dt

from tidewords import schemas

SIX_POSTS = [
    (1, "I love Spark"),
    (2, "love  LOVE the rain"),
    (3, "I hate the rain"),
    (4, "love and hate"),
    (5, "Live in a hat!"),
    (6, "I love Spark"),
]
STOP = ["i", "the", "and", "in", "a"]


def post_row(pid, text, **kw):
    """A full post row with defaults for every column."""
    row = {
        "id": pid, "text": text, "created_at": dt.datetime(2026, 3, 2, 10, 0, 0),
        "user": {"id": kw.pop("user_id", 100 + pid), "screen_name": kw.pop("handle", f"u{pid}")},
        "source": None, "in_reply_to_status_id": -1, "in_reply_to_user_id": -1,
        "retweeted_status": None, "place": None, "user_mentions": [], "hashtags": [], "urls": [],
    }
    row.update(kw)
    return row


def posts_frame(spark, rows):
    return spark.createDataFrame([post_row(*r) if isinstance(r, tuple) else r for r in rows],
                                 schemas.POST)


def write_tables(spark, folder, posts_rows, stop=STOP, phrases=(), requests=(), clauses=()):
    """Write the named tables as Parquet into ``folder``."""
    posts_frame(spark, posts_rows).write.parquet(f"{folder}/posts.parquet")
    spark.createDataFrame([(s,) for s in stop], schemas.STOP_WORDS).write.parquet(
        f"{folder}/stop_words.parquet")
    spark.createDataFrame(list(phrases), schemas.TRACKED_PHRASES).write.parquet(
        f"{folder}/tracked_phrases.parquet")
    spark.createDataFrame(list(requests), schemas.COUNT_REQUESTS).write.parquet(
        f"{folder}/count_requests.parquet")
    spark.createDataFrame(list(clauses), schemas.SEARCH_CLAUSES).write.parquet(
        f"{folder}/search_clauses.parquet")
    return folder
