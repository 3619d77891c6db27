"""Entity extraction: one post becomes one row per entity it carries.

Ten entity types, named as the live entity table names them:

    account_mentioned   each mentioned user id
    account_retweeted   author id of the reposted post
    status_retweeted    id of the reposted post
    reply_to_account    replied-to user id, when above 0
    reply_to_status     replied-to post id, when above 0
    url                 each link's expanded URL, else its short URL
    hashtag             each hashtag, lower-cased
    source              the posting client, unchanged
    place_country-code  the tagged place's country code
    place_fullname      the tagged place's full name

Ids become decimal strings, null names are dropped and null arrays are empty.
``entity_id`` is the hex MD5 of the type immediately followed by the name.

Extraction is one projection per post (array building and ``inline``), so
it needs no shuffle; making each entity appear once per post id, even when a
post is delivered twice, is one shuffle keyed by (post_id, entity_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITY_TYPES = (
    "account_mentioned", "account_retweeted", "status_retweeted", "reply_to_account",
    "reply_to_status", "url", "hashtag", "source", "place_country-code", "place_fullname",
)


def _pair(entity_type: str, name: Column) -> Column:
    return F.struct(F.lit(entity_type).alias("entity_type"),
                    name.cast("string").alias("entity_name"))


def _each(array_col: str, entity_type: str, name_of) -> Column:
    arr = F.coalesce(F.col(array_col), F.array())
    return F.transform(arr, lambda x: _pair(entity_type, name_of(x)))


def _positive(col_name: str) -> Column:
    return F.when(F.col(col_name) > 0, F.col(col_name))


def entity_array() -> Column:
    """Array of (entity_type, entity_name) structs of a post row, nulls removed."""
    parts = [
        _each("user_mentions", "account_mentioned", lambda m: m["id"]),
        F.array(_pair("account_retweeted", F.col("retweeted_status.user.id"))),
        F.array(_pair("status_retweeted", F.col("retweeted_status.id"))),
        F.array(_pair("reply_to_account", _positive("in_reply_to_user_id"))),
        F.array(_pair("reply_to_status", _positive("in_reply_to_status_id"))),
        _each("urls", "url", lambda u: F.coalesce(u["expanded_url"], u["url"])),
        _each("hashtags", "hashtag", lambda h: F.lower(h["text"])),
        F.array(_pair("source", F.col("source"))),
        F.array(_pair("place_country-code", F.col("place.country_code"))),
        F.array(_pair("place_fullname", F.col("place.full_name"))),
    ]
    return F.filter(F.concat(*parts), lambda e: e["entity_name"].isNotNull())


def extract_entities(posts: DataFrame) -> DataFrame:
    """The entity table: ``post_id, user_id, created_at_ms, entity_type,
    entity_name, entity_id``, one row per (post id, entity id)."""
    rows = posts.select(
        F.col("id").alias("post_id"),
        F.col("user.id").alias("user_id"),
        F.unix_millis(F.col("created_at")).alias("created_at_ms"),
        F.inline(entity_array()))
    with_id = rows.withColumn(
        "entity_id", F.md5(F.concat(F.col("entity_type"), F.col("entity_name"))))
    return with_id.dropDuplicates(["post_id", "entity_id"]).select(
        "post_id", "user_id", "created_at_ms", "entity_type", "entity_name", "entity_id")


def entities_of_unique_posts(posts: DataFrame) -> DataFrame:
    """The entity rows of posts already unique by id, with no shuffle: each
    post's (type, name) pairs are made distinct inside the row. Used on
    streams, after the stream's own de-duplication by post id."""
    rows = posts.select(
        F.col("id").alias("post_id"),
        F.col("user.id").alias("user_id"),
        F.unix_millis(F.col("created_at")).alias("created_at_ms"),
        F.inline(F.array_distinct(entity_array())))
    return rows.select("post_id", "user_id", "created_at_ms", "entity_type", "entity_name",
                       F.md5(F.concat(F.col("entity_type"), F.col("entity_name")))
                       .alias("entity_id"))


def hashtag_posts(posts: DataFrame) -> DataFrame:
    """``(post_id, hashtag)``: each lower-cased hashtag once per post id,
    without extracting the other entity types."""
    tags = F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("hashtags"), F.array()), lambda h: F.lower(h["text"])),
        lambda t: t.isNotNull()))
    return posts.select(F.col("id").alias("post_id"), F.explode(tags).alias("hashtag")).distinct()
