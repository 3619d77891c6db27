"""Entity jobs: the entity table of all posts and the reports built on it
(per-type health check, top names, hashtags, clients, interactions, the most
active authors), plus removing repeated deliveries.

Every report reads the entity table, which holds each entity once per post
id, so "posts carrying a name" is a plain row count per name and every
grouping runs with map-side partial aggregation: a hot hashtag or a very
active account is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.operators import countmin
from tidewords.operators.common import rank_top, rank_top_per_group
from tidewords.operators.entities import extract_entities as entity_rows
from tidewords.operators.entities import hashtag_posts
from tidewords.operators.topk import heavy_hitters
from tidewords.plans.io import write_then_read
from tidewords.plans.trending import TOP_K, TRENDING_SKETCH, sql_lower
from tidewords.session import new_workspace
from tidewords.sources.tables import read_posts

ENTITY_COLUMNS = ["id", "user", "created_at", "source", "in_reply_to_status_id",
                  "in_reply_to_user_id", "retweeted_status", "place", "user_mentions",
                  "hashtags", "urls"]


def entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities of all posts, computed (not stored)."""
    return entity_rows(read_posts(spark, data_dir).select(*ENTITY_COLUMNS))


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity table, written and read back."""
    ws = new_workspace(spark, "extract_entities")
    return write_then_read(entity_table(spark, data_dir), f"{ws}/entities")


def entity_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct names per entity type."""
    return entity_table(spark, data_dir).groupBy("entity_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        F.countDistinct("entity_name").cast("bigint").alias("names"))


def entity_posts(entities: DataFrame) -> DataFrame:
    """Posts carrying each (entity_type, entity_name)."""
    return entities.groupBy("entity_type", "entity_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"))


def top_entities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` names of each entity type carried by most posts."""
    ranked = rank_top_per_group(entity_posts(entity_table(spark, data_dir)), ["entity_type"],
                                [F.col("posts").desc(), F.col("entity_name").asc()], k)
    return ranked.select("entity_type", "rank", "entity_name", "posts")


def _hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_posts(read_posts(spark, data_dir).select("id", "hashtags"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per lower-cased hashtag."""
    return _hashtags(spark, data_dir).groupBy("hashtag").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five hashtags by Count-Min estimate over the hashtag entities."""
    ws = new_workspace(spark, "trending_hashtags")
    counts = write_then_read(hashtag_counts(spark, data_dir), f"{ws}/hashtags")
    sketch = countmin.build(counts, "hashtag", TRENDING_SKETCH, weight_col="posts")
    countmin.save(sketch, f"{ws}/sketch")
    sketch = countmin.load(spark, f"{ws}/sketch")
    return heavy_hitters(countmin.estimate(sketch, counts, "hashtag"), TOP_K,
                         term_col="hashtag")


def source_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts and authors per posting client, compared exactly."""
    posts = read_posts(spark, data_dir).select("id", "source", F.col("user.id").alias("uid"))
    return posts.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.countDistinct("id").cast("bigint").alias("posts"),
        F.countDistinct("uid").cast("bigint").alias("authors"))


INTERACTION_KINDS = {"account_mentioned": "mention", "account_retweeted": "repost",
                     "reply_to_account": "reply"}


def account_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted edges author -> target account by kind (mention, repost,
    reply), weighted by distinct posts."""
    kind = F.create_map(*[x for kv in INTERACTION_KINDS.items() for x in map(F.lit, kv)])
    ents = entity_table(spark, data_dir).where(
        F.col("entity_type").isin(*INTERACTION_KINDS))
    edges = ents.select("user_id", F.col("entity_name").cast("bigint").alias("target_id"),
                        kind[F.col("entity_type")].alias("kind"))
    return edges.groupBy("user_id", "target_id", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"))


def top_posting_accounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with most distinct posts, with the handle of their
    latest post (ties by larger post id)."""
    posts = read_posts(spark, data_dir).select(
        "id", "created_at", F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"))
    per_post = posts.dropDuplicates(["id"])
    per_author = per_post.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.max_by("screen_name", F.struct("created_at", "id")).alias("screen_name"))
    ranked = rank_top(per_author, [F.col("posts").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank", "user_id", "posts", "screen_name")


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id; the copies of a post are identical, so any one is kept."""
    return read_posts(spark, data_dir).dropDuplicates(["id"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names).
# ---------------------------------------------------------------------------

ENTITIES_CTE = """
p AS (SELECT DISTINCT ON (id) * FROM posts),
raw_ents AS (
  SELECT id, "user".id AS uid, created_at, 'account_mentioned' AS t, CAST(m.m.id AS VARCHAR) AS n
  FROM p, LATERAL (SELECT unnest(p.user_mentions) AS m) m
  UNION ALL SELECT id, "user".id, created_at, 'account_retweeted', CAST(retweeted_status."user".id AS VARCHAR) FROM p
  UNION ALL SELECT id, "user".id, created_at, 'status_retweeted', CAST(retweeted_status.id AS VARCHAR) FROM p
  UNION ALL SELECT id, "user".id, created_at, 'reply_to_account',
    CASE WHEN in_reply_to_user_id > 0 THEN CAST(in_reply_to_user_id AS VARCHAR) END FROM p
  UNION ALL SELECT id, "user".id, created_at, 'reply_to_status',
    CASE WHEN in_reply_to_status_id > 0 THEN CAST(in_reply_to_status_id AS VARCHAR) END FROM p
  UNION ALL SELECT id, "user".id, created_at, 'url', coalesce(u.u.expanded_url, u.u.url)
  FROM p, LATERAL (SELECT unnest(p.urls) AS u) u
  UNION ALL SELECT id, "user".id, created_at, 'hashtag', """ + sql_lower('h.h."text"') + """
  FROM p, LATERAL (SELECT unnest(p.hashtags) AS h) h
  UNION ALL SELECT id, "user".id, created_at, 'source', source FROM p
  UNION ALL SELECT id, "user".id, created_at, 'place_country-code', place.country_code FROM p
  UNION ALL SELECT id, "user".id, created_at, 'place_fullname', place.full_name FROM p),
ents AS (
  SELECT DISTINCT id AS post_id, uid AS user_id, epoch_ms(created_at) AS created_at_ms,
         t AS entity_type, n AS entity_name, md5(t || n) AS entity_id
  FROM raw_ents WHERE n IS NOT NULL)"""

EXTRACT_ENTITIES_SQL = ("WITH " + ENTITIES_CTE + "\nSELECT post_id, user_id, created_at_ms, "
                        "entity_type, entity_name, entity_id FROM ents")

ENTITY_TYPE_SUMMARY_SQL = ("WITH " + ENTITIES_CTE + """
SELECT entity_type, CAST(count(*) AS BIGINT) AS entities,
       CAST(count(DISTINCT entity_name) AS BIGINT) AS names
FROM ents GROUP BY entity_type""")

TOP_ENTITIES_SQL = ("WITH " + ENTITIES_CTE + """,
counted AS (SELECT entity_type, entity_name, count(*) AS posts FROM ents GROUP BY 1, 2),
ranked AS (
  SELECT entity_type, CAST(row_number() OVER (PARTITION BY entity_type
           ORDER BY posts DESC, entity_name) AS INTEGER) AS rank, entity_name,
         CAST(posts AS BIGINT) AS posts FROM counted)
SELECT * FROM ranked WHERE rank <= 10""")

HASHTAG_COUNTS_SQL = ("WITH " + ENTITIES_CTE + """
SELECT entity_name AS hashtag, CAST(count(*) AS BIGINT) AS posts
FROM ents WHERE entity_type = 'hashtag' GROUP BY 1""")

SOURCE_CLIENT_COUNTS_SQL = """
SELECT source, CAST(count(DISTINCT id) AS BIGINT) AS posts,
       CAST(count(DISTINCT "user".id) AS BIGINT) AS authors
FROM posts WHERE source IS NOT NULL GROUP BY source"""

ACCOUNT_INTERACTIONS_SQL = ("WITH " + ENTITIES_CTE + """
SELECT user_id, CAST(entity_name AS BIGINT) AS target_id,
       CASE entity_type WHEN 'account_mentioned' THEN 'mention'
                        WHEN 'account_retweeted' THEN 'repost' ELSE 'reply' END AS kind,
       CAST(count(*) AS BIGINT) AS posts
FROM ents WHERE entity_type IN ('account_mentioned', 'account_retweeted', 'reply_to_account')
GROUP BY 1, 2, 3""")

TOP_POSTING_ACCOUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM posts),
a AS (SELECT "user".id AS user_id, count(*) AS posts,
             arg_max("user".screen_name, (created_at, id)) AS screen_name
      FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank,
       user_id, CAST(posts AS BIGINT) AS posts, screen_name
FROM a ORDER BY posts DESC, user_id LIMIT 10"""

DEDUPE_POSTS_SQL = "SELECT DISTINCT ON (id) * FROM posts"

TRENDING_HASHTAGS_SQL = ("WITH " + ENTITIES_CTE + """,
vocab AS (SELECT entity_name AS term, count(*) AS cnt FROM ents
          WHERE entity_type = 'hashtag' GROUP BY 1),""" + """
hashed AS (
  SELECT term AS k, cnt,
         CAST(('0x' || substr(md5('10:' || term), 1, 8)) AS BIGINT) AS h1,
         CAST(('0x' || substr(md5('10:' || term), 9, 8)) AS BIGINT) AS h2
  FROM vocab),
placed AS (
  SELECT k, cnt, r.i AS hash_row, ((h1 + r.i * h2) % 2147483647) % 100 AS bucket
  FROM hashed, range(20) r(i)),
cells AS (SELECT hash_row, bucket, sum(cnt) AS cnt FROM placed GROUP BY hash_row, bucket),
est AS (
  SELECT p.k, min(c.cnt) AS estimate
  FROM placed p JOIN cells c ON c.hash_row = p.hash_row AND c.bucket = p.bucket GROUP BY p.k)
SELECT CAST(row_number() OVER (ORDER BY estimate DESC, k) AS INTEGER) AS rank,
       k AS hashtag, CAST(estimate AS BIGINT) AS estimate
FROM est ORDER BY estimate DESC, k LIMIT 5""")

ENTITY_POST_COUNTS_SQL = ("WITH " + ENTITIES_CTE + """
SELECT entity_type, entity_name, CAST(count(*) AS BIGINT) AS posts FROM ents GROUP BY 1, 2""")
