"""Keyword-tracking and sampling jobs: the two ways a feed selects posts, and
trending words over what it selected; plus splitting text on a delimiter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.functions.text import split_on as split_text
from tidewords.operators.sampling import sample_posts as sample_rows
from tidewords.operators.tracking import matching_posts, phrase_matches, standing_out
from tidewords.plans import trending
from tidewords.plans.io import spread
from tidewords.session import new_workspace
from tidewords.sources.tables import read_posts, read_stop_words, read_tracked_phrases

SAMPLE_RATE = 0.01
SAMPLE_SEED = 10


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (post id, phrase id) pairs where the post matches the phrase."""
    posts = spread(read_posts(spark, data_dir).select("id", "text"))
    return phrase_matches(posts, read_tracked_phrases(spark, data_dir)).distinct()


def tracked_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matching posts per tracked phrase, 0 when none."""
    counts = track_keywords(spark, data_dir).groupBy("phrase_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"))
    phrases = read_tracked_phrases(spark, data_dir)
    return phrases.join(counts, "phrase_id", "left").select(
        "phrase_id", "phrase", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """What else to track: the ten words that stand out most in each phrase's posts."""
    posts = read_posts(spark, data_dir).select("id", "text").where("text is not null").dropDuplicates(["id"])
    path = f"{new_workspace(spark, 'suggest_keywords')}/posts"
    posts.write.parquet(path)
    return standing_out(spark.read.parquet(path), read_tracked_phrases(spark, data_dir),
                        read_stop_words(spark, data_dir), 10)


def tracked_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five words by sketch estimate over the posts matching a phrase."""
    posts = spread(read_posts(spark, data_dir).select("id", "text"))
    tracked = matching_posts(posts, read_tracked_phrases(spark, data_dir)).select("id", "text")
    ws = new_workspace(spark, "tracked_trending_terms")
    return trending.sketch_top_k(trending._counts(spark, data_dir, tracked),
                                 store_path=f"{ws}/sketch")


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable one-percent sample of posts, all columns, repeats kept."""
    return sample_rows(read_posts(spark, data_dir), SAMPLE_RATE, SAMPLE_SEED)


def split_on(spark: SparkSession, data_dir: str, delimiter: str = " ") -> DataFrame:
    """Pieces of each distinct post's text split at a literal delimiter."""
    posts = read_posts(spark, data_dir).select("id", "text").dropDuplicates(["id"])
    return split_text(posts, delimiter)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names).
# ---------------------------------------------------------------------------

MATCHES_CTE = """
ptoks AS (
  SELECT phrase_id, list_distinct(regexp_extract_all(""" + trending.sql_lower("phrase") + """, '[\\p{L}\\p{N}_]+')) AS pt
  FROM tracked_phrases),
rtoks AS (
  SELECT DISTINCT id, list_distinct(regexp_extract_all(""" + trending.sql_lower("text") + """, '[\\p{L}\\p{N}_]+')) AS rt
  FROM posts WHERE text IS NOT NULL),
matches AS (
  SELECT DISTINCT r.id, p.phrase_id FROM rtoks r JOIN ptoks p
    ON len(p.pt) > 0 AND list_has_all(r.rt, p.pt))"""

TRACK_KEYWORDS_SQL = "WITH " + MATCHES_CTE + "\nSELECT id, phrase_id FROM matches"

TRACKED_KEYWORD_COUNTS_SQL = ("WITH " + MATCHES_CTE + """
SELECT t.phrase_id, t.phrase, CAST(count(m.id) AS BIGINT) AS posts
FROM tracked_phrases t LEFT JOIN matches m ON m.phrase_id = t.phrase_id
GROUP BY t.phrase_id, t.phrase""")

TRACKED_TRENDING_TERMS_SQL = trending.TRENDING_TERMS_SQL.replace(
    "WITH ", "WITH " + MATCHES_CTE + ",", 1).replace(
    "FROM posts WHERE text IS NOT NULL) p",
    "FROM posts WHERE text IS NOT NULL AND id IN (SELECT id FROM matches)) p")

SAMPLE_POSTS_SQL = """
SELECT * FROM posts
WHERE CAST(('0x' || substr(md5('10:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 100"""

SPLIT_ON_SQL = """
WITH d AS (SELECT DISTINCT ON (id) id, text FROM posts WHERE text IS NOT NULL),
s AS (SELECT id, string_split(text, ' ') AS pieces FROM d)
SELECT id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS pos, unnest(pieces) AS piece
FROM s"""

MATCHING_ROWS_SQL = ("WITH " + MATCHES_CTE
                     + "\nSELECT * FROM posts WHERE id IN (SELECT id FROM matches)")

SUGGEST_KEYWORDS_SQL = "WITH " + MATCHES_CTE + """,
m AS (SELECT phrase_id, count(*) AS m FROM matches GROUP BY ALL),
d AS (SELECT token, count(*) AS d FROM (SELECT unnest(rt) AS token FROM rtoks) GROUP BY ALL),
a AS (SELECT phrase_id, token, count(*) AS posts
      FROM (SELECT phrase_id, unnest(rt) AS token FROM matches JOIN rtoks USING (id)) GROUP BY ALL),
scored AS (
  SELECT phrase_id, token, posts,
         round(posts * ln(posts * (SELECT count(*) FROM rtoks) / (m.m * d.d)), 6) AS score
  FROM a JOIN m USING (phrase_id) JOIN d USING (token) JOIN ptoks USING (phrase_id)
  WHERE NOT list_contains(pt, token) AND token NOT IN (SELECT term FROM stop_words WHERE term IS NOT NULL))
SELECT phrase_id, CAST(row_number() OVER best AS INTEGER) AS rank, token, posts, score
FROM scored WHERE score > 0 WINDOW best AS (PARTITION BY phrase_id ORDER BY score DESC, token)
QUALIFY rank <= 10"""
