"""Bloom filter jobs: the stop-word filter of the live trending job, filters
sized from a target false-positive rate, merging, storage, membership and a
filter over post ids.

The stop filter keeps the live job's shape: 150,080 bits and 10 hashes with
seed 10, sized for a capacity of 10,000 keys (15 bits per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.functions import hashing, utc_instant
from tidewords.operators import bloom
from tidewords.operators.bloom import BloomParams
from tidewords.operators.words import term_counts
from tidewords.plans import trending
from tidewords.plans.io import spread, write_then_read
from tidewords.session import new_workspace
from tidewords.sources.tables import read_count_requests, read_posts, read_stop_words

# The stop-word filter: 150,080 bits, 10 hashes, seed 10, capacity 10,000 keys.
STOP_FILTER = BloomParams(bits=150080, hashes=10, seed=10)
STOP_CAPACITY = 10000

# Shape used when filters over post words are merged: 2^24 bits, 7 hashes, seed 10.
MERGE_FILTER = BloomParams(bits=16777216, hashes=7, seed=10)

# Posts created before this UTC instant form the first of the two merged filters.
WEEK_SPLIT = "2026-03-09 00:00:00"

# Filters sized by rate aim at this false-positive rate.
TARGET_RATE = 0.0001


def stop_filter(spark: SparkSession, data_dir: str) -> bloom.BloomFilter:
    """The stop-word filter over the stop terms exactly as stored."""
    return bloom.build(read_stop_words(spark, data_dir), "term", STOP_FILTER)


def stored_stop_filter(spark: SparkSession, data_dir: str, name: str) -> bloom.BloomFilter:
    """The stop filter written as its word table and parameter row, read back."""
    ws = new_workspace(spark, name)
    bloom.save(stop_filter(spark, data_dir), f"{ws}/stop_filter")
    return bloom.load(spark, f"{ws}/stop_filter")


def bloom_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word filter's word table, as stored."""
    return stored_stop_filter(spark, data_dir, "bloom_build").words


def save_load_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop filter after a round trip through its table form."""
    original = stop_filter(spark, data_dir)
    ws = new_workspace(spark, "save_load_bloom")
    bloom.save(original, f"{ws}/filter")
    loaded = bloom.load(spark, f"{ws}/filter")
    if loaded.params != original.params:
        raise ValueError("filter parameters changed in the round trip")
    return loaded.words


def bloom_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, hash count, bits set and expected false-positive rate of the stop filter."""
    return bloom.summary(stop_filter(spark, data_dir), STOP_CAPACITY)


def bloom_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-filter membership of every count request's key, as stored."""
    requests = read_count_requests(spark, data_dir)
    return bloom.contains(stop_filter(spark, data_dir), requests, "key").select(
        "request_id", "key", "present")


def _all_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every lower-cased word, stop words included."""
    posts = spread(read_posts(spark, data_dir).select("id", "text"))
    return term_counts(trending.explode_words(posts))


def bloom_filtered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts after dropping every word present in the stop filter.

    Words are counted first, so each distinct word is tested once; the test
    keeps the counts' partitioning by term and adds no shuffle.
    """
    ws = new_workspace(spark, "bloom_filtered_counts")
    counts = write_then_read(_all_word_counts(spark, data_dir), f"{ws}/counts")
    present = bloom.membership(stop_filter(spark, data_dir), counts, "term")
    return counts.join(present, "term").where(~F.col("present")).select("term", "count")


def drop_stop_words_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining words and their counts after Bloom stop-word removal."""
    return bloom_filtered_counts(spark, data_dir)


def trending_terms_bloom_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five words by sketch estimate after Bloom stop-word removal, as the
    live job filters."""
    ws = new_workspace(spark, "trending_terms_bloom_stop")
    return trending.sketch_top_k(bloom_filtered_counts(spark, data_dir),
                                 store_path=f"{ws}/sketch")


def bloom_false_positive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positives of the stop filter among the distinct non-stop words."""
    counts = _all_word_counts(spark, data_dir)
    stop = read_stop_words(spark, data_dir)
    tested = counts.join(stop, "term", "left_anti").select("term")
    present = bloom.membership(stop_filter(spark, data_dir), tested, "term")
    return present.agg(
        F.count(F.lit(1)).cast("bigint").alias("tested"),
        F.coalesce(F.sum(F.col("present").cast("bigint")), F.lit(0)).cast("bigint")
        .alias("false_positives")).select(
        "tested", "false_positives",
        F.when(F.col("tested") > 0, F.col("false_positives") / F.col("tested"))
        .cast("double").alias("rate"))


def bloom_build_by_rate(spark: SparkSession, data_dir: str,
                        rate: float = TARGET_RATE) -> DataFrame:
    """A filter over the distinct post words sized for ``rate``.

    The number of distinct words is counted by Spark and only that number
    reaches the driver, where it fixes the filter's shape.
    """
    vocab = _all_word_counts(spark, data_dir).select("term")
    ws = new_workspace(spark, "bloom_build_by_rate")
    vocab.write.parquet(f"{ws}/vocabulary")
    vocab = spark.read.parquet(f"{ws}/vocabulary")
    n = vocab.count()
    params = BloomParams.for_rate(n, rate, seed=10)
    built = bloom.build(vocab, "term", params)
    bloom.save(built, f"{ws}/filter")
    stored = bloom.load(spark, f"{ws}/filter")
    return bloom.set_bits(stored).select(
        F.lit(n).cast("bigint").alias("keys"),
        F.lit(params.bits).cast("bigint").alias("bits"),
        F.lit(params.hashes).cast("int").alias("hashes"),
        "set_bits")


def bloom_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two filters over the words of the first and second week of posts,
    merged by OR: equal to one filter over all words.

    Posts are read and tokenized once into the distinct (week, word) pairs,
    which are written; each week's filter is built from that table.
    """
    posts = spread(read_posts(spark, data_dir).select("id", "text", "created_at"))
    first_week = F.coalesce(F.col("created_at") < utc_instant(WEEK_SPLIT), F.lit(False))
    words = trending.explode_words(posts.select("id", "text", first_week.alias("first_week")),
                                   extra_cols=["first_week"])
    ws = new_workspace(spark, "bloom_merge")
    weekly = write_then_read(words.select("first_week", "term").distinct(), f"{ws}/weekly_words")
    stored = []
    for i, week in enumerate((True, False)):
        part = bloom.build(weekly.where(F.col("first_week") == week), "term", MERGE_FILTER)
        bloom.save(part, f"{ws}/part-{i}")
        stored.append(bloom.load(spark, f"{ws}/part-{i}"))
    return bloom.merge(stored).words


def seen_post_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replied-to and reposted post ids: whether a filter over all post ids
    says they are probably present, beside the exact answer.

    Ids are hashed as 8-byte big-endian binary keys; the filter has 10 bits
    per id plus 20 and 7 hashes, so it grows with the data: it is broadcast
    only while small and is joined by word index beyond that.
    """
    posts = read_posts(spark, data_dir)
    ids = posts.select(F.col("id")).where(F.col("id").isNotNull()).distinct()
    ws = new_workspace(spark, "seen_post_targets")
    ids.write.parquet(f"{ws}/ids")
    ids = spark.read.parquet(f"{ws}/ids")
    n = ids.count()
    params = BloomParams(bits=10 * n + 20, hashes=7, seed=10, key_type=hashing.BINARY_KEY)
    keyed = ids.select(hashing.long_as_binary(F.col("id")).alias("key"))
    bloom.save(bloom.build(keyed, "key", params), f"{ws}/filter")
    seen_filter = bloom.load(spark, f"{ws}/filter")
    targets = posts.select(F.explode(F.array(
        F.when(F.col("in_reply_to_status_id") > 0, F.col("in_reply_to_status_id")),
        F.col("retweeted_status.id"))).alias("target_id")).where(
        F.col("target_id").isNotNull()).distinct()
    keyed_targets = targets.select("target_id",
                                   hashing.long_as_binary(F.col("target_id")).alias("key"))
    probably = bloom.membership(seen_filter, keyed_targets.select("key"), "key", "probably_seen")
    seen = ids.select(F.col("id").alias("target_id"), F.lit(True).alias("seen"))
    return (keyed_targets.join(probably, "key", "left")
            .join(seen, "target_id", "left")
            .select("target_id",
                    F.coalesce("probably_seen", F.lit(False)).alias("probably_seen"),
                    F.coalesce("seen", F.lit(False)).alias("seen")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names).
# ---------------------------------------------------------------------------

def _positions_cte(name: str, source: str, key: str, bits: int, hashes: int,
                   extra: str = "") -> str:
    """Bit positions of ``key`` from ``source``: ``name(..., bit)``."""
    sep = ", " if extra else ""
    outer = "k, " if extra else ""
    return f"""
{name} AS (
  SELECT {outer}((h1 + r.i * h2) % 2147483647) % {bits} AS bit
  FROM (SELECT {extra}{sep}
               CAST(('0x' || substr(md5('10:' || {key}), 1, 8)) AS BIGINT) AS h1,
               CAST(('0x' || substr(md5('10:' || {key}), 9, 8)) AS BIGINT) AS h2
        FROM {source}) h, range({hashes}) r(i))"""


# Stop filter words: distinct bits of the stop terms, OR-ed per 32-bit word.
STOP_WORDS_TABLE_CTE = (_positions_cte("stop_bits", "(SELECT DISTINCT term FROM stop_words)",
                                       "term", 150080, 10) + """,
stop_filter AS (
  SELECT CAST(bit // 32 AS BIGINT) AS word_idx, CAST(sum(CAST(1 AS BIGINT) << CAST(bit % 32 AS INTEGER)) AS BIGINT) AS bits
  FROM (SELECT DISTINCT bit FROM stop_bits) GROUP BY 1)""")

BLOOM_BUILD_SQL = "WITH " + STOP_WORDS_TABLE_CTE + "\nSELECT word_idx, bits FROM stop_filter"

SAVE_LOAD_BLOOM_SQL = BLOOM_BUILD_SQL

BLOOM_SUMMARY_SQL = ("WITH " + STOP_WORDS_TABLE_CTE + """
SELECT CAST(150080 AS BIGINT) AS bits, 10 AS hashes,
       CAST(sum(bit_count(bits)) AS BIGINT) AS set_bits,
       CAST(150080 - sum(bit_count(bits)) AS BIGINT) AS unset_bits,
       pow(1 - exp(-10 / 15.0), 10) AS expected_fpp
FROM stop_filter""")


def _membership_cte(name: str, source: str, key: str) -> str:
    """``name(k, present)``: stop-filter membership of the distinct keys."""
    return (_positions_cte(f"{name}_bits", source, key, 150080, 10, extra=f"{key} AS k") + f""",
{name} AS (
  SELECT b.k, bool_and(coalesce((w.bits >> CAST(b.bit % 32 AS INTEGER)) & 1 = 1, false)) AS present
  FROM {name}_bits b LEFT JOIN stop_filter w ON w.word_idx = b.bit // 32
  GROUP BY b.k)""")


BLOOM_CONTAINS_SQL = ("WITH " + STOP_WORDS_TABLE_CTE + ","
                      + _membership_cte("answers", "(SELECT DISTINCT key FROM count_requests "
                                        "WHERE key IS NOT NULL)", "key") + """
SELECT q.request_id, q.key, a.present
FROM count_requests q JOIN answers a ON a.k = q.key""")

# All lower-cased words with counts, stop words included.
ALL_WORDS_CTE = """
all_words AS (
  SELECT """ + trending.sql_lower("w.piece") + """ AS term, count(*) AS cnt
  FROM posts p, LATERAL (SELECT unnest(string_split(p.text, ' ')) AS piece) w
  WHERE p.text IS NOT NULL AND w.piece <> ''
  GROUP BY 1)"""

DROP_STOP_WORDS_BLOOM_SQL = ("WITH " + STOP_WORDS_TABLE_CTE + "," + ALL_WORDS_CTE + ","
                             + _membership_cte("answers", "all_words", "term") + """
SELECT a.term, CAST(a.cnt AS BIGINT) AS count
FROM all_words a JOIN answers m ON m.k = a.term WHERE NOT m.present""")

BLOOM_FALSE_POSITIVE_CHECK_SQL = ("WITH " + STOP_WORDS_TABLE_CTE + "," + ALL_WORDS_CTE + ","
                                  + _membership_cte(
                                      "answers",
                                      "(SELECT term FROM all_words WHERE term NOT IN "
                                      "(SELECT term FROM stop_words))", "term") + """
SELECT CAST(count(*) AS BIGINT) AS tested,
       CAST(coalesce(sum(CASE WHEN present THEN 1 ELSE 0 END), 0) AS BIGINT) AS false_positives,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN present THEN 1 ELSE 0 END) / count(*) END
         AS rate
FROM answers""")

TRENDING_TERMS_BLOOM_STOP_SQL = ("WITH " + STOP_WORDS_TABLE_CTE + "," + ALL_WORDS_CTE + ","
                                 + _membership_cte("answers", "all_words", "term") + """,
vocab AS (SELECT a.term, a.cnt FROM all_words a JOIN answers m ON m.k = a.term
          WHERE NOT m.present),""" + trending._cms_ctes(20, 100) + trending.TOP5_BY_ESTIMATE)

BLOOM_MERGE_SQL = ("WITH " + ALL_WORDS_CTE + ","
                   + _positions_cte("word_bits", "all_words", "term", 16777216, 7) + """
SELECT CAST(bit // 32 AS BIGINT) AS word_idx, CAST(sum(CAST(1 AS BIGINT) << CAST(bit % 32 AS INTEGER)) AS BIGINT) AS bits
FROM (SELECT DISTINCT bit FROM word_bits) GROUP BY 1""")

BLOOM_BUILD_BY_RATE_SQL = ("WITH " + ALL_WORDS_CTE + """,
shape AS (
  SELECT count(*) AS n,
         CAST(ceil(-count(*) * ln(0.0001) / (ln(2) * ln(2))) AS BIGINT) AS m
  FROM all_words),
shape2 AS (SELECT n, m, CAST(greatest(1, floor(m / n * ln(2) + 0.5)) AS INTEGER) AS k FROM shape),
hashed AS (
  SELECT CAST(('0x' || substr(md5('10:' || term), 1, 8)) AS BIGINT) AS h1,
         CAST(('0x' || substr(md5('10:' || term), 9, 8)) AS BIGINT) AS h2 FROM all_words),
bits AS (
  SELECT DISTINCT ((h1 + r.i * h2) % 2147483647) % shape2.m AS bit
  FROM hashed, shape2, range(64) r(i) WHERE r.i < shape2.k)
SELECT CAST(n AS BIGINT) AS keys, CAST(m AS BIGINT) AS bits, k AS hashes,
       CAST((SELECT count(*) FROM bits) AS BIGINT) AS set_bits
FROM shape2""")

SEEN_POST_TARGETS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM posts WHERE id IS NOT NULL),
shape AS (SELECT 10 * count(*) + 20 AS m FROM ids),
idkeys AS (SELECT id, lower(lpad(printf('%X', id), 16, '0')) AS key FROM ids),
idbits AS (
  SELECT DISTINCT ((CAST(('0x' || substr(md5('10:' || key), 1, 8)) AS BIGINT)
          + r.i * CAST(('0x' || substr(md5('10:' || key), 9, 8)) AS BIGINT)) % 2147483647) % shape.m AS bit
  FROM idkeys, shape, range(7) r(i)),
targets AS (
  SELECT DISTINCT t AS target_id FROM (
    SELECT CASE WHEN in_reply_to_status_id > 0 THEN in_reply_to_status_id END AS t FROM posts
    UNION ALL SELECT retweeted_status.id FROM posts) WHERE t IS NOT NULL),
tbits AS (
  SELECT target_id, ((CAST(('0x' || substr(md5('10:' || key), 1, 8)) AS BIGINT)
          + r.i * CAST(('0x' || substr(md5('10:' || key), 9, 8)) AS BIGINT)) % 2147483647) % shape.m AS bit
  FROM (SELECT target_id, lower(lpad(printf('%X', target_id), 16, '0')) AS key FROM targets),
       shape, range(7) r(i))
SELECT t.target_id, bool_and(b.bit IS NOT NULL) AS probably_seen,
       t.target_id IN (SELECT id FROM ids) AS seen
FROM tbits t LEFT JOIN idbits b ON b.bit = t.bit
GROUP BY t.target_id"""
