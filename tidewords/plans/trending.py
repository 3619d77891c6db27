"""Trending-terms jobs: word counts, Count-Min sketches over them, top-k and
frequency lookups.

The sketch defaults follow the live trending job: depth 20, width 100,
seed 10, top 5. Every job reads posts with an explicit schema, splits text at
spaces, lower-cases each word and drops exact stop words before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.functions import hashing, utc_day
from tidewords.operators import countmin
from tidewords.operators.common import broadcast_if_small, rank_top
from tidewords.operators.countmin import SketchParams
from tidewords.operators.sampling import sample_posts
from tidewords.operators.topk import heavy_hitters
from tidewords.operators.topk import top_k_floor as floor_of
from tidewords.operators.words import drop_stop_words, kept_tokens, term_counts
from tidewords.operators.words import kept_words as kept_word_stream
from tidewords.functions.text import explode_words
from tidewords.plans.io import spread, write_then_read
from tidewords.session import new_workspace
from tidewords.sources.tables import (read_count_requests, read_posts, read_stop_words)

# Shape of the live trending sketch.
TRENDING_SKETCH = SketchParams(depth=20, width=100, seed=10)
TOP_K = 5


def _words(spark: SparkSession, data_dir: str, posts: DataFrame | None = None) -> DataFrame:
    posts = read_posts(spark, data_dir) if posts is None else posts
    return kept_word_stream(spread(posts.select("id", "text")), read_stop_words(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str, posts: DataFrame | None = None) -> DataFrame:
    return term_counts(_words(spark, data_dir, posts))


def sketch_top_k(counts: DataFrame, params: SketchParams = TRENDING_SKETCH,
                 k: int = TOP_K, store_path: str | None = None) -> DataFrame:
    """Top ``k`` terms of a counted vocabulary ranked by sketch estimate.

    The sketch is built from the counted vocabulary (each distinct term is
    hashed once), optionally stored under ``store_path`` and re-read, and
    every distinct term is estimated against the broadcast cells. With a
    ``store_path`` the vocabulary is written there first, so the posts are
    read and tokenized once for both the build and the estimates.
    """
    if store_path is not None:
        counts = write_then_read(counts, f"{store_path}/vocabulary")
    sketch = countmin.build(counts, "term", params, weight_col="count")
    if store_path is not None:
        countmin.save(sketch, store_path)
        sketch = countmin.load(counts.sparkSession, store_path)
    return heavy_hitters(countmin.estimate(sketch, counts, "term"), k)


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent non-stop words by Count-Min estimate.

    Posts -> words -> lower case -> exact stop-word removal -> word counts ->
    sketch (stored as a cells table with a parameter row) -> estimate of every
    distinct word -> top five by estimate, ties by term.
    """
    ws = new_workspace(spark, "trending_terms")
    return sketch_top_k(_counts(spark, data_dir), store_path=f"{ws}/sketch")


def exact_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every kept word."""
    return _counts(spark, data_dir)


def exact_top_terms(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Exact top ``k`` words by count, ties by term; rank is the row position."""
    ranked = rank_top(_counts(spark, data_dir),
                      [F.col("count").desc(), F.col("term").asc()], k)
    return ranked.select("rank", "term", "count")


def kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word table of the trending jobs, written and read back."""
    ws = new_workspace(spark, "kept_words")
    return write_then_read(_words(spark, data_dir), f"{ws}/words")


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stop terms exactly as stored."""
    return read_stop_words(spark, data_dir)


def word_sketch(spark: SparkSession, data_dir: str,
                params: SketchParams = TRENDING_SKETCH) -> countmin.CountMinSketch:
    """The sketch of kept words over all posts."""
    return countmin.build(_counts(spark, data_dir), "term", params, weight_col="count")


def cms_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word sketch, stored as a cells table plus a parameter row."""
    ws = new_workspace(spark, "cms_build")
    countmin.save(word_sketch(spark, data_dir), f"{ws}/sketch")
    return countmin.load(spark, f"{ws}/sketch").cells


def cms_build_by_accuracy(spark: SparkSession, data_dir: str, eps: float = 0.001,
                          confidence: float = 0.999) -> DataFrame:
    """The word sketch shaped for a target error and confidence."""
    params = SketchParams.from_accuracy(eps, confidence, seed=10)
    return word_sketch(spark, data_dir, params).cells


def cms_build_long_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions sent per author, as a weighted sketch keyed by user id.

    Weights are checked row by row (a negative weight fails the job) before
    they are summed per author, so the hot automated account is reduced
    map-side and hashed once.
    """
    params = SketchParams(depth=20, width=100, seed=10, key_type=hashing.LONG_KEY)
    posts = read_posts(spark, data_dir)
    weight = F.coalesce(F.size("user_mentions"), F.lit(0))
    weight = F.when(F.col("user_mentions").isNull(), F.lit(0)).otherwise(weight)
    rows = posts.select(F.col("user.id").alias("user_id"),
                        countmin._checked_weight(weight).alias("weight"))
    per_author = rows.groupBy("user_id").agg(F.sum("weight").cast("bigint").alias("weight"))
    sketch = countmin.build(per_author, "user_id", params, weight_col="weight")
    ws = new_workspace(spark, "cms_build_long_keys")
    countmin.save(sketch, f"{ws}/sketch")
    return countmin.load(spark, f"{ws}/sketch").cells


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, term, count``: how often each kept word occurs on each UTC day."""
    posts = spread(read_posts(spark, data_dir).select(
        "id", "text", utc_day(F.col("created_at")).alias("day")))
    words = drop_stop_words(explode_words(posts, extra_cols=["day"]),
                            read_stop_words(spark, data_dir))
    return words.groupBy("day", "term").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def store_daily_sketches(spark: SparkSession, data_dir: str, path: str,
                         params: SketchParams = TRENDING_SKETCH) -> None:
    """Write one word sketch per day with posts: ``cells`` partitioned by day, then a
    ``params`` row for each day. All are built in one pass over the posts."""
    cells = countmin.bucket_rows(daily_counts(spark, data_dir), "term", params).groupBy(
        "day", "hash_row", "bucket").agg(F.sum("count").cast("bigint").alias("cnt"))
    cells.write.partitionBy("day").parquet(f"{path}/cells")
    totals = daily_cells(spark, path).where("hash_row = 0").groupBy("day").agg(
        F.sum("cnt").alias("total"))
    days = read_posts(spark, data_dir).select(utc_day(F.col("created_at")).alias("day")).distinct()
    days.join(totals, "day", "left").select(
        "day", F.lit(params.depth).alias("depth"), F.lit(params.width).alias("width"),
        F.lit(params.seed).alias("seed"), F.lit(params.hash_family).alias("hash_family"),
        F.lit(params.key_type).alias("key_type"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total")).write.parquet(f"{path}/params")


def daily_cells(spark: SparkSession, path: str) -> DataFrame:
    """``hash_row, bucket, cnt, day`` of stored daily sketches."""
    return spark.read.schema("hash_row int, bucket int, cnt long, day date").parquet(
        f"{path}/cells")


def cms_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily word sketches (one per UTC date) merged into one.

    The merge checks that the parameter rows of all days agree and adds the cells
    of every day in one aggregate, however many days there are.
    """
    path = f"{new_workspace(spark, 'cms_merge')}/daily"
    store_daily_sketches(spark, data_dir, path)
    return countmin.merge_table(daily_cells(spark, path), spark.read.parquet(f"{path}/params")).cells


def cms_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weight, shape, relative error and confidence of the word sketch."""
    return countmin.summary(word_sketch(spark, data_dir))


def save_load_cms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word sketch after a round trip through its table form."""
    ws = new_workspace(spark, "save_load_cms")
    original = word_sketch(spark, data_dir)
    countmin.save(original, f"{ws}/sketch")
    loaded = countmin.load(spark, f"{ws}/sketch")
    if loaded.params != original.params:
        raise ValueError("sketch parameters changed in the round trip")
    return loaded.cells


def count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate for every count request (keys used as stored)."""
    sketch = word_sketch(spark, data_dir)
    requests = read_count_requests(spark, data_dir)
    return countmin.lookup(sketch, requests, "key").select("request_id", "key", "estimate")


def exact_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count for every count request.

    Only words equal to some requested key are counted: the word stream is
    semi-joined to the distinct keys first (broadcast when few), so the
    vocabulary is never shuffled.
    """
    requests = read_count_requests(spark, data_dir).where(F.col("key").isNotNull())
    keys = broadcast_if_small(requests.select(F.col("key").alias("term")).distinct())
    counts = term_counts(_words(spark, data_dir).join(keys, "term", "left_semi"))
    return (requests.join(counts.withColumnRenamed("term", "key"), "key", "left")
            .select("request_id", "key",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def stored_counts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Exact counts of the kept words, written to a fresh workspace once and
    read back, for jobs that use them more than once."""
    return write_then_read(_counts(spark, data_dir), f"{new_workspace(spark, name)}/vocabulary")


def cms_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and sketch estimate of every kept word."""
    counts = stored_counts(spark, data_dir, "cms_estimates")
    sketch = countmin.build(counts, "term", TRENDING_SKETCH, weight_col="count")
    est = countmin.estimate(sketch, counts, "term")
    return counts.join(est, "term").select("term", "count", "estimate")


def sketch_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sketch overcounts: words, terms, mean and max overcount and
    the share of exactly estimated terms."""
    audit = cms_estimates(spark, data_dir).withColumn(
        "over", F.col("estimate") - F.col("count"))
    return audit.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("words"),
        F.count(F.lit(1)).cast("bigint").alias("terms"),
        F.avg(F.col("over").cast("double")).alias("mean_overcount"),
        F.max("over").cast("bigint").alias("max_overcount"),
        F.avg(F.when(F.col("over") == 0, 1.0).otherwise(0.0)).alias("exact_share"))


def top_k_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least frequent member of the current top five words."""
    counts = stored_counts(spark, data_dir, "top_k_floor")
    sketch = countmin.build(counts, "term", TRENDING_SKETCH, weight_col="count")
    return floor_of(countmin.estimate(sketch, counts, "term"), TOP_K)


def account_activity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated posts rows per author from a sketch keyed by user id.

    Rows are counted per author once (map-side, so the automated account
    that writes a tenth of the posts costs one row per task) and that small
    table is written, then both built into the sketch and estimated.
    """
    params = SketchParams(depth=20, width=100, seed=10, key_type=hashing.LONG_KEY)
    per_author = read_posts(spark, data_dir).groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"))
    ws = new_workspace(spark, "account_activity_estimate")
    per_author = write_then_read(per_author, f"{ws}/authors")
    sketch = countmin.build(per_author, "user_id", params, weight_col="posts")
    return countmin.estimate(sketch, per_author, "user_id")


def trending_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five words by sketch estimate with the search tokenizer, so
    punctuation no longer splits counts."""
    posts = spread(read_posts(spark, data_dir).select("id", "text"))
    counts = term_counts(kept_tokens(posts, read_stop_words(spark, data_dir)))
    ws = new_workspace(spark, "trending_tokens")
    return sketch_top_k(counts, store_path=f"{ws}/sketch")


def sampled_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five words over the repeatable one-percent sample of posts."""
    posts = sample_posts(read_posts(spark, data_dir).select("id", "text"), 0.01, 10)
    ws = new_workspace(spark, "sampled_trending_terms")
    return sketch_top_k(_counts(spark, data_dir, posts), store_path=f"{ws}/sketch")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names):
# plain statements of what the jobs above compute, used by the tests.
# ---------------------------------------------------------------------------

# Lower-case as Spark does: DuckDB's lower maps a capital sigma to the medial
# form everywhere, Spark (full Unicode case mapping) uses the final form at the
# end of a word, so the reference SQL marks those sigmas first.
def sql_lower(expr: str) -> str:
    return ("lower(regexp_replace(" + expr + ", '([\\p{Lu}\\p{Ll}\\p{Lt}])Σ"
            "([^\\p{Lu}\\p{Ll}\\p{Lt}]|$)', '\\1ς\\2', 'g'))")


# Kept words: text split on ' ', empty pieces dropped, lower-cased, exact stop words removed.
KEPT_WORDS_CTE = """
kept AS (
  SELECT p.id AS post_id, CAST(s.i - 1 AS INTEGER) AS pos, """ + sql_lower("s.piece") + """ AS term
  FROM (SELECT id, list_filter(string_split(text, ' '), lambda x: x <> '') AS pieces
        FROM posts WHERE text IS NOT NULL) p,
       LATERAL (SELECT unnest(p.pieces) AS piece, generate_subscripts(p.pieces, 1) AS i) s
  WHERE """ + sql_lower("s.piece") + """ NOT IN (SELECT term FROM stop_words))"""

# Count-Min cells over a counted vocabulary vocab(term, cnt) at depth D, width W, seed 10.
def _cms_ctes(depth: int, width: int, vocab: str = "vocab", key: str = "term") -> str:
    return f"""
hashed AS (
  SELECT {key} AS k, cnt,
         CAST(('0x' || substr(md5('10:' || {key}), 1, 8)) AS BIGINT) AS h1,
         CAST(('0x' || substr(md5('10:' || {key}), 9, 8)) AS BIGINT) AS h2
  FROM {vocab}),
placed AS (
  SELECT k, cnt, r.i AS hash_row, ((h1 + r.i * h2) % 2147483647) % {width} AS bucket
  FROM hashed, range({depth}) r(i)),
cells AS (
  SELECT hash_row, bucket, sum(cnt) AS cnt FROM placed GROUP BY hash_row, bucket),
est AS (
  SELECT p.k, p.cnt, min(coalesce(c.cnt, 0)) AS estimate
  FROM placed p LEFT JOIN cells c ON c.hash_row = p.hash_row AND c.bucket = p.bucket
  GROUP BY p.k, p.cnt)"""


WORD_VOCAB_CTE = "vocab AS (SELECT term, count(*) AS cnt FROM kept GROUP BY term)"

TOP5_BY_ESTIMATE = """
SELECT CAST(row_number() OVER (ORDER BY estimate DESC, k) AS INTEGER) AS rank,
       k AS term, CAST(estimate AS BIGINT) AS estimate
FROM est ORDER BY estimate DESC, k LIMIT 5"""

CELLS_SELECT = """
SELECT CAST(hash_row AS INTEGER) AS hash_row, CAST(bucket AS INTEGER) AS bucket,
       CAST(cnt AS BIGINT) AS cnt FROM cells WHERE cnt > 0"""

TRENDING_TERMS_SQL = ("WITH " + KEPT_WORDS_CTE + ",\n" + WORD_VOCAB_CTE + ","
                      + _cms_ctes(20, 100) + TOP5_BY_ESTIMATE)

KEPT_WORDS_SQL = "WITH " + KEPT_WORDS_CTE + "\nSELECT post_id, pos, term FROM kept"

EXACT_TERM_COUNTS_SQL = ("WITH " + KEPT_WORDS_CTE
                         + "\nSELECT term, count(*) AS count FROM kept GROUP BY term")

EXACT_TOP_TERMS_SQL = ("WITH " + KEPT_WORDS_CTE + """,
counts AS (SELECT term, count(*) AS count FROM kept GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, count
FROM counts ORDER BY count DESC, term LIMIT 5""")

CMS_BUILD_SQL = ("WITH " + KEPT_WORDS_CTE + ",\n" + WORD_VOCAB_CTE + ","
                 + _cms_ctes(20, 100) + CELLS_SELECT)

CMS_BUILD_BY_ACCURACY_SQL = ("WITH " + KEPT_WORDS_CTE + ",\n" + WORD_VOCAB_CTE + ","
                             + _cms_ctes(10, 2000) + CELLS_SELECT)

CMS_ESTIMATES_SQL = ("WITH " + KEPT_WORDS_CTE + ",\n" + WORD_VOCAB_CTE + ","
                     + _cms_ctes(20, 100)
                     + "\nSELECT k AS term, CAST(cnt AS BIGINT) AS count, "
                       "CAST(estimate AS BIGINT) AS estimate FROM est")

SKETCH_ERROR_REPORT_SQL = ("WITH " + KEPT_WORDS_CTE + ",\n" + WORD_VOCAB_CTE + ","
                           + _cms_ctes(20, 100) + """
SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS words, CAST(count(*) AS BIGINT) AS terms,
       avg(CAST(estimate - cnt AS DOUBLE)) AS mean_overcount,
       CAST(max(estimate - cnt) AS BIGINT) AS max_overcount,
       avg(CASE WHEN estimate = cnt THEN 1.0 ELSE 0.0 END) AS exact_share
FROM est""")

TOP_K_FLOOR_SQL = ("WITH " + KEPT_WORDS_CTE + ",\n" + WORD_VOCAB_CTE + ","
                   + _cms_ctes(20, 100) + """,
top5 AS (SELECT k, estimate FROM est ORDER BY estimate DESC, k LIMIT 5)
SELECT k AS term, CAST(estimate AS BIGINT) AS estimate FROM top5
ORDER BY estimate ASC, k DESC LIMIT 1""")

CMS_SUMMARY_SQL = ("WITH " + KEPT_WORDS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total, 20 AS depth, 100 AS width,
       0.02::DOUBLE AS relative_error, (1 - 2 ^ -20)::DOUBLE AS confidence FROM kept""")

COUNT_LOOKUP_SQL = ("WITH " + KEPT_WORDS_CTE + ",\n" + WORD_VOCAB_CTE + ","
                    + _cms_ctes(20, 100) + """,
keys AS (SELECT DISTINCT key, 0 AS cnt FROM count_requests WHERE key IS NOT NULL),
khashed AS (
  SELECT key, CAST(('0x' || substr(md5('10:' || key), 1, 8)) AS BIGINT) AS h1,
         CAST(('0x' || substr(md5('10:' || key), 9, 8)) AS BIGINT) AS h2 FROM keys),
kest AS (
  SELECT key, min(coalesce(c.cnt, 0)) AS estimate
  FROM khashed, range(20) r(i)
  LEFT JOIN cells c ON c.hash_row = r.i AND c.bucket = ((h1 + r.i * h2) % 2147483647) % 100
  GROUP BY key)
SELECT q.request_id, q.key, CAST(kest.estimate AS BIGINT) AS estimate
FROM count_requests q JOIN kest ON q.key = kest.key""")

EXACT_COUNT_LOOKUP_SQL = ("WITH " + KEPT_WORDS_CTE + """,
counts AS (SELECT term, count(*) AS n FROM kept GROUP BY term)
SELECT q.request_id, q.key, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM count_requests q LEFT JOIN counts c ON c.term = q.key WHERE q.key IS NOT NULL""")

CMS_BUILD_LONG_KEYS_SQL = ("WITH vocab AS (SELECT CAST(\"user\".id AS VARCHAR) AS term, "
                           "sum(coalesce(len(user_mentions), 0)) AS cnt FROM posts GROUP BY 1),"
                           + _cms_ctes(20, 100) + CELLS_SELECT)

ACCOUNT_ACTIVITY_ESTIMATE_SQL = ("WITH vocab AS (SELECT CAST(\"user\".id AS VARCHAR) AS term, "
                                 "count(*) AS cnt FROM posts GROUP BY 1),"
                                 + _cms_ctes(20, 100)
                                 + "\nSELECT CAST(k AS BIGINT) AS user_id, "
                                   "CAST(estimate AS BIGINT) AS estimate FROM est")

# Search tokens: runs of letters, digits or underscore in the lower-cased text.
TOKENS_CTE = """
toks AS (
  SELECT p.id AS post_id, t.term
  FROM posts p, LATERAL (SELECT unnest(regexp_extract_all(""" + sql_lower("p.text") + """, '[\\p{L}\\p{N}_]+')) AS term) t
  WHERE p.text IS NOT NULL AND t.term NOT IN (SELECT term FROM stop_words))"""

TRENDING_TOKENS_SQL = ("WITH " + TOKENS_CTE
                       + ",\nvocab AS (SELECT term, count(*) AS cnt FROM toks GROUP BY term),"
                       + _cms_ctes(20, 100) + TOP5_BY_ESTIMATE)

SAMPLED_TRENDING_TERMS_SQL = TRENDING_TERMS_SQL.replace(
    "FROM posts WHERE text IS NOT NULL",
    "FROM posts WHERE text IS NOT NULL AND "
    "CAST(('0x' || substr(md5('10:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 100")

LOAD_STOP_WORDS_SQL = "SELECT DISTINCT term FROM stop_words"
