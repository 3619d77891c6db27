"""Word use day by day: what rises, and how often a word was used on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.functions import utc_day
from tidewords.operators import countmin
from tidewords.operators.common import rank_top_per_group
from tidewords.plans.trending import (KEPT_WORDS_CTE, TOP_K, daily_cells, daily_counts,
                                      store_daily_sketches)
from tidewords.session import new_workspace
from tidewords.sources.tables import read_count_requests, read_posts


def rising_terms(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For each day but the first, the ``k`` words whose use grew most since the day before.

    Every daily count is also handed to the next day as its previous count, so one
    aggregation compares neighbouring days without joining the counts to themselves.
    """
    none = F.lit(0).cast("bigint")
    told = daily_counts(spark, data_dir).select("term", F.inline(F.array(
        F.struct("day", "count", none.alias("previous_count")),
        F.struct(F.date_add("day", 1).alias("day"), none.alias("count"),
                 F.col("count").alias("previous_count")))))
    both = told.groupBy("day", "term").agg(F.sum("count").alias("count"),
                                           F.sum("previous_count").alias("previous_count"))
    first = read_posts(spark, data_dir).agg(utc_day(F.min("created_at")).alias("day")).first().day
    grown = both.where((F.col("day") > F.lit(first)) & (F.col("count") > F.col("previous_count")))
    ranked = rank_top_per_group(
        grown, ["day"], [(F.col("count") - F.col("previous_count")).desc(), F.col("term")], k)
    return ranked.select("day", "rank", "term", "count", "previous_count")


def look_up_history(spark: SparkSession, sketches: str, requests: DataFrame) -> DataFrame:
    """``request_id, key, day, estimate`` for each request and each day that has a sketch
    in the folder ``sketches``. Posts are not read."""
    return countmin.lookup_each(
        daily_cells(spark, sketches), spark.read.parquet(f"{sketches}/params"), requests,
        "key", "day").select("request_id", "key", "day", "estimate")


def word_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a word sketch per day, then answer all count requests from them."""
    sketches = f"{new_workspace(spark, 'word_history_lookup')}/daily"
    store_daily_sketches(spark, data_dir, sketches)
    return look_up_history(spark, sketches, read_count_requests(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their own names).

_DAY = "DATE '1970-01-01' + CAST(floor(epoch_ms(created_at) / 86400000) AS INTEGER)"

DAILY_CTE = KEPT_WORDS_CTE.replace("p.id AS post_id", "p.day").replace(
    "SELECT id, list_filter", f"SELECT {_DAY} AS day, list_filter") + """,
daily AS (SELECT day, term, count(*) AS count FROM kept GROUP BY day, term)"""

RISING_TERMS_SQL = "WITH " + DAILY_CTE + f""",
grown AS (
  SELECT a.day, a.term, a.count, coalesce(b.count, 0) AS previous_count
  FROM daily a LEFT JOIN daily b ON b.term = a.term AND b.day = a.day - 1
  WHERE a.count > coalesce(b.count, 0) AND a.day > (SELECT min({_DAY}) FROM posts)),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day
           ORDER BY count - previous_count DESC, term) AS INTEGER) AS rank,
         term, count, previous_count FROM grown)
SELECT * FROM ranked WHERE rank <= 5"""

WORD_HISTORY_LOOKUP_SQL = "WITH " + DAILY_CTE + f""",
days AS (SELECT DISTINCT {_DAY} AS day FROM posts),
texts AS (SELECT term AS k FROM daily UNION SELECT key FROM count_requests WHERE key IS NOT NULL),
placed AS (
  SELECT k, r.i AS hash_row,
         ((CAST(('0x' || substr(md5('10:' || k), 1, 8)) AS BIGINT)
           + r.i * CAST(('0x' || substr(md5('10:' || k), 9, 8)) AS BIGINT)) % 2147483647) % 100 AS bucket
  FROM texts, range(20) r(i)),
cells AS (
  SELECT d.day, p.hash_row, p.bucket, sum(d.count) AS cnt
  FROM daily d JOIN placed p ON p.k = d.term GROUP BY ALL)
SELECT q.request_id, q.key, days.day, CAST(min(coalesce(c.cnt, 0)) AS BIGINT) AS estimate
FROM count_requests q CROSS JOIN days JOIN placed p ON p.k = q.key
LEFT JOIN cells c ON c.day = days.day AND c.hash_row = p.hash_row AND c.bucket = p.bucket
GROUP BY q.request_id, q.key, days.day"""
