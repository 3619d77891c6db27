"""Explicit schemas of the tables the jobs read and write.

Nothing is inferred: every reader passes one of these so that a stray file or
a changed producer cannot silently change column types.
"""

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
])

RETWEETED_STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
])

PLACE = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("full_name", T.StringType()),
])

MENTION = T.StructType([T.StructField("id", T.LongType())])
HASHTAG = T.StructType([T.StructField("text", T.StringType())])
URL = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("expanded_url", T.StringType()),
])

# One typed post, as a feed delivers it.
POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user", USER),
    T.StructField("source", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
    T.StructField("retweeted_status", RETWEETED_STATUS),
    T.StructField("place", PLACE),
    T.StructField("user_mentions", T.ArrayType(MENTION)),
    T.StructField("hashtags", T.ArrayType(HASHTAG)),
    T.StructField("urls", T.ArrayType(URL)),
])

POST_COLUMNS = [f.name for f in POST.fields]

RAW_POST = T.StructType([T.StructField("value", T.StringType())])

STOP_WORDS = T.StructType([T.StructField("term", T.StringType())])

TRACKED_PHRASES = T.StructType([
    T.StructField("phrase_id", T.LongType()),
    T.StructField("phrase", T.StringType()),
])

COUNT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("key", T.StringType()),
])

SEARCH_CLAUSES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("clause_id", T.IntegerType()),
    T.StructField("occur", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("max_edits", T.IntegerType()),
])

ENTITY = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at_ms", T.LongType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("entity_id", T.StringType()),
])

DOCUMENT = T.StructType([
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("doc_key", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("count", T.LongType()),
])

POSTING = T.StructType([
    T.StructField("index_name", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("doc_key", T.StringType()),
    T.StructField("tf", T.LongType()),
])
