"""Keyword tracking: which posts match which tracked phrases.

A post matches a phrase when every token of the phrase is a token of the
post's text (the search tokenizer: lower-cased runs of letters, digits or
underscore). Case, word order and extra spaces in a phrase do not matter; a
phrase without tokens matches nothing.

The phrase table is small and broadcast (behind a row-count check). Each
post's distinct tokens are joined to the phrases on the phrase's first
token only, so a post meets each phrase at most once, and the remaining
tokens are checked inside the row with ``forall``: no per-phrase scan, no
cross join and no grouping of the post stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewords.functions.text import tokens
from tidewords.operators.common import broadcast_if_small, rank_top_per_group
from tidewords.operators.words import drop_stop_words

# Phrases that are tested in place, on every post.
MOST_INLINE = 200


def phrase_table(phrases: DataFrame) -> DataFrame:
    """``phrase_id, first_token, phrase_tokens`` of the phrases with tokens."""
    toks = phrases.select("phrase_id", F.array_distinct(tokens(F.col("phrase"))).alias("pt"))
    return toks.where(F.size("pt") > 0).select(
        "phrase_id", F.col("pt")[0].alias("first_token"), F.col("pt").alias("phrase_tokens"))


def _matched(posts: DataFrame, phrases: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col, rt, phrase_id, phrase_tokens`` of each row and phrase it matches, where ``rt``
    are the row's distinct tokens."""
    table = broadcast_if_small(phrase_table(phrases))
    row_tokens = posts.select(F.col(id_col), F.array_distinct(tokens(F.col(text_col))).alias("rt"))
    exploded = row_tokens.select(id_col, "rt", F.explode("rt").alias("first_token"))
    joined = exploded.join(table, "first_token")
    return joined.where(F.forall("phrase_tokens", lambda t: F.array_contains(F.col("rt"), t)))


def phrase_matches(posts: DataFrame, phrases: DataFrame, id_col: str = "id",
                   text_col: str = "text") -> DataFrame:
    """``(id_col, phrase_id)`` for each posts row and phrase it matches
    (a post delivered twice gives its pairs twice)."""
    return _matched(posts, phrases, id_col, text_col).select(id_col, "phrase_id")


def standing_out(posts: DataFrame, phrases: DataFrame, stop_words: DataFrame, k: int) -> DataFrame:
    """``phrase_id, rank, token, posts, score``: for each phrase, the ``k`` tokens that its
    matching posts have most out of proportion.

    ``posts`` (``id, text``) must have each post once, all with a text. With ``a`` of the ``m``
    matching posts and ``d`` of all ``N`` posts having a token, its score is
    ``a * ln(a * N / (m * d))``. The phrase's own tokens and stop words are left out.
    """
    total = posts.count()
    matched = _matched(posts, phrases, "id", "text")
    sizes = matched.groupBy("phrase_id").agg(F.count("*").alias("m"))
    found = matched.select("phrase_id", F.explode(F.array_except("rt", "phrase_tokens")).alias(
        "token")).groupBy("phrase_id", "token").agg(F.count("*").alias("posts"))
    everywhere = posts.select(F.explode(F.array_distinct(tokens(F.col("text")))).alias("token")).groupBy(
        "token").agg(F.count("*").alias("d"))
    score = F.round(F.col("posts") * F.log(F.col("posts") * F.lit(float(total)) / (F.col("m") * F.col("d"))), 6)
    scored = drop_stop_words(found, stop_words, "token").join(everywhere, "token").join(
        sizes, "phrase_id").withColumn("score", score).where("score > 0")
    return rank_top_per_group(scored, ["phrase_id"], [F.desc("score"), "token"], k).select(
        "phrase_id", "rank", "token", "posts", "score")


def matching_posts(posts: DataFrame, phrases: DataFrame, id_col: str = "id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``posts`` that match at least one phrase, repeats kept.

    Up to ``MOST_INLINE`` phrases are tested in place, so no post is shuffled. For more,
    the matching ids are found by a join and the rows semi-joined on them: matching is a
    function of the post, and copies of a post share its id.
    """
    known = phrase_table(phrases).select("phrase_tokens").limit(MOST_INLINE + 1).collect()
    if len(known) <= MOST_INLINE:
        if not known:
            return posts.limit(0)
        wanted = F.array(*[F.array(*map(F.lit, r.phrase_tokens)) for r in known])
        # A token stands whole in the lower-cased text. Few posts have all of a phrase's tokens as
        # parts of their text, and only those are cut into tokens.
        maybe = F.exists(F.array(F.lower(text_col)), lambda text: F.exists(
            wanted, lambda phrase: F.forall(phrase, lambda token: F.contains(text, token))))
        # As an element of an array, the post's tokens are made once, not once a phrase.
        return posts.where(maybe & F.exists(F.array(tokens(F.col(text_col))), lambda words: F.exists(
            wanted, lambda phrase: F.size(F.array_except(phrase, words)) == 0)))
    ids = phrase_matches(posts.select(id_col, text_col), phrases, id_col, text_col) \
        .select(id_col).distinct()
    return posts.join(ids, id_col, "left_semi")
