"""The word stream of the trending jobs and the stop-word filters on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewords.functions.text import explode_tokens, explode_words


def drop_stop_words(words: DataFrame, stop_words: DataFrame, term_col: str = "term") -> DataFrame:
    """Remove rows whose ``term_col`` equals some stop term exactly.

    A left anti-join; the stop list is small and its Parquet statistics let
    the planner broadcast it, with a shuffled anti-join beyond the threshold.
    """
    stop = stop_words.select(F.col("term").alias("__stop")).distinct()
    return words.join(stop, F.col(term_col) == F.col("__stop"), "left_anti")


def kept_words(posts: DataFrame, stop_words: DataFrame, text_col: str = "text",
               id_col: str = "id") -> DataFrame:
    """Every kept word occurrence: ``post_id``, ``pos``, ``term``.

    The text is split at spaces (empty pieces dropped), each word lower-cased,
    then stop words removed. ``pos`` is the word's place among the row's
    non-empty pieces, counted before stop words are dropped. Repeated posts
    give their words again.
    """
    return drop_stop_words(explode_words(posts, text_col, id_col), stop_words)


def kept_tokens(posts: DataFrame, stop_words: DataFrame, text_col: str = "text",
                id_col: str = "id") -> DataFrame:
    """Like :func:`kept_words` with the search tokenizer: ``post_id``, ``term``."""
    return drop_stop_words(explode_tokens(posts, text_col, id_col), stop_words)


def term_counts(words: DataFrame, term_col: str = "term") -> DataFrame:
    """Exact ``(term, count)`` of a word stream (map-side partial counts)."""
    return words.groupBy(term_col).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
