"""Word splitting and tokenizing.

Two tokenizers exist on purpose:

* the *trending* split (``split_words``): the text is cut at the space
  character only and empty pieces are dropped, so punctuation, tabs and
  newlines stay inside words (``'of,'`` and ``'of'`` are different words);
* the *search* tokenizer (``tokens``): maximal runs of Unicode letters, digits
  or underscore in the lower-cased text, so punctuation and combining marks
  split tokens.

All of these are built-in Spark expressions, evaluated inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Search tokens: runs of Unicode letters, numbers or underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def split_words(text: Column) -> Column:
    """Words of ``text``: split at each space, empty pieces dropped; null text
    gives null (no words)."""
    return F.array_remove(F.split(text, " "), "")


def tokens(text: Column) -> Column:
    """Search tokens of ``text``: lower-case, then runs of letters, digits or
    underscore, in order and with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def explode_words(df: DataFrame, text_col: str = "text", id_col: str = "id",
                  lower: bool = True, extra_cols: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``post_id``, ``pos`` (0-based among the
    row's non-empty pieces) and ``term`` (lower-cased unless ``lower=False``),
    plus any ``extra_cols`` of the row.
    """
    extra = list(extra_cols or [])
    exploded = df.select(
        F.col(id_col).alias("post_id"), *extra,
        F.posexplode(split_words(F.col(text_col))).alias("pos", "term"))
    term = F.lower("term") if lower else F.col("term")
    return exploded.select("post_id", F.col("pos").cast("int").alias("pos"),
                           term.alias("term"), *extra)


def explode_tokens(df: DataFrame, text_col: str = "text", id_col: str = "id") -> DataFrame:
    """One row per search-token occurrence: ``post_id``, ``term``."""
    return df.select(F.col(id_col).alias("post_id"),
                     F.explode(tokens(F.col(text_col))).alias("term"))


def java_regex_quote(literal: str) -> str:
    """A Java regular expression matching ``literal`` exactly (``\\Q...\\E``
    quoting, with any ``\\E`` inside the literal escaped)."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_on(df: DataFrame, delimiter: str, text_col: str = "text",
             id_col: str = "id") -> DataFrame:
    """Split ``text`` at every occurrence of the literal ``delimiter``.

    Empty pieces are kept, so ``' a  b '`` split on a space gives ``''``,
    ``'a'``, ``''``, ``'b'``, ``''``; the empty text gives one empty piece and
    null text gives no rows. The delimiter is never a pattern.
    """
    if delimiter == "":
        raise ValueError("delimiter must not be empty")
    pattern = java_regex_quote(delimiter)
    return df.select(
        F.col(id_col).alias("id"),
        F.posexplode(F.split(F.col(text_col), pattern, -1)).alias("pos", "piece"),
    ).select("id", F.col("pos").cast("int").alias("pos"), "piece")
