"""Word splitting, search tokens and literal splitting."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewords.functions.text import explode_words, java_regex_quote, split_on, tokens


def _posts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string")


def test_split_on_space_drops_empty_pieces_and_keeps_punctuation(spark):
    rows = explode_words(_posts(spark, [" a  b ", "Of, of\tX", None, ""])).collect()
    got = sorted((r.post_id, r.pos, r.term) for r in rows)
    assert got == [(0, 0, "a"), (0, 1, "b"), (1, 0, "of,"), (1, 1, "of\tx")]


def test_literal_split_keeps_empty_pieces(spark):
    rows = split_on(_posts(spark, [" a  b ", "", None]), " ").collect()
    got = sorted((r.id, r.pos, r.piece) for r in rows)
    assert got == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (0, 4, ""), (1, 0, "")]


def test_literal_split_is_never_a_pattern(spark):
    rows = split_on(_posts(spark, ["a.b|c\\Ed"]), "|").collect()
    assert [r.piece for r in sorted(rows, key=lambda r: r.pos)] == ["a.b", "c\\Ed"]
    rows = split_on(_posts(spark, ["x\\Ey\\Ez"]), "\\E").collect()
    assert [r.piece for r in sorted(rows, key=lambda r: r.pos)] == ["x", "y", "z"]
    assert java_regex_quote("a\\Eb").startswith("\\Q")


def test_search_tokens_split_on_punctuation_and_marks(spark):
    # made-up text with a decomposed accent (e + combining acute)
    df = spark.createDataFrame([("Love, LOVE! cafe\u0301 of,the_x 42",)], "text string")
    got = df.select(tokens(F.col("text")).alias("t")).first().t
    assert got == ["love", "love", "cafe", "of", "the_x", "42"]


def test_lower_case_uses_the_final_sigma_at_word_end(spark):
    rows = explode_words(_posts(spark, ["ΟΔΟΣ ΣΟΦΙΑΣ, ΒΧΣ"])).collect()
    assert [r.term for r in sorted(rows, key=lambda r: r.pos)] == ["οδος", "σοφιας,", "βχς"]
