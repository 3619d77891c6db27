"""Keyword tracking and sampling."""

from __future__ import annotations

import hashlib
import math

from tests.fixtures import posts_frame, post_row
from tidewords.operators.sampling import sample_posts
from tidewords.operators.tracking import matching_posts, phrase_matches, standing_out


def test_phrase_needs_all_its_tokens_in_any_order_and_case(spark):
    posts = posts_frame(spark, [(1, "Final MATCH tonight"), (2, "match of the final!"),
                                (3, "final"), (4, None), (5, "new album"), (5, "new album")])
    phrases = spark.createDataFrame(
        [(10, "final match"), (20, "New  album"), (30, "!!"), (40, "absent word")],
        "phrase_id long, phrase string")
    got = sorted((r.id, r.phrase_id) for r in phrase_matches(posts, phrases).collect())
    assert got == [(1, 10), (2, 10), (5, 20), (5, 20)]
    rows = sorted(r.id for r in matching_posts(posts, phrases).collect())
    assert rows == [1, 2, 5, 5]


def test_sample_is_the_stated_hash_rule(spark):
    rows = [post_row(i, "x") for i in range(1, 3000)] + [post_row(7, "x")]
    got = sorted(r.id for r in sample_posts(posts_frame(spark, rows), 0.01, 10).collect())
    want = sorted(i for i in list(range(1, 3000)) + [7]
                  if int(hashlib.md5(f"10:{i}".encode()).hexdigest()[:8], 16) % 10000 < 100)
    assert got == want


def test_words_that_stand_out_beside_a_phrase(spark):
    posts = posts_frame(spark, [(1, "Final match goal the"), (2, "match final GOAL goal"), (3, "the goal"),
                                (4, "the rain"), (5, "the rain"), (6, "final match the")])
    phrases = spark.createDataFrame([(10, "final match"), (20, "absent")], "phrase_id long, phrase string")
    stop_words = spark.createDataFrame([("rain",)], "term string")
    got = standing_out(posts, phrases, stop_words, 10).collect()
    # 'goal' is in 2 of 3 matching posts and 3 of all 6; 'the' is rarer there than elsewhere.
    assert [tuple(r) for r in got] == [(10, 1, "goal", 2, round(2 * math.log(2 * 6 / (3 * 3)), 6))]


def test_a_post_is_cut_into_tokens_once_for_all_phrases(spark):
    posts = posts_frame(spark, [(1, "final match"), (2, "new album"), (3, None), (4, "")])
    phrases = spark.createDataFrame([(10, "final match"), (20, "album")], "phrase_id long, phrase string")
    found = matching_posts(posts, phrases)
    assert sorted(r.id for r in found.collect()) == [1, 2]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "exists(array(regexp_extract_all(" in plan


def test_only_posts_that_hold_a_phrase_in_their_text_are_cut_into_tokens(spark):
    posts = posts_frame(spark, [(1, "FINAL, match"), (2, "finals match"), (3, "rematch final"), (4, "match"),
                                (5, None)])
    phrases = spark.createDataFrame([(10, "Final match"), (20, "!!")], "phrase_id long, phrase string")
    found = matching_posts(posts, phrases)
    # 2 and 3 hold the letters of both tokens, but not both as whole tokens.
    assert [r.id for r in found.collect()] == [1]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Contains(") < plan.index("regexp_extract_all(")
