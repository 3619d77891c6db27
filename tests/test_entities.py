"""Entity extraction on hand-built posts."""

from __future__ import annotations

import hashlib

from tests.fixtures import posts_frame, post_row
from tidewords.operators.entities import entities_of_unique_posts, extract_entities


def _entities(spark, rows):
    got = extract_entities(posts_frame(spark, rows)).collect()
    return sorted((r.post_id, r.entity_type, r.entity_name) for r in got), got


def test_hashtag_case_variants_give_one_row(spark):
    rows, _ = _entities(spark, [post_row(1, "x", hashtags=[{"text": "Spark"}, {"text": "SPARK"},
                                                           {"text": None}])])
    assert [r for r in rows if r[1] == "hashtag"] == [(1, "hashtag", "spark")]


def test_mentioned_and_replied_account_are_two_rows(spark):
    rows, _ = _entities(spark, [post_row(1, "x", user_mentions=[{"id": 7}, {"id": 7}],
                                         in_reply_to_user_id=7, in_reply_to_status_id=9)])
    assert (1, "account_mentioned", "7") in rows and (1, "reply_to_account", "7") in rows
    assert (1, "reply_to_status", "9") in rows
    assert len([r for r in rows if r[1] == "account_mentioned"]) == 1


def test_non_replies_and_null_arrays(spark):
    rows, _ = _entities(spark, [
        post_row(1, "x", in_reply_to_user_id=0, in_reply_to_status_id=0),
        post_row(2, "x", in_reply_to_user_id=None, in_reply_to_status_id=None,
                 urls=None, user_mentions=None, hashtags=[{"text": "Tag"}]),
    ])
    assert rows == [(2, "hashtag", "tag")]


def test_urls_reposts_source_and_place(spark):
    rows, got = _entities(spark, [post_row(
        1, "x", urls=[{"url": "s1", "expanded_url": None}, {"url": "s2", "expanded_url": "long"}],
        retweeted_status={"id": 55, "user": {"id": 66}}, source="web",
        place={"country_code": "de", "full_name": None})])
    assert rows == [(1, "account_retweeted", "66"), (1, "place_country-code", "de"),
                    (1, "source", "web"), (1, "status_retweeted", "55"), (1, "url", "long"),
                    (1, "url", "s1")]
    for r in got:
        assert r.entity_id == hashlib.md5((r.entity_type + r.entity_name).encode()).hexdigest()
        assert r.created_at_ms == 1772445600000 and r.user_id == 101


def test_repeated_delivery_counts_once_and_stream_form_agrees(spark):
    row = post_row(1, "x", hashtags=[{"text": "a"}], source="web")
    batch = sorted(extract_entities(posts_frame(spark, [row, row])).collect())
    once = sorted(entities_of_unique_posts(posts_frame(spark, [row])).collect())
    assert batch == once and len(batch) == 2
