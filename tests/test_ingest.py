"""Raw line ingest against a plain Python validator."""

from __future__ import annotations

import json
import re

from tidewords.operators.ingest import parse_lines
from tidewords.plans.ingest import ingest

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _int(x):
    return isinstance(x, int) and not isinstance(x, bool) and -2 ** 63 <= x < 2 ** 63


def _typed(x, kind):
    return x is None or (_int(x) if kind == "int" else isinstance(x, str))


def accepted(value):
    """Whether a raw line is one well-typed post object."""
    if value is None:
        return False
    try:
        o = json.loads(value.strip(" \t\r\n"))
    except ValueError:
        return False
    if not isinstance(o, dict) or not _int(o.get("id")):
        return False
    u = o.get("user")
    if not isinstance(u, dict) or not _int(u.get("id")) or not _typed(u.get("screen_name"), "str"):
        return False
    if not isinstance(o.get("created_at"), str) or not ISO.match(o["created_at"]):
        return False
    if not all(_typed(o.get(f), "str") for f in ("text", "source")):
        return False
    if not all(_typed(o.get(f), "int") for f in ("in_reply_to_status_id", "in_reply_to_user_id")):
        return False
    rs = o.get("retweeted_status")
    if rs is not None:
        if not isinstance(rs, dict) or not _typed(rs.get("id"), "int"):
            return False
        ru = rs.get("user")
        if ru is not None and (not isinstance(ru, dict) or not _typed(ru.get("id"), "int")):
            return False
    pl = o.get("place")
    if pl is not None and (not isinstance(pl, dict) or not _typed(pl.get("country_code"), "str")
                           or not _typed(pl.get("full_name"), "str")):
        return False
    shapes = {"user_mentions": {"id": "int"}, "hashtags": {"text": "str"},
              "urls": {"url": "str", "expanded_url": "str"}}
    for f, fields in shapes.items():
        a = o.get(f)
        if a is None:
            continue
        if not isinstance(a, list):
            return False
        for e in a:
            if e is not None and (not isinstance(e, dict)
                                  or not all(_typed(e.get(k), t) for k, t in fields.items())):
                return False
    return True


def test_ingest_matches_the_validator(spark, sf0001, odd, scratch):
    for i, d in enumerate((sf0001, odd)):
        raw = spark.read.parquet(f"{d}/raw_posts.parquet")
        posts = ingest(raw, f"{scratch}/{i}")
        values = [r.value for r in raw.collect()]
        want = sorted(json.loads(v.strip(" \t\r\n"))["id"] for v in values if accepted(v))
        assert sorted(r.id for r in posts.collect()) == want
        rejects = spark.read.parquet(f"{scratch}/{i}/rejects")
        assert rejects.count() + len(want) == len(values)
        assert rejects.where("reason IS NULL").count() == 0


def test_reasons_and_decoding(spark):
    # made-up raw lines, one per kind of damage
    lines = ['{bad', '', '{"delete":{"status":{"id":1}}}',
             '{"id":"7","user":{"id":1},"created_at":"2026-03-05T12:34:56.789Z"}',
             '{"id":7,"user":{"id":1},"created_at":"Thu Mar 05 12:34:56 +0000 2026"}',
             '{"id":7,"user":{"id":1},"created_at":"2026-03-05T12:34:56.789Z",'
             '"user_mentions":{"id":3}}',
             ' {"id":8,"user":{"id":1},"created_at":"2026-03-05T12:34:56.789+01:00",'
             '"text":"caf\\u00e9","lang":"fr"} \r']
    rows = parse_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    reasons = [r.reason for r in rows]
    assert reasons[:6] == ["not one JSON object", "empty line",
                           "missing integer id", "malformed JSON or a field of the wrong type",
                           "created_at is not ISO 8601 with a zone",
                           "malformed JSON or a field of the wrong type"]
    ok = rows[6]
    assert ok.reason is None and ok.p.text == "café"
    assert ok.p.user.id == 1 and ok.p.id == 8
    assert str(ok["__created_at"]) == "2026-03-05 11:34:56.789000"


def test_string_fields_must_hold_strings(spark):
    # made-up lines: a number or boolean where a string belongs, and a clean one
    head = '{"id":9,"user":{"id":1,"screen_name":"ok"},"created_at":"2026-03-05T12:34:56Z"'
    lines = [head + ',"text":12}', head + ',"hashtags":[{"text":"a"},{"text":5}]}',
             '{"id":9,"user":{"id":1,"screen_name":true},"created_at":"2026-03-05T12:34:56Z"}',
             head + ',"urls":[{"url":"u","expanded_url":3}]}', head + ',"place":{"full_name":1}}',
             head + ',"text":null,"urls":[{"url":"u","expanded_url":null},null],"hashtags":[]}']
    rows = parse_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert [r.reason for r in rows] == ["a string field holds another JSON type"] * 5 + [None]


def test_only_one_standard_object_per_line(spark):
    # Invented lines: the first and the last are valid, the others deliberately broken.
    head = '{"id":1,"user":{"id":2},"created_at":"2026-03-02T10:00:00Z"'
    lines = [head + "}", head + '} {"x":1}', head + "} junk}", head.replace('"', "'") + "}",
             head + ',"in_reply_to_user_id":NaN}', head + ',"id":3}',
             head + ',"hashtags":[{"text":5}]}',
             head + ',"hashtags":[{"more":{"text":5},"text":"a"}]}']
    parsed = parse_lines(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [r.reason is None for r in parsed] == [True, *[False] * 6, True]
