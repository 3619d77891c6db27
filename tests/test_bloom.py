"""Bloom filter: no false negatives, merging, sizing, storage."""

from __future__ import annotations

import math

import pytest

from tidewords.operators import bloom
from tidewords.operators.bloom import BloomParams


def _keys(spark, words):
    return spark.createDataFrame([(w,) for w in words], "key string")


def test_no_false_negatives_and_repeats_add_nothing(spark):
    words = ["the", "The", "", " of", "und", "für", "the"]
    params = BloomParams(bits=1000, hashes=4)
    f = bloom.build(_keys(spark, words), "key", params)
    present = {r.key: r.present for r in bloom.membership(
        f, _keys(spark, sorted(set(words))), "key").collect()}
    assert all(present.values())
    once = bloom.build(_keys(spark, sorted(set(words))), "key", params)
    assert sorted(once.words.collect()) == sorted(f.words.collect())


def test_contains_answers_every_request_row(spark):
    f = bloom.build(_keys(spark, ["a"]), "key", BloomParams(bits=64, hashes=3))
    req = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "request_id long, key string")
    rows = sorted(bloom.contains(f, req, "key").collect())
    assert [(r.request_id, r.present) for r in rows] == [(1, True), (2, True)]


def test_merge_equals_one_filter_over_both_sets(spark):
    params = BloomParams(bits=4096, hashes=5)
    a = bloom.build(_keys(spark, [f"x{i}" for i in range(50)]), "key", params)
    b = bloom.build(_keys(spark, [f"x{i}" for i in range(30, 90)]), "key", params)
    whole = bloom.build(_keys(spark, [f"x{i}" for i in range(90)]), "key", params)
    assert sorted(bloom.merge([a, b]).words.collect()) == sorted(whole.words.collect())


def test_merge_rejects_other_shapes_and_nothing(spark):
    a = bloom.build(_keys(spark, ["x"]), "key", BloomParams(bits=64, hashes=3))
    for other in (BloomParams(bits=128, hashes=3), BloomParams(bits=64, hashes=4),
                  BloomParams(bits=64, hashes=3, seed=1)):
        with pytest.raises(ValueError):
            bloom.merge([a, bloom.build(_keys(spark, ["x"]), "key", other)])
    with pytest.raises(ValueError):
        bloom.merge([])


def test_sizing_from_a_rate():
    p = BloomParams.for_rate(10000, 0.0001)
    assert p.bits == math.ceil(-10000 * math.log(0.0001) / math.log(2) ** 2)
    assert p.hashes == 13


def test_summary_of_the_stop_shape(spark):
    f = bloom.build(_keys(spark, ["a", "b"]), "key", BloomParams(bits=150080, hashes=10))
    row = bloom.summary(f, 10000).first()
    assert row.bits == 150080 and row.hashes == 10
    assert row.set_bits + row.unset_bits == 150080 and 1 <= row.set_bits <= 20
    assert abs(row.expected_fpp - 0.000744) < 1e-5


def test_save_then_load_and_missing_parameters(spark, scratch):
    f = bloom.build(_keys(spark, ["a", "b"]), "key", BloomParams(bits=500, hashes=3))
    bloom.save(f, f"{scratch}/f")
    loaded = bloom.load(spark, f"{scratch}/f")
    assert loaded.params == f.params
    assert sorted(loaded.words.collect()) == sorted(f.words.collect())
    f.words.write.parquet(f"{scratch}/g/words")
    with pytest.raises(FileNotFoundError):
        bloom.load(spark, f"{scratch}/g")


def test_word_layout(spark):
    f = bloom.build(_keys(spark, ["k"]), "key", BloomParams(bits=10 ** 6, hashes=6))
    for r in f.words.collect():
        assert 0 <= r.word_idx < (10 ** 6 + 31) // 32 and 0 < r.bits < 2 ** 32


def test_filter_jobs_keep_their_laws(spark, sf0001, odd):
    from tidewords.plans import filters

    for d in (sf0001, odd):
        rows = filters.seen_post_targets(spark, d).collect()
        assert rows and all(r.probably_seen for r in rows if r.seen)
        stop = {r.term for r in spark.read.parquet(f"{d}/stop_words.parquet").collect()}
        answers = filters.bloom_contains(spark, d).collect()
        assert all(r.present for r in answers if r.key in stop)
        summary = filters.bloom_summary(spark, d).first()
        assert summary.set_bits <= 10 * len(stop) and summary.bits == 150080
