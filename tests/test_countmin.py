"""Count-Min sketch: bounds, laws, merging, storage and bad input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewords.functions import hashing
from tidewords.operators import countmin
from tidewords.operators.countmin import SketchParams


def _keys(spark, words):
    return spark.createDataFrame([(w,) for w in words], "key string")


def test_estimates_never_undercount_and_rows_sum_to_total(spark):
    words = ["love"] * 5 + ["hate"] * 2 + ["rain"] * 2 + ["spark"] * 2 + ["hat!", "live"]
    sketch = countmin.build(_keys(spark, words), "key", SketchParams(depth=4, width=3))
    est = {r.key: r.estimate for r in countmin.estimate(
        sketch, _keys(spark, sorted(set(words))), "key").collect()}
    for w in set(words):
        assert est[w] >= words.count(w)
    sums = sketch.cells.groupBy("hash_row").agg(F.sum("cnt").alias("s")).collect()
    assert {r.s for r in sums} == {len(words)}


def test_width_one_estimates_the_total(spark):
    words = ["a", "b", "b", "c"]
    sketch = countmin.build(_keys(spark, words), "key", SketchParams(depth=3, width=1))
    got = countmin.estimate(sketch, _keys(spark, ["a", "zzz"]), "key").collect()
    assert {r.estimate for r in got} == {4}


def test_lookup_in_an_empty_sketch_is_zero_and_repeats_answer_twice(spark):
    empty = countmin.build(_keys(spark, []), "key")
    requests = spark.createDataFrame([(1, "x"), (2, "x"), (3, None)], "request_id long, key string")
    rows = sorted(countmin.lookup(empty, requests, "key").collect())
    assert [(r.request_id, r.estimate) for r in rows] == [(1, 0), (2, 0)]


def test_negative_weight_fails_even_when_the_sum_is_positive(spark):
    df = spark.createDataFrame([("k", 5), ("k", -1)], "key string, w long")
    with pytest.raises(Exception, match="negative"):
        countmin.build(df, "key", weight_col="w").cells.collect()


def test_merged_halves_equal_the_whole(spark):
    words = [f"w{i % 37}" for i in range(500)]
    whole = countmin.build(_keys(spark, words), "key")
    a = countmin.build(_keys(spark, words[:200]), "key")
    b = countmin.build(_keys(spark, words[200:]), "key")
    merged = countmin.merge([b, a])
    assert sorted(merged.cells.collect()) == sorted(whole.cells.collect())


def test_merge_rejects_other_shapes_and_nothing(spark):
    a = countmin.build(_keys(spark, ["x"]), "key", SketchParams(depth=2, width=5))
    for other in (SketchParams(depth=3, width=5), SketchParams(depth=2, width=6),
                  SketchParams(depth=2, width=5, seed=11),
                  SketchParams(depth=2, width=5, hash_family=hashing.XXHASH64)):
        with pytest.raises(ValueError):
            countmin.merge([a, countmin.build(_keys(spark, ["x"]), "key", other)])
    with pytest.raises(ValueError):
        countmin.merge([])


def test_save_then_load_changes_nothing(spark, scratch):
    params = SketchParams(depth=5, width=50, seed=3)
    sketch = countmin.build(_keys(spark, ["a", "b", "a"]), "key", params)
    countmin.save(sketch, f"{scratch}/s")
    loaded = countmin.load(spark, f"{scratch}/s")
    assert loaded.params == params
    assert sorted(loaded.cells.collect()) == sorted(sketch.cells.collect())


def test_load_without_parameter_row_fails(spark, scratch):
    sketch = countmin.build(_keys(spark, ["a"]), "key")
    sketch.cells.write.parquet(f"{scratch}/only/cells")
    with pytest.raises(FileNotFoundError):
        countmin.load(spark, f"{scratch}/only")


def test_shape_from_accuracy():
    p = SketchParams.from_accuracy(0.001, 0.999)
    assert (p.width, p.depth) == (2000, 10)
    assert SketchParams.from_accuracy(0.02, 1 - 2 ** -20).depth == 20


def test_bucket_matches_the_stated_hash(spark):
    import hashlib

    d = hashlib.md5(b"10:love").hexdigest()
    h1, h2 = int(d[:8], 16), int(d[8:16], 16)
    want = sorted((i, ((h1 + i * h2) % 2147483647) % 100) for i in range(20))
    rows = countmin.bucket_rows(_keys(spark, ["love"]), "key", SketchParams()).collect()
    assert sorted((r.hash_row, r.bucket) for r in rows) == want


def test_long_keys_hash_as_decimal(spark):
    longs = spark.createDataFrame([(42,)], "key long")
    strings = _keys(spark, ["42"])
    a = countmin.build(longs, "key", SketchParams(key_type=hashing.LONG_KEY))
    b = countmin.build(strings, "key")
    assert sorted(a.cells.collect()) == sorted(b.cells.collect())


def test_table_merge_checks_every_parameter_row(spark):
    cells = spark.createDataFrame([(0, 1, 2, "d1"), (0, 1, 3, "d2"), (1, 0, 5, "d2")],
                                  "hash_row int, bucket int, cnt long, day string")
    ok = spark.createDataFrame([("d1", 2, 5, 10, "md5_double", "string"),
                                ("d2", 2, 5, 10, "md5_double", "string")],
                               "day string, depth int, width int, seed int, "
                               "hash_family string, key_type string")
    merged = countmin.merge_table(cells, ok)
    assert sorted((r.hash_row, r.bucket, r.cnt) for r in merged.cells.collect()) == [
        (0, 1, 5), (1, 0, 5)]
    bad = ok.union(spark.createDataFrame([("d3", 2, 6, 10, "md5_double", "string")], ok.schema))
    with pytest.raises(ValueError):
        countmin.merge_table(cells, bad)
    with pytest.raises(ValueError):
        countmin.merge_table(cells, ok.limit(0))
