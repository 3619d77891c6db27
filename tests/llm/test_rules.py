"""Url rules, quality rules and toxicity on small tables with known answers."""

import numpy as np
from pyspark.sql import functions as F

from tidewords.llm import quality, toxicity, url_rules

from .conftest import COLUMNS, prose


def test_longest_rule_wins_across_ranges(spark):
    urls = ["http://Example.ORG/es/1", "https://a.example.org/en/15?x", "http://org/", "http://borg/",
            "http://x.com/fr/", "http://x.com/de/#a", "http://x.com", "no scheme", None,
            "http://notexample.org/es/", "http://example.org"] * 30
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    rows = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    want = [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
            (None, "allow"), ("com/fr/", "allow"), ("com/de/", "block"), (None, "allow"),
            (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "allow")] * 30
    for ranges in (1, 7):
        found = url_rules.judge(rows, rules, ranges).orderBy("id").collect()
        assert [(r.rule, r.verdict) for r in found] == want
    assert url_rules.judge(rows.limit(0), rules, 3).count() == 0


def test_text_counts():
    assert quality.text_counts("a b c a b c d\n \nx y #\nx y #") == (11, 15, 2, 1, 6)
    assert quality.text_counts("") == (0, 0, 0, 0, 0)


def test_outliers_of_a_source_go(spark, documents, no_documents, scratch):
    rows = [(i, prose(i, 200), "en", "s", 0, "") for i in range(60)]
    rows += [(100, " ".join(w + "###" for w in prose(100, 200).split()), "en", "s", 0, ""),
             (101, "again and again " * 60, "en", "s", 0, "")]
    found = quality.judge(spark.createDataFrame(rows, COLUMNS), scratch + "/a").collect()
    assert {r.doc_id for r in found if not r.kept} == {100, 101}
    assert quality.judge(documents, scratch + "/b").where("kept is null").count() == 0
    assert quality.judge(no_documents, scratch + "/c").count() == 0


def test_misspelt_insults_are_found(spark, documents):
    rng = np.random.default_rng(0)
    texts, toxic = [], []
    for i in range(800):
        words = prose(i, 40).split()
        if i % 2:
            words[rng.integers(40)] = ["wretchedfool", "stinkingrat"][i // 2 % 2]
        texts.append(" ".join(words).encode())
        toxic.append(i % 2)
    model = toxicity.train(texts, np.array(toxic))
    new = [(1, prose(900, 40) + " wretchedfoool stinkinggrat"),
           (2, "stinkingratt wretchedfol " + prose(901, 400)),
           (3, prose(902, 40)), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, None, None, 0, "") for r in new], COLUMNS)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert min(scores[1], scores[2]) > 0.5 > max(scores[3], scores[4], scores[5])
    assert toxicity.score(documents, toxicity.train([], np.array([], "int64"))).count() == 12


def test_one_very_long_text_does_not_empty_the_training_sample(spark):
    ids = spark.range(200).where(~toxicity.held_out(F.col("id"))).orderBy(F.xxhash64("id"))
    first = ids.first().id
    labels = ids.select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    docs = labels.select("doc_id", F.when(F.col("doc_id") == first, F.repeat(
        F.lit("long "), 3_500_000)).when(F.col("toxic") == 1, "you wretchedfool").otherwise(
            "you are kind").alias("text"))
    assert toxicity.fit(docs, labels).bucket_margins().any()


def test_toxic_words_count_with_few_labels():
    texts = [(prose(i, 40) + " wretchedfool" * (i < 12)).encode() for i in range(200)]
    model = toxicity.train(texts, (np.arange(200) < 40).astype("int64"))
    assert model.bucket_margins()[toxicity.subwords(b"wretchedfool")[0]] > 0
