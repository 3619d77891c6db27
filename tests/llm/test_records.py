"""Archives, pseudonyms, mixing and neighbours: exact round trips and brute force."""

import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidewords.llm import mixing, neighbours, pseudonyms, warc

from ..test_plans import _plan
from .conftest import COLUMNS


def test_archives_round_trip(spark, scratch):
    big = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40 + "é"
    payloads = [big, big, "x" * 999, "x" * 999, None, "", big + "!", "y" * 1000, "y" * 1000]
    rows = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i}\r\nx", p) for i, p in
                                  enumerate(payloads)], "capture_id long, uri string, html string")
    captures = warc.with_revisits(rows.withColumn("payload", F.coalesce(
        "html", F.lit("")).cast("binary")))
    warc.write_archives(captures, scratch + "/w")
    found = {r.capture: r for r in warc.assemble(warc.read_records(spark, scratch + "/w")).collect()}
    assert len(found) == len(payloads)
    for i, payload in enumerate(payloads):
        data, r = (payload or "").encode(), found[f"urn:capture:{i}"]
        assert r.content.payload_digest == hashlib.sha1(data).hexdigest()
        assert r.content.payload_bytes == len(data) and r.request and r.metadata
        if i in (0, 7):
            assert r.content.record_type == "revisit"
            assert r.content.refers_to == f"urn:capture:{i + 1}"
        else:
            assert r.content.record_type == "response" and bytes(r.content.payload) == data


def test_pseudonyms_keep_format_and_links(spark, documents, no_documents):
    # Invented numbers and addresses in valid formats.
    texts = ["card 4539 5787 6362 1486, 4539578763621486", "4539578763621487", "on 2024-02-29",
             "on 29.02.2024 or 30.02.2024", "+1 (017) 555-7713", "10.0.0.300 10.0.0.30",
             "a.b@mail.example.com", None, "plain 12 text"]
    docs = spark.createDataFrame([(i, t, None, None, 0, "") for i, t in enumerate(texts)], COLUMNS)
    new = [r.text for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    spaced, plain = new[0].removeprefix("card ").split(", ")
    assert spaced.replace(" ", "") == plain != "4539578763621486"
    assert spark.range(1).select(pseudonyms.check_sum(F.lit(plain)) % 10).first()[0] == 0
    assert new[1] == texts[1] and new[7] is None and new[8] == texts[8]
    year, month, day = new[2].removeprefix("on ").split("-")
    assert new[3] == f"on {day}.{month}.{year} or 30.02.2024"
    assert new[5].startswith("10.0.0.300 ") and new[5] != texts[5]
    assert new[6].endswith("@mail.example.com") and new[6] != texts[6]
    assert pseudonyms.pseudonymize(documents, "key").columns == [*documents.columns, "n_replaced"]
    assert pseudonyms.pseudonymize(no_documents, "key").count() == 0


def test_network_is_a_permutation(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert digits.select(pseudonyms.permute(F.col("d"), 10, "k").alias("p")).distinct().count() == 1000
    numbers = spark.range(777).select(mixing.shuffled(F.col("id"), F.lit(777), F.lit(1)).alias("p"))
    assert {r.p for r in numbers.collect()} == set(range(777))


def test_mix_meets_targets(spark, documents, no_documents, scratch):
    sizes = {"a": 100_000, "b": 50_000, None: 20_000, "c": 90_000}
    rows = [(s, n // 10) for s, n in sizes.items() for _ in range(10)]
    targets = mixing.source_targets(spark.createDataFrame(rows, "source string, size long"))
    found = {r.source: r.target for r in targets.collect()}
    # 390,000 words by weights 3, 1, 2, 3. The null source is full at 40,000; the others
    # share the remaining 350,000 as 3 to 1 to 2.
    assert {s: round(t) for s, t in found.items()} == {
        "a": 175_000, "b": 58_333, "c": 116_667, None: 40_000}
    _, parts = mixing.fill_shards(documents.distinct(), scratch + "/a")
    assert parts.where("turn > 1").count() == 0
    mixed = mixing.mix(documents.distinct(), scratch + "/b")
    want = parts.agg(F.sum("words")).first()[0]
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == want
    assert mixed.columns == [*documents.columns, "shard"]
    assert mixing.mix(no_documents, scratch + "/c").count() == 0


def test_shards_take_the_blocks_of_their_slots(spark, scratch, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 100)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 16)
    monkeypatch.setattr(mixing, "_RUN_SLOTS", 10)
    sizes = {i: 1 + i * 37 % 400 for i in range(90)}
    docs = spark.createDataFrame(
        [(i, "\n ".join(f"{i}.{n}" for n in range(size)), "abc"[i % 3], 0) for i, size in sizes.items()],
        "doc_id long, text string, source string, n_chars long")
    _, targets = mixing.size_documents(docs, f"{scratch}/a")
    goal = {r.number: r for r in targets.collect()}
    drawn, found, words = Counter(), Counter(), Counter()
    for r in mixing.draw_slots(targets).collect():
        source = goal[r.number]
        blocks = -(-source.source_size // 100)
        whole = source.source_size // blocks + (r.block < source.source_size % blocks)
        drawn[r.number, r.shard] += min(whole, r.most or whole)
    for r in mixing.mix(docs, f"{scratch}/b").collect():
        own = [int(w.split(".")[1]) for w in r.text.split()]
        assert own == sorted(set(own)) and {w.split(".")[0] for w in r.text.split()} == {str(r.doc_id)}
        found["abc".index(r.source), r.shard] += len(own)
        words.update(r.text.split())
    assert found == drawn and len({shard for _, shard in found}) > 5
    for number, source in goal.items():
        taken = [n for w, n in words.items() if int(w.split(".")[0]) % 3 == number]
        # Blocks of a source differ by a word.
        assert abs(sum(taken) - source.target) < 0.002 * source.target and max(taken) <= 2
        # No word comes twice before all have come once.
        assert max(taken) == 1 or len(taken) == source.source_size


def test_small_sources_meet_their_targets(spark, scratch):
    docs = spark.createDataFrame([(i, "word " * 80, source, 0, 7) for i, source in enumerate("abc")],
                                 "doc_id long, text string, source string, n_chars long, shard int")
    taken = mixing.mix(docs, scratch + "/a", None)
    assert taken.columns == docs.columns and {r.shard for r in taken.collect()} == {7}
    found = Counter()
    for r in taken.collect():
        found[r.source] += len(r.text.split())
    assert found == {"a": 160, "b": 67, "c": 133}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4),
           (904, [1.0]), (300, vectors[300])]
    table = spark.createDataFrame([*vectors.items(), *odd], "id long, vector array<float>")
    asked = table.where("id % 20 = 0 or id > 900")
    got = {}
    for r in neighbours.search(table, asked, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    exact = {i: np.array(v, "float32").astype(float) for i, v in vectors.items()}
    for query in range(0, 340, 20):
        order = sorted((i for i in exact if i != query), key=lambda i: (-(exact[i] @ exact[query]), i))
        assert got[query] == order[:20]
    assert set(got) == set(range(0, 340, 20))
    # The usual length is that of the vectors searched, whatever most queries have.
    short = spark.createDataFrame([(i, [1.0] * 4) for i in (901, 902)], "id long, vector array<float>")
    few = neighbours.search(table, short.unionByName(table.where("id = 20")), 2).collect()
    assert [r.id for r in sorted(few, key=lambda r: r.rank)] == got[20][:2]
    assert neighbours.search(table.limit(0), asked, 20).count() == 0


def test_neighbours_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 2000)
    monkeypatch.setattr(neighbours, "LEAST_RERANKED", 100)
    monkeypatch.setattr(neighbours, "PART_QUERIES", 100)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 8000)] + rng.normal(size=(8000, 24)) * 0.7
    # Equal vectors have equal scores wherever they lie.
    vectors[7000:7400] = vectors[:400]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    got = {}
    for r in neighbours.search(table, table.where("id % 40 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.id))
    found = 0
    for query, rows in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        found += len({i for _, i in rows} & set(np.argsort(-scores)[:20].tolist()))
        assert rows == sorted(rows) and len(rows) == 20
    assert len(got) == 200 and found >= 0.9 * 20 * 200


def test_exact_scores_are_left_to_vectors_that_can_be_among_the_best():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 16))
    vectors[1000:1100] = vectors[3]
    index = neighbours.Index(vectors, vectors[:64], np.linalg.norm(vectors, axis=1).max())
    near = rng.permutation(4000)[:2000]
    for query in vectors[:50]:
        scores = (vectors[near] * query).sum(axis=1)
        kept = index.promising(query, near, 20)
        assert set(near[scores >= np.sort(scores)[-20]]) <= set(kept) and len(kept) < 200
    assert sorted(index.promising(vectors[0], near[:5], 20)) == sorted(near[:5])


def test_vectors_are_checked_once_for_all_steps(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), (None, [1.0, 1.0]),
                                   (3, None)], "id long, vector array<float>")
    found = neighbours.search(table, table.where("id = 2"), 5)
    assert "min(vector" not in _plan(found)
    assert [(r.query_id, r.rank, r.id, r.score) for r in found.collect()] == [(2, 1, 1, 1.0)]
