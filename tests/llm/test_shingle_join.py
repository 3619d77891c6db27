"""Groups equal those from comparing every pair of documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewords.llm import shingle_join

from .conftest import COLUMNS, prose


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("combined", [shingle_join.COMBINED_SHARE, 0.0005])
def test_same_as_all_pairs(spark, documents, scratch, monkeypatch, combined):
    monkeypatch.setattr(shingle_join, "COMBINED_SHARE", combined)
    rows = [(r.doc_id, r.text) for r in documents.distinct().collect()]
    rng, line = random.Random(5), prose(40, 12)
    for i in range(100, 220):
        # Chains of edits: near ones are linked, the ends of a chain are not.
        words = (prose(i // 40, 60) + " " + line).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = "edit" + str(rng.randrange(3))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(*r, None, None, 0, "") for r in rows], COLUMNS).coalesce(2)
    found = shingle_join.near_duplicates(docs, scratch + "/w").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)


def test_empty_table_and_repeated_rows(documents, no_documents, scratch):
    assert shingle_join.near_duplicates(no_documents, scratch + "/a").count() == 0
    found = {tuple(r) for r in shingle_join.near_duplicates(documents, scratch + "/b").collect()}
    assert len(found) == documents.distinct().count()


def test_wide_parity_bits_pass_similar_sets_of_any_size(spark):
    rng, rows = np.random.default_rng(5), []
    for size, added, shared in [(1900, 300, 1), (2040, 20, 1), (4000, 400, 1), (5000, 0, 1),
                                (9000, 1000, 1), (9000, 9000, 0), (5000, 5000, 0)]:
        one = rng.integers(0, 2**63, size, "uint64")
        other = np.concatenate([one[:size * shared], rng.integers(0, 2**63, added, "uint64")])
        rows.append((bool(shared), len(one) + len(other), shingle_join.wide_bits(one).tolist(),
                     shingle_join.wide_bits(other).tolist()))
    found = spark.createDataFrame(
        rows, "similar boolean, both long, one array<long>, other array<long>").select(
        "similar", shingle_join.wide_allows(F.col("one"), F.col("other"), F.col("both")).alias("ok"))
    assert all(r.similar == r.ok for r in found.collect())
