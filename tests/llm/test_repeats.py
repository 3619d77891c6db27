"""Removed bytes equal those found by looking at every 100-byte string in order."""

import pytest

from tidewords.llm import repeats

from .conftest import COLUMNS, prose


def expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("many", [repeats.MANY_STRETCHES, 1])
def test_same_as_brute_force(spark, documents, scratch, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_STRETCHES", many)
    shared = prose(9, 30)
    rows = [(r.doc_id, r.text) for r in documents.distinct().collect()]
    rows += [(20, "ab" * 200), (21, shared + " " + prose(10, 20)), (22, prose(11, 20) + shared),
             (23, "\0" * 150), (24, shared[:99]), (25, "é" * 130)]
    docs = spark.createDataFrame([(*r, None, None, 0, "") for r in rows], COLUMNS)
    found = repeats.remove_repeats(docs.repartition(4), scratch + "/w").collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected(rows)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)


def test_levels_stay_few_and_find_all():
    import numpy as np

    family, texts = repeats.SuffixFamily(), [prose(i, 60).encode() for i in range(30)]
    for text in [*texts, texts[3]]:
        data = np.frombuffer(text, "uint8")
        known = family.add(data, np.arange(len(data) - 99))
    assert known.all() and len(family.levels) <= 7


def test_empty_table_and_repeated_rows(documents, no_documents, scratch):
    assert repeats.remove_repeats(no_documents, scratch + "/a").count() == 0
    assert repeats.remove_repeats(documents, scratch + "/b").count() == documents.count()
