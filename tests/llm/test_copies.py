"""Groups of equal texts are the same as a dictionary of whole texts gives."""

import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewords.llm import copies

from .conftest import COLUMNS, prose


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


@pytest.mark.parametrize("weak", [False, True])
def test_same_as_whole_texts(spark, documents, scratch, weak):
    # A hash that is nearly always equal puts different texts together.
    key = (lambda text: F.length(text) % 3) if weak else copies.content_hash
    odd = [(50, "a b"), (51, "a b"), (52, " a b"), (53, "a \n\tb"), (54, "a b "), (55, "A b")]
    made = [(i, prose(i % 7, 30)) for i in range(100, 160)]
    docs = documents.unionByName(spark.createDataFrame(
        [(i, t, None, None, 0, "") for i, t in odd + made], COLUMNS))
    found = copies.group_copies(docs, scratch + "/w", key).collect()
    assert sorted(map(tuple, found)) == expected([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_many_groups_are_not_broadcast(spark, scratch, monkeypatch, few):
    monkeypatch.setattr(copies.broadcast_if_small, "__defaults__", (few,))
    docs = spark.createDataFrame([(i, f"text {i % 5}") for i in range(20)], "doc_id long, text string")
    assert sorted(tuple(r)[:3] for r in copies.group_copies(docs, scratch + "/w").collect()) == [
        (i, i % 5, 4) for i in range(20)]


def test_rows_without_id_and_empty_table(spark, no_documents, scratch):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (3, "b")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.kept) for r in copies.group_copies(docs, scratch + "/a").collect()}
    assert found == {(None, None, True), (None, 3, False), (3, 3, True)}
    assert copies.group_copies(no_documents, scratch + "/b").count() == 0


def test_job_equals_its_sql(spark, odd):
    rows = duckdb.sql(copies.KEEP_FIRST_COPIES_SQL.replace("documents", f"'{odd}/documents.parquet'"))
    assert sorted(map(tuple, copies.keep_first_copies(spark, odd).collect())) == sorted(rows.fetchall())
