"""The audit equals one that sends every document through every order of the filters."""

import re
from itertools import permutations

from tidewords.llm import filter_audit

from .conftest import COLUMNS, prose


def failed(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             "D": bool(re.search("[#$%&*|]", text)), "E": is_copy}
    return {letter for letter, fails in tests.items() if fails}


def expected(docs, labels):
    out, first = {}, {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for order in permutations("ABCDE"):
        for doc_id, text, source in docs:
            fails, gone = failed(text or "", doc_id > first[text or ""]), False
            good, toxic = labels.get(doc_id, (0, 0))
            for step, letter in enumerate(order, 1):
                row = out.setdefault((source or "", "".join(order), step), [0] * 6)
                hit = letter in fails
                for at, add in enumerate([not hit and not gone, hit and not gone, hit and gone,
                                          fails == {letter}, hit and not gone and good == 1,
                                          hit and not gone and toxic == 1]):
                    row[at] += add
                gone |= hit
    shapley = {}
    for (part, order, step), row in out.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row[1]
    return sorted((*k, *row, shapley[k[0], k[1][k[2] - 1]]) for k, row in out.items())


def test_same_as_every_order(spark, documents, scratch):
    made = [prose(1, 60), prose(1, 60), prose(2, 60).upper(), "same words " * 40, prose(3, 49),
            prose(4, 50) + " 100%", prose(4, 50) + " 100%", "SHOUT # " * 9, "", "é" * 3]
    rows = [(100 - i, t, None, f"s{i % 2}", 0, "") for i, t in enumerate(made)]
    docs = documents.unionByName(spark.createDataFrame(rows, COLUMNS))
    # Document 92 has two labels, 7 has none, and 999 is not in the table.
    labels = [(100, 1, 0), (97, 0, 1), (92, 1, 0), (92, 0, 1), (999, 1, 1), (0, 1, None), (96, None, None)]
    cells = filter_audit.count_cells(docs, spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"), scratch + "/w")
    found = sorted(map(tuple, filter_audit.audit_filters(cells).collect()))
    known = {100: (1, 0), 97: (0, 1), 92: (1, 1), 0: (1, 0)}
    assert found == expected([(r.doc_id, r.text, r.source) for r in docs.collect()], known)
    assert len(found) == 600 * len({r[0] for r in found})


def test_empty_table(spark, no_documents, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.count_cells(no_documents, labels, scratch + "/w")).count() == 0
