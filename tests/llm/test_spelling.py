"""Words, near words and forms equal those from comparing every pair of words."""

import random
import re
import zlib
from collections import Counter

from tidewords.llm import spelling

from .conftest import COLUMNS, prose


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] or len(a) == len(b) and a[at + 1:] == b[at + 1:])


def expected_words(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            at = mark % len(run)
            counts[run[:at] + run[at + 1:] if mark % 31 == 0 else run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def expected_groups(counts):
    around = {w: [o for o in counts if near(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in around.items() if o}
    forms = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(around[word]), counts.get(form)))
    return rows


def test_words_of_whole_texts(spark, documents):
    texts = ["ÉCOLEs écoless ×bcdefgh", "Straßenbahn İstanbul cafė-terrasse", "x" * 40 + "\U0001f600" + "abcdefg"]
    rows = [(100 + i, t, None, None, 0, "") for i in range(60) for t in texts]
    docs = documents.unionByName(spark.createDataFrame(rows, COLUMNS))
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == expected_words([(r.doc_id, r.text) for r in docs.collect()])


def test_groups_same_as_all_pairs(spark, scratch):
    rng = random.Random(7)
    # Few letters and repeated ones: many words are near, and often in several ways.
    counts = {"".join(rng.choices("abé", k=rng.randint(7, 9))): rng.choice([2, 5, 30, 400]) for _ in range(400)}
    counts |= {w: 2 for w in prose(3, 200).split() if len(w) >= 7}
    # A chain of forms longer than one turn follows.
    counts |= {"zzzzzzz" + "y" * i: 2 * 10 ** i for i in range(8)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.group_spellings(words, scratch + "/w").collect()} == expected_groups(counts)


def test_empty_table(no_documents, scratch):
    assert spelling.group_spellings(spelling.count_words(no_documents), scratch + "/w").count() == 0
