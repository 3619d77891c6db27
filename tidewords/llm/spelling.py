"""Groups the spelling variants of words under their most common form.

Comparing every word with every other is out of the question. Instead, letters are hashed to
a few symbols. Words that differ in one letter then have reduced words that differ in one
symbol at most, and a reduced word has few enough neighbours to list them all: every
symbol removed, replaced or inserted. The lists meet the vocabulary of reduced words in a
join, and the original words decide.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.session import new_workspace, table_path

MIN_LETTERS = 7
MIN_COUNT = 2
# A form has at least so many times the occurrences of its variants.
FORM_RATIO = 10
# One in so many pairs of document and word loses a letter.
DAMAGED = 31
SYMBOLS = 8
# Keys of reduced words are looked up in a table of two to the power of so many bits.
KEY_BITS = 27
_HELD_WORDS = 500_000
_TASK_WORDS = 50_000
# An odd number and its inverse modulo 2 ** 64.
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` of words with enough letters and occurrences, over all whole texts.

    Words are runs of Latin letters, of which only A to Z are lower-cased. One in
    ``DAMAGED`` pairs of document and word is changed: it loses one letter, both chosen by
    checksum, so that variants are there to be found. Null texts have no words.
    """
    # In Latin-1 a letter is one byte, and any character beyond it a question mark.
    runs = re.compile(rb"[a-z\xc0-\xff]{%d,}" % MIN_LETTERS)

    def batch(counts: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(
            list(counts.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                start = zlib.crc32(f"{doc_id}:".encode())
                for word in runs.findall((text.as_py() or "").encode("latin-1", "replace").lower()):
                    mark = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                    if mark % DAMAGED == 0:
                        at = mark % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < MIN_LETTERS:
                            continue
                    counts[word] += 1
                if len(counts) > _HELD_WORDS:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def reduced_keys(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of reduced words, and of all reduced words within one edit of each.

    ``letters`` has a row of code points for each word, all of one length. A key is a
    polynomial in the symbols, so removing, replacing or inserting one is an addition.
    """
    symbols = letters % SYMBOLS + np.uint64(1)
    size = letters.shape[1]
    powers = _BASE ** np.arange(size + 1, dtype="uint64")
    starts = np.zeros((len(letters), size + 1), "uint64")
    np.cumsum(symbols * powers[:size], axis=1, out=starts[:, 1:])
    whole, new = starts[:, -1:], np.arange(1, SYMBOLS + 1, dtype="uint64")
    removed = starts[:, :-1] + (whole - starts[:, 1:]) * _INVERSE
    replaced = (whole - symbols * powers[:size])[:, :, None] + (powers[:size, None] * new)
    inserted = (starts + (whole - starts) * _BASE)[:, :, None] + (powers[:, None] * new)
    near = [removed, *(m.reshape(len(letters), -1) for m in (replaced, inserted))]
    return _mixed(whole[:, 0]), _mixed(np.concatenate(near, axis=1))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points of the words of each length."""
    texts = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.fromiter(map(len, texts), "int64", len(texts))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        joined = np.frombuffer(b"".join([texts[i] for i in at]), "uint8")
        yield at, joined.reshape(-1, length).astype("uint64")


def with_key(words: DataFrame) -> DataFrame:
    """``word, n`` with the ``key`` of the reduced word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = np.zeros(len(b), "uint64")
            for at, letters in _by_length(b["word"]):
                keys[at] = reduced_keys(letters)[0]
            yield b.append_column("key", pa.array(keys.view("int64")))

    return words.mapInArrow(run, "word string, n long, key long")


def known_keys(words: DataFrame) -> np.ndarray:
    """A bit for each of ``2 ** KEY_BITS`` classes of keys, set if some word has one. Its
    size is the same for any vocabulary."""
    place = F.shiftrightunsigned("key", 64 - KEY_BITS)
    cells = words.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - KEY_BITS}) & 63 as int))")).alias("bits")).toPandas()
    known = np.zeros(1 << KEY_BITS - 6, "int64")
    known[cells["cell"].to_numpy("int64")] = cells["bits"].to_numpy("int64")
    return known.view("uint64")


def neighbour_keys(words: DataFrame, known: np.ndarray) -> DataFrame:
    """``word, n, key`` for every reduced word within one edit that may exist."""
    sent = words.sparkSession.sparkContext.broadcast(known)
    # A word has some 150 neighbours, so few words make a task.
    words = words.repartition(words.count() // _TASK_WORDS + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, keys = [np.zeros(0, "int64")], [np.zeros(0, "uint64")]
            for at, letters in _by_length(b["word"]):
                own, near = reduced_keys(letters)
                near = np.concatenate([own[:, None], near], axis=1)
                place = near >> np.uint64(64 - KEY_BITS)
                row, column = np.nonzero(
                    sent.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                rows.append(at[row])
                keys.append(near[row, column])
            found = np.unique(np.rec.fromarrays([np.concatenate(rows), np.concatenate(keys)]))
            yield pa.RecordBatch.from_arrays([*(b[c].take(pa.array(found.f0)) for c in ("word", "n")), pa.array(
                found.f1.view("int64"))], names=["word", "n", "key"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, key long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: words (``word, n, key``) that differ in one letter."""
    others = words.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return neighbour_keys(words, known_keys(words)).join(others, "key").where(
        F.levenshtein("word", "other", 1) == 1).drop("key")


def follow_forms(forms: DataFrame, workspace: str) -> DataFrame:
    """``word, root`` of every word in ``forms`` (``word, form``): the last form reached.

    Each turn doubles the steps taken. As a form is ``FORM_RATIO`` times as frequent as its
    variants, few turns reach the end of any chain.
    """
    spark = forms.sparkSession
    roots, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        roots.write.parquet(f"{workspace}/roots-{turn}")
        roots = spark.read.parquet(f"{workspace}/roots-{turn}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"))
        turn += 1


def group_spellings(words: DataFrame, workspace: str) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word in ``words`` (``word, n``).

    ``form`` is the most frequent word that differs in one letter (of equally frequent ones,
    the first in code point order), if it is ``FORM_RATIO`` times as frequent.
    """
    spark = words.sparkSession
    with_key(words).write.parquet(f"{workspace}/words")
    words = spark.read.parquet(f"{workspace}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= FORM_RATIO * F.col("n")
    words.drop("key").join(near, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")).write.parquet(f"{workspace}/forms")
    forms = spark.read.parquet(f"{workspace}/forms")
    roots = follow_forms(forms.where("form is not null"), workspace)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with their usual spelling."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return group_spellings(count_words(docs), new_workspace(spark, "spelling"))
