"""Removes passages of 100 bytes or more that occurred before, with suffix arrays.

Every 100-byte string has an *anchor*: of its 32-byte strings the one with the smallest
hash. Neighbouring strings mostly share theirs, so a text falls into *stretches* of
strings with one anchor, some 35 at a time. Equal strings have equal anchors; so only
stretches with the same anchor need to meet.

1. Each stretch becomes one narrow row of hashes. Stretches equal to an earlier one are
   repeats as a whole; copies within a task are settled there, before any shuffle.
2. Where an anchor has different stretches, as at the edges of a copied passage, their
   text goes through a logarithmic family of suffix arrays: a batch is sorted into a
   suffix array, scanned against the arrays of earlier batches for strings they have too,
   and joins them; arrays of about equal size merge, so few of them exist at a time.
3. The repeated spans are cut out of the texts.

An anchor with very many different stretches is split up into its single strings, which
are dealt out by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewords.session import new_workspace, table_path

LENGTH = 100
ANCHOR = 32
# Stretches under one anchor from which its strings are dealt out singly.
MANY_STRETCHES = 100_000
BATCH_STRINGS = 200_000
_BUFFER = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 63, 256, "uint64") * np.uint64(2) + np.uint64(1)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on, by doubling."""
    hashes, size = _BYTE_HASHES[data], 1
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(pow(int(_ODD), size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(31)
    return hashes * _ODD


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of texts laid end to end: their first place, how many strings they
    have, and the hashes of the anchor and of all their bytes.

    ``ends`` has the end of each text; no string reaches beyond its own.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in ("int64", "int64", "uint64", "uint64"))
    hashes = anchor_hashes(data)
    bits = np.uint64(len(data).bit_length())
    # The place in the low bits makes the first of equal hashes the smallest.
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype="uint64")
    width, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    places = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype("int64")
    own = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(places)]
    valid = np.arange(len(places)) + LENGTH <= ends[own]
    new = np.ones(len(places), bool)
    new[1:] = (places[1:] != places[:-1]) | (own[1:] != own[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new & valid)
    stop = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True)) + 1
    powers = np.cumprod(np.full(len(data), _ODD))
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_HASHES[data] * powers))
    whole = (sums[stop + LENGTH - 1] - sums[first]) * powers[len(data) - 1 - first]
    # Texts of any length give the same hash once its power is taken back.
    return first, stop - first, hashes[places[first]], whole * np.uint64(
        pow(int(_ODD), -len(data), 1 << 64))


def find_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, start, count, anchor, whole, copied``: all stretches; ``copied`` ones are
    known to repeat an earlier one. Those have an anchor of their own, to spread them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(0).to_numpy(zero_copy_only=False)
            order, part, size = np.argsort(ids, kind="stable"), [], 0
            for at, row in enumerate(order):
                text = (b.column(1)[int(row)].as_py() or "").encode()
                part.append((ids[row], text))
                size += len(text)
                if size >= _BUFFER or at == len(order) - 1:
                    yield found(part)
                    part, size = [], 0

    def found(part: list[tuple[int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(t for _, t in part), "uint8")
        ends = np.cumsum([len(t) for _, t in part])
        first, count, anchor, whole = stretches(data, ends)
        owner = np.searchsorted(ends, first, side="right")
        start = first - np.concatenate([[0], ends])[owner]
        copied = np.ones(len(first), bool)
        copied[np.unique(whole ^ anchor * _ODD, return_index=True)[1]] = False
        doc = np.array([i for i, _ in part], "int64")[owner]
        spread = (doc.astype("uint64") * _ODD + start.astype("uint64")) * _ODD
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc, start.astype("int32"), count.astype("int32"),
                                   np.where(copied, spread, anchor).view("int64"),
                                   whole.view("int64"), copied)],
            names=["doc_id", "start", "count", "anchor", "whole", "copied"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start int, count int, anchor long, whole long, copied boolean")


class SuffixFamily:
    """Suffix arrays of the strings seen so far, each at least twice as long as the next.

    An array is a text and the places of its strings in sorted order.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def strings(text: np.ndarray, places: np.ndarray) -> np.ndarray:
        view = np.lib.stride_tricks.as_strided(text, (len(text) - LENGTH + 1, LENGTH), (1, 1))
        return np.ascontiguousarray(view[places]).view(f"S{LENGTH}").ravel()

    def add(self, text: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether the string at each place came before: in this batch, at a place named
        earlier, or in any earlier one."""
        strings = self.strings(text, places)
        order = np.argsort(strings, kind="stable")
        ranked = strings[order]
        known = np.append(False, ranked[1:] == ranked[:-1])
        for level_text, level in self.levels:
            before = self.strings(level_text, level)
            at = np.minimum(np.searchsorted(before, ranked), len(before) - 1)
            known |= before[at] == ranked
        repeated = np.zeros(len(places), bool)
        repeated[order] = known
        if not known.all():
            self.levels.append((text, places[order][~known]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][1]) > len(self.levels[-2][1]):
            (text_a, a), (text_b, b) = self.levels[-2:]
            both, merged = np.append(text_a, text_b), np.append(a, b + len(text_a))
            # The sort finds two sorted runs and only merges them.
            merged = merged[np.argsort(self.strings(both, merged), kind="stable")]
            self.levels[-2:] = [(both, merged)]
        return repeated


def _open_texts(stretched: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of the stretches that need a closer look, under the key they meet by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out, held = [], 0
            for doc_id, text, spans in zip(*b.columns):
                data = text.as_py().encode()
                for s in spans.as_py():
                    bytes_ = data[s["start"]:s["start"] + s["count"] + LENGTH - 1]
                    if s["many"]:
                        for at in range(s["count"]):
                            one = bytes_[at:at + LENGTH]
                            key = int.from_bytes(hashlib.blake2b(one, digest_size=8).digest(),
                                                 "big", signed=True)
                            out.append((key, doc_id.as_py(), s["start"] + at, one))
                    else:
                        out.append((s["anchor"], doc_id.as_py(), s["start"], bytes_))
                    held += (s["count"] if s["many"] else 1) * 200
                    if held > 8_000_000:
                        yield batch(out)
                        out, held = [], 0
            if out:
                yield batch(out)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          names=["key", "doc_id", "start", "bytes"])

    spans = stretched.groupBy("doc_id").agg(F.collect_list(
        F.struct("start", "count", "anchor", "many")).alias("spans"))
    return docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(
        spans, "doc_id").mapInArrow(run, "key long, doc_id long, start int, bytes binary")


def _scan(texts: DataFrame, tasks: int) -> DataFrame:
    """``doc_id, start, count``: runs of strings that an earlier stretch has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixFamily()
        for b in batches:
            sizes = np.array([len(x) for x in b["bytes"].to_pylist()])
            counts = np.cumsum(sizes - LENGTH + 1)
            at = 0
            while at < len(b):
                gone = counts[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(counts, gone + BATCH_STRINGS)))
                yield repeats(family, b.slice(at, end - at), sizes[at:end])
                at = end

    def repeats(family: SuffixFamily, b: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(b["bytes"].to_pylist()), "uint8")
        counts, begin = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(b)), counts)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        known = family.add(text, begin[row] + inner)
        edge = np.append(True, row[1:] != row[:-1])
        first = np.flatnonzero(known & (edge | ~np.append(False, known[:-1])))
        last = np.flatnonzero(known & (np.append(edge[1:], True) | ~np.append(known[1:], False)))
        start = b["start"].to_numpy()[row[first]] + inner[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(b["doc_id"].to_numpy()[row[first]]), pa.array(start.astype("int32")),
             pa.array((last - first + 1).astype("int32"))], names=["doc_id", "start", "count"])

    # Earlier strings come first, so a string is new or a repeat once and for all.
    return (texts.repartition(tasks, "key").sortWithinPartitions("doc_id", "start")
            .mapInArrow(run, "doc_id long, start int, count int"))


def repeated_spans(docs: DataFrame, workspace: str) -> DataFrame:
    """``doc_id, spans``: where each document repeats earlier text, as an array of
    ``start, count`` (of the strings, each ``LENGTH`` bytes long), unsorted."""
    spark = docs.sparkSession
    anchor = Window.partitionBy("anchor")
    met = find_stretches(docs).repartition("anchor").withColumn(
        "first_doc", F.min("doc_id").over(Window.partitionBy("anchor", "whole"))).withColumns({
            "mixed": F.min("whole").over(anchor) < F.max("whole").over(anchor),
            "many": F.count("*").over(anchor) > MANY_STRETCHES})
    repeat = F.col("copied") | (F.col("doc_id") > F.col("first_doc"))
    met.withColumn("repeat", repeat).where("repeat or mixed").select(
        "doc_id", "start", "count", "repeat", "anchor", "many").write.parquet(
        f"{workspace}/stretches")
    found = spark.read.parquet(f"{workspace}/stretches")
    looked = found.where("not repeat")
    tasks = looked.count() // 20_000 + 8
    scanned = _scan(_open_texts(looked, docs), tasks)
    return found.where("repeat").select("doc_id", "start", "count").unionByName(scanned).groupBy(
        "doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def cut(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``data`` without its repeated strings, and how many separate runs were removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted((s["start"], s["start"] + s["count"] + LENGTH - 1) for s in spans):
        if start > end:
            runs += start < len(data)
            kept.append(data[at:start])
        end = max(end, stop)
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def remove_repeats(docs: DataFrame, workspace: str) -> DataFrame:
    """``doc_id, kept`` (the remaining bytes), ``n_bytes, n_removed, n_spans``.

    A byte goes if a 100-byte string over it also starts earlier: in a document with a
    smaller id, or before it in its own. A null text has no bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 1000):
                rows = []
                for doc_id, text, spans in zip(*b.slice(at, 1000).columns):
                    data = (text.as_py() or "").encode()
                    kept, runs = cut(data, spans.as_py() or [])
                    rows.append((doc_id.as_py(), kept, len(data), len(data) - len(kept), runs))
                kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").join(
        repeated_spans(docs, workspace), "doc_id", "left").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated passages, as sizes and a digest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(docs, new_workspace(spark, "repeats")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
