"""Groups near-duplicate documents by an exact similarity join on word shingles.

A document is the set of its five-word shingles; two are linked when they share at least
80 percent of all shingles that either has. Documents with equal sets are joined first and
go on as one.

Shingles have a common order, rare ones first. Two similar sets share at least two
shingles within their *prefixes*, a fifth of each set plus two. So it suffices to compare
sets that share an index key: each rare shingle of the prefix is one; shingles that very
many documents have are no use alone and are indexed in combinations of two.

Comparing all sets under a key would take the square of a group's size. Instead each set
is first compared with the one set that leads most of its keys, which joins nearly every
group. Of sets under one key that are still apart, the join passes on only pairs whose
*parity bits* agree well enough: each shingle of a set flips one of 2048 bits, or of more in a
larger set, so two sets differ in at least as many shingles as their bits do. The number of keys that two sets share
bounds their similarity too; keys that exactly the same sets have are looked at once, with
their number. No link that matters for the groups is lost. At the end, whole texts are
compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.operators.common import broadcast_if_small
from tidewords.operators.components import connected_components
from tidewords.session import new_workspace, table_path

SHINGLE_WORDS = 5
PERCENT = 80
# Shares of documents from which a shingle is ordered as frequent, and is combined.
FREQUENT_SHARE = 0.0005
COMBINED_SHARE = 0.05
# The frequent shingles sent to all tasks; further ones are ordered like rare ones.
MOST_FREQUENT = 1_000_000
PARITY_LONGS = 32
_BATCH_TEXTS = 2_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` neighbouring word hashes."""
    mixed = np.full(len(hashes) - size + 1, size, "uint64")
    for at in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEP + hashes[at:len(mixed) + at]
    return (mixed ^ (mixed >> np.uint64(32))) * _STEP


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of each text.

    A text with fewer words than a shingle is one shingle; one without any has none. Every
    different word is hashed once.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    lists = pc.ascii_split_whitespace(trimmed)
    words = lists.flatten().dictionary_encode()
    different = pc.ascii_lower(words.dictionary).cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, different), "uint64", len(different))[
        words.indices.to_numpy()]
    ends = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
    mixed = _mix(hashes, SHINGLE_WORDS) if len(hashes) >= SHINGLE_WORDS else None
    sets = []
    for start, end, size in zip(ends, ends[1:], pc.binary_length(trimmed).to_pylist()):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(mixed[start:end - SHINGLE_WORDS + 1]))
        else:
            sets.append(_mix(hashes[start:end], end - start) if size else hashes[:0])
    return sets


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, _BATCH_TEXTS) for b in batches for at in range(0, len(b), _BATCH_TEXTS))


def frequent_shingles(docs: DataFrame, total: int) -> DataFrame:
    """``shingle, share`` of shingles in many documents, counted over all of them.

    Each task counts its own documents and reports those that several of them have. A
    count may be a little low. The order only has to be the same everywhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # Over a whole batch, so that shingles in few documents in a thousand are seen.
            sets = [s for part in _slices([b]) for s in shingle_sets(part.column(0))]
            found, counts = np.unique(np.concatenate([np.zeros(0, "uint64"), *sets]),
                                      return_counts=True)
            many = counts >= max(4, len(sets) * FREQUENT_SHARE)
            yield pa.RecordBatch.from_arrays([pa.array(found[many].view("int64")),
                                              pa.array(counts[many])], names=["shingle", "n"])

    return (docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle")
            .agg((F.sum("n") / max(total, 1)).alias("share"))
            .where(F.col("share") >= FREQUENT_SHARE)
            .orderBy(F.desc("share"), "shingle").limit(MOST_FREQUENT))


def prefix_keys(own: np.ndarray, frequent: np.ndarray, shares: np.ndarray
                ) -> tuple[np.ndarray, int]:
    """The index keys of a set, and how many of its shingles have no key of their own.
    ``frequent`` is sorted and has its shares beside it."""
    size = len(own)
    most = size - -(-size * PERCENT // 100) + 2
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
        share = np.where(frequent[at] == own, shares[at], 0)
        order = np.lexsort((own, share))[:most]
        own, combined = own[order], share[order] >= COMBINED_SHARE
        low, high = np.triu_indices(int(combined.sum()), 1)
        common = np.sort(own[combined])
        pairs = (common[low] ^ (common[low] >> np.uint64(31))) * _STEP + common[high]
        return np.concatenate([own[~combined], pairs]), size - int((~combined).sum())
    return own[:most], size - len(own[:most])


def parity_bits(own: np.ndarray, longs: int = PARITY_LONGS) -> np.ndarray:
    """One bit for each of ``longs * 64`` classes of shingles: whether the set has an odd
    number of them."""
    odd = np.bincount((own % np.uint64(longs * 64)).astype("int64"), minlength=longs * 64) & 1
    return np.packbits(odd.astype("uint8")).view("int64")


def wide_bits(own: np.ndarray) -> np.ndarray:
    """Parity bits for at least as many classes as a large set has shingles, in a power of two;
    empty if ``PARITY_LONGS`` are enough."""
    longs = PARITY_LONGS
    while longs * 64 < len(own):
        longs *= 2
    return parity_bits(own, longs) if longs > PARITY_LONGS else np.zeros(0, "int64")


def index_documents(docs: DataFrame, frequent: np.ndarray, shares: np.ndarray) -> DataFrame:
    """``doc_id, n_shingles, set_key`` (null for an empty set), ``keys``, ``unkeyed``, the
    number of shingles without a key, and parity ``bits`` of every document, with more of them
    (``wide``) for a large set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            sets = shingle_sets(b.column(1))
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            found = [prefix_keys(s, frequent, shares) for s in sets]
            keys = [k for k, _ in found]
            ends = np.cumsum([0, *map(len, keys)]).astype("int32")
            flat = np.concatenate([np.zeros(0, "uint64"), *keys]).view("int64")
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, flat),
                 pa.array([n for _, n in found], pa.int64()),
                 pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([wide_bits(s) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "keys", "unkeyed", "bits", "wide"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, keys array<long>, unkeyed long, "
             "bits array<long>, wide array<long>")


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose documents are similar, by comparing whole sets.

    ``pairs`` is a written table. Only texts of documents in it are moved.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            # Pairs come in the order of ``b``, so many have the same second text.
            others = b["text_b"].dictionary_encode()
            own_sets, linked = shingle_sets(others.dictionary), []
            for found, at in zip(shingle_sets(b["text_a"]), others.indices.to_pylist()):
                own = own_sets[at]
                shared = len(np.intersect1d(found, own, assume_unique=True))
                linked.append(100 * shared >= PERCENT * (len(found) + len(own) - shared))
            yield pa.RecordBatch.from_arrays([b["a"], b["b"]], names=["a", "b"]).filter(
                pa.array(linked, pa.bool_()))

    def texts(side: str) -> DataFrame:
        paired = broadcast_if_small(pairs.select(side).distinct())
        return docs.select(F.col("doc_id").cast("long").alias(side), F.col("text").alias(
            f"text_{side}")).join(paired, side, "left_semi")

    return pairs.join(texts("a"), "a").join(texts("b"), "b").mapInArrow(run, "a long, b long")


def may_be_similar(one: Column, other: Column, keys: Column | int) -> Column:
    """Whether two sets (structs of ``n_shingles, unkeyed``) that share so many keys can be
    similar. Of the one whose keys end first in the common order, a shingle with a key can
    only meet one with a key; so beyond the shared keys, at most its unkeyed ones are
    shared."""
    shared = keys + F.greatest(one["unkeyed"], other["unkeyed"])
    both = one["n_shingles"] + other["n_shingles"]
    return (100 + PERCENT) * F.least(shared, one["n_shingles"], other["n_shingles"]) >= PERCENT * both


def parity_allows(one: Column, other: Column, both: Column) -> Column:
    """Whether sets with these parity bits and ``both`` shingles in sum can be similar: then
    they differ in at most a ``(100 - PERCENT) / (100 + PERCENT)`` part of that sum."""
    differ = sum(F.bit_count(one[at].bitwiseXOR(other[at])) for at in range(PARITY_LONGS))
    return (100 + PERCENT) * differ <= (100 - PERCENT) * both


def wide_allows(one: Column, other: Column, both: Column) -> Column:
    """The same for the ``wide`` bits of two large sets, whose sizes are near enough that one
    has at most twice the bits of the other. Its halves are then laid over each other."""
    size = F.least(F.size(one), F.size(other))

    def folded(bits: Column) -> Column:
        return F.when(F.size(bits) == size, bits).otherwise(F.zip_with(
            F.slice(bits, 1, size), F.slice(bits, size + 1, size), lambda a, b: a.bitwiseXOR(b)))

    differ = F.aggregate(F.zip_with(folded(one), folded(other), lambda a, b: F.bit_count(
        a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return F.when(size > 0, (100 + PERCENT) * differ <= (100 - PERCENT) * both).otherwise(True)


def distinct_keys(keys: DataFrame) -> DataFrame:
    """``key, head, alike``: of keys that exactly the same documents have, one stands for all
    ``alike``; ``head`` is their smallest document. Keys of a single document are left out."""
    mark = F.xxhash64("doc_id")
    holders = keys.groupBy("key").agg(
        F.min("doc_id").alias("head"), F.max("doc_id").alias("last"), F.count("*").alias("n"),
        F.bit_xor(mark).alias("mixed"), F.sum(F.shiftright(mark, 32)).alias("total"))
    return holders.where("head < last").groupBy("head", "last", "n", "mixed", "total").agg(
        F.min("key").alias("key"), F.count("*").alias("alike")).select("key", "head", "alike")


def near_duplicates(docs: DataFrame, workspace: str) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest document id reachable by links. A document without
    words is alone. Of rows with one id, any text may stand for all.
    """
    spark = docs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{workspace}/{name}")
        return spark.read.parquet(f"{workspace}/{name}")

    common = frequent_shingles(docs, docs.count()).toPandas().sort_values("shingle", key=lambda s: (
        s.to_numpy().view("uint64")))
    indexed = kept(index_documents(docs, common["shingle"].to_numpy("int64").view("uint64"),
                                   common["share"].to_numpy("float64")), "index")
    first = indexed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("leader"))
    members = kept(indexed.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left")
                   .select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader")),
                   "members")
    leaders = members.where("doc_id = leader").select("doc_id").distinct()
    keys = indexed.join(leaders, "doc_id", "left_semi").select(
        "doc_id", F.struct("n_shingles", "unkeyed").alias("sizes"), F.explode("keys").alias("key"))
    shared = kept(keys.join(distinct_keys(keys), "key"), "shared")

    led = shared.where("doc_id != head").groupBy("doc_id", "head").agg(
        F.sum("alike").alias("n"), F.first("sizes").alias("sizes"))
    sizes = shared.groupBy(F.col("doc_id").alias("head")).agg(F.first("sizes").alias("head_sizes"))
    best = led.join(sizes, "head").where(may_be_similar(
        F.col("sizes"), F.col("head_sizes"), F.col("n"))).groupBy("doc_id").agg(
        F.max_by("head", F.struct("n", -F.col("head"))).alias("b"))
    led_pairs = kept(best.withColumnRenamed("doc_id", "a"), "pairs-led")
    links = kept(similar(led_pairs, docs).distinct(), "links-led")
    groups = connected_components(links, f"{workspace}/led")

    grouped = shared.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "key", "alike", "doc_id", "sizes", F.coalesce("component", "doc_id").alias("component"))
    apart = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias(
        "high")).where("low < high").select("key")
    bits = indexed.join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", "bits", "wide")
    open_sets = kept(grouped.join(apart, "key"), "apart").join(bits, "doc_id")
    one, other = open_sets.alias("one"), open_sets.alias("other")
    both = F.col("one.sizes.n_shingles") + F.col("other.sizes.n_shingles")
    pairs = one.join(other, (F.col("one.key") == F.col("other.key"))
                     & (F.col("one.component") < F.col("other.component"))
                     & may_be_similar(F.col("one.sizes"), F.col("other.sizes"), 1 << 40)
                     & parity_allows(F.col("one.bits"), F.col("other.bits"), both)
                     & wide_allows(F.col("one.wide"), F.col("other.wide"), both)).groupBy(
        F.greatest("one.doc_id", "other.doc_id").alias("a"),
        F.least("one.doc_id", "other.doc_id").alias("b")).agg(
        F.sum("one.alike").alias("n"), F.first("one.sizes").alias("one"),
        F.first("other.sizes").alias("other")).where(
        may_be_similar(F.col("one"), F.col("other"), F.col("n"))).select("a", "b")
    more = similar(kept(pairs, "pairs"), docs).distinct()
    groups = connected_components(links.unionByName(more), f"{workspace}/all")
    return members.join(groups, F.col("leader") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs, new_workspace(spark, "shingle-join"))
