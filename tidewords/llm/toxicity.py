"""Scores documents for toxicity with a bag of subwords.

A word is a bag of its own hash and those of its character n-grams. Each has an
embedding; a passage is the average over its words, and a linear softmax on top
tells toxic from clean. Embeddings and softmax are trained together. A misspelt word
never seen before still shares most n-grams, and so most of its vector, with the
word it imitates.

A long text is toxic if one passage is, so passages are scored one by one and the
highest counts. Labels exist for whole documents only: in each round of training, a
document is represented by the passages that the model finds most toxic.

As the model is linear in the embeddings, a word's share of the score is a single
number. Tasks compute it once for every distinct word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewords.session import table_path

# Bounds of the training sample in each class: documents, and bytes of all their text.
SAMPLE_PER_CLASS = 2_000
SAMPLE_BYTES = 8_000_000
# Longer texts come last, the shortest of them first, so that none takes the place of many.
LONG_TEXT_BYTES = 200_000
PASSAGE_WORDS = 12
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
ROUNDS = 8
# Subwords in fewer documents than this share of the toxic ones, or than the least number,
# say nothing and stay at zero.
LEAST_SHARE = 0.0075
LEAST_DOCUMENTS = 3
_CACHED_WORDS = 500_000
_EDGES = b".,;:!?\"'()[]{}#*$%&|<>-_"


def subwords(word: bytes) -> list[int]:
    """Buckets of a word and of its n-grams, of the lower-cased word without the
    punctuation around it."""
    bare = word.lower().strip(_EDGES)
    text = f"<{bare.decode('utf-8', 'replace')}>"
    grams = {text[i:i + n] for n in NGRAMS for i in range(len(text) - n + 1)}
    return [zlib.crc32(g.encode()) % BUCKETS for g in (text + "=", *sorted(grams))]


@dataclass
class Model:
    """Embeddings, softmax weights (one column for each class) and its biases."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def bucket_margins(self) -> np.ndarray:
        """What each bucket adds to the toxic class over the clean one."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])


class Passages:
    """The passages of some texts as one array of word numbers.

    A text's distinct words, in the order of their first use, are cut into passages;
    else one odd word, said again and again, would fill a passage alone. ``starts`` has
    each passage's first word, ``owners`` the text it belongs to, ``shares`` by how many
    words it is averaged: a short passage counts as filled up with words that say
    nothing. A text without words is one passage of the empty word.
    """

    def __init__(self, texts: list[bytes], known: dict[bytes, int]):
        words, self.starts, self.owners = [], [], []
        for owner, text in enumerate(texts):
            own = list(dict.fromkeys(text.split())) or [b""]
            # An equal cut leaves no passage with only a few words.
            cuts = max(1, round(len(own) / PASSAGE_WORDS))
            self.starts += [len(words) + len(own) * i // cuts for i in range(cuts)]
            self.owners += [owner] * cuts
            words += own
        self.fresh = [w for w in dict.fromkeys(words) if w not in known]
        for word in self.fresh:
            known[word] = len(known)
        self.words = np.fromiter(map(known.__getitem__, words), "int64", len(words))
        self.starts, self.owners = np.array(self.starts), np.array(self.owners)
        self.sizes = np.diff(np.append(self.starts, len(words)))
        self.shares = np.maximum(self.sizes, PASSAGE_WORDS)

    def average(self, by_word: np.ndarray) -> np.ndarray:
        return np.add.reduceat(by_word[self.words], self.starts) / self.shares


def train(texts: list[bytes], toxic: np.ndarray, seed: int = 7) -> Model:
    """Fit the model to labelled texts by gradient steps of adaptive size."""
    rng = np.random.default_rng(seed)
    model = Model(rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)),
                  rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2))
    if len(set(toxic.tolist())) < 2:
        return Model(model.embeddings * 0, model.weights, model.biases)
    known: dict[bytes, int] = {}
    passages = Passages(texts, known)
    bags = [np.array(subwords(w), "int32") for w in known]
    lengths = np.array([len(b) for b in bags])
    heads = np.cumsum(lengths) - lengths
    buckets = np.concatenate(bags)
    del bags
    usual = _documents_with(passages, buckets, heads, lengths) >= max(
        LEAST_DOCUMENTS, LEAST_SHARE * int(toxic.sum()))
    model.embeddings *= usual[:, None]
    memory = [np.zeros_like(a) for a in (model.embeddings, model.weights, model.biases)]

    def step(array: np.ndarray, seen: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        seen += gradient ** 2
        array -= rate * gradient / (np.sqrt(seen) + 1e-8)

    for turn in range(ROUNDS):
        margins = np.add.reduceat(model.bucket_margins()[buckets], heads) / lengths
        order = np.lexsort((-passages.average(margins), passages.owners))
        first = np.searchsorted(passages.owners[order], np.arange(len(texts)))
        rank = np.arange(len(order)) - first[passages.owners[order]]
        # At first all passages count; later the most suspicious of every text.
        most = np.inf if turn < 2 else 3 if turn < 4 else 1
        extra = rng.random(len(order)) < 0.2
        chosen = order[(rank < most) | (extra & (toxic[passages.owners[order]] == 0))]
        rng.shuffle(chosen)
        for part in np.array_split(chosen, max(1, len(chosen) // 2000)):
            spans = [np.arange(passages.starts[p], passages.starts[p] + passages.sizes[p])
                     for p in part]
            sizes, shares = passages.sizes[part], passages.shares[part, None]
            words, places = np.unique(passages.words[np.concatenate(spans)], return_inverse=True)
            counts = lengths[words]
            flat = np.repeat(heads[words] - np.cumsum(counts) + counts, counts) + np.arange(
                counts.sum())
            vectors = np.add.reduceat(model.embeddings[buckets[flat]],
                                      np.cumsum(counts) - counts) / counts[:, None]
            hidden = np.add.reduceat(vectors[places], np.cumsum(sizes) - sizes) / shares
            scores = hidden @ model.weights + model.biases
            chances = np.exp(scores - scores.max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            chances[np.arange(len(part)), toxic[passages.owners[part]]] -= 1
            chances /= len(part)
            back = (chances @ model.weights.T) / shares
            by_word = np.stack([np.bincount(places, np.repeat(back[:, k], sizes), len(words))
                                for k in range(DIMENSIONS)], 1) / counts[:, None]
            spread = np.repeat(by_word, counts, axis=0)
            used, at = np.unique(buckets[flat], return_inverse=True)
            told = usual[used]
            gradient = np.stack([np.bincount(at, spread[:, k], len(used))
                                 for k in range(DIMENSIONS)], 1) * told[:, None]
            seen = memory[0][used] + gradient ** 2
            memory[0][used] = seen
            model.embeddings[used] -= 0.3 * gradient / (np.sqrt(seen) + 1e-8)
            step(model.weights, memory[1], hidden.T @ chances, 0.1)
            step(model.biases, memory[2], chances.sum(0), 0.1)
    return model


def _documents_with(passages: Passages, buckets: np.ndarray, heads: np.ndarray,
                    lengths: np.ndarray) -> np.ndarray:
    """How many texts have each bucket in one of their words."""
    times = np.zeros(BUCKETS, "int64")
    owners = np.repeat(passages.owners, passages.sizes)
    edges = np.flatnonzero(np.diff(owners, prepend=-1))
    for words in np.split(passages.words, edges[1:]):
        counts = lengths[words]
        flat = np.repeat(heads[words] - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum())
        times[np.unique(buckets[flat])] += 1
    return times


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of up to ``SAMPLE_PER_CLASS`` labelled documents of each class, in
    a repeatable random order, held-out ones left out."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    ids = [known.where(F.col("toxic") == c).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    chosen = ids[0].unionByName(ids[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(
        "text is not null")


def within_bytes(rows: DataFrame) -> DataFrame:
    """The rows of ``sample`` whose texts fit ``SAMPLE_BYTES`` in their class.

    Only texts that do not fit are left out, whatever their place in the random order.
    """
    size = F.octet_length("text")
    order = Window.partitionBy("toxic").orderBy(
        F.greatest(size, F.lit(LONG_TEXT_BYTES)), F.xxhash64("doc_id"), "doc_id")
    return rows.where(size <= SAMPLE_BYTES).withColumn("bytes", F.sum(size).over(
        order.rowsBetween(Window.unboundedPreceding, 0))).where(
            F.col("bytes") <= SAMPLE_BYTES).drop("bytes")


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on the bounded sample, on the driver."""
    found = within_bytes(sample(docs, labels)).select(
        F.xxhash64("doc_id").alias("chance"), "doc_id", "text", "toxic").collect()
    found.sort(key=lambda r: (r.chance, r.doc_id))
    return train([r.text.encode() for r in found], np.array([r.toxic for r in found], "int64"))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score``: the chance, from 0 to 1, that a document is toxic.

    A null or empty text gets the score of a passage without known words.
    """
    by_bucket = model.bucket_margins().astype("float32")
    bias = float(model.biases[1] - model.biases[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        margins = np.zeros(0)
        for b in batches:
            texts, at = b.column(1), 0
            scores = []
            while at < len(texts):
                part, size = [], 0
                while at < len(texts) and size < 4_000_000:
                    part.append((texts[at].as_py() or "").encode())
                    size += len(part[-1])
                    at += 1
                if len(known) > _CACHED_WORDS:
                    known, margins = {}, np.zeros(0)
                passages = Passages(part, known)
                margins = np.append(margins, [by_bucket[subwords(w)].mean()
                                              for w in passages.fresh])
                best = np.full(len(part), -np.inf)
                np.maximum.at(best, passages.owners, passages.average(margins))
                scores.append(1 / (1 + np.exp(-np.clip(best + bias, -500, 500))))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
