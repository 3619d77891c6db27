"""Packs tokenized documents into fixed-length training sequences.

Documents are tokenized, closed with an end id and cut into pieces of at most
one sequence. The pieces are packed by *best two fit*: a sequence is filled
greedily with the longest piece that still fits; then its shortest piece is
swapped for two unpacked pieces whenever those fill the room more tightly.

Packing runs in groups of some ten thousand pieces, dealt by hash, so it needs
no global order; a group leaves at most one sequence badly filled.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewords.session import table_path

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces that one task packs together.
GROUP_PIECES = 50_000

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])

# The word pattern of the tokenizer file, and the words for which lower-casing alone equals
# its normalizer: printable, composed, with one-to-one case pairs.
_PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\pL\pN]+)"
_PLAIN = re.compile(r"[\x21-\x7e¡-į]+")
_NOT_ASCII = re.compile(r"[^\x00-\x7f]+")
_CACHED_PARTS = 800_000
_BATCH_TEXTS = 2_000


def _take(ends: np.ndarray, values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``at``, one after another. Lists are kept as their ends, with a
    leading zero, and all their values."""
    lengths = ends[at + 1] - ends[at]
    new = np.append(0, np.cumsum(lengths))
    return new, values[np.arange(new[-1]) + np.repeat(ends[at] - new[:-1], lengths)]


def _distinct(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The ends of lists of words, their words as numbers, and the word of each number."""
    found = lists.flatten().dictionary_encode()
    return lists.offsets.to_numpy() - lists.offsets[0].as_py(), found.indices.to_numpy(), found.dictionary


def _compose(ends: np.ndarray, at: np.ndarray, inner_ends: np.ndarray, values: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers of inner lists, with these in place of their numbers."""
    new, taken = _take(inner_ends, values, at)
    return new[ends], taken


class WordTokenizer:
    """Token ids of texts, with as little work for repeated words as possible.

    The tokenizer drops white space and never joins tokens across it. So each different
    word of a batch is looked at once. It is cut into the parts that the tokenizer's
    pattern gives, and ids of parts are kept for later batches.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for parts that are normalized and set apart already.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # The tokens that end a part.
        vocabulary = self.merges.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Printable stand-ins of the other bytes in a byte-level vocabulary.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.parts: dict[str, bytes] = {}

    def _stand_ins(self, letters: re.Match) -> str:
        return letters[0].encode().decode("latin-1").translate(self.letters)

    def learn(self, parts: list[str]) -> None:
        """Add the ids of new parts. Words that are not plain are parts as a whole."""
        plain = []
        for part in parts:
            if _PLAIN.fullmatch(part) and "<|" not in part:
                plain.append(part)
            else:
                encoded = self.tokenizer.encode(part, add_special_tokens=False)
                self.parts[part] = np.array(encoded.ids, "<u4").tobytes()
        encoded, = self.merges.encode_batch_fast([_NOT_ASCII.sub(self._stand_ins, " ".join(plain))])
        ids = np.array(encoded.ids, "<u4")
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        ids = ids.tobytes()
        for part, start, end in zip(plain, [0, *ends], ends):
            self.parts[part] = ids[start:end]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's end. A null text has none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        text_ends, words, distinct = _distinct(pc.ascii_split_whitespace(texts))
        plain = pc.and_(pc.match_substring_regex(distinct, f"^{_PLAIN.pattern}$"),
                        pc.invert(pc.match_substring(distinct, "<|")))
        spelled = pc.if_else(plain, pc.utf8_lower(distinct), distinct)
        cut = pc.and_not(plain, pc.utf8_is_alpha(distinct))
        spaced = pc.replace_substring_regex(spelled.filter(cut), _PARTS, r"\1 ")
        word_ends, parts, names = _distinct(pc.ascii_split_whitespace(
            pc.replace_with_mask(spelled, cut, pc.utf8_rtrim(spaced, " "))))
        names = names.to_pylist()
        new = [part for part in names if part not in self.parts]
        if len(self.parts) + len(new) > _CACHED_PARTS:
            self.parts.clear()
            new = names
        self.learn(new)
        known = list(map(self.parts.__getitem__, names))
        part_ends = np.cumsum([0, *map(len, known)]) // 4
        word_ends, ids = _compose(word_ends, parts, part_ends, np.frombuffer(b"".join(known), "<u4"))
        return _compose(text_ends, words, word_ends, ids)


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One for each worker process, so later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID,
             most: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents' pieces: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text is
    the end id alone; only documents of more than ``most`` tokens are cut.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for first in range(0, len(batch), _BATCH_TEXTS):
                doc_ids, texts = batch.slice(first, _BATCH_TEXTS).columns
                ends, values = tokenizer.ids(texts)
                ends, values, out = (4 * ends).tolist(), values.tobytes(), []
                for doc_id, start, stop in zip(doc_ids.to_pylist(), ends, ends[1:]):
                    ids = values[start:stop] + end
                    for piece, at in enumerate(range(0, len(ids), 4 * most)):
                        part = ids[at:at + 4 * most]
                        out.append((doc_id, piece, at // 4, len(part) // 4, part))
                yield _batch(out)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=PIECES.names)


def best_two_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin number and the offset in it of every item.

    Each length must be from 1 to ``capacity``. A bit set holds the lengths still
    in stock, so the longest that fits is found by one shift.
    """
    stock: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item in range(len(lengths) - 1, -1, -1):
        stock[lengths[item]].append(item)
    left = sum(1 << size for size, items in enumerate(stock) if items)

    def longest(most: int) -> int:
        return (left & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    bins, offsets, number = [0] * len(lengths), [0] * len(lengths), 0
    while left:
        filled, room = [], capacity
        while (size := longest(room)) > 0:
            filled.append(stock[size].pop())
            room -= size
            if not stock[size]:
                left ^= 1 << size
        if room:
            shortest = lengths[filled[-1]]
            best, pair, first = shortest, None, longest(room + shortest - 1)
            while 2 * first > best and best < room + shortest:
                second = longest(min(first, room + shortest - first))
                if second == first and len(stock[first]) < 2:
                    second = longest(first - 1)
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                first = longest(first - 1)
            if pair:
                back = filled.pop()
                for size in pair:
                    filled.append(stock[size].pop())
                    if not stock[size]:
                        left ^= 1 << size
                stock[shortest].append(back)
                left |= 1 << shortest
        at = 0
        for item in filled:
            bins[item], offsets[item] = number, at
            at += lengths[item]
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the piece's ``offset`` in it.

    Needs ``doc_id, piece, length``; all other columns pass through. Equal input
    gives an equal result, whichever task runs it.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns("pack_group").sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_two_fit(table["length"].to_pylist(), capacity)
        numbers = np.array(bins, "int64") * groups + key[0].as_py()
        return (table.append_column("sequence_id", pa.array(numbers))
                .append_column("offset", pa.array(offsets, pa.int64())))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(run, schema)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. The tokenizer is ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length",
                            F.crc32("ids").alias("ids_crc32"))
    return pack(digests, docs.count() // GROUP_PIECES + 1)
