"""Pieces hold exactly the tokenizer's ids, and sequences are full and without overlap."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidewords.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_equal_the_tokenizer(documents):
    rows = packing.tokenize(documents.distinct(), PATH).collect()
    whole = Tokenizer.from_file(PATH)
    for doc in documents.distinct().collect():
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*whole.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == list(range(0, len(ids), 2048))


def tokenize(fast, texts):
    ends, ids = fast.ids(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]


def test_odd_words_equal_the_tokenizer():
    words = ["ΟΔΟΣ", "İstanbul", "<|endoftext|>", "é", "don't", "DON'T", "x²", "ª", "Œuvre", "a­b", "a\xa0b",
             "x\x00y", "<|", "¼½", "\u2028", None, "", " \n ", "'s's"]
    fast, whole = packing.WordTokenizer(PATH), Tokenizer.from_file(PATH)
    for word, ids in zip(words, tokenize(fast, words)):
        assert ids == whole.encode(word or "", add_special_tokens=False).ids, word


def test_forgotten_parts_are_learned_again(monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_PARTS", 5)
    fast, whole = packing.WordTokenizer(PATH), Tokenizer.from_file(PATH)
    texts = ["one two three", "Two, three four's 55", None, "", "six seven eight nine ten eleven", "one two"]
    for _ in range(2):
        for text in texts:
            assert tokenize(fast, [text])[0] == whole.encode(text or "", add_special_tokens=False).ids


def test_bins_are_filled_without_overlap():
    rng = random.Random(3)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    bins, offsets = packing.best_two_fit(lengths, 100)
    filled = {}
    for b, at, size in sorted(zip(bins, offsets, lengths)):
        assert at == filled.get(b, 0)
        filled[b] = at + size
    assert max(filled.values()) <= 100
    assert len(filled) <= 1.01 * sum(lengths) / 100


def test_shortest_piece_gives_way_to_two():
    # Greedy filling takes 60 and 30 and leaves 10 free; 20 and 20 fill the bin up.
    bins, _ = packing.best_two_fit([60, 30, 20, 20], 100)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_every_piece_is_placed_once(documents, no_documents):
    pieces = packing.tokenize(documents, PATH).drop("ids")
    placed = packing.pack(pieces, 3)
    assert placed.count() == pieces.count()
    assert sorted(placed.collect()) == sorted(packing.pack(pieces.repartition(5), 3).collect())
    assert packing.pack(packing.tokenize(no_documents, PATH), 1).count() == 0
