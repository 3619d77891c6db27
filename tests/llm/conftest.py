"""Small document tables with odd rows, for all corpus operators. All texts are made up."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, keys string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 7)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Null, empty and very long texts, copies, a repeated row, a null language, and an
    extra column whose name an operator uses itself."""
    long = prose(1, 9000)
    texts = [None, "", " \n\t ", "two words", long, prose(2, 300), prose(2, 300),
             prose(2, 300).replace(" ", "  ", 3), long[:4000] + prose(3, 80), "é " * 120,
             "\x00\x01 odd   space   " + prose(4, 90)]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else f"s{i % 3}",
             len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
