"""Personal values in texts. All numbers, addresses and keys are made up for the tests."""

import re

from tidewords.llm import pseudonyms

from .conftest import COLUMNS

PHONE, CARD, ADDRESS = "+1 (826) 555-4081", "4111 1111 1111 1111", "190.137.223.204"


def replaced(spark, texts: list[str]) -> list[tuple[str, int]]:
    docs = spark.createDataFrame([(i, t, None, None, 0, "") for i, t in enumerate(texts)], COLUMNS)
    return [(r.text, r.n_replaced) for r in
            pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_neighbouring_values_stay_apart(spark):
    plain = CARD.replace(" ", "")
    (phone, _), (card, _), (address, _), (date, _), (block, _) = replaced(
        spark, [PHONE, CARD, ADDRESS, "2024-03-05", plain])
    assert block == card.replace(" ", "") != plain
    german, _ = replaced(spark, ["+49 (30) 1234-5678"])[0]
    cases = {f"{PHONE} {ADDRESS}": (f"{phone} {address}", 2),
             f"{PHONE} 123": (f"{phone} 123", 1),
             f"{PHONE} {CARD} {PHONE}": (f"{phone} {card} {phone}", 3),
             f"+49 (30) 1234-5678 {ADDRESS}": (f"{german} {address}", 2),
             "+49 (30) 1234-5678 99": (f"{german} 99", 1),
             f"{CARD} 123": (f"{card} 123", 1),
             f"{plain} 123": (f"{block} 123", 1),
             f"123 {CARD} 7": (f"123 {card} 7", 1),
             f"1234 {CARD} {plain}, 5": (f"1234 {card} {block}, 5", 2),
             f"{CARD} {ADDRESS}": (f"{card} {address}", 2),
             f"{plain} 2024-03-05": (f"{block} {date}", 2),
             "4111 1111 1111 1112 12": ("4111 1111 1111 1112 12", 0)}
    assert dict(zip(cases, replaced(spark, list(cases)))) == cases


def test_cards_in_odd_groups_and_long_tables_of_numbers(spark):
    card, _ = replaced(spark, [CARD.replace(" ", "")])[0]
    table = "12 7 " * 100_000
    pairs, long, none = replaced(spark, ["5  41 11 11 11 11 11 11 11", f"{table}{CARD}", None])
    assert re.sub(r"\D", "", pairs[0]) == "5" + card and pairs[1] == 1
    assert long[0].startswith(table) and long[0][len(table):].replace(" ", "") == card
    assert none == (None, 0)


def test_keys_in_either_case_stay_linked(spark):
    key = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
    (lower, _), (upper, count), (mixed, _) = replaced(
        spark, [key, f'TOKEN = "{key.upper()}"', key.capitalize().replace("a8", "A8")])
    assert lower != key and count == 1
    assert upper == f'TOKEN = "{lower.upper()}"' and mixed == lower
