"""Replaces personal numbers, dates, addresses and keys by pseudonyms of the same format.

A value is permuted by a keyed Feistel network over the values its format allows: a
card number becomes another valid card number of the same length, a date another
date. The permutation depends on the key alone, so equal values stay equal across all
documents, however they are spaced, and different ones stay different.

Only values that pass their format's own check are replaced: card numbers with a right
check digit, IPv4 addresses with parts up to 255, dates that exist. Everything runs as
built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.session import table_path

EMAIL = (r"(?<![\w.+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+"
         r"(?:\.[A-Za-z0-9-]{1,63}+)+")
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w]|[/.-]\d)"
FOURS = r"(?<![\w])\d{4}(?:[ -]?\d{4}){3}(?![\w])"
# A number of country 1 has ten digits. Others have groups up to where another value starts,
# and a blank ends them after seven digits in a row or after groups joined by "-" or ".".
_OTHER = rf"(?!{IPV4}|{DATE}|{FOURS})"
PHONE = (r"(?<![\w+])\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
         r"|\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{2,4}"
         rf"(?:[.-]?| (?<!\d{{7}} )){_OTHER}\d{{2,4}}"
         rf"(?:(?:[.-]?| (?<!\d{{7}} |[.-]\d{{2,4}} )){_OTHER}\d{{2,4}}){{0,2}})(?![\w])")
HEX_KEY = r"(?<![\w])[0-9A-Fa-f]{32,64}(?![\w])"
ANY = "|".join([EMAIL, PHONE, IPV4, DATE, HEX_KEY])
# Numbers in a row, among which cards are looked for. One character class, as a repeated
# group would need a deep stack for long tables of numbers.
NUMBERS = r"(?<![\w])\d[\d -]{11,}\d(?![\w])"
# Digits of a card, usual lengths first.
CARD_DIGITS = (16, 15, 14, 19, 18, 17, 13)

ROUNDS = 8
# Dates are permuted within the 73,000 days from 1900-01-01.
FIRST_DATE = "1900-01-01"
DATE_SIZES = (292, 250)
# Long strings are permuted in parts, whose halves fit a 64-bit number.
_PART = 16


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str,
            tweak: Column) -> Column:
    """A keyed permutation of pairs below ``sizes``, as a struct ``a, b``.

    Each round adds a keyed hash of one half to the other, modulo its size, which
    can be undone whatever the hash; so no two pairs meet.
    """
    def noise(turn: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, turn.cast("string"),
                                    half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")

    def turn(state: Column, number: Column) -> Column:
        a, b = state["a"], state["b"]
        even = number % 2 == 0
        return F.struct(F.when(even, (a + noise(number, b)) % sizes[0]).otherwise(a).alias("a"),
                        F.when(even, b).otherwise((b + noise(number, a)) % sizes[1]).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.reduce(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def _permute_part(text: Column, radix: int, key: str, tweak: Column) -> Column:
    count = F.length(text)
    cut = F.floor(count / 2).cast("int")
    rest = count - cut

    def number(part: Column) -> Column:
        return F.coalesce(F.conv(part, radix, 10).cast("long"), F.lit(0).cast("long"))

    def digits(value: Column, size: Column) -> Column:
        return F.lpad(F.lower(F.conv(value.cast("string"), 10, radix)), size, F.lit("0"))

    sizes = tuple(F.pow(F.lit(float(radix)), n).cast("long") for n in (cut, rest))
    mixed = feistel(number(F.substr(text, F.lit(1), cut)), number(F.substr(text, cut + 1, rest)),
                    sizes, key, F.concat_ws(":", tweak, F.lit(str(radix)), count.cast("string")))
    # The network is computed once for both halves.
    return F.element_at(F.transform(F.array(mixed), lambda m: F.concat(
        digits(m["a"], cut), digits(m["b"], rest))), 1)


def permute(text: Column, radix: int, key: str, tweak: Column | None = None) -> Column:
    """``text``, made of digits of ``radix`` in lower case, permuted within its length."""
    tweak = F.lit("") if tweak is None else tweak
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(_PART))
    return F.array_join(F.transform(starts, lambda at: _permute_part(
        F.substr(text, at, F.lit(_PART)), radix, key, F.concat_ws(":", tweak, at.cast("string")))),
        "")


def check_sum(digits: Column) -> Column:
    """The card check sum: from the right, every second digit doubled and its digits
    added. It is a multiple of ten for a valid number."""
    backwards = F.reverse(digits)
    return F.reduce(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, at: (
        total + F.element_at(F.when(at % 2 == 0, F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])))
                             .otherwise(F.array(*map(F.lit, range(10)))),
                             F.substr(backwards, at, F.lit(1)).cast("int") + 1)))


def _refill(shape: Column, fresh: Column, kind: str) -> Column:
    """``shape`` with its characters of ``kind`` replaced by those of ``fresh`` in turn."""
    def put(at: Column) -> Column:
        char = F.substr(shape, at, F.lit(1))
        nth = F.length(F.regexp_replace(F.substr(shape, F.lit(1), at), f"[^{kind}]", ""))
        return F.when(char.rlike(f"[{kind}]"), F.substr(fresh, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), put), "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = permute(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, key, F.lit("card"))
    check = (F.lit(10) - check_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return _refill(value, F.concat(body, check.cast("string")), "0-9")


def _first_card(text: Column, apart: Column) -> Column:
    """The card number that ``text`` starts with, or null.

    It ends where a group of digits ends. Its groups, but for the last, have four digits
    or more; shorter ones count only if no other number stands next to them, which
    ``apart`` says for the left side. Else most tables of small numbers would hold cards.
    """
    def is_card(value: Column) -> Column:
        after = F.substr(text, F.length(value) + 1, F.lit(2))
        alone = apart & after.rlike("^(?:[ -]{2})?$") & ~value.rlike(rf"\b\d{{13,}}\b|{FOURS}")
        return ((value != "") & (value.rlike(r"^(?:\d{4,}[ -])*\d+$") | alone)
                & (check_sum(F.regexp_replace(value, r"\D", "")) % 10 == 0))

    runs = F.array(*[F.regexp_extract(text, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0)
                     for n in CARD_DIGITS])
    return F.get(F.filter(runs, is_card), F.lit(0))


def _cards(numbers: Column, key: str) -> Column:
    """A match of ``NUMBERS`` with its cards replaced, as a struct ``text, cards``."""
    def scan(groups: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            start = state["start"] + F.length(F.element_at(groups, at))
            apart = (at == 1) | F.element_at(groups, F.greatest(at - 1, F.lit(1))).rlike("[ -]{2}$")
            card = F.when(at >= state["free"], _let(
                F.array_join(F.slice(groups, at, F.lit(max(CARD_DIGITS) + 1)), ""),
                lambda text: _first_card(text, apart)))
            return _let(card, lambda card: F.when(card.isNull(), F.struct(
                start.alias("start"), state["free"].alias("free"), state["done"].alias("done"),
                state["text"].alias("text"), state["cards"].alias("cards"))).otherwise(F.struct(
                    start.alias("start"),
                    (at + F.size(F.split(card, "[ -]"))).alias("free"),
                    (state["start"] + F.length(card)).alias("done"),
                    F.concat(state["text"], F.substr(numbers, state["done"],
                                                     state["start"] - state["done"]),
                             _card(card, key)).alias("text"),
                    (state["cards"] + 1).alias("cards"))))

        begin = F.struct(F.lit(1).alias("start"), F.lit(1).alias("free"), F.lit(1).alias("done"),
                         F.lit("").alias("text"), F.lit(0).alias("cards"))
        return F.reduce(F.sequence(F.lit(1), F.size(groups)), begin, step, lambda end: F.struct(
            F.concat(end["text"], F.substr(numbers, end["done"], F.length(numbers))).alias("text"),
            end["cards"].alias("cards")))

    return _let(F.split(numbers, r"(?<=[ -])(?=\d)"), scan)


def _ipv4(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    half = F.lit(65536).cast("long")
    mixed = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (half, half), key,
                    F.lit("ipv4"))
    fresh = F.element_at(F.transform(F.array(mixed), lambda m: F.concat_ws(
        ".", *[F.floor(x).cast("string") for x in (
            m["a"] / 256, m["a"] % 256, m["b"] / 256, m["b"] % 256)])), 1)
    return F.when(F.forall(part, lambda x: x < 256), fresh).otherwise(value)


def _date(value: Column, key: str) -> Column:
    form = (F.when(value.contains("-"), "yyyy-MM-dd").when(value.contains("."), "dd.MM.yyyy")
            .otherwise("MM/dd/yyyy"))
    first, (high, low) = F.lit(FIRST_DATE).cast("date"), DATE_SIZES
    days = F.date_diff(F.try_to_timestamp(value, form).cast("date"), first)
    mixed = feistel(F.floor(days / low), days % low,
                    (F.lit(high).cast("long"), F.lit(low).cast("long")), key, F.lit("date"))
    fresh = F.element_at(F.transform(F.array(mixed), lambda m: F.date_format(
        F.date_add(first, (m["a"] * low + m["b"]).cast("int")), "yyyy-MM-dd")), 1)
    year, month, day = F.substr(fresh, F.lit(1), F.lit(4)), F.substr(fresh, F.lit(6), F.lit(2)), \
        F.substr(fresh, F.lit(9), F.lit(2))
    written = (F.when(value.contains("-"), fresh)
               .when(value.contains("."), F.concat_ws(".", day, month, year))
               .otherwise(F.concat_ws("/", month, day, year)))
    return F.when(days.between(0, high * low - 1), written).otherwise(value)


def _email(value: Column, key: str) -> Column:
    local = F.substring_index(value, "@", 1)
    fresh = permute(F.lower(F.regexp_replace(local, "[^A-Za-z0-9]", "")), 36, key, F.lit("email"))
    return F.concat(_refill(local, fresh, "A-Za-z0-9"), F.lit("@"),
                    F.substring_index(value, "@", -1))


def _with_cards(plain: Column, key: str) -> Column:
    """Text without other personal values, its cards replaced, as a struct ``text, cards``."""
    runs = F.transform(F.regexp_extract_all(plain, F.lit(NUMBERS), F.lit(0)),
                       lambda numbers: _cards(numbers, key))
    return _let(runs, lambda runs: F.struct(
        F.array_join(F.zip_with(F.split(plain, NUMBERS, -1), runs, lambda text, run: F.concat(
            text, F.coalesce(run["text"], F.lit("")))), "").alias("text"),
        F.reduce(runs, F.lit(0), lambda total, run: total + run["cards"]).alias("cards")))


def _hex_key(value: Column, key: str) -> Column:
    """Equal keys stay equal in either case; a key with capitals only keeps them."""
    fresh = permute(F.lower(value), 16, key, F.lit("key"))
    return F.when(value.rlike("[A-F]") & ~value.rlike("[a-f]"), F.upper(fresh)).otherwise(fresh)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; the value itself if its check fails."""
    def phone() -> Column:
        digits = F.regexp_replace(value, r"\D", "")
        return _refill(value, permute(digits, 10, key, F.lit("phone")), "0-9")

    return (F.when(value.contains("@"), _email(value, key))
            .when(value.startswith("+"), phone())
            .when(value.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), _ipv4(value, key))
            .when(value.rlike(rf"^(?:{DATE})$"), _date(value, key))
            .otherwise(_hex_key(value, key)))


def pseudonymize(docs: DataFrame, key: str, column: str = "text",
                 count: str | None = "n_replaced") -> DataFrame:
    """``docs`` with personal values in ``column`` replaced, and how many changed in the column
    ``count``, unless that is None. It must not be a column of ``docs``. Only an IPv4 address may change its length. A null text stays null, with no
    replacements."""
    if count in docs.columns:
        raise ValueError(f"the documents have a column {count} already")
    text = F.col(column)
    gone = {name: f"__pseudonym_{name}" for name in ("found", "fresh", "plain")}
    # Cards are looked for between the other values, so that no run of digits reaches into one.
    between = F.transform(F.split(text, ANY, -1), lambda plain: F.when(
        plain.rlike(NUMBERS), _with_cards(plain, key)).otherwise(
            F.struct(plain.alias("text"), F.lit(0).alias("cards"))))
    fresh = docs.withColumn(gone["found"], F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).withColumns({
        gone["fresh"]: F.transform(gone["found"], lambda value: pseudonym(value, key)),
        gone["plain"]: between})
    joined = F.array_join(F.zip_with(gone["plain"], gone["fresh"], lambda plain, new: F.concat(
        plain["text"], F.coalesce(new, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(gone["found"], gone["fresh"], lambda a, b: a != b),
                              lambda x: x))
    cards = F.reduce(gone["plain"], F.lit(0), lambda total, plain: total + plain["cards"])
    replaced = {column: F.when(changed + cards > 0, joined).otherwise(text)}
    if count:
        replaced[count] = F.when(text.isNull(), 0).otherwise(changed + cards)
    return fresh.withColumns(replaced).drop(*gone.values())


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values.

    The key is the setting ``spark.tidewords.pseudonymKey``; without one, a fixed key
    makes results repeatable but not secret.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pseudonymize(docs, spark.conf.get("spark.tidewords.pseudonymKey", "no secret"))
