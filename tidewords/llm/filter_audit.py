"""Shows how five text filters act together, in every order that they can be applied in.

A document counts only through its *mask*: the set of filters that it fails. So documents
are first counted by source and mask, at most 32 rows a source. Each of these cells is then
folded over all 120 orders of the filters, which gives 600 steps with the cell's weights,
and the cells of a source are added up step by step.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewords.operators.common import broadcast_if_small
from tidewords.session import new_workspace, table_path

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
# The filters by letter: short, repetitive, shouting, symbols, copy of an earlier document.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
_STEPS = len(FILTERS)
_WEIGHTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_SPACE = r"[\x20\x09-\x0D]+"


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_masks(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask, digest``: the filters that each text fails by itself.

    A null text is empty, and a null source is the part with the empty name.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, _SPACE), "").alias("words"))
    n_words = F.size("words")
    failed = {"A": n_words < MIN_WORDS,
              "B": 100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * n_words,
              "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length("text"),
              "D": F.col("text").rlike(SYMBOLS)}
    mask = sum((F.when(test, _bit(letter)).otherwise(0) for letter, test in failed.items()), F.lit(0))
    return split.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))


def count_cells(docs: DataFrame, labels: DataFrame, workspace: str) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by source and failed filters, and how many
    of them ``labels`` (``doc_id, quality, toxic``) calls good or toxic.

    A document with several labels is good or toxic if one of them says so. Rows that repeat
    an id are no copies of each other.
    """
    text_masks(docs).write.parquet(f"{workspace}/masks")
    masks = docs.sparkSession.read.parquet(f"{workspace}/masks")
    copied = masks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")
                                         ).where("n > 1").drop("n")
    judged = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    mask = F.col("mask") + F.when(F.col("doc_id") > F.col("first"), _bit("E")).otherwise(0)
    return (masks.join(broadcast_if_small(copied), "digest", "left").select("doc_id", "part", mask.alias("mask"))
            .join(judged, "doc_id", "left").groupBy("part", "mask").agg(
                F.count("*").alias("n"), F.count("good").alias("good"), F.count("toxic").alias("toxic")))


def cell_steps() -> Column:
    """The cell ``mask, n, good, toxic`` folded over all orders: 600 structs of weights."""
    steps = "array<struct<" + ",".join(f"{w}:bigint" for w in _WEIGHTS) + ">>"

    def weight(test: Column, column: str = "n") -> Column:
        return F.when(test, F.col(column)).otherwise(F.lit(0).cast("long"))

    def step(state: Column, bit: Column) -> Column:
        fails, gone = F.col("mask").bitwiseAND(bit) != 0, state["gone"]
        removed = fails & ~gone
        weights = F.struct(
            weight(~fails & ~gone).alias("kept"), weight(removed).alias("removed"),
            weight(fails & gone).alias("redundant"),
            weight(F.col("mask") == bit).alias("unique_fails"),
            weight(removed, "good").alias("good_lost"), weight(removed, "toxic").alias("toxic_lost"))
        return F.struct((gone | fails).alias("gone"), F.array_append(state["steps"], weights).alias("steps"))

    orders = F.lit([[_bit(letter) for letter in order] for order in ORDERS])
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(steps).alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(
        order, start, step, lambda state: state["steps"])))


def audit_filters(cells: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the documents that are kept and
    lost there. ``shapley`` adds up what the step's filter removes over all orders."""
    def both(one: Column, other: Column) -> Column:
        return F.struct(*[(one[w] + other[w]).alias(w) for w in _WEIGHTS])

    # At most one list per mask, 32 in all.
    summed = cells.withColumn("steps", cell_steps()).groupBy("part").agg(
        F.collect_list("steps").alias("lists")).withColumn("steps", F.aggregate(
            F.slice("lists", 2, 1 << _STEPS), F.col("lists")[0],
            lambda total, more: F.zip_with(total, more, both)))
    rows = summed.select("part", F.posexplode("steps").alias("at", "s")).select(
        "part", F.lit(ORDERS)[F.floor(F.col("at") / _STEPS).cast("int")].alias("filter_order"),
        (F.col("at") % _STEPS + 1).alias("step"), "s.*")
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by source."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return audit_filters(count_cells(docs, labels, new_workspace(spark, "filter-audit")))
