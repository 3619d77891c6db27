"""Rejects documents whose text statistics are outliers among their like.

Two plain rules come first: too few words, or too many words in repeated phrases.
Of the rest, each language and source has its own robust centre and covariance of
four transformed statistics, estimated by *minimum covariance determinant*: of all
documents the half-and-more that lies tightest counts, found by repeating "measure
distances, keep the nearest, estimate again". Documents too far from the centre by
Mahalanobis distance are rejected.

Each repetition is two aggregations over a narrow table of statistics, with partial
sums in every task, so a source holding a third of all documents is no burden.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.session import new_workspace, table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The share of documents that estimates rest on, and how often they are refined.
CORE_SHARE = 0.75
REFINEMENTS = 4
# Squared distance beyond which a document is rejected.
MAX_DISTANCE = 25.0
# Spread that every feature is granted, in the order of ``features``: where most
# documents have no symbols or no repeated lines, the estimate alone would be zero.
LEAST_SPREAD = [0.05, 0.05, 0.1, 0.2]

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words (runs of anything but ASCII white space), code points in words, symbols,
    repeated lines, and words within three-word phrases that occur again."""
    data = text.encode()
    words = data.split()
    chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, _SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    phrases = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(phrases)) < len(phrases):
        times, end = Counter(phrases), 0
        for at, phrase in enumerate(phrases):
            if times[phrase] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the five counts and ``base_failed`` of every document.

    A null text has no words, so it fails.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = np.array([text_counts(t.as_py() or "") for t in b["text"]], "int64")
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["lang"], b["source"], *map(pa.array, counts.reshape(-1, 5).T)],
                names=["doc_id", "lang", "source", *_COUNTS])

    counted = docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInArrow(
        run, schema)
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def features() -> list[Column]:
    """Word length, and the shares of symbols, repeated lines and repeated phrases,
    each bent so that its usual values lie about evenly."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log((F.col("word_chars") + 1) / words),
            F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            F.sqrt(F.col("n_dup_lines") / words),
            F.sqrt(F.col("n_repeat_words") / words)]


_SIZE = len(LEAST_SPREAD)
_PAIRS = list(combinations_with_replacement(range(_SIZE), 2))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x0..`` from ``centre`` under ``inverse``."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(_SIZE)]
    return sum(((1 if i == j else 2) * off[i] * off[j] * F.col("inverse")[i * _SIZE + j]
                for i, j in _PAIRS), F.lit(0.0))


def _invert(moments: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group from its count, sums and products."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for row in b.to_pylist():
                centre = np.array([row[f"s{i}"] for i in range(_SIZE)]) / row["n"]
                spread = np.diag(np.square(LEAST_SPREAD))
                for i, j in _PAIRS:
                    product = row[f"p{i}{j}"] / row["n"] - centre[i] * centre[j]
                    spread[i, j] += product
                    spread[j, i] += product * (i != j)
                out.append({"like": row["like"], "centre": centre.tolist(),
                            "inverse": np.linalg.inv(spread).ravel().tolist()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("like", pa.string()), ("centre", pa.list_(pa.float64())),
                ("inverse", pa.list_(pa.float64()))]))

    return moments.mapInArrow(run, "like string, centre array<double>, inverse array<double>")


def robust_distances(measured: DataFrame, workspace: str) -> DataFrame:
    """``measured`` with ``distance``: the squared robust distance from the documents of
    the same language and source (null values are a group too).

    Documents that fail the plain rules have no part in the estimates and a null
    distance. Intermediate tables go to ``workspace``.
    """
    spark = measured.sparkSession
    columns = [x.alias(f"x{i}") for i, x in enumerate(features())]
    measured.select("*", F.to_json(F.struct("lang", "source")).alias("like"), *columns
                    ).write.parquet(f"{workspace}/measured")
    table = spark.read.parquet(f"{workspace}/measured")
    sound = table.where(~F.col("base_failed")).select("like", *[f"x{i}" for i in range(_SIZE)])

    quartiles = sound.groupBy("like").agg(*[
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(_SIZE)])
    # An interquartile range is 1.349 standard deviations of a normal distribution.
    scale = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + LEAST_SPREAD[i] ** 2
             for i in range(_SIZE)]
    estimate = quartiles.select(
        "like", F.array(*[F.col(f"q{i}")[1] for i in range(_SIZE)]).alias("centre"),
        F.array(*[1 / scale[i] if i == j else F.lit(0.0)
                  for i in range(_SIZE) for j in range(_SIZE)]).alias("inverse"))
    for step in range(REFINEMENTS):
        estimate.write.parquet(f"{workspace}/estimate-{step}")
        estimate = spark.read.parquet(f"{workspace}/estimate-{step}")
        away = sound.join(estimate, "like").withColumn("distance", _distance())
        core = away.groupBy("like").agg(
            F.percentile_approx("distance", CORE_SHARE).alias("most"))
        moments = away.join(core, "like").where("distance <= most").groupBy("like").agg(
            F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(_SIZE)],
            *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in _PAIRS])
        estimate = _invert(moments)
    return (table.join(estimate, "like", "left")
            .withColumn("distance", F.when(~F.col("base_failed"), _distance()))
            .drop("like", "centre", "inverse", *[f"x{i}" for i in range(_SIZE)]))


def judge(docs: DataFrame, workspace: str) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` of every document."""
    return robust_distances(measure(docs), workspace).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return judge(docs, new_workspace(spark, "quality")).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "distance")
