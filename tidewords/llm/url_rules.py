"""Judges urls by allow and block rules on hosts and paths.

A host is written backwards (``blog.example.org`` as ``org.example.blog.``), so a
rule covers one interval of sorted hosts: its own host and every subdomain. Urls
and rules are sorted together and swept once. The sweep keeps a stack of the rules
whose interval is open; intervals nest or are apart, so a rule leaves the stack
when the first host outside it comes.

The sorted keys are cut into ranges of about equal size. A rule is sent to each
range that its interval meets, and a host with very many urls is spread over
several ranges.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewords.session import table_path

# Rules of the page table: host, path prefix, verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
RANGE_URLS = 200_000
_SAMPLED_KEYS_PER_RANGE = 50
_AFTER_ALL = "\U0010ffff"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case;
    empty for a null url or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                                  _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def backwards(host: Column) -> Column:
    """The host's labels in reverse order, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class OpenRules:
    """The rules whose host interval holds the current place of the sweep."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        known = self.stack[-1][1].get(path)
        if known is None or verdict > known[1]:
            self.stack[-1][1][path] = (rule, verdict)

    def judge(self, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = (None, None)
        for _, rules in self.stack:
            for size in {len(p) for p in rules}:
                found = rules.get(path[:size])
                if found and (best[0] is None or len(found[0]) >= len(best[0])):
                    best = found
        return best


def judge(urls: DataFrame, rules: DataFrame, ranges: int, default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict`` of every row of ``urls`` (``id, url``).

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains
    when the url's path starts with its path. The longest fitting rule wins (at
    equal length the one with the longer host; of two verdicts for one rule,
    block); with none, ``rule`` is null and the verdict is ``default``. A null or
    malformed url has an empty host and path and so no rule.
    """
    keyed = urls.select(
        F.col("id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.xxhash64("id").alias("spread")).withColumn("key", backwards(F.col("host")))
    # Cut points between ranges, as for any sort: a few keys for each range.
    step = max(1, urls.count() // (ranges * _SAMPLED_KEYS_PER_RANGE))
    seen = sorted((r.key, r.spread) for r in keyed.where(
        F.pmod(F.xxhash64("spread"), F.lit(step)) == 0).select("key", "spread").collect())
    cuts = [seen[len(seen) * i // ranges] for i in range(1, ranges)] if seen else []
    columns = "range int, key string, id long, host string, path string, rule string, verdict string"
    names = [c.split()[0] for c in columns.split(", ")]

    def place_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = [bisect_right(cuts, k) for k in
                  zip(b["key"].to_pylist(), b["spread"].to_pylist())]
            none = pa.nulls(len(at), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(at, pa.int32()), b["key"], b["id"], b["host"], b["path"], none, none],
                names=names)

    def place_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = [(at, r["key"], None, r["host"], r["path"], r["host"] + r["path"], r["verdict"])
                   for r in b.to_pylist()
                   for at in range(bisect_left(cuts, (r["key"], -2 ** 63)),
                                   bisect_right(cuts, (r["key"] + _AFTER_ALL, 0)) + 1)]
            if out:
                kinds = [pa.int32(), pa.string(), pa.int64(), *[pa.string()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, active = None, OpenRules()
        for b in batches:
            out = []
            for at, key, id_, host, path, rule, verdict in zip(*(c.to_pylist() for c in b.columns)):
                if at != here:
                    here, active = at, OpenRules()
                if rule is not None:
                    active.open(key, path, rule, verdict)
                else:
                    active.move(key)
                    found, verdict = active.judge(path)
                    out.append((id_, host, path, found, verdict or default))
            if out:
                kinds = [pa.int64(), *[pa.string()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                    names=["id", "host", "path", "rule", "verdict"])

    clean = rules.select("host", "path", "verdict").dropna().withColumn(
        "key", backwards(F.col("host")))
    placed = keyed.mapInArrow(place_urls, columns).unionByName(
        clean.mapInArrow(place_rules, columns))
    return (placed.repartition(ranges, "range")
            .sortWithinPartitions("range", "key", F.col("rule").isNull())
            .mapInArrow(sweep, "id long, host string, path string, rule string, verdict string"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host, path, winning rule and verdict of every page's url."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    judged = judge(pages.select(F.col("page_id").alias("id"), "url"), rules,
                   pages.count() // RANGE_URLS + 8)
    return judged.withColumnRenamed("id", "page_id")
