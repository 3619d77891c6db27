"""Mixes sources to target weights by drawing fixed-length blocks of words.

The documents of a source, one after another, form a stream that is cut into blocks of one
length. Each source gets as many slots as its target asks for, the last one cut to the
target, and every slot draws an output shard; a source's counts over the shards are thus one
multinomial draw. A pseudorandom permutation of the source's block numbers says which block
a slot takes, and a fresh one when all blocks are used up, so no block comes a third time
before all have come twice. Slots and blocks meet in a join on the block number.

Nothing depends on the order of rows or tasks: the same input gives the same mix. A null text
has no words, and nothing is taken of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewords.session import new_workspace, table_path

# Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = [3, 1, 2]
# Words to take, as a share of all there are, and how often a source may be repeated.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 2048
SHARD_BLOCKS = 512
ROUNDS = 12
# Documents that are lined up in one task, and slots that one task draws.
_CHUNK_DOCUMENTS = 10_000
_RUN_SLOTS = 10_000
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: list[int] | None = None) -> DataFrame:
    """``source, number, source_size, target`` of every source.

    All targets together are ``TOTAL_SHARE`` of all words. Shares follow the weights,
    but stop at ``MOST_REPEATS`` times the source's size, and the others share the rest.
    """
    weights = weights or WEIGHTS
    everything = Window.partitionBy()
    ranked = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = (ranked.withColumn("weight", F.array(*map(F.lit, weights))[
        F.col("number") % len(weights)])
        .withColumn("most", F.col("source_size") * float(MOST_REPEATS))
        .withColumn("total", F.sum("source_size").over(everything) * TOTAL_SHARE))
    # Sources reach their limit in the order of limit to weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    share = (F.col("total") - F.coalesce(before, F.lit(0.0))) / open_weight
    limited = weighed.withColumn("full", share * F.col("weight") >= F.col("most"))
    left = F.col("total") - F.coalesce(
        F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return limited.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(
        left * F.col("weight") / free)).select("source", "number", "source_size", "target")


def shuffled(index: Column, size: Column, *key: Column) -> Column:
    """A keyed permutation of the numbers below ``size``.

    In each round every number has one partner, and a keyed bit that both share says
    whether they swap places; so it is a permutation for any size.
    """
    def turn(at: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(number, *key), size) - at, size)
        swap = F.xxhash64(F.greatest(at, partner), number, *key).bitwiseAND(1) == 1
        return F.when(swap, partner).otherwise(at)

    return F.reduce(F.array(*map(F.lit, range(ROUNDS))), index, turn)


def _blocks() -> Column:
    """The number of blocks of a source. Their lengths differ by one word at most."""
    return F.ceil(F.col("source_size") / BLOCK_WORDS)


def draw_slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """``number, shard, turn, block, most`` of every block in the mix: the shard that its slot
    draws, how often the source was used up before, and how many words are taken at most."""
    rest = F.col("wanted") % F.col("source_size")
    length = F.col("source_size") / F.col("blocks")
    planned = (targets.where("source_size > 0").withColumn("blocks", _blocks())
               .withColumn("wanted", F.round("target").cast("long"))
               .withColumn("slots", F.floor(F.col("wanted") / F.col("source_size")) * F.col("blocks")
                           + F.ceil(rest / length))
               .withColumn("last", F.when(rest > 0, F.round(rest - (F.ceil(rest / length) - 1) * length)))
               .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy())
                                            / SHARD_BLOCKS)).where("slots > 0"))
    total = planned.agg(F.sum("slots")).first()[0] or 0
    # In two steps, so that no source is unrolled by a single task.
    runs = planned.withColumn("run", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _RUN_SLOTS)))).repartition(
            total // _RUN_SLOTS + 1, "number", "run")
    first = F.col("run") * _RUN_SLOTS
    slots = runs.withColumn("slot", F.explode(F.sequence(
        first, F.least(first + _RUN_SLOTS, "slots") - 1)))
    place, turn = F.col("slot") % F.col("blocks"), F.floor(F.col("slot") / F.col("blocks"))
    return slots.select(
        "number", F.pmod(F.xxhash64(F.lit(seed), "number", "slot"), "shards").alias("shard"),
        turn.alias("turn"), shuffled(place, F.col("blocks"), F.lit(seed), F.col("number"),
                                     turn).alias("block"),
        F.when(F.col("slot") == F.col("slots") - 1, F.col("last")).cast("long").alias("most"))


def document_blocks(sized: DataFrame, chunks: int) -> DataFrame:
    """``doc_id, number, block, place, first, words``: the words, from ``first`` on, that each
    document has in a block, where they begin at ``place``. ``sized`` has ``doc_id, number,
    source_size, size``."""
    dealt = sized.where("size > 0").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    # Running sums within chunks, and over chunks: no source is summed in one task.
    starts = dealt.groupBy("number", "chunk").agg(F.sum("size").alias("own")).withColumn(
        "chunk_start", F.sum("own").over(Window.partitionBy("number").orderBy("chunk")) - F.col("own"))
    within = F.sum("size").over(Window.partitionBy("number", "chunk").orderBy("doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.withColumn("within", within).join(
        starts.drop("own"), ["number", "chunk"]).withColumn(
            "start", F.col("chunk_start") + F.col("within"))
    end = F.col("start") + F.col("size")
    # The first blocks of a source are one word longer than the others.
    short, longer = F.floor(F.col("source_size") / _blocks()), F.col("source_size") % _blocks()

    def block_of(word: Column) -> Column:
        beyond = word - longer * (short + 1)
        return F.when(beyond < 0, F.floor(word / (short + 1))).otherwise(longer + F.floor(beyond / short))

    def start_of(block: Column) -> Column:
        return block * short + F.least(block, longer)

    cut = placed.withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(end - 1))))
    low = F.greatest("start", start_of(F.col("block")))
    high = F.least(end, start_of(F.col("block") + 1))
    return cut.select("doc_id", "number", "block", (low - start_of(F.col("block"))).alias("place"),
                      (low - F.col("start")).alias("first"), (high - low).alias("words"))


def size_documents(docs: DataFrame, workspace: str) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes with their source's number and target, and the sources."""
    spark = docs.sparkSession
    docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                .cast("long").alias("size")).write.parquet(f"{workspace}/sizes")
    sizes = spark.read.parquet(f"{workspace}/sizes")
    source_targets(sizes).write.parquet(f"{workspace}/targets")
    targets = spark.read.parquet(f"{workspace}/targets")
    named = targets.withColumnRenamed("source", "named")
    return sizes.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"), targets


def fill_shards(docs: DataFrame, workspace: str) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and what the shards take of them: ``doc_id, shard, turn, first,
    words``. Every slot of a shard takes its block."""
    sized, targets = size_documents(docs, workspace)
    parts = document_blocks(sized, sized.count() // _CHUNK_DOCUMENTS + 1)
    words = F.least("words", F.coalesce(F.col("most") - F.col("place"), "words"))
    taken = parts.join(draw_slots(targets), ["number", "block"]).withColumn("words", words)
    return sized, taken.where("words > 0").select("doc_id", "shard", "turn", "first", "words")


def mix(docs: DataFrame, workspace: str, shard: str | None = "shard") -> DataFrame:
    """The mixed documents: the columns of ``docs``, and each row's output shard in the column
    ``shard``, unless that is None. It must not be a column of ``docs``.

    A row has the words that one shard takes of a document; a document that lies in several
    blocks is thus divided, and comes again when its source is repeated.
    """
    if shard in docs.columns:
        raise ValueError(f"the documents have a column {shard} already")
    _, taken = fill_shards(docs, workspace)
    rows = taken.groupBy("doc_id", "turn", "shard").agg(F.sort_array(F.collect_list(
        F.struct("first", "words"))).alias("spans"))
    copies = rows.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "spans")).alias("__copies"))
    words = F.regexp_extract_all("text", F.lit(rf"{_WORD}[\x20\x09-\x0D]*"), F.lit(0))
    mixed = docs.join(copies, "doc_id").withColumn("__words", words).withColumn(
        "__copy", F.explode("__copies"))
    text = F.array_join(F.transform("__copy.spans", lambda s: F.array_join(F.slice(
        "__words", (s["first"] + 1).cast("int"), s["words"].cast("int")), "")), "")
    return mixed.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
            *docs.columns, *([F.col("__copy.shard").alias(shard)] if shard else []))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's target."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sized, shares = fill_shards(docs, new_workspace(spark, "mixing"))
    taken = shares.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
