"""Mixing sources to target weights, with exact block quotas for every output shard."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text, ending at ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How much to take of each source of ``rows`` (source, size): number, source, source_size, target.

    The sources in code point order, null last, get ``weights`` in turn and
    split ``share`` times all sizes by weight. None gets more than ``most``
    times its own size; the excess goes to the others by weight. With the
    sources in the order in which they reach their limit, the common level per
    unit of weight is the highest of what the remaining total and weight give.
    """
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    filling = Window.orderBy(limit / F.col("weight"), "number")
    spent = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sums.withColumn("number", turn)
        .withColumn("weight", weight)
        .withColumn("level", (F.sum("source_size").over(everything) * share - spent) / open_weight)
        .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
        .select("number", "source", "source_size", "target")
    )


def _left_share(quotas: Column, want: Column, seed: int) -> Column:
    """How many of ``want`` blocks, drawn at random from all of a node's, come from each source.

    A multivariate hypergeometric draw: one block after the other is taken with
    the chance that the blocks still wanted have among those still to come.
    """
    def as_long(value: Column) -> Column:
        return value.cast("long")

    def one_block(state: Column, _: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), "low", "high", state["rest"]), F.lit(1 << 40)) / float(1 << 40)
        hit = as_long(chance * state["rest"] < state["want"])
        return F.struct(
            (state["rest"] - 1).alias("rest"), (state["want"] - hit).alias("want"), (state["got"] + hit).alias("got")
        )

    def one_source(state: Column, quota: Column) -> Column:
        start = F.struct(state["rest"].alias("rest"), state["want"].alias("want"), as_long(F.lit(0)).alias("got"))
        drawn = F.aggregate(F.array_repeat(F.lit(0), quota.cast("int")), start, one_block)
        return F.struct(
            drawn["rest"].alias("rest"),
            drawn["want"].alias("want"),
            F.concat(state["left"], F.array(drawn["got"])).alias("left"),
        )

    total = F.aggregate(quotas, as_long(F.lit(0)), lambda a, b: a + b)
    start = F.struct(total.alias("rest"), as_long(want).alias("want"), F.expr("cast(array() as array<bigint>)").alias("left"))
    return F.aggregate(quotas, start, one_source)["left"]


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the block ``quotas`` (number, quota) of all sources among ``shards``: shard, number, first, last.

    A tree halves the shards again and again; each node's blocks are split by
    one random draw, so every shard gets its exact share of blocks and each
    source's quota is used up. ``first`` to ``last`` - 1 are the shard's draws
    of the source.
    """
    row = F.sort_array(F.collect_list(F.struct("number", F.col("quota").cast("long").alias("quota"))))
    node = quotas.agg(row.alias("all")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), F.col("all.number").alias("numbers"), F.col("all.quota").alias("quotas")
    )
    for _ in range(math.ceil(math.log2(shards))):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        want = F.round(total * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        split = node.withColumn("middle", middle).withColumn("left", _left_share(F.col("quotas"), want, seed))
        halves = F.array(
            F.struct("low", F.col("middle").alias("high"), F.col("left").alias("quotas")),
            F.struct(
                F.col("middle").alias("low"), "high", F.zip_with("quotas", "left", lambda a, b: a - b).alias("quotas")
            ),
        )
        node = split.select("numbers", F.explode(halves).alias("half")).select("numbers", "half.*").where("low < high")
    leaves = node.select(F.col("low").alias("shard"), F.explode(F.arrays_zip("numbers", "quotas")).alias("q"))
    upto = F.sum("q.quotas").over(Window.partitionBy("q.numbers").orderBy("shard"))
    return leaves.select("shard", F.col("q.numbers").alias("number"), (upto - F.col("q.quotas")).alias("first"), upto.alias("last"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 8,
    block_words: int = 100_000,
    seed: int = 42,
) -> DataFrame:
    """Draw ``docs`` (doc_id, source, size, ...) so that each source comes to its target size.

    Adds source_size, target, taken and draws. A source's documents are dealt
    into blocks of about ``block_words`` words, put in random order. The mix
    draws whole rounds of the blocks, then blocks of one more round until the
    target is reached; in the last block and its last document it stops at the
    word. ``draws`` lists the shard and the words of every time a document is
    taken, ``taken`` is their sum. The same input gives the same draws,
    however it is partitioned.

    Sources may be null. Rows that repeat a doc_id are drawn each for itself.
    A document without words is never drawn. Columns with the added names are
    replaced.
    """
    docs = docs.drop("source_size", "target", "taken", "draws")
    sources = stored(source_targets(docs, weights, share, most), "mix-sources")
    named = sources.withColumnRenamed("source", "__source")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    dealt = (
        docs.join(named, docs["source"].eqNullSafe(named["__source"]))
        .drop("__source")
        .withColumn("__block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), blocks))
    )

    # What the mix takes of each block: whole rounds, and words of one more.
    deck = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "__block"), "__block")
    before = F.coalesce(F.sum("words").over(deck.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rounds = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")
    block_plan = stored(
        dealt.groupBy("number", "__block", "source_size", "target")
        .agg(F.sum("size").alias("words"))
        .where("words > 0")
        .withColumn("rounds", rounds)
        .withColumn("part", F.greatest(F.lit(0), F.least("words", rest - before)))
        .withColumn("turn", F.row_number().over(deck) - 1)
        .withColumn("held", F.count("*").over(Window.partitionBy("number")))
        .withColumn("times", F.col("rounds") + (F.col("part") > 0).cast("int")),
        "mix-blocks",
    )
    quotas = block_plan.groupBy("number").agg(F.sum("times").alias("quota"))
    drawn = block_plan.where("times > 0").select(
        "number", "__block", "part", "rounds", "turn", "held", F.explode(F.expr("sequence(0, times - 1)")).alias("round")
    )
    place = F.col("round") * F.col("held") + F.col("turn")
    ranges = stored(shard_quotas(quotas, shards, seed), "mix-quotas")
    block_draws = (
        drawn.withColumn("place", place)
        .join(ranges, "number")
        .where("place >= first and place < last")
        .groupBy("number", "__block")
        .agg(
            F.max("part").alias("__part"),
            F.sort_array(F.collect_list(F.struct("round", "shard", (F.col("round") < F.col("rounds")).alias("whole")))).alias("__draws"),
        )
    )

    within = Window.partitionBy("number", "__block").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    start = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words = F.greatest(F.lit(0), F.least("size", F.col("__part") - F.col("__start")))
    draws = F.transform(
        "__draws", lambda d: F.struct(d["shard"].alias("shard"), F.when(d["whole"], F.col("size")).otherwise(words).alias("words"))
    )
    return (
        dealt.withColumn("__start", start)
        .join(stored(block_draws, "mix-draws"), ["number", "__block"], "left")
        .withColumn("draws", F.coalesce(F.filter(draws, lambda d: d["words"] > 0), F.expr("array()")))
        .withColumn("taken", F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"]))
        .select(*docs.columns, "source_size", "target", "taken", "draws")
    )


def mixed_documents(mix: DataFrame, seed: int = 42) -> DataFrame:
    """The documents as the mix holds them, one row for each draw, with ``shard`` and ``position``.

    Sorting a shard by ``position`` shuffles it. Texts stay whole: a document
    that a source's target would cut is taken if at least half of it is wanted.
    """
    rows = mix.withColumn("__draw", F.explode("draws")).drop("draws")
    return (
        rows.where(2 * F.col("__draw.words") >= F.col("size"))
        .withColumn("shard", F.col("__draw.shard"))
        .withColumn("position", F.xxhash64(F.lit(seed), "shard", "doc_id"))
        .drop("__draw")
    )
