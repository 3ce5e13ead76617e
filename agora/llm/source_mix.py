"""Mixing sources to target weights by Sainte-Laguë apportionment.

A mix takes a given number of words, in blocks of equal size.  Each block goes to the
source with the highest quotient of its target and 1, 3, 5, ...; the blocks, in the order
they are given, fill the shards of the mix, so every shard and every run of shards is close
to the targets.  A source's documents then stand in a seeded random order, whose words are
cut into blocks, beginning again when all are taken.  The first shard takes as many of
these blocks as its quota says, the next one goes on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.textarrays import fresh_name
from agora.runtime import materialize
from agora.sources import read_table

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 8
SHARDS = 16
SEED = 11

#: Parts that each source's documents are dealt into, so that a large source spreads.
DEALS = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in ascending order, null last,
    weigh 3, 1, 2, 3, ...  They share 1.5 times all words by weight, but none gives more
    than twice its words: what is over goes to the others by weight.  So each gives the
    smaller of that limit and a level times its weight; the level follows from the sources
    in order of limit per weight, once those below it are known to be at their limit.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), 1 + (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS))
    limits = sizes.withColumn("weight", weight).withColumn("most", MOST_REPEATS * F.col("source_size"))
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = BUDGET * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    shared = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = limits.withColumn("level", left / shared)
    reached = F.max(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), reached * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def shard_quotas(targets: DataFrame, shards: int = SHARDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Whole blocks per source and shard: ``source``, ``shard`` and ``blocks``.

    The first shards together are apportioned like a mix of their own, and a shard gets
    what it adds.  Of a mix of h blocks over s sources, all quotients that an allotment of
    h - s/2 blocks by rounding reaches are surely among the highest, and none beyond that of
    h + s/2; only those between are ranked, about two for each source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total, sources = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    share = F.coalesce(F.try_divide("target", total), F.lit(0.0))
    houses = targets.select("source", "target", share.alias("share"), (sources / 2).alias("half"), total.alias("total"))
    houses = houses.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    house = F.round(F.col("total") / block_words * F.col("shard") / shards)
    rounded = lambda blocks: F.greatest(F.lit(0), F.floor(F.col("share") * blocks + 0.5)).cast("long")
    bounds = houses.withColumn("house", house).withColumns(
        {"sure": rounded(F.col("house") - F.col("half")), "most": rounded(F.col("house") + F.col("half"))}
    )
    mix = Window.partitionBy("shard")
    left = bounds.withColumn("left", F.col("house") - F.sum("sure").over(mix))
    open_seats = F.filter(F.sequence(F.col("sure"), F.col("most")), lambda seat: seat < F.col("most"))
    ranked = left.select("*", F.explode_outer(open_seats).alias("seat")).withColumn(
        "rank", F.row_number().over(mix.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc_nulls_last(), "source"))
    )
    won = F.count_if(F.col("seat").isNotNull() & (F.col("rank") <= F.col("left")))
    upto = ranked.groupBy("source", "shard").agg((F.first("sure") + won).alias("upto"))
    before = F.lag("upto", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return upto.select("source", "shard", (F.col("upto") - before).alias("blocks"))


def _key(seed: int) -> Column:
    """A seeded random number for each document, which also sets their order."""
    return F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))


def mix_sources(docs: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes; one row for each row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``, ``size`` (words,
    0 for a null text), ``source_size``, ``target`` (the words to take from the source),
    ``taken`` (those taken from this document, repeats counted), ``copies`` (for users who
    take whole documents: how often), ``shards`` (for each copy, the shard whose blocks it
    starts in, from 1) and ``key``, a hash of the document.  A null source is a source of its
    own.  Only the last document of a source is taken in part.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", group_of(F.col("source")).alias("group"), words.alias("size"), _key(seed).alias("key"))
    sized = materialize(sized.withColumn("deal", F.pmod("key", F.lit(DEALS))), "sizes")

    deals = sized.groupBy("group", "deal").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    deals = materialize(deals, "deals")
    targets = materialize(source_targets(deals.groupBy("source").agg(F.sum("words").alias("source_size"))), "targets")
    quotas = shard_quotas(targets, block_words=block_words)
    ends = quotas.withColumn("end", block_words * F.sum("blocks").over(Window.partitionBy("source").orderBy("shard")))
    # a source has one end for each shard
    ends = ends.groupBy(group_of(F.col("source")).alias("group")).agg(F.array_sort(F.collect_list("end")).alias("shard_ends"))
    words_taken = F.least(F.array_max("shard_ends"), MOST_REPEATS * F.col("source_size"))
    plan = targets.withColumn("group", group_of(F.col("source"))).join(ends, "group")
    plan = plan.select("group", "source_size", "target", "shard_ends", words_taken.alias("words_taken"))

    before = Window.partitionBy("group").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = deals.select("group", "deal", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("deal_start")).join(plan, "group")

    own = Window.partitionBy("group", "deal").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(own), F.lit(0))).join(starts, ["group", "deal"])
    start = F.col("deal_start") + F.col("start")
    rounds = F.coalesce(F.expr("words_taken div nullif(source_size, 0)"), F.lit(0))
    rest = F.col("words_taken") - rounds * F.col("source_size")
    again = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    copies = rounds + (start < rest).cast("long")
    shard_at = lambda word: F.least(F.size("shard_ends"), 1 + F.size(F.filter("shard_ends", lambda end: end <= word)))
    each_copy = F.filter(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda copy: copy < copies)
    return placed.select(
        "doc_id", "size", "source_size", "target",
        (rounds * F.col("size") + again).alias("taken"),
        copies.alias("copies"),
        F.transform(each_copy, lambda copy: shard_at(start + copy * F.col("source_size"))).alias("shards"),
        "key",
    )


def group_of(source: Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def repeat_by_mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as it is taken, or not at
    all, with its columns unchanged.  Rows that share ``doc_id`` and text are taken alike."""
    key, copies = fresh_name(docs, "key"), fresh_name(docs, "copies")
    chosen = mix_sources(docs, seed).where("copies > 0").groupBy(F.col("key").alias(key)).agg(F.max("copies").alias(copies))
    repeated = docs.withColumn(key, _key(seed)).join(chosen, key)
    return repeated.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all ``documents``: 1.5 times their words, sources weighing 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("copies", "key")
