"""Mixing sources to target weights with integer block quotas.

The wanted number of words is divided among the sources by weight, none above
a number of passes over its own text.  Each source is dealt into shards of a
bounded size.  Sainte-Laguë apportionment then gives every shard a whole
number of equal blocks: block k of a shard has the quotient
``target / (2k - 1)``, and the highest quotients win.  Within a shard the
documents lie end to end in a seeded order; whole passes come first, and the
remaining blocks are a run around the shard from a seeded block on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselens.llm.storage import stored, table
from courselens.operators.ranking import rank_all

BLOCK_WORDS = 64
SHARD_WORDS = 200_000
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
SEED = 7


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as 0."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, passes: float = MAX_PASSES
) -> DataFrame:
    """Per source: ``source_size`` and ``target``, the words that the mix wants from it.

    The sources take the weights in turn, in the order of their names' code
    points with null last.  Where a source's part of ``share`` times all words
    exceeds ``passes`` times its size, it gets that much, and the others share
    the excess by weight.  ``sizes`` has the columns source and size.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row a source from here on.
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    ).withColumns({"most": F.col("source_size") * float(passes), "fill": F.col("source_size") * float(passes) / F.col("weight")})
    # Sources reach their limit in the order of limit / weight.  If all up to a
    # source have reached it, the rest share what is left at this rate.
    so_far = everything.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * float(share)
    rate = (wanted - F.coalesce(F.sum("most").over(so_far), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0.0))
    )
    return (
        ranked.withColumn("rate", rate)
        .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("fill"), F.col("rate"))).over(everything))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("rate") * F.col("weight"), "most")).alias("target"))
    )


def _quotients_from(quotient: Column, wanted: Column) -> Column:
    """How many of the quotients wanted / 1, wanted / 3, wanted / 5, ... are at least ``quotient``."""
    k = F.floor((wanted / quotient + 1) / 2)
    # Rounding may put the division one off; the quotients themselves decide.
    return k + (wanted / (2 * k + 1) >= quotient).cast("int") - ((k > 0) & (wanted / (2 * k - 1) < quotient)).cast("int")


def block_quotas(shards: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """``shards`` (with a column ``wanted``, in words) with ``quota``: its number of blocks by Sainte-Laguë.

    ``blocks`` blocks go to the highest quotients.  A shard has ``wanted / 2q``
    quotients from q on, give or take a half.  So the last quotient that wins
    lies between ``words / (2 * blocks + shards)`` and ``words / (2 * blocks -
    shards)``.  All above win, and those between, at most two a shard on
    average, are ranked in parallel.  Equal quotients go by source (null last),
    then shard.
    """
    words, n = shards.where("wanted > 0").agg(F.coalesce(F.sum(F.col("wanted").cast("decimal(38,6)")), F.lit(0)).cast("double"), F.count("*")).first()
    blocks = round(words / block)
    if not blocks:
        return shards.withColumn("quota", F.lit(0).cast("long"))
    # A little wider, against rounding.
    low = F.lit(words / (2 * blocks + n) * (1 - 1e-9))
    high = F.lit(words / (2 * blocks - n) * (1 + 1e-9) if 2 * blocks > n else float("inf"))
    wanted = F.greatest("wanted", F.lit(0.0))
    counted = stored(
        shards.withColumns(
            {"sure": _quotients_from(high, wanted).cast("long"), "possible": _quotients_from(low, wanted).cast("long")}
        ),
        "mixing_shards",
    )
    left = blocks - (counted.agg(F.sum("sure")).first()[0] or 0)
    between = (
        counted.where("possible > sure")
        .select("source", "shard", "wanted", F.explode(F.sequence(F.col("sure") + 1, F.col("possible"))).alias("k"))
        .withColumn("quotient", F.col("wanted") / (2 * F.col("k") - 1))
    )
    won = (
        rank_all(between, [F.desc("quotient"), F.col("source").asc_nulls_last(), F.col("shard"), F.col("k")], "place")
        .where(F.col("place") <= left)
        .groupBy("source", "shard")
        .agg(F.count("*").alias("won"))
    )
    same = F.col("s.source").eqNullSafe(F.col("w.source")) & (F.col("s.shard") == F.col("w.shard"))
    return (
        counted.alias("s")
        .join(won.alias("w"), same, "left")
        .select(*(f"s.{c}" for c in shards.columns), (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    passes: int = MAX_PASSES,
    seed: int = SEED,
    block: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """One row per input row (doc_id, text, source): ``size``, ``source_size``, ``target`` and ``taken`` words.

    Reruns with the same seed agree.  Texts without words take part with size
    0.  A null source is a source of its own.  Rows that repeat an id count
    each for itself.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing_sizes")
    targets = source_targets(sizes, weights, share, passes)
    order = F.xxhash64(F.lit(seed), "doc_id")
    # One row a source: far fewer than documents, so Spark may broadcast them.
    dealt = (
        sizes.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.doc_id", "d.source", "size", "source_size", "target")
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.ceil(F.col("source_size") / shard_words) + 1))
    )
    # Whole numbers are added up, so the order of the rows changes nothing.
    shards = (
        dealt.groupBy("source", "shard")
        .agg(F.sum("size").alias("shard_size"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
        .withColumn("wanted", F.col("shard_size") * F.col("target") / F.greatest("source_size", F.lit(1)))
        .drop("target", "source_size")
    )
    quotas = (
        block_quotas(shards, block)
        .withColumn("words", F.least(F.col("quota") * block, F.col("shard_size") * passes))
        .withColumn("whole", F.coalesce(F.expr("words div nullif(shard_size, 0)"), F.lit(0)))
        .withColumn("rest", F.col("words") - F.col("whole") * F.col("shard_size"))
    )
    shard = Window.partitionBy("source", "shard")
    start = F.pmod(F.xxhash64(F.lit(seed + 2), "d.source", "d.shard"), F.greatest(F.ceil(F.col("shard_size") / block), F.lit(1))) * block
    placed = (
        dealt.alias("d")
        .join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.shard") == F.col("q.shard")))
        .select("d.*", "shard_size", "whole", "rest", start.alias("start"))
        .withColumn("end", F.sum("size").over(shard.orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("begin", F.col("end") - F.col("size"))
    )

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.least("end", high) - F.greatest("begin", low), F.lit(0))

    stop = F.col("start") + F.col("rest")
    drawn = overlap(F.col("start"), stop) + overlap(F.lit(0), stop - F.col("shard_size"))
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + drawn).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """``docs`` as the mix takes them: left out, once or several times, all columns unchanged.

    A document that is taken in part comes once more with the probability of
    that part, so that every source's words stay near its target.  Documents
    without words are left out.  Rows without a doc_id take part like others;
    rows that repeat a doc_id and a size come equally often.
    """
    share = F.col("taken") / F.col("size")
    chance = F.pmod(F.xxhash64(F.lit(seed + 3), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    copies = (
        mix(docs, seed=seed, **settings)
        .where("taken > 0")
        .groupBy("doc_id", "size")
        .agg(F.max((F.floor(share) + (chance < share % 1).cast("int")).cast("int")).alias("copies"))
        .where("copies > 0")
    )
    same_row = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (word_count(F.col("d.text")) == F.col("c.size"))
    taken = docs.alias("d").join(copies.alias("c"), same_row)
    repeated = F.explode(F.sequence(F.lit(1), F.col("c.copies")))
    return taken.select(F.struct("d.*").alias("document"), repeated).select("document.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: weights 3, 1, 2 in turn, 150 % of all words, at most two passes."""
    return mix(table(spark, data_dir, "documents"))
