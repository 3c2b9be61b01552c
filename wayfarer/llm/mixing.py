"""Mixing sources to target weights in equal blocks of words.

Targets share the corpus by weight, and none exceeds ``max_repeats`` times its
source. Sainte-Laguë apportionment turns them into whole blocks: each next
block goes to the source with the highest quotient ``weight / (2 * blocks + 1)``,
then to the shards of the source in the same way. A shard is a seeded share of
a source's documents laid end to end, so no task holds a whole source. Within
a shard a seeded sequence picks the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.columns import staged, words

# Larger than any shard's number of blocks, and prime, so steps of this length visit every block once.
STEP = 2_147_483_647


def apportion(parties: DataFrame, group: list[str], seats: str = "seats") -> DataFrame:
    """Add ``won`` to ``parties``: how many of its group's ``seats`` each party wins by ``weight``.

    Needs ``party`` (ties go to the lower one). Rounding at two divisors gives
    seats that are certain and seats that are open; only the quotients of the
    open ones, at most two for each party on average, are ranked.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    shares = parties.select(
        "*", F.sum("weight").over(whole).alias("_all"), F.count("*").over(whole).alias("_parties"))
    quota = lambda n: F.coalesce(F.floor(
        F.try_divide(F.col("weight") * F.greatest(n, F.lit(0.0)), F.col("_all")) + 0.5), F.lit(0))
    bounds = shares.select(
        "*", quota(F.col(seats) - F.col("_parties") / 2.0 - 1).alias("_sure"),
        quota(F.col(seats) + F.col("_parties") / 2.0 + 1).alias("_most"))
    bounds = bounds.withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
    open_seats = bounds.select(
        *group, "party", "weight", "_left",
        F.explode(F.when(F.col("_most") > F.col("_sure"), F.sequence("_sure", F.col("_most") - 1))).alias("_k"))
    order = Window.partitionBy(*(group or [F.lit(0)])).orderBy(F.desc(F.col("weight") / (2 * F.col("_k") + 1)), "party", "_k")
    extra = open_seats.select("*", F.row_number().over(order).alias("_rank")).where("_rank <= _left").groupBy(
        *group, "party").agg(F.count("*").alias("_extra"))
    return bounds.join(extra, [*group, "party"], "left").select(
        *parties.columns, (F.col("_sure") + F.coalesce("_extra", F.lit(0))).alias("won"))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``sources`` (``weight``, ``source_size``): words each one shall give.

    All sizes together are shared by weight; a target above ``max_repeats``
    times its source stops there and the rest share its excess by weight.
    Sources fill up in the order of limit over weight, so one pass over the
    sorted sources finds where sharing ends. There is one row per source.
    """
    ratio = F.try_divide(F.col("source_size") * F.lit(float(max_repeats)), F.col("weight"))
    before = Window.orderBy("_ratio", "party").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("_ratio", "party").rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    level = F.try_divide(
        F.sum("source_size").over(every) - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0)),
        F.sum("weight").over(after))
    levels = sources.withColumn("_ratio", ratio).withColumn("_level", level)
    # The first source that the level doesn't fill sets the level for all that follow.
    found = F.min(F.when(F.col("_level") < F.col("_ratio"), F.struct("_ratio", "party", "_level"))).over(every)["_level"]
    return levels.withColumn("_found", found).select(
        *sources.columns,
        F.least(F.coalesce(F.col("_found") * F.col("weight"), F.col("source_size") * float(max_repeats)),
                F.col("source_size") * float(max_repeats)).cast("double").alias("target"))


def cyclic_weights(weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> Column:
    """Weights given in turn to the sources in code point order, null last. For :func:`mix`."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))


def mix(
    docs: DataFrame, weight: Column, max_repeats: int = 3, block_words: int = 32,
    shard_words: int = 50_000_000, seed: int = 17,
) -> DataFrame:
    """All rows and columns of ``docs``, with how often the mix takes which of their words.

    ``weight`` is a column over one row per source (``source``,
    ``source_size``). Adds ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words the mix takes, repeats counted) and ``parts``: an array
    of (first word, words, times). A smaller ``block_words`` follows the
    targets closer, with more parts. Null and empty texts have size 0 and give
    nothing. The same rows and seed give the same mix. Columns of ``docs`` with
    the added names are replaced.
    """
    added = ["size", "source_size", "target", "taken", "parts"]
    columns = [c for c in docs.columns if c not in added]
    sized = docs.select(
        F.struct("doc_id", "source", F.xxhash64("text", F.lit(seed)).alias("text")).alias("_at"),
        F.size(words(F.coalesce("text", F.lit("")))).cast("long").alias("size"))
    # One short row for each distinct document; copies with equal id, source and text lie one after the other.
    places = staged(sized.groupBy("_at").agg(F.max("size").alias("size"), F.count("*").alias("copies")), "mix-sizes")
    sources = places.groupBy(F.col("_at.source").alias("source")).agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    sources = sources.select("*", weight.alias("weight"), F.xxhash64("source", F.col("source").isNull()).alias("party"))
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    targets = source_targets(sources, max_repeats).withColumn("seats", blocks)
    won = apportion(targets.withColumnRenamed("weight", "_given").withColumn("weight", F.col("target")), [])
    won = staged(won.select(
        F.col("party").alias("source_key"), "source_size", "target", F.col("won").alias("seats"),
        F.ceil(F.col("source_size") / shard_words).alias("n_shards")), "mix-sources")

    source_key = F.xxhash64(F.col("_at.source"), F.col("_at.source").isNull())
    placed = places.select("*", source_key.alias("source_key")).join(won, "source_key")
    mixed = F.xxhash64("_at", F.lit(seed))
    placed = placed.withColumn("shard", F.pmod(mixed, F.greatest("n_shards", F.lit(1)))).withColumn("_order", F.xxhash64(mixed))
    shard = Window.partitionBy("source_key", "shard").orderBy("_order", "_at").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(shard), F.lit(0)))
    shards = placed.groupBy("source_key", "shard").agg(
        F.first("seats").alias("seats"), F.sum(F.col("size") * F.col("copies")).cast("double").alias("weight")
    ).withColumnRenamed("shard", "party")
    quotas = apportion(shards, ["source_key"]).select(
        "source_key", F.col("party").alias("shard"), F.ceil(F.col("weight") / block_words).alias("n_blocks"), "won")
    placed = placed.join(quotas, ["source_key", "shard"])
    rows = docs.select(
        F.struct(*columns).alias("_row"),
        F.struct("doc_id", "source", F.xxhash64("text", F.lit(seed)).alias("text")).alias("_at"))
    repeated = _numbered(rows.join(places.where("copies > 1").select("_at"), "_at", "left_semi"))
    return _take(
        rows.withColumn("_copy", F.lit(0).cast("long")).join(placed.where("copies = 1"), "_at").unionByName(
            repeated.join(placed.where("copies > 1"), "_at")),
        max_repeats, block_words, seed)


def _numbered(rows: DataFrame, groups: int = 1000) -> DataFrame:
    """Add ``_copy``: the rows of each ``_at`` numbered from 0, counted in ``groups`` so that no task has all of them."""
    rows = staged(rows.withColumn("_no", F.monotonically_increasing_id()), "mix-copies").withColumn(
        "_group", F.col("_no") % groups)
    before = Window.partitionBy("_at").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_at", "_group").agg(F.count("*").alias("_n")).select(
        "_at", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_at", "_group").orderBy("_no"))
    return rows.withColumn("_within", within).join(counts, ["_at", "_group"]).select(
        "_row", "_at", (F.col("_before") + F.col("_within") - 1).alias("_copy"))


def _take(placed: DataFrame, max_repeats: int, block_words: int, seed: int) -> DataFrame:
    """Pick the blocks of each shard and cut them at the bounds of its documents."""
    n = F.greatest("n_blocks", F.lit(1))
    quota = F.least("won", n * max_repeats)
    start = F.col("start") + F.col("_copy") * F.col("size")
    end = start + F.col("size")
    # Every block is taken quota / n times, rounded down; the rest of the quota goes to blocks picked by steps.
    times = lambda block: F.floor(quota / n) + F.when(
        F.pmod(block * F.lit(STEP) + F.abs(F.xxhash64("source_key", "shard", F.lit(seed)) % n), n) < quota % n, 1).otherwise(0)
    first, last = F.floor(start / block_words), F.floor((end - 1) / block_words)
    parts = F.when(F.col("size") > 0, F.filter(F.transform(F.sequence(first, last), lambda b: F.struct(
        (F.greatest(b * block_words, start) - start).alias("first_word"),
        (F.least((b + 1) * block_words, end) - F.greatest(b * block_words, start)).alias("n_words"),
        times(b).alias("times"))), lambda x: x["times"] > 0)).otherwise(
            F.array().cast("array<struct<first_word:bigint,n_words:bigint,times:bigint>>"))
    return placed.withColumn("parts", parts).select(
        "_row.*", "size", "source_size", "target",
        F.aggregate("parts", F.lit(0).cast("long"), lambda a, x: a + x["n_words"] * x["times"]).alias("taken"), "parts")
