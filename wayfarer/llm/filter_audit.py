"""Audit of filters that are applied one after the other: what each one removes depends on those before it.

Every filter has a table of the ids that fail it. What is left after any set of
filters are the ids without a row in their tables (a left-anti join); what the
next filter removes are the ids of its table that are still there (left-semi),
and its other ids are redundant, since an earlier filter took them. The order of
earlier filters makes no difference to this, so the joins run once for each set,
and all orders are put together from these counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.columns import staged

# Copies of a very frequent text are compared in this many parts.
PARTS = 64
# The report has a row for every order of the filters, so their number is limited.
MAX_FILTERS = 7


def _sorted(df: DataFrame) -> DataFrame:
    """``df`` for a merge join, whatever its size is thought to be.

    Spark takes the exploded tables here for as small as the files they come
    from. It would gather them in the driver to broadcast them, many times larger.
    """
    return df.hint("merge")


def numbered(docs: DataFrame, part: Column, checks: Mapping[str, Column]) -> DataFrame:
    """Every row with a number of its own, its ``part``, a digest of its text and the names of the checks it fails.

    Written as a table, so that the numbers stay the same. A check that gives null isn't failed.
    """
    failed = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in checks.items()]))
    return staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), failed.alias("failed")), "audited-rows")


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows whose text a smaller ``doc_id`` has too. Null ids are neither smaller nor larger than others."""
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    spread = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("piece"))
    return rows.withColumn("piece", (F.col("row") % PARTS).cast("int")).join(_sorted(spread), ["digest", "piece"]).where(
        "doc_id > first").select(*rows.columns)


def failing_ids(rows: DataFrame, more: Mapping[str, DataFrame], filters: Sequence[str]) -> DataFrame:
    """One table of failing rows for each filter, from the ``failed`` names of rows and from ``more`` tables.

    They lie in one folder each; the result reads them all, with the filter's position in ``filters``.
    """
    ids = ["row", "doc_id", "part"]
    found = rows.select(*ids, F.explode("failed").alias("filter"))
    for name, table in more.items():
        found = found.unionByName(table.select(*ids, F.lit(name).alias("filter")))
    position = F.array_position(F.array(*[F.lit(f) for f in filters]), F.col("filter")).cast("int") - 1
    return staged(found.select(*ids, position.alias("filter")), "failing-ids", partition="filter")


def _bit(position: str) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.col(position))


def _counts(rows: DataFrame, failing: DataFrame, labels: DataFrame, n: int) -> DataFrame:
    """For each part, filter and set of earlier filters (``before``, as bits): kept before it, removed, redundant and lost labels."""
    bit = _bit("filter")
    sets = F.sequence(F.lit(0), F.lit(2 ** n - 1))
    # Rows that fail nothing survive every set of filters and are only counted.
    sound = rows.join(_sorted(failing), "row", "left_anti").groupBy("part").agg(F.count(F.lit(1)).alias("sound"))
    troubled = rows.join(_sorted(failing), "row", "left_semi").select("row", "part", F.explode(sets).alias("before"))
    applied = failing.select("row", F.explode(F.filter(sets, lambda s: s.bitwiseAND(bit) != 0)).alias("before"))
    survivors = troubled.join(_sorted(applied), ["row", "before"], "left_anti")

    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    next_up = failing.join(_sorted(marks), "doc_id", "left").select(
        "row", "part", "filter", "good", "toxic", F.explode(F.filter(sets, lambda s: s.bitwiseAND(bit) == 0)).alias("before"))
    keys = ["part", "filter", "before"]
    removed = next_up.join(_sorted(survivors), ["row", "before"], "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
    redundant = next_up.join(_sorted(survivors), ["row", "before"], "left_anti").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("redundant"))

    left = survivors.groupBy("part", "before").agg(F.count(F.lit(1)).alias("left"))
    every = rows.select("part").distinct().withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).withColumn(
        "before", F.explode(F.filter(sets, lambda s: s.bitwiseAND(bit) == 0)))
    joined = every.join(sound, "part", "left").join(left, ["part", "before"], "left").join(
        removed, keys, "left").join(redundant, keys, "left").na.fill(0)
    return joined.withColumn("kept", F.col("sound") + F.col("left") - F.col("removed"))


def audit(rows: DataFrame, failing: DataFrame, labels: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every filter does at every place of every order, for each part.

    ``rows`` comes from :func:`numbered` and ``failing`` from
    :func:`failing_ids`; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    Returns ``part``, ``filter_order``, ``step`` and the counts ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing this filter only), ``good_lost``, ``toxic_lost``
    and ``shapley`` (removed by the filter, summed over all orders).

    An id with several labels counts as good or toxic if one of them says so. Rows
    without an id count, but have no labels. A table without rows has no parts and no result.
    """
    n = len(filters)
    if not 1 <= n <= MAX_FILTERS or len(set(filters)) < n:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters with different names")
    counts = staged(_counts(rows, failing, labels, n), "filter-counts")
    # The number of orders in which exactly this set of filters comes before the filter.
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before") + 1)
    alone = _bit("filter").bitwiseOR(F.col("before")) == 2 ** n - 1
    overall = counts.groupBy("part", "filter").agg(
        F.sum(F.when(alone, F.col("removed"))).alias("unique_fails"), F.sum(F.col("removed") * orders).alias("shapley"))
    steps = [("".join(filters[i] for i in order), step + 1, order[step], sum(1 << i for i in order[:step]))
             for order in permutations(range(n)) for step in range(n)]
    places = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return counts.join(overall, ["part", "filter"]).join(F.broadcast(places), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
