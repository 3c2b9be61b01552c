"""Line deduplication by winnowing over line hashes.

A *run* is a stretch of whole lines with at least ``min_words`` words. Every
smallest such run is a window, and the line with its lowest hash is its
fingerprint. Equal runs choose the same line, so places that share a run share a
fingerprint. Each place of a fingerprint is joined to the earliest one, and the
match is extended up and down as far as the lines agree. Places where they
don't agree throughout may share a longer run with a later place; those are
compared with each other by the runs around the fingerprint.

A line is deleted exactly if it lies in a run that occurs earlier: in a
document with a lower id, or higher up in the same one. The first occurrence
of a line is never deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.columns import row_key, staged, words

LAST = 2**63 - 1


def _run_length(near: Column, min_words: int) -> Column:
    """How many of the lines, ordered from one end, make the smallest run; null if they have too few words."""
    run = F.aggregate(
        near, F.struct(F.lit(0).alias("n"), F.lit(0).alias("words")),
        lambda a, x: F.when(a["words"] < min_words, F.struct(
            (a["n"] + 1).alias("n"), (a["words"] + x["words"]).alias("words"))).otherwise(a))
    return F.when(run["words"] >= min_words, run["n"])


def _within_reach(line: Column, near: Column, min_words: int) -> Column:
    """Those lines of ``near``, ordered away from ``line``, that a smallest run can have together with it."""
    reach = F.aggregate(
        near, F.struct(F.lit(0).alias("n"), F.lit(0).alias("between")),
        lambda a, x: F.struct(
            (a["n"] + (a["between"] + F.least(line["words"], x["words"]) < min_words).cast("int")).alias("n"),
            (a["between"] + x["words"]).alias("between")))
    return F.slice(near, 1, reach["n"])


def fingerprints(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Every place of a window's lowest line: ``doc_id``, ``doc_key``, ``line``, ``above`` and ``below``.

    ``line`` has ``hash``, ``no`` (from 0) and ``words``; ``above`` and ``below`` are the
    lines around it that its windows can have, nearest first. Lines without a word are passed over.
    """
    lines = docs.select("doc_id", row_key("doc_id", "text").alias("doc_key"), F.filter(
        F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x, i: F.struct(
            F.xxhash64(x).alias("hash"), (-i).alias("minus_no"), F.size(words(x)).alias("words"))),
        lambda x: x["words"] > 0).alias("_lines"))
    # A run has at most min_words lines, as each has a word. Positions in arrays count from 1.
    from_here = lambda i: F.slice("_lines", i, min_words)
    up_to_here = lambda i: F.reverse(F.slice(
        "_lines", F.greatest(i + 1 - min_words, F.lit(1)), F.least(i, F.lit(min_words))))
    # The smallest runs downwards and upwards from each line together cover any longer run.
    windows = F.concat(
        F.transform("_lines", lambda _, i: F.struct(
            (i + 1).alias("first"), _run_length(from_here(i + 1), min_words).alias("n"))),
        F.transform("_lines", lambda _, i: F.struct(
            (i + 2 - _run_length(up_to_here(i + 1), min_words)).alias("first"),
            _run_length(up_to_here(i + 1), min_words).alias("n"))))

    def lowest(window: Column) -> Column:
        run = F.slice("_lines", window["first"], window["n"])
        # Of equal lines the last counts, wherever the run stands.
        return (window["first"] - 1 + F.array_position(run, F.array_min(run))).cast("int")

    chosen = F.array_distinct(F.transform(F.filter(windows, lambda x: x["n"].isNotNull()), lowest))

    def place(i: Column) -> Column:
        line = F.element_at("_lines", i)
        return F.struct(
            line.alias("line"),
            _within_reach(line, F.slice(up_to_here(i), 2, min_words), min_words).alias("above"),
            _within_reach(line, F.slice("_lines", i + 1, min_words), min_words).alias("below"))

    # Only the lines around a fingerprint leave the row, never the whole document.
    numbered = lambda x: F.struct(x["hash"].alias("hash"), (-x["minus_no"]).alias("no"), x["words"].alias("words"))
    return lines.select("doc_id", "doc_key", F.explode(F.transform(chosen, place)).alias("_at")).select(
        "doc_id", "doc_key", numbered(F.col("_at.line")).alias("line"),
        F.transform("_at.above", numbered).alias("above"), F.transform("_at.below", numbered).alias("below"))


def _agreeing(lines: Column, hashes: Column) -> Column:
    """The first of ``lines`` up to where their hashes stop to agree with ``hashes``."""
    same = F.zip_with(lines, hashes, lambda x, h: F.coalesce(x["hash"] == h, F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs > 0, F.slice(lines, 1, (differs - 1).cast("int"))).otherwise(lines)


def _n_words(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda n, x: n + x["words"])


def repeated_runs(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Runs that occur earlier: ``doc_key``, ``doc_id``, ``first_line``, ``last_line``, ``kept_doc_id``.

    Lines are counted from 0. Lines without a word are passed over when runs
    are compared. Rows with equal id and text count as one document. ``kept_doc_id`` holds an earlier place.
    """
    places = staged(fingerprints(docs, min_words), "line-fingerprints")
    place = F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("id"), "doc_key", F.col("line.no").alias("no"))
    earliest = places.groupBy(F.col("line.hash").alias("hash")).agg(
        F.min(F.struct(place.alias("place"), F.col("above.hash").alias("above"), F.col("below.hash").alias("below"))).alias("_first"),
        F.count("*").alias("_n")).where("_n > 1").drop("_n")
    matches = places.withColumn("hash", F.col("line.hash")).join(earliest, "hash").where(place != F.col("_first.place")).select(
        "doc_id", "doc_key", "line", "above", "below", F.col("_first.place.id").alias("_kept"),
        _agreeing(F.col("above"), F.col("_first.above")).alias("_up"),
        _agreeing(F.col("below"), F.col("_first.below")).alias("_down"))
    whole = (F.size("_up") == F.size("above")) & (F.size("_down") == F.size("below"))
    unsettled = lambda c: F.when(~whole, F.col(c)).alias(c)
    matches = staged(matches.select(
        "doc_id", "doc_key", "line", "_kept", whole.alias("_whole"), unsettled("above"), unsettled("below"),
        F.coalesce(F.element_at("_up", F.nullif(F.size("_up"), F.lit(0)))["no"], "line.no").alias("first_line"),
        F.coalesce(F.element_at("_down", F.nullif(F.size("_down"), F.lit(0)))["no"], "line.no").alias("last_line"),
        (F.col("line.words") + _n_words(F.col("_up")) + _n_words(F.col("_down"))).alias("_words")), "line-matches")
    result = ["doc_key", "doc_id", "first_line", "last_line", F.nullif("_kept", F.lit(LAST)).alias("kept_doc_id")]
    extended = matches.where(F.col("_words") >= min_words).select(*result)

    # A settled place has the lines of the earliest one, so the others need comparing only among themselves.
    around = F.flatten(F.transform(F.sequence(F.lit(0), F.size("above")), lambda i: F.transform(
        F.sequence(F.lit(0), F.size("below")), lambda j: F.struct(
            i.alias("n_above"), F.concat(F.reverse(F.slice("above", 1, i)), F.array("line"), F.slice("below", 1, j)).alias("lines")))))
    runs = matches.where("not _whole").select("doc_id", "doc_key", "line", F.explode(
        F.filter(around, lambda x: _n_words(x["lines"]) >= min_words)).alias("_run")).select(
        "doc_id", "doc_key", "line", F.xxhash64("_run.n_above", "_run.lines.hash").alias("run"),
        F.element_at("_run.lines", 1)["no"].alias("first_line"), F.element_at("_run.lines", -1)["no"].alias("last_line"))
    seen = runs.groupBy("run").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first != _last")
    others = runs.join(seen, "run").where(place != F.col("_first")).withColumn("_kept", F.col("_first.id")).select(*result)
    return extended.unionByName(others)


def dedup_lines(docs: DataFrame, min_words: int = 5, count: str | None = "n_deleted_lines") -> DataFrame:
    """All rows and columns of ``docs`` with later repeated runs cut from ``text``, and how many lines went as ``count``.

    ``text`` changes only where lines are deleted. A document that repeats
    earlier ones throughout keeps its row, with no words left. Null texts stay
    null. A column of ``docs`` that has the name ``count`` is replaced; without
    a name, no column is added.
    """
    columns = [c for c in docs.columns if c != count]
    cut = repeated_runs(docs, min_words).groupBy("doc_key").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first_line", "last_line")))).alias("_cut"))
    rows = docs.select(F.struct(*columns).alias("_row"), row_key("doc_id", "text").alias("doc_key"))
    joined = rows.join(cut, "doc_key", "left").select(
        "_row", "_cut", F.when(F.col("_cut").isNotNull(), F.split("_row.text", "\n")).alias("_lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_cut")
    text = F.when(F.col("_cut").isNull(), F.col("_row.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in columns],
        *[F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")).alias(c) for c in [count] if c])
