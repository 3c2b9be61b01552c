"""Removing repeated export lines, keeping one line per reservation id, and comparing its versions.

Exact repeats are removed with a distinct on all columns: Spark hashes every
column, de-duplicates map-side first and shuffles only distinct lines.
Choosing one line per id (the latest export year) is an aggregate
``max_by`` over a struct of the line, so it too combines map-side
and a hot id costs one partial row per task instead of one task holding all
its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.parsing import year_of_source
from wayfarer.schema import EXPORT_COLUMNS, SOURCE_FILE
from wayfarer.sources.dimensions import broadcast_if_small

ID = "HistoricalReservationID"


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct export line; nulls compare equal to nulls."""
    return raw.distinct()


def latest_per_id(raw: DataFrame) -> DataFrame:
    """One line per reservation id: a line from the id's latest export year."""
    rest = [c for c in raw.columns if c != ID]
    year = year_of_source(SOURCE_FILE)
    # Order key: export year first; a hash of the line breaks ties, so that the choice doesn't depend on row order.
    order = F.struct(F.coalesce(year, F.lit(-(2 ** 31))).alias("y"), F.xxhash64(*rest).alias("h"))
    line = F.struct(*[F.col(c) for c in rest])
    return raw.groupBy(ID).agg(F.max_by(line, order).alias("_line")).select(ID, "_line.*")


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge export lines into a table keyed by id; the line from the later file wins.

    New ids are inserted, ids seen in a later file replace the stored line.
    Merging files one at a time in year order, all at once, or again after
    an interrupted run gives the same table, because the result is the
    latest line per id over the union, whatever was merged before.
    """
    return latest_per_id(existing.unionByName(incoming))


def reexport_changes(raw: DataFrame) -> DataFrame:
    """What changed when a later file exported a reservation again: one row per id, Year and column.

    A year's value of a column is the greatest text that any of the id's lines
    has there, and is compared with the value in the previous year that has the
    id. Null and a value differ. Lines without an id or a year are left out.

    Few reservations are exported in more than one year. They are found first,
    from two columns, so that only their lines are aggregated over all columns.
    """
    lines = raw.withColumn("Year", year_of_source(SOURCE_FILE)).where(F.col(ID).isNotNull() & F.col("Year").isNotNull())
    again = lines.groupBy(ID).agg(F.min("Year").alias("_first"), F.max("Year").alias("_last")).where("_first < _last").select(ID)
    compared = [c for c in EXPORT_COLUMNS if c != ID]
    versions = lines.join(broadcast_if_small(again), ID, "left_semi").groupBy(ID, "Year").agg(
        *[F.max(c).alias(c) for c in compared])
    before = F.lag(F.struct("Year", *compared)).over(Window.partitionBy(ID).orderBy("Year"))
    pairs = versions.withColumn("_before", before).where(F.col("_before").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"_before.{c}").alias("OldValue"), F.col(c).alias("NewValue")))
        for c in compared]))
    return pairs.select(ID, "Year", F.col("_before.Year").alias("PreviousYear"), F.explode(changed).alias("_change")).select(
        ID, "Year", "_change.column_name", "PreviousYear", "_change.OldValue", "_change.NewValue")
