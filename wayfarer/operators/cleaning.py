"""Cleaning the raw exports into one typed, geocoded reservations table.

The whole job is one narrow pipeline per input split: typed projection,
required-field filter, stay length and stay filter, a broadcast hash join to
the ZIP centroid lookup, and the geodesic distance. Nothing shuffles the fact
rows, only coordinates leave the JVM (for the distance, in Arrow batches), and
filters run before the join and the distance so dropped lines cost no trigonometry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geodesic import with_geodesic_miles
from wayfarer.functions.parsing import (
    clean_text,
    normalize_zip,
    parse_date,
    parse_double,
    parse_int,
    parse_money,
    year_of_source,
)
from wayfarer.schema import CLEAN_COLUMNS, EQUIPMENT, MAX_NIGHTS_EXCLUSIVE, REQUIRED, SOURCE_FILE
from wayfarer.sources.dimensions import broadcast_if_small, centroid_lookup, facility_dimension

# Reasons a line is dropped, in the order they are checked.
REJECT_REASONS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("order_number", ("OrderNumber",)),
    ("facility_id", ("FacilityID",)),
    ("facility_location", ("FacilityLongitude", "FacilityLatitude")),
    ("customer_zip", ("CustomerZIP",)),
    ("customer_state", ("CustomerState",)),
    ("start_date", ("StartDate",)),
    ("end_date", ("EndDate",)),
)
STAY_REASON = "stay_length"


def typed_columns() -> dict[str, Column]:
    """The typed projection of the export columns the analysis uses, by name."""
    cols: dict[str, Column] = {
        "Year": year_of_source(SOURCE_FILE),
        "OrderNumber": clean_text("OrderNumber"),
        "UseType": clean_text("UseType"),
        "FacilityID": parse_int("FacilityID"),
        "FacilityZIP": normalize_zip("FacilityZIP"),
        "FacilityState": clean_text("FacilityState"),
        "FacilityLongitude": parse_double("FacilityLongitude"),
        "FacilityLatitude": parse_double("FacilityLatitude"),
        "CustomerZIP": normalize_zip("CustomerZIP"),
        "CustomerState": clean_text("CustomerState"),
        "TotalPaid": parse_money("TotalPaid"),
        "StartDate": parse_date("StartDate"),
        "EndDate": parse_date("EndDate"),
        "NumberOfPeople": parse_int("NumberOfPeople"),
    }
    for c in EQUIPMENT:
        cols[c] = parse_int(c)
    return cols


def typed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed projection of raw export lines, plus ``LengthOfStay``.

    ``keep`` names raw columns to carry along unchanged (for example the id
    and file name, for quarantine and lineage).
    """
    cols = typed_columns()
    out = raw.select(*[F.col(k) for k in keep], *[v.alias(k) for k, v in cols.items()])
    return out.withColumn("LengthOfStay", F.datediff("EndDate", "StartDate"))


def has_required() -> Column:
    """True when none of the required typed fields is null."""
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return ok


def plausible_stay(max_nights: int = MAX_NIGHTS_EXCLUSIVE) -> Column:
    """Stays shorter than ``max_nights``; zero and negative lengths pass, null does not."""
    return F.col("LengthOfStay") < max_nights


def geocode(df: DataFrame, centroids: DataFrame, zip_col: str = "CustomerZIP") -> DataFrame:
    """Add CustomerLatitude and CustomerLongitude from the centroid table by ZIP.

    A left join against the broadcast lookup: every input row is kept once,
    with null coordinates when the ZIP has no centroid.
    """
    look = centroid_lookup(centroids).select(
        F.col("zip").alias("_zip"),
        F.col("lat").alias("CustomerLatitude"),
        F.col("lng").alias("CustomerLongitude"),
    )
    return df.join(look, df[zip_col] == look["_zip"], "left").drop("_zip")


def add_distance(df: DataFrame) -> DataFrame:
    """Add DistanceTraveled, facility to customer centroid, in miles on WGS-84."""
    return with_geodesic_miles(
        df, "DistanceTraveled",
        "FacilityLatitude", "FacilityLongitude", "CustomerLatitude", "CustomerLongitude",
    )


def clean(
    raw: DataFrame,
    centroids: DataFrame,
    keep: Sequence[str] = (),
    max_nights: int = MAX_NIGHTS_EXCLUSIVE,
) -> DataFrame:
    """Raw export lines to cleaned reservations (one row per kept line).

    Duplicate lines are kept: the analysis counts export rows. Columns are
    those of the cleaned table, preceded by any ``keep`` raw columns.
    """
    t = typed(raw, keep).where(has_required() & plausible_stay(max_nights))
    g = add_distance(geocode(t, centroids))
    return g.select(*keep, *CLEAN_COLUMNS)


def reject_reason(max_nights: int = MAX_NIGHTS_EXCLUSIVE) -> Column:
    """The first check a typed line fails, or null when cleaning keeps it."""
    expr = None
    for reason, cols in REJECT_REASONS:
        failed = F.lit(False)
        for c in cols:
            failed = failed | F.col(c).isNull()
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.when(~plausible_stay(max_nights), F.lit(STAY_REASON))


def rejected(raw: DataFrame, max_nights: int = MAX_NIGHTS_EXCLUSIVE) -> DataFrame:
    """Every export line cleaning drops, with the first reason: ``(id, SourceFile, Year, reason)``."""
    t = typed(raw, keep=("HistoricalReservationID", SOURCE_FILE))
    r = t.select("HistoricalReservationID", SOURCE_FILE, "Year",
                 reject_reason(max_nights).alias("reason"))
    return r.where(F.col("reason").isNotNull())


def recovered(raw: DataFrame, centroids: DataFrame, facilities: DataFrame,
              max_nights: int = MAX_NIGHTS_EXCLUSIVE) -> DataFrame:
    """Lines that cleaning drops for gaps which other columns and tables can fill, cleaned with these filled.

    In this order: a missing facility id comes from the third part of
    ``CodeHierarchy`` (``|agency|unit|facility|``), a facility location with a gap
    from the facility table, and a missing customer state from the ZIP's. The flags
    ``FilledFacility``, ``FilledLocation`` and ``FilledState`` tell which were
    filled. Lines still missing something stay dropped; repeats are kept.
    """
    id_, path = "HistoricalReservationID", "CodeHierarchy"
    t = typed(raw, keep=(id_, path)).where(~has_required() & plausible_stay(max_nights))
    listed_id = parse_int(F.regexp_extract(path, r"(?s)\|([^|]*)\|[^|]*$", 1))
    t = t.withColumn("FilledFacility", F.col("FacilityID").isNull() & listed_id.isNotNull()).withColumn(
        "FacilityID", F.coalesce("FacilityID", listed_id))

    place = F.struct("FacilityLatitude", "FacilityLongitude")
    listed = broadcast_if_small(facility_dimension(facilities).where(
        F.col("FacilityLatitude").isNotNull() & F.col("FacilityLongitude").isNotNull()).groupBy(
        F.col("FacilityID").alias("_listed")).agg(F.max(place).alias("_place")))
    gap = F.col("FacilityLatitude").isNull() | F.col("FacilityLongitude").isNull()
    t = t.join(listed, F.col("FacilityID").cast("bigint") == F.col("_listed"), "left").withColumn(
        "FilledLocation", gap & F.col("_place").isNotNull()).withColumns({
            c: F.when(F.col("FilledLocation"), F.col(f"_place.{c}")).otherwise(F.col(c))
            for c in ("FacilityLatitude", "FacilityLongitude")})

    states = centroid_lookup(centroids).select(F.col("zip").alias("_zip"), "zip_state")
    t = t.join(states, F.col("CustomerZIP") == F.col("_zip"), "left").withColumn(
        "FilledState", F.col("CustomerState").isNull() & F.col("zip_state").isNotNull()).withColumn(
        "CustomerState", F.coalesce("CustomerState", "zip_state"))
    whole = add_distance(geocode(t.where(has_required()), centroids))
    return whole.select(id_, *CLEAN_COLUMNS, "FilledFacility", "FilledLocation", "FilledState")


def retention(raw: DataFrame, max_nights: int = MAX_NIGHTS_EXCLUSIVE) -> DataFrame:
    """Lines per year before cleaning, after the required-field filter and kept.

    One pass and one small aggregate; the running total is a window over the
    per-year rows only (a few dozen), never over the lines.
    """
    from pyspark.sql import Window

    t = typed(raw)
    req = has_required()
    per_year = t.groupBy("Year").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(req).alias("rows_required"),
        F.count_if(req & plausible_stay(max_nights)).alias("rows_kept"),
    )
    w = Window.orderBy("Year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select(
        "Year", "rows_before", "rows_required", "rows_kept",
        F.try_divide(F.col("rows_kept").cast("double"), F.col("rows_before")).alias("fraction_kept"),
        F.sum("rows_kept").over(w).cast("bigint").alias("cumulative_kept"),
    )


def drop_no_equipment(clean_df: DataFrame, columns: Sequence[str] = EQUIPMENT) -> DataFrame:
    """Keep rows that report any equipment (a 0 counts as reported)."""
    return clean_df.dropna(how="all", subset=list(columns))
