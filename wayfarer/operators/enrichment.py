"""Joining cleaned reservations to the facility and organisation dimensions.

The dimensions are small next to the fact rows (thousands of facilities,
dozens of organisations). Each is pruned to the join key and the attributes
used, deduplicated on its key so a join can never multiply reservation rows,
and broadcast after a row count confirms it is small; beyond the limit the
join falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geodesic import with_geodesic_miles
from wayfarer.operators.nearest import nearest
from wayfarer.operators.reports import DISTANCE, NIGHTS
from wayfarer.sources.dimensions import agency_lookup, broadcast_if_small, centroid_lookup, facility_dimension


def _facility_attributes(facilities: DataFrame, *cols: str) -> DataFrame:
    dim = facility_dimension(facilities).select("FacilityID", *cols)
    # One row per id (the id is unique in the source; this guards the row count).
    one = dim.groupBy("FacilityID").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in cols]
    ) if cols else dim.select("FacilityID").distinct()
    return broadcast_if_small(one.withColumnRenamed("FacilityID", "_fid"))


def with_facilities(clean_df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every cleaned row once, plus FacilityTypeDescription, StayLimitDays and Reservable."""
    attrs = _facility_attributes(facilities, "FacilityTypeDescription", "StayLimitDays", "Reservable")
    j = clean_df.join(attrs, clean_df["FacilityID"].cast("bigint") == attrs["_fid"], "left")
    return j.select(*clean_df.columns, "FacilityTypeDescription", "StayLimitDays", "Reservable")


def stay_limit_violations(clean_df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per Year and facility with a stated limit: stays, stays over the limit and their share."""
    attrs = _facility_attributes(facilities, "StayLimitDays").where(
        F.col("StayLimitDays").isNotNull()
    )
    j = clean_df.join(attrs, clean_df["FacilityID"].cast("bigint") == attrs["_fid"], "inner")
    agg = j.groupBy("Year", "FacilityID", "StayLimitDays").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.count_if(F.col(NIGHTS) > F.col("StayLimitDays")).alias("OverLimit"),
    )
    return agg.select(
        "Year", "FacilityID", "StayLimitDays", "Reservations", "OverLimit",
        (F.col("OverLimit") / F.col("Reservations")).alias("share"),
    )


def stay_by_facility_type(clean_df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Reservations, mean stay and mean distance per Year and facility type."""
    typed = with_facilities(clean_df, facilities)
    return typed.groupBy("Year", "FacilityTypeDescription").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.avg(NIGHTS).alias("AvgNights"),
        F.avg(DISTANCE).alias("AvgDistance"),
    )


def by_agency(clean_with_org: DataFrame, organizations: DataFrame) -> DataFrame:
    """Reservations, mean distance and stay per Year and managing agency.

    ``clean_with_org`` is the cleaned table carrying each line's typed
    ``OrgID``; a sub-unit is rolled up to its parent agency.
    """
    look = broadcast_if_small(agency_lookup(organizations).withColumnRenamed("OrgID", "_oid"))
    j = clean_with_org.join(look, clean_with_org["OrgID"].cast("bigint") == look["_oid"], "left")
    return j.groupBy("Year", "AgencyName").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.avg(DISTANCE).alias("AvgDistance"),
        F.avg(NIGHTS).alias("AvgNights"),
    )


def facility_location_mismatch(clean_df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Distinct facility points used in reservations and their distance from the listed location.

    The points are aggregated first (one row per facility and point), so the
    distance is computed once per point rather than once per reservation.
    """
    pts = clean_df.groupBy("FacilityID", "FacilityLatitude", "FacilityLongitude").agg(
        F.count(F.lit(1)).alias("Reservations")
    )
    # A listed location of exactly (0, 0) is unknown, like a missing one.
    known = (F.col("FacilityLatitude") != 0) | (F.col("FacilityLongitude") != 0)
    dim = facilities.select(
        F.col("FacilityID").cast("bigint").alias("_fid"),
        F.when(known, F.col("FacilityLatitude")).alias("_lat"),
        F.when(known, F.col("FacilityLongitude")).alias("_lng"),
    )
    one = broadcast_if_small(
        dim.groupBy("_fid").agg(F.first("_lat").alias("_lat"), F.first("_lng").alias("_lng"))
    )
    j = pts.join(one, pts["FacilityID"].cast("bigint") == one["_fid"], "left")
    d = with_geodesic_miles(j, "MilesFromListed", "FacilityLatitude", "FacilityLongitude",
                            "_lat", "_lng")
    return d.select("FacilityID", "FacilityLatitude", "FacilityLongitude", "Reservations",
                    "MilesFromListed")


def nearest_facility_by_zip(clean_df: DataFrame, centroids: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per customer ZIP: reservations, their mean distance, and the nearest reservable facility with its distance.

    The facility is null for a ZIP without a location. Neighbours are looked up
    for the ZIP table, not for reservations, and joined to one row per ZIP.
    """
    bookable = facility_dimension(facilities).where("Reservable")
    near = nearest(centroid_lookup(centroids), bookable,
                   ("zip", "lat", "lng"), ("FacilityID", "FacilityLatitude", "FacilityLongitude"))
    travelled = clean_df.groupBy("CustomerZIP").agg(F.count(F.lit(1)).alias("Reservations"), F.avg(DISTANCE).alias("AvgDistance"))
    return travelled.join(near, travelled["CustomerZIP"] == near["key"], "left").select(
        "CustomerZIP", "Reservations", "AvgDistance", F.col("target").alias("NearestFacilityID"), F.col("miles").alias("NearestMiles"))


def paid_per_night_by_type(clean_df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Mean amount paid per night per Year and facility type, stays of one night or more.

    Rows without an amount are left out; a facility without a match forms
    the null type.
    """
    typed = with_facilities(clean_df, facilities).where(
        (F.col(NIGHTS) >= 1) & F.col("TotalPaid").isNotNull()
    )
    per_night = F.col("TotalPaid").cast("double") / F.col(NIGHTS)
    return typed.groupBy("Year", "FacilityTypeDescription").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.avg(per_night).alias("AvgPaidPerNight"),
    )
