"""Stays, the trips that customers join them into, and how often customers return.

A stay is one reservation, however many export lines repeat it. The stays of a
customer are ordered by start date; one that starts at most ``max_gap_days``
after the stay before it ended continues that trip, so its leg is measured
from the previous facility. Any other leg starts at home.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.geodesic import with_geodesic_miles

ID = "HistoricalReservationID"
# A stay starting at most this many days after the previous one ended continues the trip.
DEFAULT_MAX_GAP_DAYS = 1
# The line that stands for a reservation is the one with the largest of these, in this order.
STAY_COLUMNS = ["Year", "StartDate", "EndDate", "FacilityID", "FacilityLatitude",
                "FacilityLongitude", "CustomerZIP", "DistanceTraveled"]


def stays(clean_df: DataFrame, columns: Sequence[str] = STAY_COLUMNS) -> DataFrame:
    """One row per reservation id of the cleaned lines, with the leading ``STAY_COLUMNS`` given."""
    last = clean_df.groupBy(ID).agg(F.max(F.struct(*columns)).alias("_last"))
    return last.select(ID, "_last.*")


def trip_legs(clean_df: DataFrame, customers: DataFrame,
              max_gap_days: int = DEFAULT_MAX_GAP_DAYS) -> DataFrame:
    """One row per stay with the distance from the customer's previous stay and of its leg.

    ``clean_df`` carries ``HistoricalReservationID`` beside the cleaned
    columns; ``customers`` maps it to ``CustomerID``. Stays without a customer
    have no previous one.

    The order is found in two steps, so that a customer with a huge number of
    stays is spread over start days: a window per customer and day, and one per
    customer over a single row for each day.
    """
    known = customers.where(F.col("CustomerID").isNotNull()).select(ID, "CustomerID")
    # Without a customer each stay is a group of its own.
    own = F.when(F.col("CustomerID").isNull(), F.col(ID))
    base = stays(clean_df).join(known, ID, "left").withColumn("_own", own)
    stay = F.struct("EndDate", ID, "FacilityLatitude", "FacilityLongitude")
    in_day = Window.partitionBy("CustomerID", "_own", "StartDate").orderBy("EndDate", ID)
    ranked = base.withColumn("_before", F.lag(stay).over(in_day))

    days = base.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID", "StartDate").agg(
        F.max(stay).alias("_last"))
    by_day = Window.partitionBy("CustomerID").orderBy("StartDate")
    earlier = days.select("CustomerID", "StartDate", F.lag("_last").over(by_day).alias("_day_before"))
    joined = ranked.join(earlier, ["CustomerID", "StartDate"], "left").withColumn(
        "_previous", F.coalesce("_before", "_day_before"))

    measured = with_geodesic_miles(
        joined.withColumns({"_lat": F.col("_previous.FacilityLatitude"),
                            "_lng": F.col("_previous.FacilityLongitude")}),
        "MilesFromPrevious", "_lat", "_lng", "FacilityLatitude", "FacilityLongitude")
    gap = F.datediff("StartDate", F.col("_previous.EndDate"))
    chained = F.coalesce(gap <= max_gap_days, F.lit(False))
    return measured.select(
        ID, "Year", "CustomerID", "FacilityID", "StartDate", "EndDate", "DistanceTraveled",
        gap.alias("GapDays"), "MilesFromPrevious", chained.alias("Chained"),
        F.when(chained, F.col("MilesFromPrevious")).otherwise(F.col("DistanceTraveled")).alias("LegMiles"),
    )


def trip_summary(legs: DataFrame) -> DataFrame:
    """Per Year: legs from home and from a previous stay, with their mean distances."""
    origin = F.when(F.col("Chained"), "previous_stay").otherwise("home")
    return legs.groupBy("Year", origin.alias("origin")).agg(
        F.count(F.lit(1)).alias("Legs"),
        F.avg("LegMiles").alias("AvgLegDistance"),
        F.avg("DistanceTraveled").alias("AvgDistanceFromHome"),
    )


def road_trips(legs: DataFrame) -> DataFrame:
    """Join stays into trips: one row per trip, with its route's miles and those of separate journeys from home.

    ``legs`` comes from :func:`trip_legs`. A trip is a stay that continues none,
    with all stays that continue it before the customer's next such stay; a
    stay without a customer is a trip of its own. The route leads from home to the
    first stay, on to each later one and home from the last. Either number of
    miles is null if a part of it is.

    A stay's trip is found as its leg is, within the day and then over one
    row per customer and day, and trips are summed before they are shuffled, so
    neither a customer nor a trip with a huge number of stays is held by one task.
    """
    begins = F.when(~F.col("Chained"), F.col(ID))
    own = F.when(F.col("CustomerID").isNull(), F.col(ID))
    so_far = Window.partitionBy("CustomerID", "_own", "StartDate").orderBy("EndDate", ID).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = legs.withColumn("_own", own).withColumn("_today", F.last(begins, ignorenulls=True).over(so_far))

    days = legs.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID", "StartDate").agg(
        F.max(F.when(~F.col("Chained"), F.struct("EndDate", ID))).alias("_begun"))
    days_before = Window.partitionBy("CustomerID").orderBy("StartDate").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("CustomerID", "StartDate", F.last(f"_begun.{ID}", ignorenulls=True).over(days_before).alias("_before"))
    joined = ranked.join(earlier, ["CustomerID", "StartDate"], "left").withColumn("TripID", F.coalesce("_today", "_before"))

    home = F.col("DistanceTraveled")
    whole = F.count(F.lit(1))
    trips = joined.groupBy("TripID").agg(
        F.max("CustomerID").alias("CustomerID"), F.min("StartDate").alias("StartDate"), F.max("EndDate").alias("EndDate"),
        whole.alias("Stays"), F.count_distinct("FacilityID").alias("Facilities"),
        F.sum(F.datediff("EndDate", "StartDate")).cast("bigint").alias("Nights"),
        F.max(F.when(~F.col("Chained"), home)).alias("_out"),
        F.when(F.count(F.when(F.col("Chained"), F.col("MilesFromPrevious"))) == F.count_if("Chained"),
               F.coalesce(F.sum(F.when(F.col("Chained"), F.col("MilesFromPrevious"))), F.lit(0.0))).alias("_between"),
        F.max(F.struct("StartDate", "EndDate", ID, home.alias("miles"))).alias("_last"),
        F.when(F.count(home) == whole, 2 * F.sum(home)).alias("HomeMiles"))
    return trips.select(
        "TripID", "CustomerID", "StartDate", "EndDate", "Stays", "Facilities", "Nights",
        (F.col("_out") + F.col("_between") + F.col("_last.miles")).alias("RouteMiles"), "HomeMiles")


def returning_customers(clean_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers by the year of their first stay and each year in which they stay (again).

    ``share`` is the part of all customers with that first year, and
    ``AvgDistance`` the mean distance of the stays. Stays without a customer are left out.

    A customer's stays are summed per year before the customer's years come
    together, so that counts are exact without gathering a customer's stays.
    """
    known = customers.where(F.col("CustomerID").isNotNull()).select(ID, "CustomerID")
    yearly = stays(clean_df).join(known, ID).groupBy("CustomerID", F.year("StartDate").alias("StayYear")).agg(
        F.sum("DistanceTraveled").alias("_miles"), F.count("DistanceTraveled").alias("_measured"))
    first = F.min("StayYear").over(Window.partitionBy("CustomerID"))
    cohorts = yearly.withColumn("FirstYear", first).groupBy("FirstYear", "StayYear").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.try_divide(F.sum("_miles"), F.sum("_measured")).alias("AvgDistance"))
    everyone = F.max("Customers").over(Window.partitionBy("FirstYear"))  # all of them stay in their first year
    return cohorts.select("FirstYear", "StayYear", "Customers", (F.col("Customers") / everyone).alias("share"), "AvgDistance")


def facilities_visited_together(kept_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of facilities that the same customers stayed at, whenever and in whatever order.

    ``share`` is the part of the customers of either facility who stayed at
    both. ``kept_lines`` are typed lines that pass the cleaning filters. Stays
    without a customer are left out.

    Stays are reduced to one row per customer and facility before they are paired,
    so a customer has at most as many rows as there are facilities.
    """
    known = customers.where(F.col("CustomerID").isNotNull()).select(ID, "CustomerID")
    visits = stays(kept_lines, STAY_COLUMNS[:4]).join(known, ID).select("CustomerID", "FacilityID").distinct()
    pairs = visits.withColumnRenamed("FacilityID", "FacilityA").join(
        visits.withColumnRenamed("FacilityID", "FacilityB"), "CustomerID").where("FacilityA < FacilityB").groupBy(
        "FacilityA", "FacilityB").agg(F.count(F.lit(1)).alias("SharedCustomers"))
    sizes = visits.groupBy("FacilityID").agg(F.count(F.lit(1)).alias("_n"))
    for side in ("A", "B"):
        pairs = pairs.join(sizes.toDF(f"Facility{side}", f"Customers{side}"), f"Facility{side}")
    either = F.col("CustomersA") + F.col("CustomersB") - F.col("SharedCustomers")
    return pairs.select("FacilityA", "FacilityB", "SharedCustomers", "CustomersA", "CustomersB",
                        (F.col("SharedCustomers") / either).alias("share"))


def nightly_occupancy(kept_lines: DataFrame) -> DataFrame:
    """Stays at each facility on each night that is part of one, and how many of them arrive that day.

    ``kept_lines`` are typed lines that pass the cleaning filters; they need no
    distance. A stay counts from its start to the day before its end.

    A stay has fewer nights than the cleaning limit, so it becomes a few rows, and
    each task adds up its nights before they are shuffled.
    """
    last_night = F.date_sub("EndDate", 1)
    nights = stays(kept_lines, STAY_COLUMNS[:4]).where(F.col("EndDate") > F.col("StartDate")).select(
        "FacilityID", "StartDate", F.explode(F.sequence("StartDate", last_night)).alias("night"))
    return nights.groupBy("FacilityID", "night").agg(
        F.count(F.lit(1)).alias("Stays"), F.count_if(F.col("night") == F.col("StartDate")).alias("Arrivals"))
