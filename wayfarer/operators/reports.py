"""Aggregate reports over the cleaned reservations table.

Every report is one ``groupBy`` over the cleaned rows with algebraic
aggregates (count, sum, mean, min, max, variance), so Spark combines map-side
before the shuffle: each task ships at most one partial row per group, and a
hot key (one facility holding a large share of all lines) costs no more than
any other. Means are per reservation row, skip null distances, and treat
repeated export lines as separate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.schema import EQUIPMENT

DISTANCE = "DistanceTraveled"
NIGHTS = "LengthOfStay"

# Short ("weekend") stays are shorter than this many nights; the rest are long.
SHORT_STAY_NIGHTS = 3
# Customers from these states are left out of the cohort distance statistics.
COHORT_EXCLUDED_STATES: tuple[str, ...] = ("AK",)


def distance_by(clean_df: DataFrame, key: str, by_year: bool = True) -> DataFrame:
    """Mean travel distance per (Year,) key; a null key forms its own group."""
    keys = ["Year", key] if by_year else [key]
    return clean_df.groupBy(*keys).agg(F.avg(DISTANCE).alias("AvgDistance"))


def stay_by(clean_df: DataFrame, key: str) -> DataFrame:
    """Mean length of stay and row count per Year and key."""
    return clean_df.groupBy("Year", key).agg(
        F.avg(NIGHTS).alias("AvgNights"),
        F.count(F.lit(1)).alias("Reservations"),
    )


def short_cohort(nights: Column | None = None) -> Column:
    n = F.col(NIGHTS) if nights is None else nights
    return n < SHORT_STAY_NIGHTS


def long_cohort(nights: Column | None = None) -> Column:
    n = F.col(NIGHTS) if nights is None else nights
    return n > SHORT_STAY_NIGHTS - 1


def cohort_distance_stats(
    clean_df: DataFrame,
    cohort: Column,
    excluded_states: Sequence[str] = COHORT_EXCLUDED_STATES,
) -> DataFrame:
    """Mean, max, min and sample deviation of distance for one stay cohort, per year.

    Conditional aggregation keeps one row for every year of the input, with
    nulls when the cohort is empty that year. The state exclusion is exact
    and case-sensitive; an empty list keeps every customer.
    """
    member = cohort
    if excluded_states:
        member = member & ~F.col("CustomerState").isin(list(excluded_states))
    d = F.when(member, F.col(DISTANCE))
    return clean_df.groupBy("Year").agg(
        F.avg(d).alias("AvgDist"),
        F.max(d).alias("MaxDist"),
        F.min(d).alias("MinDist"),
        F.stddev_samp(d).alias("StddevDist"),
    )


def nights_counts(clean_df: DataFrame) -> DataFrame:
    """Reservations per Year and stay length, ordered by Year then length."""
    return (
        clean_df.groupBy("Year", NIGHTS)
        .agg(F.count(F.lit(1)).alias("Reservations"))
        .orderBy("Year", NIGHTS)
    )


def equipment_totals(clean_df: DataFrame, columns: Sequence[str] = EQUIPMENT) -> DataFrame:
    """Yearly sum of each equipment column; a column with no value that year sums to null."""
    return clean_df.groupBy("Year").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in columns]
    )


def od_flows(clean_df: DataFrame) -> DataFrame:
    """Reservations and mean distance per Year, customer state and facility state."""
    return clean_df.groupBy("Year", "CustomerState", "FacilityState").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.avg(DISTANCE).alias("AvgDistance"),
    )


def facility_stats(clean_df: DataFrame) -> DataFrame:
    """Per Year and facility: reservations, mean and largest distance, mean stay."""
    return clean_df.groupBy("Year", "FacilityID").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.avg(DISTANCE).alias("AvgDistance"),
        F.max(DISTANCE).alias("MaxDistance"),
        F.avg(NIGHTS).alias("AvgNights"),
    )


def pooled_state_stats(clean_df: DataFrame) -> DataFrame:
    """Distance statistics per customer state, all years pooled."""
    return clean_df.groupBy("CustomerState").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.avg(DISTANCE).alias("AvgDistance"),
        F.stddev_samp(DISTANCE).alias("StddevDistance"),
    )


def distance_by_stay_length(clean_df: DataFrame) -> DataFrame:
    """Mean distance and reservations for each stay length, all years together."""
    return clean_df.groupBy(NIGHTS).agg(
        F.avg(DISTANCE).alias("AvgDistance"),
        F.count(F.lit(1)).alias("Reservations"),
    )


def exclude_states(
    clean_df: DataFrame,
    states: Sequence[str] = ("AK", "HI"),
    columns: Sequence[str] = ("CustomerState", "FacilityState"),
) -> DataFrame:
    """Drop rows whose state columns hold one of ``states`` (exact); nulls stay."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~F.coalesce(F.col(c).isin(list(states)), F.lit(False))
    return clean_df.where(keep)


def distance_excluding_states(
    clean_df: DataFrame, states: Sequence[str] = ("AK", "HI")
) -> DataFrame:
    """Mean distance and reservations by customer state without trips to or from ``states``."""
    return exclude_states(clean_df, states).groupBy("Year", "CustomerState").agg(
        F.avg(DISTANCE).alias("AvgDistance"),
        F.count(F.lit(1)).alias("Reservations"),
    )


def nights_histogram(clean_df: DataFrame, min_nights: int = 1) -> DataFrame:
    """All-years count of reservations per stay length, for lengths >= ``min_nights``."""
    return (
        clean_df.where(F.col(NIGHTS) >= min_nights)
        .groupBy(NIGHTS)
        .agg(F.count(F.lit(1)).alias("Reservations"))
    )


def zip_map_points(clean_df: DataFrame) -> DataFrame:
    """Per Year and located customer ZIP: centroid, reservations, mean distance and stay."""
    return (
        clean_df.where(F.col("CustomerLatitude").isNotNull())
        .groupBy("Year", "CustomerZIP")
        .agg(
            F.max("CustomerLatitude").alias("lat"),
            F.max("CustomerLongitude").alias("lng"),
            F.count(F.lit(1)).alias("Reservations"),
            F.avg(DISTANCE).alias("AvgDistance"),
            F.avg(NIGHTS).alias("AvgNights"),
        )
    )


def distance_quantiles(
    clean_df: DataFrame, key: str = "CustomerState", accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of distance per Year and key.

    A mergeable quantile sketch per group: rank error at most 1/accuracy of
    the group size, with bounded memory however large a group grows.
    """
    q = F.percentile_approx(DISTANCE, [0.5, 0.9], accuracy)
    return clean_df.groupBy("Year", key).agg(
        F.count(DISTANCE).alias("n"), q.alias("_q")
    ).select(
        "Year", key, "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def distinct_zips_by_facility(clean_df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Row count and approximate distinct customer ZIPs per Year and facility.

    A mergeable HyperLogLog sketch (Apache DataSketches) per group, combined
    map-side before the shuffle. While a group holds few values the sketch
    keeps the hashed values themselves, so small counts come out exact; with
    2^14 registers the relative standard error of large counts is 0.8%.
    """
    return clean_df.groupBy("Year", "FacilityID").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerZIP", lg_config_k)).alias("ZipCount"),
    )


def unmatched_zips(clean_df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Cleaned customer ZIPs with no centroid location, with counts and year span.

    ``in_table`` tells a code listed without a location from one not listed.
    """
    from wayfarer.sources.dimensions import centroid_lookup

    miss = clean_df.where(F.col("CustomerLatitude").isNull()).groupBy("CustomerZIP").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    )
    listed = centroid_lookup(centroids).select(F.col("zip").alias("_zip"), F.lit(True).alias("_in"))
    j = miss.join(listed, miss.CustomerZIP == listed._zip, "left")
    return j.select(
        "CustomerZIP",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_table"),
        "Reservations", "first_year", "last_year",
    )


def state_zip_mismatch(clean_df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Reservations whose upper-cased customer state differs from their ZIP's state."""
    from wayfarer.sources.dimensions import centroid_lookup

    look = centroid_lookup(centroids).select(F.col("zip").alias("_zip"), "zip_state")
    j = clean_df.select("CustomerZIP", "CustomerState").join(
        look, F.col("CustomerZIP") == F.col("_zip"), "inner"
    )
    mism = j.where(~F.upper("CustomerState").eqNullSafe(F.col("zip_state")))
    return mism.groupBy("CustomerState", "zip_state").agg(
        F.count(F.lit(1)).alias("Reservations")
    )


# The eight yearly reports as grouping sets of one aggregate: report name, grouping columns.
YEARLY_GROUPINGS: dict[str, tuple[str, ...]] = {
    "distance_by_customer_state": ("Year", "CustomerState"),
    "distance_by_customer_zip": ("Year", "CustomerZIP"),
    "distance_by_facility_state": ("Year", "FacilityState"),
    "distance_by_facility_zip": ("Year", "FacilityZIP"),
    "short_stay_distance_stats": ("Year",),
    "long_stay_distance_stats": ("Year",),
    "equipment_totals": ("Year",),
    "nights_counts": ("Year", NIGHTS),
}


def yearly_grouping_keys() -> list[str]:
    """All grouping columns of the yearly reports, in first-use order."""
    return list(dict.fromkeys(c for cols in YEARLY_GROUPINGS.values() for c in cols))


def yearly_reports_one_pass(
    clean_df: DataFrame,
    excluded_states: Sequence[str] = COHORT_EXCLUDED_STATES,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All eight yearly reports from a single scan of the cleaned rows.

    One ``GROUPING SETS`` aggregate computes every report's groups at once:
    each row is expanded once per grouping set and combined map-side, so the
    table is read a single time however many reports there are. Returns the
    combined aggregate (small: one row per report group) and, per report, a
    projection of it. Stage the combined aggregate (write it, or cache it)
    before taking the projections, so the scan is not repeated per report.
    """
    keys = yearly_grouping_keys()
    sets = list(dict.fromkeys(YEARLY_GROUPINGS.values()))
    d = F.col(DISTANCE)
    outside = ~F.col("CustomerState").isin(list(excluded_states)) if excluded_states else F.lit(True)
    short = F.when(short_cohort() & outside, d)
    long_ = F.when(long_cohort() & outside, d)
    combined = clean_df.groupingSets([list(s) for s in sets], *keys).agg(
        F.grouping_id().alias("_set"),
        F.avg(d).alias("AvgDistance"),
        F.count(F.lit(1)).alias("Reservations"),
        F.avg(short).alias("s_avg"), F.max(short).alias("s_max"),
        F.min(short).alias("s_min"), F.stddev_samp(short).alias("s_sd"),
        F.avg(long_).alias("l_avg"), F.max(long_).alias("l_max"),
        F.min(long_).alias("l_min"), F.stddev_samp(long_).alias("l_sd"),
        *[F.sum(c).cast("bigint").alias(c) for c in EQUIPMENT],
    )
    return combined, yearly_report_views(combined)


def _set_id(cols: Sequence[str], keys: Sequence[str]) -> int:
    # grouping_id: one bit per grouping column, first column highest, 1 when aggregated away.
    n = len(keys)
    return sum(1 << (n - 1 - i) for i, k in enumerate(keys) if k not in cols)


def yearly_report_views(combined: DataFrame) -> dict[str, DataFrame]:
    """Split the combined grouping-sets aggregate into the eight report tables."""
    keys = yearly_grouping_keys()
    def part(name: str) -> DataFrame:
        return combined.where(F.col("_set") == _set_id(YEARLY_GROUPINGS[name], keys))

    def stats(prefix: str) -> list[Column]:
        return [F.col(f"{prefix}_avg").alias("AvgDist"), F.col(f"{prefix}_max").alias("MaxDist"),
                F.col(f"{prefix}_min").alias("MinDist"), F.col(f"{prefix}_sd").alias("StddevDist")]

    views = {
        name: part(name).select(*cols, "AvgDistance")
        for name, cols in YEARLY_GROUPINGS.items() if name.startswith("distance_by_")
    }
    views["short_stay_distance_stats"] = part("short_stay_distance_stats").select("Year", *stats("s"))
    views["long_stay_distance_stats"] = part("long_stay_distance_stats").select("Year", *stats("l"))
    views["equipment_totals"] = part("equipment_totals").select("Year", *EQUIPMENT)
    views["nights_counts"] = part("nights_counts").select("Year", NIGHTS, "Reservations")
    return views
