"""Analyses over the cleaned reservations of a data folder.

Each job is ``f(spark, folder) -> DataFrame``: a lazy plan from the raw
exports through cleaning to the analysis, which Spark runs as one job with
the lookups broadcast and one shuffle of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import enrichment, reports, stats, trends, trips
from wayfarer.operators.cleaning import clean, drop_no_equipment, has_required, plausible_stay, typed
from wayfarer.plans import inputs
from wayfarer.schema import CLEAN_COLUMNS
from wayfarer.sources.store import run_folder, write_table


def _c(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.cleaned(spark, folder)


def state_od_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations and mean distance per Year, customer state and facility state."""
    return reports.od_flows(_c(spark, folder))


def distance_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations, mean and largest distance and mean stay per Year and facility."""
    return reports.facility_stats(_c(spark, folder))


def pooled_distance_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distance statistics per customer state over all years together."""
    return reports.pooled_state_stats(_c(spark, folder))


def stay_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stay and reservations per Year and customer state."""
    return reports.stay_by(_c(spark, folder), "CustomerState")


def stay_by_facility_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stay and reservations per Year and facility state."""
    return reports.stay_by(_c(spark, folder), "FacilityState")


def stay_by_customer_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stay and reservations per Year and customer ZIP."""
    return reports.stay_by(_c(spark, folder), "CustomerZIP")


def distance_by_stay_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance and reservations per stay length, all years together."""
    return reports.distance_by_stay_length(_c(spark, folder))


def distance_excluding_ak_hi(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance per Year and customer state without trips to or from Alaska and Hawaii."""
    return reports.distance_excluding_states(_c(spark, folder), ("AK", "HI"))


def drop_no_equipment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reservations that report any equipment."""
    return drop_no_equipment(_c(spark, folder))


def nights_histogram_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations per positive stay length over all years."""
    return reports.nights_histogram(_c(spark, folder), min_nights=1)


def customer_zip_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per Year and located customer ZIP: centroid, reservations, mean distance and stay."""
    return reports.zip_map_points(_c(spark, folder))


def distance_quantiles_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of distance per Year and customer state."""
    return reports.distance_quantiles(_c(spark, folder), "CustomerState")


def distinct_customer_zips_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct home ZIPs per Year and facility."""
    return reports.distinct_zips_by_facility(_c(spark, folder))


def unmatched_customer_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customer ZIPs without a centroid location, with counts and year span."""
    return reports.unmatched_zips(_c(spark, folder), inputs.centroids(spark, folder))


def customer_state_zip_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations whose customer state differs from their ZIP's state."""
    return reports.state_zip_mismatch(_c(spark, folder), inputs.centroids(spark, folder))


def distance_nights_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of distance and nights per Year and over all years."""
    return stats.correlation(_c(spark, folder))


def nights_distance_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of distance against nights, per Year."""
    return stats.linear_fit(_c(spark, folder))


def welch_cohort_test(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's test of distance, short against long stays, all years pooled."""
    return stats.welch_test(_c(spark, folder))


def cohort_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-year centre and scale of yearly mean distance, short and long stays."""
    return stats.cohort_summary(_c(spark, folder))


def cohort_pseudo_pvalue(spark: SparkSession, folder: str) -> DataFrame:
    """Normal-approximation comparison of long- and short-stay yearly means."""
    return stats.pseudo_pvalue(stats.cohort_summary(_c(spark, folder)))


def cohort_density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Normal density curves of both cohorts at 1,000 points from 150 to 950 miles."""
    return stats.density_curves(stats.cohort_summary(_c(spark, folder)))


def distance_histogram(spark: SparkSession, folder: str, width: float = 100.0) -> DataFrame:
    """Reservations per distance bin of ``width`` miles."""
    return stats.distance_histogram(_c(spark, folder), width)


def distance_histogram_by_cohort(spark: SparkSession, folder: str,
                                 width: float = 100.0) -> DataFrame:
    """Distance histograms of short and long stays with each bin's share."""
    return stats.distance_histogram_by_cohort(_c(spark, folder), width)


def equipment_mix_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly percentage shares of the five equipment families."""
    return trends.equipment_mix(_c(spark, folder))


def distance_by_equipment_family(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance and stay of reservations reporting each equipment family, per Year."""
    return trends.distance_by_equipment_family(_c(spark, folder))


def customer_state_map_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year mean distance by customer state for the 50 states, in 500-mile bands."""
    return trends.state_map_bands(_c(spark, folder), inputs.us_states(spark, folder),
                                  "CustomerState", trends.CUSTOMER_MAP_TOP)


def facility_state_map_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year mean distance by facility state for the 50 states, in 500-mile bands."""
    return trends.state_map_bands(_c(spark, folder), inputs.us_states(spark, folder),
                                  "FacilityState", trends.FACILITY_MAP_TOP)


def state_distance_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of mean distance per customer state."""
    return trends.state_year_change(_c(spark, folder), inputs.us_states(spark, folder))


def facility_distance_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities ranked by mean customer distance within facility state and Year."""
    return trends.facility_distance_rank(_c(spark, folder))


def top_origin_zips_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """The five home ZIPs sending the most reservations to each facility."""
    return trends.top_origin_zips(_c(spark, folder), 5)


def facility_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned reservation with facility type, stay limit and reservable flag."""
    return enrichment.with_facilities(_c(spark, folder), inputs.facilities(spark, folder))


def stay_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stays over the facility's stated limit, per Year and facility."""
    return enrichment.stay_limit_violations(_c(spark, folder), inputs.facilities(spark, folder))


def stay_by_facility_type(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations, mean stay and distance per Year and facility type."""
    return enrichment.stay_by_facility_type(_c(spark, folder), inputs.facilities(spark, folder))


def reservations_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations, mean distance and stay per Year and managing agency."""
    from wayfarer.functions.parsing import parse_int

    raw = inputs.reservations(spark, folder).withColumn("_org", parse_int("OrgID"))
    c = clean(raw, inputs.centroids(spark, folder), keep=("_org",))
    c = c.select(F.col("_org").alias("OrgID"), *CLEAN_COLUMNS)
    return enrichment.by_agency(c, inputs.organizations(spark, folder))


def facility_location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Facility points used in reservations and their distance from the listed location."""
    return enrichment.facility_location_mismatch(_c(spark, folder),
                                                 inputs.facilities(spark, folder))


def nearest_facility_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """How far each home ZIP's customers travel, and how near the closest reservable facility is."""
    return enrichment.nearest_facility_by_zip(
        _c(spark, folder), inputs.centroids(spark, folder), inputs.facilities(spark, folder))


def trip_chaining(spark: SparkSession, folder: str,
                  max_gap_days: int = trips.DEFAULT_MAX_GAP_DAYS) -> DataFrame:
    """Every stay with the distance from its customer's previous stay, else from home."""
    lines = clean(inputs.reservations(spark, folder), inputs.centroids(spark, folder), keep=(trips.ID,))
    return trips.trip_legs(lines, inputs.reservation_customers(spark, folder), max_gap_days)


def trip_leg_summary(spark: SparkSession, folder: str,
                     max_gap_days: int = trips.DEFAULT_MAX_GAP_DAYS) -> DataFrame:
    """Per Year: trip legs from home and from a previous stay, with mean distances."""
    return trips.trip_summary(trip_chaining(spark, folder, max_gap_days))


def road_trips(spark: SparkSession, folder: str,
               max_gap_days: int = trips.DEFAULT_MAX_GAP_DAYS) -> DataFrame:
    """Every trip of one or more stays, with the miles of its route and of separate journeys from home.

    The legs are written once (in the session's shared folder), since the trips read them twice.
    """
    legs = run_folder(spark, "trip_legs")
    write_table(trip_chaining(spark, folder, max_gap_days), legs)
    return trips.road_trips(spark.read.parquet(legs))


def returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per first year and later year of stay: customers, their share of all who began that year, and mean distance."""
    lines = clean(inputs.reservations(spark, folder), inputs.centroids(spark, folder), keep=(trips.ID,))
    return trips.returning_customers(lines, inputs.reservation_customers(spark, folder))


def facilities_visited_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of facilities that belong to one travel region or route, judged by the customers they share."""
    lines = typed(inputs.reservations(spark, folder), keep=(trips.ID,)).where(has_required() & plausible_stay())
    return trips.facilities_visited_together(lines, inputs.reservation_customers(spark, folder))


def distance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether longer stays go with longer journeys at equal facility, year, party size and equipment."""
    return stats.distance_drivers(_c(spark, folder))


def nightly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Stays and arrivals at every facility on every night that someone stays there."""
    lines = typed(inputs.reservations(spark, folder), keep=(trips.ID,)).where(has_required() & plausible_stay())
    return trips.nightly_occupancy(lines)


def paid_per_night_by_facility_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount paid per night per Year and facility type."""
    return enrichment.paid_per_night_by_type(_c(spark, folder), inputs.facilities(spark, folder))


def party_size_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations, share and mean party size per Year and 500-mile distance band."""
    return trends.party_size_by_distance_band(_c(spark, folder))
