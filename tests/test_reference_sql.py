"""Every job with a reference statement returns what its statement says."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_result
from wayfarer.plans import analyses, quality, yearly
from wayfarer.plans.sql import reference_sql, reference_sql_names

JOBS = {
    "clean_reservations": yearly.clean_reservations,
    "distance_by_customer_state": yearly.distance_by_customer_state,
    "distance_by_customer_zip": yearly.distance_by_customer_zip,
    "distance_by_facility_state": yearly.distance_by_facility_state,
    "distance_by_facility_zip": yearly.distance_by_facility_zip,
    "short_stay_distance_stats": yearly.short_stay_distance_stats,
    "long_stay_distance_stats": yearly.long_stay_distance_stats,
    "equipment_totals": yearly.equipment_totals,
    "nights_counts": yearly.nights_counts,
    "report_years_rerun": yearly.report_years_rerun,
    "read_stored_reports": yearly.read_stored_reports,
    "append_new_year": yearly.append_new_year,
    "state_od_flows": analyses.state_od_flows,
    "distance_by_facility": analyses.distance_by_facility,
    "pooled_distance_by_customer_state": analyses.pooled_distance_by_customer_state,
    "stay_by_customer_state": analyses.stay_by_customer_state,
    "stay_by_facility_state": analyses.stay_by_facility_state,
    "stay_by_customer_zip": analyses.stay_by_customer_zip,
    "distance_by_stay_length": analyses.distance_by_stay_length,
    "distance_excluding_ak_hi": analyses.distance_excluding_ak_hi,
    "drop_no_equipment_rows": analyses.drop_no_equipment_rows,
    "nights_histogram_all_years": analyses.nights_histogram_all_years,
    "customer_zip_map_points": analyses.customer_zip_map_points,
    "unmatched_customer_zips": analyses.unmatched_customer_zips,
    "customer_state_zip_mismatch": analyses.customer_state_zip_mismatch,
    "distance_nights_correlation": analyses.distance_nights_correlation,
    "nights_distance_linear_fit": analyses.nights_distance_linear_fit,
    "cohort_yearly_summary": analyses.cohort_yearly_summary,
    "cohort_pseudo_pvalue": analyses.cohort_pseudo_pvalue,
    "welch_cohort_test": analyses.welch_cohort_test,
    "cohort_density_curves": analyses.cohort_density_curves,
    "distance_histogram": analyses.distance_histogram,
    "distance_histogram_by_cohort": analyses.distance_histogram_by_cohort,
    "equipment_mix_over_time": analyses.equipment_mix_over_time,
    "distance_by_equipment_family": analyses.distance_by_equipment_family,
    "customer_state_map_bands": analyses.customer_state_map_bands,
    "facility_state_map_bands": analyses.facility_state_map_bands,
    "state_distance_year_change": analyses.state_distance_year_change,
    "facility_distance_rank": analyses.facility_distance_rank,
    "top_origin_zips_by_facility": analyses.top_origin_zips_by_facility,
    "facility_enrichment": analyses.facility_enrichment,
    "stay_limit_violations": analyses.stay_limit_violations,
    "stay_by_facility_type": analyses.stay_by_facility_type,
    "reservations_by_agency": analyses.reservations_by_agency,
    "facility_location_mismatch": analyses.facility_location_mismatch,
    "returning_customers": analyses.returning_customers,
    "facilities_visited_together": analyses.facilities_visited_together,
    "nightly_occupancy": analyses.nightly_occupancy,
    "paid_per_night_by_facility_type": analyses.paid_per_night_by_facility_type,
    "party_size_by_distance_band": analyses.party_size_by_distance_band,
    "combine_yearly_exports": quality.combine_yearly_exports,
    "dedup_reservations": quality.dedup_reservations,
    "null_profile": quality.null_profile,
    "sparse_columns": quality.sparse_columns,
    "validate_raw_exports": quality.validate_raw_exports,
    "zip_normalization_audit": quality.zip_normalization_audit,
    "top_value_row": quality.top_value_row,
    "table_preview": quality.table_preview,
    "cleaning_retention": quality.cleaning_retention,
    "rejected_reservations": quality.rejected_reservations,
    "reexport_changes": quality.reexport_changes,
    "load_facility_dimension": quality.load_facility_dimension,
    "table_inventory": quality.table_inventory,
}

# Statements whose jobs run as streams are checked with the stream drivers elsewhere.
NAMES = [n for n in reference_sql_names() if n in JOBS]
ORDERED = {"nights_counts", "customer_state_map_bands", "facility_state_map_bands"}


def test_every_statement_has_a_job():
    streams = {"stream_clean_reservations", "stream_state_distance", "stream_daily_bookings"}
    assert set(reference_sql_names()) - streams == set(NAMES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_job_matches_statement(spark, name, data):
    import os

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, data)
    expected = duckdb_result(folder, reference_sql(name))
    got = JOBS[name](spark, folder)
    assert_same(got, expected, ordered=name in ORDERED)
