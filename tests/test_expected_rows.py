"""Reports over a few export lines, against rows worked out by hand.

All facilities lie where the equator meets the prime meridian and all customers on the
equator, so a distance is the customer's longitude times the length of one degree.
"""

from __future__ import annotations

import math

import pytest

from wayfarer.plans import analyses, yearly
from wayfarer.schema import EQUIPMENT, RAW_SCHEMA

D = math.pi / 180 * 6378137 / 1609.344


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up export lines: a repeated one, mixed case, missing values, and a year with nothing to keep."""
    def line(number, file, czip, state, nights, **other):
        values = {
            "HistoricalReservationID": number, "OrderNumber": f"N-{number}", "FacilityID": "7",
            "FacilityZIP": "501", "FacilityState": "CO", "FacilityLongitude": "0", "FacilityLatitude": "0",
            "CustomerZIP": czip, "CustomerState": state, "StartDate": "2015-07-01 00:00:00",
            "EndDate": nights and f"2015-07-{1 + nights:02d} 00:00:00", "SourceFile": file} | other
        return tuple(values.get(f.name) for f in RAW_SCHEMA)

    tent = line(1, "2015.csv", "10001-1234", "NY", 1, Tent="2")
    lines = [
        tent, tent,
        line(3, "2015.csv", "20002", "NY", 5),
        line(4, "2015.csv", "30003", "AK", 2, FacilityState=None, FacilityZIP=None),
        line(5, "2015.csv", "99999", "ny", 1),
        line(6, "2015.csv", "20002", "NY", None),
        line(7, "2015.csv", "20002", "NY", 17),
        line(8, "2016.csv", "20002", "NY", 3, Car="1"),
        line(9, "2017.csv", "20002", "NY", 3, OrderNumber=None),
    ]
    path = str(tmp_path_factory.mktemp("exports"))
    spark.createDataFrame(lines, RAW_SCHEMA).write.parquet(f"{path}/reservations.parquet")
    spark.createDataFrame(
        [("10001", "NY", 0.0, 1.0), ("20002", "NY", 0.0, 2.0), ("30003", "AK", 0.0, 4.0)],
        "zip string, state string, lat double, lng double").write.parquet(f"{path}/zip_centroids.parquet")
    return path


EXPECTED = {
    yearly.distance_by_customer_state: [
        (2015, "NY", 4 * D / 3), (2015, "AK", 4 * D), (2015, "ny", None), (2016, "NY", 2 * D)],
    yearly.distance_by_customer_zip: [
        (2015, "10001", D), (2015, "20002", 2 * D), (2015, "30003", 4 * D), (2015, "99999", None), (2016, "20002", 2 * D)],
    yearly.distance_by_facility_state: [(2015, "CO", 4 * D / 3), (2015, None, 4 * D), (2016, "CO", 2 * D)],
    yearly.distance_by_facility_zip: [(2015, "00501", 4 * D / 3), (2015, None, 4 * D), (2016, "00501", 2 * D)],
    yearly.short_stay_distance_stats: [(2015, D, D, D, 0.0), (2016, None, None, None, None)],
    yearly.long_stay_distance_stats: [(2015, 2 * D, 2 * D, 2 * D, None), (2016, 2 * D, 2 * D, 2 * D, None)],
    yearly.equipment_totals: [
        (2015, *[4 if c == "Tent" else None for c in EQUIPMENT]), (2016, *[1 if c == "Car" else None for c in EQUIPMENT])],
    yearly.nights_counts: [(2015, 1, 3), (2015, 2, 1), (2015, 5, 1), (2016, 3, 1)],
    analyses.state_od_flows: [
        (2015, "NY", "CO", 3, 4 * D / 3), (2015, "ny", "CO", 1, None), (2015, "AK", None, 1, 4 * D), (2016, "NY", "CO", 1, 2 * D)],
    analyses.distance_by_facility: [(2015, 7, 5, 2 * D, 4 * D, 2.0), (2016, 7, 1, 2 * D, 2 * D, 3.0)],
    analyses.pooled_distance_by_customer_state: [
        ("NY", 4, 1.5 * D, D / math.sqrt(3)), ("AK", 1, 4 * D, None), ("ny", 1, None, None)],
    analyses.stay_by_customer_state: [(2015, "NY", 7 / 3, 3), (2015, "ny", 1.0, 1), (2015, "AK", 2.0, 1), (2016, "NY", 3.0, 1)],
    analyses.distance_by_stay_length: [(1, D, 3), (2, 4 * D, 1), (3, 2 * D, 1), (5, 2 * D, 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, folder, job):
    def ordered(rows):
        return sorted(rows, key=lambda r: [(v is None, str(v)) for v in r if not isinstance(v, float)])

    got, want = ordered(map(tuple, job(spark, folder).collect())), ordered(EXPECTED[job])
    assert [len(r) for r in got] == [len(r) for r in want]
    for g, w in zip(got, want):
        for x, y in zip(g, w):
            assert x == y or x == pytest.approx(y, rel=1e-9, abs=1e-9), (g, w)
