"""Recovered and re-exported lines, against rows worked out by hand. All export lines are made up."""

from __future__ import annotations

import pytest

from wayfarer.operators.cleaning import clean, recovered
from wayfarer.operators.dedup import reexport_changes
from wayfarer.operators.enrichment import nearest_facility_by_zip
from wayfarer.schema import RAW_SCHEMA


def line(number, file="2015.csv", **other):
    values = {
        "HistoricalReservationID": number, "OrderNumber": "N", "FacilityID": "7", "CodeHierarchy": "|1|2|8.0|",
        "FacilityLongitude": "-105", "FacilityLatitude": "40", "CustomerZIP": "10001", "CustomerState": "NY",
        "StartDate": "2015-07-01", "EndDate": "2015-07-03", "SourceFile": file} | other
    return tuple(values.get(f.name) for f in RAW_SCHEMA)


@pytest.fixture(scope="module")
def centroids(spark):
    return spark.createDataFrame(
        [("10001", "NY", 41.0, -74.0), ("80301", "CO", 40.0, -105.2), ("99999", "AK", None, None)],
        "zip string, state string, lat double, lng double")


@pytest.fixture(scope="module")
def facilities(spark):
    return spark.createDataFrame(
        [(7, 45.0, -110.0, True), (8, 44.0, -111.0, True), (9, 0.0, 0.0, True), (10, 41.0, -74.1, False), (11, 30.0, None, None),
         (12, 45.0, -110.0, True)],
        "FacilityID long, FacilityLatitude double, FacilityLongitude double, Reservable boolean").selectExpr(
        "*", "'x' AS FacilityName", "'Campground' AS FacilityTypeDescription", "1L AS ParentOrgID", "'14' AS StayLimit", "true AS Enabled")


def test_recovered_lines(spark, centroids, facilities):
    lines = [
        line(1),  # whole, so it isn't recovered
        line(2, FacilityID="n/a"),
        line(3, FacilityID=None, FacilityLatitude=None),
        line(4, FacilityLongitude="east"), line(4, FacilityLongitude="east"),
        line(5, CustomerState=" "),
        line(6, CustomerState=None, CustomerZIP="12345"),  # no such ZIP
        line(7, FacilityLatitude=None, FacilityID="9"),  # listed without a location
        line(8, FacilityLatitude=None, FacilityID="11"),
        line(9, FacilityID=None, CodeHierarchy="|1|2|x|"), line(10, FacilityID=None, CodeHierarchy=None),
        line(11, FacilityID=None, EndDate="2015-08-30"), line(12, FacilityID=None, OrderNumber=None),
        line(13, CustomerState=None, CustomerZIP="99999", FacilityID="8", FacilityLatitude=None),
    ]
    raw = spark.createDataFrame(lines, RAW_SCHEMA)
    got = recovered(raw, centroids, facilities)
    assert sorted((r[0], r["FacilityID"], r["FacilityLatitude"], r["FacilityLongitude"], r["CustomerState"], *r[-3:]) for r in got.collect()) == [
        (2, 8, 40.0, -105.0, "NY", True, False, False),
        (3, 8, 44.0, -111.0, "NY", True, True, False),
        (4, 7, 45.0, -110.0, "NY", False, True, False), (4, 7, 45.0, -110.0, "NY", False, True, False),
        (5, 7, 40.0, -105.0, "NY", False, False, True),
        (13, 8, 44.0, -111.0, "AK", False, True, True)]
    kept = clean(raw, centroids, keep=("HistoricalReservationID",))
    assert [r[0] for r in kept.collect()] == [1]
    assert got.where("DistanceTraveled IS NULL").count() == 1


def test_changes_between_exports(spark):
    lines = [
        line(1, "2014.csv", TotalPaid="9"), line(1, "2016.csv", TotalPaid="10", Tent="1"), line(1, "2016.csv", TotalPaid=" 9"),
        line(1, "2017.csv", TotalPaid="10", Tent="1"), line(1, "2018.csv", TotalPaid=None, Tent="1"),
        line(2, "2014.csv"), line(2, "2014.csv", TotalPaid="5"), line(3, "2014.csv", Park="a"), line(3, "2015.csv", Park="A"),
        line(4, "2014.csv"), line(4, "2015.csv"), line(5, "new.csv", Park="b"), line(5, "2015.csv"), line(None, "2014.csv"), line(None)]
    for given in (lines, lines * 2):
        assert sorted(map(tuple, reexport_changes(spark.createDataFrame(given, RAW_SCHEMA)).collect())) == [
            (1, 2016, "Tent", 2014, None, "1"), (1, 2016, "TotalPaid", 2014, "9", "10"),
            (1, 2018, "TotalPaid", 2017, "10", None), (3, 2015, "Park", 2014, "a", "A")]


def test_nearest_facilities(spark, centroids, facilities):
    cleaned = spark.createDataFrame(
        [("80301", 5.0), ("80301", None), ("10001", None), ("99999", 7.0), ("12345", 1.0)], "CustomerZIP string, DistanceTraveled double")
    got = {r[0]: tuple(r[1:]) for r in nearest_facility_by_zip(cleaned, centroids, facilities).collect()}
    # Facilities 7 and 12 share a place, 10 can't be reserved, 9 and 11 have no location.
    assert {z: r[:3] for z, r in got.items()} == {
        "80301": (2, 5.0, 8), "10001": (1, None, 7), "99999": (1, 7.0, None), "12345": (1, 1.0, None)}
    assert got["99999"][3] is None and got["10001"][3] > 1500
