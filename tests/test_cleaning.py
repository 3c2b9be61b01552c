"""Cleaning laws on small hand-made export lines, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import cleaning
from wayfarer.schema import CLEAN_COLUMNS, RAW_SCHEMA

# Export lines and centroids below are made up for the test.
GOOD = {
    "HistoricalReservationID": 1, "OrderNumber": "0000000001-1", "UseType": "Overnight",
    "FacilityID": "234567", "FacilityZIP": "59601-0112", "FacilityState": "MT",
    "FacilityLongitude": "-112.0", "FacilityLatitude": "46.6", "CustomerZIP": "97211",
    "CustomerState": "OR", "TotalPaid": "42.50", "StartDate": "2014-06-01", "EndDate": "2014-06-03",
    "NumberOfPeople": "4", "Tent": "1", "SourceFile": "2014.csv",
}
CENTROIDS = [("97211", "OR", 45.6, -122.6), ("02134", "MA", 42.35, -71.13), ("99999", "AK", None, None)]


def lines(spark, *overrides):
    rows = []
    for i, o in enumerate(overrides):
        r = {f.name: None for f in RAW_SCHEMA.fields}
        r.update(GOOD)
        r["HistoricalReservationID"] = i + 1
        r.update(o)
        rows.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def cents(spark):
    return spark.createDataFrame(CENTROIDS, "zip string, state string, lat double, lng double")


def test_clean_columns_and_distance(spark):
    out = cleaning.clean(lines(spark, {}), cents(spark))
    assert tuple(out.columns) == CLEAN_COLUMNS
    r = out.first()
    assert (r.Year, r.FacilityID, r.FacilityZIP, r.LengthOfStay) == (2014, 234567, "59601", 2)
    assert r.DistanceTraveled == pytest.approx(513.5553, abs=1e-4)


@pytest.mark.parametrize("field", ["OrderNumber", "FacilityID", "FacilityLongitude",
                                   "FacilityLatitude", "CustomerZIP", "CustomerState",
                                   "StartDate", "EndDate"])
def test_each_required_field_drops_the_line(spark, field):
    assert cleaning.clean(lines(spark, {field: None}), cents(spark)).count() == 0


def test_optional_nulls_keep_the_line_and_group(spark):
    out = cleaning.clean(lines(spark, {"FacilityState": None}, {"FacilityZIP": None}), cents(spark))
    assert out.count() == 2


def test_stay_filter_bounds(spark):
    ends = {-1: "2014-05-31", 0: "2014-06-01", 16: "2014-06-17", 17: "2014-06-18"}
    df = lines(spark, *[{"EndDate": e} for e in ends.values()], {"EndDate": "TBD"})
    got = sorted(r.LengthOfStay for r in cleaning.clean(df, cents(spark)).collect())
    assert got == [-1, 0, 16]


def test_unmatched_zip_keeps_row_with_null_distance(spark):
    df = lines(spark, {"CustomerZIP": "2134"}, {"CustomerZIP": "99999"}, {"CustomerZIP": "55555"})
    rows = {r.CustomerZIP: r for r in cleaning.clean(df, cents(spark)).collect()}
    assert rows["02134"].DistanceTraveled is not None
    assert rows["99999"].DistanceTraveled is None and rows["55555"].CustomerLatitude is None


def test_duplicate_lines_are_kept(spark):
    df = lines(spark, {}, {}).withColumn("HistoricalReservationID", F.lit(1).cast("bigint"))
    assert cleaning.clean(df, cents(spark)).count() == 2


def test_rejected_plus_kept_is_every_line_once(spark):
    df = lines(spark, {}, {"OrderNumber": " "}, {"FacilityID": "n/a", "CustomerZIP": "K1A 0B1"},
               {"FacilityLatitude": None}, {"CustomerZIP": "K1A 0B1"}, {"CustomerState": ""},
               {"StartDate": "0000-00-00"}, {"EndDate": None}, {"EndDate": "2014-07-01"})
    rej = {r.HistoricalReservationID: r.reason for r in cleaning.rejected(df).collect()}
    assert rej == {2: "order_number", 3: "facility_id", 4: "facility_location", 5: "customer_zip",
                   6: "customer_state", 7: "start_date", 8: "end_date", 9: "stay_length"}
    assert cleaning.clean(df, cents(spark)).count() + len(rej) == df.count()


def test_retention_law_and_running_total(spark):
    df = lines(spark, {}, {"OrderNumber": None}, {"EndDate": "2014-07-01"},
               {"SourceFile": "2015.csv"})
    rows = cleaning.retention(df).orderBy("Year").collect()
    assert [(r.Year, r.rows_before, r.rows_required, r.rows_kept, r.cumulative_kept) for r in rows] == [
        (2014, 3, 2, 1, 1), (2015, 1, 1, 1, 2)]
    assert rows[0].fraction_kept == pytest.approx(1 / 3)


def test_drop_no_equipment(spark):
    df = lines(spark, {"Tent": None}, {"Tent": "0"}, {"Tent": None, "Van": "1"})
    c = cleaning.clean(df, cents(spark))
    assert cleaning.drop_no_equipment(c).count() == 2
