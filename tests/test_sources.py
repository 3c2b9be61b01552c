"""Reading yearly CSV exports: explicit text schema, names over positions, file years."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.combine import stack_results, union_all
from wayfarer.plans import quality, yearly
from wayfarer.schema import EXPORT_COLUMNS, USED_COLUMNS
from wayfarer.sources.exports import (
    ExportLayoutError,
    conform,
    read_export_csv,
    stack_exports,
    with_year,
)
from wayfarer.sources.store import read_years

LEFT_EMPTY = ["OrgFacilityID", "ParentRecAreaID", "FacilityTypeDescription", "FacilityUseFeeDescription", "FacilityPhone",
              "FacilityEmail", "FacilityLatitude", "FacilityLongitude", "StayLimit", "Enabled"]


def write_csv(folder, name, columns, rows, encoding="utf-8", ends="\r\n"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding=encoding) as fh:
        w = csv.writer(fh, lineterminator=ends)
        w.writerow(columns)
        for r in rows:
            w.writerow([r.get(c, "") for c in columns])
    return path


def test_files_with_different_header_orders_align_by_name(spark):
    # The export lines written here are made up for the test.
    folder = tempfile.mkdtemp(prefix="exports-")
    cols = list(EXPORT_COLUMNS)
    a = write_csv(folder, "2014.csv", cols, [{"HistoricalReservationID": "1", "CustomerZIP": "02134",
                                              "Park": "Pine Flat, Upper", "CustomerState": "MA"}])
    b = write_csv(folder, "2015.csv", list(reversed(cols)),
                  [{"HistoricalReservationID": "2", "CustomerZIP": "2134", "CustomerState": "ma"}])
    stacked = with_year(stack_exports([read_export_csv(spark, a), read_export_csv(spark, b)]))
    rows = {r.HistoricalReservationID: r for r in stacked.collect()}
    assert rows[1].CustomerZIP == "02134" and rows[1].Park == "Pine Flat, Upper"
    assert rows[2].CustomerZIP == "2134" and rows[2].CustomerState == "ma"
    assert (rows[1].Year, rows[2].Year) == (2014, 2015)
    assert (rows[1].SourceFile, rows[2].SourceFile) == ("2014.csv", "2015.csv")


def test_latin1_export(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    path = write_csv(folder, "2016.csv", list(EXPORT_COLUMNS),
                     [{"HistoricalReservationID": "3", "Park": "Cañon Campground"}], encoding="latin-1")
    df = read_export_csv(spark, path, encoding="ISO-8859-1")
    assert df.first().Park == "Cañon Campground"


def test_folder_of_csv_exports_becomes_a_cleaned_table(spark, tmp_path):
    # Made-up lines with awkward text; the files differ in encoding and in the columns they have.
    whole = {"OrderNumber": 'a "quoted", \\ n', "FacilityID": "7", "FacilityLongitude": "0", "FacilityLatitude": "0", "CustomerZIP": "10001",
             "CustomerState": "NY", "StartDate": "2015-07-01", "EndDate": "2015-07-02", "UseType": "Ñandú é"}
    folder = tmp_path / "exports"
    folder.mkdir()
    write_csv(folder, "2014.csv", [*reversed(EXPORT_COLUMNS), "Added"], [whole, whole, whole | {"CustomerState": ""}])
    write_csv(folder, "2015.csv", USED_COLUMNS, [whole], encoding="latin-1")
    write_csv(folder, "2016.csv", USED_COLUMNS, [whole | {"UseType": "日本"}])
    write_csv(folder, "2017.csv", USED_COLUMNS, [])
    centroids = spark.createDataFrame([("10001", "NY", 0.0, 1.0)], "zip string, state string, lat double, lng double")

    lines = f"{tmp_path}/lines"
    every = yearly.clean_csv_exports(spark, str(folder), centroids, lines_store=lines, view="stays")
    want = [(2014, whole["OrderNumber"], "Ñandú é")] * 2 + [(2015, whole["OrderNumber"], "Ñandú é"), (2016, whole["OrderNumber"], "日本")]
    got = every.select("Year", "OrderNumber", "UseType")
    assert sorted(map(tuple, got.collect())) == want
    assert sorted(map(tuple, spark.sql("SELECT Year, OrderNumber, UseType FROM stays").collect())) == want
    assert read_years(spark, lines).count() == 5
    alone = [yearly.clean_csv_exports(spark, str(folder), centroids, files=[f"{y}.csv"]) for y in (2014, 2015, 2016, 2017)]
    assert sorted(row for df in alone for row in map(str, df.collect())) == sorted(map(str, every.collect()))
    with pytest.raises(FileNotFoundError):
        yearly.clean_csv_exports(spark, str(folder), centroids, files=["2014.csv", "2020.csv"])
    write_csv(folder, "2018.csv", USED_COLUMNS[1:], [whole])
    with pytest.raises(ExportLayoutError):
        yearly.clean_csv_exports(spark, str(folder), centroids)


def test_lookup_tables_from_csv(spark, tmp_path):
    # Made-up tables with quoted line breaks, white space and leading zeros.
    html = ' <p class="a">Über,\r\n\\ n</p>\n'
    write_csv(tmp_path, "facilities.csv", ["FacilityName", "FacilityID", "ParentOrgID", "FacilityDescription", "LegacyFacilityID", "Reservable",
                                           "LastUpdatedDate", *LEFT_EMPTY],
              [{"FacilityID": i, "ParentOrgID": i, "FacilityName": " x ", "FacilityDescription": html, "LegacyFacilityID": "007",
                "Reservable": "true", "LastUpdatedDate": "2020-01-01T02:00:00+02:00"} for i in (1, 2, 3)], ends="\n")
    write_csv(tmp_path, "organizations.csv", ["OrgID", "OrgName", "OrgAbbrevName", "OrgType", "OrgParentID", "LastUpdatedDate"],
              [{"OrgID": 1, "OrgName": "Agency"}, {"OrgID": 2, "OrgName": "Unit", "OrgParentID": 1}])
    write_csv(tmp_path, "zip_centroids.csv", ["lng", "zip", "lat", "state"], [{"zip": "02134", "lat": "42.5"}])
    write_csv(tmp_path, "us_states.csv", ["States", "StateName"], [{"States": "MA"}])
    store = f"{tmp_path}/store"
    got = {r.FacilityID: r for r in quality.load_lookup_exports(spark, str(tmp_path), store).collect()}
    assert {i: (r.UnitName, r.AgencyName) for i, r in got.items()} == {1: ("Agency", "Agency"), 2: ("Unit", "Agency"), 3: (None, None)}
    assert (got[1].FacilityName, got[1].FacilityDescription, got[1].LegacyFacilityID, got[1].Reservable) == (" x ", html, "007", True)
    assert got[1].FacilityEmail is None and got[1].LastUpdatedDate.isoformat() == "2020-01-01T00:00:00"
    assert tuple(spark.read.parquet(f"{store}/zip_centroids.parquet").first()) == ("02134", None, 42.5, None)


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "HistoricalReservationID bigint, OrderNumber string")
    with pytest.raises(ExportLayoutError):
        conform(df)


def test_unions(spark):
    a = spark.createDataFrame([(1, "a")], "x int, y string")
    b = spark.createDataFrame([(2, "b"), (2, "b")], "x int, y string")
    assert union_all(a, b, a).count() == 4
    c = spark.createDataFrame([("c",)], "y string")
    rows = sorted(map(tuple, stack_results(a, c).collect()), key=lambda t: t[1])
    assert rows == [(1, "a"), (None, "c")]


def test_dimension_csv_with_multiline_html(spark):
    from wayfarer.sources.dimensions import facility_dimension, read_dimension_csv

    folder = tempfile.mkdtemp(prefix="dims-")
    path = os.path.join(folder, "facilities.csv")
    # A made-up facility row whose description spans lines and holds quotes.
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(["FacilityID", "FacilityName", "FacilityDescription", "FacilityTypeDescription",
                    "ParentOrgID", "FacilityLatitude", "FacilityLongitude", "StayLimit",
                    "Reservable", "Enabled"])
        w.writerow(["234567", " Cañon Camp ", '<p>Line one,\nline "two"</p>', "Campground",
                    "128", "0", "0", "Maximum stay 14 nights", "true", "false"])
    raw = read_dimension_csv(spark, path)
    assert raw.count() == 1 and raw.first().FacilityDescription == '<p>Line one,\nline "two"</p>'
    typed = raw.select(*[raw[c].cast(t).alias(c) for c, t in [
        ("FacilityID", "bigint"), ("FacilityName", "string"), ("FacilityTypeDescription", "string"),
        ("ParentOrgID", "bigint"), ("FacilityLatitude", "double"), ("FacilityLongitude", "double"),
        ("StayLimit", "string"), ("Reservable", "boolean"), ("Enabled", "boolean")]])
    r = facility_dimension(typed).first()
    assert (r.FacilityName, r.StayLimitDays, r.FacilityLatitude) == ("Cañon Camp", 14, None)


def test_jobs_read_a_folder_of_yearly_csv_files(spark, sf001):
    from wayfarer.plans import inputs, yearly

    folder = tempfile.mkdtemp(prefix="exports-")
    os.mkdir(os.path.join(folder, "reservations"))
    lines = [r.asDict() for r in inputs.reservations(spark, sf001).collect()]
    for i, name in enumerate(sorted({r["SourceFile"] for r in lines})):
        columns = list(EXPORT_COLUMNS)[::-1 if i % 2 else 1]
        write_csv(os.path.join(folder, "reservations"), name, columns,
                  [{k: "" if v is None else v for k, v in r.items()} for r in lines if r["SourceFile"] == name])
    os.symlink(os.path.join(sf001, "zip_centroids.parquet"), os.path.join(folder, "zip_centroids.parquet"))
    # The last digits of a distance depend on the rows it is computed with.
    from_csv, from_table = (
        sorted(map(str, yearly.clean_reservations(spark, f).withColumn(
            "DistanceTraveled", F.round("DistanceTraveled", 6)).collect())) for f in (folder, sf001))
    assert from_csv == from_table
