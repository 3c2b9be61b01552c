"""Profiling, validation and approximate aggregates against exact versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import profiling, reports
from wayfarer.plans import inputs, quality
from wayfarer.sources.exports import ExportLayoutError


def test_quantiles_within_rank_bound(spark, sf01):
    c = inputs.cleaned(spark, sf01)
    got = {(r.Year, r.CustomerState): r for r in reports.distance_quantiles(c).collect()}
    exact = (c.where(F.col("DistanceTraveled").isNotNull())
             .groupBy("Year", "CustomerState")
             .agg(F.sort_array(F.collect_list("DistanceTraveled")).alias("v")).collect())
    for r in exact:
        q = got[(r.Year, r.CustomerState)]
        n = len(r.v)
        assert q.n == n
        for p, val in ((0.5, q.p50), (0.9, q.p90)):
            # Ranks (1-based) holding the returned value must lie within 0.01 n of p n.
            ranks = [i + 1 for i, x in enumerate(r.v) if x == val]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_zip_counts_within_bound(spark, sf01):
    c = inputs.cleaned(spark, sf01)
    got = reports.distinct_zips_by_facility(c)
    exact = c.groupBy("Year", "FacilityID").agg(F.countDistinct("CustomerZIP").alias("exact"))
    for r in got.join(exact, ["Year", "FacilityID"]).collect():
        if r.exact < 100:
            assert r.ZipCount == r.exact
        else:
            assert abs(r.ZipCount - r.exact) <= 0.05 * r.exact


def test_validation_fails_on_missing_column(spark, sf001):
    raw = spark.read.parquet(inputs.table_path(sf001, "reservations")).drop("Tent")
    with pytest.raises(ExportLayoutError):
        profiling.validate_exports(raw)


def test_null_profile_counts_blank_as_absent(spark):
    df = spark.createDataFrame([("2014.csv", " ", None), ("2014.csv", "x", "y")],
                               "SourceFile string, a string, b string")
    got = {(r.column_name): (r.rows, r.present)
           for r in profiling.null_profile(df, ["a", "b"]).collect()}
    assert got == {"a": (2, 1), "b": (2, 1)}


def test_top_value_row_ties_and_all_null(spark):
    # Export lines made up for the test.
    df = spark.createDataFrame(
        [(5, "2012.csv", "1", "P", "3"), (4, "2013.csv", "2", "Q", "3.0"), (4, "2011.csv", "3", "R", "3"),
         (1, "2010.csv", "4", "S", "x")],
        "HistoricalReservationID bigint, SourceFile string, FacilityID string, Park string, Marinaboat string")
    r = profiling.top_value_row(df).first()
    assert (r.HistoricalReservationID, r.SourceFile, r.value) == (4, "2011.csv", 3)
    r = profiling.top_value_row(df.withColumn("Marinaboat", F.lit(None).cast("string"))).first()
    assert (r.HistoricalReservationID, r.value) == (1, None)


def test_combine_and_dedup_laws(spark, sf001):
    raw = inputs.reservations(spark, sf001)
    combined = quality.combine_yearly_exports(spark, sf001)
    assert combined.count() == raw.count()
    per_file = combined.groupBy("SourceFile").count().collect()
    assert {r.SourceFile: r["count"] for r in per_file} == {
        r.SourceFile: r["count"] for r in raw.groupBy("SourceFile").count().collect()}
    distinct = quality.dedup_reservations(spark, sf001)
    assert distinct.count() == raw.distinct().count() == distinct.distinct().count()


def test_inventory_types_and_file_rows(spark, sf001):
    inv = {(r.table_name, r.position): r for r in quality.table_inventory(spark, sf001).collect()}
    assert inv[("reservations", 1)].column_name == "HistoricalReservationID"
    assert inv[("reservations", 1)].data_type == "bigint"
    assert inv[("facilities", 17)].data_type == "timestamp"
    files = [r for k, r in inv.items() if k[0].startswith("reservations/")]
    assert sum(r.row_count for r in files) == inv[("reservations", 1)].row_count
    assert all(r.position == 0 and r.column_name is None for r in files)
