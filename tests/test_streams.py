"""Streaming jobs: late files of old years still count, restarts do not double-count."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wayfarer.operators import reports
from wayfarer.operators.cleaning import clean
from wayfarer.plans import inputs, yearly
from wayfarer.sources.store import read_years
from wayfarer.streaming import exports as streams


def test_state_distance_counts_late_old_year_once(spark, sf001):
    raw = inputs.reservations(spark, sf001)
    cents = inputs.centroids(spark, sf001)
    base = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ckpt = (os.path.join(base, p) for p in ("in", "table", "ckpt"))
    # The 2016 file arrives first and the 2010 file late; the last run has nothing new.
    for files in (["2016.csv"], ["2010.csv"], []):
        for name in files:
            raw.where(F.col("SourceFile") == name).coalesce(1).write.mode("append").parquet(landing)
        streams.stream_state_distance(spark, landing, cents, sink, ckpt,
                                      available_now=True).awaitTermination()
    got = {(r.Year, r.CustomerState): (r.Reservations, r.AvgDistance)
           for r in spark.read.parquet(sink).collect()}
    both = clean(raw.where(F.col("SourceFile").isin("2010.csv", "2016.csv")), cents)
    want = {(r.Year, r.CustomerState): r.AvgDistance
            for r in reports.distance_by(both, "CustomerState").collect()}
    counts = {(r.Year, r.CustomerState): r["count"]
              for r in both.groupBy("Year", "CustomerState").count().collect()}
    assert set(got) == set(want)
    for k, (n, avg) in got.items():
        assert n == counts[k]
        assert (avg is None and want[k] is None) or abs(avg - want[k]) < 1e-9


def test_stream_adds_to_a_table_cleaned_in_batch(spark, sf001):
    raw, cents = inputs.reservations(spark, sf001), inputs.centroids(spark, sf001)
    base = tempfile.mkdtemp(prefix="stream-")
    landing, store, rejected, ckpt = (os.path.join(base, p) for p in ("in", "cleaned", "rejected", "ckpt"))
    yearly.clean_reservations(spark, sf001, years=[2013, 2014], store=store, quarantine=rejected)

    def arrive():
        for q in streams.stream_clean(spark, landing, cents, store, rejected, ckpt, available_now=True):
            q.awaitTermination()

    def rows(df):
        # Distances may differ in the last digit with the rows that share a batch.
        return sorted(map(str, df.select("Year", "OrderNumber", "StartDate", F.round("DistanceTraveled", 6)).collect()))

    # The 2015 file and a late part of 2014 arrive as several files; the second run finds nothing new.
    late = raw.where(F.col("SourceFile").isin("2014.csv", "2015.csv"))
    late.repartition(3).write.parquet(landing)
    arrive()
    arrive()
    want = clean(raw.where(F.col("SourceFile").isin("2013.csv", "2014.csv")).unionByName(late), cents)
    assert rows(read_years(spark, store)) == rows(want)
    lines = late.count() + raw.where(F.col("SourceFile").isin("2013.csv", "2014.csv")).count()
    assert want.count() + read_years(spark, rejected).count() == lines
    # A micro-batch that is repeated after a stop replaces what it wrote.
    for _ in range(2):
        streams.append_years(late, lambda x: clean(x, cents), store, "arrived-again")
    assert read_years(spark, store).count() == want.count() + clean(late, cents).count()
