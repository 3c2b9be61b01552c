"""Statistics against brute-force Python on small built tables."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.functions.normal import normal_cdf, normal_pdf
from wayfarer.operators import reports, stats, trends
from wayfarer.schema import EQUIPMENT_FAMILIES

# Rows in these tests are made up: years, stays and distances chosen to exercise each rule.
SCHEMA = "Year int, LengthOfStay int, DistanceTraveled double, CustomerState string"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_normal_functions_match_standard_library(spark):
    zs = [-9.0, -8.0, -3.3, -1.0, -0.2, 0.0, 0.7, 1.96, 4.5, 8.0, 12.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = df.select(normal_cdf(F.col("z")).alias("c"), normal_pdf(F.col("z")).alias("p")).collect()
    nd = statistics.NormalDist()
    for z, r in zip(zs, got):
        assert r.c == pytest.approx(nd.cdf(z), abs=2e-15)
        assert r.p == pytest.approx(nd.pdf(z), rel=1e-12, abs=1e-300)


def test_cohort_stats_keep_empty_years_and_exclude_alaska(spark):
    rows = [(2010, 1, 10.0, "AK"), (2010, 5, 20.0, "OR"), (2011, 2, 30.0, "ak"), (2011, 0, 50.0, "WA"),
            (2011, -1, None, "WA")]
    short = reports.cohort_distance_stats(table(spark, rows), reports.short_cohort())
    got = {r.Year: r for r in short.collect()}
    assert got[2010].AvgDist is None and got[2010].StddevDist is None
    assert got[2011].AvgDist == 40.0 and got[2011].MinDist == 30.0
    assert got[2011].StddevDist == pytest.approx(statistics.stdev([30.0, 50.0]))


def test_cohort_summary_example(spark):
    # Two early years are dropped by position; the remaining short means are 1, 3, 5, 7.
    rows = [(2000, 1, 999.0, "OR"), (2001, 1, 999.0, "OR")]
    rows += [(2002 + i, 1, m, "OR") for i, m in enumerate([1.0, 3.0, 5.0, 7.0])]
    s = {r.cohort: r for r in stats.cohort_summary(table(spark, rows)).collect()}
    assert s["short"].n_years == 4 and s["short"].centre == 4.0
    assert s["short"].scale == pytest.approx(math.sqrt(20))
    assert s["long"].n_years == 0 and s["long"].centre is None


def test_pseudo_pvalue_and_curves(spark):
    rows = [(2000, 1, 1.0, "OR"), (2001, 1, 1.0, "OR")]
    rows += [(2002 + i, 1, m, "OR") for i, m in enumerate([100.0, 300.0, 500.0, 700.0])]
    rows += [(2002 + i, 5, m, "OR") for i, m in enumerate([450.0, 520.0, 610.0, 700.0])]
    summary = stats.cohort_summary(table(spark, rows))
    s = {r.cohort: r for r in summary.collect()}
    p = stats.pseudo_pvalue(summary).first().pseudo_p
    expected = statistics.NormalDist().cdf((s["long"].centre - s["short"].centre) / s["short"].scale)
    assert p == pytest.approx(expected, abs=1e-14)
    curves = stats.density_curves(summary).collect()
    assert len(curves) == 2000
    pt = [r for r in curves if r.cohort == "long" and r.i == 999][0]
    assert pt.x == pytest.approx(950.0)
    assert pt.density == pytest.approx(
        statistics.NormalDist(s["long"].centre, s["long"].scale).pdf(950.0), rel=1e-12)


def test_welch_against_brute_force(spark):
    rnd = random.Random(3)
    rows = [(2010, rnd.choice([0, 1, 2, 3, 7]), rnd.uniform(0, 900), "OR") for _ in range(400)]
    rows.append((2010, 1, None, "OR"))
    r = stats.welch_test(table(spark, rows)).first()
    a = [d for _, n, d, _ in rows if d is not None and n < 3]
    b = [d for _, n, d, _ in rows if d is not None and n > 2]
    va, vb = statistics.variance(a), statistics.variance(b)
    t = (statistics.mean(a) - statistics.mean(b)) / math.sqrt(va / len(a) + vb / len(b))
    df = (va / len(a) + vb / len(b)) ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    assert (r.n_short, r.n_long) == (len(a), len(b))
    assert r.t == pytest.approx(t, rel=1e-9) and r.df == pytest.approx(df, rel=1e-9)
    assert r.p_value == pytest.approx(2 * (1 - statistics.NormalDist().cdf(abs(t))), abs=1e-12)


def test_correlation_and_fit_against_brute_force(spark):
    rnd = random.Random(5)
    rows = [(2010 + i % 2, rnd.randint(0, 9), rnd.uniform(0, 500), "OR") for i in range(200)]
    rows += [(2012, 3, 10.0, "OR"), (2012, 3, 20.0, "OR"), (2013, 1, 5.0, "OR"), (2010, 2, None, "OR")]
    t = table(spark, rows)
    corr = {r.Year: r for r in stats.correlation(t).collect()}
    fit = {r.Year: r for r in stats.linear_fit(t).collect()}
    for y in (2010, 2011):
        xs = [d for yy, n, d, _ in rows if yy == y and d is not None]
        ns = [n for yy, n, d, _ in rows if yy == y and d is not None]
        assert corr[y].correlation == pytest.approx(statistics.correlation(xs, ns), rel=1e-9)
        slope, icpt = statistics.linear_regression(ns, xs)
        assert fit[y].slope == pytest.approx(slope, rel=1e-9)
        assert fit[y].intercept == pytest.approx(icpt, rel=1e-9)
    assert corr[2012].correlation is None and corr[2013].n == 1 and corr[2013].correlation is None
    assert fit[2012].slope is None and fit[2012].r2 is None
    assert corr[None].n == 203


def test_histograms_sum_to_rows(spark):
    rows = [(2010, n, d, "OR") for n, d in [(1, 0.0), (2, 99.9), (3, 100.0), (9, 250.0), (1, None)]]
    h = {r.bin_start: r.Reservations for r in stats.distance_histogram(table(spark, rows)).collect()}
    assert h == {0.0: 2, 100.0: 1, 200.0: 1}
    byc = stats.distance_histogram_by_cohort(table(spark, rows)).collect()
    assert {(r.cohort, r.bin_start): r.share for r in byc} == {
        ("short", 0.0): 1.0, ("long", 100.0): 0.5, ("long", 200.0): 0.5}


def test_map_bands(spark):
    vals = [0.0, 499.9, 500.0, 3500.0, 3600.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "AvgDistance double")
    got = [r[0] for r in df.select(trends.band("AvgDistance", 3500.0)).collect()]
    assert got == [1, 1, 2, 7, 8, None]
    got = [r[0] for r in df.select(trends.band("AvgDistance", 2000.0)).collect()]
    assert got == [1, 1, 2, 5, 5, None]


def test_equipment_mix_shares_sum_to_100(spark):
    from wayfarer.schema import EQUIPMENT

    cols = ", ".join(f"{c} int" for c in EQUIPMENT)
    base = {c: None for c in EQUIPMENT}
    rows = [dict(base, Tent=2, Van=1, BoatTrailer=None), dict(base, RVMotorhome=1), dict(base)]
    df = spark.createDataFrame([tuple([2010] + [r[c] for c in EQUIPMENT]) for r in rows],
                               f"Year int, {cols}")
    r = trends.equipment_mix(df).first()
    assert r.RV + r.Tent + r.Camper + r.Watercraft + r.Car == pytest.approx(100.0)
    assert r.Tent == pytest.approx(50.0) and r.Watercraft == 0.0
    empty = spark.createDataFrame([tuple([2011] + [None] * len(EQUIPMENT))], f"Year int, {cols}")
    assert trends.equipment_mix(empty).first().RV is None


def test_year_without_distances_keeps_its_row(spark):
    from wayfarer.operators.stats import correlation, linear_fit

    rows = [(2015, None, 2), (2015, None, 3), (2016, 100.0, 1), (2016, 300.0, 3), (2016, None, 9)]
    df = spark.createDataFrame(rows, "Year int, DistanceTraveled double, LengthOfStay int")
    assert {r.Year: (r.n, r.correlation) for r in correlation(df).collect()} == {
        2015: (0, None), 2016: (2, 1.0), None: (2, 1.0)}
    fit = {r.Year: (r.n, r.slope, r.intercept) for r in linear_fit(df).collect()}
    assert fit == {2015: (0, None, None), 2016: (2, 100.0, 0.0)}


def test_distance_drivers_equal_a_fit_with_a_column_per_facility(spark):
    rnd = random.Random(5)
    members = [m for family in EQUIPMENT_FAMILIES.values() for m in family]
    schema = "Year int, FacilityID int, LengthOfStay int, NumberOfPeople double, DistanceTraveled double, " + ", ".join(
        f"{m} int" for m in members)

    def line(i):
        gear = {m: rnd.choice([None, 0, 1]) if m in ("Tent", "Trailer", "Boat", "Van") else None for m in members}
        nights, people, place = rnd.randint(1, 9), float(rnd.randint(1, 6)), rnd.choice([1, 1, 1, 2, 3])
        miles = 900.0 * place + 12 * nights - 7 * people + 30 * (gear["Tent"] or 0) + rnd.gauss(0, 20)
        return (2014 + i % 2, place, nights, people, miles, *gear.values())

    rows = [line(i) for i in range(300)]
    kept = {n: [int(sum(r[5 + members.index(m)] or 0 for m in EQUIPMENT_FAMILIES[n]) > 0) for r in rows]
            for n in ("Tent", "Camper", "Watercraft", "Car")}
    places = sorted({r[:2] for r in rows})
    x = np.column_stack([[r[2] for r in rows], [r[3] for r in rows], *kept.values(), *[[r[:2] == p for r in rows] for p in places]]).astype(float)
    y = np.array([r[4] for r in rows])
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    error = np.sqrt(((y - x @ fit) ** 2).sum() / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    want = {n: (pytest.approx(fit[i]), pytest.approx(error[i]), 300) for i, n in enumerate(["LengthOfStay", "NumberOfPeople", *kept])}
    # No line has an RV, and lines without a distance or party size don't count.
    gaps = [(*rows[0][:4], None, *rows[0][5:]), (*rows[0][:3], None, *rows[0][4:])]
    df = spark.createDataFrame([*rows, *gaps], schema)
    found = {r[0]: tuple(r[1:]) for r in stats.distance_drivers(df).collect()}
    assert found == want | {"RV": (None, None, 300)}
    # Two predictors that always move together have no unique solution; without rows there is none either.
    tied = stats.distance_drivers(df.withColumn("NumberOfPeople", 2.0 * F.col("LengthOfStay"))).collect()
    none = stats.distance_drivers(df.limit(0)).collect()
    assert len(tied) == len(none) == 7 and all(r[1] is None and r[2] is None for r in tied + none) and none[0].n == 0
