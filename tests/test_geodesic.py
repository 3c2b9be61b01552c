"""Geodesic distance against published check values and a scalar version."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from wayfarer.functions.geodesic import METRES_PER_MILE, vincenty_miles_np, vincenty_miles_py, with_geodesic_miles

# Vincenty's inverse method on WGS-84, miles (1,609.344 m each).
CHECK_VALUES = [
    ((0, 0, 0, 1), 69.1707),
    ((0, 0, 1, 0), 68.7077),
    ((0, 0, 90, 0), 6214.9334),
    ((46.6, -112.0, 45.6, -122.6), 513.5553),
    ((44, -71, 0, 0), 5281.6848),
    ((40, -100, 40, -100), 0.0),
]


@pytest.mark.parametrize("pts,miles", CHECK_VALUES)
def test_check_values(spark, pts, miles):
    df = spark.createDataFrame([tuple(float(x) for x in pts)], "a double, b double, c double, d double")
    got = with_geodesic_miles(df, "m", "a", "b", "c", "d").first()["m"]
    assert got == pytest.approx(miles, abs=1e-4)


def test_missing_or_invalid_points_give_null(spark):
    rows = [(None, 1.0, 2.0, 3.0), (float("nan"), 1.0, 2.0, 3.0), (91.0, 0.0, 0.0, 0.0),
            (0.0, 181.0, 0.0, 0.0), (10.0, 10.0, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    assert [r.m for r in with_geodesic_miles(df, "m", "a", "b", "c", "d").collect()] == [None] * 5


def test_symmetric_nonnegative_and_matches_scalar(spark):
    rnd = random.Random(7)
    rows = [(rnd.uniform(18, 72), rnd.uniform(-170, -65), rnd.uniform(18, 72), rnd.uniform(-170, -65))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    fwd = with_geodesic_miles(df, "m", "a", "b", "c", "d")
    both = with_geodesic_miles(fwd, "back", "c", "d", "a", "b").collect()
    for r in both:
        assert r.m >= 0
        assert r.m == pytest.approx(r.back, rel=1e-12, abs=1e-9)
        assert r.m == pytest.approx(vincenty_miles_py(r.a, r.b, r.c, r.d), rel=1e-11, abs=1e-9)


def test_vectorised_and_scalar_agree_on_long_trips():
    pts = [(0.0, 0.0, 10.0, 170.0), (21.0, -157.0, 45.0, -68.0), (70.0, -160.0, 18.0, -65.0)]
    got = vincenty_miles_np(*zip(*pts))
    for g, p in zip(got, pts):
        assert math.isclose(g, vincenty_miles_py(*p), rel_tol=1e-12)


def test_filter_on_distance_plans_quickly_and_evaluates_once(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "a double, b double, c double, d double")
    out = with_geodesic_miles(df, "m", "a", "b", "c", "d").where("m IS NOT NULL AND m > 10")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert out.count() == 1


@pytest.mark.parametrize("pts,miles", [
    ((0, 0, 0, 1), 69.0934), ((0, 0, 90, 0), 6218.4078), ((46.6, -112.0, 45.6, -122.6), 512.1192),
    ((44, -71, 0, 0), 5282.5979), ((40, -100, 40, -100), 0.0), ((0, 0, 0.5, 179.7), 12396.5276),
])
def test_haversine_check_values(spark, pts, miles):
    from pyspark.sql import functions as F

    from wayfarer.functions.geodesic import haversine_miles

    df = spark.createDataFrame([tuple(float(x) for x in pts)], "a double, b double, c double, d double")
    got = df.select(haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == pytest.approx(miles, abs=1e-4)


def test_nearly_antipodal_points_match_published_lengths():
    # Metres from published solutions of the inverse problem; half a meridian for the pole and equator pairs.
    pairs = [(0, 0, 0.5, 179.5, 19936288.579), (0, 0, 0.5, 179.7, 19944127.421),
             (0, 0, 0, 180, 20003931.459), (90, 0, -90, 0, 20003931.459), (0.5, 179.7, 0, 0, 19944127.421)]
    *points, metres = np.array(pairs, float).T
    assert np.allclose(vincenty_miles_np(*points) * METRES_PER_MILE, metres, atol=0.01)
