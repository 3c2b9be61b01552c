"""Nearest neighbours against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wayfarer.functions.geodesic import vincenty_miles_np
from wayfarer.operators.nearest import nearest

PLACE = ("id", "lat", "lng")
SCHEMA = "id long, lat double, lng double"
EXTREMES = [(90.0, 0.0), (90.0, 77.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.999), (10.0, -179.999), (0.0, 0.0)]


def all_pairs(points, targets):
    targets = sorted(targets)
    lat, lng = (np.array([t[k] for t in targets]) for k in (1, 2))
    out = {}
    for i, a, b in points:
        miles = vincenty_miles_np(np.full(len(lat), a), np.full(len(lat), b), lat, lng)
        out[i] = (targets[int(miles.argmin())][0], pytest.approx(miles.min(), abs=1e-6))
    return out


@pytest.mark.parametrize("spread", ["world", "one place", "far away"])
def test_equals_all_pairs(spark, spread):
    r = random.Random(4)
    points = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(300)] + EXTREMES
    targets = {
        "world": [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(400)] + EXTREMES,
        "one place": [(40 + r.gauss(0, 0.2), -105 + r.gauss(0, 0.2)) for _ in range(300)] + points[:20],
        "far away": [(-54.0, 170.0)]}[spread]
    points, targets = [(i, *p) for i, p in enumerate(points)], [(i, *p) for i, p in enumerate(targets)]
    rows = points + [(900, None, 1.0), (901, 95.0, 1.0), (902, float("nan"), 1.0)]
    more = targets + [(-1, None, None), (-2, 91.0, 0.0)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(more, SCHEMA), PLACE, PLACE).collect()
    assert {row[0]: (row[1], row[2]) for row in got} == all_pairs(points, targets)


def test_no_targets(spark):
    points = spark.createDataFrame([(1, 40.0, -100.0)], SCHEMA)
    assert nearest(points, points.limit(0), PLACE, PLACE).count() == 0
    assert nearest(points.limit(0), points, PLACE, PLACE).count() == 0
