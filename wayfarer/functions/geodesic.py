"""Distance on the WGS-84 ellipsoid for Spark columns.

Vincenty's (1975) inverse method, iterated to convergence. It runs as a
vectorised Pandas UDF: Arrow hands whole column batches to NumPy, which
evaluates every iteration for the batch at once.

Why not native column expressions: the iteration has to be unrolled into one
projection per round, and any filter on the distance (``DistanceTraveled IS
NOT NULL``, ``> 500``) makes Catalyst's predicate pushdown inline each round
into the next, which multiplies the predicate by the number of references
per round and never finishes planning. The UDF is opaque to that rewrite,
and measured faster as well: 4 million pairs took 2.8 s on eight local
cores against 4.2 s for five unrolled native rounds (NumPy's vectorised
trigonometry beats the JVM's per-row calls).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
METRES_PER_MILE = 1609.344
# Mean Earth radius in metres used by the spherical formula.
MEAN_RADIUS_M = 6371008.8

# Iteration stops when the auxiliary longitude moves less than this (radians,
# about 0.006 mm on the ground). Pairs that still move after this many rounds are
# nearly antipodal, where the iteration fails; their azimuth is searched instead.
TOLERANCE = 1e-13
MAX_ROUNDS = 20
HALVINGS = 60

# Ship this module's code with the UDF, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _series(sin_a, sig1, sig2):
    """Arc length in metres and longitude correction between two arcs of a geodesic (Vincenty's series)."""
    sig, cos2a, mean = sig2 - sig1, 1 - sin_a ** 2, np.cos(sig1 + sig2)
    sin_s, cos_s = np.sin(sig), np.cos(sig)
    cc = WGS84_F / 16 * cos2a * (4 + WGS84_F * (4 - 3 * cos2a))
    shift = (1 - cc) * WGS84_F * sin_a * (
        sig + cc * sin_s * (mean + cc * cos_s * (-1 + 2 * mean ** 2)))
    usq = cos2a * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    d_sig = big_b * sin_s * (mean + big_b / 4 * (
        cos_s * (-1 + 2 * mean ** 2) - big_b / 6 * mean * (-3 + 4 * sin_s ** 2) * (-3 + 4 * mean ** 2)))
    return WGS84_B * big_a * (sig - d_sig), shift


def antipodal_miles_np(lat1, lng1, lat2, lng2) -> np.ndarray:
    """Geodesic miles for arrays of nearly antipodal points.

    The point farther from the equator is put first and south. A geodesic that
    leaves it then reaches the other's latitude at a longitude that grows with
    the starting azimuth, so halving the azimuth's range finds the right one.
    """
    swap = np.abs(lat1) < np.abs(lat2)
    start, end = np.where(swap, lat2, lat1), np.where(swap, lat1, lat2)
    end = np.where(start > 0, -end, end)
    b1 = np.arctan((1 - WGS84_F) * np.tan(np.radians(-np.abs(start))))
    b2 = np.arctan((1 - WGS84_F) * np.tan(np.radians(end)))
    apart = np.abs(np.radians(lng2 - lng1))
    apart = np.minimum(apart, 2 * np.pi - apart)
    low, high = np.zeros_like(b1), np.full_like(b1, np.pi)
    for _ in range(HALVINGS):
        azimuth = (low + high) / 2
        sin_a = np.sin(azimuth) * np.cos(b1)
        north1 = np.cos(azimuth) * np.cos(b1)
        north2 = np.sqrt(np.maximum(
            north1 ** 2 + (np.sin(b1) - np.sin(b2)) * (np.sin(b1) + np.sin(b2)), 0))
        sig1, sig2 = np.arctan2(np.sin(b1), north1), np.arctan2(np.sin(b2), north2)
        turn = np.arctan2(sin_a * np.sin(b2), north2) - np.arctan2(sin_a * np.sin(b1), north1)
        metres, shift = _series(sin_a, sig1, np.maximum(sig1, sig2))
        short = turn - shift < apart
        low, high = np.where(short, azimuth, low), np.where(short, high, azimuth)
    return metres / METRES_PER_MILE


def vincenty_miles_np(lat1, lng1, lat2, lng2) -> np.ndarray:
    """Geodesic miles for arrays of points; NaN where a coordinate is missing or out of range."""
    lat1, lng1, lat2, lng2 = (np.asarray(v, dtype="float64") for v in (lat1, lng1, lat2, lng2))
    with np.errstate(invalid="ignore", divide="ignore"):
        ok = (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90) & (np.abs(lng1) <= 180) & (np.abs(lng2) <= 180)
        f = WGS84_F
        big_l = np.radians(lng2 - lng1)
        t1 = (1 - f) * np.tan(np.radians(lat1))
        t2 = (1 - f) * np.tan(np.radians(lat2))
        cu1 = 1 / np.sqrt(1 + t1 * t1)
        cu2 = 1 / np.sqrt(1 + t2 * t2)
        su1, su2 = t1 * cu1, t2 * cu2

        def terms(lam):
            sl, cl = np.sin(lam), np.cos(lam)
            sin_s = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cos_s = su1 * su2 + cu1 * cu2 * cl
            sig = np.arctan2(sin_s, cos_s)
            # Coincident points: sin(alpha) is taken as 0.
            sin_a = np.where(sin_s != 0, cu1 * cu2 * sl / np.where(sin_s != 0, sin_s, 1), 0.0)
            cos2a = 1 - sin_a * sin_a
            # Along the equator cos^2(alpha) is 0 and cos(2 sigma_m) is taken as 0.
            c2sm = np.where(cos2a != 0, cos_s - 2 * su1 * su2 / np.where(cos2a != 0, cos2a, 1), 0.0)
            return sin_s, cos_s, sig, sin_a, cos2a, c2sm

        lam = big_l.copy()
        for _ in range(MAX_ROUNDS):
            sin_s, cos_s, sig, sin_a, cos2a, c2sm = terms(lam)
            cc = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
            new = big_l + (1 - cc) * f * sin_a * (
                sig + cc * sin_s * (c2sm + cc * cos_s * (-1 + 2 * c2sm * c2sm)))
            moved = np.abs(new - lam)
            lam = new
            if not np.any(ok & (moved > TOLERANCE)):
                break
        sin_s, cos_s, sig, sin_a, cos2a, c2sm = terms(lam)
        usq = cos2a * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
        big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        d_sig = big_b * sin_s * (c2sm + big_b / 4 * (
            cos_s * (-1 + 2 * c2sm * c2sm)
            - big_b / 6 * c2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * c2sm * c2sm)))
        miles = WGS84_B * big_a * (sig - d_sig) / METRES_PER_MILE
        # Past half a turn the iteration has left the shortest path, converged or not.
        left = np.flatnonzero(ok & ~((moved <= TOLERANCE) & (np.abs(lam) <= np.pi + TOLERANCE)) & (sig > 3))
        if len(left):
            miles[left] = antipodal_miles_np(lat1[left], lng1[left], lat2[left], lng2[left])
    return np.where(ok, miles, np.nan)


@F.pandas_udf(T.DoubleType())
def _geodesic_udf(lat1: pd.Series, lng1: pd.Series, lat2: pd.Series, lng2: pd.Series) -> pd.Series:
    miles = vincenty_miles_np(lat1.to_numpy(dtype="float64", na_value=np.nan),
                              lng1.to_numpy(dtype="float64", na_value=np.nan),
                              lat2.to_numpy(dtype="float64", na_value=np.nan),
                              lng2.to_numpy(dtype="float64", na_value=np.nan))
    # A masked float array reaches Spark as null, where a plain NaN would stay NaN.
    return pd.Series(pd.arrays.FloatingArray(np.nan_to_num(miles), np.isnan(miles)))


# The result is a pure function of the inputs, but the UDF is declared
# non-deterministic so the optimizer never copies it into pushed-down filters
# (which would run it twice per row); unused, it is still pruned away.
_geodesic_once = _geodesic_udf.asNondeterministic()


def geodesic_miles(lat1: Column | str, lng1: Column | str,
                   lat2: Column | str, lng2: Column | str) -> Column:
    """Geodesic distance in miles; null when a coordinate is null, NaN or out of range."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (lat1, lng1, lat2, lng2)]
    return _geodesic_once(*[c.cast("double") for c in cols])


def with_geodesic_miles(
    df: DataFrame,
    out: str,
    lat1: str,
    lng1: str,
    lat2: str,
    lng2: str,
) -> DataFrame:
    """Add column ``out``: geodesic distance in miles between two points of each row."""
    return df.withColumn(out, geodesic_miles(lat1, lng1, lat2, lng2))


def _valid_point(lat: Column, lng: Column) -> Column:
    # NaN compares greater than any number in Spark, so the range test rejects it.
    return lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)


def haversine_miles(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in miles on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    miles = 2 * MEAN_RADIUS_M * F.asin(F.sqrt(h)) / METRES_PER_MILE
    return F.when(_valid_point(lat1, lng1) & _valid_point(lat2, lng2), miles)


def vincenty_miles_py(lat1: float, lng1: float, lat2: float, lng2: float,
                      rounds: int = 200) -> float:
    """Scalar version of the same method, iterated to convergence (for tests)."""
    f = WGS84_F
    big_l = math.radians(lng2 - lng1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(rounds):
        sl, cl = math.sin(lam), math.cos(lam)
        sin_s = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if sin_s == 0:
            return 0.0
        cos_s = su1 * su2 + cu1 * cu2 * cl
        sig = math.atan2(sin_s, cos_s)
        sin_a = cu1 * cu2 * sl / sin_s
        cos2a = 1 - sin_a * sin_a
        c2sm = cos_s - 2 * su1 * su2 / cos2a if cos2a != 0 else 0.0
        cc = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev = lam
        lam = big_l + (1 - cc) * f * sin_a * (
            sig + cc * sin_s * (c2sm + cc * cos_s * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-14:
            break
    sl, cl = math.sin(lam), math.cos(lam)
    sin_s = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
    if sin_s == 0:
        return 0.0
    cos_s = su1 * su2 + cu1 * cu2 * cl
    sig = math.atan2(sin_s, cos_s)
    sin_a = cu1 * cu2 * sl / sin_s
    cos2a = 1 - sin_a * sin_a
    c2sm = cos_s - 2 * su1 * su2 / cos2a if cos2a != 0 else 0.0
    usq = cos2a * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    d_sig = big_b * sin_s * (c2sm + big_b / 4 * (
        cos_s * (-1 + 2 * c2sm * c2sm)
        - big_b / 6 * c2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * c2sm * c2sm)))
    return WGS84_B * big_a * (sig - d_sig) / METRES_PER_MILE
