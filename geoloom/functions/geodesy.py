"""Distances and directions on the WGS84 ellipsoid (Vincenty 1975), vectorised over Arrow batches.

Vincenty's inverse and direct solutions iterate until convergence, which column expressions
cannot express cleanly, so they run as a pandas UDF on numpy arrays: every iteration updates a
whole batch at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# WGS84 semi-major axis (m) and flattening
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


def inverse(lon1, lat1, lon2, lat2, iters: int = 200):
    """Distance (m), forward azimuth at point 1 (degrees clockwise from north) between points."""
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    L = np.radians(lon2 - lon1)
    U1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    U2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    sU1, cU1, sU2, cU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    for _ in range(iters):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = np.arctan2(ss, cs)
        with np.errstate(invalid="ignore", divide="ignore"):
            sa = np.where(ss == 0, 0.0, cU1 * cU2 * sl / np.where(ss == 0, 1, ss))
            c2a = 1 - sa ** 2
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * sU1 * sU2 / np.where(c2a == 0, 1, c2a))
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm ** 2)))
        if np.all(np.abs(lam - prev) < 1e-12):
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm ** 2) - B / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    dist = b * A * (sig - ds)
    az = np.degrees(np.arctan2(cU2 * np.sin(lam), cU1 * sU2 - sU1 * cU2 * np.cos(lam)))
    return dist, np.mod(az, 360.0)


def direct(lon1, lat1, az_deg, dist, iters: int = 200):
    """Point reached from (lon1, lat1) after ``dist`` metres along azimuth ``az_deg``."""
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    al1 = np.radians(az_deg)
    sA1, cA1 = np.sin(al1), np.cos(al1)
    tU1 = (1 - f) * np.tan(np.radians(lat1))
    cU1 = 1 / np.sqrt(1 + tU1 ** 2)
    sU1 = tU1 * cU1
    sig1 = np.arctan2(tU1, cA1)
    sa = cU1 * sA1
    c2a = 1 - sa ** 2
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    sig = dist / (b * A)
    for _ in range(iters):
        c2sm = np.cos(2 * sig1 + sig)
        ss, cs = np.sin(sig), np.cos(sig)
        ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm ** 2) - B / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
        prev = sig
        sig = dist / (b * A) + ds
        if np.all(np.abs(sig - prev) < 1e-12):
            break
    c2sm = np.cos(2 * sig1 + sig)
    ss, cs = np.sin(sig), np.cos(sig)
    x = sU1 * ss - cU1 * cs * cA1
    lat2 = np.arctan2(sU1 * cs + cU1 * ss * cA1, (1 - f) * np.sqrt(sa ** 2 + x ** 2))
    lam = np.arctan2(ss * sA1, cU1 * cs - sU1 * ss * cA1)
    C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
    L = lam - (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm ** 2)))
    lon2 = np.degrees(np.radians(lon1) + L)
    lon2 = (lon2 + 540.0) % 360.0 - 180.0
    return lon2, np.degrees(lat2)


@pandas_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in ("distance_m", "azimuth", "end_lon", "end_lat")]))
def _extend(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series, factor: pd.Series) -> pd.DataFrame:
    x1, y1, x2, y2 = (s.to_numpy(dtype=float) for s in (lon1, lat1, lon2, lat2))
    d, az = inverse(x1, y1, x2, y2)
    ex, ey = direct(x1, y1, az, d * factor.to_numpy(dtype=float))
    return pd.DataFrame({"distance_m": d, "azimuth": az, "end_lon": ex, "end_lat": ey})


def vincenty_extend(lon1: Column, lat1: Column, lon2: Column, lat2: Column, factor: Column) -> Column:
    """struct(distance_m, azimuth, end_lon, end_lat): the ellipsoidal distance and azimuth from
    point 1 to point 2, and the point ``factor`` times that distance along the azimuth."""
    from geoloom.session import ship_package
    ship_package(SparkSession.active())
    return _extend(lon1.cast("double"), lat1.cast("double"), lon2.cast("double"), lat2.cast("double"),
                   factor.cast("double"))
