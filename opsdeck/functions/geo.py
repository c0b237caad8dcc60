"""Geodesic and planar column expressions over ``struct<lon, lat>`` points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
WEB_MERCATOR_RADIUS_M = 6378137.0
MERCATOR_MAX_LAT = 85.06


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    lon1, lat1, lon2, lat2 = (_c(x) for x in (lon1, lat1, lon2, lat2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + \
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


HAVERSINE_SQL = (
    "2 * 6371.0 * asin(least(1.0, sqrt("
    "pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
    "cos(radians({lat1})) * cos(radians({lat2})) * "
    "pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


def path_length_km(path_col: str) -> Column:
    """Sum of haversine distances between consecutive points of an array."""
    p = path_col
    step = HAVERSINE_SQL.format(lon1=f"{p}[i - 1].lon", lat1=f"{p}[i - 1].lat",
                                lon2=f"{p}[i].lon", lat2=f"{p}[i].lat")
    return F.expr(
        f"CASE WHEN coalesce(size({p}), 0) < 2 THEN 0D ELSE "
        f"aggregate(sequence(1, size({p}) - 1), 0D, (acc, i) -> acc + {step}) END")


def web_mercator(lon, lat) -> tuple[Column, Column]:
    lon, lat = _c(lon), _c(lat)
    ok = F.abs(lat) < F.lit(MERCATOR_MAX_LAT)
    x = F.lit(WEB_MERCATOR_RADIUS_M) * F.radians(lon)
    y = F.lit(WEB_MERCATOR_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return F.when(ok, x), F.when(ok, y)


def utm(lon, lat, zone: int = 30) -> tuple[Column, Column]:
    """WGS84 longitude and latitude to UTM easting and northing in metres
    (northern hemisphere), by the Krüger series of the transverse Mercator
    projection to the fourth order.  Zone 30 is centred on 3 degrees west."""
    lon, lat = _c(lon), _c(lat)
    a, f = 6378137.0, 1 / 298.257223563
    k0, e_false = 0.9996, 500000.0
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
             61 * n ** 3 / 240 - 103 * n ** 4 / 140,
             49561 * n ** 4 / 161280]
    lon0 = math.radians(-183 + 6 * zone)
    phi, lam = F.radians(lat), F.radians(lon) - F.lit(lon0)
    e2n = 2 * math.sqrt(n) / (1 + n)
    t = F.sinh(F.atanh(F.sin(phi)) - F.lit(e2n) * F.atanh(F.lit(e2n) * F.sin(phi)))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    east, north = eta, xi
    for j, aj in enumerate(alpha, start=1):
        east = east + F.lit(aj) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north = north + F.lit(aj) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    return F.lit(e_false) + F.lit(k0 * big_a) * east, F.lit(k0 * big_a) * north


def strictly_inside_ring(ring_col: str, lon_col: str, lat_col: str) -> Column:
    """Planar point-in-polygon by ray casting over a closed ring given as an
    array of points (the closing edge is implied).  Points on an edge or a
    vertex are outside."""
    n = f"size({ring_col})"
    a = f"{ring_col}[i]"
    b = f"{ring_col}[(i + 1) % {n}]"
    x, y = lon_col, lat_col
    on_edge = (
        f"exists(sequence(0, {n} - 1), i -> "
        f"(({b}.lon - {a}.lon) * ({y} - {a}.lat) - ({b}.lat - {a}.lat) * ({x} - {a}.lon)) = 0 "
        f"AND {x} BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon) "
        f"AND {y} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat))")
    crossings = (
        f"size(filter(sequence(0, {n} - 1), i -> "
        f"(({a}.lat > {y}) <> ({b}.lat > {y})) AND "
        f"({x} < ({b}.lon - {a}.lon) * ({y} - {a}.lat) / ({b}.lat - {a}.lat) + {a}.lon)))")
    return F.expr(f"NOT {on_edge} AND {crossings} % 2 = 1")


def _c(x) -> Column:
    if isinstance(x, str):
        return F.col(x)
    if isinstance(x, (int, float)):
        return F.lit(float(x))
    return x
