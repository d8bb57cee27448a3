"""Geospatial helpers for coordinates and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges; false for NaN."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def make_geo_point(lat: Column, lon: Column) -> Column:
    """Build a point struct: `lat` and `lon` in degrees, and Earth-centered `x`, `y`, `z` in km.

    The Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return F.struct(
        lat.alias("lat"),
        lon.alias("lon"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(point_b["lat"] - point_a["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(point_b["lon"] - point_a["lon"]) / 2)
    cos_lat_product = F.cos(F.radians(point_a["lat"])) * F.cos(
        F.radians(point_b["lat"])
    )
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
