"""Coordinates and distances on a spherical Earth. Angles are in degrees, distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y``, ``z`` coordinates, which are continuous at the antimeridian and poles."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_central_angle = _haversine(lat_b - lat_a) + cos_lat_product * _haversine(
        lon_b - lon_a
    )
    return asin(sqrt(least(hav_central_angle, lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _haversine(angle: Column) -> Column:
    return F.pow(sin(radians(angle) / 2), 2)
