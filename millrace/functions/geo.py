"""Geographic coordinate validation and distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.009


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), a common placeholder for an unknown location."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs with `latitude` and `longitude` in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    lat_term = haversine(end["latitude"] - start["latitude"])
    lon_term = haversine(end["longitude"] - start["longitude"])
    half_chord = F.sqrt(lat_term + cos_lat_product * lon_term)
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
