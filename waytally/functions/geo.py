"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    isnotnull,
    isnull,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

# Characters allowed in a space-padded decimal. A cast alone would also accept '1.5f', tabs and hexadecimal numbers.
DECIMAL_CHARACTERS = r"\A[ 0123456789.eE+-]*+\z"


def parse_coordinate(text: Column) -> Column:
    """Parse `text` as a finite decimal, returning null if it is invalid.

    Space padding, a sign and an exponent are allowed. The coordinate range is not validated.
    """
    number = text.try_cast("double")
    return when((F.abs(number) < math.inf) & text.rlike(DECIMAL_CHARACTERS), number)


def coordinates_in_range(lat: Column, lng: Column) -> Column:
    """Check whether latitude is in [-90, 90] and longitude is in [-180, 180]. NaN is out of range."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def position_status() -> Column:
    """Return a validation status based on the raw `latitude` and `longitude` and the parsed `lat` and `lng`."""
    lat, lng = col("lat"), col("lng")
    return (
        when(isnull("latitude") | isnull("longitude"), "missing")
        .when(lat.isNull() | lng.isNull(), "unreadable")
        .when(~coordinates_in_range(lat, lng), "out_of_range")
        .when((lat == 0) & (lng == 0), "no_fix")
        .otherwise("ok")
    )


def has_coordinates() -> Column:
    """Check whether both `lat` and `lng` were parsed successfully."""
    return isnotnull("lat") & isnotnull("lng")


def has_fix() -> Column:
    """Check whether `lat` and `lng` are a valid GPS fix. Receivers without a fix report (0, 0)."""
    lat, lng = col("lat"), col("lng")
    return (
        has_coordinates() & coordinates_in_range(lat, lng) & ((lat != 0) | (lng != 0))
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the great-circle distance in km between two positions given in degrees."""
    lat_term = sin(radians(lat2 - lat1) / 2)
    lng_term = sin(radians(lng2 - lng1) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat1)) * cos(radians(lat2)) * lng_term * lng_term
    )
    # Rounding error can push the haversine slightly outside [0, 1]; abs() keeps the square roots from returning NaN.
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def distance_to(lat: Column | float, lng: Column | float) -> Column:
    """Return the distance in km from each row's `lat` and `lng` to the given position."""
    return haversine_km(col("lat"), col("lng"), lit(lat), lit(lng))


def wrap_over_pole(lat: Column, lng: Column) -> tuple[Column, Column]:
    """Reflect coordinates that extend past a pole onto the opposite meridian to preserve haversine precision."""
    past_pole = F.abs(wrap_longitude(lat)) > 90
    return when(past_pole, 180 - lat).otherwise(lat), when(
        past_pole, lng - 180
    ).otherwise(lng)


def wrap_longitude(degrees: Column) -> Column:
    """Normalize a longitude or longitude difference to the range -180 to 180."""
    return pmod(degrees + 180, lit(360.0)) - 180
