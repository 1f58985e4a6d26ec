"""Geometry of the shortest great-circle arc between two points. A point is a struct with `lat` and `lng`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    least,
    radians,
    sin,
    struct,
    when,
)

from waytally.functions.geo import EARTH_RADIUS_KM, haversine_km


def arc_length_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance in km from `start` to `end`."""
    return haversine_km(start["lat"], start["lng"], end["lat"], end["lng"])


def along_and_cross_track_km(
    start: Column, end: Column, point: Column
) -> tuple[Column, Column]:
    """Return the signed along-track and absolute cross-track km of `point` for the great circle `start` to `end`."""
    angular_distance = arc_length_km(start, point) / EARTH_RADIUS_KM
    bearing_diff = _initial_bearing(start, point) - _initial_bearing(start, end)
    along_track_angle = atan2(
        sin(angular_distance) * cos(bearing_diff), cos(angular_distance)
    )
    return EARTH_RADIUS_KM * along_track_angle, EARTH_RADIUS_KM * asin(
        F.abs(sin(angular_distance) * sin(bearing_diff))
    )


def distance_to_arc_km(start: Column, end: Column, point: Column) -> Column:
    """Return the distance in km from `point` to the nearest point on the arc."""
    along_track_km, cross_track_km = along_and_cross_track_km(start, end, point)
    projects_onto_arc = (along_track_km > 0) & (
        along_track_km < arc_length_km(start, end)
    )
    return when(projects_onto_arc, cross_track_km).otherwise(
        least(arc_length_km(start, point), arc_length_km(end, point))
    )


def interpolate_arc(
    start: Column, end: Column, length_km: Column, fraction: Column
) -> Column:
    """Return the point `fraction` of the way along the arc (spherical interpolation). `length_km` must be positive."""
    weights = [sin(t * length_km / EARTH_RADIUS_KM) for t in (1 - fraction, fraction)]
    x, y, z = (
        weights[0] * a + weights[1] * b
        for a, b in zip(unit_vector(start), unit_vector(end))
    )
    return struct(
        degrees(atan2(z, hypot(x, y))).alias("lat"), degrees(atan2(y, x)).alias("lng")
    )


def unit_vector(point: Column) -> tuple[Column, Column, Column]:
    """Return the Cartesian unit vector from the Earth's centre towards `point`."""
    lat = radians(point["lat"])
    lng = radians(point["lng"])
    return cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)


def _initial_bearing(start: Column, end: Column) -> Column:
    """Return the initial bearing in radians, using a formula that is numerically stable for very short arcs."""
    delta_lng = radians(end["lng"] - start["lng"])
    cos_end_lat = cos(radians(end["lat"]))
    correction = (
        2 * sin(radians(start["lat"])) * cos_end_lat * F.pow(sin(delta_lng / 2), 2)
    )
    return atan2(
        sin(delta_lng) * cos_end_lat,
        sin(radians(end["lat"] - start["lat"])) + correction,
    )
