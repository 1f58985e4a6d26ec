"""Predicates on sensor readings. Spark orders NaN above every number, so each upper bound also rejects NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from waytally.rules import TOP_SPEED_KMH


def is_valid_speed() -> Column:
    """Check whether `speed` is between 0 and `TOP_SPEED_KMH`, inclusive."""
    return col("speed").between(0, TOP_SPEED_KMH)


def is_moving() -> Column:
    """Check whether `speed` is valid and greater than zero."""
    return (col("speed") > 0) & (col("speed") <= TOP_SPEED_KMH)


def is_valid_fuel_level() -> Column:
    """Check whether `fuellevel` is a percentage between 0 and 100, inclusive."""
    return col("fuellevel").between(0, 100)


def is_watched(
    route_id: Column | str | None, type_substring: Column | str | None
) -> Column:
    """Check whether a message matches the route ID and vehicle type substring. A null argument disables its filter."""
    route = lit(route_id).cast("string")
    substring = lit(type_substring).cast("string")
    matches_route = route.isNull() | (col("routeid") == route)
    return matches_route & (substring.isNull() | col("vehicletype").contains(substring))
