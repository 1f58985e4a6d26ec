"""A global grid of roughly square cells that lets Spark run proximity searches as equi-joins.

Each grid row is a latitude band. Bands have fewer cells toward the poles and wrap around in longitude, so neither
the poles nor the antimeridian need special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftleft,
    sin,
    when,
)

from waytally.functions.geo import KM_PER_DEGREE

AXIS_BITS = 28

# Buffer circles by about a centimetre so that rounding error never excludes a point on the boundary.
MARGIN_DEGREES = 1e-7


class Grid:
    """A spatial grid with cells about `cell_km` wide. Cell IDs never collide across different values of `level`."""

    def __init__(self, cell_km: Column | float, level: Column | int = 0) -> None:
        self._degrees = lit(cell_km) / KM_PER_DEGREE
        self._level = lit(level).cast("long")

    def cell(self, lat: Column, lng: Column) -> Column:
        """Return the ID of the cell containing a position."""
        band = self._band(lat)
        width = self._cells_in(band)
        return self._number(band, pmod(self._place(lng, width), width))

    def cover(
        self, circles: DataFrame, lat: Column, lng: Column, radius_km: Column
    ) -> DataFrame:
        """Explode each circle into one row per `cell` that intersects its bounding box."""
        radius_deg = least(radius_km / KM_PER_DEGREE, lit(180.0)) + MARGIN_DEGREES
        lng_delta = degrees(
            asin(least(sin(radians(radius_deg)) / cos(radians(lat)), lit(1.0)))
        )
        south = greatest(lat - radius_deg, lit(-90.0))
        north = least(lat + radius_deg, lit(90.0))
        bands = circles.select(
            "*",
            when(F.abs(lat) + radius_deg >= 90, 180.0)
            .otherwise(lng_delta)
            .alias("half_span"),
            explode(sequence(self._band(south), self._band(north))).alias("band"),
        ).withColumn("band_cells", self._cells_in(col("band")))

        width = col("band_cells")
        half_span = col("half_span")
        west = self._place(lng - half_span, width)
        east = least(self._place(lng + half_span, width), west + width - 1)
        cells = bands.withColumn("place", explode(sequence(west, east)))
        return cells.select(
            *circles.columns,
            self._number(col("band"), pmod("place", width)).alias("cell"),
        )

    def _band(self, lat: Column) -> Column:
        return floor((lat + 90) / self._degrees)

    def _cells_in(self, band: Column) -> Column:
        # Approximate the cosine with a parabola: it is cheaper and gives bit-identical results on every machine.
        scaled_lat = (band + 0.5) * self._degrees / 90 - 1
        return greatest(
            floor((1 - scaled_lat * scaled_lat) * 360 / self._degrees), lit(1)
        )

    @staticmethod
    def _place(lng: Column, width: Column) -> Column:
        return floor((lng + 180) / 360 * width)

    def _number(self, band: Column, lng_index: Column) -> Column:
        return (
            shiftleft(self._level, 2 * AXIS_BITS)
            + shiftleft(band, AXIS_BITS)
            + lng_index
        )
