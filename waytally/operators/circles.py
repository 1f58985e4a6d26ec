"""Match positions to the circles that cover them, by an equi-join on grid cells and an exact distance test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    shiftright,
    when,
)

from waytally.functions.geo import KM_PER_DEGREE, distance_to, coordinates_in_range
from waytally.functions.grid import AXIS_BITS, MARGIN_DEGREES, Grid
from waytally.operators.joins import can_broadcast, lookup_join
from waytally.operators.rows import evaluate_once

# A circle is filed in the finest of these grids in which its radius spans no more than a few cells. So it is
# repeated a bounded number of times, and one huge circle does not coarsen the grid for the small ones.
CELL_SIZES_KM = (1.0, 8.0, 64.0, 512.0, 4096.0)
CELLS_PER_RADIUS = 4

# To do without the coarser grids, a grid may grow by this share of its cells.
MAX_ADDED_SHARE = 0.5


def valid_circles(circles: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns with `centre_lat`, `centre_lng` and `radius`, of circles that can be drawn on the map."""
    radius = col("radius")
    drawable = (
        coordinates_in_range(col("latitude"), col("longitude"))
        & (radius >= 0)
        & (radius < float("inf"))
    )
    return circles.filter(drawable).select(
        *columns,
        col("latitude").alias("centre_lat"),
        col("longitude").alias("centre_lng"),
        "radius",
    )


class CircleIndex:
    """Circles filed under the cells they touch: broadcast while few, joined by a salted shuffle when many."""

    def __init__(
        self,
        circles: DataFrame,
        rows_per_salt: int | None = None,
        few_grids: bool = False,
    ) -> None:
        """Index rows with a `centre_lat`, `centre_lng` and `radius`. This counts their cells, in one job.

        Where many circles overlap, a low `rows_per_salt` shares a cell's positions between tasks sooner.

        If the cells are too many to broadcast, a position is shuffled once for each grid in use. Where positions far
        outnumber circles, `few_grids` then files rare large circles with the smaller ones, and counts once more.
        """
        self._rows_per_salt = rows_per_salt
        self._cell_km = get(lit(list(CELL_SIZES_KM)), "level")
        self._grid = Grid(col("cell_km"), col("level"))
        level = sum(
            (col("radius") > CELLS_PER_RADIUS * size).cast("int")
            for size in CELL_SIZES_KM[:-1]
        )
        self._file(circles, level)
        if few_grids and not can_broadcast(sum(self._cells_by_level.values())):
            coarsest = _coarsest_level_needed(self._cells_by_level)
            if coarsest < max(self._cells_by_level):
                self._file(circles, least(level, lit(coarsest)))

    def match(self, positions: DataFrame, spread_by: str = "message_id") -> DataFrame:
        """One row, with the columns of both and their `distance`, for each position and circle that covers it.

        Positions have a `lat` and `lng` on the map. `spread_by` names a column with many different values, by
        which the positions in a crowded cell are shared between tasks.
        """
        candidates = self._candidates(positions, spread_by, "inner").filter(
            _is_in_latitude_band()
        )
        return evaluate_once(candidates, distance=_distance_to_centre()).filter(
            col("distance") <= col("radius")
        )

    def screen(self, positions: DataFrame, spread_by: str = "message_id") -> DataFrame:
        """The pairs of `match`, marked `is_inside`, among unmarked rows, so that every position appears."""
        is_inside = when(
            _is_in_latitude_band(), _distance_to_centre() <= col("radius")
        ).otherwise(False)
        return evaluate_once(
            self._candidates(positions, spread_by, "left"), is_inside=is_inside
        )

    def _file(self, circles: DataFrame, level: Column) -> None:
        radius = col("radius")
        filed = evaluate_once(circles.withColumn("level", level), cell_km=self._cell_km)
        self._cells = self._grid.cover(
            filed, col("centre_lat"), col("centre_lng"), radius
        ).drop("level", "cell_km")
        self._cells_by_level = dict(
            self._cells.groupBy(shiftright("cell", 2 * AXIS_BITS)).count().collect()
        )

    def _candidates(self, positions: DataFrame, spread_by: str, how: str) -> DataFrame:
        lat, lng = col("lat"), col("lng")
        probes = (
            positions.withColumn(
                "level", explode(lit(sorted(self._cells_by_level) or [0]))
            ).withColumn("cell_km", self._cell_km)
            # A key that can't be null spares the join a null test, for which it would compute the cell once more.
            .select(
                *positions.columns,
                coalesce(self._grid.cell(lat, lng), lit(-1)).alias("cell"),
            )
        )
        cell_count = sum(self._cells_by_level.values())
        return lookup_join(
            probes,
            self._cells,
            ["cell"],
            cell_count,
            spread_by,
            how,
            self._rows_per_salt,
        ).drop("cell")


def _coarsest_level_needed(cells_by_level: dict[int, int]) -> int:
    """The finest level in use that can take in the circles of all coarser ones, judged by the area of their cells."""

    def added_to(level: int) -> float:
        coarser = (
            (CELL_SIZES_KM[other], cells)
            for other, cells in cells_by_level.items()
            if other > level
        )
        return sum(
            cells * (size / CELL_SIZES_KM[level]) ** 2 for size, cells in coarser
        )

    return min(
        level
        for level, cells in cells_by_level.items()
        if added_to(level) <= MAX_ADDED_SHARE * cells
    )


def _is_in_latitude_band() -> Column:
    """A cheap test by latitude alone, which spares most candidates their distance."""
    return (
        F.abs(col("lat") - col("centre_lat"))
        <= col("radius") / KM_PER_DEGREE + MARGIN_DEGREES
    )


def _distance_to_centre() -> Column:
    return distance_to(col("centre_lat"), col("centre_lng"))
