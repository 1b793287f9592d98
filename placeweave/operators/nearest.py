"""The nearest place to each of many points on the globe, without comparing all pairs.

Positions become points of a unit sphere in a cube, so neither the 180th
meridian nor the poles need a rule of their own.  The cube is cut into cells,
each into 4 x 4 x 4 smaller ones on the next level.  A search descends from
large cells.  Every occupied cell names one of its places, so the nearest of
these is a bound.  A cell also keeps the box around its places, which is often
much smaller than the cell: cells whose box lies beyond the bound hold no nearer
place and are left.  A cell of few places is compared place by place.

A point is followed into a few cells only, also where most places crowd
together far away from it.  Points and places at equal positions count once.
Each level is one job whose result is saved, so a lost executor costs little.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.session import save_table, save_table_observed

EARTH_RADIUS_KM = 6371.0

#: Cells with at most so many places are compared place by place.
FEW_PLACES = 32
#: Cells of the first level are about 800 km wide, those of the last one about 3 m.
FIRST_LEVEL, LAST_LEVEL = 2, 11
#: Larger cells hold so many places that these are grouped before they are shuffled.  From this level on, places are dealt
#: by the cell above theirs, so that one shuffle serves both the grouping and the join with the points.
SPARSE_LEVEL = 4

#: More than the rounding of the difference of two coordinates of the unit sphere.
_SLACK = 4e-15

CELL = ["ix", "iy", "iz"]


def has_position(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are finite numbers and the latitude is from -90 to 90."""

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    return finite(latitude) & finite(longitude) & (F.abs(latitude) <= 90)


def plain_longitude(latitude: Column, longitude: Column) -> Column:
    """The longitude from -180 up to 180; always 0 at the poles, where all are the same."""
    turned = longitude - 360 * F.floor((longitude + 180) / 360)
    return F.when(F.abs(latitude) == 90, F.lit(0.0)).otherwise(turned)


def _haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The squared half chord between two positions; grows with their distance."""
    turn = lon2 - lon1
    turn = turn - 360 * F.rint(turn / 360)
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2))
    return across + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(turn) / 2), F.lit(2))


def distance_km(haversine: Column) -> Column:
    """The great-circle distance of a squared half chord."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def _on_sphere(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cells(level: int) -> list[Column]:
    return [F.floor((F.col(c) + 1) * (4**level / 2)).alias(i) for c, i in zip("xyz", CELL)]


def _to_box() -> Column:
    """The squared half chord from a point to the box around the places of a cell, never too large."""
    total = F.lit(0.0)
    for c in "xyz":
        along = F.greatest(F.col(f"low_{c}") - F.col(c) - _SLACK, F.col(c) - F.col(f"high_{c}") - _SLACK, F.lit(0.0))
        total = total + along * along
    return total / 4


def _to_one() -> Column:
    """The squared half chord from a point to the place that a cell names, never too small."""
    total = F.lit(0.0)
    for c in "xyz":
        along = F.abs(F.col(c) - F.col(f"one_{c}")) + _SLACK
        total = total + along * along
    return total / 4


def nearest(points: DataFrame, places: DataFrame, few: int = FEW_PLACES) -> DataFrame:
    """The nearest of ``places`` to each of ``points`` within the same group.

    Both have ``grp``, ``lat`` and ``lon``; places also have ``id``.  Returns
    ``grp, lat, lon, id, distance_km`` for each distinct point whose group has
    a place, however far away.  Of equally near places the smallest ``id``
    counts.  All positions must pass :func:`has_position` and be in the form
    of :func:`plain_longitude`; rows without a group have no nearest place.
    """
    known = save_table(_on_sphere(places.where("grp is not null").groupBy("grp", "lat", "lon").agg(F.min("id").alias("id"))), "places")
    asked = points.where("grp is not null").select("grp", "lat", "lon").distinct()
    # Saved, so that every point keeps its number.
    front = save_table(asked.withColumn("point", F.monotonically_increasing_id()), "points")
    front = front.withColumn("bound", F.lit(float("inf")))
    reached, above = [], []
    for level in range(FIRST_LEVEL, LAST_LEVEL + 1):
        one = [F.first(c).alias(f"one_{c}") for c in "xyz"]  # all from the same row
        box = [f(c).alias(f"{end}_{c}") for c in "xyz" for f, end in ((F.min, "low"), (F.max, "high"))]
        cells = known.select("grp", "x", "y", "z", *_cells(level))
        cells = cells.select("*", *(F.floor(F.col(i) / 4).alias(i_up) for i, i_up in zip(CELL, above)))
        if level >= SPARSE_LEVEL:
            cells = cells.repartition("grp", *above)
        cells = cells.groupBy("grp", *above, *CELL).agg(F.count(F.lit(1)).alias("n"), *one, *box)
        # Only what the bound leaves is shuffled, and of each cell only how near it is.
        met = _on_sphere(front).join(cells, ["grp", *above]).select(
            "point", "grp", "lat", "lon", F.least(_to_one(), "bound").alias("bound"), *CELL, _to_box().alias("to_box"),
            (F.lit(level == LAST_LEVEL) | (F.col("n") <= few)).alias("last"),
        ).where(F.col("to_box") <= F.col("bound"))
        bound = F.min("bound").over(Window.partitionBy("point"))
        near = met.withColumn("bound", bound).where(F.col("to_box") <= F.col("bound")).drop("to_box")
        near, seen = save_table_observed(near, "cells", more=F.count_if(~F.col("last")))
        reached.append(near.where("last").select(F.lit(level).alias("level"), "*"))
        if seen["more"] == 0:
            break
        above = [f"{i}_up" for i in CELL]
        front = near.where("not last").select(
            "point", "grp", "lat", "lon", "bound", *(F.col(i).alias(f"{i}_up") for i in CELL)
        )
    # One pass over the places gives each its cell on every level, so all levels are compared in one join.
    levels = F.array(*(F.struct(F.lit(k).alias("level"), *_cells(k)) for k in range(FIRST_LEVEL, level + 1)))
    there = known.select("grp", "id", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.inline(levels))
    far = _haversine(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    pairs = reduce(DataFrame.unionByName, reached).join(there, ["level", "grp", *CELL]).where(far <= F.col("bound"))
    found = pairs.groupBy("point", "grp", "lat", "lon").agg(F.min(F.struct(far.alias("far"), "id")).alias("found"))
    return found.select("grp", "lat", "lon", "found.id", distance_km(F.col("found.far")).alias("distance_km"))
