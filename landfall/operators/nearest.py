"""The nearest of some places on the globe, found through grids of cells in space.

Places lie on a sphere inside a cube that is cut into cells, finer at each level. An airport looks for
the finest level at which one of the cells around it holds an anchor. Its nearest anchor can be at
most so far away, which two levels up lies within the cells around it again. Only the anchors in
those are measured, so the work follows the number of places, not of their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.places import AIRPORT_DETAIL_SQL, CITIES_DEMOGRAPHICS_SQL

EARTH_KM = 6371.0
#: The finest level has cells of about 25 km; each level above it has cells of twice the size.
LEVELS = 10
CELL = ["level", "x", "y", "z"]


def _distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance by the haversine formula, from columns in degrees."""
    a, b, c, d = (F.radians(F.col(x)) for x in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _cells(places: DataFrame, level: Column) -> DataFrame:
    """`places` with the cell of each at a level, or a row for each level of an array."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    at_level = places.withColumn("level", level)
    cell = lambda axis: F.floor((axis + 1) * F.pow(F.lit(2.0), F.col("level") - 1)).cast("int")
    return at_level.withColumns({name: cell(axis) for name, axis in axes.items()})


def _around(cells: DataFrame) -> DataFrame:
    """Each row once for its cell and each of the 26 around it."""
    for axis in ("x", "y", "z"):
        cells = cells.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return cells


def nearest_anchor(places: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each of `places` (id, lat, lon), the nearest of `anchors` (the same columns).

    Columns: id, anchor_id and distance_km. Of equally near anchors, that with the smallest id is
    taken. Without any anchor there are no rows. Coordinates are degrees and not NULL.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    one_each = anchors.groupBy("lat", "lon").agg(F.min("id").alias("anchor_id"))
    anchored = _cells(one_each, every)
    occupied = _around(anchored.select(*CELL).distinct()).distinct()
    finest = _cells(places, every).join(occupied, CELL, "left_semi").groupBy("id", "lat", "lon").agg(F.max("level").alias("finest"))
    # Anchors in cells around a place are nearer than 3.5 cells; cells two levels up are 4 wide.
    searched = _around(_cells(finest, F.greatest(F.col("finest") - 2, F.lit(0))))
    found = searched.join(anchored.withColumnsRenamed({"lat": "anchor_lat", "lon": "anchor_lon"}), CELL)
    measured = F.struct(_distance_km("lat", "lon", "anchor_lat", "anchor_lon").alias("distance_km"), "anchor_id")
    return found.groupBy("id").agg(F.min(measured).alias("best")).select("id", "best.anchor_id", "best.distance_km")


def nearest_demographics_city(detail: DataFrame, cities: DataFrame) -> DataFrame:
    """The nearest city with demographics for each airport, through the airports of such cities.

    `detail` has coordinates as listed, longitude first. Airports without a true position are left
    out. An airport whose own city is listed is an anchor and gets itself. Without any anchor all
    columns but the id are NULL.
    """
    positions = detail.select("airport_id", "city", "state_code", F.col("longitude").alias("lat"), F.col("latitude").alias("lon"))
    positions = positions.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    listed = cities.select("city", "state_code").distinct()
    anchors = positions.join(listed, ["city", "state_code"], "left_semi")
    others = positions.join(listed, ["city", "state_code"], "left_anti").select(F.col("airport_id").alias("id"), "lat", "lon")
    found = nearest_anchor(others, anchors.select(F.col("airport_id").alias("id"), "lat", "lon"))
    places = anchors.select(F.col("airport_id").alias("anchor_id"), "city", "state_code")
    distant = others.select("id").join(found, "id", "left").join(places, "anchor_id", "left")
    own = anchors.select("airport_id", F.col("airport_id").alias("anchor_id"), "city", "state_code", F.lit(0.0).alias("distance_km"))
    return own.unionByName(distant.withColumnRenamed("id", "airport_id"))


# Reference SQL over the raw tables: every airport with every anchor.
NEAREST_DEMOGRAPHICS_CITY_SQL = f"""
WITH p AS (
  SELECT airport_id, city, state_code, longitude AS lat, latitude AS lon FROM ({AIRPORT_DETAIL_SQL})
  WHERE longitude BETWEEN -90 AND 90 AND latitude BETWEEN -180 AND 180),
a AS (SELECT * FROM p WHERE (city, state_code) IN (SELECT (city, state_code) FROM ({CITIES_DEMOGRAPHICS_SQL}))),
d AS (
  SELECT p.airport_id, a.airport_id AS anchor_id, a.city, a.state_code, CASE WHEN p.airport_id = a.airport_id THEN 0 ELSE
    2 * {EARTH_KM} * asin(least(1, sqrt(pow(sin(radians(a.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - p.lon) / 2), 2)))) END AS distance_km
  FROM p LEFT JOIN a ON true)
SELECT DISTINCT ON (airport_id) * FROM d ORDER BY airport_id, distance_km, anchor_id = airport_id DESC, anchor_id
"""
