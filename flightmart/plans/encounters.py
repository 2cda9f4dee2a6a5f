"""Aircraft that came close to each other: a spatial self-join of every state snapshot.

Positions are placed in space around the Earth's centre and filed in cubes. The
straight line between two places is never longer than the way over the ground,
so an aircraft can only be close to those in the cubes that a ball around it
touches, up to eight. The 180th meridian and the poles need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions import normalize_icao24

EARTH_RADIUS_KM = 6371.0
SEPARATION_KM, SEPARATION_METRES = 9.26, 300.0
CUBE = 4  # edge of a cube, in separations: each aircraft then touches three or four cubes on average


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance over a sphere, exact for close points too (haversine)."""
    half_lat, half_lon = (F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2)
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def airborne_sightings(decoded: DataFrame) -> DataFrame:
    """One sighting per snapshot and airborne aircraft with a valid place and height: the last in body order."""
    valid = decoded.where((~F.col("on_ground")) & F.col("icao24").isNotNull() & F.col("baro_altitude").isNotNull()
                          & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    last = valid.groupBy("response_id", normalize_icao24("icao24").alias("icao24")).agg(
        F.max(F.struct("pos", "ingested_at", "latitude", "longitude", "baro_altitude")).alias("last"))
    return last.select("response_id", "icao24", "last.*").drop("pos")


def close_encounters(decoded: DataFrame, max_km: float = SEPARATION_KM, max_metres: float = SEPARATION_METRES) -> DataFrame:
    """Every two airborne aircraft of a snapshot at most ``max_km`` and ``max_metres`` apart.

    ``decoded`` are state vectors with their arrival time. Pairs meet by
    snapshot and cube, so a busy snapshot is spread over its cubes.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    edge, reach = CUBE * max_km, max_km * 1.000001  # a little more than the limit, for rounding
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = airborne_sightings(decoded).withColumns({axis: value * EARTH_RADIUS_KM for axis, value in axes.items()})

    def cube(value: Column) -> Column:
        return F.floor(value / edge).cast("int")

    home, visitor = placed, placed
    for axis in axes:
        home = home.withColumn(axis, cube(F.col(axis)))
        visitor = visitor.withColumn(axis, F.explode(F.sequence(cube(F.col(axis) - reach), cube(F.col(axis) + reach))))
    shared = ["response_id", *axes]
    a, b = (side.select(*shared, *[F.col(c).alias(f"{c}_{name}") for c in ("icao24", "ingested_at", "latitude", "longitude", "baro_altitude")])
            for side, name in ((home, "a"), (visitor, "b")))
    pairs = a.join(b, shared).where("icao24_a < icao24_b").select(
        "response_id", F.col("ingested_at_a").alias("snapshot_time"), "icao24_a", "icao24_b",
        great_circle_km(*[F.col(c) for c in ("latitude_a", "longitude_a", "latitude_b", "longitude_b")]).alias("distance_km"),
        F.abs(F.col("baro_altitude_a") - F.col("baro_altitude_b")).alias("altitude_diff_m"))
    return pairs.where((F.col("distance_km") <= max_km) & (F.col("altitude_diff_m") <= max_metres))
