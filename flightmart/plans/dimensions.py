"""Dimension members derived from staging: airports, airlines and aircraft.

Every dimension is insert-only: a code already present keeps its row and key,
and a new code gets placeholder attributes and a key above the current
maximum. Candidates are reduced with aggregates (``distinct``, ``min_by``)
before the anti join, so the shuffle carries one row per code and map task,
not one per staged flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import normalize_iata, normalize_icao24, utc_now
from flightmart.operators import max_key, with_dense_keys

# Placeholder attributes of members created from staging.
UNKNOWN_AIRPORT = {"airport_name": "Unknown Airport", "city": "Unknown City", "country": "Unknown Country"}
UNKNOWN_AIRCRAFT = {"registration": "Unknown Reg", "model": "Unknown Model",
                    "manufacturer": "Unknown Manufacturer"}

AIRPORT_COLUMNS = ["airport_key", "iata_code", "icao_code", "airport_name", "city", "country",
                   "latitude", "longitude", "elevation", "timezone"]
AIRLINE_COLUMNS = ["airline_key", "iata_code", "icao_code", "airline_name", "callsign", "country"]
AIRCRAFT_COLUMNS = ["aircraft_key", "icao24", "registration", "model", "manufacturer", "aircraft_type",
                    "engine_type", "first_seen", "last_seen", "callsign"]


def normalize_codes(stg: DataFrame) -> DataFrame:
    """Each staged row's codes as the dimensions compare them: upper-cased IATA, lower-cased ICAO24."""
    return stg.select("id", normalize_iata("departure_iata").alias("departure_code"),
                      normalize_iata("arrival_iata").alias("arrival_code"),
                      normalize_iata("airline_iata").alias("airline_code"),
                      normalize_icao24("aircraft_icao24").alias("icao24"))


def airport_code_roles(stg: DataFrame) -> DataFrame:
    """Departure and arrival codes stacked in one scan: (iata_code, is_departure)."""
    roles = F.explode(F.array(
        F.struct(normalize_iata("departure_iata").alias("iata_code"), F.lit(True).alias("is_departure")),
        F.struct(normalize_iata("arrival_iata").alias("iata_code"), F.lit(False).alias("is_departure"))))
    return stg.select(roles.alias("r")).select("r.*").where(F.col("iata_code").isNotNull())


def distinct_airport_codes(stg: DataFrame) -> DataFrame:
    """Every code used in staging, with how many staged rows use it in each role."""
    return airport_code_roles(stg).groupBy("iata_code").agg(
        F.count_if(F.col("is_departure")).alias("n_departures"),
        F.count_if(~F.col("is_departure")).alias("n_arrivals"))


def first_airline_name(stg: DataFrame) -> DataFrame:
    """Per upper-cased airline code, the name of its earliest staged row with a name."""
    named = stg.where(F.col("airline_iata").isNotNull() & F.col("airline_name").isNotNull())
    return named.groupBy(normalize_iata("airline_iata").alias("iata_code")).agg(
        F.min_by("airline_name", "id").alias("airline_name"),
        F.countDistinct("airline_name").alias("n_names"))


def new_airports(stg: DataFrame, dim_airports: DataFrame, after: int | None = None) -> DataFrame:
    """Airport members for codes the dimension lacks (exact comparison), keys above its maximum."""
    codes = airport_code_roles(stg).select("iata_code").distinct()
    fresh = codes.join(dim_airports.select("iata_code"), "iata_code", "left_anti")
    base = max_key(dim_airports, "airport_key") if after is None else after
    keyed = with_dense_keys(fresh, "airport_key", base, "int")
    return keyed.select(
        "airport_key", "iata_code", F.lit(None).cast("string").alias("icao_code"),
        *[F.lit(v).alias(k) for k, v in UNKNOWN_AIRPORT.items()],
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("int").alias("elevation"), F.lit(None).cast("string").alias("timezone"))


def new_airlines(stg: DataFrame, dim_airlines: DataFrame, after: int | None = None) -> DataFrame:
    """Airline members for named codes the dimension lacks, with their first staged name."""
    names = first_airline_name(stg).select("iata_code", "airline_name")
    fresh = names.join(dim_airlines.select("iata_code"), "iata_code", "left_anti")
    base = max_key(dim_airlines, "airline_key") if after is None else after
    keyed = with_dense_keys(fresh, "airline_key", base, "int")
    null = F.lit(None).cast("string")
    return keyed.select("airline_key", "iata_code", null.alias("icao_code"), "airline_name",
                        null.alias("callsign"), null.alias("country"))


def new_aircraft(stg: DataFrame, dim_aircraft: DataFrame, after: int | None = None) -> DataFrame:
    """Aircraft members for lower-cased airframe codes the dimension lacks."""
    codes = (stg.where(F.col("aircraft_icao24").isNotNull())
             .select(normalize_icao24("aircraft_icao24").alias("icao24")).distinct())
    present = dim_aircraft.select(F.lower("icao24").alias("icao24"))
    fresh = codes.join(present, "icao24", "left_anti")
    base = max_key(dim_aircraft, "aircraft_key") if after is None else after
    keyed = with_dense_keys(fresh, "aircraft_key", base, "int")
    null = F.lit(None).cast("string")
    return keyed.select(
        "aircraft_key", "icao24", *[F.lit(v).alias(k) for k, v in UNKNOWN_AIRCRAFT.items()],
        null.alias("aircraft_type"), null.alias("engine_type"),
        utc_now().alias("first_seen"), F.lit(None).cast("timestamp_ntz").alias("last_seen"),
        null.alias("callsign"))


# Reference SQL (DuckDB): code normalisation of every staged row.
NORMALIZE_CODES_SQL = """
SELECT id, upper(departure_iata) AS departure_code, upper(arrival_iata) AS arrival_code,
       upper(airline_iata) AS airline_code, lower(aircraft_icao24) AS icao24
FROM stg_flights
"""

# Reference SQL (DuckDB): distinct airport codes with their use per role.
DISTINCT_AIRPORT_CODES_SQL = """
WITH c AS (
  SELECT upper(departure_iata) AS iata_code, 1 AS d, 0 AS a FROM stg_flights
  UNION ALL SELECT upper(arrival_iata), 0, 1 FROM stg_flights
)
SELECT iata_code, sum(d) AS n_departures, sum(a) AS n_arrivals FROM c
WHERE iata_code IS NOT NULL GROUP BY iata_code
"""

# Reference SQL (DuckDB): first staged name per airline code.
FIRST_AIRLINE_NAME_SQL = """
SELECT upper(airline_iata) AS iata_code, arg_min(airline_name, id) AS airline_name,
       count(DISTINCT airline_name) AS n_names
FROM stg_flights WHERE airline_iata IS NOT NULL AND airline_name IS NOT NULL
GROUP BY upper(airline_iata)
"""
