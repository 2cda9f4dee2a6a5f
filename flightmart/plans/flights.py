"""Flight schedule responses: scan, flatten, deduplicate, normalise, stage.

A good response (status 200, body a JSON object) carries ``data``, an array of
flights. Flattening is a ``posexplode`` of that array; every step after it is a
narrow projection except the within-response deduplication, which is a grouped
aggregate on (response, flight number, scheduled departure text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import estimate_co2, normalize_iata, round_half_away, wall_clock
from flightmart.operators import first_per_key
from flightmart.sources import parse_flight_bodies

STAGING_COLUMNS = [
    "id", "ingestion_date", "flight_date", "flight_number", "airline_name", "airline_iata",
    "aircraft_icao24", "departure_iata", "arrival_iata", "scheduled_departure", "actual_departure",
    "scheduled_arrival", "actual_arrival", "departure_delay", "arrival_delay", "status",
]
DEDUP_KEY = ["response_id", "flight_number", "departure_scheduled"]


def scan_flight_feed(envelopes: DataFrame) -> DataFrame:
    """Per response: is the body a JSON object, does it carry flights, and how many."""
    p = parse_flight_bodies(envelopes)
    data = F.col("j.data")
    n = F.when(F.col("parsed") & data.isNotNull(), F.size(data))
    return p.select("response_id", "ingested_at", "http_status", "arr_iata", "parsed",
                    (F.col("parsed") & F.coalesce(n > 0, F.lit(False))).alias("has_data"),
                    n.cast("int").alias("n_flights"))


def flatten_flights(envelopes: DataFrame, with_ingested_at: bool = False) -> DataFrame:
    """One raw row per flight element of every good response, nothing normalised."""
    p = parse_flight_bodies(envelopes).where((F.col("http_status") == 200) & F.col("parsed"))
    rows = p.select("response_id", "ingested_at", F.posexplode("j.data").alias("pos", "f"))
    out = rows.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        F.col("f.flight_date").alias("flight_date"),
        F.col("f.flight_status").alias("flight_status"),
        F.col("f.flight.number").alias("flight_number"),
        F.col("f.airline.name").alias("airline_name"),
        F.col("f.airline.iata").alias("airline_iata"),
        F.col("f.aircraft.icao24").alias("aircraft_icao24"),
        F.col("f.departure.iata").alias("departure_iata"),
        F.col("f.departure.scheduled").alias("departure_scheduled"),
        F.col("f.departure.actual").alias("departure_actual"),
        F.col("f.departure.delay").try_cast("double").alias("departure_delay"),
        F.col("f.arrival.iata").alias("arrival_iata"),
        F.col("f.arrival.scheduled").alias("arrival_scheduled"),
        F.col("f.arrival.actual").alias("arrival_actual"),
        F.col("f.arrival.delay").try_cast("double").alias("arrival_delay"),
        "ingested_at")
    return out if with_ingested_at else out.drop("ingested_at")


def dedup_flights(flat: DataFrame) -> DataFrame:
    """Groups of equal (response, flight number, raw scheduled departure); NULLs equal."""
    return flat.groupBy(*DEDUP_KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.min("pos").alias("pos"))


def filter_arrival_airport(flat: DataFrame, airport: str = "GVA") -> DataFrame:
    """Flights whose arrival code, upper-cased, is ``airport`` upper-cased; no trimming."""
    return flat.where(F.upper(F.col("arrival_iata")) == F.lit(airport.upper()))


def staging_rows(flat: DataFrame) -> DataFrame:
    """Deduplicated, normalised staging rows (without ids) from ``flatten_flights(..., True)``.

    Keeps ``response_id`` and ``pos`` for callers that need the lineage.
    """
    kept = first_per_key(flat, DEDUP_KEY, ["pos"])
    return kept.select(
        "response_id", "pos",
        F.col("ingested_at").alias("ingestion_date"),
        F.col("flight_date").try_cast("date").alias("flight_date"),
        "flight_number", "airline_name",
        normalize_iata("airline_iata", empty_as_null=True).alias("airline_iata"),
        "aircraft_icao24",
        normalize_iata("departure_iata", empty_as_null=True).alias("departure_iata"),
        normalize_iata("arrival_iata", empty_as_null=True).alias("arrival_iata"),
        wall_clock("departure_scheduled").alias("scheduled_departure"),
        wall_clock("departure_actual").alias("actual_departure"),
        wall_clock("arrival_scheduled").alias("scheduled_arrival"),
        wall_clock("arrival_actual").alias("actual_arrival"),
        round_half_away("departure_delay").alias("departure_delay"),
        round_half_away("arrival_delay").alias("arrival_delay"),
        F.col("flight_status").alias("status"))


def gva_arrivals(envelopes: DataFrame, airport: str = "GVA") -> DataFrame:
    """Flights arriving at the hub, read straight from the responses, with the CO2 estimate."""
    rows = staging_rows(flatten_flights(envelopes, with_ingested_at=True))
    return rows.where(F.col("arrival_iata") == F.lit(airport.upper())).select(
        "response_id", "flight_number", "airline_iata", "departure_iata", "scheduled_departure",
        "actual_departure", F.col("departure_delay").alias("departure_delay_min"),
        F.col("status").alias("flight_status"), estimate_co2().alias("estimated_co2_kg"))


# Reference SQL (DuckDB) for the flattening: the element rows of good responses.
FLATTEN_FLIGHTS_SQL = """
WITH ok AS (
  SELECT response_id, TRY_CAST(body AS JSON) AS b FROM flight_responses
  WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), el AS (
  SELECT response_id,
         unnest(generate_series(0, len(json_extract(b, '$.data[*]')) - 1)) AS pos,
         unnest(json_extract(b, '$.data[*]')) AS f
  FROM ok
)
SELECT response_id, CAST(pos AS INTEGER) AS pos,
  json_extract_string(f, '$.flight_date') AS flight_date,
  json_extract_string(f, '$.flight_status') AS flight_status,
  json_extract_string(f, '$.flight.number') AS flight_number,
  json_extract_string(f, '$.airline.name') AS airline_name,
  json_extract_string(f, '$.airline.iata') AS airline_iata,
  json_extract_string(f, '$.aircraft.icao24') AS aircraft_icao24,
  json_extract_string(f, '$.departure.iata') AS departure_iata,
  json_extract_string(f, '$.departure.scheduled') AS departure_scheduled,
  json_extract_string(f, '$.departure.actual') AS departure_actual,
  TRY_CAST(json_extract_string(f, '$.departure.delay') AS DOUBLE) AS departure_delay,
  json_extract_string(f, '$.arrival.iata') AS arrival_iata,
  json_extract_string(f, '$.arrival.scheduled') AS arrival_scheduled,
  json_extract_string(f, '$.arrival.actual') AS arrival_actual,
  TRY_CAST(json_extract_string(f, '$.arrival.delay') AS DOUBLE) AS arrival_delay
FROM el
"""

# Reference SQL (DuckDB): within-response groups of flight number and raw scheduled departure.
DEDUP_FLIGHTS_SQL = f"""
WITH flat AS ({FLATTEN_FLIGHTS_SQL})
SELECT response_id, flight_number, departure_scheduled, count(*) AS n_rows, min(pos) AS pos
FROM flat GROUP BY response_id, flight_number, departure_scheduled
"""

# Reference SQL (DuckDB): flights arriving at GVA, any case, no trimming.
FILTER_ARRIVAL_AIRPORT_SQL = f"""
WITH flat AS ({FLATTEN_FLIGHTS_SQL})
SELECT * FROM flat WHERE upper(arrival_iata) = 'GVA'
"""

# Reference SQL (DuckDB): per-response usability of the flight feed.
SCAN_FLIGHT_FEED_SQL = """
WITH p AS (
  SELECT *, TRY_CAST(body AS JSON) AS b, coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS parsed
  FROM flight_responses
), n AS (
  SELECT *, CASE WHEN parsed AND json_type(b, '$.data') = 'ARRAY'
                 THEN CAST(json_array_length(b, '$.data') AS INTEGER) END AS n_flights
  FROM p
)
SELECT response_id, ingested_at, http_status, arr_iata, parsed,
       parsed AND coalesce(n_flights > 0, false) AS has_data, n_flights
FROM n
"""

# Reference SQL (DuckDB): staging rows of the landed responses, without their ids.
STAGED_ROWS_SQL = f"""
WITH flat AS (
  SELECT f.*, r.ingested_at FROM ({FLATTEN_FLIGHTS_SQL}) f JOIN flight_responses r USING (response_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY response_id, flight_number, departure_scheduled ORDER BY pos) AS rn
  FROM flat
)
SELECT response_id, ingested_at AS ingestion_date, TRY_CAST(flight_date AS DATE) AS flight_date, flight_number,
       airline_name, upper(nullif(airline_iata, '')) AS airline_iata, aircraft_icao24,
       upper(nullif(departure_iata, '')) AS departure_iata, upper(nullif(arrival_iata, '')) AS arrival_iata,
       TRY_CAST(departure_scheduled AS TIMESTAMP) AS scheduled_departure,
       TRY_CAST(departure_actual AS TIMESTAMP) AS actual_departure,
       TRY_CAST(arrival_scheduled AS TIMESTAMP) AS scheduled_arrival,
       TRY_CAST(arrival_actual AS TIMESTAMP) AS actual_arrival,
       CAST(round(departure_delay) AS INTEGER) AS departure_delay,
       CAST(round(arrival_delay) AS INTEGER) AS arrival_delay, flight_status AS status
FROM ranked WHERE rn = 1
"""

# Reference SQL (DuckDB): GVA arrivals straight from the responses.
GVA_ARRIVALS_SQL = f"""
SELECT response_id, flight_number, airline_iata, departure_iata, scheduled_departure, actual_departure,
       departure_delay AS departure_delay_min, status AS flight_status,
       CAST(60.00 AS DECIMAL(10,2)) AS estimated_co2_kg
FROM ({STAGED_ROWS_SQL}) s WHERE arrival_iata = 'GVA'
"""
