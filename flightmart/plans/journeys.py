"""What happened to aircraft and flights over time: rotations, positions on a flight, arrivals by weather.

All start from the newest version of each scheduled flight, since the feed
delivers most flights several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions import normalize_iata, normalize_icao24
from flightmart.functions.calendar import epoch_micros
from flightmart.operators import asof_latest
from flightmart.operators.successors import with_next

LATE_MINUTES = 15
STATIONS_BY_AIRPORT = {"GVA": "LSGG", "CDG": "LFPG", "ORY": "LFPO", "LHR": "EGLL", "AMS": "EHAM", "MAD": "LEMD"}
REPORT_MAX_AGE_SECONDS = 2 * 3600
# Flights and positions meet in slots of this length; most flights touch one or two.
SLOT_MICROS = 6 * 3600 * 1_000_000


def newest_flights(stg: DataFrame) -> DataFrame:
    """One row per airline (upper-cased), flight number and scheduled departure: the one staged last. Incomplete keys are left out."""
    keys = ["airline_iata", "flight_number", "scheduled_departure"]
    named = stg.withColumn("airline_iata", normalize_iata("airline_iata")).dropna(subset=keys)
    rest = [c for c in stg.columns if c not in keys and c != "id"]
    newest = named.groupBy(*keys).agg(F.max(F.struct("id", *rest)).alias("newest"))
    return newest.select(*keys, "newest.*").select(*stg.columns)


def _minutes(start: Column, end: Column) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(60_000_000.0)


def aircraft_rotations(stg: DataFrame) -> DataFrame:
    """Each two consecutive flights of an aircraft where the second leaves from the airport at which the first arrived."""
    flown = newest_flights(stg).where(F.col("aircraft_icao24").isNotNull() & ~F.lower(F.coalesce("status", F.lit(""))).eqNullSafe("cancelled"))
    flights = flown.select(
        normalize_icao24("aircraft_icao24").alias("icao24"), "id", F.to_date("scheduled_departure").alias("day"), "scheduled_departure",
        "actual_departure", "scheduled_arrival", "actual_arrival", "arrival_delay", "departure_delay",
        normalize_iata("departure_iata").alias("departs"), normalize_iata("arrival_iata").alias("arrives"))
    paired = with_next(flights, "icao24", "day", ["scheduled_departure", "id"],
                       ["id", "departs", "scheduled_departure", "actual_departure", "departure_delay"])
    return paired.where(F.col("arrives") == F.col("next.departs")).select(
        "icao24", F.col("arrives").alias("airport_iata"), F.col("id").alias("inbound_id"), F.col("next.id").alias("outbound_id"),
        _minutes(F.col("scheduled_arrival"), F.col("next.scheduled_departure")).alias("planned_ground_min"),
        _minutes(F.col("actual_arrival"), F.col("next.actual_departure")).alias("actual_ground_min"),
        F.col("arrival_delay").alias("inbound_delay_min"), F.col("next.departure_delay").alias("outbound_delay_min"))


def match_positions_to_flights(fact: DataFrame, dim_aircraft: DataFrame, stg: DataFrame) -> DataFrame:
    """Every position fact with the flight that its aircraft was on at that time, or nulls.

    An interval join: each flight is listed under every six-hour slot that it
    touches, each position under its own, and the two are joined on aircraft and
    slot. Of several flights the one that left last counts, then the one staged last.
    """
    def slot(time: Column) -> Column:
        return F.floor(epoch_micros(time) / F.lit(SLOT_MICROS)).cast("bigint")

    start, end = F.col("actual_departure"), F.coalesce("actual_arrival", "scheduled_arrival")
    under_way = newest_flights(stg).withColumn("ends", end).where(F.col("aircraft_icao24").isNotNull() & (F.col("ends") >= start)).select(
        normalize_icao24("aircraft_icao24").alias("icao24"), "actual_departure", "ends", "id", "airline_iata", "flight_number",
        "scheduled_departure", F.explode(F.sequence(slot(start), slot(F.col("ends")))).alias("slot"))
    codes = dim_aircraft.select("aircraft_key", normalize_icao24("icao24").alias("icao24"))
    seen = fact.where(F.col("snapshot_time").isNotNull()).select("flight_key", "aircraft_key", "snapshot_time").join(codes, "aircraft_key", "left")
    seen = seen.withColumn("slot", slot(F.col("snapshot_time")))
    met = seen.join(under_way, ["icao24", "slot"]).where(F.col("snapshot_time").between(F.col("actual_departure"), F.col("ends")))
    best = met.groupBy("flight_key").agg(F.max(F.struct("actual_departure", "id", "airline_iata", "flight_number", "scheduled_departure")).alias("flight"))
    return seen.join(best, "flight_key", "left").select(
        "flight_key", "aircraft_key", "snapshot_time", F.col("flight.id").alias("staging_id"), "flight.airline_iata",
        "flight.flight_number", "flight.scheduled_departure")


def arrival_delay_by_weather(stg: DataFrame, reports: DataFrame, stations: dict[str, str] | None = None) -> DataFrame:
    """Arrival delays per airport and the flight rules that its station reported last before the scheduled arrival.

    ``reports`` needs response_id, station, observation_time and flight_rules.
    """
    mapping = stations or STATIONS_BY_AIRPORT
    station = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    arrivals = newest_flights(stg).withColumn("arrival_iata", normalize_iata("arrival_iata")).where(F.col("arrival_iata").isin(list(mapping)))
    arrivals = arrivals.select("id", "arrival_iata", "scheduled_arrival", "arrival_delay", station[F.col("arrival_iata")].alias("station"))
    used = reports.where(F.col("station").isin(sorted(set(mapping.values()))))
    found = asof_latest(arrivals, "id", "station", "scheduled_arrival", used, "response_id", "station", "observation_time",
                        REPORT_MAX_AGE_SECONDS).select("id", "response_id")
    rules = found.join(used.select("response_id", "flight_rules"), "response_id", "left").select("id", "flight_rules")
    delay = F.col("arrival_delay")
    return arrivals.join(rules, "id").groupBy("arrival_iata", "flight_rules").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count(delay).alias("n_with_delay"), F.avg(delay).alias("avg_arrival_delay"),
        F.avg((delay > LATE_MINUTES).cast("double")).alias("late_share"))


# Reference SQL (DuckDB): the newest version of each scheduled flight.
_NEWEST_FLIGHTS_SQL = """
SELECT * REPLACE (upper(airline_iata) AS airline_iata) FROM stg_flights
WHERE airline_iata IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(airline_iata), flight_number, scheduled_departure ORDER BY id DESC) = 1
"""

# Reference SQL (DuckDB): consecutive flights of an aircraft through one airport.
AIRCRAFT_ROTATIONS_SQL = f"""
WITH f AS (
  SELECT *, lower(aircraft_icao24) AS icao24 FROM ({_NEWEST_FLIGHTS_SQL})
  WHERE aircraft_icao24 IS NOT NULL AND lower(coalesce(status, '')) <> 'cancelled'
), p AS (
  SELECT icao24, upper(arrival_iata) AS airport_iata, id AS inbound_id, lead(id) OVER w AS outbound_id,
         upper(lead(departure_iata) OVER w) AS departs,
         epoch_us(lead(scheduled_departure) OVER w) - epoch_us(scheduled_arrival) AS planned,
         epoch_us(lead(actual_departure) OVER w) - epoch_us(actual_arrival) AS actual,
         arrival_delay AS inbound_delay_min, lead(departure_delay) OVER w AS outbound_delay_min
  FROM f WINDOW w AS (PARTITION BY icao24 ORDER BY scheduled_departure, id)
)
SELECT icao24, airport_iata, inbound_id, outbound_id, planned / 60000000.0 AS planned_ground_min,
       actual / 60000000.0 AS actual_ground_min, inbound_delay_min, outbound_delay_min
FROM p WHERE airport_iata = departs
"""

# Reference SQL (DuckDB): positions with the flight under way.
MATCH_POSITIONS_TO_FLIGHTS_SQL = f"""
WITH f AS (
  SELECT *, lower(aircraft_icao24) AS icao24, coalesce(actual_arrival, scheduled_arrival) AS ends FROM ({_NEWEST_FLIGHTS_SQL})
), p AS (
  SELECT flight_key, aircraft_key, snapshot_time, lower(a.icao24) AS icao24
  FROM fact_flights LEFT JOIN dim_aircraft a USING (aircraft_key) WHERE snapshot_time IS NOT NULL
)
SELECT flight_key, aircraft_key, snapshot_time, id AS staging_id, airline_iata, flight_number, scheduled_departure
FROM p LEFT JOIN f ON p.icao24 = f.icao24 AND snapshot_time BETWEEN actual_departure AND ends
QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY actual_departure DESC NULLS LAST, id DESC) = 1
"""

# Reference SQL (DuckDB): arrival delays by reported flight rules.
ARRIVAL_DELAY_BY_WEATHER_SQL = f"""
WITH m(iata, station) AS (VALUES ('GVA', 'LSGG'), ('CDG', 'LFPG'), ('ORY', 'LFPO'), ('LHR', 'EGLL'), ('AMS', 'EHAM'), ('MAD', 'LEMD')),
r AS (
  SELECT response_id, json_extract_string(b, '$.station') AS station, TRY_CAST(json_extract_string(b, '$.time.dt') AS TIMESTAMP) AS t,
         json_extract_string(b, '$.flight_rules') AS flight_rules
  FROM (SELECT response_id, TRY_CAST(body AS JSON) AS b FROM metar_messages WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT')
), f AS (
  SELECT id, iata AS arrival_iata, arrival_delay, flight_rules
  FROM ({_NEWEST_FLIGHTS_SQL}) JOIN m ON upper(arrival_iata) = iata
  LEFT JOIN r ON r.station = m.station AND t BETWEEN scheduled_arrival - INTERVAL 2 HOUR AND scheduled_arrival
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC NULLS LAST, response_id) = 1
)
SELECT arrival_iata, flight_rules, count(*) AS n_flights, count(arrival_delay) AS n_with_delay, avg(arrival_delay) AS avg_arrival_delay,
       avg(CAST(arrival_delay > 15 AS INTEGER)) AS late_share
FROM f GROUP BY arrival_iata, flight_rules
"""
