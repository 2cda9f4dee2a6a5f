"""Reports over the warehouse: punctuality, CO2, routes, aircraft activity, current flights.

Schedule facts are ``fact_flights`` rows with ``snapshot_time`` NULL and
position facts those with it set. All reports are grouped aggregates (partial
aggregation before the shuffle keeps hot keys cheap); dimension joins go to
bounded dimensions and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import hour_start, normalize_iata, normalize_icao24, week_start
from flightmart.operators import gap_segments

ON_TIME_MINUTES = 15
TRACK_GAP_SECONDS = 30 * 60


def schedule_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("snapshot_time").isNull())


def position_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("snapshot_time").isNotNull())


def _airports(dim_airports: DataFrame, key_as: str, code_as: str) -> DataFrame:
    return dim_airports.select(F.col("airport_key").alias(key_as),
                                                 F.col("iata_code").alias(code_as))


def delay_by_departure_airport_day(fact: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Daily departure punctuality per departure airport."""
    rows = schedule_rows(fact).join(_airports(dim_airports, "departure_airport_key", "iata_code"),
                                    "departure_airport_key")
    delay = F.col("departure_delay_min")
    return (rows.where(F.col("scheduled_departure").isNotNull())
            .groupBy("iata_code", F.to_date("scheduled_departure").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_flights"), F.count(delay).alias("n_with_delay"),
                 F.count_if(delay > ON_TIME_MINUTES).alias("n_late"),
                 F.avg(delay).alias("avg_delay_min")))


def airline_punctuality_month(fact: DataFrame, dim_airlines: DataFrame) -> DataFrame:
    """Monthly on-time share (delay at most 15 minutes) per airline."""
    airlines = dim_airlines.select("airline_key", "airline_name")
    rows = schedule_rows(fact).join(airlines, "airline_key").where(F.col("scheduled_departure").isNotNull())
    delay = F.col("departure_delay_min")
    out = rows.groupBy("airline_key", "airline_name",
                       F.trunc(F.to_date("scheduled_departure"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(delay <= ON_TIME_MINUTES).alias("n_on_time"),
        F.count(delay).alias("_n_delay"))
    share = F.when(F.col("_n_delay") > 0, F.col("n_on_time") / F.col("_n_delay"))
    return out.select("airline_key", "airline_name", "month", "n_flights", "n_on_time",
                      share.cast("double").alias("on_time_share"))


def co2_by_airline_month(fact: DataFrame) -> DataFrame:
    """Total estimated CO2 of scheduled flights per airline and month (exact decimals)."""
    rows = schedule_rows(fact).where(F.col("scheduled_departure").isNotNull())
    return rows.groupBy("airline_key", F.trunc(F.to_date("scheduled_departure"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum("estimated_co2_kg").cast("decimal(20,2)").alias("co2_kg"))


def _route_groups(fact: DataFrame, dim_airports: DataFrame) -> DataFrame:
    rows = (schedule_rows(fact)
            .join(_airports(dim_airports, "departure_airport_key", "departure_iata"), "departure_airport_key")
            .join(_airports(dim_airports, "arrival_airport_key", "arrival_iata"), "arrival_airport_key"))
    delay = F.col("departure_delay_min")
    return rows.groupBy("departure_iata", "arrival_iata").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(delay).alias("avg_delay_min"),
        F.max(delay).alias("max_delay_min"), F.sum("estimated_co2_kg").cast("decimal(20,2)").alias("co2_kg"),
        F.count(delay).alias("n_with_delay"))


def route_summary(fact: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Traffic, delay and CO2 per directed route between two known airports."""
    return _route_groups(fact, dim_airports).drop("n_with_delay")


def top_delayed_routes(fact: DataFrame, dim_airports: DataFrame, k: int = 20, min_flights: int = 50) -> DataFrame:
    """The ``k`` routes with the highest mean delay among those with ``min_flights`` delays known.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps ``k``
    rows), so only ``k`` rows per task reach the final merge.
    """
    routes = _route_groups(fact, dim_airports).where(F.col("n_with_delay") >= min_flights)
    top = routes.orderBy(F.col("avg_delay_min").desc(), "departure_iata", "arrival_iata").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("avg_delay_min").desc(), "departure_iata", "arrival_iata"))
    return top.select(rank.cast("int").alias("rank"), "departure_iata", "arrival_iata", "n_flights",
                      "avg_delay_min")


def route_delay_trend(fact: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Weekly mean departure delay per route, and its change against the route's previous week with flights.

    The window runs per route over weekly aggregates, so a route holding a
    third of all flights still has only one row per week in its window.
    """
    rows = (schedule_rows(fact).where(F.col("scheduled_departure").isNotNull())
            .join(_airports(dim_airports, "departure_airport_key", "departure_iata"), "departure_airport_key")
            .join(_airports(dim_airports, "arrival_airport_key", "arrival_iata"), "arrival_airport_key"))
    weekly = rows.groupBy("departure_iata", "arrival_iata",
                          week_start("scheduled_departure").alias("week")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("departure_delay_min").alias("avg_delay_min"))
    previous = F.lag("avg_delay_min").over(Window.partitionBy("departure_iata", "arrival_iata").orderBy("week"))
    return weekly.withColumn("previous_avg_delay_min", previous) \
        .withColumn("change_min", F.col("avg_delay_min") - F.col("previous_avg_delay_min"))


def airport_daily_movements(fact: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Scheduled departures and arrivals per known airport and day, both roles from one scan."""
    roles = F.explode(F.array(
        F.struct(F.col("departure_airport_key").alias("airport_key"), F.lit(True).alias("is_departure")),
        F.struct(F.col("arrival_airport_key").alias("airport_key"), F.lit(False).alias("is_departure"))))
    moves = (schedule_rows(fact).where(F.col("scheduled_departure").isNotNull())
             .select(F.to_date("scheduled_departure").alias("day"), roles.alias("r"))
             .select("day", "r.*"))
    airports = dim_airports.select("airport_key", "iata_code")
    return moves.join(airports, "airport_key").groupBy("iata_code", "day").agg(
        F.count_if("is_departure").alias("n_departures"), F.count_if(~F.col("is_departure")).alias("n_arrivals"))


def aircraft_daily_activity(fact: DataFrame) -> DataFrame:
    """Per aircraft and day: sightings, airborne sightings, top altitude, first and last sighting."""
    return position_rows(fact).groupBy("aircraft_key", "date_key").agg(
        F.count(F.lit(1)).alias("n_positions"), F.count_if(F.col("on_ground") == F.lit(False)).alias("n_airborne"),
        F.max("altitude").alias("max_altitude"), F.min("snapshot_time").alias("first_seen"),
        F.max("snapshot_time").alias("last_seen"))


def aircraft_track_segments(fact: DataFrame, gap_seconds: int = TRACK_GAP_SECONDS) -> DataFrame:
    """Each aircraft's positions split into segments at gaps longer than ``gap_seconds``."""
    segs = gap_segments(position_rows(fact), "aircraft_key", "snapshot_time", gap_seconds)
    return segs.select("aircraft_key", "seq", "started", "ended", F.col("n_events").alias("n_positions"))


def approx_delay_quantiles(fact: DataFrame, dim_airports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per departure airport.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error stays below n / ``accuracy`` however large a group is.
    """
    rows = (schedule_rows(fact).where(F.col("departure_delay_min").isNotNull())
            .join(_airports(dim_airports, "departure_airport_key", "iata_code"), "departure_airport_key"))
    q = F.percentile_approx("departure_delay_min", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("iata_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("iata_code", "n", *[F.col("_q")[i].cast("int").alias(name)
                                           for i, name in enumerate(["p50", "p90", "p99"])])


def approx_distinct_aircraft_per_day(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct airframes per arrival day (relative error ``rsd``)."""
    rows = decoded.where(F.col("icao24").isNotNull())
    return rows.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.approx_count_distinct(normalize_icao24("icao24"), rsd).alias("approx_aircraft"))


def latest_flight_status(stg: DataFrame) -> DataFrame:
    """One row per flight (airline, number, scheduled departure), from its most recently staged row."""
    key = normalize_iata("airline_iata").alias("airline_iata")
    rows = stg.where(F.col("airline_iata").isNotNull() & F.col("flight_number").isNotNull()
                     & F.col("scheduled_departure").isNotNull())
    latest = rows.groupBy(key, "flight_number", "scheduled_departure").agg(
        F.max(F.struct("id", "status", "actual_departure", "actual_arrival", "departure_delay",
                       "arrival_delay", "arrival_iata", "scheduled_arrival")).alias("_l"),
        F.count(F.lit(1)).alias("n_versions"))
    return latest.select("airline_iata", "flight_number", "scheduled_departure",
                         *[F.col(f"_l.{c}").alias(c) for c in ["status", "actual_departure", "actual_arrival",
                                                               "departure_delay", "arrival_delay"]],
                         "n_versions", F.col("_l.id").alias("last_id"),
                         F.col("_l.arrival_iata").alias("arrival_iata"),
                         F.col("_l.scheduled_arrival").alias("scheduled_arrival"))


CURRENT_FLIGHT_COLUMNS = ["airline_iata", "flight_number", "scheduled_departure", "status",
                          "actual_departure", "actual_arrival", "departure_delay", "arrival_delay",
                          "n_versions", "last_id"]


def merge_current_flights(current: DataFrame, stg_new: DataFrame) -> DataFrame:
    """Upsert staging rows into a current-flights table (as ``latest_flight_status``).

    Each flight keeps the ids of the rows it was staged by, so rows count once
    however often and in whatever order they are merged; the result equals one
    run over all staging rows.
    """
    keys = ["airline_iata", "flight_number", "scheduled_departure"]
    rest = ["status", "actual_departure", "actual_arrival", "departure_delay", "arrival_delay", "arrival_iata", "scheduled_arrival"]
    updates = stg_new.withColumn("airline_iata", normalize_iata("airline_iata")).dropna(subset=keys).groupBy(*keys).agg(
        F.max(F.struct(F.col("id").alias("last_id"), *rest)).alias("_l"), F.collect_set("id").alias("staged_ids"))
    held = current.select(*keys, F.struct("last_id", *rest).alias("_l"), "staged_ids")
    merged = held.unionByName(updates).groupBy(*keys).agg(
        F.max("_l").alias("_l"), F.array_distinct(F.flatten(F.collect_list("staged_ids"))).alias("staged_ids"))
    return merged.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in rest], F.size("staged_ids").cast("bigint").alias("n_versions"),
                         F.col("_l.last_id").alias("last_id"), "staged_ids")


def gva_arrivals_by_hour(stg: DataFrame, airport: str = "GVA", late_minutes: int = ON_TIME_MINUTES) -> DataFrame:
    """Hourly arrivals at the hub by current status, each flight counted once."""
    latest = latest_flight_status(stg).where(F.upper("arrival_iata") == F.lit(airport.upper()))
    return (latest.where(F.col("scheduled_arrival").isNotNull())
            .groupBy(hour_start("scheduled_arrival").alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count_if(F.col("arrival_delay") > late_minutes).alias("n_delayed")))


def repeated_staging_report(stg: DataFrame) -> DataFrame:
    """Flights staged more than once (same number and scheduled departure), with status changes."""
    grouped = stg.groupBy("flight_number", "scheduled_departure").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("status").alias("n_statuses"),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return grouped.where(F.col("n_rows") > 1)


# Reference SQL (DuckDB): daily punctuality per departure airport.
DELAY_BY_DEPARTURE_AIRPORT_DAY_SQL = """
SELECT a.iata_code, CAST(f.scheduled_departure AS DATE) AS day, count(*) AS n_flights,
       count(f.departure_delay_min) AS n_with_delay,
       count(*) FILTER (WHERE f.departure_delay_min > 15) AS n_late,
       avg(f.departure_delay_min) AS avg_delay_min
FROM fact_flights f JOIN dim_airports a ON a.airport_key = f.departure_airport_key
WHERE f.snapshot_time IS NULL AND f.scheduled_departure IS NOT NULL
GROUP BY a.iata_code, CAST(f.scheduled_departure AS DATE)
"""

# Reference SQL (DuckDB): monthly on-time share per airline.
AIRLINE_PUNCTUALITY_MONTH_SQL = """
SELECT f.airline_key, l.airline_name, CAST(date_trunc('month', f.scheduled_departure) AS DATE) AS month,
       count(*) AS n_flights,
       count(*) FILTER (WHERE f.departure_delay_min <= 15) AS n_on_time,
       CASE WHEN count(f.departure_delay_min) > 0
            THEN (count(*) FILTER (WHERE f.departure_delay_min <= 15)) / count(f.departure_delay_min) END AS on_time_share
FROM fact_flights f JOIN dim_airlines l ON l.airline_key = f.airline_key
WHERE f.snapshot_time IS NULL AND f.scheduled_departure IS NOT NULL
GROUP BY f.airline_key, l.airline_name, CAST(date_trunc('month', f.scheduled_departure) AS DATE)
"""

# Reference SQL (DuckDB): CO2 per airline and month.
CO2_BY_AIRLINE_MONTH_SQL = """
SELECT airline_key, CAST(date_trunc('month', scheduled_departure) AS DATE) AS month, count(*) AS n_flights,
       CAST(sum(estimated_co2_kg) AS DECIMAL(20,2)) AS co2_kg
FROM fact_flights WHERE snapshot_time IS NULL AND scheduled_departure IS NOT NULL
GROUP BY airline_key, CAST(date_trunc('month', scheduled_departure) AS DATE)
"""

_ROUTES_SQL = """
SELECT d.iata_code AS departure_iata, a.iata_code AS arrival_iata, count(*) AS n_flights,
       avg(f.departure_delay_min) AS avg_delay_min, max(f.departure_delay_min) AS max_delay_min,
       CAST(sum(f.estimated_co2_kg) AS DECIMAL(20,2)) AS co2_kg, count(f.departure_delay_min) AS n_with_delay
FROM fact_flights f
JOIN dim_airports d ON d.airport_key = f.departure_airport_key
JOIN dim_airports a ON a.airport_key = f.arrival_airport_key
WHERE f.snapshot_time IS NULL
GROUP BY d.iata_code, a.iata_code
"""

# Reference SQL (DuckDB): traffic, delay and CO2 per route.
ROUTE_SUMMARY_SQL = f"SELECT * EXCLUDE (n_with_delay) FROM ({_ROUTES_SQL}) r"

# Reference SQL (DuckDB): the twenty most delayed routes with at least 50 known delays.
TOP_DELAYED_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_delay_min DESC, departure_iata, arrival_iata) AS INTEGER) AS rank,
       departure_iata, arrival_iata, n_flights, avg_delay_min
FROM ({_ROUTES_SQL}) r WHERE n_with_delay >= 50
ORDER BY rank LIMIT 20
"""

# Reference SQL (DuckDB): daily activity per aircraft from position facts.
AIRCRAFT_DAILY_ACTIVITY_SQL = """
SELECT aircraft_key, date_key, count(*) AS n_positions,
       count(*) FILTER (WHERE on_ground = false) AS n_airborne, max(altitude) AS max_altitude,
       min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen
FROM fact_flights WHERE snapshot_time IS NOT NULL
GROUP BY aircraft_key, date_key
"""

# Reference SQL (DuckDB): track segments split at gaps over 30 minutes.
AIRCRAFT_TRACK_SEGMENTS_SQL = """
WITH p AS (
  SELECT aircraft_key, snapshot_time,
         lag(snapshot_time) OVER (PARTITION BY aircraft_key ORDER BY snapshot_time) AS prev
  FROM fact_flights WHERE snapshot_time IS NOT NULL AND aircraft_key IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR snapshot_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY aircraft_key ORDER BY snapshot_time ROWS UNBOUNDED PRECEDING) AS seq
  FROM p
)
SELECT aircraft_key, CAST(seq AS INTEGER) AS seq, min(snapshot_time) AS started, max(snapshot_time) AS ended,
       count(*) AS n_positions
FROM s GROUP BY aircraft_key, seq
"""

# Reference SQL (DuckDB): current row per flight from the latest staging row.
LATEST_FLIGHT_STATUS_SQL = """
WITH r AS (
  SELECT *, upper(airline_iata) AS code,
         row_number() OVER (PARTITION BY upper(airline_iata), flight_number, scheduled_departure ORDER BY id DESC) AS rn,
         count(*) OVER (PARTITION BY upper(airline_iata), flight_number, scheduled_departure) AS n_versions
  FROM stg_flights
  WHERE airline_iata IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
)
SELECT code AS airline_iata, flight_number, scheduled_departure, status, actual_departure, actual_arrival,
       departure_delay, arrival_delay, n_versions, id AS last_id
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB): hourly GVA arrivals by current status.
GVA_ARRIVALS_BY_HOUR_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY upper(airline_iata), flight_number, scheduled_departure ORDER BY id DESC) AS rn
  FROM stg_flights
  WHERE airline_iata IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
)
SELECT date_trunc('hour', scheduled_arrival) AS hour, status, count(*) AS n_flights,
       count(*) FILTER (WHERE arrival_delay > 15) AS n_delayed
FROM r WHERE rn = 1 AND upper(arrival_iata) = 'GVA' AND scheduled_arrival IS NOT NULL
GROUP BY date_trunc('hour', scheduled_arrival), status
"""

# Reference SQL (DuckDB): flights staged more than once.
REPEATED_STAGING_REPORT_SQL = """
SELECT flight_number, scheduled_departure, count(*) AS n_rows, count(DISTINCT status) AS n_statuses,
       min(id) AS first_id, max(id) AS last_id
FROM stg_flights GROUP BY flight_number, scheduled_departure HAVING count(*) > 1
"""

# Reference SQL (DuckDB): weekly delay per route with the change against the previous week.
ROUTE_DELAY_TREND_SQL = """
WITH w AS (
  SELECT d.iata_code AS departure_iata, a.iata_code AS arrival_iata,
         CAST(date_trunc('week', f.scheduled_departure) AS DATE) AS week, count(*) AS n_flights,
         avg(f.departure_delay_min) AS avg_delay_min
  FROM fact_flights f
  JOIN dim_airports d ON d.airport_key = f.departure_airport_key
  JOIN dim_airports a ON a.airport_key = f.arrival_airport_key
  WHERE f.snapshot_time IS NULL AND f.scheduled_departure IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, lag(avg_delay_min) OVER (PARTITION BY departure_iata, arrival_iata ORDER BY week) AS previous_avg_delay_min,
       avg_delay_min - lag(avg_delay_min) OVER (PARTITION BY departure_iata, arrival_iata ORDER BY week) AS change_min
FROM w
"""

# Reference SQL (DuckDB): departures and arrivals per airport and day.
AIRPORT_DAILY_MOVEMENTS_SQL = """
WITH m AS (
  SELECT departure_airport_key AS airport_key, CAST(scheduled_departure AS DATE) AS day, 1 AS d, 0 AS a
  FROM fact_flights WHERE snapshot_time IS NULL AND scheduled_departure IS NOT NULL
  UNION ALL
  SELECT arrival_airport_key, CAST(scheduled_departure AS DATE), 0, 1
  FROM fact_flights WHERE snapshot_time IS NULL AND scheduled_departure IS NOT NULL
)
SELECT p.iata_code, m.day, sum(m.d) AS n_departures, sum(m.a) AS n_arrivals
FROM m JOIN dim_airports p ON p.airport_key = m.airport_key
GROUP BY p.iata_code, m.day
"""
