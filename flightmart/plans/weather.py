"""METAR weather reports: scan, filter, store first reports, convert units, clean.

A report is stored once per (station, observation time), for all time: the
first one wins, later copies and corrections are ignored, and a report that
arrives late but is new is still stored. The dedup state is the stored table
itself, read through an anti join, so there is no lateness bound to tune.
Reports with a NULL station or time never conflict and are always stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import knots_to_kmh, metres_to_km, round_half_away, wall_clock
from flightmart.operators import max_key, new_members, with_dense_keys
from flightmart.sources import parse_metar_bodies

# Stations the weather feed polls by default.
DEFAULT_STATIONS = ["LFPG", "LFPO", "EGLL", "EHAM", "LEMD"]

PAIR = ["airport_icao", "observation_time"]
STORED_COLUMNS = ["weather_key", "airport_icao", "observation_time", "temperature", "pressure",
                  "wind_speed", "wind_direction", "visibility", "metar"]


def scan_metar_feed(envelopes: DataFrame, with_ingested_at: bool = False) -> DataFrame:
    """The fields the warehouse keeps, one row per good message; numbers as doubles."""
    p = parse_metar_bodies(envelopes).where((F.col("http_status") == 200) & F.col("parsed"))
    out = p.select(
        "response_id",
        F.col("j.station").alias("station"),
        wall_clock(F.col("j.time.dt")).alias("observation_time"),
        F.col("j.temperature.value").try_cast("double").alias("temperature"),
        F.col("j.altimeter.value").try_cast("double").alias("pressure"),
        F.col("j.wind_speed.value").try_cast("double").alias("wind_speed"),
        F.col("j.wind_direction.value").try_cast("double").alias("wind_direction"),
        F.col("j.visibility.value").try_cast("double").alias("visibility"),
        F.col("j.raw").alias("metar"),
        F.col("j.units.visibility").alias("visibility_unit"),
        "ingested_at")
    return out if with_ingested_at else out.drop("ingested_at")


def reported_flight_rules(envelopes: DataFrame) -> DataFrame:
    """Station, time and flight rules of every good message."""
    good = parse_metar_bodies(envelopes).where((F.col("http_status") == 200) & F.col("parsed"))
    return good.select("response_id", F.col("j.station").alias("station"), wall_clock(F.col("j.time.dt")).alias("observation_time"),
                       F.col("j.flight_rules").alias("flight_rules"))


def filter_stations(reports: DataFrame, stations: list[str] | None = None) -> DataFrame:
    """Reports of the listed stations, exact and case-sensitive."""
    return reports.where(F.col("station").isin(stations or DEFAULT_STATIONS))


def late_weather_reports(reports_with_arrival: DataFrame, hours: int = 24) -> DataFrame:
    """Reports that arrived more than ``hours`` after their observation time."""
    lateness = F.timestamp_diff("MICROSECOND", F.col("observation_time"), F.col("ingested_at")) / F.lit(3.6e9)
    return (reports_with_arrival.where(F.col("observation_time").isNotNull()
                                       & (F.col("observation_time") < F.col("ingested_at")
                                          - F.expr(f"INTERVAL {int(hours)} HOURS")))
            .select("response_id", "station", "observation_time", "ingested_at",
                    lateness.cast("double").alias("lateness_hours")))


def weather_corrections(reports: DataFrame) -> DataFrame:
    """Station and times reported with at least two different texts, and the report kept."""
    keyed = reports.where(F.col("station").isNotNull() & F.col("observation_time").isNotNull())
    grouped = keyed.groupBy("station", "observation_time").agg(
        F.count(F.lit(1)).alias("n_reports"), F.countDistinct("metar").alias("n_versions"),
        F.min(F.struct("response_id", "metar")).alias("_kept"))
    return grouped.where(F.col("n_versions") >= 2).select(
        "station", "observation_time", "n_reports", "n_versions",
        F.col("_kept.response_id").alias("kept_response_id"), F.col("_kept.metar").alias("kept_metar"))


def weather_rows(reports: DataFrame) -> DataFrame:
    """Scanned reports in the stored table's columns (wind direction rounded to an integer)."""
    return reports.select(
        "response_id", F.col("station").alias("airport_icao"), "observation_time", "temperature",
        "pressure", "wind_speed", round_half_away("wind_direction").alias("wind_direction"),
        "visibility", "metar")


def reports_to_store(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``weather_rows`` that are new for ``stored``: first per pair by response id."""
    return new_members(rows, stored, PAIR, ["response_id"])


def store_reports(rows: DataFrame, stored: DataFrame, after: int | None = None) -> DataFrame:
    """New reports with weather keys above ``after`` (default: the stored maximum), checkpointed."""
    fresh = reports_to_store(rows, stored)
    base = max_key(stored, "weather_key") if after is None else after
    return with_dense_keys(fresh, "weather_key", base, "bigint")


def resolve_weather_keys(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Key of every report: the stored pair's key, or a new one shared by the pair's reports."""
    has_pair = F.col("airport_icao").isNotNull() & F.col("observation_time").isNotNull()
    known = stored.where(F.col("airport_icao").isNotNull() & F.col("observation_time").isNotNull()) \
        .groupBy(*PAIR).agg(F.min("weather_key").alias("_stored_key"))
    keyed = rows.where(has_pair).select("response_id", *PAIR).join(known, PAIR, "left")
    matched = keyed.where(F.col("_stored_key").isNotNull()).select(
        "response_id", *PAIR, F.lit(False).alias("is_new"), F.col("_stored_key").alias("weather_key"))
    unmatched = keyed.where(F.col("_stored_key").isNull()).drop("_stored_key")
    creators = unmatched.groupBy(*PAIR).agg(F.min("response_id").alias("_creator"))
    loose = rows.where(~has_pair).select(F.col("response_id").alias("_creator"), *PAIR)
    new_keys = with_dense_keys(creators.unionByName(loose), "weather_key",
                               max_key(stored, "weather_key"), "bigint")
    shared = unmatched.join(new_keys.select(*PAIR, "_creator", "weather_key"), PAIR).select(
        "response_id", *PAIR, (F.col("response_id") == F.col("_creator")).alias("is_new"), "weather_key")
    singles = new_keys.join(loose.select("_creator"), "_creator", "left_semi").select(
        F.col("_creator").alias("response_id"), *PAIR, F.lit(True).alias("is_new"), "weather_key")
    return matched.unionByName(shared).unionByName(singles)


def convert_weather_units(dim_weather: DataFrame) -> DataFrame:
    """Wind in km/h and visibility in km, two decimals, as doubles; units are not checked."""
    return dim_weather.select("weather_key", knots_to_kmh("wind_speed").alias("wind_speed_kmh"),
                              metres_to_km("visibility").alias("visibility_km"))


def cleaned_weather(dim_weather: DataFrame) -> DataFrame:
    """Every stored report in metric units with the cleaned table's decimal types (no ids)."""
    return dim_weather.select(
        "airport_icao", "observation_time",
        F.col("temperature").try_cast("decimal(5,2)").alias("temperature"),
        knots_to_kmh("wind_speed").try_cast("decimal(6,2)").alias("wind_speed_kmh"),
        metres_to_km("visibility").try_cast("decimal(6,2)").alias("visibility_km"))


SLOTS_PER_DAY = 48


def station_report_coverage(dim_weather: DataFrame) -> DataFrame:
    """Per station and day: stored reports and how many of the 48 half-hour slots they cover."""
    t = F.col("observation_time")
    slot = F.hour(t) * 2 + F.floor(F.minute(t) / 30)
    return (dim_weather.where(F.col("airport_icao").isNotNull() & t.isNotNull())
            .groupBy("airport_icao", F.to_date(t).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct(slot).alias("n_slots"))
            .withColumn("coverage", F.col("n_slots") / F.lit(float(SLOTS_PER_DAY))))


def weather_daily_by_station(dim_weather: DataFrame) -> DataFrame:
    """Daily summary per station, metric units, unrounded."""
    return (dim_weather.where(F.col("observation_time").isNotNull())
            .groupBy("airport_icao", F.to_date("observation_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reports"), F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.avg(F.col("wind_speed") * F.lit(1.852)).alias("avg_wind_kmh"),
                 F.min(F.col("visibility") / F.lit(1000.0)).alias("min_visibility_km")))


_METAR_FIELDS_SQL = """
WITH ok AS (
  SELECT response_id, ingested_at, TRY_CAST(body AS JSON) AS b FROM metar_messages
  WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
)
SELECT response_id, json_extract_string(b, '$.station') AS station,
  TRY_CAST(json_extract_string(b, '$.time.dt') AS TIMESTAMP) AS observation_time,
  TRY_CAST(json_extract_string(b, '$.temperature.value') AS DOUBLE) AS temperature,
  TRY_CAST(json_extract_string(b, '$.altimeter.value') AS DOUBLE) AS pressure,
  TRY_CAST(json_extract_string(b, '$.wind_speed.value') AS DOUBLE) AS wind_speed,
  TRY_CAST(json_extract_string(b, '$.wind_direction.value') AS DOUBLE) AS wind_direction,
  TRY_CAST(json_extract_string(b, '$.visibility.value') AS DOUBLE) AS visibility,
  json_extract_string(b, '$.raw') AS metar,
  json_extract_string(b, '$.units.visibility') AS visibility_unit,
  ingested_at
FROM ok
"""

# Reference SQL (DuckDB): the kept fields of good weather messages.
SCAN_METAR_FEED_SQL = f"SELECT * EXCLUDE (ingested_at) FROM ({_METAR_FIELDS_SQL}) r"

# Reference SQL (DuckDB): reports of the five polled stations.
FILTER_STATIONS_SQL = f"""
SELECT * FROM ({SCAN_METAR_FEED_SQL}) r
WHERE station IN ('LFPG', 'LFPO', 'EGLL', 'EHAM', 'LEMD')
"""

# Reference SQL (DuckDB): reports more than a day late.
LATE_WEATHER_REPORTS_SQL = f"""
SELECT response_id, station, observation_time, ingested_at,
       (epoch_us(ingested_at) - epoch_us(observation_time)) / 3.6e9 AS lateness_hours
FROM ({_METAR_FIELDS_SQL}) r
WHERE observation_time IS NOT NULL AND observation_time < ingested_at - INTERVAL 24 HOUR
"""

# Reference SQL (DuckDB): pairs reported with different texts and the first report.
WEATHER_CORRECTIONS_SQL = f"""
SELECT station, observation_time, count(*) AS n_reports, count(DISTINCT metar) AS n_versions,
       min(response_id) AS kept_response_id, arg_min(metar, response_id) AS kept_metar
FROM ({SCAN_METAR_FEED_SQL}) r
WHERE station IS NOT NULL AND observation_time IS NOT NULL
GROUP BY station, observation_time HAVING count(DISTINCT metar) >= 2
"""

# Reference SQL (DuckDB): unit conversion, float rounding half to even.
CONVERT_WEATHER_UNITS_SQL = """
SELECT weather_key, round_even(wind_speed * 1.852 * 100, 0) / 100 AS wind_speed_kmh,
       round_even(visibility / 1000.0 * 100, 0) / 100 AS visibility_km
FROM dim_weather
"""

# Reference SQL (DuckDB): daily weather per station.
WEATHER_DAILY_BY_STATION_SQL = """
SELECT airport_icao, CAST(observation_time AS DATE) AS day, count(*) AS n_reports,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(wind_speed * 1.852) AS avg_wind_kmh, min(visibility / 1000.0) AS min_visibility_km
FROM dim_weather WHERE observation_time IS NOT NULL
GROUP BY airport_icao, CAST(observation_time AS DATE)
"""

# Reference SQL (DuckDB): the cleaned weather table without its ids.
CLEAN_WEATHER_SQL = """
SELECT airport_icao, observation_time, CAST(temperature AS DECIMAL(5,2)) AS temperature,
       CAST(round_even(wind_speed * 1.852 * 100, 0) / 100 AS DECIMAL(6,2)) AS wind_speed_kmh,
       CAST(round_even(visibility / 1000.0 * 100, 0) / 100 AS DECIMAL(6,2)) AS visibility_km
FROM dim_weather
"""

# Reference SQL (DuckDB): reports one load of all messages stores, without weather keys.
STORED_REPORTS_SQL = f"""
WITH r AS (
  SELECT response_id, station AS airport_icao, observation_time, temperature, pressure, wind_speed,
         CAST(round(wind_direction) AS INTEGER) AS wind_direction, visibility, metar
  FROM ({SCAN_METAR_FEED_SQL}) s
), firsts AS (
  SELECT f.* FROM (SELECT *, row_number() OVER (PARTITION BY airport_icao, observation_time ORDER BY response_id) AS rn
                   FROM r WHERE airport_icao IS NOT NULL AND observation_time IS NOT NULL) f
  WHERE f.rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_weather w
                                 WHERE w.airport_icao = f.airport_icao AND w.observation_time = f.observation_time)
)
SELECT airport_icao, observation_time, temperature, pressure, wind_speed, wind_direction, visibility, metar
FROM firsts
UNION ALL
SELECT airport_icao, observation_time, temperature, pressure, wind_speed, wind_direction, visibility, metar
FROM r WHERE airport_icao IS NULL OR observation_time IS NULL
"""

# Reference SQL (DuckDB): half-hour slot coverage of stored reports per station and day.
STATION_REPORT_COVERAGE_SQL = """
SELECT airport_icao, CAST(observation_time AS DATE) AS day, count(*) AS n_reports,
       count(DISTINCT hour(observation_time) * 2 + floor(minute(observation_time) / 30)) AS n_slots,
       count(DISTINCT hour(observation_time) * 2 + floor(minute(observation_time) / 30)) / 48.0 AS coverage
FROM dim_weather WHERE airport_icao IS NOT NULL AND observation_time IS NOT NULL
GROUP BY airport_icao, CAST(observation_time AS DATE)
"""
