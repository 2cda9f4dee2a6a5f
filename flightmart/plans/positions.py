"""Aircraft state snapshots: scan, decode positional state vectors, documents and key resolution.

A snapshot body is ``{time, states: [[...], ...]}`` where each state vector is
a positional array of mixed JSON types. Vectors are read as arrays of variants
and each slot is picked with ``get`` (NULL past the end of a short array); a
value that isn't of the slot's JSON type counts as NULL. Per-snapshot counts and documents use array functions on
the row itself, so they need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions import (
    clean_callsign, date_key, epoch_seconds_to_ntz, iso_week, iso_weekday, is_weekend,
    month_name, normalize_icao24, weekday_name,
)
from flightmart.operators import max_key, with_dense_keys
from flightmart.sources import parse_state_bodies

# Slots of a state vector read by the warehouse.
SLOT_ICAO24, SLOT_CALLSIGN, SLOT_LONGITUDE, SLOT_LATITUDE = 0, 1, 5, 6
SLOT_BARO_ALTITUDE, SLOT_ON_GROUND, SLOT_VELOCITY = 7, 8, 9

# Default region of interest: latitude 45 to 50, longitude 1.5 to 7 (western Alps and around).
BOUNDING_BOX = {"lamin": 45.0, "lamax": 50.0, "lomin": 1.5, "lomax": 7.0}

# The seeded calendar spans these days, both included.
CALENDAR_START, CALENDAR_END = "2026-01-01", "2030-12-31"


def json_value(v: Column, type_name: str = "string") -> Column:
    """A variant as text, double or boolean; NULL if its JSON type is another one, such as a number written as text."""
    kind = F.schema_of_variant(v)
    fits = {"string": kind == "STRING", "boolean": kind == "BOOLEAN", "double": ~kind.isin("STRING", "BOOLEAN")}[type_name]
    return F.when(fits, F.try_variant_get(v, "$", type_name))


def _slot(s: Column, i: int, type_name: str = "string") -> Column:
    return json_value(F.get(s, i), type_name)


def _good(envelopes: DataFrame) -> DataFrame:
    return parse_state_bodies(envelopes).where((F.col("http_status") == 200) & F.col("parsed"))


def scan_state_feed(envelopes: DataFrame) -> DataFrame:
    """Per snapshot: parsed flag, the body's own time, vector count and distinct airframes."""
    p = parse_state_bodies(envelopes)
    states = F.col("j.states")
    ok = F.col("parsed") & states.isNotNull()
    codes = F.filter(F.transform(states, lambda s: F.lower(F.try_variant_get(F.get(s, SLOT_ICAO24), "$", "string"))), lambda c: c.isNotNull())
    return p.select(
        "response_id", "ingested_at", "http_status", "parsed",
        F.when(F.col("parsed"), epoch_seconds_to_ntz(json_value(F.col("j.time"), "double"))).alias("body_time"),
        F.when(ok, F.size(states)).cast("int").alias("n_states"),
        F.when(ok, F.size(F.array_distinct(codes))).cast("int").alias("n_distinct_icao24"))


def snapshot_flight_counts(envelopes: DataFrame) -> DataFrame:
    """Vector count per good snapshot; only snapshots with vectors become documents."""
    n = F.coalesce(F.size(F.col("j.states")), F.lit(0)).cast("int")
    return _good(envelopes).select("response_id", F.col("ingested_at").alias("snapshot_time"),
                                   n.alias("flights_count"), (n > 0).alias("stored"))


def snapshot_clock_skew(envelopes: DataFrame) -> DataFrame:
    """Seconds between a snapshot's arrival and the feed's own time in its body."""
    body_time = epoch_seconds_to_ntz(json_value(F.col("j.time"), "double"))
    return (_good(envelopes).withColumn("body_time", body_time).where(F.col("body_time").isNotNull())
            .select("response_id", "ingested_at", "body_time",
                    F.timestamp_diff("SECOND", F.col("body_time"), F.col("ingested_at"))
                    .cast("bigint").alias("skew_seconds")))


def decode_state_vectors(envelopes: DataFrame, with_ingested_at: bool = False) -> DataFrame:
    """One typed row per state vector of every good snapshot, in body order (``pos`` from 0)."""
    rows = _good(envelopes).select("response_id", "ingested_at",
                                   F.posexplode("j.states").alias("pos", "s"))
    s = F.col("s")
    out = rows.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        _slot(s, SLOT_ICAO24).alias("icao24"),
        clean_callsign(_slot(s, SLOT_CALLSIGN)).alias("callsign"),
        _slot(s, SLOT_LONGITUDE, "double").alias("longitude"),
        _slot(s, SLOT_LATITUDE, "double").alias("latitude"),
        _slot(s, SLOT_BARO_ALTITUDE, "double").alias("baro_altitude"),
        _slot(s, SLOT_ON_GROUND, "boolean").alias("on_ground"),
        _slot(s, SLOT_VELOCITY, "double").alias("velocity"),
        "ingested_at")
    return out if with_ingested_at else out.drop("ingested_at")


def in_bounding_box(lat: Column, lon: Column, lamin: float = BOUNDING_BOX["lamin"],
                    lamax: float = BOUNDING_BOX["lamax"], lomin: float = BOUNDING_BOX["lomin"],
                    lomax: float = BOUNDING_BOX["lomax"]) -> Column:
    """True inside the box, bounds included; NULL coordinates are outside."""
    return F.coalesce(lat.between(lamin, lamax) & lon.between(lomin, lomax), F.lit(False))


def filter_bounding_box(decoded: DataFrame, **box: float) -> DataFrame:
    """Decoded vectors inside the region (default latitude 45-50, longitude 1.5-7)."""
    return decoded.where(in_bounding_box(F.col("latitude"), F.col("longitude"), **box))


def snapshot_documents(envelopes: DataFrame) -> DataFrame:
    """One nested document per good snapshot that has vectors: time, count and decoded states."""
    states = F.col("j.states")
    doc_states = F.transform(states, lambda s: F.struct(
        _slot(s, SLOT_ICAO24).alias("icao24"),
        clean_callsign(_slot(s, SLOT_CALLSIGN)).alias("callsign"),
        _slot(s, SLOT_LONGITUDE, "double").alias("longitude"),
        _slot(s, SLOT_LATITUDE, "double").alias("latitude"),
        _slot(s, SLOT_BARO_ALTITUDE, "double").alias("baro_altitude"),
        _slot(s, SLOT_VELOCITY, "double").alias("velocity"),
        _slot(s, SLOT_ON_GROUND, "boolean").alias("on_ground")))
    return (_good(envelopes).where(F.coalesce(F.size(states), F.lit(0)) > 0)
            .select(F.col("ingested_at").alias("snapshot_time"),
                    F.size(states).cast("int").alias("flights_count"),
                    doc_states.alias("states")))


def documents_as_json(documents: DataFrame) -> DataFrame:
    """Each document as one JSON text that keeps NULL fields; time as 'yyyy-MM-ddTHH:mm:ss'."""
    doc = F.struct(F.date_format("snapshot_time", "yyyy-MM-dd'T'HH:mm:ss").alias("snapshot_time"),
                   "flights_count", "states")
    return documents.select("snapshot_time", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def resolve_aircraft_keys(decoded: DataFrame, dim_aircraft: DataFrame, after: int | None = None) -> DataFrame:
    """Key per distinct lower-cased airframe; unseen ones get their first callsign and sighting.

    ``decoded`` needs ``ingested_at`` (``decode_state_vectors(..., True)``). New
    keys are numbered above ``after`` (default: the dimension's largest key) and
    checkpointed.
    """
    firsts = (decoded.where(F.col("icao24").isNotNull())
              .groupBy(normalize_icao24("icao24").alias("icao24"))
              .agg(F.min(F.struct("ingested_at", "response_id", "pos", "callsign")).alias("_first")))
    dim = dim_aircraft.select(
        F.lower("icao24").alias("icao24"), F.col("aircraft_key").alias("_key"),
        F.col("callsign").alias("_callsign"), F.col("first_seen").alias("_first_seen"))
    joined = firsts.join(dim, "icao24", "left")
    known = joined.where(F.col("_key").isNotNull()).select(
        "icao24", F.lit(False).alias("is_new"), F.col("_key").alias("aircraft_key"),
        F.col("_callsign").alias("callsign"), F.col("_first_seen").alias("first_seen"))
    unseen = joined.where(F.col("_key").isNull()).select(
        "icao24", F.lit(True).alias("is_new"), F.col("_first.callsign").alias("callsign"),
        F.col("_first.ingested_at").alias("first_seen"))
    base = max_key(dim_aircraft, "aircraft_key") if after is None else after
    unseen = with_dense_keys(unseen, "aircraft_key", base, "int")
    return known.unionByName(unseen.select(*known.columns))


def seed_calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One calendar row per day; the seed fills key, date, day, month, year, quarter, ISO weekday,
    weekend flag and month name, and leaves the other columns NULL."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                      F.expr("INTERVAL 1 DAY"))).alias("d"))
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    return days.select(
        date_key("d").alias("date_key"), F.col("d").alias("full_date"), F.year("d").alias("year"),
        F.quarter("d").alias("quarter"), F.month("d").alias("month"), month_name("d").alias("month_name"),
        null_int.alias("week"), F.dayofmonth("d").alias("day"), iso_weekday("d").alias("weekday_number"),
        null_str.alias("weekday_name"), null_int.alias("day_of_year"), null_int.alias("hour"),
        null_int.alias("minute"), is_weekend("d").alias("is_weekend"), null_str.alias("season"),
        F.lit(None).cast("boolean").alias("is_holiday"))


def calendar_row_from_time(first_time: Column) -> list[Column]:
    """Calendar columns of a new date, built from the first timestamp seen on it."""
    t = first_time
    return [
        date_key(t).alias("date_key"), F.to_date(t).alias("full_date"), F.year(t).alias("year"),
        F.quarter(t).alias("quarter"), F.month(t).alias("month"), month_name(t).alias("month_name"),
        iso_week(t).alias("week"), F.dayofmonth(t).alias("day"), iso_weekday(t).alias("weekday_number"),
        weekday_name(t).alias("weekday_name"), F.lit(None).cast("int").alias("day_of_year"),
        F.hour(t).alias("hour"), F.minute(t).alias("minute"), is_weekend(t).alias("is_weekend"),
        F.lit(None).cast("string").alias("season"), F.lit(None).cast("boolean").alias("is_holiday")]


DATE_KEY_COLUMNS = ["date_key", "full_date", "is_new", "year", "quarter", "month", "month_name", "week",
                    "day", "weekday_number", "weekday_name", "hour", "minute", "is_weekend"]


def resolve_date_keys(envelopes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar row per snapshot date (status 200, empty snapshots included), creating missing dates."""
    firsts = (envelopes.where(F.col("http_status") == 200)
              .groupBy(F.to_date("ingested_at").alias("full_date"))
              .agg(F.min("ingested_at").alias("_first")))
    cal = calendar
    known = firsts.join(cal, "full_date").withColumn("is_new", F.lit(False))
    missing = firsts.join(cal.select("full_date"), "full_date", "left_anti")
    new = missing.select(*calendar_row_from_time(F.col("_first"))).withColumn("is_new", F.lit(True))
    return known.select(*DATE_KEY_COLUMNS).unionByName(new.select(*DATE_KEY_COLUMNS))


# Unicode white space for RE2 (DuckDB), whose \\s covers ASCII only.
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Reference SQL (DuckDB): decoded state vectors of good snapshots.
DECODE_STATE_VECTORS_SQL = """
WITH ok AS (
  SELECT response_id, ingested_at, TRY_CAST(body AS JSON) AS b FROM state_snapshots
  WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), el AS (
  SELECT response_id, ingested_at,
         unnest(generate_series(0, len(json_extract(b, '$.states[*]')) - 1)) AS pos,
         unnest(json_extract(b, '$.states[*]')) AS s
  FROM ok
), raw AS (
  SELECT response_id, ingested_at, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(s, '$[0]') = 'VARCHAR' THEN json_extract_string(s, '$[0]') END AS icao24,
         CASE WHEN json_type(s, '$[1]') = 'VARCHAR' THEN json_extract_string(s, '$[1]') END AS cs,
         CASE WHEN json_type(s, '$[5]') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(s, '$[5]') AS DOUBLE) END AS longitude,
         CASE WHEN json_type(s, '$[6]') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(s, '$[6]') AS DOUBLE) END AS latitude,
         CASE WHEN json_type(s, '$[7]') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(s, '$[7]') AS DOUBLE) END AS baro_altitude,
         CASE WHEN json_type(s, '$[8]') = 'BOOLEAN' THEN json_extract_string(s, '$[8]') = 'true' END AS on_ground,
         CASE WHEN json_type(s, '$[9]') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(s, '$[9]') AS DOUBLE) END AS velocity
  FROM el
)
SELECT response_id, pos, icao24,
       CASE WHEN cs IS NULL OR cs = '' THEN NULL ELSE regexp_replace(cs, '^{WS}+|{WS}+$', '', 'g') END AS callsign,
       longitude, latitude, baro_altitude, on_ground, velocity
FROM raw
""".replace("{WS}", _WS)

# Reference SQL (DuckDB): vectors inside the default region, bounds included.
FILTER_BOUNDING_BOX_SQL = f"""
SELECT * FROM ({DECODE_STATE_VECTORS_SQL}) v
WHERE latitude BETWEEN 45 AND 50 AND longitude BETWEEN 1.5 AND 7
"""

# Reference SQL (DuckDB): per-snapshot counts of the state feed.
SCAN_STATE_FEED_SQL = """
WITH p AS (
  SELECT *, TRY_CAST(body AS JSON) AS b,
         coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS parsed
  FROM state_snapshots
)
SELECT response_id, ingested_at, http_status, parsed,
  CASE WHEN parsed THEN TIMESTAMP '1970-01-01' + to_microseconds(CAST(round(TRY_CAST(json_extract_string(b, '$.time') AS DOUBLE) * 1000000) AS BIGINT)) END AS body_time,
  CASE WHEN parsed AND json_type(b, '$.states') = 'ARRAY' THEN CAST(json_array_length(b, '$.states') AS INTEGER) END AS n_states,
  CASE WHEN parsed AND json_type(b, '$.states') = 'ARRAY' THEN CAST(
    (SELECT count(DISTINCT lower(json_extract_string(x, '$[0]'))) FROM (SELECT unnest(json_extract(b, '$.states[*]')) AS x)) AS INTEGER) END AS n_distinct_icao24
FROM p
"""

# Reference SQL (DuckDB): vector counts per good snapshot.
SNAPSHOT_FLIGHT_COUNTS_SQL = """
WITH ok AS (
  SELECT response_id, ingested_at, TRY_CAST(body AS JSON) AS b FROM state_snapshots
  WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
)
SELECT response_id, ingested_at AS snapshot_time,
       CAST(coalesce(CASE WHEN json_type(b, '$.states') = 'ARRAY' THEN json_array_length(b, '$.states') END, 0) AS INTEGER) AS flights_count,
       coalesce(CASE WHEN json_type(b, '$.states') = 'ARRAY' THEN json_array_length(b, '$.states') END, 0) > 0 AS stored
FROM ok
"""

# Reference SQL (DuckDB): arrival time minus the body's own time.
SNAPSHOT_CLOCK_SKEW_SQL = """
WITH ok AS (
  SELECT response_id, ingested_at, TRY_CAST(body AS JSON) AS b FROM state_snapshots
  WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), t AS (
  SELECT response_id, ingested_at,
         TIMESTAMP '1970-01-01' + to_microseconds(CAST(round(TRY_CAST(json_extract_string(b, '$.time') AS DOUBLE) * 1000000) AS BIGINT)) AS body_time
  FROM ok
)
SELECT response_id, ingested_at, body_time,
       CAST(trunc(epoch_us(ingested_at) / 1000000.0 - epoch_us(body_time) / 1000000.0) AS BIGINT) AS skew_seconds
FROM t WHERE body_time IS NOT NULL
"""

# Reference SQL (DuckDB): calendar rows of snapshot dates, seeded or built from the first snapshot time.
RESOLVE_DATE_KEYS_SQL = """
WITH d AS (
  SELECT CAST(ingested_at AS DATE) AS full_date, min(ingested_at) AS t FROM state_snapshots
  WHERE http_status = 200 GROUP BY CAST(ingested_at AS DATE)
), k AS (
  SELECT *, NOT (full_date BETWEEN DATE '2026-01-01' AND DATE '2030-12-31') AS is_new FROM d
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, is_new,
  CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
  CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%B') AS month_name,
  CASE WHEN is_new THEN CAST(week(t) AS INTEGER) END AS week, CAST(day(full_date) AS INTEGER) AS day,
  CAST(isodow(full_date) AS INTEGER) AS weekday_number,
  CASE WHEN is_new THEN strftime(t, '%A') END AS weekday_name,
  CASE WHEN is_new THEN CAST(hour(t) AS INTEGER) END AS hour,
  CASE WHEN is_new THEN CAST(minute(t) AS INTEGER) END AS minute,
  isodow(full_date) IN (6, 7) AS is_weekend
FROM k
"""
