"""Declared schemas: landed feed envelopes, JSON bodies and warehouse tables.

Body schemas read every scalar leaf as text. Spark's JSON reader turns numbers
and booleans into their text when the field is a string, so a value of an
unexpected type never marks the whole payload corrupt; columns are cast
afterwards with ``try_cast``. Only the fields the warehouse reads are declared,
which lets the JSON parser skip the rest. State vectors are arrays of mixed
types, so their slots are read as variants, which keep each value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
CORRUPT_COLUMN = "_corrupt_body"


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


ENVELOPE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
])
FLIGHT_ENVELOPE = T.StructType(ENVELOPE.fields[:3] + [T.StructField("arr_iata", S), ENVELOPE.fields[3]])

FLIGHT = T.StructType([
    T.StructField("flight_date", S),
    T.StructField("flight_status", S),
    T.StructField("departure", _struct("iata", "scheduled", "actual", "delay")),
    T.StructField("arrival", _struct("iata", "scheduled", "actual", "delay")),
    T.StructField("airline", _struct("name", "iata")),
    T.StructField("flight", _struct("number")),
    T.StructField("aircraft", _struct("icao24")),
])
FLIGHT_BODY = T.StructType([
    T.StructField("data", T.ArrayType(FLIGHT)),
    T.StructField(CORRUPT_COLUMN, S),
])

STATE_BODY = T.StructType([
    T.StructField("time", T.VariantType()),
    T.StructField("states", T.ArrayType(T.ArrayType(T.VariantType()))),
    T.StructField(CORRUPT_COLUMN, S),
])

_VALUE = _struct("value")
METAR_BODY = T.StructType([
    T.StructField("station", S),
    T.StructField("time", _struct("dt")),
    T.StructField("temperature", _VALUE),
    T.StructField("altimeter", _VALUE),
    T.StructField("wind_speed", _VALUE),
    T.StructField("wind_direction", _VALUE),
    T.StructField("visibility", _VALUE),
    T.StructField("raw", S),
    T.StructField("flight_rules", S),
    T.StructField("units", _struct("visibility")),
    T.StructField(CORRUPT_COLUMN, S),
])


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": S, "double": T.DoubleType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
    "array<bigint>": T.ArrayType(T.LongType()),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


def _table(columns: str) -> T.StructType:
    """Schema from "name type, name type" text (no structs)."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _type(type_name)))
    return T.StructType(fields)


STATE_DOC = T.StructType([
    T.StructField("icao24", S), T.StructField("callsign", S), T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("baro_altitude", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()), T.StructField("on_ground", T.BooleanType()),
])


TABLES: dict[str, T.StructType] = {
    "stg_flights": _table(
        "id bigint, ingestion_date timestamp_ntz, flight_date date, flight_number string, "
        "airline_name string, airline_iata string, aircraft_icao24 string, departure_iata string, "
        "arrival_iata string, scheduled_departure timestamp_ntz, actual_departure timestamp_ntz, "
        "scheduled_arrival timestamp_ntz, actual_arrival timestamp_ntz, departure_delay int, "
        "arrival_delay int, status string"),
    "stg_avwx": _table(
        "id int, airport_icao string, observation_time timestamp_ntz, temperature decimal(5,2), "
        "wind_speed_kmh decimal(6,2), visibility_km decimal(6,2)"),
    "dim_airports": _table(
        "airport_key int, iata_code string, icao_code string, airport_name string, city string, "
        "country string, latitude double, longitude double, elevation int, timezone string"),
    "dim_airlines": _table(
        "airline_key int, iata_code string, icao_code string, airline_name string, callsign string, "
        "country string"),
    "dim_aircraft": _table(
        "aircraft_key int, icao24 string, registration string, model string, manufacturer string, "
        "aircraft_type string, engine_type string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
        "callsign string"),
    "dim_weather": _table(
        "weather_key bigint, airport_key int, weather_source string, observation_time timestamp_ntz, "
        "temperature double, pressure double, humidity double, wind_speed double, wind_direction int, "
        "visibility double, cloud_cover string, metar string, airport_icao string"),
    "dim_date": _table(
        "date_key int, full_date date, year int, quarter int, month int, month_name string, week int, "
        "day int, weekday_number int, weekday_name string, day_of_year int, hour int, minute int, "
        "is_weekend boolean, season string, is_holiday boolean"),
    "fact_flights": _table(
        "flight_key bigint, flight_number string, flight_status string, departure_airport_key int, "
        "arrival_airport_key int, departure_weather_key bigint, arrival_weather_key bigint, "
        "airline_key int, aircraft_key int, date_key int, scheduled_departure timestamp_ntz, "
        "actual_departure timestamp_ntz, departure_delay_min int, arrival_delay_min int, "
        "latitude double, longitude double, altitude double, velocity double, on_ground boolean, "
        "flight_date date, distance_km double, flight_duration_min int, "
        "estimated_co2_kg decimal(10,2), predicted_delay_min int, prediction_probability decimal(5,2), "
        "prediction_model string, prediction_timestamp timestamp_ntz, snapshot_time timestamp_ntz"),
    # Feed calls per load and arrival day, with rate limiting counted apart.
    "call_report": _table(
        "feed string, day date, n_calls bigint, n_ok bigint, n_rate_limited bigint, n_other_failed bigint"),
    # Payloads that could not be loaded, with the reason.
    "feed_rejects": _table("feed string, response_id bigint, http_status int, reason string, body string"),
    # One metrics row per load: rows offered, stored, ignored as present, rejected as faults.
    "load_metrics": _table(
        "load string, segment string, offered bigint, inserted bigint, ignored bigint, rejected bigint, "
        "recorded_at timestamp_ntz"),
    # Which landed flight responses went into which staging segment.
    "staged_responses": _table("response_id bigint, segment string"),
    # Weather messages loaded so far, with the segment of the reports stored from them.
    "loaded_messages": _table("response_id bigint, segment string"),
    # Largest surrogate key handed out per table by each keyed write, recorded before the rows.
    "key_marks": _table("table string, segment string, last_key bigint"),
    # High-water marks of incremental loads, e.g. the last staging id turned into facts.
    "load_state": _table("job string, last_id bigint, recorded_at timestamp_ntz, segment string"),
    # Take-offs and landings seen in the state feed.
    "ground_changes": _table("icao24 string, response_id bigint, event string, previous_seen_at timestamp_ntz, "
                             "seen_at timestamp_ntz, latitude double, longitude double"),
    # Current row per scheduled flight, maintained by upsert.
    "current_flights": _table(
        "airline_iata string, flight_number string, scheduled_departure timestamp_ntz, status string, "
        "actual_departure timestamp_ntz, actual_arrival timestamp_ntz, departure_delay int, arrival_delay int, "
        "n_versions bigint, last_id bigint, arrival_iata string, scheduled_arrival timestamp_ntz, staged_ids array<bigint>"),
    # Newest observation per station, for dashboards.
    "latest_weather": _table(
        "station string, observation_time timestamp_ntz, response_id bigint, temperature double, "
        "wind_speed double, visibility double, metar string"),
    # Held-out quality of each trained delay model.
    "model_metrics": _table(
        "model string, n_train bigint, n_test bigint, mae double, baseline_mae double, auc double, "
        "trained_at timestamp_ntz"),
    # Closed one-hour windows of the state stream.
    "hourly_airborne": _table(
        "window_start timestamp_ntz, window_end timestamp_ntz, n_vectors bigint, n_airborne_aircraft bigint, "
        "n_in_region bigint"),
    "live_flights": T.StructType([
        T.StructField("snapshot_time", T.TimestampNTZType()),
        T.StructField("flights_count", T.IntegerType()),
        T.StructField("states", T.ArrayType(STATE_DOC)),
    ]),
}

# Character limits of the staging table's text columns (VARCHAR widths of the
# warehouse DDL) and its required columns.
STAGING_LIMITS = {
    "flight_number": 20,
    "airline_name": 100,
    "airline_iata": 5,
    "aircraft_icao24": 10,
    "departure_iata": 5,
    "arrival_iata": 5,
    "status": 30,
}
STAGING_REQUIRED = ("id", "ingestion_date")

# Primary and natural keys checked for uniqueness, per table.
UNIQUE_KEYS = [
    ("stg_flights", ("id",)),
    ("fact_flights", ("flight_key",)),
    ("dim_weather", ("weather_key",)),
    ("dim_weather", ("airport_icao", "observation_time")),
    ("dim_airports", ("airport_key",)),
    ("dim_airports", ("iata_code",)),
    ("dim_airlines", ("airline_key",)),
    ("dim_airlines", ("iata_code",)),
    ("dim_aircraft", ("aircraft_key",)),
    ("dim_aircraft", ("icao24",)),
]

# Fact references: fact column -> (dimension table, dimension key).
FACT_REFERENCES = [
    ("departure_airport_key", "dim_airports", "airport_key"),
    ("arrival_airport_key", "dim_airports", "airport_key"),
    ("airline_key", "dim_airlines", "airline_key"),
    ("aircraft_key", "dim_aircraft", "aircraft_key"),
    ("departure_weather_key", "dim_weather", "weather_key"),
    ("arrival_weather_key", "dim_weather", "weather_key"),
]
