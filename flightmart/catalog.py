"""Ready-made jobs over a folder of landed feeds and warehouse tables.

Each function takes a session and ``tables_dir``, a folder holding the feeds
(``flight_responses``, ``state_snapshots``, ``metar_messages``) and the
warehouse as loaded so far (``stg_flights``, ``fact_flights``, ``dim_*``), each
stored as ``<name>.parquet``. Reports return a DataFrame. Loads write into a
fresh warehouse folder below the session's checkpoint directory, seeded with
the tables as loaded so far (which are never modified), and return the rows
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart import schemas
from flightmart.plans import dimensions, encounters, facts, flights, journeys, positions, quality, reports, weather
from flightmart.sources import read_envelopes, read_table


def scan_flight_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.scan_flight_feed(read_envelopes(spark, tables_dir, "flights"))


def flatten_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.flatten_flights(read_envelopes(spark, tables_dir, "flights"))


def dedup_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.dedup_flights(flights.flatten_flights(read_envelopes(spark, tables_dir, "flights")))


def filter_arrival_airport(spark: SparkSession, tables_dir: str, airport: str = "GVA") -> DataFrame:
    flat = flights.flatten_flights(read_envelopes(spark, tables_dir, "flights"))
    return flights.filter_arrival_airport(flat, airport)


def gva_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.gva_arrivals(read_envelopes(spark, tables_dir, "flights"))


def scan_state_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions.scan_state_feed(read_envelopes(spark, tables_dir, "states"))


def decode_state_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions.decode_state_vectors(read_envelopes(spark, tables_dir, "states"))


def filter_bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions.filter_bounding_box(positions.decode_state_vectors(read_envelopes(spark, tables_dir, "states")))


def snapshot_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions.snapshot_flight_counts(read_envelopes(spark, tables_dir, "states"))


def snapshot_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions.snapshot_clock_skew(read_envelopes(spark, tables_dir, "states"))


def resolve_aircraft_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = positions.decode_state_vectors(read_envelopes(spark, tables_dir, "states"), with_ingested_at=True)
    return positions.resolve_aircraft_keys(decoded, read_table(spark, tables_dir, "dim_aircraft"))


def resolve_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions.resolve_date_keys(read_envelopes(spark, tables_dir, "states"), positions.seed_calendar(spark))


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stg_flights")


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_flights")


def _dim(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def scan_metar_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.scan_metar_feed(read_envelopes(spark, tables_dir, "weather"))


def filter_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.filter_stations(weather.scan_metar_feed(read_envelopes(spark, tables_dir, "weather")))


def late_weather_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = weather.scan_metar_feed(read_envelopes(spark, tables_dir, "weather"), with_ingested_at=True)
    return weather.late_weather_reports(reports)


def weather_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_corrections(weather.scan_metar_feed(read_envelopes(spark, tables_dir, "weather")))


def convert_weather_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.convert_weather_units(_dim(spark, tables_dir, "dim_weather"))


def weather_daily_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_daily_by_station(_dim(spark, tables_dir, "dim_weather"))


def resolve_weather_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = weather.weather_rows(weather.scan_metar_feed(read_envelopes(spark, tables_dir, "weather")))
    return weather.resolve_weather_keys(rows, _dim(spark, tables_dir, "dim_weather"))


def normalize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.normalize_codes(_stg(spark, tables_dir))


def distinct_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.distinct_airport_codes(_stg(spark, tables_dir))


def first_airline_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.first_airline_name(_stg(spark, tables_dir))


def lookup_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = facts.lookup_fact_keys(_stg(spark, tables_dir), _dim(spark, tables_dir, "dim_airports"),
                                   _dim(spark, tables_dir, "dim_airlines"))
    return keyed.select("id", "departure_airport_key", "arrival_airport_key", "airline_key")


def delay_by_departure_airport_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_by_departure_airport_day(_fact(spark, tables_dir), _dim(spark, tables_dir, "dim_airports"))


def airline_punctuality_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airline_punctuality_month(_fact(spark, tables_dir), _dim(spark, tables_dir, "dim_airlines"))


def co2_by_airline_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.co2_by_airline_month(_fact(spark, tables_dir))


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_summary(_fact(spark, tables_dir), _dim(spark, tables_dir, "dim_airports"))


def top_delayed_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_delayed_routes(_fact(spark, tables_dir), _dim(spark, tables_dir, "dim_airports"))


def aircraft_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.aircraft_daily_activity(_fact(spark, tables_dir))


def aircraft_track_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.aircraft_track_segments(_fact(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_delay_quantiles(_fact(spark, tables_dir), _dim(spark, tables_dir, "dim_airports"))


def approx_distinct_aircraft_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = positions.decode_state_vectors(read_envelopes(spark, tables_dir, "states"), with_ingested_at=True)
    return reports.approx_distinct_aircraft_per_day(decoded)


def latest_flight_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_flight_status(_stg(spark, tables_dir)).select(*reports.CURRENT_FLIGHT_COLUMNS)


def gva_arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gva_arrivals_by_hour(_stg(spark, tables_dir))


def repeated_staging_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeated_staging_report(_stg(spark, tables_dir))


def check_column_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_column_limits(_stg(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = {t for t, _ in schemas.UNIQUE_KEYS}
    return quality.check_unique_keys({t: read_table(spark, tables_dir, t) for t in names})


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = {d: read_table(spark, tables_dir, d) for _, d, _ in schemas.FACT_REFERENCES}
    return quality.check_foreign_keys(_fact(spark, tables_dir), dims)


def _all_envelopes(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {feed: read_envelopes(spark, tables_dir, feed) for feed in ("flights", "states", "weather")}


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quarantine_bad_payloads(_all_envelopes(spark, tables_dir))


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.failed_responses(_all_envelopes(spark, tables_dir))


def route_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_delay_trend(_fact(spark, tables_dir), _dim(spark, tables_dir, "dim_airports"))


def airport_daily_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_daily_movements(_fact(spark, tables_dir), _dim(spark, tables_dir, "dim_airports"))


def station_report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.station_report_coverage(_dim(spark, tables_dir, "dim_weather"))


def aircraft_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.aircraft_rotations(read_table(spark, tables_dir, "stg_flights"))


def match_positions_to_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.match_positions_to_flights(*[read_table(spark, tables_dir, t) for t in ("fact_flights", "dim_aircraft", "stg_flights")])


def arrival_delay_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.arrival_delay_by_weather(read_table(spark, tables_dir, "stg_flights"),
                                             weather.reported_flight_rules(read_envelopes(spark, tables_dir, "weather")))


def close_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounters.close_encounters(positions.decode_state_vectors(read_envelopes(spark, tables_dir, "states"), with_ingested_at=True))


def reconcile_schedule_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_schedule_facts(read_table(spark, tables_dir, "stg_flights"), read_table(spark, tables_dir, "fact_flights"))
