"""Ready-made loads and streams over a folder of landed feeds and tables as loaded so far.

Each function takes a session and ``tables_dir`` (see ``flightmart.catalog``),
opens a new warehouse in a fresh folder below the session's checkpoint
directory with ``tables_dir`` as its read-only seed, runs the load or stream
there, and returns what it wrote. Streams read the landed feed files of
``tables_dir`` as a file stream and run until everything available is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators import max_key
from flightmart.plans import dimensions, enrichment, loads, positions, reports, weather
from flightmart.plans.delay_model import predict_departure_delay as _predict
from flightmart.session import run_folder
from flightmart.sources import FEEDS, Warehouse, read_envelopes, stream_envelopes
from flightmart.streaming import jobs as streams
from flightmart.streaming import takeoffs

# Topics the raw payloads are published to, per feed.
TOPICS = {"states": "opensky-raw", "weather": "weather-raw"}


def _open(spark: SparkSession, tables_dir: str, label: str) -> tuple[Warehouse, str]:
    run = run_folder(spark, label)
    return Warehouse(spark, f"{run}/warehouse", seed=tables_dir), run


def _source(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    table = FEEDS[feed][0]
    return stream_envelopes(spark, feed, tables_dir, file_glob=f"{table}.parquet")


# -- loads --

def stage_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "stage-flights")
    return loads.stage_flights(wh, read_envelopes(spark, tables_dir, "flights"))


def build_dim_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "dim-airports")
    return loads.build_dim_airports(wh).select(*dimensions.AIRPORT_COLUMNS)


def build_dim_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "dim-airlines")
    return loads.build_dim_airlines(wh).select(*dimensions.AIRLINE_COLUMNS)


def build_dim_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "dim-aircraft")
    return loads.build_dim_aircraft(wh).select(*dimensions.AIRCRAFT_COLUMNS)


def load_schedule_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "schedule-facts")
    return loads.load_schedule_facts(wh, incremental=False)


def load_schedule_facts_incremental(spark: SparkSession, tables_dir: str, last_id: int | None = None) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "schedule-facts-incremental")
    return loads.load_schedule_facts(wh, last_id=last_id, incremental=True)


def clean_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "clean-weather")
    return loads.clean_weather(wh)


def departure_weather_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "departure-weather")
    return loads.update_departure_weather(wh)


def latest_flight_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per flight, maintained as an upsert into ``current_flights``."""
    wh, _ = _open(spark, tables_dir, "current-flights")
    return loads.merge_current_flights(wh, wh.read("stg_flights")).select(*reports.CURRENT_FLIGHT_COLUMNS)


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "weather-load")
    loads.load_weather(wh, read_envelopes(spark, tables_dir, "weather"), load="weather")
    return wh.read("load_metrics").select("offered", "inserted", "ignored", "rejected")


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every unloadable payload of the three feeds, with its reason, to ``feed_rejects``."""
    wh, _ = _open(spark, tables_dir, "quarantine")
    for feed in FEEDS:
        loads.record_rejects(wh, feed, read_envelopes(spark, tables_dir, feed), "quarantine")
    return wh.read_appended("feed_rejects").select("feed", "response_id", "http_status", "reason", "body")


def create_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the warehouse tables that the tables as loaded so far lack; report each table and its rows."""
    wh, _ = _open(spark, tables_dir, "create-warehouse")
    created = loads.create_warehouse(wh)
    counts = None
    for table in loads.WAREHOUSE_TABLES:
        part = wh.read(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return created.join(counts, "table")


def export_snapshot_documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write snapshot documents as JSON lines into the run folder; returns them."""
    _, run = _open(spark, tables_dir, "documents-json")
    docs = positions.documents_as_json(positions.snapshot_documents(read_envelopes(spark, tables_dir, "states")))
    path = f"{run}/live_flights_json"
    docs.select("doc").write.mode("errorifexists").text(path)
    return docs


def publish_raw_payloads(spark: SparkSession, tables_dir: str, feed: str = "states",
                         kafka: dict[str, str] | None = None) -> DataFrame:
    """Publish good payloads unchanged and unkeyed, to Kafka or to a JSON-lines folder; returns them."""
    envelopes = read_envelopes(spark, tables_dir, feed)
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    messages = envelopes.where(ok).select(F.lit(TOPICS[feed]).alias("topic"), "response_id",
                                          F.lit(None).cast("string").alias("key"), F.col("body").alias("value"))
    wh, run = _open(spark, tables_dir, f"publish-{feed}")
    loads.record_rejects(wh, feed, envelopes.where(~ok), "publish")
    if kafka is not None:
        messages.select("topic", "key", "value").write.format("kafka").options(**kafka).save()
    else:
        messages.write.mode("errorifexists").json(f"{run}/topics/{TOPICS[feed]}")
    return messages


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of a new warehouse: its seeded days, and those on which snapshots arrived outside them."""
    wh = Warehouse(spark, f"{run_folder(spark, 'dim-date')}/warehouse")
    loads.create_warehouse(wh, ["dim_date"])
    return loads.extend_calendar(wh, read_envelopes(spark, tables_dir, "states"))


def enrich_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "enrich-dimensions")
    return enrichment.enrich_dimensions(wh, read_envelopes(spark, tables_dir, "flights"))


def warehouse_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _open(spark, tables_dir, "load-counts")
    return loads.load_all_counted(wh, read_envelopes(spark, tables_dir, "flights"), read_envelopes(spark, tables_dir, "weather"))


# -- streams --

def stream_takeoffs_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _open(spark, tables_dir, "stream-takeoffs")
    streams.run_to_end(takeoffs.stream_takeoffs_landings(wh, _source(spark, tables_dir, "states"), f"{run}/checkpoints/takeoffs"))
    return wh.read("ground_changes")

def stream_snapshot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _open(spark, tables_dir, "stream-documents")
    streams.run_to_end(streams.stream_snapshot_documents(wh, _source(spark, tables_dir, "states"),
                                                         f"{run}/checkpoints/documents"))
    return wh.read_appended("live_flights", "documents-")


def _position_output(wh: Warehouse, prefix: str) -> DataFrame:
    appended = wh.read_appended("fact_flights", prefix)
    codes = wh.read("dim_aircraft").select("aircraft_key", "icao24")
    return appended.join(codes, "aircraft_key").select(
        "icao24", "aircraft_key", "date_key", "snapshot_time", "latitude", "longitude", "altitude", "velocity",
        "on_ground")


def stream_position_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _open(spark, tables_dir, "stream-positions")
    streams.run_to_end(streams.stream_position_facts(wh, _source(spark, tables_dir, "states"),
                                                     f"{run}/checkpoints/positions"))
    return _position_output(wh, "positions-")


def stream_weather_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _open(spark, tables_dir, "stream-weather")
    streams.run_to_end(streams.stream_weather_dedup(wh, _source(spark, tables_dir, "weather"),
                                                    f"{run}/checkpoints/weather"))
    return wh.read_appended("dim_weather", "weather-").select(*weather.STORED_COLUMNS)


def stream_periodic_weather_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather store on its five-minute trigger, stopped once all landed reports are in."""
    wh, run = _open(spark, tables_dir, "stream-weather-periodic")
    query = streams.stream_periodic_weather_ingest(wh, _source(spark, tables_dir, "weather"),
                                                   f"{run}/checkpoints/weather-periodic")
    streams.stop_when_caught_up(query)
    return wh.read_appended("dim_weather", "weather-periodic-").select(*weather.STORED_COLUMNS)


def stream_metar_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _open(spark, tables_dir, "stream-metar-rejects")
    streams.run_to_end(streams.stream_metar_rejects(wh, _source(spark, tables_dir, "weather"),
                                                    f"{run}/checkpoints/metar-rejects"))
    return wh.read_appended("feed_rejects", "metar-rejects-").select("response_id", "http_status", "reason", "body")


def stream_latest_weather_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _open(spark, tables_dir, "stream-latest-weather")
    streams.run_to_end(streams.stream_latest_weather(wh, _source(spark, tables_dir, "weather"),
                                                     f"{run}/checkpoints/latest-weather"))
    return wh.read("latest_weather")


def stream_hourly_airborne(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _open(spark, tables_dir, "stream-hourly")
    query = streams.stream_hourly_airborne(wh, _source(spark, tables_dir, "states"), f"{run}/checkpoints/hourly")
    streams.run_to_end(query)
    streams.flush_open_windows(wh, read_envelopes(spark, tables_dir, "states"), streams.final_watermark(query))
    return wh.read("hourly_airborne")


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One state stream feeding the document store and the position facts; rows each consumer wrote."""
    wh, run = _open(spark, tables_dir, "stream-fan-out")
    source = _source(spark, tables_dir, "states")
    queries = [streams.stream_snapshot_documents(wh, source, f"{run}/checkpoints/documents"),
               streams.stream_position_facts(wh, source, f"{run}/checkpoints/positions")]
    for q in queries:
        streams.run_to_end(q)
    docs = wh.read_appended("live_flights", "documents-").select(
        F.lit("live_flights").alias("consumer"), F.col("flights_count").cast("bigint").alias("n"))
    facts = wh.read_appended("fact_flights", "positions-").select(
        F.lit("fact_flights").alias("consumer"), F.lit(1).cast("bigint").alias("n"))
    return docs.unionByName(facts).groupBy("consumer").agg(F.count(F.lit(1)).alias("rows_written"),
                                                            F.sum("n").alias("state_vectors"))


def subscribe_latest(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """What a consumer joining at ``start`` sees of the state feed (default: halfway through it)."""
    envelopes = read_envelopes(spark, tables_dir, "states")
    if start is None:
        lo, hi = envelopes.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        start = str(lo + (hi - lo) / 2) if lo is not None else "1970-01-01 00:00:00"
    return envelopes.where(F.col("ingested_at") >= F.lit(start).cast("timestamp_ntz")) \
        .select("response_id", "ingested_at", "http_status", "body")


def predict_departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _open(spark, tables_dir, "delay-model")
    return _predict(wh, f"{run}/models")


def run_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load in dependency order; returns the row count of each warehouse table afterwards.

    Staging, then dimensions, calendar and schedule facts; then the weather,
    document and position consumers (available-now file streams); then the
    weather cleaning that reads what the weather consumer stored.
    """
    wh, run = _open(spark, tables_dir, "warehouse-load")
    loads.create_warehouse(wh)
    # Facts exist already for everything staged before this run; only newly staged flights get facts.
    already = loads.last_loaded_id(wh)
    if already is None:
        already = max_key(wh.read("stg_flights"), "id")
    loads.stage_flights(wh, read_envelopes(spark, tables_dir, "flights"))
    loads.build_dim_airports(wh)
    loads.build_dim_airlines(wh)
    loads.build_dim_aircraft(wh)
    loads.seed_calendar(wh)
    loads.load_schedule_facts(wh, last_id=already, incremental=True)
    ck = f"{run}/checkpoints"
    streams.run_to_end(streams.stream_weather_dedup(wh, _source(spark, tables_dir, "weather"), f"{ck}/weather"))
    states = _source(spark, tables_dir, "states")
    streams.run_to_end(streams.stream_snapshot_documents(wh, states, f"{ck}/documents"))
    streams.run_to_end(streams.stream_position_facts(wh, states, f"{ck}/positions"))
    loads.clean_weather(wh)
    counts = None
    for table in loads.WAREHOUSE_TABLES:
        part = wh.read(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts



# Reference SQL (DuckDB): good state payloads as unkeyed messages.
PUBLISH_RAW_PAYLOADS_SQL = """
SELECT 'opensky-raw' AS topic, response_id, CAST(NULL AS VARCHAR) AS key, body AS value
FROM state_snapshots WHERE http_status = 200 AND body IS NOT NULL
"""
