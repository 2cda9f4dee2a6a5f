"""Warehouse loads: staging, dimensions, facts, calendar, weather, cleaning, upserts.

Each load reads the warehouse, computes the new rows as one lazy plan, numbers
them (checkpointed, so keys never change on recomputation) and writes them as
one atomic segment. Loads that extend a table read that table first and never
read their own output while writing it. Every load leaves its target untouched
when it has nothing to write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import date_key, utc_now
from flightmart.operators import asof_latest, max_key, with_dense_keys
from flightmart.plans import dimensions, facts, flights, positions, quality, reports, weather
from flightmart.sources import (
    Warehouse, parse_flight_bodies, parse_metar_bodies, parse_state_bodies, spread,
)

WAREHOUSE_TABLES = ["stg_flights", "stg_avwx", "dim_airports", "dim_airlines", "dim_aircraft",
                    "dim_weather", "dim_date", "fact_flights", "live_flights"]

# Default mapping from airport code to the weather station reporting for it.
DEFAULT_STATIONS_BY_AIRPORT = {"GVA": "LSGG"}
DEPARTURE_WEATHER_MAX_AGE_SECONDS = 2 * 3600


def new_segment(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def create_warehouse(wh: Warehouse, tables: list[str] | None = None) -> DataFrame:
    """Create the warehouse tables that do not exist yet, a new calendar with its days; report which were created."""
    created = [(name, wh.create(name)) for name in tables or WAREHOUSE_TABLES]
    if ("dim_date", True) in created:
        seed_calendar(wh)
    return wh.spark.createDataFrame(created, "table string, created boolean")


def record_rejects(wh: Warehouse, feed: str, envelopes: DataFrame, segment: str) -> None:
    """Write the feed's unloadable payloads (non-200 or unparseable) with their reason."""
    wh.append("feed_rejects", quality.quarantine_bad_payloads({feed: envelopes}), f"{feed}-{segment}")


def record_metrics(wh: Warehouse, load: str, segment: str, offered: int, inserted: int, rejected: int) -> DataFrame:
    """Append one metrics row for a load and return it."""
    row = wh.spark.createDataFrame(
        [(load, segment, offered, inserted, offered - inserted, rejected)],
        "load string, segment string, offered bigint, inserted bigint, ignored bigint, rejected bigint",
    ).withColumn("recorded_at", utc_now())
    wh.append("load_metrics", row, f"{load}-{segment}")
    return row


# -- surrogate keys --

def key_base(wh: Warehouse, table: str, key: str, segment: str | None = None) -> int:
    """The largest key handed out for ``table`` (new keys go above it).

    Read from ``key_marks``, a table with one small row per keyed write, so a
    micro-batch never scans the key column of a large table; only the first
    keyed write on top of a seed scans the seed once. ``segment`` leaves out
    that segment's own earlier attempt, so a retry numbers like the first try.
    """
    if segment and wh.is_folded(table, segment):
        segment = None
    own = (f"{table}-{segment}",) if segment else ()
    top = wh.read("key_marks", exclude=own).where(F.col("table") == table).agg(F.max("last_key")).first()[0]
    if top is not None:
        return int(top)
    return max_key(wh.read(table, exclude=(segment,) if segment else ()), key)


def mark_keys(wh: Warehouse, table: str, segment: str, base: int, keyed: DataFrame, n: int | None = None) -> int:
    """Record the keys a write is about to use; written before the rows, so a crash leaves a gap, never a reuse.

    ``n`` is the row count of ``keyed`` when the caller already has it. Returns the row count.
    """
    n = keyed.count() if n is None else n
    last = base + n
    row = wh.spark.createDataFrame([(table, segment, last)], "table string, segment string, last_key bigint")
    wh.append("key_marks", row, f"{table}-{segment}")
    return n


def append_keyed(wh: Warehouse, table: str, segment: str, base: int, keyed: DataFrame, n: int | None = None) -> int:
    """Mark, then append, rows numbered above ``base``; returns their number. A segment already taken in stays as it is."""
    if wh.is_folded(table, segment):
        return keyed.count() if n is None else n
    n = mark_keys(wh, table, segment, base, keyed, n)
    wh.append(table, keyed, segment)
    return n


# -- staging --

def handled_responses(wh: Warehouse, ledger: str, table: str, batch: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Responses in a ledger that could be in ``batch`` and need no other load.

    Those whose rows are in a complete segment of ``table``, and those that
    gave no rows and so name no segment. The batch's id range is a plain filter on the ledger, so it reaches the Parquet
    scan: a load reads the ledger entries that could match its own responses,
    not the whole staging history.
    """
    lo, hi = batch.agg(F.min("response_id"), F.max("response_id")).first()
    entries = wh.read(ledger, exclude=exclude).where(F.col("response_id").between(F.lit(lo), F.lit(hi)))
    done = wh.completed(table).withColumn("_done", F.lit(True))
    return entries.join(done, "segment", "left").where(F.col("segment").isNull() | F.col("_done")).select("response_id").distinct()


def stage_flights(wh: Warehouse, responses: DataFrame, segment: str | None = None) -> DataFrame:
    """Stage landed flight responses; returns the appended rows (empty when nothing was staged).

    Responses handled before are skipped, so a rerun after a stop stages each
    response exactly once and reports each faulty one once; a response whose
    segment never completed is staged again. The ledger of responses is
    written before the rows it covers.
    """
    segment = segment or new_segment("stage")
    parsed = parse_flight_bodies(spread(responses)).persist()
    try:
        own = () if wh.segment_complete("stg_flights", segment) else (segment,)
        handled = handled_responses(wh, "staged_responses", "stg_flights", parsed, exclude=own)
        todo = parsed.join(handled, "response_id", "left_anti")
        if todo.isEmpty():
            return wh.read("stg_flights").where(F.lit(False)).select(*flights.STAGING_COLUMNS)
        record_rejects(wh, "flights", todo, segment)
        wh.append("call_report", quality.failed_responses({"flights": todo}), segment)
        good = todo.where(F.col("http_status") == 200)
        rows = flights.staging_rows(flights.flatten_flights(good, with_ingested_at=True))
        base = key_base(wh, "stg_flights", "id")
        keyed = with_dense_keys(rows.drop("response_id", "pos"), "id", base, "bigint")
        n = keyed.count()
        awaited = F.when((F.col("http_status") == 200) & F.lit(n > 0), F.lit(segment))
        wh.append("staged_responses", todo.select("response_id", awaited.alias("segment")), segment)
        if n:
            append_keyed(wh, "stg_flights", segment, base, keyed, n)
        faulty = todo.where((F.col("http_status") != 200) | ~F.col("parsed")).count()
        record_metrics(wh, "flights", segment, n, n, faulty)
        return keyed.select(*flights.STAGING_COLUMNS)
    finally:
        parsed.unpersist()


# -- dimensions --

def _append_if_any(wh: Warehouse, table: str, rows: DataFrame, prefix: str) -> None:
    if not rows.isEmpty():
        wh.append(table, rows, new_segment(prefix))


def _build_dimension(wh: Warehouse, table: str, key: str, members) -> DataFrame:
    """Add the members that flights staged since the last build bring; earlier flights are not read again."""
    staged = wh.read("stg_flights")
    bound = last_loaded_id(wh, table, table)
    if bound is not None:
        staged = staged.where(F.col("id") > F.lit(bound))
    last = staged.agg(F.max("id")).first()[0]
    if last is None:
        return wh.read(table)
    base, segment = key_base(wh, table, key), new_segment("build")
    fresh = members(staged, wh.read(table), base)
    n = fresh.count()
    mark_loaded(wh, table, last, segment, awaits_rows=n > 0)
    if n:
        append_keyed(wh, table, segment, base, fresh, n)
    record_metrics(wh, table, segment, n, n, 0)
    return wh.read(table)


def build_dim_airports(wh: Warehouse) -> DataFrame:
    """Add unseen staged airport codes; returns the whole dimension after the load."""
    return _build_dimension(wh, "dim_airports", "airport_key", dimensions.new_airports)


def build_dim_airlines(wh: Warehouse) -> DataFrame:
    """Add unseen named airline codes; returns the whole dimension after the load."""
    return _build_dimension(wh, "dim_airlines", "airline_key", dimensions.new_airlines)


def build_dim_aircraft(wh: Warehouse) -> DataFrame:
    """Add unseen staged airframes; returns the whole dimension after the load."""
    return _build_dimension(wh, "dim_aircraft", "aircraft_key", dimensions.new_aircraft)


def seed_calendar(wh: Warehouse) -> DataFrame:
    """Insert the seeded calendar days the calendar lacks; returns the calendar."""
    cal = wh.read("dim_date")
    missing = positions.seed_calendar(wh.spark).join(cal.select("full_date"), "full_date", "left_anti")
    _append_if_any(wh, "dim_date", missing, "seed")
    return wh.read("dim_date")


def extend_calendar(wh: Warehouse, envelopes: DataFrame) -> DataFrame:
    """Add the days on which snapshots arrived that the calendar lacks; returns the calendar."""
    dates = positions.resolve_date_keys(envelopes, wh.read("dim_date"))
    _append_if_any(wh, "dim_date", dates.where(F.col("is_new")).drop("is_new"), "snapshots")
    return wh.read("dim_date")


# -- facts --

SCHEDULE_FACTS_JOB = "schedule_facts"


def last_loaded_id(wh: Warehouse, job: str = SCHEDULE_FACTS_JOB, table: str = "fact_flights") -> int | None:
    """Highest staging id whose rows ``job`` has stored in ``table``, or None."""
    done = wh.completed(table).withColumn("_done", F.lit(True))
    marks = wh.read("load_state").where(F.col("job") == job).join(done, "segment", "left")
    value = marks.where(F.col("segment").isNull() | F.col("_done")).agg(F.max("last_id")).first()[0]
    return int(value) if value is not None else None


def mark_loaded(wh: Warehouse, job: str, last_id: int, segment: str, awaits_rows: bool = True) -> None:
    """Record how far ``job`` has read staging, before it writes; the mark counts once ``segment`` is complete.

    A load without rows to write completes no segment, so its mark names none and counts at once.
    """
    mark = wh.spark.createDataFrame([(job, last_id, segment if awaits_rows else None)],
                                    "job string, last_id bigint, segment string").withColumn("recorded_at", utc_now())
    wh.append("load_state", mark, segment)


_UNSET = object()


def load_schedule_facts(wh: Warehouse, last_id=_UNSET, incremental: bool = True) -> DataFrame:
    """Append schedule facts for staged flights; returns the appended facts.

    Only staging ids above ``last_id`` load, by default those above the highest
    that an earlier load turned into facts (None loads everything). Without
    ``incremental`` all flights load again. The highest id is recorded before
    the facts and counts once their segment is complete.
    """
    stg = wh.read("stg_flights")
    if incremental:
        bound = last_loaded_id(wh) if last_id is _UNSET else last_id
        if bound is not None:
            stg = stg.where(F.col("id") > F.lit(bound))
    rows = facts.schedule_facts(stg, wh.read("dim_airports"), wh.read("dim_airlines"))
    base = key_base(wh, "fact_flights", "flight_key")
    keyed = with_dense_keys(rows, "flight_key", base, "bigint")
    n = keyed.count()
    if n == 0:
        return keyed.select(*facts.FACT_COLUMNS)
    segment = new_segment("schedule")
    mark_loaded(wh, SCHEDULE_FACTS_JOB, keyed.agg(F.max("id")).first()[0], segment)
    append_keyed(wh, "fact_flights", segment, base, keyed, n)
    record_metrics(wh, SCHEDULE_FACTS_JOB, segment, n, n, 0)
    return keyed.select(*facts.FACT_COLUMNS)


def update_departure_weather(wh: Warehouse, stations: dict[str, str] | None = None,
                             max_age_seconds: int = DEPARTURE_WEATHER_MAX_AGE_SECONDS) -> DataFrame:
    """Attach the latest report of the departure airport's station to schedule facts.

    Returns (flight_key, weather_key, observation_time) for every schedule fact
    whose departure airport is mapped, and rewrites ``fact_flights`` with those
    weather keys in ``departure_weather_key``.
    """
    spark = wh.spark
    mapping_dict = stations or DEFAULT_STATIONS_BY_AIRPORT
    mapping = spark.createDataFrame(list(mapping_dict.items()), "iata_code string, station string")
    fact = wh.read("fact_flights")
    airports = wh.read("dim_airports").select(
        F.col("airport_key").alias("departure_airport_key"), "iata_code")
    mapped = (reports.schedule_rows(fact).join(airports, "departure_airport_key")
              .join(F.broadcast(mapping), "iata_code")
              .select("flight_key", "station", "scheduled_departure"))
    station_reports = wh.read("dim_weather").where(F.col("airport_icao").isin(sorted(set(mapping_dict.values()))))
    found = asof_latest(mapped, "flight_key", "station", "scheduled_departure",
                        station_reports, "weather_key", "airport_icao", "observation_time",
                        max_age_seconds).checkpoint(eager=True)
    updates = found.select("flight_key", F.col("weather_key").alias("_new_weather"), F.lit(True).alias("_mapped"))
    updated = (fact.join(updates, "flight_key", "left")
               .withColumn("departure_weather_key",
                           F.when(F.col("_mapped"), F.col("_new_weather")).otherwise(F.col("departure_weather_key")))
               .drop("_new_weather", "_mapped"))
    wh.rewrite("fact_flights", updated)
    return found.select("flight_key", "weather_key", "observation_time")


def merge_current_flights(wh: Warehouse, stg_new: DataFrame) -> DataFrame:
    """Upsert the latest version of staged flights into ``current_flights``; merging rows again changes nothing."""
    wh.replace("current_flights", reports.merge_current_flights(wh.read("current_flights"), stg_new))
    return wh.read("current_flights")


# -- weather --

def load_weather(wh: Warehouse, envelopes: DataFrame, segment: str | None = None,
                 load: str = "weather") -> DataFrame:
    """Store the first report per station and time; returns the stored rows.

    Faulty messages go to ``feed_rejects`` and a metrics row to ``load_metrics``.
    Messages that an earlier load handled are ignored, so a report without
    station or time, which conflicts with none, is stored once as well.
    Running the same ``segment`` again (a retried micro-batch) replaces its own
    output instead of adding to it: the stored table is read without it.
    """
    segment = segment or new_segment("weather")
    parsed = parse_metar_bodies(spread(envelopes)).persist()
    try:
        handled = handled_responses(wh, "loaded_messages", "dim_weather", parsed, exclude=(segment,))
        todo = parsed.join(handled, "response_id", "left_anti")
        record_rejects(wh, "weather", todo, segment)
        rows = weather.weather_rows(weather.scan_metar_feed(todo)).persist()
        base = key_base(wh, "dim_weather", "weather_key", segment)
        stored = weather.store_reports(rows, _reports_in_range(wh.read("dim_weather", exclude=(segment,)), rows),
                                       base)
        wh.append("loaded_messages", todo.select("response_id", F.lit(segment).alias("segment")), segment)
        inserted = append_keyed(wh, "dim_weather", segment, base, stored)
        rows.unpersist()
        counts = parsed.agg(F.count_if((F.col("http_status") == 200) & F.col("parsed")).alias("offered"),
                            F.count(F.lit(1)).alias("total")).first()
        record_metrics(wh, load, segment, counts["offered"], inserted, counts["total"] - counts["offered"])
        return stored.select(*weather.STORED_COLUMNS)
    finally:
        parsed.unpersist()


def _reports_in_range(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored reports that can conflict with a batch: those inside its observation-time range.

    The range is two scalars from the batch; the filter reaches the Parquet
    scan, so row groups outside it are skipped instead of anti-joining the
    whole history on every micro-batch.
    """
    lo, hi = rows.agg(F.min("observation_time"), F.max("observation_time")).first()
    if lo is None:
        return stored.where(F.lit(False))
    # zoneless bounds: a plain literal would be an instant and shift with the session time zone
    low, high = (F.lit(str(bound)).cast("timestamp_ntz") for bound in (lo, hi))
    return stored.where(F.col("observation_time").between(low, high))


def clean_weather(wh: Warehouse) -> DataFrame:
    """Rebuild ``stg_avwx`` from all stored reports (ids from 1); keeps the old one if there are none."""
    source = wh.read("dim_weather")
    if source.isEmpty():
        return wh.read("stg_avwx")
    rows = with_dense_keys(weather.cleaned_weather(source), "id", 0, "int")
    wh.replace("stg_avwx", rows)
    cleaned = wh.read("stg_avwx")
    n = cleaned.count()
    record_metrics(wh, "clean_weather", new_segment("clean"), n, n, 0)
    return cleaned


def latest_weather_per_station(current: DataFrame, reports_batch: DataFrame) -> DataFrame:
    """Merge a batch of scanned reports into the newest-observation-per-station table.

    The newest observation wins; among equal times the smaller response id.
    A late report older than the current one never replaces it.
    """
    cols = ["station", "observation_time", "response_id", "temperature", "wind_speed", "visibility", "metar"]
    fresh = reports_batch.where(F.col("station").isNotNull() & F.col("observation_time").isNotNull()).select(*cols)
    both = current.select(*cols).unionByName(fresh)
    best = both.groupBy("station").agg(F.max(F.struct(
        F.col("observation_time"), (-F.col("response_id")).alias("_neg"), *[F.col(c) for c in cols[3:]])).alias("_b"))
    return best.select("station", F.col("_b.observation_time").alias("observation_time"),
                       (-F.col("_b._neg")).alias("response_id"), *[F.col(f"_b.{c}").alias(c) for c in cols[3:]])


def load_all_counted(wh: Warehouse, flight_responses: DataFrame, metar_messages: DataFrame) -> DataFrame:
    """Run the seven loads in dependency order; per target table the rows ``offered``, ``inserted`` and ``ignored``.

    A dimension is offered the distinct codes of all of staging and ignores
    those it has; facts are loaded for every staged flight, old and new.
    """
    staged = stage_flights(wh, flight_responses).count()
    counts = [("stg_flights", staged, staged)]
    stg = wh.read("stg_flights")
    codes = {"dim_airports": (build_dim_airports, dimensions.airport_code_roles(stg).select("iata_code").distinct()),
             "dim_airlines": (build_dim_airlines, dimensions.first_airline_name(stg)),
             "dim_aircraft": (build_dim_aircraft, stg.select(F.lower("aircraft_icao24").alias("icao24")).dropna().distinct())}
    for table, (build, members) in codes.items():
        before = wh.read(table).count()
        counts.append((table, members.count(), build(wh).count() - before))
    facts_loaded = load_schedule_facts(wh, incremental=False).count()
    counts.append(("fact_flights", facts_loaded, facts_loaded))
    load_weather(wh, metar_messages)
    weather_load = wh.read_appended("load_metrics", "weather-").agg(F.sum("offered"), F.sum("inserted")).first()
    counts.append(("dim_weather", weather_load[0] or 0, weather_load[1] or 0))
    cleaned = clean_weather(wh).count()
    counts.append(("stg_avwx", cleaned, cleaned))
    return wh.spark.createDataFrame([(target, offered, inserted, offered - inserted) for target, offered, inserted in counts],
                                    "target string, offered bigint, inserted bigint, ignored bigint")


# -- positions --

def load_positions(wh: Warehouse, envelopes: DataFrame, segment: str) -> DataFrame:
    """Position facts of one batch of snapshots, after adding unseen aircraft and dates.

    Dimensions are written before facts, each as ``segment``; a retry of the
    same segment reads the warehouse without its own earlier output and
    replaces it, so nothing is stored twice. Returns the facts with ``icao24``.
    """
    parsed = parse_state_bodies(spread(envelopes)).persist()
    try:
        return _load_positions(wh, parsed, segment)
    finally:
        parsed.unpersist()


def _load_positions(wh: Warehouse, envelopes: DataFrame, segment: str) -> DataFrame:
    record_rejects(wh, "states", envelopes, segment)
    dates = positions.resolve_date_keys(envelopes, wh.read("dim_date", exclude=(segment,)))
    wh.append("dim_date", dates.where(F.col("is_new")).drop("is_new"), segment)

    decoded = positions.decode_state_vectors(envelopes, with_ingested_at=True).checkpoint(eager=True)
    aircraft_base = key_base(wh, "dim_aircraft", "aircraft_key", segment)
    aircraft = positions.resolve_aircraft_keys(decoded, wh.read("dim_aircraft", exclude=(segment,)), aircraft_base)
    append_keyed(wh, "dim_aircraft", segment, aircraft_base, aircraft.where(F.col("is_new")).drop("is_new"))

    keys = aircraft.select("icao24", "aircraft_key")
    unnamed = decoded.where(F.col("icao24").isNull()).withColumn("http_status", F.lit(200))  # only good responses are decoded
    wh.append("feed_rejects", unnamed.select(
        F.lit("states").alias("feed"), "response_id", "http_status",
        F.concat(F.lit("missing_icao24 at "), F.col("pos").cast("string")).alias("reason"),
        F.lit(None).cast("string").alias("body")), f"states-vectors-{segment}")
    vectors = decoded.where(F.col("icao24").isNotNull()).withColumn("icao24", F.lower("icao24"))
    rows = vectors.join(keys, "icao24").select(
        "icao24", "aircraft_key", date_key("ingested_at").alias("date_key"),
        F.col("ingested_at").alias("snapshot_time"), "latitude", "longitude",
        F.col("baro_altitude").alias("altitude"), "velocity", "on_ground")
    fact_base = key_base(wh, "fact_flights", "flight_key", segment)
    keyed = with_dense_keys(rows, "flight_key", fact_base, "bigint")
    append_keyed(wh, "fact_flights", segment, fact_base, keyed)
    return keyed.select("icao24", "aircraft_key", "date_key", "snapshot_time", "latitude", "longitude",
                        "altitude", "velocity", "on_ground")


def metar_rejects(envelopes: DataFrame) -> DataFrame:
    """Weather messages that cannot be stored: non-200 status or an unparseable body."""
    p = parse_metar_bodies(envelopes)
    reason = F.when(F.col("http_status") != 200, F.lit("http_status")).when(~F.col("parsed"), F.lit("unparseable"))
    return p.select("response_id", "http_status", reason.alias("reason"), "body").where(F.col("reason").isNotNull())



# Reference SQL (DuckDB): latest LSGG report at most two hours before each GVA departure.
DEPARTURE_WEATHER_ASOF_SQL = """
WITH f AS (
  SELECT f.flight_key, f.scheduled_departure
  FROM fact_flights f JOIN dim_airports a ON a.airport_key = f.departure_airport_key
  WHERE f.snapshot_time IS NULL AND a.iata_code = 'GVA'
), c AS (
  SELECT f.flight_key, w.weather_key, w.observation_time,
         row_number() OVER (PARTITION BY f.flight_key ORDER BY w.observation_time DESC, w.weather_key) AS rn
  FROM f JOIN dim_weather w ON w.airport_icao = 'LSGG' AND w.observation_time <= f.scheduled_departure
       AND w.observation_time >= f.scheduled_departure - INTERVAL 2 HOUR
)
SELECT f.flight_key, c.weather_key, c.observation_time
FROM f LEFT JOIN c ON c.flight_key = f.flight_key AND c.rn = 1
"""

_GOOD_METAR_SQL = """
SELECT response_id, json_extract_string(b, '$.station') AS station,
       TRY_CAST(json_extract_string(b, '$.time.dt') AS TIMESTAMP) AS observation_time,
       TRY_CAST(json_extract_string(b, '$.temperature.value') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(b, '$.wind_speed.value') AS DOUBLE) AS wind_speed,
       TRY_CAST(json_extract_string(b, '$.visibility.value') AS DOUBLE) AS visibility,
       json_extract_string(b, '$.raw') AS metar
FROM (SELECT response_id, TRY_CAST(body AS JSON) AS b FROM metar_messages
      WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT')
"""

# Reference SQL (DuckDB): reports offered, stored, ignored and rejected by one weather load.
LOAD_COUNTS_SQL = f"""
WITH r AS ({_GOOD_METAR_SQL}),
fresh AS (
  SELECT DISTINCT station, observation_time FROM r
  WHERE station IS NOT NULL AND observation_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dim_weather w WHERE w.airport_icao = r.station AND w.observation_time = r.observation_time)
), n AS (
  SELECT (SELECT count(*) FROM r) AS offered,
         (SELECT count(*) FROM fresh) + (SELECT count(*) FROM r WHERE station IS NULL OR observation_time IS NULL) AS inserted,
         (SELECT count(*) FROM metar_messages) AS total
)
SELECT offered, inserted, offered - inserted AS ignored, total - offered AS rejected FROM n
"""

# Reference SQL (DuckDB): newest report per station, first stored among equal times.
STREAM_LATEST_WEATHER_PER_STATION_SQL = f"""
SELECT station, observation_time, response_id, temperature, wind_speed, visibility, metar
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY observation_time DESC, response_id) AS rn
      FROM ({_GOOD_METAR_SQL}) g WHERE station IS NOT NULL AND observation_time IS NOT NULL)
WHERE rn = 1
"""

# Reference SQL (DuckDB): weather messages that cannot be stored.
STREAM_METAR_REJECTS_SQL = """
SELECT response_id, http_status,
       CASE WHEN http_status <> 200 THEN 'http_status' ELSE 'unparseable' END AS reason, body
FROM metar_messages
WHERE http_status <> 200 OR coalesce(json_type(TRY_CAST(body AS JSON)) <> 'OBJECT', true)
"""
