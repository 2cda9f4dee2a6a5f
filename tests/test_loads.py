"""Warehouse loads: what they append, what they leave alone, and how reruns behave."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import oracle
from flightmart import schemas
from flightmart.plans import dimensions, facts, flights, loads, weather
from flightmart.session import run_folder
from flightmart.sources import Warehouse, read_envelopes, read_table


def fresh(spark, seed):
    return Warehouse(spark, run_folder(spark, "test") + "/warehouse", seed=seed)


def keys(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_stage_flights_appends_normalised_rows_with_new_ids(spark, sf):
    wh = fresh(spark, sf)
    before = read_table(spark, sf, "stg_flights")
    top = before.agg(F.max("id")).first()[0]
    out = loads.stage_flights(wh, read_envelopes(spark, sf, "flights"))
    ids = keys(out, "id")
    assert len(ids) == len(set(ids)) and min(ids) > top
    cols = [c for c in flights.STAGING_COLUMNS if c != "id"]
    oracle.assert_same(out, oracle.duck(sf), flights.STAGED_ROWS_SQL, cols)
    assert wh.read("stg_flights").count() == before.count() + out.count()


def test_stage_flights_rerun_stages_nothing_twice(spark, sf):
    wh = fresh(spark, sf)
    responses = read_envelopes(spark, sf, "flights")
    first = loads.stage_flights(wh, responses).count()
    total = wh.read("stg_flights").count()
    assert first > 0
    assert loads.stage_flights(wh, responses).count() == 0
    assert wh.read("stg_flights").count() == total


def test_stage_flights_on_empty_input_leaves_staging_untouched(spark, sf):
    wh = fresh(spark, sf)
    empty = read_envelopes(spark, sf, "flights").where(F.lit(False))
    assert loads.stage_flights(wh, empty).count() == 0
    assert wh.segments("stg_flights") == []


def _flight_body(flights_list):
    return json.dumps({"pagination": {"limit": 100}, "data": flights_list})


def test_stage_flights_odd_payloads(spark):
    # Made-up responses: a repeat within a response, a null aircraft, a fractional delay,
    # a missing arrival, lower-case and empty codes, a truncated body, a rate-limit reply.
    f1 = {"flight_date": "2026-01-05", "flight_status": "active",
          "departure": {"iata": "gva", "scheduled": "2026-01-05T10:00:00+01:00", "actual": None, "delay": 12.5},
          "arrival": {"iata": "", "scheduled": "2026-01-05T11:00:00+01:00"},
          "airline": {"name": "Test Air", "iata": "tx"}, "flight": {"number": "100"}, "aircraft": None}
    f2 = dict(f1, flight_status="landed")
    f3 = {"flight_date": "2026-01-06", "flight": {"number": None}, "departure": {"scheduled": None}}
    rows = [(1, dt.datetime(2026, 1, 5, 12), 200, None, _flight_body([f1, f2, f3, f3])),
            (2, dt.datetime(2026, 1, 5, 13), 200, None, _flight_body([f1])),
            (3, dt.datetime(2026, 1, 5, 14), 200, None, '{"data": [{"flight_date": '),
            (4, dt.datetime(2026, 1, 5, 15), 429, None, '{"error": "rate limited"}'),
            (5, dt.datetime(2026, 1, 5, 16), 200, None, '{"data": null}')]
    env = spark.createDataFrame(rows, schemas.FLIGHT_ENVELOPE)
    wh = Warehouse(spark, run_folder(spark, "test") + "/warehouse")
    out = loads.stage_flights(wh, env).orderBy("ingestion_date", "flight_number").collect()
    assert len(out) == 3
    kept = [r for r in out if r.flight_number == "100"]
    assert [r.status for r in kept] == ["active", "active"]
    assert kept[0].departure_iata == "GVA" and kept[0].arrival_iata is None and kept[0].airline_iata == "TX"
    assert kept[0].departure_delay == 13 and kept[0].aircraft_icao24 is None
    assert kept[0].scheduled_departure == dt.datetime(2026, 1, 5, 10, 0)
    rejects = {(r.response_id, r.reason) for r in wh.read("feed_rejects").collect()}
    assert rejects == {(3, "unparseable"), (4, "http_status")}


@pytest.mark.parametrize("build,table,key,code", [
    (loads.build_dim_airports, "dim_airports", "airport_key", "iata_code"),
    (loads.build_dim_airlines, "dim_airlines", "airline_key", "iata_code"),
    (loads.build_dim_aircraft, "dim_aircraft", "aircraft_key", "icao24"),
])
def test_dimension_builds_only_add_new_members(spark, sf, build, table, key, code):
    wh = fresh(spark, sf)
    existing = read_table(spark, sf, table)
    after = build(wh)
    old = {tuple(r) for r in existing.collect()}
    new_rows = {tuple(r) for r in after.select(*existing.columns).collect()}
    assert old <= new_rows
    codes = keys(after, code)
    assert len(codes) == len(set(codes))
    all_keys = keys(after, key)
    assert len(all_keys) == len(set(all_keys))
    top = existing.agg(F.max(key)).first()[0]
    added = after.join(existing.select(code), code, "left_anti")
    assert added.where(F.col(key) <= top).count() == 0
    assert build(wh).count() == after.count()


def test_airport_members_are_every_staged_code(spark, sf):
    wh = fresh(spark, sf)
    after = loads.build_dim_airports(wh)
    staged = {r[0] for r in dimensions.distinct_airport_codes(read_table(spark, sf, "stg_flights")).collect()}
    assert staged <= set(keys(after, "iata_code"))
    placeholders = after.join(read_table(spark, sf, "dim_airports").select("iata_code"), "iata_code", "left_anti")
    assert {(r.airport_name, r.city, r.country) for r in placeholders.collect()} == {
        ("Unknown Airport", "Unknown City", "Unknown Country")}


def test_aircraft_codes_fold_case(spark):
    wh = Warehouse(spark, run_folder(spark, "test") + "/warehouse")
    stg = spark.createDataFrame([(1, "4B1A2C"), (2, "4b1a2c"), (3, None)], "id bigint, aircraft_icao24 string")
    wh.append("stg_flights", stg, "s")
    after = loads.build_dim_aircraft(wh).collect()
    assert [r.icao24 for r in after] == ["4b1a2c"]
    assert after[0].registration == "Unknown Reg" and after[0].first_seen is not None


def test_schedule_facts_lookups_keys_and_co2(spark, sf):
    wh = fresh(spark, sf)
    out = loads.load_schedule_facts(wh)
    top = read_table(spark, sf, "fact_flights").agg(F.max("flight_key")).first()[0]
    fk = keys(out, "flight_key")
    assert len(fk) == len(set(fk)) and min(fk) > top
    cols = [c for c in facts.FACT_COLUMNS if c != "flight_key"]
    oracle.assert_same(out, oracle.duck(sf), facts.SCHEDULE_FACTS_SQL, cols)


def test_incremental_facts_load_only_new_staging_ids(spark, sf):
    wh = fresh(spark, sf)
    first = loads.load_schedule_facts(wh, incremental=True).count()
    assert first == read_table(spark, sf, "stg_flights").count()
    assert loads.load_schedule_facts(wh, incremental=True).count() == 0
    top = read_table(spark, sf, "stg_flights").agg(F.max("id")).first()[0]
    part = loads.load_schedule_facts(fresh(spark, sf), last_id=top - 100, incremental=True)
    assert part.count() == read_table(spark, sf, "stg_flights").where(F.col("id") > top - 100).count()


def test_clean_weather_replaces_table_with_ids_from_one(spark, sf):
    wh = fresh(spark, sf)
    out = loads.clean_weather(wh)
    ids = sorted(keys(out, "id"))
    assert ids == list(range(1, read_table(spark, sf, "dim_weather").count() + 1))
    oracle.assert_same(out, oracle.duck(sf), weather.CLEAN_WEATHER_SQL,
                       ["airport_icao", "observation_time", "temperature", "wind_speed_kmh", "visibility_km"])
    again = loads.clean_weather(wh)
    assert sorted(keys(again, "id")) == ids


def test_clean_weather_keeps_old_table_when_source_is_empty(spark):
    wh = Warehouse(spark, run_folder(spark, "test") + "/warehouse")
    old = spark.createDataFrame([(1, "LSGG", None, None, None, None)], schemas.TABLES["stg_avwx"])
    wh.replace("stg_avwx", old)
    assert loads.clean_weather(wh).count() == 1


def test_weather_load_stores_first_reports_and_retry_is_idempotent(spark, sf):
    wh = fresh(spark, sf)
    env = read_envelopes(spark, sf, "weather")
    stored = loads.load_weather(wh, env, "batch-1")
    cols = [c for c in weather.STORED_COLUMNS if c != "weather_key"]
    oracle.assert_same(stored, oracle.duck(sf), weather.STORED_REPORTS_SQL, cols)
    total = wh.read("dim_weather").count()
    retry = loads.load_weather(wh, env, "batch-1")
    assert retry.count() == stored.count()
    assert wh.read("dim_weather").count() == total
    assert loads.load_weather(wh, env, "batch-2").where(
        F.col("airport_icao").isNotNull() & F.col("observation_time").isNotNull()).count() == 0


def test_two_weather_loads_keep_old_keys(spark, sf):
    wh = fresh(spark, sf)
    env = read_envelopes(spark, sf, "weather")
    first = {(r.weather_key, r.airport_icao, r.observation_time)
             for r in loads.load_weather(wh, env.where(F.col("response_id") % 2 == 0), "load-1").collect()}
    loads.load_weather(wh, env, "load-2")
    stored = {(r.weather_key, r.airport_icao, r.observation_time) for r in wh.read("dim_weather").collect()}
    assert first <= stored
    pairs = wh.read("dim_weather").where(F.col("airport_icao").isNotNull() & F.col("observation_time").isNotNull())
    assert pairs.groupBy("airport_icao", "observation_time").count().where("count > 1").count() == \
        read_table(spark, sf, "dim_weather").where(F.col("airport_icao").isNotNull()
                                                   & F.col("observation_time").isNotNull()) \
        .groupBy("airport_icao", "observation_time").count().where("count > 1").count()


def test_resolve_weather_keys_share_keys_per_pair(spark, sf):
    rows = weather.weather_rows(weather.scan_metar_feed(read_envelopes(spark, sf, "weather")))
    stored = read_table(spark, sf, "dim_weather")
    out = weather.resolve_weather_keys(rows, stored)
    assert out.count() == rows.count()
    top = stored.agg(F.max("weather_key")).first()[0]
    new = out.where("is_new")
    assert new.where(F.col("weather_key") <= top).count() == 0
    assert new.select("weather_key").distinct().count() == new.count()
    paired = out.where(F.col("airport_icao").isNotNull() & F.col("observation_time").isNotNull())
    assert paired.groupBy("airport_icao", "observation_time").agg(F.countDistinct("weather_key").alias("k")) \
        .where("k > 1").count() == 0


def test_resolve_aircraft_keys_keeps_known_and_numbers_new(spark, sf):
    from flightmart import catalog
    out = catalog.resolve_aircraft_keys(spark, sf)
    dim = read_table(spark, sf, "dim_aircraft")
    known = out.where(~F.col("is_new")).join(dim.select("icao24", F.col("aircraft_key").alias("k")), "icao24")
    assert known.where(F.col("k") != F.col("aircraft_key")).count() == 0
    top = dim.agg(F.max("aircraft_key")).first()[0]
    new = out.where("is_new")
    assert new.where(F.col("aircraft_key") <= top).count() == 0
    assert out.select("icao24").distinct().count() == out.count()
    assert out.select("aircraft_key").distinct().count() == out.count()


def test_current_flights_upsert_equals_one_run(spark, sf):
    from flightmart.plans import reports
    stg = read_table(spark, sf, "stg_flights")
    top = stg.agg(F.max("id")).first()[0]
    wh = fresh(spark, sf)
    loads.merge_current_flights(wh, stg.where(F.col("id") <= top // 2))
    loads.merge_current_flights(wh, stg.where(F.col("id") > top // 2))
    merged = loads.merge_current_flights(wh, stg)  # rows merged before count once
    once = reports.latest_flight_status(stg).select(*reports.CURRENT_FLIGHT_COLUMNS)
    assert oracle.spark_rows(merged.select(*reports.CURRENT_FLIGHT_COLUMNS)) == oracle.spark_rows(once)


def test_create_warehouse_is_idempotent(spark):
    wh = Warehouse(spark, run_folder(spark, "test") + "/warehouse")
    first = {r.table: r.created for r in loads.create_warehouse(wh).collect()}
    assert all(first.values()) and len(first) == 9
    assert not any(r.created for r in loads.create_warehouse(wh).collect())
    assert wh.read("fact_flights").schema == schemas.TABLES["fact_flights"]


def test_delay_model_predicts_every_schedule_fact(spark, sf):
    from flightmart.plans.delay_model import predict_departure_delay
    wh = fresh(spark, sf)
    out = predict_departure_delay(wh, run_folder(spark, "models"))
    n_sched = read_table(spark, sf, "fact_flights").where(F.col("snapshot_time").isNull()).count()
    assert out.count() == n_sched
    assert out.where((F.col("prediction_probability") < 0) | (F.col("prediction_probability") > 1)).count() == 0
    m = wh.read("model_metrics").first()
    assert m.mae is not None and m.baseline_mae is not None and m.n_test > 0
    written = wh.read("fact_flights").where(F.col("snapshot_time").isNull() & F.col("prediction_model").isNull())
    assert written.count() == 0


def test_full_load_adds_facts_only_for_new_staging_and_positions(spark, sf):
    from flightmart import runs
    from flightmart.plans import positions
    counts = {r.table: r.rows for r in runs.run_warehouse_load(spark, sf).collect()}
    assert set(counts) == set(loads.WAREHOUSE_TABLES)
    staged = loads.stage_flights(fresh(spark, sf), read_envelopes(spark, sf, "flights")).count()
    vectors = positions.decode_state_vectors(read_envelopes(spark, sf, "states")) \
        .where(F.col("icao24").isNotNull()).count()
    assert counts["fact_flights"] == read_table(spark, sf, "fact_flights").count() + staged + vectors
    assert counts["stg_flights"] == read_table(spark, sf, "stg_flights").count() + staged
    assert counts["stg_avwx"] == counts["dim_weather"]
    assert counts["dim_date"] >= 1826


def test_compaction_keeps_content(spark, sf):
    wh = fresh(spark, sf)
    loads.stage_flights(wh, read_envelopes(spark, sf, "flights"))
    before = oracle.spark_rows(wh.read("stg_flights"))
    wh.compact("stg_flights")
    assert wh.segments("stg_flights") == []
    assert oracle.spark_rows(wh.read("stg_flights")) == before


def test_key_marks_make_retries_reuse_and_later_loads_continue_keys(spark, sf):
    wh = fresh(spark, sf)
    env = read_envelopes(spark, sf, "weather")
    first = sorted(keys(loads.load_weather(wh, env.where(F.col("response_id") <= 150), "b1"), "weather_key"))
    retry = sorted(keys(loads.load_weather(wh, env.where(F.col("response_id") <= 150), "b1"), "weather_key"))
    assert first == retry
    later = keys(loads.load_weather(wh, env.where(F.col("response_id") > 150), "b2"), "weather_key")
    assert min(later) == max(first) + 1
    marks = {r.segment: r.last_key for r in wh.read("key_marks").collect()}
    assert marks == {"b1": max(first), "b2": max(later)}
