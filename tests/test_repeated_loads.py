"""Loads that run again, after a version switch or on faulty input, store and report everything once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.plans import loads, positions, quality
from flightmart.session import run_folder
from flightmart.sources import Warehouse, parse_flight_bodies, parse_metar_bodies, read_envelopes

DAY = dt.datetime(2026, 3, 1, 12)


@pytest.fixture
def wh(spark, sf):
    return Warehouse(spark, run_folder(spark, "repeated-loads"), seed=sf)


def bodies(spark, texts, schema=schemas.ENVELOPE):
    """Landed payloads with texts made up for the test."""
    rows = spark.createDataFrame([(i, DAY, 200, t) for i, t in enumerate(texts)],
                                 "response_id long, ingested_at timestamp_ntz, http_status int, body string")
    return rows.withColumn("arr_iata", F.lit(None).cast("string")) if schema is schemas.FLIGHT_ENVELOPE else rows


def test_staging_again_after_compaction_adds_and_reports_nothing(spark, sf, wh):
    responses = read_envelopes(spark, sf, "flights")
    loads.stage_flights(wh, responses)
    tables = ["stg_flights", "feed_rejects", "call_report"]
    before = [wh.read(t).count() for t in tables]
    wh.compact("stg_flights")
    assert loads.stage_flights(wh, responses).count() == 0
    assert [wh.read(t).count() for t in tables] == before


def test_position_batch_retried_after_compaction_is_stored_once(spark, sf, wh):
    snapshots = read_envelopes(spark, sf, "states")
    loads.load_positions(wh, snapshots, "batch-1")
    before = wh.read("fact_flights").count()
    for table in ("fact_flights", "dim_aircraft"):
        wh.compact(table)
    top = loads.key_base(wh, "dim_aircraft", "aircraft_key")
    loads.load_positions(wh, snapshots, "batch-1")
    assert wh.read("fact_flights").count() == before
    assert loads.key_base(wh, "dim_aircraft", "aircraft_key") == top


def test_incremental_facts_after_a_full_load_add_nothing(wh):
    assert loads.load_schedule_facts(wh, incremental=False).count() > 0
    assert loads.load_schedule_facts(wh).count() == 0


def test_dimension_builds_read_only_newly_staged_flights(spark, sf, wh):
    build = loads.build_dim_airports
    first = build(wh).count()
    top = wh.read("stg_flights").agg(F.max("id")).first()[0]
    assert loads.last_loaded_id(wh, "dim_airports", "dim_airports") == top
    assert build(wh).count() == first
    row = wh.read("stg_flights").limit(1)
    wh.append("stg_flights", row.withColumns({"id": F.lit(top + 1), "departure_iata": F.lit("QQX")}), "made-up-airport")
    assert build(wh).count() == first + 1
    assert build(wh).where("iata_code = 'QQX'").count() == 1


def test_every_load_writes_one_metrics_row(spark, sf, wh):
    staged = loads.stage_flights(wh, read_envelopes(spark, sf, "flights")).count()
    loads.build_dim_airlines(wh)
    stored = loads.load_schedule_facts(wh).count()
    cleaned = loads.clean_weather(wh).count()
    rows = {r["load"]: r["inserted"] for r in wh.read("load_metrics").collect()}
    assert set(rows) == {"flights", "dim_airlines", "schedule_facts", "clean_weather"}
    assert (rows["flights"], rows["schedule_facts"], rows["clean_weather"]) == (staged, stored, cleaned)


def test_facts_lost_after_their_mark_load_again(spark, wh):
    mark = spark.createDataFrame([(loads.SCHEDULE_FACTS_JOB, 10 ** 9, DAY, "lost")], schemas.TABLES["load_state"])
    wh.append("load_state", mark, "lost")
    assert loads.last_loaded_id(wh) is None


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_weather_loaded_twice_is_stored_once_in_any_session_zone(spark, sf, wh, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        keyless = '{"station": null, "time": {"dt": "2026-03-01T12:00:00Z"}, "raw": "made up"}'
        feed = read_envelopes(spark, sf, "weather").unionByName(
            bodies(spark, [keyless] * 3).withColumn("response_id", F.col("response_id") + 10 ** 9))
        assert loads.load_weather(wh, feed).where("airport_icao is null").count() >= 3
        assert loads.load_weather(wh, feed).count() == 0
        # the stored table alone also keeps out every report with a station and a time
        again = loads.load_weather(wh, feed.withColumn("response_id", F.col("response_id") + 2 * 10 ** 9))
        assert again.where("airport_icao is not null and observation_time is not null").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wrongly_typed_fields_leave_the_rest_of_a_body(spark):
    texts = ['{"data": [{"departure": "x", "flight_date": "2026-03-01"}, {"flight_date": "2026-03-02"}]}',
             '{"data": []} trailing', '{"data": []', "[1]", "5", "null", "", None, '{"data": []}]', ' {"data": []}\n']
    flights = bodies(spark, texts, schemas.FLIGHT_ENVELOPE)
    parsed = {r.response_id: r for r in parse_flight_bodies(flights).collect()}
    assert [parsed[i].parsed for i in range(len(texts))] == [True] + [False] * 8 + [True]
    assert [f.flight_date for f in parsed[0].j.data] == ["2026-03-01", "2026-03-02"]
    rejected = quality.quarantine_bad_payloads({"flights": flights})
    assert {r.response_id for r in rejected.collect()} == set(range(1, 9))
    report = parse_metar_bodies(bodies(spark, ['{"station": "LSGG", "temperature": 5}'])).first()
    assert report.parsed and report.j.station == "LSGG" and report.j.temperature is None


def test_only_true_and_false_say_whether_an_aircraft_is_on_the_ground(spark):
    states = ", ".join(f'["abc", "F1", null, null, null, 7.5, 46, null, {v}, 1]' for v in ('"yes"', "true", "false", "null"))
    decoded = positions.decode_state_vectors(bodies(spark, [f'{{"time": 1, "states": [{states}]}}']))
    assert [r.on_ground for r in decoded.orderBy("pos").collect()] == [None, True, False, None]


def test_times_less_than_a_second_apart_are_different_keys(spark):
    times = [DAY, DAY.replace(microsecond=800_000), DAY]
    reports = spark.createDataFrame([("LSGG", t) for t in times], "airport_icao string, observation_time timestamp_ntz")
    found = quality.check_unique_keys({"dim_weather": reports}, [("dim_weather", ("airport_icao", "observation_time"))])
    assert [(r.value, r.n) for r in found.collect()] == [("LSGG|2026-03-01 12:00:00", 2)]
