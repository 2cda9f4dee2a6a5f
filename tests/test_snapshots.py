"""State snapshots whose bodies are made up for the tests: JSON types, close aircraft, take-offs and landings."""

import datetime as dt
import itertools
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from flightmart.plans import encounters, loads, positions, quality
from flightmart.session import run_folder
from flightmart.sources import Warehouse, parse_flight_bodies, parse_metar_bodies, parse_state_bodies
from flightmart.sources.feeds import kafka_arrival_id

START = dt.datetime(2026, 3, 1, 12)


def envelopes(spark, texts):
    return spark.createDataFrame([(i, START + dt.timedelta(seconds=10 * i), 200, t) for i, t in enumerate(texts)],
                                 "response_id long, ingested_at timestamp_ntz, http_status int, body string")


def vector(icao24, lat=46.0, lon=6.0, altitude=1000.0, on_ground=False):
    return [icao24, "TEST1 ", "Nowhere", 1, 1, lon, lat, altitude, on_ground, 100.0]


@pytest.mark.parametrize("parse,feed", [(parse_state_bodies, "states"), (parse_metar_bodies, "weather"), (parse_flight_bodies, "flights")])
def test_only_standard_json_objects_count_as_parsed(spark, parse, feed):
    texts = ['{"a": 1}', "{'a': 1}", '{"a": NaN}', '{"a": Infinity}', '{"a": 1} x', "[1]", '{"a": ', None, "{}"]
    df = envelopes(spark, texts)
    assert [r["parsed"] for r in parse(df).orderBy("response_id").collect()] == [True] + [False] * 7 + [True]
    rejected = quality.quarantine_bad_payloads({feed: df}).select("response_id").collect()
    assert sorted(r[0] for r in rejected) == list(range(1, 8))


def test_slots_of_another_json_type_are_null(spark):
    odd = [12, 7, "x", 1, 1, "6.5", True, "7.5", "true", [1]]
    body = json.dumps({"time": "1700000000", "states": [odd, vector("AB12cd"), ["only"], []]})
    df = envelopes(spark, [body, json.dumps({"time": 1700000000.5, "states": None})])
    rows = positions.decode_state_vectors(df).orderBy("pos").collect()
    fields = ["icao24", "callsign", "longitude", "latitude", "baro_altitude", "on_ground", "velocity"]
    assert [rows[0][f] for f in fields] == [None] * 7
    assert [rows[1][f] for f in fields] == ["AB12cd", "TEST1", 6.0, 46.0, 1000.0, False, 100.0]
    assert [rows[2][f] for f in fields] == ["only"] + [None] * 6
    assert [r["response_id"] for r in positions.snapshot_clock_skew(df).collect()] == [1]


def great_circle(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_close_encounters_equal_brute_force(spark):
    rng = random.Random(4)
    places = [(46 + rng.random(), 6 + rng.random()) for _ in range(60)]
    places += [(10 + rng.random() / 5, lon) for lon in (179.97, -179.98, 180.0, -180.0)]
    places += [(89.97, lon) for lon in (0, 90, 180, -90)] + [(90.0, 5.0), (-90.0, 5.0), (-89.99, 100.0)]
    flying = [(f"ac{i:04d}", lat, lon, rng.choice([1000.0, 1200.0, 1500.0])) for i, (lat, lon) in enumerate(places)]
    other = [vector("zz0001", 46.5, 6.5), vector("zz0002", 46.5, 6.5, on_ground=True), vector("zz0003", 46.5, 6.5, altitude=None),
             vector("zz0004", 95.0, 6.5), vector(None, 46.5, 6.5), vector("ZZ0001", 0.0, 0.0)]
    body = json.dumps({"time": 1, "states": [vector(*f) for f in flying] + other})
    found = encounters.close_encounters(positions.decode_state_vectors(envelopes(spark, [body, body]), with_ingested_at=True)).collect()
    want = {(a[0], b[0]): great_circle(a[1:3], b[1:3]) for a, b in itertools.combinations(flying, 2)
            if great_circle(a[1:3], b[1:3]) <= 9.26 and abs(a[3] - b[3]) <= 300}
    for response in (0, 1):
        got = {(r["icao24_a"], r["icao24_b"]): r["distance_km"] for r in found if r["response_id"] == response}
        assert got == pytest.approx(want)
    assert len(found) == 2 * len(want) and len(want) > 20


def expected_changes(snapshots):
    last, events = {}, set()
    for i, states in enumerate(snapshots):
        seen = {v[0].lower(): v[8] for v in states if v[0] and v[8] is not None}
        for code, on_ground in seen.items():
            if code in last and last[code][0] != on_ground:
                events.add((code, i, "landing" if on_ground else "takeoff", START + dt.timedelta(seconds=10 * last[code][1])))
            last[code] = on_ground, i
    return events


def test_days_outside_the_calendar_are_added_once(spark):
    wh = Warehouse(spark, run_folder(spark, "calendar-test"))
    loads.create_warehouse(wh, ["dim_date"])
    old = envelopes(spark, ["{}", "{}"]).withColumn("ingested_at", F.lit("2025-12-30 08:15:00").cast("timestamp_ntz"))
    for _ in range(2):
        calendar = loads.extend_calendar(wh, old.unionByName(envelopes(spark, ["{}"])))
    assert calendar.count() == 1826 + 1
    day = calendar.where("date_key = 20251230").first()
    assert (day["week"], day["weekday_name"], day["hour"], day["minute"]) == (1, "Tuesday", 8, 15)
    assert calendar.where("date_key = 20260301 and week is null").count() == 1


def test_kafka_ids_rise_with_arrival_across_partitions(spark):
    records = [(0, 5_000_000, 3), (1, 2, 1), (1, 3, 1), (0, 5_000_001, 9), (2, 0, 2)]  # partition, offset, second
    df = spark.createDataFrame(records, "partition int, offset long, second int").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1_800_000_000) + F.col("second")))
    ordered = df.select("partition", "offset", kafka_arrival_id().alias("id")).orderBy("id").collect()
    assert [(r[0], r[1]) for r in ordered] == [(1, 2), (1, 3), (2, 0), (0, 5_000_000), (0, 5_000_001)]
