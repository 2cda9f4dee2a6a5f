"""Streaming consumers: equal to the batch loads, replay-safe, and restartable from their checkpoints."""

import json
from collections import Counter

from pyspark.sql import functions as F

from flightmart.plans import loads, positions, weather
from flightmart.sources import read_envelopes

WEATHER_COLS = ["airport_icao", "observation_time", "temperature", "pressure", "wind_speed", "wind_direction",
                "visibility", "metar"]
FACT_COLS = ["aircraft_key", "date_key", "snapshot_time", "latitude", "longitude", "altitude", "velocity",
             "on_ground"]


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def hadoop_delete(spark, path):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def last_commit(spark, checkpoint):
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return max(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())


def test_fan_out_consumers_each_see_every_message(spark, sf):
    from flightmart import runs
    out = {r.consumer: r for r in runs.stream_fan_out(spark, sf).collect()}
    decoded = positions.decode_state_vectors(read_envelopes(spark, sf, "states"))
    assert out["live_flights"].state_vectors == decoded.count()
    assert out["fact_flights"].rows_written == decoded.where(F.col("icao24").isNotNull()).count()


def test_exported_documents_round_trip(spark, sf):
    docs = positions.snapshot_documents(read_envelopes(spark, sf, "states"))
    exported = positions.documents_as_json(docs)
    by_time = {r.snapshot_time: r for r in docs.collect()}
    for r in exported.collect():
        doc = json.loads(r.doc)
        original = by_time[r.snapshot_time]
        assert doc["snapshot_time"] == original.snapshot_time.strftime("%Y-%m-%dT%H:%M:%S")
        assert doc["flights_count"] == original.flights_count == len(doc["states"])
        for parsed, state in zip(doc["states"], original.states):
            assert list(parsed) == ["icao24", "callsign", "longitude", "latitude", "baro_altitude", "velocity",
                                    "on_ground"]
            assert parsed == state.asDict()


def test_latest_weather_never_replaced_by_older_report(spark, sf):
    env = read_envelopes(spark, sf, "weather")
    scanned = weather.scan_metar_feed(env)
    current = spark.createDataFrame([], "station string, observation_time timestamp_ntz, response_id bigint, "
                                        "temperature double, wind_speed double, visibility double, metar string")
    top = env.agg(F.max("response_id")).first()[0]
    step1 = loads.latest_weather_per_station(current, scanned.where(F.col("response_id") > top // 2))
    step2 = loads.latest_weather_per_station(step1, scanned.where(F.col("response_id") <= top // 2))
    once = loads.latest_weather_per_station(current, scanned)
    cols = ["station", "observation_time", "response_id", "metar"]
    assert rows(step2, cols) == rows(once, cols)
