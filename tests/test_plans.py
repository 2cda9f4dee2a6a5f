"""Physical plans: pushdown and pruning reach the scan, lookups broadcast, no Python UDFs, no global windows."""

import re

import pytest

from flightmart import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_schedule_lookups_are_broadcast_hash_joins(spark, sf):
    text = plan(catalog.lookup_fact_keys(spark, sf))
    assert text.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in text


def test_fact_report_pushes_filters_and_prunes_columns(spark, sf):
    df = catalog.delay_by_departure_airport_day(spark, sf)
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNull(snapshot_time)" in text
    schema = re.search(r"ReadSchema: (struct<[^\n]*snapshot_time[^\n]*>)", text).group(1)
    assert "latitude" not in schema and "flight_number" not in schema


@pytest.mark.parametrize("name", [
    "stage_flights_rows", "decode_state_vectors", "scan_metar_feed", "aircraft_track_segments",
    "check_foreign_keys", "latest_flight_status", "approx_delay_quantiles", "route_summary",
])
def test_no_python_udf_in_plans(spark, sf, name):
    if name == "stage_flights_rows":
        from flightmart.plans import flights
        from flightmart.sources import read_envelopes
        df = flights.staging_rows(flights.flatten_flights(read_envelopes(spark, sf, "flights"), True))
    else:
        df = getattr(catalog, name)(spark, sf)
    text = plan(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_track_segments_never_window_over_all_rows(spark, sf):
    text = optimized(catalog.aircraft_track_segments(spark, sf))
    for spec in re.findall(r"Window \[[^\n]*", text):
        assert "aircraft_key" in spec, spec


def test_dedup_uses_partial_aggregation(spark, sf):
    from flightmart.plans import flights
    from flightmart.sources import read_envelopes
    text = plan(flights.staging_rows(flights.flatten_flights(read_envelopes(spark, sf, "flights"), True)))
    assert "partial_min" in text
