"""Keeping loaded tables right: merges in any order, filled gaps, reconciled facts, predictions without delays."""

import pytest
from pyspark.sql import functions as F

from flightmart.operators.successors import with_next
from flightmart.plans import enrichment, loads, quality, reports
from flightmart.plans.delay_model import predict_departure_delay
from flightmart.session import run_folder
from flightmart.sources import Warehouse, read_envelopes


@pytest.fixture
def wh(spark, sf):
    return Warehouse(spark, run_folder(spark, "upkeep"), seed=sf)


def test_flights_merged_out_of_order_are_all_kept(wh):
    stg = wh.read("stg_flights")
    middle = stg.agg(F.max("id")).first()[0] // 2
    loads.merge_current_flights(wh, stg.where(F.col("id") > middle))
    merged = loads.merge_current_flights(wh, stg.where(F.col("id") <= middle + 50))
    columns = reports.CURRENT_FLIGHT_COLUMNS
    want = {tuple(r) for r in reports.latest_flight_status(stg).select(*columns).collect()}
    assert {tuple(r) for r in merged.select(*columns).collect()} == want


def test_enriching_fills_gaps_only_and_keeps_keys(spark, sf, wh):
    before = {r["airport_key"]: r for r in wh.read("dim_airports").collect()}
    filled = {(r["member_key"], r["attribute"]): r["value"] for r in
              enrichment.enrich_dimensions(wh, read_envelopes(spark, sf, "flights")).where("dimension = 'airports'").collect()}
    after = {r["airport_key"]: r for r in wh.read("dim_airports").collect()}
    assert filled and after.keys() == before.keys()
    for key, row in before.items():
        for column, value in row.asDict().items():
            assert after[key][column] == filled.get((key, column), value)
    assert enrichment.enrich_dimensions(wh, read_envelopes(spark, sf, "flights")).isEmpty()


def test_a_correct_fact_load_reconciles_and_a_lost_fact_shows(wh):
    stg = wh.read("stg_flights")
    facts = loads.load_schedule_facts(wh, incremental=False).withColumn("snapshot_time", F.lit(None).cast("timestamp_ntz"))
    assert quality.reconcile_schedule_facts(stg, facts).isEmpty()
    lost = facts.agg(F.min("flight_key")).first()[0]
    off = quality.reconcile_schedule_facts(stg, facts.where(F.col("flight_key") != lost)).collect()
    assert len(off) == 1 and off[0]["n_staged"] == off[0]["n_facts"] + 1


def test_predictions_without_any_delay_are_null(spark, sf):
    wh = Warehouse(spark, run_folder(spark, "no-delays"), seed=sf)
    wh.replace("fact_flights", wh.read("fact_flights").limit(200).withColumn("departure_delay_min", F.lit(None).cast("int")))
    scheduled = reports.schedule_rows(wh.read("fact_flights")).count()
    rows = predict_departure_delay(wh, f"{run_folder(spark, 'models')}").collect()
    assert len(rows) == scheduled > 0
    assert all(r["predicted_delay_min"] is None and r["prediction_probability"] is None for r in rows)


def test_the_next_row_is_found_across_days(spark):
    rows = [("a", 1, 1), ("a", 1, 2), ("a", 4, 3), ("b", 2, 4), ("a", 9, 5), (None, 1, 6), (None, 2, 7)]
    df = spark.createDataFrame(rows, "g string, day int, id int")
    found = {r["id"]: r["next"] and r["next"]["id"] for r in with_next(df, "g", "day", ["id"], ["id"]).where("g is not null").collect()}
    assert found == {1: 2, 2: 3, 3: 5, 4: None, 5: None}
