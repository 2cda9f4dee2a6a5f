"""Approximate reports against exact answers: distinct aircraft within 5%, quantile ranks within 1% of n."""

import math
import os

import pytest
from pyspark.sql import functions as F

from flightmart import catalog
from flightmart.plans import positions, reports
from flightmart.sources import read_envelopes, read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_aircraft_estimate_within_five_percent(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    approx = {r.day: r.approx_aircraft for r in catalog.approx_distinct_aircraft_per_day(spark, folder).collect()}
    decoded = positions.decode_state_vectors(read_envelopes(spark, folder, "states"), with_ingested_at=True)
    exact = {r.day: r.n for r in decoded.where(F.col("icao24").isNotNull())
             .groupBy(F.to_date("ingested_at").alias("day"))
             .agg(F.countDistinct(F.lower("icao24")).alias("n")).collect()}
    assert approx.keys() == exact.keys() and exact
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delay_quantiles_are_present_values_near_the_exact_rank(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.iata_code: r for r in catalog.approx_delay_quantiles(spark, folder).collect()}
    fact = reports.schedule_rows(read_table(spark, folder, "fact_flights")).where(
        F.col("departure_delay_min").isNotNull())
    airports = read_table(spark, folder, "dim_airports").select(
        F.col("airport_key").alias("departure_airport_key"), "iata_code")
    groups = {}
    for r in fact.join(airports, "departure_airport_key").select("iata_code", "departure_delay_min").collect():
        groups.setdefault(r.iata_code, []).append(r.departure_delay_min)
    assert got.keys() == groups.keys()
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert got[code].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[code], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (code, name, value)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (code, name, value, target)
