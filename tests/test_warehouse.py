"""The warehouse table store: atomic segments, superseding retries, versions, seeds."""

from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.session import run_folder
from flightmart.sources import Warehouse


def rows(spark, ids):
    return spark.createDataFrame([(i, f"X{i}") for i in ids], "airline_key int, iata_code string")


def test_retried_segment_supersedes_earlier_attempt(spark):
    wh = Warehouse(spark, run_folder(spark, "test") + "/wh")
    wh.append("dim_airlines", rows(spark, [1, 2]), "batch-1")
    wh.append("dim_airlines", rows(spark, [3]), "batch-2")
    wh.append("dim_airlines", rows(spark, [1, 2, 9]), "batch-1")
    assert sorted(r.airline_key for r in wh.read("dim_airlines").collect()) == [1, 2, 3, 9]
    assert sorted(r.airline_key for r in wh.read("dim_airlines", exclude=("batch-1",)).collect()) == [3]
    assert wh.segments("dim_airlines") == ["batch-1", "batch-2"]


def test_unfinished_attempt_is_invisible(spark):
    wh = Warehouse(spark, run_folder(spark, "test") + "/wh")
    wh.append("dim_airlines", rows(spark, [1]), "done")
    conf = spark._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        wh.append("dim_airlines", rows(spark, [5]), "crashed")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert [r.airline_key for r in wh.read("dim_airlines").collect()] == [1]
    assert not wh.segment_complete("dim_airlines", "crashed")


def test_replace_switches_version_and_keeps_the_old_one(spark):
    root = run_folder(spark, "test") + "/wh"
    wh = Warehouse(spark, root)
    wh.append("dim_airlines", rows(spark, [1, 2]), "s")
    v = wh.replace("dim_airlines", wh.read("dim_airlines").where(F.col("airline_key") > 1))
    assert v == 1 and [r.airline_key for r in wh.read("dim_airlines").collect()] == [2]
    wh.append("dim_airlines", rows(spark, [7]), "s")
    assert sorted(r.airline_key for r in wh.read("dim_airlines").collect()) == [2, 7]
    assert spark.read.parquet(f"{root}/dim_airlines/v=0/append/s/*").count() == 2


def test_seed_is_read_but_never_written(spark, sf):
    wh = Warehouse(spark, run_folder(spark, "test") + "/wh", seed=sf)
    n = wh.read("dim_airlines").count()
    wh.append("dim_airlines", rows(spark, [100000]), "new")
    assert wh.read("dim_airlines").count() == n + 1
    assert spark.read.parquet(f"{sf}/dim_airlines.parquet").count() == n


def test_conform_fills_missing_columns_with_typed_nulls(spark):
    wh = Warehouse(spark, run_folder(spark, "test") + "/wh")
    out = wh.conform("fact_flights", spark.createDataFrame([(1,)], "flight_key bigint"))
    assert out.schema == schemas.TABLES["fact_flights"]
