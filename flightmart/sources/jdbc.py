"""Warehouse tables in a relational database, read and written through Spark's JDBC source.

Reads are split into ``num_partitions`` parallel range queries on a numeric
``partition_column`` (a surrogate key), so a large table never comes through
one connection. Writes are batched; a full refresh truncates instead of
dropping, so the table keeps its declared types and constraints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
              options: dict[str, str] | None = None) -> DataFrame:
    """A table (or a ``(SELECT ...) t`` subquery) read in parallel slices of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.options(**(options or {})).load()


def write_jdbc(df: DataFrame, url: str, table: str, *, replace: bool = False, batch_size: int = 10_000,
               options: dict[str, str] | None = None) -> None:
    """Append rows, or replace the table's rows (truncate, keep the table) when ``replace``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if replace:
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.options(**(options or {})).save()
