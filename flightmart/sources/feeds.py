"""Landed feed envelopes and their JSON bodies.

A landed payload is one row: ``response_id`` (arrival order), ``ingested_at``
(arrival time), ``http_status`` and ``body`` (the payload text). The same rows
can come from a folder of Parquet or JSON-lines files, as a batch or as a file
stream, or from a Kafka topic, whose offset and timestamp stand in for the id
and the arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.functions.calendar import instant_to_ntz

# feed name -> (landed table name, envelope schema, topic)
FEEDS = {
    "flights": ("flight_responses", schemas.FLIGHT_ENVELOPE, "aviation-flights"),
    "states": ("state_snapshots", schemas.ENVELOPE, "opensky-raw"),
    "weather": ("metar_messages", schemas.ENVELOPE, "weather-raw"),
}


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet`` (file or folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one stored table; ``columns`` prunes the scan to what the caller needs."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, max_splits: int = 32) -> DataFrame:
    """Round-robin a small landing over the cluster when it has fewer partitions than cores.

    Landed payloads are few, large rows (a whole API response each), and a
    file's row group cannot be split, so a small landing can arrive as one
    partition and parse in one task. A landing of more than ``max_splits`` file
    splits stays as it is, however many cores there are: its payloads would
    cost more to move than to parse where they are.
    """
    cores, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    return df.repartition(cores) if splits < cores and splits <= max_splits else df


def read_envelopes(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Landed envelopes of a feed as a batch DataFrame, spread over the cores before parsing."""
    table, schema, _ = FEEDS[feed]
    return spread(spark.read.schema(schema).parquet(table_path(folder, table)))


def kafka_arrival_id() -> Column:
    """An id for a Kafka record that is unique in its topic and rises with its arrival time.

    Milliseconds since 2020 come first, then the partition (up to 4,096), then
    the last 11 bits of the offset, which tell a partition's records of one
    millisecond apart.
    """
    millis = F.unix_millis("timestamp") - 1_577_836_800_000
    return F.shiftleft(millis, 23) + F.shiftleft(F.col("partition").cast("bigint"), 11) + F.col("offset") % 2048


def stream_envelopes(spark: SparkSession, feed: str, folder: str | None = None, *,
                     file_glob: str | None = None, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None,
                     kafka: dict[str, str] | None = None,
                     starting_offsets: str = "earliest") -> DataFrame:
    """Landed envelopes of a feed as a streaming DataFrame with an explicit schema.

    With ``kafka`` (options such as ``kafka.bootstrap.servers``) the feed's
    topic is read from ``starting_offsets``; otherwise new files in ``folder``
    (optionally those matching ``file_glob``) are picked up in arrival order.
    """
    table, schema, topic = FEEDS[feed]
    if kafka is not None:
        raw = (spark.readStream.format("kafka").option("subscribe", topic)
               .option("startingOffsets", starting_offsets).options(**kafka).load())
        cols = [kafka_arrival_id().alias("response_id"),
                instant_to_ntz(F.col("timestamp")).alias("ingested_at"),
                F.lit(200).alias("http_status")]
        if feed == "flights":
            cols.append(F.lit(None).cast("string").alias("arr_iata"))
        return raw.select(*cols, F.col("value").cast("string").alias("body"))
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob or f"{table}*")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(folder)


# JSON as its standard has it: Spark's reader would also take single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object, whatever its fields hold; never null.

    Read as the only element of an array, a text with anything after the object fails.
    """
    read = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<_none:string>>", STRICT_JSON)
    closed = F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
    return F.coalesce(closed & (F.size(read) == 1) & F.get(read, 0).isNotNull(), F.lit(False))


def _parse(df: DataFrame, schema) -> DataFrame:
    """Add ``j`` (the parsed body) and ``parsed`` (the body is a JSON object).

    A field of the wrong type is null in ``j``; the rest of its body stays.

    A frame that already carries both columns is returned as it is, so a load
    can parse once, persist, and hand the same frame to several steps.
    """
    if "j" in df.columns and "parsed" in df.columns:
        return df
    j = F.from_json("body", schema, STRICT_JSON | {"columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN, "mode": "PERMISSIVE"})
    return df.withColumns({"j": j, "parsed": is_json_object(F.col("body"))})


def parse_flight_bodies(envelopes: DataFrame) -> DataFrame:
    """Envelopes plus the parsed flight body ``j`` and the ``parsed`` flag."""
    return _parse(envelopes, schemas.FLIGHT_BODY)


def parse_state_bodies(envelopes: DataFrame) -> DataFrame:
    """Envelopes plus the parsed state snapshot body ``j`` and the ``parsed`` flag."""
    return _parse(envelopes, schemas.STATE_BODY)


def parse_metar_bodies(envelopes: DataFrame) -> DataFrame:
    """Envelopes plus the parsed METAR body ``j`` and the ``parsed`` flag."""
    return _parse(envelopes, schemas.METAR_BODY)
