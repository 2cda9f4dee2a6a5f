"""Surrogate keys: dense, unique integers above the current maximum.

Numbering with one global ``row_number()`` would pull every row into one
task. Instead the rows are tagged with ``monotonically_increasing_id()``
(partition index in the upper bits, position in the partition in the lower
33), checkpointed so the tags survive recomputation and lost executors, and
each partition gets the count of all rows before it as its offset. The offset
table has one row per input partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.session import checkpoint_root

_ROW = "_fm_row"
_PART = "_fm_part"
_LOW_BITS = (1 << 33) - 1


def max_key(df: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (one scalar to the Spark driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def with_dense_keys(df: DataFrame, key: str, after: int = 0, key_type: str = "bigint") -> DataFrame:
    """Add ``key`` numbered ``after + 1`` .. ``after + n`` in no particular order.

    The result is checkpointed, so the keys are stable for every later use.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.withColumn(_ROW, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col(_ROW), 33)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_fm_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_fm_n").over(before), F.lit(0)).alias("_fm_off"))
    keyed = tagged.join(F.broadcast(offsets), part == F.col(_PART))
    value: Column = (F.lit(after) + F.col("_fm_off") + F.col(_ROW).bitwiseAND(F.lit(_LOW_BITS)) + 1)
    return keyed.withColumn(key, value.cast(key_type)).drop(_ROW, _PART, "_fm_off")
