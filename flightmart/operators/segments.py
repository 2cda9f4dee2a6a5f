"""Gap-based segmentation (sessionisation) that stays parallel for hot entities.

A segment of an entity's events starts at its first event and wherever the gap
to the previous event exceeds ``gap_seconds``; equal times share a segment.
A window over each entity's whole history would put an entity holding a third
of all rows into one task. Instead:

1. repeated (entity, time) pairs are pre-aggregated into counts;
2. times are split into day buckets, and each (entity, day) is cut into pieces
   at its own gaps;
3. an entity's pieces, at most a day divided by the gap for each day, are joined
   up where one continues the last piece of an earlier day, and numbered.

The events are scanned once; what is sorted by entity alone are only the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def gap_segments(df: DataFrame, entity: str, time: str, gap_seconds: int) -> DataFrame:
    """One row per segment: ``entity``, ``seq`` (1, 2, ...), ``started``, ``ended``, ``n_events``."""
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")

    def starts(previous: Column, window: WindowSpec) -> Column:
        before = F.lag(previous).over(window)
        return (before.isNull() | (F.col(time) > before + gap)).cast("int")

    in_day = Window.partitionBy(entity, "_day").orderBy(time)
    pieces = (df.where(F.col(entity).isNotNull() & F.col(time).isNotNull())
              .groupBy(entity, time).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_day", F.to_date(F.col(time)))
              .withColumn("_start", starts(F.col(time), in_day))
              .withColumn("_piece", F.sum("_start").over(in_day))
              .groupBy(entity, "_day", "_piece")
              .agg(F.min(time).alias(time), F.max(time).alias("_ended"), F.sum("_n").alias("_n")))

    by_entity = Window.partitionBy(entity).orderBy(time)
    return (pieces.withColumn("_start", starts(F.col("_ended"), by_entity))
            .withColumn("seq", F.sum("_start").over(by_entity).cast("int"))
            .groupBy(entity, "seq")
            .agg(F.min(time).alias("started"), F.max("_ended").alias("ended"),
                 F.sum("_n").cast("bigint").alias("n_events")))
