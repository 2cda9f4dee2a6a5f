"""As-of join with a bounded lookback, as an equi-join on time buckets.

For each left row, find the right row of the same key with the greatest time
at or before the left time and no older than ``max_age``. Buckets are
``max_age`` wide, so every candidate lies in the left row's bucket or the one
before: each left row is paired with two bucket keys, joined on
(key, bucket), filtered to the window, and reduced to the best match with a
grouped aggregate. Nothing is cross-joined, and the work per left row is
bounded by the right rows of two buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.calendar import epoch_micros


def _bucket(ts, width_seconds: int):
    """Bucket number of a zoneless time; uniform width, independent of the session time zone."""
    return F.floor(epoch_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def asof_latest(left: DataFrame, left_id: str, left_key: str, left_time: str,
                right: DataFrame, right_id: str, right_key: str, right_time: str,
                max_age_seconds: int) -> DataFrame:
    """``left_id``, ``right_id`` and ``right_time`` of the best match per left row (NULLs when none).

    Ties on ``right_time`` go to the smaller ``right_id``.
    """
    lt = left.select(F.col(left_id).alias("_l_id"), F.col(left_key).alias("_k"),
                     F.col(left_time).alias("_l_t"))
    lt = lt.withColumn("_b", F.explode(F.array(_bucket(F.col("_l_t"), max_age_seconds),
                                               _bucket(F.col("_l_t"), max_age_seconds) - 1)))
    rt = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
          .select(F.col(right_key).alias("_k"), F.col(right_id).alias("_r_id"),
                  F.col(right_time).alias("_r_t"))
          .withColumn("_b", _bucket(F.col("_r_t"), max_age_seconds)))
    window = F.expr(f"INTERVAL {int(max_age_seconds)} SECONDS")
    pairs = (lt.where(F.col("_l_t").isNotNull()).join(rt, ["_k", "_b"])
             .where((F.col("_r_t") <= F.col("_l_t")) & (F.col("_r_t") >= F.col("_l_t") - window)))
    best = pairs.groupBy("_l_id").agg(F.max(F.struct(F.col("_r_t"), (-F.col("_r_id")).alias("_neg")))
                                      .alias("_best"))
    matched = best.select("_l_id", (-F.col("_best._neg")).alias(right_id),
                          F.col("_best._r_t").alias(right_time))
    ids = left.select(F.col(left_id).alias("_l_id")).distinct()
    return ids.join(matched, "_l_id", "left").withColumnRenamed("_l_id", left_id)
