"""Pairing each row with the next one of its group, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, group: str, day: str, order: list[str], carry: list[str], name: str = "next") -> DataFrame:
    """Add a struct ``name`` with the ``carry`` columns of the next row of the same group, null after its last row.

    Windows run per group and day, so a group with a large share of all rows is
    spread over its days. The row after a day's last one is the first of the
    next day that has any, found in a table with one row per group and day.
    ``order`` must tell a group's rows apart and agree with the order of days.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    within = rows.withColumn(name, F.lead(payload).over(Window.partitionBy(group, day).orderBy(*order)))
    days = rows.groupBy(group, day).agg(F.min_by(payload, F.struct(*[F.col(c) for c in order])).alias("_first"))
    following = days.select(F.col(group).alias("_group"), F.col(day).alias("_day"),
                            F.lead("_first").over(Window.partitionBy(group).orderBy(day)).alias("_following"))
    joined = within.join(following, (F.col(group) == F.col("_group")) & (F.col(day) == F.col("_day")), "left")
    return joined.withColumn(name, F.coalesce(name, "_following")).drop("_group", "_day", "_following")
