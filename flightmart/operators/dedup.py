"""Keeping one row per key, deterministically and without a per-key sort.

``dropDuplicates`` keeps an arbitrary row. Here the survivor is the row with
the smallest ordering value, found with ``min(struct(order..., row...))``: an
ordinary aggregate with map-side partial aggregation, so a key holding a third
of all rows is combined in every map task before the shuffle instead of being
sorted in one task. NULL key parts are grouped together, as in SQL GROUP BY.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` must identify rows uniquely within a key for the result to be
    repeatable. ``count_as`` adds the group size under that name.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_fm_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_fm_best.{c}").alias(c) for c in list(order) + rest]
    if count_as:
        cols.append(F.col(count_as))
    return grouped.select(*cols).select(*df.columns, *([count_as] if count_as else []))
