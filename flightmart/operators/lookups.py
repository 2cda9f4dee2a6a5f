"""Dimension lookups.

No join is forced: Spark broadcasts a dimension whose measured size allows it
and otherwise shuffles, splitting keys that hold too many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(facts: DataFrame, code: Column, dim: DataFrame, dim_code: str, dim_key: str,
               as_name: str) -> DataFrame:
    """Left-join ``dim_key`` of the dimension row whose ``dim_code`` equals ``code``.

    Unmatched rows and NULL codes keep a NULL key; the row count is unchanged
    as long as ``dim_code`` is unique in the dimension.
    """
    side = dim.select(F.col(dim_code).alias(f"_fm_code_{as_name}"), F.col(dim_key).alias(as_name))
    return facts.join(side, code == F.col(f"_fm_code_{as_name}"), "left").drop(f"_fm_code_{as_name}")
