"""Insert-if-absent: new dimension members never change existing ones.

The set-based form of ``INSERT ... ON CONFLICT (key) DO NOTHING``: keep the
first candidate per key, drop keys the target already holds (left anti join),
and number the rest above the target's largest key. A candidate with a NULL
key part never conflicts and is always inserted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.dedup import first_per_key
from flightmart.operators.keys import max_key, with_dense_keys


def new_members(candidates: DataFrame, target: DataFrame, keys: Sequence[str],
                order: Sequence[str]) -> DataFrame:
    """Candidates whose key is absent from ``target``, first per key by ``order``.

    Candidates with a NULL key part all pass through unchanged.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    keyed = candidates.where(~has_null)
    unkeyed = candidates.where(has_null)
    first = first_per_key(keyed, keys, order)
    fresh = first.join(target.select(*keys), list(keys), "left_anti")
    return fresh.unionByName(unkeyed)


def insert_if_absent(candidates: DataFrame, target: DataFrame, keys: Sequence[str],
                     order: Sequence[str], surrogate: str, key_type: str = "int") -> DataFrame:
    """New members of ``target`` with surrogate keys above its maximum (checkpointed)."""
    fresh = new_members(candidates, target, keys, order)
    return with_dense_keys(fresh, surrogate, max_key(target, surrogate), key_type)
