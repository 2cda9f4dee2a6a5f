"""Reusable DataFrame operators: keys, deduplication, lookups, insert-if-absent, segments, as-of joins."""

from flightmart.operators.asof import asof_latest
from flightmart.operators.dedup import first_per_key
from flightmart.operators.keys import max_key, with_dense_keys
from flightmart.operators.lookups import lookup_key
from flightmart.operators.merge import insert_if_absent, new_members
from flightmart.operators.segments import gap_segments

__all__ = [
    "asof_latest", "first_per_key", "gap_segments",
    "insert_if_absent", "lookup_key", "max_key", "new_members", "with_dense_keys",
]
