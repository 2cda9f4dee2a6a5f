"""Take-offs and landings in the live state feed: each aircraft's last state is kept from batch to batch."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flightmart.functions import epoch_micros, normalize_icao24
from flightmart.functions.calendar import micros_to_ntz
from flightmart.plans import positions
from flightmart.sources import Warehouse
from flightmart.streaming.jobs import segment_name, start_writer

EVENTS = "icao24 string, response_id long, event string, previous_seen long, seen long, latitude double, longitude double"


def ground_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The sightings of one aircraft that differ from the one before in being on the ground."""
    sightings = pd.concat(list(frames)).sort_values(["response_id", "pos"]).drop_duplicates("response_id", keep="last")
    grounded, seen = sightings["on_ground"].astype("boolean"), sightings["seen"].astype("Int64")
    before, before_seen = grounded.shift(), seen.shift()
    if state.exists:
        before.iloc[0], before_seen.iloc[0] = state.get
    state.update((bool(grounded.iloc[-1]), int(seen.iloc[-1])))
    changed = (before.notna() & (before != grounded)).fillna(False).to_numpy(dtype=bool)
    events = sightings[["icao24", "response_id", "seen", "latitude", "longitude"]].assign(
        event=["landing" if on else "takeoff" for on in grounded], previous_seen=before_seen)
    yield events[changed][["icao24", "response_id", "event", "previous_seen", "seen", "latitude", "longitude"]]


def takeoffs_landings(source: DataFrame) -> DataFrame:
    """Every take-off and landing in a stream of snapshots that arrive in the order of their response ids.

    Of several vectors of an aircraft in one snapshot the last in body order
    counts. The first sighting of an aircraft gives no event.
    """
    decoded = positions.decode_state_vectors(source, with_ingested_at=True)
    sightings = decoded.where(F.col("icao24").isNotNull() & F.col("on_ground").isNotNull()).select(
        normalize_icao24("icao24").alias("icao24"), "response_id", "pos", epoch_micros("ingested_at").alias("seen"), "on_ground", "latitude", "longitude")
    events = sightings.groupBy("icao24").applyInPandasWithState(
        ground_changes, EVENTS, "on_ground boolean, seen long", "append", GroupStateTimeout.NoTimeout)
    return events.select("icao24", "response_id", "event", micros_to_ntz("previous_seen").alias("previous_seen_at"),
                         micros_to_ntz("seen").alias("seen_at"), "latitude", "longitude")


def stream_takeoffs_landings(wh: Warehouse, source: DataFrame, checkpoint: str, trigger: str | None = None,
                             name: str = "takeoffs", table: str = "ground_changes") -> StreamingQuery:
    """Append each batch's take-offs and landings to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        wh.append(table, batch, segment_name(name, batch_id))

    return start_writer(takeoffs_landings(source), name, checkpoint, trigger).outputMode("append").foreachBatch(write).start()
