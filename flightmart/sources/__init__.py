"""Reading landed feeds and warehouse tables, and writing warehouse tables."""

from flightmart.sources.feeds import (
    FEEDS, parse_flight_bodies, parse_metar_bodies, parse_state_bodies, read_envelopes,
    read_table, spread, stream_envelopes, table_path,
)
from flightmart.sources.warehouse import Warehouse

__all__ = [
    "FEEDS", "Warehouse", "parse_flight_bodies", "parse_metar_bodies", "parse_state_bodies",
    "read_envelopes", "read_table", "spread", "stream_envelopes", "table_path",
]
