"""flightmart: an aviation data warehouse built on Spark DataFrames, SQL and Structured Streaming.

Landed flight schedules, aircraft state vectors and METAR weather reports are
scanned, cleaned, deduplicated and loaded into a star schema (airports,
airlines, aircraft, weather and calendar dimensions around one fact table),
with stable surrogate keys, CO2 estimates, integrity checks and reports.
"""

__version__ = "0.1.0"
