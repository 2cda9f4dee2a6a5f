"""Schedule facts: staged flights with airport and airline keys and the CO2 estimate.

The three lookups are left joins on codes against dimensions of bounded size,
broadcast where their size allows it, so the staged rows are never shuffled for
them. The airport dimension is used twice, in the departure and arrival roles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import estimate_co2, normalize_iata
from flightmart.operators import lookup_key

FACT_COLUMNS = ["flight_key", "flight_number", "flight_status", "departure_airport_key",
                "arrival_airport_key", "airline_key", "scheduled_departure", "actual_departure",
                "departure_delay_min", "estimated_co2_kg"]


def lookup_fact_keys(stg: DataFrame, dim_airports: DataFrame, dim_airlines: DataFrame) -> DataFrame:
    """Staged rows with ``departure_airport_key``, ``arrival_airport_key`` and ``airline_key``."""
    out = lookup_key(stg, normalize_iata("departure_iata"), dim_airports, "iata_code", "airport_key",
                     "departure_airport_key")
    out = lookup_key(out, normalize_iata("arrival_iata"), dim_airports, "iata_code", "airport_key",
                     "arrival_airport_key")
    return lookup_key(out, normalize_iata("airline_iata"), dim_airlines, "iata_code", "airline_key",
                      "airline_key")


def schedule_facts(stg: DataFrame, dim_airports: DataFrame, dim_airlines: DataFrame) -> DataFrame:
    """One schedule fact per staged row (repeats included), without ``flight_key``; keeps ``id``."""
    keyed = lookup_fact_keys(stg, dim_airports, dim_airlines)
    return keyed.select(
        "id", "flight_number", F.col("status").alias("flight_status"), "departure_airport_key",
        "arrival_airport_key", "airline_key", "scheduled_departure", "actual_departure",
        F.col("departure_delay").alias("departure_delay_min"), estimate_co2().alias("estimated_co2_kg"))


# Reference SQL (DuckDB): the three key lookups of every staged row.
LOOKUP_FACT_KEYS_SQL = """
SELECT s.id, d.airport_key AS departure_airport_key, a.airport_key AS arrival_airport_key,
       l.airline_key
FROM stg_flights s
LEFT JOIN dim_airports d ON d.iata_code = upper(s.departure_iata)
LEFT JOIN dim_airports a ON a.iata_code = upper(s.arrival_iata)
LEFT JOIN dim_airlines l ON l.iata_code = upper(s.airline_iata)
"""

# Reference SQL (DuckDB): schedule facts of every staged row, without flight keys.
SCHEDULE_FACTS_SQL = """
SELECT s.flight_number, s.status AS flight_status, d.airport_key AS departure_airport_key,
       a.airport_key AS arrival_airport_key, l.airline_key, s.scheduled_departure, s.actual_departure,
       s.departure_delay AS departure_delay_min, CAST(60.00 AS DECIMAL(10,2)) AS estimated_co2_kg
FROM stg_flights s
LEFT JOIN dim_airports d ON d.iata_code = upper(s.departure_iata)
LEFT JOIN dim_airports a ON a.iata_code = upper(s.arrival_iata)
LEFT JOIN dim_airlines l ON l.iata_code = upper(s.airline_iata)
"""
