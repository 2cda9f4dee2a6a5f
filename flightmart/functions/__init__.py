"""Column expressions: code normalisation, time parsing, calendar parts and unit conversions.

Every function here returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none is a Python UDF.
"""

from flightmart.functions.calendar import (
    date_key, epoch_micros, epoch_seconds_to_ntz, hour_start, instant_to_ntz, iso_week, is_weekend,
    iso_weekday, month_name, utc_instant, utc_now, wall_clock, week_start, weekday_name,
)
from flightmart.functions.codes import blank_to_null, clean_callsign, normalize_iata, normalize_icao24
from flightmart.functions.units import (
    CO2_KG_PER_KM_PASSENGER, DEFAULT_DISTANCE_KM, KMH_PER_KNOT, estimate_co2, knots_to_kmh,
    metres_to_km, round_half_away, round_half_even_2,
)

__all__ = [
    "CO2_KG_PER_KM_PASSENGER", "DEFAULT_DISTANCE_KM", "KMH_PER_KNOT", "blank_to_null",
    "clean_callsign", "date_key", "epoch_micros", "epoch_seconds_to_ntz", "estimate_co2", "hour_start",
    "instant_to_ntz", "is_weekend", "iso_week", "iso_weekday", "knots_to_kmh", "metres_to_km", "month_name",
    "normalize_iata", "normalize_icao24", "round_half_away", "round_half_even_2", "utc_instant", "utc_now", "wall_clock",
    "week_start", "weekday_name",
]
