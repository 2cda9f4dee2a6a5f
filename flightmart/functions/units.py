"""Unit conversions, rounding rules and the CO2 estimate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per hour in one knot.
KMH_PER_KNOT = 1.852
# CO2 estimate: kilograms per kilometre and passenger, and the distance every
# schedule fact is estimated with (no route distance is known).
CO2_KG_PER_KM_PASSENGER = 0.15
DEFAULT_DISTANCE_KM = 400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_2(c: Column | str) -> Column:
    """Two decimals the way a float64 frame library rounds: scale by 100, round half to even, scale back.

    ``rint`` works on the binary double exactly like that, so 0.125 gives 0.12
    and 0.545 gives 0.55 (0.545 * 100 is 54.50000000000001).
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def round_half_away(c: Column | str) -> Column:
    """Nearest integer, halves away from zero (as a numeric-to-integer cast in SQL databases)."""
    return F.round(_col(c).try_cast("double"), 0).try_cast("int")


def knots_to_kmh(c: Column | str) -> Column:
    """Knots to km/h, two decimals, as a double."""
    return round_half_even_2(_col(c) * F.lit(KMH_PER_KNOT))


def metres_to_km(c: Column | str) -> Column:
    """Metres to km, two decimals, as a double."""
    return round_half_even_2(_col(c) / F.lit(1000.0))


def estimate_co2(distance_km: Column | str | float = DEFAULT_DISTANCE_KM) -> Column:
    """CO2 in kg for a distance: 0.15 kg per km and passenger, as decimal(10,2)."""
    distance = F.lit(distance_km) if isinstance(distance_km, (int, float)) else _col(distance_km)
    return (distance.cast("decimal(12,4)") * F.lit(CO2_KG_PER_KM_PASSENGER).cast("decimal(4,2)")) \
        .cast("decimal(10,2)")
