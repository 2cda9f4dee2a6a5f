"""Normalisation of airport, airline and airframe codes and of callsigns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace; Spark's trim removes only spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; everything else, whitespace included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def normalize_iata(c: Column | str, empty_as_null: bool = False) -> Column:
    """Upper-case an airport or airline code (Unicode rules), never trimming.

    At extraction time the feed's '' means "no code", so ``empty_as_null``
    turns it into NULL; later stages keep '' as it is.
    """
    value = blank_to_null(c) if empty_as_null else _col(c)
    return F.upper(value)


def normalize_icao24(c: Column | str) -> Column:
    """Lower-case an airframe (ICAO 24-bit) code, never trimming."""
    return F.lower(_col(c))


def clean_callsign(c: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from a callsign.

    NULL and '' give NULL; an all-blank callsign gives '' because the
    emptiness test comes before the strip.
    """
    value = _col(c)
    return F.when(value.isNull() | (value == ""), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(value, _EDGE_SPACE, ""))
