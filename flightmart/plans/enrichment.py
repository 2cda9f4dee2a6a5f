"""Filling gaps and placeholders of the dimensions with what the flight feed says about their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.functions import normalize_iata, normalize_icao24
from flightmart.plans.dimensions import UNKNOWN_AIRCRAFT, UNKNOWN_AIRPORT
from flightmart.sources import Warehouse
from flightmart.sources.feeds import STRICT_JSON, is_json_object

# dimension -> (table, key, code)
MEMBERS = {"airports": ("dim_airports", "airport_key", "iata_code"), "airlines": ("dim_airlines", "airline_key", "iata_code"),
           "aircraft": ("dim_aircraft", "aircraft_key", "icao24")}
# dimension -> attributes, each with the feed's field for it
ATTRIBUTES = {"airports": {"airport_name": "airport", "timezone": "timezone", "icao_code": "icao"}, "airlines": {"icao_code": "icao"},
              "aircraft": {"registration": "registration", "aircraft_type": "icao"}}
PLACEHOLDERS = [UNKNOWN_AIRPORT["airport_name"], UNKNOWN_AIRCRAFT["registration"]]


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


_AIRPORT = _text("iata", "airport", "timezone", "icao")
DETAILS = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("departure", _AIRPORT), T.StructField("arrival", _AIRPORT), T.StructField("airline", _text("iata", "icao")),
    T.StructField("aircraft", _text("icao24", "registration", "icao"))])))])


def described_members(responses: DataFrame) -> DataFrame:
    """How often good responses give each value: (dimension, code, attribute, value, n). Null and empty values are ignored."""
    good = responses.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
    flights = good.select(F.explode(F.from_json("body", DETAILS, STRICT_JSON)["data"]).alias("f"))
    codes = [("airports", "departure", normalize_iata(F.col("f.departure.iata"))), ("airports", "arrival", normalize_iata(F.col("f.arrival.iata"))),
             ("airlines", "airline", normalize_iata(F.col("f.airline.iata"))), ("aircraft", "aircraft", normalize_icao24(F.col("f.aircraft.icao24")))]
    told = F.array(*[F.struct(F.lit(dimension).alias("dimension"), code.alias("code"), F.lit(attribute).alias("attribute"),
                              F.col(f"f.{part}.{field}").alias("value"))
                     for dimension, part, code in codes for attribute, field in ATTRIBUTES[dimension].items()])
    return flights.select(F.inline(told)).where("code is not null and value <> ''").groupBy("dimension", "code", "attribute", "value").agg(
        F.count(F.lit(1)).alias("n"))


def missing_attributes(tables: dict[str, DataFrame]) -> DataFrame:
    """Attributes of dimension members that are null or hold a placeholder: (dimension, member_key, code, attribute)."""
    gaps = None
    for dimension, (table, key, code) in MEMBERS.items():
        lacking = [F.when(F.col(a).isNull() | F.col(a).isin(PLACEHOLDERS), F.lit(a)) for a in ATTRIBUTES[dimension]]
        part = tables[table].select(F.lit(dimension).alias("dimension"), F.col(key).alias("member_key"), F.col(code).alias("code"),
                                    F.explode(F.array_compact(F.array(*lacking))).alias("attribute"))
        gaps = part if gaps is None else gaps.unionByName(part)
    return gaps


def best_values(responses: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The value given most often for each missing attribute; ties go to the first in code-point order. No value, no row."""
    known = described_members(responses).join(missing_attributes(tables), ["dimension", "code", "attribute"])
    return known.groupBy("dimension", "member_key", "attribute").agg(F.min(F.struct((-F.col("n")).alias("less"), "value"))["value"].alias("value"))


def enrich_dimensions(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Fill the three dimensions in place, keys unchanged; returns a row for each attribute filled."""
    tables = {table: wh.read(table) for table, _, _ in MEMBERS.values()}
    filled = best_values(responses, tables).checkpoint(eager=True)
    for dimension, (table, key, _) in MEMBERS.items():
        attributes = list(ATTRIBUTES[dimension])
        wide = filled.where(F.col("dimension") == dimension).groupBy(F.col("member_key").alias(key)).agg(
            *[F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(f"_{a}") for a in attributes])
        updated = tables[table].join(wide, key, "left").withColumns({a: F.coalesce(f"_{a}", a) for a in attributes})
        wh.rewrite(table, updated.select(*tables[table].columns))
    return filled


_SOURCES = [("airports", "departure", "iata", "airport_name", "airport"), ("airports", "departure", "iata", "timezone", "timezone"),
            ("airports", "departure", "iata", "icao_code", "icao"), ("airports", "arrival", "iata", "airport_name", "airport"),
            ("airports", "arrival", "iata", "timezone", "timezone"), ("airports", "arrival", "iata", "icao_code", "icao"),
            ("airlines", "airline", "iata", "icao_code", "icao"), ("aircraft", "aircraft", "icao24", "registration", "registration"),
            ("aircraft", "aircraft", "icao24", "aircraft_type", "icao")]
_TOLD_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {'lower' if code == 'icao24' else 'upper'}(json_extract_string(f, '$.{part}.{code}')) AS code, "
    f"'{a}' AS attribute, json_extract_string(f, '$.{part}.{field}') AS value FROM f" for d, part, code, a, field in _SOURCES)
_GAPS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {key} AS member_key, {code} AS code, '{a}' AS attribute FROM {table} "
    f"WHERE {a} IS NULL OR {a} IN ('Unknown Airport', 'Unknown Reg')" for d, (table, key, code) in MEMBERS.items() for a in ATTRIBUTES[d])

# Reference SQL (DuckDB): the most frequent value for each missing attribute.
ENRICH_DIMENSIONS_SQL = f"""
WITH f AS (
  SELECT unnest(json_extract(b, '$.data[*]')) AS f FROM (SELECT TRY_CAST(body AS JSON) AS b FROM flight_responses WHERE http_status = 200)
  WHERE json_type(b) = 'OBJECT'
), told AS (SELECT dimension, code, attribute, value, count(*) AS n FROM ({_TOLD_SQL}) WHERE value <> '' GROUP BY ALL), gaps AS ({_GAPS_SQL})
SELECT dimension, member_key, attribute, value FROM told JOIN gaps USING (dimension, code, attribute)
QUALIFY row_number() OVER (PARTITION BY dimension, member_key, attribute ORDER BY n DESC, value) = 1
"""
