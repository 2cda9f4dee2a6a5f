"""Integrity checks and feed-fault reports, returned as offending rows.

Parquet tables enforce no NOT NULL, VARCHAR width, PRIMARY KEY or REFERENCES
constraint, so each of them is a job that lists violations:

* column limits: one scan; each row's broken rules are built as an array of
  structs and exploded, with no shuffle;
* unique keys: one grouped count per key, NULL parts skipped;
* foreign keys: every fact reference is exploded once and anti-joined against
  a union of all dimension keys tagged by dimension, one join for all six.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart import schemas
from flightmart.sources.feeds import is_json_object


def check_column_limits(stg: DataFrame, limits: dict[str, int] | None = None,
                        required: tuple[str, ...] = schemas.STAGING_REQUIRED) -> DataFrame:
    """One row per staged row and broken rule: text longer than its width, or a required value missing."""
    limits = limits or schemas.STAGING_LIMITS
    rule = lambda c, r, v: F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"), v.alias("value"))
    checks = [F.when(F.char_length(F.col(c)) > n, rule(c, "too_long", F.col(c))) for c, n in limits.items()]
    checks += [F.when(F.col(c).isNull(), rule(c, "missing", F.lit(None).cast("string"))) for c in required]
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return stg.select("id", F.explode(broken).alias("v")).select("id", "v.column", "v.rule", "v.value")


def _key_text(df: DataFrame, column: str) -> F.Column:
    if isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(F.col(column), "yyyy-MM-dd HH:mm:ss")
    return F.col(column).cast("string")


def check_unique_keys(tables: dict[str, DataFrame],
                      keys: list[tuple[str, tuple[str, ...]]] | None = None) -> DataFrame:
    """Key values occurring more than once, per table and key; values with a NULL part are skipped."""
    out = None
    for table, cols in keys or schemas.UNIQUE_KEYS:
        df = tables[table]
        complete = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)) \
            if len(cols) > 1 else df.where(F.col(cols[0]).isNotNull())
        dup = complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        dup = dup.select(F.lit(table).alias("table"), F.lit(",".join(cols)).alias("key"),
                         F.concat_ws("|", *[_key_text(df, c) for c in cols]).alias("value"), F.col("_n").alias("n"))
        out = dup if out is None else out.unionByName(dup)
    return out


SCHEDULE_FACT_VALUES = ["flight_number", "flight_status", "scheduled_departure", "actual_departure", "departure_delay_min"]


def reconcile_schedule_facts(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Flights whose number of staged rows and of schedule facts differ: lost or stored too often.

    Both sides are counted in one grouping by the five values they share, in
    which nulls are equal. A correct load gives no rows.
    """
    staged = stg.select("flight_number", F.col("status").alias("flight_status"), "scheduled_departure", "actual_departure",
                        F.col("departure_delay").alias("departure_delay_min"), F.lit(1).alias("staged"), F.lit(0).alias("stored"))
    stored = fact.where(F.col("snapshot_time").isNull()).select(*SCHEDULE_FACT_VALUES, F.lit(0).alias("staged"), F.lit(1).alias("stored"))
    counted = staged.unionByName(stored).groupBy(*SCHEDULE_FACT_VALUES).agg(F.sum("staged").alias("n_staged"), F.sum("stored").alias("n_facts"))
    return counted.where(F.col("n_staged") != F.col("n_facts"))


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame],
                       references: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Fact references that are not NULL and match no dimension key.

    Only distinct values are compared with the dimensions; the few that are
    missing there then find their facts.
    """
    references = references or schemas.FACT_REFERENCES
    missing = None
    for column, dim, key in references:
        used = fact.select(F.col(column).cast("bigint").alias("value")).where(F.col("value").isNotNull()).distinct()
        lost = used.join(dims[dim].select(F.col(key).cast("bigint").alias("value")), "value", "left_anti")
        lost = lost.select(F.lit(column).alias("column"), "value")
        missing = lost if missing is None else missing.unionByName(lost)
    refs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("value")) for c, _, _ in references]))
    facts = fact.select("flight_key", refs.alias("r")).select("flight_key", "r.*").where(F.col("value").isNotNull())
    return facts.join(missing, ["column", "value"]).select("flight_key", "column", "value")


def quarantine_bad_payloads(envelopes: dict[str, DataFrame]) -> DataFrame:
    """Every landed payload that cannot be loaded, per feed, with its reason.

    Frames already parsed by a load (with a ``parsed`` column) are not parsed again.
    """
    out = None
    for feed, df in envelopes.items():
        readable = F.col("parsed") if "parsed" in df.columns else is_json_object(F.col("body"))
        reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
                  .when(~readable, F.lit("unparseable")))
        part = df.select(F.lit(feed).alias("feed"), "response_id", "http_status", reason.alias("reason"), "body") \
            .where(F.col("reason").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def failed_responses(envelopes: dict[str, DataFrame]) -> DataFrame:
    """Calls per feed and arrival day, split into ok, rate limited (429) and other failures."""
    out = None
    for feed, df in envelopes.items():
        part = df.select(F.lit(feed).alias("feed"), F.to_date("ingested_at").alias("day"), "http_status")
        out = part if out is None else out.unionByName(part)
    status = F.col("http_status")
    return out.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(status == 200).alias("n_ok"),
        F.count_if(status == 429).alias("n_rate_limited"),
        F.count_if(~status.isin(200, 429)).alias("n_other_failed"))


# Reference SQL (DuckDB): staged values breaking the staging table's limits.
CHECK_COLUMN_LIMITS_SQL = " UNION ALL ".join(
    [f"SELECT id, '{c}' AS \"column\", 'too_long' AS rule, {c} AS value FROM stg_flights WHERE length({c}) > {n}"
     for c, n in schemas.STAGING_LIMITS.items()]
    + [f"SELECT id, '{c}' AS \"column\", 'missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM stg_flights "
       f"WHERE {c} IS NULL" for c in schemas.STAGING_REQUIRED])


def _duck_key_text(column: str) -> str:
    if column == "observation_time":
        return f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({column} AS VARCHAR)"


def _duplicates_sql(table: str, cols: tuple[str, ...]) -> str:
    value = ", ".join(_duck_key_text(c) for c in cols)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS \"table\", '{','.join(cols)}' AS key, concat_ws('|', {value}) AS value, "
            f"count(*) AS n FROM {table} WHERE {complete} GROUP BY {', '.join(cols)} HAVING count(*) > 1")


# Reference SQL (DuckDB): duplicated key values.
CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(_duplicates_sql(t, cols) for t, cols in schemas.UNIQUE_KEYS)

# Reference SQL (DuckDB): unresolved fact references.
CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT flight_key, '{c}' AS \"column\", CAST({c} AS BIGINT) AS value FROM fact_flights f "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{c})"
    for c, d, k in schemas.FACT_REFERENCES)

_FEED_TABLES = [("flights", "flight_responses"), ("states", "state_snapshots"), ("weather", "metar_messages")]

# Reference SQL (DuckDB): payloads that cannot be loaded.
QUARANTINE_BAD_PAYLOADS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, response_id, http_status, "
    f"CASE WHEN http_status <> 200 THEN 'http_status' ELSE 'unparseable' END AS reason, body FROM {t} "
    f"WHERE http_status <> 200 OR coalesce(json_type(TRY_CAST(body AS JSON)) <> 'OBJECT', true)"
    for feed, t in _FEED_TABLES)

# Reference SQL (DuckDB): calls per feed and day by outcome.
FAILED_RESPONSES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(ingested_at AS DATE) AS day, count(*) AS n_calls, "
    f"count(*) FILTER (WHERE http_status = 200) AS n_ok, count(*) FILTER (WHERE http_status = 429) AS n_rate_limited, "
    f"count(*) FILTER (WHERE http_status NOT IN (200, 429)) AS n_other_failed FROM {t} GROUP BY CAST(ingested_at AS DATE)"
    for feed, t in _FEED_TABLES)

# Reference SQL (DuckDB): flights with unequal numbers of staged rows and schedule facts.
RECONCILE_SCHEDULE_FACTS_SQL = """
SELECT flight_number, flight_status, scheduled_departure, actual_departure, departure_delay_min,
       CAST(sum(s) AS BIGINT) AS n_staged, CAST(sum(f) AS BIGINT) AS n_facts
FROM (SELECT flight_number, status AS flight_status, scheduled_departure, actual_departure, departure_delay AS departure_delay_min, 1 AS s, 0 AS f FROM stg_flights
      UNION ALL SELECT flight_number, flight_status, scheduled_departure, actual_departure, departure_delay_min, 0, 1 FROM fact_flights WHERE snapshot_time IS NULL)
GROUP BY ALL HAVING sum(s) <> sum(f)
"""
