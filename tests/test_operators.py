"""Operators against brute-force versions on small handmade rows, odd rows included."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from flightmart.operators import asof_latest, first_per_key, gap_segments, new_members, with_dense_keys


def test_dense_keys_are_unique_dense_and_stable(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") % 13).repartition(5)
    keyed = with_dense_keys(df, "k", after=41)
    keys = sorted(r.k for r in keyed.collect())
    assert keys == list(range(42, 1042))
    again = {(r.id, r.k) for r in keyed.collect()}
    assert again == {(r.id, r.k) for r in keyed.collect()}


def test_dense_keys_on_empty_input(spark):
    assert with_dense_keys(spark.range(0), "k", after=5).count() == 0


def test_first_per_key_keeps_smallest_order_and_groups_nulls(spark):
    rows = [(None, "x", 3, "c"), (None, "x", 1, "a"), ("A", None, 2, "b"), ("A", None, 5, "e"), ("A", "x", 4, "d")]
    df = spark.createDataFrame(rows, "k1 string, k2 string, pos int, payload string")
    got = {(r.k1, r.k2, r.pos, r.payload, r.n) for r in first_per_key(df, ["k1", "k2"], ["pos"], "n").collect()}
    assert got == {(None, "x", 1, "a", 2), ("A", None, 2, "b", 2), ("A", "x", 4, "d", 1)}


def test_new_members_never_merge_null_keys_and_respect_existing(spark):
    cands = spark.createDataFrame(
        [("S1", 1, 10), ("S1", 1, 5), ("S2", 2, 7), (None, 3, 1), (None, 3, 2), ("S3", None, 4)],
        "st string, t int, rid int")
    target = spark.createDataFrame([("S2", 2), (None, 3)], "st string, t int")
    got = sorted(((r.st, r.t, r.rid) for r in new_members(cands, target, ["st", "t"], ["rid"]).collect()), key=str)
    assert got == sorted([("S1", 1, 5), (None, 3, 1), (None, 3, 2), ("S3", None, 4)], key=str)


def _brute_segments(rows, gap):
    out = {}
    by = {}
    for e, t in rows:
        if e is not None and t is not None:
            by.setdefault(e, []).append(t)
    for e, ts in by.items():
        ts.sort()
        seq, start, prev, n = 0, None, None, 0
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                if prev is not None:
                    out[(e, seq)] = (start, prev, n)
                seq, start, n = seq + 1, t, 0
            n += 1
            prev = t
        out[(e, seq)] = (start, prev, n)
    return out


def test_gap_segments_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1, 22, 0)
    rows = []
    # One hot entity across several days, with repeated times and a gap of exactly 30 minutes.
    t = base
    for _ in range(400):
        t += dt.timedelta(minutes=rnd.choice([0, 5, 10, 30, 31, 240]))
        rows.append((1, t))
    for e in (2, 3):
        for _ in range(30):
            rows.append((e, base + dt.timedelta(minutes=rnd.randrange(0, 5000))))
    rows += [(None, base), (4, None), (5, base)]
    df = spark.createDataFrame(rows, "e int, t timestamp_ntz")
    got = {(r.e, r.seq): (r.started, r.ended, r.n_events) for r in gap_segments(df, "e", "t", 1800).collect()}
    assert got == _brute_segments(rows, 1800)


# Europe/Zurich skips 02:00-03:00 on 2026-03-29 and repeats it on 2026-10-25; the join must read
# zoneless times as they are, whatever the session time zone.
@pytest.mark.parametrize("zone,base", [("UTC", dt.datetime(2026, 2, 1, 6, 0)),
                                       ("Europe/Zurich", dt.datetime(2026, 3, 28, 23, 0)),
                                       ("Europe/Zurich", dt.datetime(2026, 10, 24, 23, 0))])
def test_asof_latest_matches_brute_force(spark, zone, base):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _check_asof_against_brute_force(spark, base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _check_asof_against_brute_force(spark, base):
    right = [(i, "LSGG" if i % 3 else "LFPG", base + dt.timedelta(minutes=25 * i)) for i in range(1, 40)]
    right.append((1000, "LSGG", base + dt.timedelta(minutes=25 * 4)))  # tie with report 4: smaller key wins
    right.append((2000, "LSGG", None))
    left = [(k, "LSGG", base + dt.timedelta(minutes=37 * k)) for k in range(0, 30)] + [(99, "LSGG", None),
                                                                                        (98, "EGLL", base)]
    rdf = spark.createDataFrame(right, "wk bigint, st string, obs timestamp_ntz")
    ldf = spark.createDataFrame(left, "fk bigint, st string, dep timestamp_ntz")
    got = {r.fk: (r.wk, r.obs) for r in asof_latest(ldf, "fk", "st", "dep", rdf, "wk", "st", "obs", 7200).collect()}
    want = {}
    for fk, st, dep in left:
        best = None
        for wk, rst, obs in right:
            if dep is None or obs is None or rst != st or obs > dep or obs < dep - dt.timedelta(hours=2):
                continue
            if best is None or obs > best[1] or (obs == best[1] and wk < best[0]):
                best = (wk, obs)
        want[fk] = best or (None, None)
    assert got == want


def test_asof_latest_reads_wall_clock_across_a_repeated_hour(spark):
    # In Europe/Zurich 02:00-03:00 happens twice on 2026-10-25: 01:45 to 03:30 is 1 h 45 min of wall
    # clock but 2 h 45 min of elapsed time. Times are zoneless, so the report is within two hours.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        rdf = spark.createDataFrame([(1, "LSGG", dt.datetime(2026, 10, 25, 1, 45))], "wk bigint, st string, obs timestamp_ntz")
        ldf = spark.createDataFrame([(7, "LSGG", dt.datetime(2026, 10, 25, 3, 30))], "fk bigint, st string, dep timestamp_ntz")
        got = [(r.fk, r.wk) for r in asof_latest(ldf, "fk", "st", "dep", rdf, "wk", "st", "obs", 7200).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(7, 1)]
