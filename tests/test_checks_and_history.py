"""Checks find planted violations and pass clean data; type 2 history rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingot.functions.time import ts_lit, whole_seconds_between
from ingot.operators import checks
from ingot.operators.scd2 import latest_per_key, scd2_backfill, scd2_snapshot
from ingot.plans import reports


def test_row_checks_find_planted_violations(spark):
    df = spark.createDataFrame(
        [(1, 5.0, "BUY", 1.0, 2.0), (2, None, "buy", -1.0, 0.5), (2, 3.0, None, 4.0, 9.0)],
        "id long, fee double, side string, base double, gross double")
    assert [tuple(r) for r in checks.check_not_null(df, ["fee", "side"], ["id"]).orderBy("column_name").collect()] \
        == [("fee", 2), ("side", 2)]
    assert [tuple(r) for r in checks.check_unique(df, "id").collect()] == [(2, 2)]
    assert [r[0] for r in checks.check_accepted_values(df, "side", ["BUY", "SELL", None]).collect()] == ["buy"]
    assert [(r[0], r[1]) for r in checks.check_accepted_range(df, ["base"], ["id"], minimum=0).collect()] \
        == [("base", 2)]
    rules = {"gross_ge_fee": F.col("gross") >= F.col("fee")}
    assert [tuple(r) for r in checks.check_expressions(df, rules, ["id"]).collect()] == [("gross_ge_fee", 1)]
    clean = spark.createDataFrame([(1, 1.0)], "id long, fee double")
    assert checks.check_not_null(clean, ["fee"], ["id"]).count() == 0


def test_relationship_and_sequential_checks(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "n long, k long")
    parent = spark.createDataFrame([(10,)], "k long")
    assert [tuple(r) for r in checks.check_relationship(child, "k", parent, "k", ["n"]).collect()] == [(2, 11)]
    keys = spark.createDataFrame([(v,) for v in [1, 2, 3, 5, 6, 6, None]], "v long")
    got = sorted(tuple(r) for r in checks.check_sequential(keys, "v", bucket_size=2).collect())
    assert got == [(5, 3), (6, 6)]
    gapless = spark.createDataFrame([(v,) for v in range(1, 50)], "v long")
    assert checks.check_sequential(gapless, "v", bucket_size=4).count() == 0


def test_history_sequence_and_freshness(spark):
    t = dt.datetime
    hist = spark.createDataFrame(
        [(1, t(2024, 1, 1), t(2024, 1, 3)), (1, t(2024, 1, 2), None),      # overlap
         (2, t(2024, 1, 1), t(2024, 1, 1)), (2, t(2024, 1, 5), None),      # zero length
         (3, t(2024, 1, 1), t(2024, 1, 2)), (3, t(2024, 1, 2), t(2024, 1, 9))],  # last one closed
        "k long, f timestamp_ntz, e timestamp_ntz")
    got = sorted((r[0], r[1]) for r in checks.check_history_sequence(hist, "k", "f", "e").collect())
    assert got == [(1, t(2024, 1, 1)), (2, t(2024, 1, 1)), (3, t(2024, 1, 2))]
    newest = spark.createDataFrame([(t(2024, 1, 1, 0),)], "c timestamp_ntz")
    states = [checks.source_freshness(newest, "c", t(2024, 1, 1, h)).first()["status"] for h in (12, 13)]
    states.append(checks.source_freshness(newest, "c", t(2024, 1, 2, 1)).first()["status"])
    assert states == ["pass", "warn", "error"]
    assert checks.source_freshness(newest.where("false"), "c", t(2024, 1, 1)).first()["status"] == "error"


COLS = ["k", "stage"]


def test_snapshot_rules(spark):
    t = dt.datetime
    def cur(rows):
        return spark.createDataFrame(rows, "k long, stage string")
    h1 = scd2_snapshot(None, cur([(1, "a"), (2, "a"), (3, "a")]), "k", ["stage"], t(2024, 1, 1), "vf", "vt", COLS)
    h2 = scd2_snapshot(h1, cur([(1, "a"), (2, "b")]), "k", ["stage"], t(2024, 1, 2), "vf", "vt", COLS)
    h3 = scd2_snapshot(h2, cur([(1, "a"), (2, "b"), (3, "a")]), "k", ["stage"], t(2024, 1, 3), "vf", "vt", COLS)
    got = sorted((r["k"], r["stage"], r["vf"], r["vt"]) for r in h3.collect())
    assert got == [
        (1, "a", t(2024, 1, 1), None),
        (2, "a", t(2024, 1, 1), t(2024, 1, 2)), (2, "b", t(2024, 1, 2), None),
        (3, "a", t(2024, 1, 1), t(2024, 1, 2)), (3, "a", t(2024, 1, 3), None),
    ]
    # Rerunning the last snapshot changes nothing.
    again = scd2_snapshot(h3, cur([(1, "a"), (2, "b"), (3, "a")]), "k", ["stage"], t(2024, 1, 3), "vf", "vt", COLS)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in h3.collect())
    # A change at the open version's own start would open a zero-length version.
    with pytest.raises(Exception):
        scd2_snapshot(h3, cur([(2, "c")]), "k", ["stage"], t(2024, 1, 2), "vf", "vt", COLS).collect()


def test_backfill_equals_daily_snapshots(spark):
    t = dt.datetime
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), s) for d, s in [(1, "a"), (2, "a"), (3, "b"), (5, "b"), (6, "a")]]
        + [(2, dt.date(2024, 1, 2), "a")], "k long, day date, stage string")
    back = scd2_backfill(daily, "k", "day", ["stage"], "vf", "vt", ["k", "day", "stage"])
    hist = None
    for d in [1, 2, 3, 5, 6]:
        today = daily.where(F.col("day") <= dt.date(2024, 1, d))
        cur = latest_per_key(today, "k", "day")
        hist = scd2_snapshot(hist, cur, "k", ["stage"], t(2024, 1, d), "vf", "vt", ["k", "day", "stage"])
    assert sorted((r["k"], r["stage"], r["vf"], r["vt"]) for r in back.collect()) == \
        sorted((r["k"], r["stage"], r["vf"], r["vt"]) for r in hist.collect())


def test_snapshot_refuses_repeated_keys(spark):
    twice = spark.createDataFrame([(1, "New"), (1, "Active")], "account_key long, stage string")
    result = scd2_snapshot(None, twice, "account_key", ["stage"], dt.datetime(2024, 1, 1),
                                "valid_from", "valid_to", ["account_key", "stage"])
    with pytest.raises(Exception, match="repeats a account_key"):
        result.collect()


def test_gaps_between_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gap = whole_seconds_between(ts_lit("2024-01-01 00:00:00"), ts_lit("2024-04-01 00:00:01.5"))
        assert spark.range(1).select(gap).first()[0] == 91 * 86_400 + 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_approximate_counts_include_the_empty_identifier(spark):
    rows = [(1, dt.datetime(2024, 1, 1), u) for u in ("", "a", "a", None)]
    orders = spark.createDataFrame(rows, "status_code int, creation_timestamp timestamp_ntz, user_identifier string")
    assert reports.approx_daily_active_accounts(orders).first()["approx_active_accounts"] == 2
