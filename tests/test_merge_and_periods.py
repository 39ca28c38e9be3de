"""Reports merged by key, active accounts, stays and the landing reconciliation on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ingot.plans import analytics, audit, engagement, warehouse
from ingot.schemas import SOURCE_COLUMNS
from ingot.session import scratch_path
from tests.builders import feed, ts


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n - 1)


def test_merging_a_report_keeps_stored_rows_of_other_accounts(spark):
    store = warehouse.Store(scratch_path(spark, "store"))

    def merge(*rows):
        table = spark.createDataFrame([(k, day(d), v) for k, d, v in rows], "account_key long, activity_date date, orders long")
        store.merge_days(table, "daily_account_activity", ["account_key", "activity_date"], "activity_date")
        return sorted((r["account_key"], r["activity_date"].day, r["orders"]) for r in store.read_like(spark, "daily_account_activity", table).collect())

    assert merge((1, 1, 10), (2, 1, 20), (1, 2, 30)) == [(1, 1, 10), (1, 2, 30), (2, 1, 20)]
    expected = [(1, 1, 10), (1, 2, 30), (2, 1, 21), (3, 3, 1)]
    assert merge((2, 1, 21), (3, 3, 1)) == expected
    assert merge((2, 1, 21), (3, 3, 1)) == expected


def test_active_accounts_count_once_per_period(spark):
    # Account 40,000 lies in another bitmap than the others.
    rows = [(1, 1), (2, 1), (1, 2), (40_000, 8), (1, 8), (2, 31)]
    activity = spark.createDataFrame([(k, day(d)) for k, d in rows], "account_key long, activity_date date")
    found = {(r["activity_date"] - day(1)).days + 1: tuple(r)[1:] for r in
             engagement.active_accounts_by_period(engagement.daily_account_sets(activity)).collect()}
    assert len(found) == 31
    assert found[1] == (2, 2, 2) and found[2] == (1, 2, 2) and found[3] == (0, 2, 2)
    assert found[7] == (0, 2, 2) and found[8] == (2, 2, 3) and found[15] == (0, 0, 3) and found[30] == (0, 0, 3) and found[31] == (1, 1, 3)
    assert engagement.active_accounts_by_period(engagement.daily_account_sets(activity.limit(0))).count() == 0


def test_stays_that_have_not_ended_are_at_risk_only(spark):
    stays = [("New", 1, 3), ("New", 1, 5), ("New", 1, None), ("New", 6, None), ("New", 2, 6), ("Old", 4, None)]
    history = spark.createDataFrame([(s, dt.datetime(2024, 1, a), b and dt.datetime(2024, 1, b)) for s, a, b in stays],
                                    "account_stage string, stage_valid_from timestamp_ntz, stage_valid_to timestamp_ntz")
    found = sorted(tuple(r) for r in analytics.stage_stay_estimate(history, dt.datetime(2024, 1, 9)).collect())
    # Lengths: 2, 4 and 4 ended; 8 and 3 have not.
    assert found == [("New", 2, 5, 1, pytest.approx(0.8), 4), ("New", 4, 3, 2, pytest.approx(0.8 / 3), 4)]


def test_reconciliation_names_each_problem(spark):
    rows = {i: dict(record_id=i, creation_timestamp=ts(f"2024-05-0{1 + i // 100} 12:00")) for i in range(1, 400)}
    source = {i: r for i, r in rows.items() if i not in (150,)}
    source[7] = dict(rows[7], status_code=0, fee_amount=None)
    source[399] = dict(rows[399], record_id=399, creation_timestamp=ts("2024-05-09 12:00"))
    landed = [r for i, r in rows.items() if i not in (160, 399)] + [rows[170], dict(rows[180], status_code=2, loaded_at=ts("2024-01-01 00:00"))]
    found = audit.reconcile_source_landing(feed(spark, landed), feed(spark, source.values()).select(*SOURCE_COLUMNS), ts("2024-05-01 00:00"))
    assert sorted(map(tuple, found.collect())) == [
        (7, "changed", ["fee_amount", "status_code"]), (150, "vanished", None), (160, "missing", None),
        (170, "repeated", None), (180, "repeated", None)]
    later = audit.reconcile_source_landing(feed(spark, landed), feed(spark, source.values()).select(*SOURCE_COLUMNS), ts("2024-05-02 00:00"))
    assert later.count() == 4
