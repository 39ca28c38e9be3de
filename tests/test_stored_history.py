"""A stored history keeps closed versions in their files and rewrites only open ones."""

from __future__ import annotations

import datetime as dt
import os

from ingot.plans import history, warehouse
from ingot.session import scratch_path

NAME = "account_stage_history"
SCHEMA = "account_key long, activity_date date, first_activity_date timestamp_ntz, activity_day_number long, account_stage string"


def snapshot(spark, store, day, stages):
    """Apply one snapshot; returns every version as account, stage, first and last day."""
    at = dt.datetime(2024, 1, day)
    rows = spark.createDataFrame([(k, at.date(), at, 1, s) for k, s in stages.items()], SCHEMA)
    store.update_history(spark, NAME, lambda stored: history.account_stage_snapshot(stored, rows, at))
    return sorted((r["account_key"], r["account_stage"], r["stage_valid_from"].day, r["stage_valid_to"] and r["stage_valid_to"].day)
                  for r in store.read(spark, NAME).collect())


def files(spark, store, closed):
    return {os.path.basename(f) for f in store.read(spark, NAME).inputFiles() if ("open=false" in f) == closed}


def test_closed_versions_are_written_once(spark):
    store = warehouse.Store(scratch_path(spark, "history"))
    assert snapshot(spark, store, 1, {}) == []
    assert snapshot(spark, store, 2, {1: "New", 2: "New"}) == [(1, "New", 2, None), (2, "New", 2, None)]
    assert snapshot(spark, store, 3, {1: "Old", 2: "New"}) == [(1, "New", 2, 3), (1, "Old", 3, None), (2, "New", 2, None)]
    first = files(spark, store, closed=True)
    expected = [(1, "New", 2, 3), (1, "Old", 3, None), (2, "New", 2, 4), (3, "New", 4, None)]
    assert first and snapshot(spark, store, 4, {1: "Old", 3: "New"}) == expected
    both = files(spark, store, closed=True)
    assert first < both
    # The same run again changes no version and writes no closed one.
    assert snapshot(spark, store, 4, {1: "Old", 3: "New"}) == expected
    assert files(spark, store, closed=True) == both
    # All versions end, then an account returns.
    ended = [(k, s, a, b or 5) for k, s, a, b in expected]
    assert snapshot(spark, store, 5, {}) == ended
    assert snapshot(spark, store, 6, {2: "New"}) == sorted([*ended, (2, "New", 6, None)], key=lambda v: v[:3])
