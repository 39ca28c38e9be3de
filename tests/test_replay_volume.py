"""What a replay sends over the network, and reports from a stored fact, on small made-up orders."""

from __future__ import annotations

from ingot.operators.dedup import first_per_key
from ingot.plans import reports, warehouse
from ingot.plans.fact import REPORT_SOURCE
from ingot.plans.replay import Replay
from ingot.session import scratch_path
from tests.builders import feed, ts


def orders(spark):
    rows = [dict(record_id=i, creation_timestamp=ts(f"2024-05-0{1 + i % 4} 10:0{i}"), loaded_at=ts(f"2024-05-0{2 + i % 3} 01:00"),
                 run_key_ref=f"run {i % 3}", user_identifier=f"u{i % 2}", base_amount=i) for i in range(1, 9)]
    return feed(spark, [*rows, rows[0] | dict(loaded_at=ts("2024-05-05 01:00"), run_key_ref="run 4", base_amount=99)])


def test_a_replay_moves_landing_rows_once_and_only_with_the_columns_it_reads(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = Replay(orders(spark)).admitted(columns=REPORT_SOURCE)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    aggregated = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregated and not any("provider_response" in line for line in aggregated)


def test_reports_of_a_replay_are_the_same_from_the_stored_fact(spark):
    landed = orders(spark)
    store = warehouse.Store(scratch_path(spark, "replayed"))
    stored = Replay(landed)
    warehouse._write_replayed_fact(spark, store, stored)
    stored.read_orders(warehouse.report_rows(spark, store))
    plain = Replay(landed)
    for name in reports.REPORTS:
        expected = plain.report(name)
        assert expected.count() > 0
        assert sorted(map(str, stored.report(name).select(*expected.columns).collect())) == sorted(map(str, expected.collect()))


def test_equal_ranks_are_told_apart_by_the_other_columns(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, 5, "c"), (1, 5, "b"), (2, None, "d")], "k int, at int, v string")
    for some in (rows, rows.orderBy("v", ascending=False)):
        assert sorted(map(tuple, first_per_key(some.coalesce(1), ["k"], ["at"]).collect())) == [(1, 5, "b"), (2, None, "d")]
