"""Running reports that continue from stored sums equal a computation over all days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ingot.plans import carried, reports, warehouse
from ingot.session import scratch_path
from tests.builders import feed, ts

# Made-up orders: (id, time, account, amount, status), by load run.
RUNS = [
    [(1, "2024-01-01 09:00", "A", 5, 1), (2, "2024-01-02 09:00", "B", 7, 1), (3, "2024-01-03 09:00", "A", 1, 1)],
    # The rest of the third day comes after its report: totals of later days include it.
    [(4, "2024-01-03 18:00", "A", 100, 1), (5, "2024-01-03 19:00", "C", 4, 1)],
    [(6, "2024-01-05 09:00", "A", 2, 1), (7, "2024-01-06 09:00", "B", 3, 0)],
    [],
    [(8, "2024-01-07 09:00", "B", 3, 1), (9, "2024-01-08 09:00", "C", 3, 1), (10, "2024-01-08 10:00", None, 3, 1)],
]


def landed(spark, number: int):
    rows = [dict(record_id=i, creation_timestamp=ts(at), user_identifier=user, base_amount=amount, status_code=status,
                 run_key_ref=f"run{number}", loaded_at=ts(f"2024-02-0{number + 1} 01:00")) for i, at, user, amount, status in RUNS[number]]
    return feed(spark, rows)


def stored(store, spark, name):
    columns = reports.REPORTS[name][0](warehouse.report_rows(spark, store)).columns
    return {tuple(r) for r in store.read(spark, name).select(columns).collect()}


def expected(store, spark, name, after=None):
    build, _, day = reports.REPORTS[name]
    report = build(warehouse.report_rows(spark, store))
    return {tuple(r) for r in (report if after is None else report.where(F.col(day) > F.lit(after))).collect()}


@pytest.fixture(scope="module")
def store(spark):
    return warehouse.Store(scratch_path(spark, "carried"))


def test_running_reports_equal_all_days_after_every_run(spark, store):
    names, tops = list(reports.RUNNING), {}
    for number in range(len(RUNS)):
        before = {n: stored(store, spark, n) if number else set() for n in names}
        warehouse.apply_run(spark, store, landed(spark, number), report_names=names)
        for name in names:
            assert stored(store, spark, name) == before[name] | expected(store, spark, name, tops.get(name))
            tops[name] = max(store.partition_values(spark, name, reports.REPORTS[name][2]))
    sums = {r["active_days"] for r in store.read(spark, carried.TABLES[names[0]]).collect()}
    assert sums == {3, 2, 1}


def test_a_run_reads_only_days_after_the_sums(spark, store):
    """Old days are emptied in the fact; a run that read them would lose their totals."""
    name, top = "daily_account_positions", "2024-01-08"
    fact = store.read(spark, "fact_orders")
    store.replace_days(fact.where("create_day > '2024-01-07'"), "fact_orders", "create_day",
                       [d for (d,) in fact.where("create_day <= '2024-01-07'").select("create_day").distinct().collect()])
    more = feed(spark, [dict(record_id=20, creation_timestamp=ts("2024-01-09 09:00"), user_identifier="A", base_amount=1, run_key_ref="run9")])
    warehouse.apply_run(spark, store, more, report_names=[name])
    found = [int(r["total_inbound"]) for r in store.read(spark, name).where(F.col("balance_date") > top).collect()]
    assert found == [5 + 1 + 100 + 2 + 1]


def test_forgotten_sums_are_built_again(spark, store):
    name = "daily_account_positions"
    carried.forget(spark, store)
    assert carried.read(spark, store, name, ts("2024-01-09").date()) == (None, None)
    more = feed(spark, [dict(record_id=21, creation_timestamp=ts("2024-01-10 09:00"), user_identifier="C", base_amount=1, run_key_ref="run10")])
    warehouse.apply_run(spark, store, more, report_names=[name])
    assert expected(store, spark, name, "2024-01-09") <= stored(store, spark, name)
    assert not store.read(spark, carried.TABLES[name]).isEmpty()
