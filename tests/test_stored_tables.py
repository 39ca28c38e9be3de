"""Stored tables: grouped load runs, stage snapshots by run, order sync, changed reports, retention and column tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from ingot import jobs
from ingot.operators.merge import merge_changed
from ingot.plans import quality, statements, warehouse
from ingot.session import scratch_path
from ingot.sources.tables import read_feed, table_path
from tests import replay_bruteforce as bf
from tests.builders import feed, ts
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "odd")


def test_fact_does_not_depend_on_the_grouping_of_runs(spark, tables):
    landed = read_feed(spark, table_path(tables, "order_feed"))
    rows = pd.read_parquet(table_path(tables, "order_feed"))
    runs, model = bf.runs_in_order(rows), bf.replay(rows)
    store = warehouse.Store(scratch_path(spark, "grouped"))
    for group in (runs[:40], runs[40:70], runs[70:], runs[70:]):  # the last group comes twice
        warehouse.apply_run(spark, store, landed.where(landed.run_key_ref.isin(group)), report_names=())
    got = {r["natural_key"]: (r["id"], r["account_key"], r["category_key"]) for r in store.read(spark, "fact_orders").collect()}
    assert got == {k: (m["id"], m["account_key"], m["category_key"]) for k, m in model.fact.items()}


def test_stage_history_equals_a_snapshot_after_every_run(spark, tables):
    rows = pd.read_parquet(table_path(tables, "order_feed"))
    times = iter(rows.groupby("run_key_ref")["loaded_at"].min().sort_values())
    stored, versions = {}, {}

    def snapshot(model):
        now = next(times).to_pydatetime()
        top = max((day for _, day in stored), default=dt.date.min)
        stored.update({k: v for k, v in bf.activity_report(list(model.fact.values())).items() if k[1] > top})
        for account in {a for a, _ in stored}:
            n = stored[account, max(d for a, d in stored if a == account)]["activity_day_number"]
            stage = "New Account" if n == 1 else "First Week" if n <= 7 else "First Month" if n <= 30 else "Established"
            past = versions.setdefault(account, [])
            if not past or past[-1][0] != stage:
                if past:
                    past[-1][2] = now
                past.append([stage, now, None])

    bf.replay(rows, after_each=snapshot)
    got = {}
    for r in jobs.stage_history_replay(spark, tables).orderBy("stage_valid_from").collect():
        got.setdefault(r["account_key"], []).append([r["account_stage"], r["stage_valid_from"], r["stage_valid_to"]])
    assert got == versions


def test_changed_report_follows_the_run(spark):
    stored = spark.createDataFrame([(1, "a", 10), (2, None, 20)], "day int, product string, gone int")
    run = spark.createDataFrame([(2, None, 0.5), (3, "a", 0.7)], "day int, product string, share double")
    merged = merge_changed(stored, run, ["day", "product"])
    assert merged.columns == run.columns
    assert sorted(map(tuple, merged.collect())) == [(1, "a", None), (2, None, 0.5), (3, "a", 0.7)]


def test_statements_fill_quiet_months_and_carry_prices(spark):
    d = Decimal
    rows = spark.createDataFrame([
        (1, 1, ts("2024-01-05"), "GOLD", "GOLD/USD", 1, "BUY", d(5), d(100)),
        (1, 2, ts("2024-01-05"), "GOLD", "GOLD/EUR", 1, "SELL", d(2), d(70)),
        (1, 3, ts("2024-03-05"), "GOLD", "GOLD/USD", 1, "SELL", None, d(0)),
        (1, 4, ts("2024-04-05"), "GOLD", "GOLD/USD", 0, "BUY", d(9), d(999)),
        (2, 5, ts("2024-03-01"), None, None, 1, "buy", d(1), d(1))],
        "account_key bigint, natural_key bigint, create_date timestamp_ntz, product_type string, category_level_3 string, "
        "status_code int, direction_code string, base_amount decimal(18,6), execution_price decimal(18,6)")
    found = {(r["account_key"], r["month"].month): tuple(r)[3:] for r in statements.account_statements(rows).collect()}
    assert found == {(1, 1): (0, 5, 2, 3, 100, 300.0), (1, 2): (3, 0, 0, 3, 100, 300.0), (1, 3): (3, 0, 0, 3, 100, 300.0),
                     (2, 3): (0, 0, 0, 0, None, None)}


def test_retention_keeps_recent_days_and_used_members(spark, tables):
    store = warehouse.Store(scratch_path(spark, "retained"))
    rows = {(r["as_of"].year, r["table_name"]): r for r in
            jobs.retain_reports_dimensions(spark, tables, store_root=store.root).collect()}
    assert len(rows) == 22
    assert all(r["rows_kept"] + r["rows_expired"] == store.read(spark, name).count() for (_, name), r in rows.items())
    days = store.read(spark, "daily_account_positions")
    assert rows[2025, "daily_account_positions"]["rows_kept"] == days.where("balance_date >= '2024-02-15'").count()
    assert rows[2027, "daily_account_positions"]["rows_kept"] == 0
    used = store.read(spark, "fact_orders").where("create_date >= '2024-02-15'").select("account_key").distinct().count()
    assert rows[2027, "dim_customer"]["rows_kept"] == used


def test_column_tests_find_planted_failures(spark):
    customers = spark.createDataFrame([(1, "a", "e"), (2, "b", None), (2, "a", "e")],
                                      "account_key bigint, user_identifier string, user_email string")
    fact = spark.createDataFrame([(1, 7, ts("2024-01-01")), (2, 7, ts("2024-01-01"))], "id bigint, natural_key bigint, create_date timestamp_ntz")
    history = spark.createDataFrame([(1, 1, "New Account"), (3, 2, "New Account")], "account_key bigint, activity_day_number bigint, account_stage string")
    found = quality.table_tests({"dim_customer": customers}, fact, {"account_stage_backfill": history}).collect()
    failed = {(r["table_name"], r["test_name"], r["column_name"]): r["failures"] for r in found if r["status"] == "fail"}
    assert failed == {("dim_customer", "not_null", "user_email"): 1, ("dim_customer", "unique", "account_key"): 1,
                      ("dim_customer", "unique", "user_identifier"): 1, ("fact_orders", "unique", "natural_key"): 1,
                      ("fact_orders", "unique", "natural_key,create_date"): 1,
                      ("account_stage_backfill", "label", "account_stage"): 1,
                      ("account_stage_backfill", "relationship", "account_key"): 1}
    assert len(found) == 3 + 3 + 1 + 1 + 2 + 3
