"""The stored warehouse: run-by-run maintenance, reruns, extract restarts and full rebuilds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ingot import jobs
from ingot.plans import dimensions as dims
from ingot.plans import warehouse
from ingot.plans.replay import load_runs
from ingot.sources.tables import Landing, read_feed, read_source, table_path
from tests.conftest import assert_same_rows, to_pandas

FIRST_RUNS = 5


@pytest.fixture(scope="module")
def early_feed(spark, sf001):
    """The landing rows of the first load runs (the re-landing run and a manual run come later)."""
    feed = read_feed(spark, table_path(sf001, "order_feed"))
    runs = load_runs(feed).where(F.col("run_seq") <= FIRST_RUNS).select("run_key_ref")
    return feed.join(runs, "run_key_ref").select(*feed.columns)


@pytest.fixture(scope="module")
def landed(spark, early_feed):
    """A landing table holding those runs, one folder per run."""
    landing = Landing(runs_dir=tempfile.mkdtemp(prefix="landing-"))
    order = [r["run_key_ref"] for r in load_runs(early_feed).orderBy("run_seq").collect()]
    for run in order:
        landing.append_run(early_feed.where(F.col("run_key_ref") == run), run)
    return landing, order


def _compare(spark, a, b, name):
    left, right = a.read(spark, name), b.read(spark, name)
    cols = [c for c in right.columns]
    assert_same_rows(to_pandas(left.select(*cols)), to_pandas(right.select(*cols)))


def test_runs_one_at_a_time_equal_the_one_pass_replay(spark, landed, early_feed):
    landing, order = landed
    stepwise = warehouse.Store(tempfile.mkdtemp(prefix="stepwise-"))
    warehouse.replay_runs(spark, stepwise, landing, order, None)
    onepass = warehouse.Store(tempfile.mkdtemp(prefix="onepass-"))
    warehouse.write_replay(spark, onepass, landing.read(spark), dt.datetime(2024, 4, 1, 6))
    for spec in dims.DIMENSIONS:
        _compare(spark, stepwise, onepass, spec.name)
    _compare(spark, stepwise, onepass, "fact_orders")
    for name in ["daily_account_activity", "daily_account_positions", "daily_product_activity",
                 "daily_product_metrics", "daily_transaction_status"]:
        _compare(spark, stepwise, onepass, name)

    # Applying the last run again changes nothing.
    before = {n: stepwise.read(spark, n).count() for n in ["fact_orders", "dim_customer", "daily_account_activity"]}
    warehouse.replay_runs(spark, stepwise, landing, order[-1:], None)
    after = {n: stepwise.read(spark, n).count() for n in before}
    assert before == after
    ids = sorted(r["id"] for r in stepwise.read(spark, "fact_orders").select("id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_full_refresh_matches_the_first_load_queries(spark, sf001):
    store = warehouse.Store(tempfile.mkdtemp(prefix="full-"))
    results = warehouse.full_refresh(spark, store, read_feed(spark, table_path(sf001, "order_feed")),
                                     dt.datetime(2024, 4, 1, 6))
    fact = store.read(spark, "fact_orders").drop("create_day")
    assert_same_rows(to_pandas(fact), to_pandas(jobs.fact_orders(spark, sf001)))
    positions = store.read(spark, "daily_account_positions")
    expected = jobs.daily_account_positions(spark, sf001)
    assert_same_rows(to_pandas(positions.select(*expected.columns)), to_pandas(expected))
    statuses = {r["check_name"]: r["status"] for r in results.collect()}
    assert statuses["sequential:id"] == "pass"
    assert statuses["unique:natural_key"] == "pass"
    assert statuses["relationship:account_key"] == "pass"


def test_scheduled_refresh_is_safe_to_rerun(spark, sf001):
    store = warehouse.Store(tempfile.mkdtemp(prefix="refresh-"))
    landing = Landing(runs_dir=tempfile.mkdtemp(prefix="landing-"), base=[table_path(sf001, "order_feed")])
    warehouse.full_refresh(spark, store, landing.read(spark), dt.datetime(2024, 4, 1, 6))
    source = read_source(spark, table_path(sf001, "order_source"))
    as_of, run = dt.datetime(2024, 4, 1, 6), "sched_20240401T0600"
    warehouse.refresh(spark, store, landing, source, as_of, run)
    counts = warehouse.summary(spark, store).collect()
    warehouse.refresh(spark, store, landing, source, as_of, run)
    assert sorted(warehouse.summary(spark, store).collect()) == sorted(counts)
    history = store.read(spark, "account_stage_history")
    assert history.groupBy("account_key").agg(F.count_if(F.col("stage_valid_to").isNull()).alias("n")) \
        .where("n > 1").count() == 0
