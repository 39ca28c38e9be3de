"""The one-pass replay equals applying load runs one at a time (brute force in pandas)."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from ingot import jobs
from tests import replay_bruteforce as bf
from tests.conftest import to_pandas


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def feed_pd(tables):
    return pd.read_parquet(os.path.join(tables, "order_feed.parquet"))


@pytest.fixture(scope="module")
def model(feed_pd):
    return bf.replay(feed_pd)


def test_customer_dimension(spark, tables, model):
    got = to_pandas(jobs.dim_customer_incremental(spark, tables))
    expected = {u: v for u, v in model.customers.items()}
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert expected[r.user_identifier] == (r.account_key, r.user_email)
    assert sorted(got["account_key"]) == list(range(1, len(got) + 1))


def test_category_dimension(spark, tables, model):
    got = to_pandas(jobs.dim_category_incremental(spark, tables))
    assert len(got) == len(model.categories)
    for r in got.itertuples():
        key = (r.product_type, r.category_level_3, r.category_level_4)
        assert model.categories[key] == (r.category_key, r.category_level_2)
        assert r.category_level_1 == r.product_type


def test_fact(spark, tables, model):
    got = to_pandas(jobs.fact_orders_incremental(spark, tables))
    assert len(got) == len(model.fact)
    for r in got.itertuples():
        m = model.fact[r.natural_key]
        assert (r.id, r.account_key, r.category_key, r.approval_key, r.direction_key, r.operation_key,
                r.provider_key) == (m["id"], m["account_key"], m["category_key"], m["approval_key"],
                                    m["direction_key"], m["operation_key"], m["provider_key"])


def test_fact_admitting_late_rows(spark, tables, feed_pd):
    model = bf.replay(feed_pd, admit_late=True)
    got = to_pandas(jobs.fact_orders_admit_late(spark, tables))
    assert len(got) == len(model.fact) == feed_pd["record_id"].nunique()
    for r in got.itertuples():
        assert r.id == model.fact[r.natural_key]["id"]


def test_late_arrivals_are_exactly_the_orders_missing_from_the_fact(spark, tables, model, feed_pd):
    late = set(to_pandas(jobs.late_arrivals(spark, tables))["record_id"])
    missing = set(to_pandas(jobs.reconcile_staging_fact(spark, tables))["record_id"])
    assert late == missing == set(feed_pd["record_id"]) - set(model.fact)


def test_incremental_activity_report(spark, tables, feed_pd):
    expected = bf.incremental_activity(feed_pd)
    got = to_pandas(jobs.daily_account_activity_incremental(spark, tables))
    assert len(got) == len(expected)
    for r in got.itertuples():
        e = expected[(r.account_key, r.activity_date)]
        assert r.total_events == e["total_events"]
        assert r.activity_day_number == e["activity_day_number"]
        assert r.first_activity_date == e["first_activity_date"]
        for col in ["total_inbound", "total_outbound", "total_fees"]:
            value = getattr(r, col)
            assert (None if value is None else float(value)) == pytest.approx(e[col])
