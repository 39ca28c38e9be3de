"""The worked example: six orders of two accounts, computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ingot.operators.dedup import first_loaded
from ingot.plans import dimensions as dims
from ingot.plans import reports
from ingot.plans.fact import fact_rows
from ingot.plans.staging import stage_orders
from tests.builders import feed, ts


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up orders for the test: all MARKET, GTC, USD, one provider.
    data = [
        dict(record_id=1, creation_timestamp=ts("2024-01-01 09:00"), user_identifier="A", status_code=1,
             base_currency="GOLD", order_direction="BUY", base_amount=10, execution_price=100, fee_amount=2),
        dict(record_id=2, creation_timestamp=ts("2024-01-01 10:00"), user_identifier="A", status_code=1,
             base_currency="GOLD", order_direction="BUY", base_amount=20, execution_price=100, fee_amount=4),
        dict(record_id=3, creation_timestamp=ts("2024-01-01 10:00"), user_identifier="A", status_code=1,
             base_currency="SILVER", market_symbol="SILVER/USD", order_direction="SELL", base_amount=3,
             execution_price=10, fee_amount=1),
        dict(record_id=4, creation_timestamp=ts("2024-01-01 11:00"), user_identifier="A", status_code=0,
             base_currency="GOLD", order_direction="BUY", base_amount=5, execution_price=100, fee_amount=0),
        dict(record_id=5, creation_timestamp=ts("2024-01-01 12:00"), user_identifier="B", status_code=2,
             base_currency="GOLD", order_direction="SELL", base_amount=7, execution_price=100, fee_amount=0),
        dict(record_id=6, creation_timestamp=ts("2024-03-01 09:00"), user_identifier="A", status_code=1,
             base_currency="GOLD", order_direction="SELL", base_amount=27, execution_price=100, fee_amount=5),
    ]
    landed = feed(spark, data)
    built = dims.build_all(stage_orders(landed))
    return fact_rows(stage_orders(first_loaded(landed)), built, keep_codes=True)


def _plain(df, order):
    out = []
    for r in df.orderBy(*order).collect():
        out.append(tuple(float(v) if hasattr(v, "as_tuple") else v for v in r))
    return out


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 3, 1)


def test_account_activity(rows):
    got = _plain(reports.daily_account_activity(rows), ["account_key", "activity_date"])
    assert got == [
        (1, D1, ts("2024-01-01 09:00"), ts("2024-01-01 10:00"), 3, 30.0, 3.0, 7.0, 27.0, 1, "New Account"),
        (1, D2, ts("2024-03-01 09:00"), ts("2024-03-01 09:00"), 1, 0.0, 27.0, 5.0, -27.0, 2, "First Week"),
    ]


def test_account_positions(rows):
    got = _plain(reports.daily_account_positions(rows), ["account_key", "balance_date"])
    assert got == [
        (1, D1, 30.0, 3.0, 7.0, 3, 30.0, 3.0, 7.0, 3, 27.0, "Positive"),
        (1, D2, 0.0, 27.0, 5.0, 1, 30.0, 30.0, 12.0, 4, 0.0, "Zero"),
    ]


def test_product_activity_uses_the_mean_of_group_means(rows):
    got = _plain(reports.daily_product_activity(rows), ["account_key", "detail_date"])
    assert got == [
        (1, D1, 2, 2, 3, 33.0, 7.0, 9.0, "Low Activity"),
        (1, D2, 1, 1, 1, 27.0, 5.0, 27.0, "Low Activity"),
    ]


def test_product_metrics(rows):
    got = _plain(reports.daily_product_metrics(rows), ["order_date", "product_type"])
    assert got == [
        (D1, "GOLD", 1, 2, 30.0, 6.0, 15.0, 2, 0, 30.0, 0.0, 30.0, "Net Inflow", 1.0, 0.0),
        (D1, "SILVER", 1, 1, 3.0, 1.0, 3.0, 0, 1, 0.0, 3.0, -3.0, "Net Outflow", 0.0, 1.0),
        (D2, "GOLD", 1, 1, 27.0, 5.0, 27.0, 0, 1, 0.0, 27.0, -27.0, "Net Outflow", 0.0, 1.0),
    ]


def test_transaction_status_counts_every_order(rows):
    got = _plain(reports.daily_transaction_status(rows), ["account_key", "status_date"])
    assert got == [
        (1, D1, 4, 3, 0, 1, 33.0, 0.0, 5.0, 0.75, 0.25, "Moderate Success"),
        (1, D2, 1, 1, 0, 0, 27.0, 0.0, 0.0, 1.0, 0.0, "High Success"),
        (2, D1, 1, 0, 1, 0, 0.0, 7.0, 0.0, 0.0, 0.0, "Needs Review"),
    ]
