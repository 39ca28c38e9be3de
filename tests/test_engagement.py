"""Provider and cohort reports on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ingot.plans import engagement

ORDERS = ("creation_timestamp timestamp_ntz, liquidity_provider string, status_code int, order_direction string, base_amount decimal(18,6), "
          "executed_amount decimal(18,6), fee_amount decimal(18,6), provider_fee decimal(18,6), execution_price decimal(18,6), "
          "provider_quoted_price decimal(18,6)")


def orders(spark):
    t, d = dt.datetime(2024, 1, 5, 12), Decimal
    return spark.createDataFrame([
        (t, "A", 1, "BUY", d(3), d(3), d(1), None, d(102), d(100)),
        (t, "A", 1, "SELL", d(1), d(0), None, None, d(104), d(100)),
        (t, "A", 0, "BUY", d(9), None, None, None, d(1), d(100)),
        (t, None, 1, "BUY", d(4), None, d(2), d(1), d(1), d(0)),
        (t + dt.timedelta(days=1), "B", 1, "buy", None, None, None, None, None, None)], ORDERS)


def test_provider_daily_flows(spark):
    rows = {(str(r["order_date"])[8:], r["provider_code"]): tuple(r)[2:] for r in engagement.provider_daily_flows(orders(spark)).collect()}
    assert rows == {("05", "A"): (2, 4, 1, None, 0.5), ("05", None): (1, 4, 2, 1, 0.5), ("06", "B"): (1, None, None, None, None)}


def test_provider_execution_quality(spark):
    rows = {r["provider_code"]: tuple(r)[2:] for r in engagement.provider_execution_quality(orders(spark)).collect()}
    a = rows.pop("A")
    assert a[:2] == (3, 2) and abs(a[2] - 2 / 3) < 1e-12 and a[3] == 0.75 and abs(a[4] + 0.01) < 1e-12
    assert rows == {None: (1, 1, 1.0, None, None), "B": (1, 1, 1.0, None, None)}


def test_cohort_retention_includes_quiet_weeks(spark):
    days = [(1, dt.date(2024, 1, 3)), (1, dt.date(2024, 1, 7)), (2, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 15)), (3, dt.date(2024, 1, 14))]
    found = sorted(map(tuple, engagement.account_cohort_retention(
        spark.createDataFrame(days, "account_key int, activity_date date")).collect()))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert found == [(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0), (second, 1, 1, 0, 0.0)]
