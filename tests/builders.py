"""Small hand-built landing rows for unit tests.

All values are made up for the tests; the accounts and emails are not real.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ingot.schemas import FEED_COLUMNS, FEED_SCHEMA

DEFAULTS = dict(
    record_id=None, creation_timestamp=None, modification_timestamp=None, deletion_timestamp=None,
    user_identifier="A", user_email="a@example.com", status_code=1, quote_currency="USD",
    base_currency="GOLD", quote_amount=None, base_amount=Decimal("1"), execution_price=Decimal("100"),
    order_direction="BUY", market_symbol="GOLD/USD", order_type="MARKET", executed_amount=None,
    total_quote_executed=None, time_validity="GTC", fee_amount=Decimal("0"), provider_quoted_price=None,
    provider_fee=None, liquidity_provider="LP1", provider_response=None,
    loaded_at=dt.datetime(2024, 6, 1, 1, 0), run_key_ref="run1",
)


def order(**values):
    row = dict(DEFAULTS, **values)
    for k in ("base_amount", "execution_price", "fee_amount", "quote_amount", "executed_amount",
              "total_quote_executed", "provider_quoted_price", "provider_fee"):
        if row[k] is not None and not isinstance(row[k], Decimal):
            row[k] = Decimal(str(row[k]))
    if row["quote_amount"] is None and row["base_amount"] is not None and row["execution_price"] is not None:
        row["quote_amount"] = row["base_amount"] * row["execution_price"]
    if row["executed_amount"] is None:
        row["executed_amount"] = row["base_amount"] if row["status_code"] == 1 else Decimal("0")
    if row["total_quote_executed"] is None:
        row["total_quote_executed"] = row["quote_amount"] if row["status_code"] == 1 else Decimal("0")
    return tuple(row[c] for c in FEED_COLUMNS)


def feed(spark, rows):
    return spark.createDataFrame([order(**r) for r in rows], FEED_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
