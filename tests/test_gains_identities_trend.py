"""Realised gains, customers of several accounts, and data quality by load run.

All accounts, emails and orders are made up for the tests.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from ingot.plans import identities, quality_trend
from ingot.plans.warehouse import Store
from ingot.session import scratch_path
from tests.builders import feed, ts


def oldest_first(rows):
    """Sales matched one by one with a queue of purchases."""
    held, found = defaultdict(deque), {}
    for r in sorted(rows, key=lambda r: (r["create_date"], r["natural_key"])):
        if r["status_code"] != 1 or r["base_amount"] is None or r["base_amount"] <= 0 or r["execution_price"] is None:
            continue
        queue = held[r["account_key"], r["category_level_3"]]
        if r["direction_code"] == "BUY":
            queue.append([r["base_amount"], r["execution_price"]])
        elif r["direction_code"] == "SELL":
            left, cost = r["base_amount"], 0
            while left and queue:
                taken = min(left, queue[0][0])
                cost, left = cost + taken * queue[0][1], left - taken
                queue[0][0] -= taken
                if not queue[0][0]:
                    queue.popleft()
            matched = r["base_amount"] - left
            found[r["natural_key"]] = (matched, left, cost, matched * r["execution_price"] - cost)
    return found


def test_customers_chain_over_emails_and_padded_identifiers(spark):
    rows = feed(spark, [dict(record_id=i, user_identifier=account, user_email=email) for i, (account, email) in enumerate([
        ("b", "x@example.com"), ("c", " X@EXAMPLE.com "), ("c", "y@example.com"), ("d", "y@example.com"), (" d", None),
        ("e", " "), ("f", ""), ("g", None), (None, "x@example.com")])])
    found = {tuple(r) for r in identities.customer_identities(rows).collect()}
    assert found == {*((a, " d", 4) for a in ("b", "c", "d", " d")), ("e", "e", 1), ("f", "f", 1), ("g", "g", 1)}
    assert identities.customer_identities(rows.limit(0)).count() == 0


def test_a_run_is_judged_by_its_own_rows_and_stored_keys(spark):
    day = ts("2024-01-01")
    runs = [feed(spark, [dict(record_id=i, creation_timestamp=day, run_key_ref=run, fee_amount=fee) for i, fee in orders])
            for run, orders in (("r1", [(1, 0), (2, -1)]), ("r2", [(1, 0), (3, 0), (3, 0)]), ("r3", [(1, 0), (4, -1)]))]
    store = Store(scratch_path(spark, "trend"))
    for rows in [*runs, runs[-1]]:  # the newest run is recorded twice
        quality_trend.record_runs(spark, store, rows, ts("2024-02-01"))
    found = {(r["run_key_ref"], r["rule_name"]): (r["new_failures"], r["total_failures"], r["status"])
             for r in quality_trend.trend(spark, store).collect()}
    assert len(found) == 3 * 30
    assert [found[run, quality_trend.UNIQUE_RULE] for run in ("r1", "r2", "r3")] == [(0, 0, "pass"), (2, 2, "fail"), (0, 2, "pass")]
    assert [found[run, "nonnegative:fee_amount"] for run in ("r1", "r2", "r3")] == [(1, 1, "fail"), (0, 1, "pass"), (1, 2, "fail")]
