"""A literal, run-by-run model of the incremental warehouse in pandas.

It applies load runs one at a time exactly as the incremental rules read,
and serves as the brute-force reference for the one-pass replay in Spark.
Only suitable for small tables.
"""

from __future__ import annotations

import pandas as pd


def _sort_key(v):
    return (v is not None and not (isinstance(v, float) and pd.isna(v)), v)


def runs_in_order(feed: pd.DataFrame) -> list[str]:
    firsts = feed.groupby("run_key_ref")["loaded_at"].min().reset_index()
    firsts = firsts.sort_values(["loaded_at", "run_key_ref"])
    return list(firsts["run_key_ref"])


def _none(v):
    return None if (v is None or (not isinstance(v, str) and pd.isna(v))) else v


def _trim(v):
    v = _none(v)
    return v.strip(" ") if isinstance(v, str) else v


class Warehouse:
    """Dimensions and fact, updated one batch at a time."""

    def __init__(self):
        self.customers: dict = {}     # user -> (key, email)
        self.categories: dict = {}    # (p, s, v) -> (key, quote)
        self.codes = {"status": {}, "side": {}, "type": {}, "provider": {}}
        self.fact: dict = {}          # record_id -> row dict
        self.next_id = 1

    def apply(self, batch: pd.DataFrame, admit_late: bool = False):
        rows = [{k: _none(v) for k, v in r.items()} for r in batch.to_dict("records")]
        # customers: new users in ascending order, NULL first
        users = {}
        for r in rows:
            users.setdefault(r["user_identifier"], []).append(r)
        new = [u for u in users if u not in self.customers]
        start = len(self.customers)
        for i, u in enumerate(sorted(new, key=_sort_key)):
            with_email = [r for r in users[u] if r["user_email"] is not None]
            with_email.sort(key=lambda r: (r["creation_timestamp"], r["record_id"], r["loaded_at"], r["run_key_ref"]))
            self.customers[u] = (start + i + 1, with_email[0]["user_email"] if with_email else None)
        cats = {}
        for r in rows:
            cats.setdefault((_trim(r["base_currency"]), _trim(r["market_symbol"]), _trim(r["time_validity"])),
                            []).append(_trim(r["quote_currency"]))
        start = len(self.categories)
        new = [c for c in cats if c not in self.categories]
        for i, c in enumerate(sorted(new, key=lambda t: tuple(_sort_key(x) for x in t))):
            quotes = [q for q in cats[c] if q is not None]
            self.categories[c] = (start + i + 1, min(quotes) if quotes else None)
        for name, col in [("status", "status_code"), ("side", "order_direction"), ("type", "order_type"),
                          ("provider", "liquidity_provider")]:
            table = self.codes[name]
            vals = {r[col] for r in rows}
            start = len(table)
            for i, v in enumerate(sorted([v for v in vals if v not in table], key=_sort_key)):
                table[v] = start + i + 1
        # fact
        firsts = {}
        for r in sorted(rows, key=lambda r: (r["loaded_at"], r["run_key_ref"])):
            firsts.setdefault(r["record_id"], r)
        mark = max((f["create_date"] for f in self.fact.values()), default=None)
        admitted = []
        for rid, r in firsts.items():
            if rid in self.fact:
                continue
            if not admit_late and mark is not None and r["creation_timestamp"] <= mark:
                continue
            admitted.append(r)
        admitted.sort(key=lambda r: (r["creation_timestamp"], r["record_id"]))
        for r in admitted:
            cat = (_trim(r["base_currency"]), _trim(r["market_symbol"]), _trim(r["time_validity"]))
            self.fact[r["record_id"]] = {
                "id": self.next_id, "natural_key": r["record_id"], "create_date": r["creation_timestamp"],
                "account_key": self.customers[r["user_identifier"]][0],
                "category_key": self.categories[cat][0],
                "approval_key": self.codes["status"][r["status_code"]],
                "direction_key": self.codes["side"][r["order_direction"]],
                "operation_key": self.codes["type"][r["order_type"]],
                "provider_key": self.codes["provider"][r["liquidity_provider"]],
                "status_code": r["status_code"], "direction_code": r["order_direction"],
                "base_amount": r["base_amount"], "fee_amount": r["fee_amount"],
            }
            self.next_id += 1


def replay(feed: pd.DataFrame, admit_late: bool = False, after_each=None) -> Warehouse:
    wh = Warehouse()
    for run in runs_in_order(feed):
        wh.apply(feed[feed["run_key_ref"] == run], admit_late)
        if after_each is not None:
            after_each(wh)
    return wh


def activity_report(fact_rows: list[dict]) -> dict:
    """Account activity keyed by (account_key, day) over a fact snapshot."""
    done = [r for r in fact_rows if r["status_code"] == 1]
    groups: dict = {}
    for r in done:
        groups.setdefault((r["account_key"], r["create_date"].date()), []).append(r)
    out = {}
    by_account: dict = {}
    for (acct, day) in groups:
        by_account.setdefault(acct, []).append(day)
    for acct, days in by_account.items():
        for n, day in enumerate(sorted(days), start=1):
            rs = groups[(acct, day)]
            fees = [r["fee_amount"] for r in rs if r["fee_amount"] is not None]
            inbound = _sql_sum([r["base_amount"] if r["direction_code"] == "BUY" else 0 for r in rs])
            outbound = _sql_sum([r["base_amount"] if r["direction_code"] == "SELL" else 0 for r in rs])
            out[(acct, day)] = {
                "first_activity_date": min(r["create_date"] for r in rs),
                "last_activity_date": max(r["create_date"] for r in rs),
                "total_events": len(rs), "total_inbound": inbound, "total_outbound": outbound,
                "total_fees": float(sum(fees)) if fees else None, "activity_day_number": n,
            }
    return out


def _sql_sum(values):
    """SQL SUM: NULLs are skipped, and a sum of only NULLs is NULL."""
    present = [float(v) for v in values if v is not None]
    return sum(present) if present else None


def incremental_activity(feed: pd.DataFrame) -> dict:
    stored: dict = {}

    def merge(wh: Warehouse):
        computed = activity_report(list(wh.fact.values()))
        if stored:
            top = max(day for _, day in stored)
            computed = {k: v for k, v in computed.items() if k[1] > top}
        stored.update(computed)

    replay(feed, after_each=merge)
    return stored
