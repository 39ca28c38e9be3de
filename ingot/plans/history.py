"""Type 2 histories of each account's lifecycle stage and trading profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ingot.operators.scd2 import latest_per_key, scd2_backfill, scd2_snapshot

STAGE_COLUMNS = ["account_key", "activity_date", "first_activity_date", "activity_day_number",
                 "account_stage"]
PROFILE_COLUMNS = ["account_key", "detail_date", "unique_products", "unique_directions",
                   "total_transactions", "total_volume", "total_fees", "avg_transaction_size",
                   "activity_profile"]


def account_stage_backfill(activity: DataFrame) -> DataFrame:
    """Stage history rebuilt in one pass over all active days of ``daily_account_activity``."""
    return scd2_backfill(activity, "account_key", "activity_date", ["account_stage"],
                         "stage_valid_from", "stage_valid_to", STAGE_COLUMNS)


def product_activity_backfill(product_activity: DataFrame) -> DataFrame:
    """Profile history rebuilt in one pass over all days of ``daily_product_activity``."""
    return scd2_backfill(product_activity, "account_key", "detail_date", ["activity_profile"],
                         "activity_valid_from", "activity_valid_to", PROFILE_COLUMNS)


def account_stage_snapshot(history: DataFrame | None, activity: DataFrame,
                           as_of: dt.datetime) -> DataFrame:
    """One daily snapshot of stages: each account's latest activity row merged at ``as_of``."""
    current = latest_per_key(activity, "account_key", "activity_date").select(*STAGE_COLUMNS)
    return scd2_snapshot(history, current, "account_key", ["account_stage"], as_of,
                         "stage_valid_from", "stage_valid_to", STAGE_COLUMNS)


def product_activity_snapshot(history: DataFrame | None, product_activity: DataFrame,
                              as_of: dt.datetime) -> DataFrame:
    """One daily snapshot of profiles: each account's latest row merged at ``as_of``."""
    current = latest_per_key(product_activity, "account_key", "detail_date").select(*PROFILE_COLUMNS)
    return scd2_snapshot(history, current, "account_key", ["activity_profile"], as_of,
                         "activity_valid_from", "activity_valid_to", PROFILE_COLUMNS)
