"""Staging: the landing table under the warehouse's column names, plus feed validation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.functions.time import ts_lit
from ingot.operators.checks import broken_rule_names

# Renames from the landing table to the warehouse; other columns keep their names.
STAGE_RENAMES: dict[str, str] = {
    "record_id": "financial_event_id",
    "creation_timestamp": "created_at",
    "modification_timestamp": "modified_at",
    "deletion_timestamp": "deleted_at",
    "market_symbol": "trading_pair",
}

# Column order of the staged view.
STAGED_COLUMNS: list[str] = [
    "financial_event_id", "created_at", "modified_at", "deleted_at", "user_identifier",
    "user_email", "status_code", "quote_currency", "base_currency", "trading_pair",
    "quote_amount", "base_amount", "execution_price", "executed_amount",
    "total_quote_executed", "order_direction", "order_type", "time_validity", "fee_amount",
    "provider_fee", "provider_quoted_price", "liquidity_provider", "provider_response",
    "loaded_at", "source_relation", "run_key_ref",
]


def stage_orders(feed: DataFrame, source_relation: str = "order_feed",
                 carry: Sequence[str] = ()) -> DataFrame:
    """Rename the landing table's columns and pass lineage on; values are unchanged.

    A pure projection: Catalyst folds it into the scan, so staging costs
    nothing.  ``carry`` names extra columns (such as a run sequence) to keep
    after the staged ones.  Of a feed with a part of the columns, that part is staged.
    """
    renamed = [F.col(c).alias(STAGE_RENAMES.get(c, c)) for c in feed.columns]
    staged = feed.select(*renamed, F.lit(source_relation).alias("source_relation"))
    return staged.select(*[c for c in STAGED_COLUMNS if c in staged.columns], *carry)


# Declared feed rules.  Accepted values compare exactly: case and spaces count.
NOT_NULL_COLUMNS: list[str] = [
    "record_id", "creation_timestamp", "user_identifier", "user_email", "quote_amount",
    "base_amount", "execution_price", "market_symbol", "executed_amount",
    "total_quote_executed", "fee_amount", "liquidity_provider",
]
ACCEPTED_VALUES: dict[str, list] = {
    "status_code": [0, 1, 2],
    "quote_currency": ["USD", "EUR", "GBP"],
    "base_currency": ["GOLD", "SILVER"],
    "order_direction": ["BUY", "SELL"],
    "order_type": ["MARKET", "LIMIT"],
    "time_validity": ["GTC", "IOC", "FOK"],
}
NONNEGATIVE_COLUMNS: list[str] = [
    "quote_amount", "base_amount", "execution_price", "executed_amount",
    "total_quote_executed", "fee_amount", "provider_fee",
]


def feed_rule_violations(as_of: dt.datetime | str) -> dict:
    """Violation tests of every declared feed rule, by name; a NULL operand passes."""
    def fails(cond):
        return F.coalesce(cond, F.lit(False))

    rules = {f"not_null:{c}": F.col(c).isNull() for c in NOT_NULL_COLUMNS}
    for c, values in ACCEPTED_VALUES.items():
        rules[f"accepted:{c}"] = fails(~F.col(c).isin(values))
    for c in NONNEGATIVE_COLUMNS:
        rules[f"nonnegative:{c}"] = fails(F.col(c) < 0)
    rules["gross_ge_fee"] = fails(F.col("total_quote_executed") < F.col("fee_amount"))
    rules["executed_le_base"] = fails(F.col("executed_amount") > F.col("base_amount"))
    rules["modified_ge_created"] = fails(F.col("modification_timestamp") < F.col("creation_timestamp"))
    rules["created_le_as_of"] = fails(F.col("creation_timestamp") > ts_lit(as_of))
    return rules


def tag_feed_rows(feed: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Every feed row with ``failed_rules``: the sorted names of the rules it breaks."""
    return feed.withColumn("failed_rules", broken_rule_names(feed_rule_violations(as_of)))


def quarantined(tagged: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, as reported by the validation."""
    return (tagged.where(F.size("failed_rules") > 0)
            .select("record_id", "loaded_at", "run_key_ref", "failed_rules"))


def route_feed(tagged: DataFrame, root: str) -> tuple[str, str]:
    """Write passing rows to the staged table and failing rows, with their rule
    names, to the quarantine table, in one pass over the feed.

    Both tables are partitions of one write under ``root`` (split on whether
    any rule failed), so the rules are evaluated once.  Returns the paths of
    the staged and the quarantine table.
    """
    (tagged.withColumn("passed", F.size("failed_rules") == 0)
     .write.mode("overwrite").partitionBy("passed").parquet(root))
    return f"{root.rstrip('/')}/passed=true", f"{root.rstrip('/')}/passed=false"
