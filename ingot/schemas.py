"""Declared schemas of the landing table, the source table and the registry.

The source system declares no types, so the warehouse fixes them here and
casts on entry; every field stays nullable so that the quality checks, not the
reader, report bad rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 6)
TS = T.TimestampNTZType()

# The 23 columns of the source table, in extract order.
SOURCE_FIELDS: list[T.StructField] = [
    T.StructField("record_id", T.LongType()),
    T.StructField("creation_timestamp", TS),
    T.StructField("modification_timestamp", TS),
    T.StructField("deletion_timestamp", TS),
    T.StructField("user_identifier", T.StringType()),
    T.StructField("user_email", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("quote_currency", T.StringType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("quote_amount", AMOUNT),
    T.StructField("base_amount", AMOUNT),
    T.StructField("execution_price", AMOUNT),
    T.StructField("order_direction", T.StringType()),
    T.StructField("market_symbol", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("executed_amount", AMOUNT),
    T.StructField("total_quote_executed", AMOUNT),
    T.StructField("time_validity", T.StringType()),
    T.StructField("fee_amount", AMOUNT),
    T.StructField("provider_quoted_price", AMOUNT),
    T.StructField("provider_fee", AMOUNT),
    T.StructField("liquidity_provider", T.StringType()),
    T.StructField("provider_response", T.StringType()),
]
SOURCE_COLUMNS: list[str] = [f.name for f in SOURCE_FIELDS]

# Load stamps that the extract adds to every appended row.
LOAD_FIELDS: list[T.StructField] = [
    T.StructField("loaded_at", TS),
    T.StructField("run_key_ref", T.StringType()),
]

FEED_SCHEMA = T.StructType(SOURCE_FIELDS + LOAD_FIELDS)
FEED_COLUMNS: list[str] = [f.name for f in FEED_SCHEMA.fields]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("provider_code", T.StringType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("provider_status", T.StringType()),
        T.StructField("onboarded_at", TS),
    ]
)

# Amount columns of the feed, as used by the range checks.
AMOUNT_COLUMNS: list[str] = [f.name for f in SOURCE_FIELDS if f.dataType == AMOUNT]
