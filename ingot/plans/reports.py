"""Daily reports over the order fact.

Every report reads rows with ``account_key, natural_key, create_date,
base_amount, fee_amount, status_code, direction_code, product_type`` (the fact
star-joined to its small dimensions).  Aggregations run before any window, so
windows see one row per account-day: a busy account is a few hundred rows,
not its millions of orders.  The fact holds one row per ``natural_key``, so
"distinct orders" is a plain count and needs no distinct aggregation; the
only exact distinct count left (accounts per product-day) is planned by Spark
as a two-level aggregation with partial results on the map side.

"Volume" is always a sum of ``base_amount``; direction codes compare exactly
('BUY' inbound, 'SELL' outbound, anything else neither).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.labels import (
    account_stage,
    account_status,
    activity_profile,
    balance_status,
    flow_status,
    order_day,
    safe_ratio,
)

MONEY = "decimal(28,6)"


def completed(rows: DataFrame) -> DataFrame:
    """Completed orders: status code 1."""
    return rows.where(F.col("status_code") == 1)


def _side_volume(side: str) -> Column:
    return F.sum(F.when(F.col("direction_code") == side, F.col("base_amount")).otherwise(F.lit(0)))


def _mean(c: str) -> Column:
    return F.try_divide(F.sum(F.col(c).cast("double")), F.count(c).cast("double"))


def daily_account_activity(rows: DataFrame, day_history: DataFrame | None = None) -> DataFrame:
    """Per account and active day: bounds, orders, inbound, outbound, fees, net, day number, stage.

    The day number counts the account's active days up to this one.  By
    default they are counted in ``rows``; ``day_history`` supplies a larger
    set of rows to count them in, for reports that aggregate only part of
    the fact.
    """
    daily = activity_days(rows)
    if day_history is None:
        return numbered_activity(daily)
    days = completed(day_history).select("account_key", order_day("create_date").alias("activity_date")).distinct()
    return _with_stage(daily.join(_numbered(days), ["account_key", "activity_date"]))


def activity_days(rows: DataFrame) -> DataFrame:
    """The columns of the activity report that depend on one day's orders only."""
    return (completed(rows).withColumn("activity_date", order_day("create_date"))
            .groupBy("account_key", "activity_date")
            .agg(F.min("create_date").alias("first_activity_date"),
                 F.max("create_date").alias("last_activity_date"),
                 F.count("natural_key").alias("total_events"),
                 _side_volume("BUY").cast(MONEY).alias("total_inbound"),
                 _side_volume("SELL").cast(MONEY).alias("total_outbound"),
                 F.sum("fee_amount").cast(MONEY).alias("total_fees")))


def numbered_activity(daily: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The activity report from the ``activity_days`` of whole accounts.

    If ``daily`` has only later days, ``before`` sums up the earlier ones: a row per
    account with a date before them and the number of ``active_days``.  These
    rows come back too.
    """
    if before is None:
        return _with_stage(_numbered(daily))
    days = daily.withColumn("active_days", F.lit(1)).unionByName(before, allowMissingColumns=True)
    w = Window.partitionBy("account_key").orderBy("activity_date")
    return _with_stage(days.withColumn("activity_day_number", F.sum("active_days").over(w)))


def _numbered(days: DataFrame) -> DataFrame:
    w = Window.partitionBy("account_key").orderBy("activity_date")
    return days.withColumn("activity_day_number", F.row_number().over(w).cast("bigint"))


def _with_stage(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "account_key", "activity_date", "first_activity_date", "last_activity_date",
        "total_events", "total_inbound", "total_outbound", "total_fees",
        (F.col("total_inbound") - F.col("total_outbound")).cast(MONEY).alias("net_position"),
        "activity_day_number",
    ).withColumn("account_stage", account_stage("activity_day_number"))


def daily_account_positions(rows: DataFrame) -> DataFrame:
    """Per account and active day: daily flows and their running totals, balance and sign.

    The four running sums share one window specification, so Spark computes
    them in a single window operator over one sort.
    """
    return running_positions(position_days(rows))


def position_days(rows: DataFrame) -> DataFrame:
    """The columns of the positions report that depend on one day's orders only."""
    return (completed(rows).withColumn("balance_date", order_day("create_date"))
            .groupBy("account_key", "balance_date")
            .agg(_side_volume("BUY").cast(MONEY).alias("daily_inbound"),
                 _side_volume("SELL").cast(MONEY).alias("daily_outbound"),
                 F.sum("fee_amount").cast(MONEY).alias("daily_fees"),
                 F.count("natural_key").alias("daily_transactions")))


def running_positions(daily: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The positions report from the ``position_days`` of whole accounts.

    If ``daily`` has only later days, ``before`` sums up the earlier ones as one more
    day of each account; these rows come back too.
    """
    if before is not None:
        daily = daily.unionByName(before)
    w = (Window.partitionBy("account_key").orderBy("balance_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = daily.select(
        "account_key", "balance_date", "daily_inbound", "daily_outbound", "daily_fees",
        "daily_transactions",
        F.sum("daily_inbound").over(w).cast(MONEY).alias("total_inbound"),
        F.sum("daily_outbound").over(w).cast(MONEY).alias("total_outbound"),
        F.sum("daily_fees").over(w).cast(MONEY).alias("total_fees"),
        F.sum("daily_transactions").over(w).cast("bigint").alias("total_transactions"),
    )
    out = out.withColumn("current_balance", (F.col("total_inbound") - F.col("total_outbound")).cast(MONEY))
    return out.withColumn("balance_status", balance_status("current_balance"))


def daily_product_activity(rows: DataFrame) -> DataFrame:
    """Per account and active day: products, sides, orders, volume, fees, mean of group means, profile.

    Two aggregation levels: product-and-side groups first, then account-days.
    The mean size is the unweighted mean of the groups' mean sizes.
    """
    groups = (completed(rows).withColumn("detail_date", order_day("create_date"))
              .groupBy("account_key", "detail_date", "product_type", "direction_code")
              .agg(F.count("natural_key").alias("_orders"),
                   F.sum("base_amount").alias("_volume"),
                   F.sum("fee_amount").alias("_fees"),
                   _mean("base_amount").alias("_mean_size")))
    daily = (groups.groupBy("account_key", "detail_date")
             .agg(F.count_distinct("product_type").alias("unique_products"),
                  F.count_distinct("direction_code").alias("unique_directions"),
                  F.sum("_orders").cast("bigint").alias("total_transactions"),
                  F.sum("_volume").cast(MONEY).alias("total_volume"),
                  F.sum("_fees").cast(MONEY).alias("total_fees"),
                  F.avg("_mean_size").alias("avg_transaction_size")))
    return daily.select(
        "account_key", "detail_date", F.col("unique_products").cast("bigint"),
        F.col("unique_directions").cast("bigint"), "total_transactions", "total_volume",
        "total_fees", "avg_transaction_size",
        activity_profile("total_transactions", "unique_products").alias("activity_profile"))


def daily_product_metrics(rows: DataFrame) -> DataFrame:
    """Per day and product: active accounts, orders, volume, fees, mean size, flows and shares."""
    is_buy = F.col("direction_code") == "BUY"
    is_sell = F.col("direction_code") == "SELL"
    daily = (completed(rows).withColumn("order_date", order_day("create_date"))
             .groupBy("order_date", "product_type")
             .agg(F.count_distinct("account_key").alias("active_accounts"),
                  F.count("natural_key").alias("total_transactions"),
                  F.sum("base_amount").cast(MONEY).alias("total_volume"),
                  F.sum("fee_amount").cast(MONEY).alias("total_fees"),
                  _mean("base_amount").alias("avg_transaction_size"),
                  F.count(F.when(is_buy, F.col("natural_key"))).alias("buy_transactions"),
                  F.count(F.when(is_sell, F.col("natural_key"))).alias("sell_transactions"),
                  _side_volume("BUY").cast(MONEY).alias("buy_volume"),
                  _side_volume("SELL").cast(MONEY).alias("sell_volume")))
    return daily.select(
        "order_date", "product_type", F.col("active_accounts").cast("bigint"),
        F.col("total_transactions").cast("bigint"), "total_volume", "total_fees",
        "avg_transaction_size", F.col("buy_transactions").cast("bigint"),
        F.col("sell_transactions").cast("bigint"), "buy_volume", "sell_volume",
        (F.col("buy_volume") - F.col("sell_volume")).cast(MONEY).alias("net_flow"),
        flow_status("buy_volume", "sell_volume").alias("flow_status"),
        safe_ratio("buy_transactions", "total_transactions").alias("buy_ratio"),
        safe_ratio("sell_transactions", "total_transactions").alias("sell_ratio"))


def daily_transaction_status(rows: DataFrame) -> DataFrame:
    """Per account and day over all orders: outcomes, volumes, rates and a success label.

    Status 0 counts as rejected; NULL and unknown codes count only in the total.
    """
    def n(code: int) -> Column:
        return F.count(F.when(F.col("status_code") == code, F.col("natural_key")))

    def vol(code: int) -> Column:
        return F.sum(F.when(F.col("status_code") == code, F.col("base_amount")).otherwise(F.lit(0)))

    daily = (rows.withColumn("status_date", order_day("create_date"))
             .groupBy("account_key", "status_date")
             .agg(F.count("natural_key").alias("total_transactions"),
                  n(1).alias("completed_transactions"), n(2).alias("pending_transactions"),
                  n(0).alias("rejected_transactions"),
                  vol(1).cast(MONEY).alias("completed_volume"),
                  vol(2).cast(MONEY).alias("pending_volume"),
                  vol(0).cast(MONEY).alias("rejected_volume")))
    out = daily.select(
        "account_key", "status_date", F.col("total_transactions").cast("bigint"),
        F.col("completed_transactions").cast("bigint"), F.col("pending_transactions").cast("bigint"),
        F.col("rejected_transactions").cast("bigint"), "completed_volume", "pending_volume",
        "rejected_volume",
        safe_ratio("completed_transactions", "total_transactions").alias("completion_rate"),
        safe_ratio("rejected_transactions", "total_transactions").alias("rejection_rate"))
    return out.withColumn("account_status", account_status("completion_rate", "total_transactions"))


def monthly_performance(rows: DataFrame) -> DataFrame:
    """Per calendar month and product: completed volume, fees, orders and active accounts."""
    return (completed(rows).withColumn("month", F.trunc(F.col("create_date").cast("date"), "month"))
            .groupBy("month", "product_type")
            .agg(F.sum("base_amount").cast(MONEY).alias("total_volume"),
                 F.sum("fee_amount").cast(MONEY).alias("total_fees"),
                 F.count("natural_key").cast("bigint").alias("total_orders"),
                 F.count_distinct("account_key").cast("bigint").alias("active_accounts")))


# Sketch size for approximate distinct counts: 2^14 registers keep the
# relative standard error near 0.8%, and small groups stay in the sketch's
# exact list mode.
HLL_LG_K = 14


def approx_distinct(c: str | Column) -> Column:
    """Mergeable HyperLogLog estimate of the distinct non-NULL values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def approx_daily_active_accounts(orders: DataFrame) -> DataFrame:
    """Approximate distinct accounts with a completed order per day, from first-loaded feed rows.

    The sketch skips empty strings, so every identifier gets a letter in front.
    """
    return (orders.where(F.col("status_code") == 1)
            .withColumn("order_date", order_day("creation_timestamp"))
            .groupBy("order_date")
            .agg(approx_distinct(F.concat(F.lit("u"), "user_identifier")).cast("bigint").alias("approx_active_accounts")))


def approx_product_active_accounts(rows: DataFrame) -> DataFrame:
    """Approximate distinct accounts per day and product, with exact order counts."""
    return (completed(rows).withColumn("order_date", order_day("create_date"))
            .groupBy("order_date", "product_type")
            .agg(approx_distinct("account_key").cast("bigint").alias("approx_active_accounts"),
                 F.count("natural_key").cast("bigint").alias("total_transactions")))


REPORTS = {
    "daily_account_activity": (daily_account_activity, ["account_key", "activity_date"], "activity_date"),
    "daily_account_positions": (daily_account_positions, ["account_key", "balance_date"], "balance_date"),
    "daily_product_activity": (daily_product_activity, ["account_key", "detail_date"], "detail_date"),
    "daily_product_metrics": (daily_product_metrics, ["order_date", "product_type"], "order_date"),
    "daily_transaction_status": (daily_transaction_status, ["account_key", "status_date"], "status_date"),
}

# Reports with running values: their daily columns, how the report follows from them, and which values sum up earlier days.
RUNNING = {
    "daily_account_activity": (activity_days, numbered_activity, ["active_days"]),
    "daily_account_positions": (position_days, running_positions,
                                ["daily_inbound", "daily_outbound", "daily_fees", "daily_transactions"]),
}
