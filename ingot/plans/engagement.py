"""Reports on liquidity providers and on how long customers keep trading.

The provider reports read each order's first loaded copy in the landing table's
own columns, where the provider's code already stands, so they need no
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.labels import order_day

MONEY = "decimal(28,6)"


def provider_daily_flows(orders: DataFrame) -> DataFrame:
    """Completed orders, volume and fees per provider and day, with the provider's share of the day's volume.

    Codes are compared exactly and NULL is one provider.
    """
    money = lambda source, name: F.sum(source).cast(MONEY).alias(name)
    flows = (orders.where("status_code = 1")
             .groupBy(order_day("creation_timestamp").alias("order_date"), F.col("liquidity_provider").alias("provider_code"))
             .agg(F.count("*").alias("total_transactions"), money("base_amount", "total_volume"),
                  money("fee_amount", "total_fees"), money("provider_fee", "total_provider_fees")))
    day = F.sum("total_volume").over(Window.partitionBy("order_date"))
    return flows.withColumn("volume_share", F.when(day != 0, F.col("total_volume").cast("double") / day.cast("double")))


def provider_execution_quality(orders: DataFrame) -> DataFrame:
    """Completion rate, fill ratio and median slippage against the quote per provider and month.

    Slippage is positive when the price is worse for the account than the quote.
    """
    done = F.col("status_code") == 1
    sign = F.when(F.col("order_direction") == "BUY", 1.0).when(F.col("order_direction") == "SELL", -1.0)
    quote = F.col("provider_quoted_price").cast("double")
    slippage = F.when(done & (quote > 0), sign * (F.col("execution_price").cast("double") - quote) / quote)
    filled = done & F.col("executed_amount").isNotNull() & F.col("base_amount").isNotNull()
    asked = F.sum(F.when(filled, F.col("base_amount"))).cast("double")
    return (orders.groupBy(F.trunc(order_day("creation_timestamp"), "month").alias("month"),
                           F.col("liquidity_provider").alias("provider_code"))
            .agg(F.count("*").alias("total_orders"), F.count(F.when(done, 1)).alias("completed_orders"),
                 F.when(asked != 0, F.sum(F.when(filled, F.col("executed_amount"))).cast("double") / asked).alias("fill_ratio"),
                 F.median(slippage).alias("median_slippage"))
            .select("month", "provider_code", "total_orders", "completed_orders",
                    (F.col("completed_orders") / F.col("total_orders")).alias("completion_rate"), "fill_ratio", "median_slippage"))


def account_cohort_retention(activity: DataFrame) -> DataFrame:
    """Share of each week's new accounts that trade in every later week, up to the last active week.

    ``activity`` has ``account_key`` and ``activity_date``; weeks start on Monday.
    Accounts are reduced to their active weeks before they are counted.
    """
    weeks = activity.select("account_key", F.trunc("activity_date", "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("account_key"))
    counted = (weeks.withColumn("cohort_week", first)
               .withColumn("week_number", F.floor(F.datediff("week", "cohort_week") / 7))
               .groupBy("cohort_week", "week_number").agg(F.count("*").alias("active_accounts")))
    cohorts = counted.where("week_number = 0").select("cohort_week", F.col("active_accounts").alias("cohort_accounts"))
    grid = (cohorts.crossJoin(weeks.agg(F.max("week").alias("last")))  # one row
            .withColumn("week_number", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.datediff("last", "cohort_week") / 7)))))
    return (grid.join(counted, ["cohort_week", "week_number"], "left")
            .select("cohort_week", "week_number", "cohort_accounts", F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"))
            .withColumn("retention_rate", F.col("active_accounts") / F.col("cohort_accounts")))


def daily_account_sets(activity: DataFrame) -> DataFrame:
    """The accounts active on each day as bitmaps: ``activity_date, bucket, accounts``.

    Account keys are gapless, so a bitmap of 4 KB holds up to 32,768 accounts.
    Sets of several days are combined exactly without reading the activity again.
    """
    return (activity.groupBy("activity_date", F.bitmap_bucket_number("account_key").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("account_key")).alias("accounts")))


def active_accounts_by_period(days: DataFrame) -> DataFrame:
    """Distinct accounts active on each calendar day, in the 7 days and in the 30 days that end with it.

    ``days`` are the sets of ``daily_account_sets``.  Every day from the first to
    the last has a row, also without activity.  An empty table gives no rows.
    """
    def union_within(length: int):
        """Accounts of the last ``length`` days; buckets are counted one by one and then added up."""
        return F.bitmap_count(F.bitmap_or_agg(F.when(F.col("age") < length, F.col("accounts")).otherwise(F.lit(b""))))

    calendar = (days.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last")).where("first is not null")
                .select(F.explode(F.expr("sequence(first, last)")).alias("activity_date")))
    spread = (days.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
              .withColumn("activity_date", F.expr("date_add(activity_date, age)")))
    counted = (spread.groupBy("activity_date", "bucket")
               .agg(union_within(1).alias("daily"), union_within(7).alias("weekly"), union_within(30).alias("monthly"))
               .groupBy("activity_date").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")]))
    return (calendar.join(counted, "activity_date", "left")
            .select("activity_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"{c}_accounts") for c in ("daily", "weekly", "monthly")]))
