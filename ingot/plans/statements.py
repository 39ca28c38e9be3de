"""Monthly account statements: balances per metal and their value in dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.labels import order_day
from ingot.plans.reports import MONEY, completed


def account_statements(rows: DataFrame) -> DataFrame:
    """Opening balance, bought, sold, closing balance and its dollar value per account, product and month.

    An account's statements of a product run from its first completed order to
    the latest completed order of all accounts, quiet months included.  A month
    is valued at the newest positive price of the product's dollar pair up to
    its end.  Orders are reduced to account-months first, so the running
    balance reads one row per month however busy the account is.
    """
    done = completed(rows).withColumn("month", F.trunc(order_day("create_date"), "month"))
    last = done.agg(F.max("month").alias("_last"))  # one row

    def amount(side: str):
        return F.sum(F.when(F.col("direction_code") == side, F.coalesce("base_amount", F.lit(0))).otherwise(F.lit(0))).cast(MONEY)

    flows = (done.groupBy("account_key", "product_type", "month")
             .agg(amount("BUY").alias("bought"), amount("SELL").alias("sold")))
    # Each active month also stands for the quiet months up to the next one.
    own = Window.partitionBy("account_key", "product_type").orderBy("month")
    balances = (flows.withColumn("closing_balance", F.sum(F.col("bought") - F.col("sold")).over(own).cast(MONEY))
                .withColumn("_next", F.lead("month").over(own)).crossJoin(F.broadcast(last))
                .withColumn("_until", F.coalesce(F.add_months("_next", -1), "_last"))
                .withColumn("_at", F.explode(F.sequence("month", "_until", F.expr("interval 1 month")))))
    active = F.col("_at") == F.col("month")
    zero = F.lit(0).cast(MONEY)
    monthly = balances.select(
        "account_key", "product_type", F.col("_at").alias("month"),
        F.when(active, F.col("closing_balance") - F.col("bought") + F.col("sold")).otherwise(F.col("closing_balance"))
        .cast(MONEY).alias("opening_balance"),
        F.when(active, F.col("bought")).otherwise(zero).alias("bought"),
        F.when(active, F.col("sold")).otherwise(zero).alias("sold"), "closing_balance")
    return (monthly.join(closing_prices(done, last), ["product_type", "month"], "left")
            .withColumn("closing_value_usd", F.col("closing_balance").cast("double") * F.col("closing_price_usd").cast("double"))
            .select("account_key", "product_type", "month", "opening_balance", "bought", "sold", "closing_balance",
                    "closing_price_usd", "closing_value_usd"))


def closing_prices(done: DataFrame, last: DataFrame) -> DataFrame:
    """Newest dollar price per product at each month's end, carried over months without a trade."""
    pair = F.col("category_level_3")
    newest = (done.where(pair.endswith("/USD") & (F.col("execution_price") > 0))
              .groupBy(F.expr("left(category_level_3, length(category_level_3) - 4)").alias("product_type"), "month")
              .agg(F.max_by("execution_price", F.struct("create_date", "natural_key")).alias("closing_price_usd")))
    following = F.lead("month").over(Window.partitionBy("product_type").orderBy("month"))
    return (newest.withColumn("_next", following).crossJoin(F.broadcast(last))
            .withColumn("_until", F.coalesce(F.add_months("_next", -1), "_last"))
            .select("product_type", "closing_price_usd",
                    F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("month")))
