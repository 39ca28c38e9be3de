"""The order fact: one row per order with six dimension keys and a gapless id."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.functions.labels import net_position_change, trim_key
from ingot.operators.keys import number_rows

FACT_COLUMNS: list[str] = [
    "id", "natural_key", "create_date", "update_date", "account_key", "approval_key",
    "category_key", "quote_amount", "base_amount", "current_balance", "execution_price",
    "direction_key", "operation_key", "executed_amount", "gross_amount", "fee_amount",
    "provider_key", "provider_quoted_price", "provider_fee", "net_position_change", "run_key_ref",
]

# Codes carried next to the fact so that reports need no second trip to the
# dimensions; each equals, NULL-safely, the code of the joined member.
REPORT_CODES: list[str] = ["status_code", "direction_code", "product_type"]

# Landing columns that the reports and the fact are made from.  An order's first copy is
# chosen among these, so that wide columns which nobody reads do not cross the network.
REPORT_SOURCE: list[str] = [
    "record_id", "creation_timestamp", "user_identifier", "status_code", "order_direction", "base_currency",
    "market_symbol", "base_amount", "fee_amount", "execution_price", "loaded_at", "run_key_ref",
]
FACT_SOURCE: list[str] = [
    *REPORT_SOURCE, "modification_timestamp", "order_type", "liquidity_provider", "time_validity", "quote_amount",
    "executed_amount", "total_quote_executed", "provider_quoted_price", "provider_fee",
]


def _lookup(rows: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]], key: str) -> DataFrame:
    """Inner join to a dimension on NULL-safe natural keys, adding its surrogate key.

    No broadcast hint: adaptive execution measures the dimension's actual
    size at run time and broadcasts it when it is small, otherwise the join
    shuffles; a hot account is split by the skew-join handling.
    """
    renamed = dim.select(F.col(key), *[F.col(d).alias(f"_dim_{d}") for _, d in pairs])
    cond = None
    for r, d in pairs:
        term = rows[r].eqNullSafe(renamed[f"_dim_{d}"])
        cond = term if cond is None else cond & term
    return rows.join(renamed, cond, "inner").drop(*[f"_dim_{d}" for _, d in pairs])


def fact_rows(orders: DataFrame, dims: dict[str, DataFrame],
              fee_in_base_keys: Iterable[int] = (19,), plain_keys: Iterable[int] = (18,),
              keep_codes: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Fact rows (without ``id``) for staged orders that hold one row per order.

    Orders whose code has no member drop out, as in an inner star join.
    With ``keep_codes`` the status, direction and product codes stay on each
    row for the reports; ``carry`` names extra columns of ``orders`` to keep.
    """
    rows = orders.select(
        "financial_event_id", "created_at", "modified_at", "user_identifier", "status_code",
        "order_direction", "order_type", "liquidity_provider", "quote_amount", "base_amount",
        "execution_price", "executed_amount", "total_quote_executed", "fee_amount",
        "provider_quoted_price", "provider_fee", "run_key_ref", *carry,
        trim_key("base_currency").alias("_product"), trim_key("trading_pair").alias("_pair"),
        trim_key("time_validity").alias("_validity"),
    )
    rows = _lookup(rows, dims["dim_customer"], [("user_identifier", "user_identifier")], "account_key")
    rows = _lookup(rows, dims["dim_status"], [("status_code", "status_code")], "approval_key")
    rows = _lookup(rows, dims["dim_category"], [("_product", "product_type"), ("_pair", "category_level_3"),
                                                ("_validity", "category_level_4")], "category_key")
    rows = _lookup(rows, dims["dim_side"], [("order_direction", "direction_code")], "direction_key")
    rows = _lookup(rows, dims["dim_order_type"], [("order_type", "operation_code")], "operation_key")
    rows = _lookup(rows, dims["dim_provider"], [("liquidity_provider", "provider_code")], "provider_key")
    out = rows.select(
        F.col("financial_event_id").alias("natural_key"),
        F.col("created_at").alias("create_date"),
        F.col("modified_at").alias("update_date"),
        "account_key", "approval_key", "category_key", "quote_amount", "base_amount",
        F.lit(None).cast("decimal(18,6)").alias("current_balance"),
        "execution_price", "direction_key", "operation_key", "executed_amount",
        F.col("total_quote_executed").alias("gross_amount"), "fee_amount", "provider_key",
        "provider_quoted_price", "provider_fee",
        net_position_change("category_key", "order_direction", "base_amount", "fee_amount",
                            "execution_price", fee_in_base_keys, plain_keys).alias("net_position_change"),
        "run_key_ref",
        *([F.col("status_code"), F.col("order_direction").alias("direction_code"),
           F.col("_product").alias("product_type")] if keep_codes else []),
        *carry,
    )
    return out


def coded_orders(orders: DataFrame, dim_customer: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Staged orders with their account's key, as the reports read them.

    Status, side, product and pair stand on each order as codes, equal to those
    of the dimension members they point at, so only customers are looked up.
    """
    rows = orders.select(
        "user_identifier", F.col("financial_event_id").alias("natural_key"), F.col("created_at").alias("create_date"),
        "base_amount", "fee_amount", "execution_price", "status_code", F.col("order_direction").alias("direction_code"),
        trim_key("base_currency").alias("product_type"), trim_key("trading_pair").alias("category_level_3"), *carry)
    return _lookup(rows, dim_customer, [("user_identifier", "user_identifier")], "account_key").drop("user_identifier")


def assign_ids(rows: DataFrame, start: int = 0, order_prefix: list[str] | None = None) -> DataFrame:
    """Gapless ids after ``start`` in ((prefix,) create_date, natural_key) order."""
    order = [*(order_prefix or []), "create_date", "natural_key"]
    numbered = number_rows(rows, order, "id", start=start)
    return numbered.select(*FACT_COLUMNS)


def report_input(fact: DataFrame, dim_status: DataFrame, dim_side: DataFrame,
                 dim_category: DataFrame) -> DataFrame:
    """Star join of a stored fact to the three small dimensions the reports read."""
    return (fact.join(dim_status.select("approval_key", "status_code"), "approval_key")
            .join(dim_side.select("direction_key", "direction_code"), "direction_key")
            .join(dim_category.select("category_key", "product_type"), "category_key"))
