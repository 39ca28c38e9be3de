"""Labels, ratios and business rules as built-in column expressions.

Everything here returns a ``Column`` made of JVM-side functions, so the
expressions stay inside whole-stage code generation.  In each ``CASE`` the
first match wins and a NULL input falls through to the last label.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle stages in the order an account passes through them.
ACCOUNT_STAGES: tuple[str, ...] = ("New Account", "First Week", "First Month", "Established")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp; the grain of every daily report."""
    return F.to_date(_col(ts))


def trim_key(c: Column | str) -> Column:
    """Strip leading and trailing spaces; case is kept."""
    return F.trim(_col(c))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` in double precision, NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def status_label(code: Column | str) -> Column:
    """Label of an order status code: 0 Cancelled, 1 Completed, 2 Pending."""
    c = _col(code)
    return (F.when(c == 0, "Cancelled").when(c == 1, "Completed")
            .when(c == 2, "Pending").otherwise("Unknown"))


def side_label(code: Column | str) -> Column:
    """Label of an order direction; codes compare exactly, so ``buy`` is Unknown."""
    c = _col(code)
    return F.when(c == "BUY", "Buy Order").when(c == "SELL", "Sell Order").otherwise("Unknown")


def type_label(code: Column | str) -> Column:
    """Label of an order type code."""
    c = _col(code)
    return F.when(c == "MARKET", "Market Order").when(c == "LIMIT", "Limit Order").otherwise("Unknown")


def account_stage(day_number: Column | str) -> Column:
    """Lifecycle stage from the number of the account's active day."""
    n = _col(day_number)
    return (F.when(n == 1, ACCOUNT_STAGES[0]).when(n <= 7, ACCOUNT_STAGES[1])
            .when(n <= 30, ACCOUNT_STAGES[2]).otherwise(ACCOUNT_STAGES[3]))


def balance_status(balance: Column | str) -> Column:
    """Sign of a running balance."""
    b = _col(balance)
    return F.when(b > 0, "Positive").when(b < 0, "Negative").otherwise("Zero")


def activity_profile(transactions: Column | str, products: Column | str) -> Column:
    """Trading profile of an account-day from its order count and distinct products."""
    n, p = _col(transactions), _col(products)
    return (F.when((n >= 10) & (p > 1), "Diversified Active")
            .when((n >= 10) & (p == 1), "Single Product Active")
            .when(n >= 5, "Moderate Activity")
            .otherwise("Low Activity"))


def flow_status(buy_volume: Column | str, sell_volume: Column | str) -> Column:
    """Direction of a product's net flow."""
    b, s = _col(buy_volume), _col(sell_volume)
    return F.when(b > s, "Net Inflow").when(s > b, "Net Outflow").otherwise("Balanced")


def account_status(completion_rate: Column | str, total: Column | str) -> Column:
    """Success label of an account-day from its completion rate."""
    r, n = _col(completion_rate), _col(total)
    return (F.when(n == 0, "Inactive").when(r >= 0.9, "High Success")
            .when(r >= 0.7, "Moderate Success").otherwise("Needs Review"))


def net_position_change(category_key: Column | str, direction: Column | str,
                        base_amount: Column | str, fee_amount: Column | str,
                        price: Column | str,
                        fee_in_base_keys: Iterable[int] = (19,),
                        plain_keys: Iterable[int] = (18,)) -> Column:
    """Signed change of an account's metal position caused by one order.

    A buy in a category whose fee is paid in metal adds ``base - fee / price``;
    a buy in a plain category adds ``base``; a sell in either removes ``base``.
    Other categories give NULL, and so does a zero price.  Which category keys
    play which part is a parameter, since keys depend on load order.
    """
    k, d = _col(category_key), _col(direction)
    base = _col(base_amount).cast("double")
    fee_keys, plain = list(fee_in_base_keys), list(plain_keys)
    tracked = k.isin(fee_keys + plain)
    return (F.when(k.isin(fee_keys) & (d == "BUY"),
                   base - F.try_divide(_col(fee_amount).cast("double"), _col(price).cast("double")))
            .when(k.isin(plain) & (d == "BUY"), base)
            .when(tracked & (d == "SELL"), -base)
            .otherwise(F.lit(None).cast("double")))
