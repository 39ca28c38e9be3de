"""The warehouse's declared test suite, built from the row checks.

Each check returns violating rows.  :func:`quality_report` runs a suite in
one Spark job: every check is reduced to one count row and the counts are
unioned, so no violating row travels to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.functions.labels import account_stage, activity_profile, status_label
from ingot.functions.time import ts_lit
from ingot.operators import checks

FACT_REQUIRED = ["id", "natural_key", "create_date", "quote_amount", "base_amount", "execution_price",
                 "executed_amount", "gross_amount", "fee_amount", "account_key", "approval_key",
                 "category_key", "direction_key", "operation_key", "provider_key"]
FACT_AMOUNTS = ["quote_amount", "base_amount", "execution_price", "executed_amount", "gross_amount",
                "fee_amount", "provider_fee"]
FACT_LINKS = [("account_key", "dim_customer"), ("approval_key", "dim_status"),
              ("category_key", "dim_category"), ("direction_key", "dim_side"),
              ("operation_key", "dim_order_type"), ("provider_key", "dim_provider")]
DIM_KEYS = {"dim_customer": "account_key", "dim_status": "approval_key", "dim_side": "direction_key",
            "dim_order_type": "operation_key", "dim_category": "category_key",
            "dim_provider": "provider_key"}

# Allowed codes per dimension column.
ACCEPTED_CODES: list[tuple[str, str, list]] = [
    ("dim_status", "status_code", [0, 1, 2]),
    ("dim_side", "direction_code", ["BUY", "SELL"]),
    ("dim_order_type", "operation_code", ["MARKET", "LIMIT"]),
    ("dim_category", "product_type", ["GOLD", "SILVER"]),
    ("dim_category", "category_level_2", ["USD", "EUR", "GBP"]),
    ("dim_category", "category_level_4", ["GTC", "IOC", "FOK"]),
]


def fact_not_null(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Required fact columns that are NULL, including the account's user identifier."""
    users = dim_customer.select("account_key", F.col("user_identifier").alias("_user"))
    with_user = fact.join(users, "account_key", "left").withColumnRenamed("_user", "user_identifier")
    return checks.check_not_null(with_user, [*FACT_REQUIRED, "user_identifier"], ["natural_key"])


def fact_ranges(fact: DataFrame) -> DataFrame:
    return checks.check_accepted_range(fact, FACT_AMOUNTS, ["natural_key"], minimum=0)


def fact_rules(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Business rules: fee within gross, fill within size, sane times; a NULL operand passes."""
    rules = {
        "gross_ge_fee": F.col("gross_amount") >= F.col("fee_amount"),
        "executed_le_base": F.col("executed_amount") <= F.col("base_amount"),
        "created_not_future": F.col("create_date") <= ts_lit(as_of),
        "updated_after_created": F.col("update_date") >= F.col("create_date"),
    }
    return checks.check_expressions(fact, rules, ["natural_key"])


def fact_relationships(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    links = [(col, dims[name], col) for col, name in FACT_LINKS]
    return checks.check_relationships(fact, links, ["natural_key"])


def accepted_codes(dims: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for table, column, values in ACCEPTED_CODES:
        part = (checks.check_accepted_values(dims[table], column, values)
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value"))
        out = part if out is None else out.unionByName(part)
    return out


def unused_categories(dim_category: DataFrame, fact: DataFrame) -> DataFrame:
    """Categories with a trading pair that no fact row uses."""
    used = fact.select("category_key").distinct()
    return (dim_category.where(F.col("category_level_3").isNotNull())
            .join(used, "category_key", "left_anti")
            .select("category_key", "product_type", "category_level_3", "category_level_4"))


def sequential_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Gaps and repeats in the fact id and every dimension key."""
    targets = [("fact_orders", fact, "id")] + [(name, dims[name], key) for name, key in DIM_KEYS.items()]
    out = None
    for table, df, column in targets:
        part = (checks.check_sequential(df, column)
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "value", "previous_value"))
        out = part if out is None else out.unionByName(part)
    return out


def history_positive(stage_history: DataFrame, profile_history: DataFrame) -> DataFrame:
    a = (checks.check_positive(stage_history, ["activity_day_number"], ["account_key", "stage_valid_from"])
         .select(F.lit("account_stage_history").alias("table_name"), "column_name", "account_key",
                 F.col("stage_valid_from").alias("valid_from")))
    b = (checks.check_positive(profile_history, ["unique_products", "unique_directions", "total_transactions"],
                               ["account_key", "activity_valid_from"])
         .select(F.lit("product_activity_history").alias("table_name"), "column_name", "account_key",
                 F.col("activity_valid_from").alias("valid_from")))
    return a.unionByName(b)


def history_sequence(stage_history: DataFrame, profile_history: DataFrame) -> DataFrame:
    a = (checks.check_history_sequence(stage_history, "account_key", "stage_valid_from", "stage_valid_to")
         .select(F.lit("account_stage_history").alias("table_name"), "account_key", "valid_from"))
    b = (checks.check_history_sequence(profile_history, "account_key", "activity_valid_from",
                                       "activity_valid_to")
         .select(F.lit("product_activity_history").alias("table_name"), "account_key", "valid_from"))
    return a.unionByName(b)


# Per history: the counts that must be positive, and the labels that may occur.
HISTORY_COUNTS = {
    "account_stage_history": ["activity_day_number"],
    "product_activity_history": ["unique_products", "unique_directions", "total_transactions"],
}
HISTORY_LABELS = {
    "account_stage_history": ("account_stage", ["New Account", "First Week", "First Month", "Established"]),
    "product_activity_history": ("activity_profile", ["Diversified Active", "Single Product Active", "Moderate Activity",
                                                      "Low Activity"]),
}


def history_rules(table: str) -> dict[str, Column]:
    """What must hold in every row of a history: its period is not empty and its label follows from its counts."""
    if table == "account_stage_history":
        return {
            "valid_period": F.col("stage_valid_to").isNull() | (F.col("stage_valid_to") > F.col("stage_valid_from")),
            "first_day_not_after_day": F.to_date("first_activity_date") <= F.col("activity_date"),
            "stage_matches_rule": F.col("account_stage") == account_stage("activity_day_number"),
        }
    return {
        "valid_period": F.col("activity_valid_to").isNull() | (F.col("activity_valid_to") > F.col("activity_valid_from")),
        "profile_matches_rule": F.col("activity_profile") == activity_profile("total_transactions", "unique_products"),
    }


def history_row_tests(table: str, history: DataFrame) -> dict[str, Column]:
    """Violation tests of a history's rows, all counted in one pass."""
    label, values = HISTORY_LABELS[table]
    tests = {f"not_null:{c}": F.col(c).isNull() for c in required_columns(history)}
    tests[f"accepted_values:{label}"] = ~F.col(label).isin(values)
    tests |= {f"positive:{c}": F.col(c) <= 0 for c in HISTORY_COUNTS[table]}
    tests |= {f"expression:{name}": ~holds for name, holds in history_rules(table).items()}
    return {name: F.coalesce(broken, F.lit(False)) for name, broken in tests.items()}


# Columns of dimensions and histories that may be NULL.
OPTIONAL_COLUMNS = {"category_level_4", "is_active", "insert_timestamp", "scd_id", "stage_valid_to", "activity_valid_to"}


def required_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in OPTIONAL_COLUMNS]


def wrong_labels(df: DataFrame) -> dict[str, Column]:
    """Per label column of ``df``, whether a row's label breaks the rule for its own values."""
    rules = {
        "provider_status": lambda: ~F.col("provider_status").isin("Active", "Inactive", "Suspended"),
        "status_detail": lambda: ~F.col("status_detail").eqNullSafe(status_label("status_code")),
        "account_stage": lambda: ~F.col("account_stage").eqNullSafe(account_stage("activity_day_number")),
        "activity_profile": lambda: ~F.col("activity_profile").eqNullSafe(
            activity_profile("total_transactions", "unique_products")),
    }
    return {c: F.coalesce(rule(), F.lit(False)) for c, rule in rules.items() if c in df.columns}


UNIQUE_COLUMNS = {
    "dim_customer": [["account_key"], ["user_identifier"]],
    "dim_status": [["approval_key"], ["status_code"]],
    "dim_side": [["direction_key"], ["direction_code"]],
    "dim_order_type": [["operation_key"], ["operation_code"]],
    "dim_category": [["category_key"], ["product_type", "category_level_3", "category_level_4"]],
    "dim_provider_registry": [["provider_key"], ["provider_code"]],
    "fact_orders": [["id"], ["natural_key"], ["natural_key", "create_date"]],
}


def table_tests(dims: Mapping[str, DataFrame], fact: DataFrame, histories: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of the column tests on dimensions, fact and histories, passing tests included.

    The row tests of a table are counted together in one pass over it.
    """
    counts = []

    def add(table: str, counted: DataFrame, tests: list[tuple[str, str]]) -> None:
        rows = F.array(*[F.struct(F.lit(test).alias("test_name"), F.lit(column).alias("column_name"),
                                  F.col(f"_{i}").alias("failures")) for i, (test, column) in enumerate(tests)])
        counts.append(counted.select(F.lit(table).alias("table_name"), F.inline(rows)))

    for table, df in {**dims, **histories}.items():
        tests = {("not_null", c): F.col(c).isNull() for c in required_columns(df)}
        tests |= {("label", c): broken for c, broken in wrong_labels(df).items()}
        add(table, df.agg(*[F.count_if(broken).alias(f"_{i}") for i, broken in enumerate(tests.values())]), list(tests))
    for table, df in histories.items():
        unknown = df.join(dims["dim_customer"].select("account_key"), "account_key", "left_anti")
        add(table, unknown.agg(F.count("*").alias("_0")), [("relationship", "account_key")])
    for table, df in {**dims, "fact_orders": fact}.items():
        for columns in UNIQUE_COLUMNS[table]:
            repeated = (checks.check_unique(df, columns[0]) if len(columns) == 1
                        else checks.check_unique_combination(df, columns))
            add(table, repeated.agg(F.count("*").alias("_0")), [("unique", ",".join(columns))])
    return (reduce(DataFrame.unionByName, counts)
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


@dataclass(frozen=True)
class Check:
    """One declared test: violating rows of ``violations``.

    Row-level checks of one table share a ``group``: a single pass over the
    table tags each row with the rules it breaks (``check_name``), and the
    counts per rule come from one aggregation.
    """

    table: str
    name: str
    violations: DataFrame | None = None
    group: DataFrame | None = None


def row_checks(table: str, df: DataFrame, rules: Mapping[str, Column]) -> list[Check]:
    """Row-level rules (name -> violation test) of one table, evaluated in one pass."""
    tagged = checks._broken(df, rules, "check_name").select("check_name")
    return [Check(table, name, group=tagged) for name in rules]


def declared_suite(feed: DataFrame, dims: Mapping[str, DataFrame], fact: DataFrame,
                   stage_history: DataFrame, profile_history: DataFrame,
                   as_of: dt.datetime) -> list[Check]:
    """Every declared test of source, dimensions, fact and histories."""
    suite: list[Check] = row_checks("order_feed", feed, {
        "not_null:record_id": F.col("record_id").isNull(),
        "not_null:creation_timestamp": F.col("creation_timestamp").isNull()})
    suite.append(Check("order_feed", "unique_combination:record_id,creation_timestamp",
                       checks.check_unique_combination(feed, ["record_id", "creation_timestamp"])))
    natural = {"dim_customer": ["user_identifier"], "dim_status": ["status_code"],
               "dim_side": ["direction_code"], "dim_order_type": ["operation_code"],
               "dim_category": ["product_type", "category_level_3", "category_level_4"],
               "dim_provider": ["provider_code"]}
    described = {"dim_customer": ["user_identifier", "user_email"], "dim_status": ["status_code", "status_detail"],
                 "dim_side": ["direction_code", "direction_description"],
                 "dim_order_type": ["operation_code", "operation_description"],
                 "dim_provider": ["provider_code", "provider_name"]}
    accepted = {"dim_status": {"accepted_values:status_detail": F.coalesce(
        ~F.col("status_detail").isin("Cancelled", "Completed", "Pending", "Unknown"), F.lit(False))}}
    for table, column, values in ACCEPTED_CODES:
        accepted.setdefault(table, {})[f"accepted_values:{column}"] = F.coalesce(
            ~F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    accepted.setdefault("dim_provider", {})["accepted_values:provider_status"] = F.coalesce(
        ~F.col("provider_status").isin(["Active", "Inactive", "Suspended"]), F.lit(False))
    for name, key in DIM_KEYS.items():
        d = dims[name]
        rules = {**{f"not_null:{c}": F.col(c).isNull() for c in required_columns(d)}, **accepted.get(name, {}),
                 **{f"label:{c}": broken for c, broken in wrong_labels(d).items() if c != "provider_status"}}
        suite += row_checks(name, d, rules)
        suite.append(Check(name, f"unique:{key}", checks.check_unique(d, key)))
        suite.append(Check(name, f"sequential:{key}", checks.check_sequential(d, key)))
        cols = natural[name]
        unique = checks.check_unique(d, cols[0]) if len(cols) == 1 else checks.check_unique_combination(d, cols)
        suite.append(Check(name, f"unique:{','.join(cols)}", unique))
        if name in described:
            suite.append(Check(name, f"unique:{','.join(described[name])}",
                               checks.check_unique_combination(d, described[name])))
    suite.append(Check("dim_category", "relationship_where:category_key",
                       unused_categories(dims["dim_category"], fact)))
    users = dims["dim_customer"].select("account_key", F.col("user_identifier").alias("_user"))
    with_user = fact.join(users, "account_key", "left").withColumnRenamed("_user", "user_identifier")
    fact_rules_ = {f"not_null:{c}": F.col(c).isNull() for c in [*FACT_REQUIRED, "user_identifier"]}
    fact_rules_.update({f"accepted_range:{c}": F.coalesce(F.col(c) < 0, F.lit(False)) for c in FACT_AMOUNTS})
    fact_rules_.update({
        "expression:gross_ge_fee": F.coalesce(F.col("gross_amount") < F.col("fee_amount"), F.lit(False)),
        "expression:executed_le_base": F.coalesce(F.col("executed_amount") > F.col("base_amount"), F.lit(False)),
        "expression:created_not_future": F.coalesce(F.col("create_date") > ts_lit(as_of), F.lit(False)),
        "expression:updated_after_created": F.coalesce(F.col("update_date") < F.col("create_date"), F.lit(False)),
    })
    suite += row_checks("fact_orders", with_user, fact_rules_)
    suite.append(Check("fact_orders", "unique:id", checks.check_unique(fact, "id")))
    suite.append(Check("fact_orders", "unique:natural_key", checks.check_unique(fact, "natural_key")))
    suite.append(Check("fact_orders", "unique:natural_key,create_date",
                       checks.check_unique_combination(fact, ["natural_key", "create_date"])))
    suite.append(Check("fact_orders", "sequential:id", checks.check_sequential(fact, "id")))
    rel = fact_relationships(fact, dims).select(F.concat(F.lit("relationship:"), "column_name").alias("check_name"))
    suite += [Check("fact_orders", f"relationship:{c}", group=rel) for c, _ in FACT_LINKS]
    for table, hist, start, end in [
            ("account_stage_history", stage_history, "stage_valid_from", "stage_valid_to"),
            ("product_activity_history", profile_history, "activity_valid_from", "activity_valid_to")]:
        suite.append(Check(table, "relationship:account_key",
                           checks.check_relationship(hist, "account_key", dims["dim_customer"], "account_key",
                                                     ["account_key"])))
        suite += row_checks(table, hist, history_row_tests(table, hist))
        suite.append(Check(table, "unique:scd_id", checks.check_unique(hist, "scd_id")))
        suite.append(Check(table, "history_sequence", checks.check_history_sequence(hist, "account_key", start, end)))
    return suite


def quality_report(suite: list[Check], warn_only: frozenset[str] = frozenset()) -> DataFrame:
    """``(table_name, check_name, failures, status)`` for every check, in one job.

    Row-check groups are counted once per group with one aggregation;
    other checks are reduced to one count row each.  Only counts leave the
    executors.
    """
    spark = suite[0].violations.sparkSession if suite[0].violations is not None else suite[0].group.sparkSession
    parts = []
    grouped: dict[int, tuple[str, DataFrame, list[str]]] = {}
    for check in suite:
        if check.group is not None:
            grouped.setdefault(id(check.group), (check.table, check.group, []))[2].append(check.name)
        else:
            parts.append(check.violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                         .select(F.lit(check.table).alias("table_name"), F.lit(check.name).alias("check_name"),
                                 "failures"))
    for table, frame, names in grouped.values():
        declared = spark.createDataFrame([(n,) for n in names], "check_name string")
        counts = frame.groupBy("check_name").agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        parts.append(declared.join(counts, "check_name", "left")
                     .select(F.lit(table).alias("table_name"), "check_name",
                             F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("check_name").isin(list(warn_only)), "warn").otherwise("fail"))
    return out.withColumn("status", status)
