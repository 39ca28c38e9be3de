"""Audits of the landing table: per-run load summary, late arrivals, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.functions.time import ts_lit, whole_seconds_between
from ingot.operators.dedup import first_loaded
from ingot.plans.ingest import cursor_values
from ingot.plans.replay import Replay, load_runs


def load_run_summary(feed: DataFrame) -> DataFrame:
    """Per run: rows, distinct orders, orders already landed by an earlier run, time spans."""
    runs = load_runs(feed)
    per_run = (feed.groupBy("run_key_ref")
               .agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"),
                    F.count_distinct("record_id").cast("bigint").alias("distinct_orders"),
                    F.min("creation_timestamp").alias("min_created"),
                    F.max("creation_timestamp").alias("max_created")))
    pairs = (feed.select("record_id", "run_key_ref").distinct()
             .join(runs.select("run_key_ref", "first_loaded_at"), "run_key_ref"))
    first_seen = pairs.groupBy("record_id").agg(F.min("first_loaded_at").alias("_first_seen"))
    reloaded = (pairs.join(first_seen, "record_id")
                .where(F.col("_first_seen") < F.col("first_loaded_at"))
                .groupBy("run_key_ref").agg(F.count(F.lit(1)).cast("bigint").alias("reloaded_orders")))
    return (per_run.join(runs.select("run_key_ref", "first_loaded_at", "last_loaded_at"), "run_key_ref")
            .join(reloaded, "run_key_ref", "left")
            .select("run_key_ref", "rows_loaded", "distinct_orders",
                    F.coalesce("reloaded_orders", F.lit(0)).cast("bigint").alias("reloaded_orders"),
                    "first_loaded_at", "last_loaded_at", "min_created", "max_created"))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Orders an incremental fact load drops as late, with how late they were."""
    late = Replay(feed).late()
    return late.select("record_id", "creation_timestamp", "run_key_ref", "loaded_at", "high_water",
                       whole_seconds_between(F.col("creation_timestamp"), F.col("high_water"))
                       .alias("lateness_seconds"))


def reconcile_staging_fact(feed: DataFrame, fact: DataFrame) -> DataFrame:
    """Landed orders missing from the fact, with their first landing."""
    firsts = first_loaded(feed)
    span = feed.groupBy("record_id").agg(F.min("creation_timestamp").alias("creation_timestamp"),
                                         F.min("loaded_at").alias("first_loaded_at"))
    missing = firsts.select("record_id", "run_key_ref").join(
        fact.select(F.col("natural_key").alias("record_id")), "record_id", "left_anti")
    return missing.join(span, "record_id").select("record_id", "creation_timestamp", "first_loaded_at",
                                                   "run_key_ref")


def reconcile_balances(fact_rows_with_codes: DataFrame, positions: DataFrame) -> DataFrame:
    """Accounts whose last report balance differs from the signed sum of their completed orders."""
    signed = F.when(F.col("direction_code") == "BUY", F.col("base_amount")) \
        .when(F.col("direction_code") == "SELL", -F.col("base_amount")).otherwise(F.lit(0))
    fact_side = (fact_rows_with_codes.where(F.col("status_code") == 1)
                 .groupBy("account_key").agg(F.sum(signed).cast("decimal(28,6)").alias("fact_balance")))
    report_side = (positions.groupBy("account_key")
                   .agg(F.max_by("current_balance", "balance_date").alias("report_balance")))
    both = report_side.join(fact_side, "account_key", "full_outer")
    return (both.where(~F.col("report_balance").eqNullSafe(F.col("fact_balance")))
            .select("account_key", F.col("report_balance").cast("decimal(28,6)"), "fact_balance"))


COMPARED = ["creation_timestamp", "user_identifier", "status_code", "base_currency", "order_direction", "base_amount", "fee_amount"]
ORDERS_PER_GROUP = 64


def reconcile_source_landing(feed: DataFrame, source: DataFrame, begin: dt.datetime) -> DataFrame:
    """Orders that are missing from the landing table, repeated in it, gone from the source or landed with old values.

    Covers the orders created from ``begin`` up to the landing table's cursor, in
    either table, and judges each by all its rows.  Returns ``record_id, problem,
    changed_columns``; a correct order has no row.

    Groups of neighbouring ids are compared first by a count and an additive hash
    of their rows, which tasks sum up before anything is shuffled.  Only groups
    that differ are joined order by order.
    """
    group = F.floor(F.col("record_id") / ORDERS_PER_GROUP).alias("id_group")
    landed = feed.select("record_id", *COMPARED, "loaded_at", "run_key_ref")
    current = source.select("record_id", *COMPARED)

    def prints(rows: DataFrame, sign: int) -> DataFrame:
        # Split in halves, so that sums of any number of hashes stay exact.
        own = F.xxhash64("record_id", *COMPARED, *[F.col(c).isNull() for c in COMPARED])
        return rows.select(group, F.lit(sign).alias("rows"), (sign * own.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
                           (sign * F.shiftright(own, 32)).alias("high"))

    differing = (prints(landed, 1).unionByName(prints(current, -1)).groupBy("id_group")
                 .agg(*[F.sum(c).alias(c) for c in ("rows", "low", "high")]).where("rows != 0 or low != 0 or high != 0").select("id_group"))

    last, last_id = cursor_values(feed)
    t = F.col("creation_timestamp")
    due = (t >= ts_lit(begin)) & ((t < ts_lit(last)) | ((t == ts_lit(last)) & (F.col("record_id") <= last_id)))
    values = F.struct(*COMPARED)
    copies = (landed.withColumn("id_group", group).join(differing, "id_group", "left_semi").groupBy("record_id")
              .agg(F.count("*").alias("copies"), F.max_by(values, F.struct("loaded_at", "run_key_ref")).alias("landed"),
                   F.bool_or(due).alias("landed_due")))
    orders = (current.withColumn("id_group", group).join(differing, "id_group", "left_semi")
              .select("record_id", values.alias("current"), due.alias("current_due")))
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"landed.{c}").eqNullSafe(F.col(f"current.{c}")), F.lit(c)) for c in COMPARED])))
    both = F.col("landed").isNotNull() & F.col("current").isNotNull()
    problems = F.array_compact(F.array(
        F.when(F.col("landed").isNull(), F.lit("missing")), F.when(F.col("current").isNull(), F.lit("vanished")),
        F.when(F.col("copies") > 1, F.lit("repeated")), F.when(both & (F.size("changed") > 0), F.lit("changed"))))
    return (copies.join(orders, "record_id", "full_outer").where("coalesce(landed_due, false) or coalesce(current_due, false)")
            .withColumn("changed", changed).select("record_id", F.explode(problems).alias("problem"), "changed")
            .select("record_id", "problem", F.when(F.col("problem") == "changed", F.col("changed")).alias("changed_columns")))
