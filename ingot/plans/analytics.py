"""Analyses over the histories and reports: timelines, transitions, stays, daily monitor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.labels import ACCOUNT_STAGES
from ingot.functions.time import micros_between, ts_lit


def stage_timeline(history: DataFrame) -> DataFrame:
    """Each account's stages with their validity, in order."""
    return (history.select("account_key", "account_stage", "stage_valid_from", "stage_valid_to")
            .orderBy("account_key", "stage_valid_from"))


def profile_timeline(history: DataFrame) -> DataFrame:
    """Each account's trading profiles with their validity, in order."""
    return (history.select("account_key", "activity_profile", "activity_valid_from", "activity_valid_to")
            .orderBy("account_key", "activity_valid_from"))


def _transitions(history: DataFrame, state: str, start: str, names: tuple[str, str]) -> DataFrame:
    w = Window.partitionBy("account_key").orderBy(start)
    pairs = (history.select("account_key", start, F.col(state).alias(names[0]),
                            F.lead(state).over(w).alias(names[1]),
                            F.lead(start).over(w).alias("_next_start"))
             .where(F.col("_next_start").isNotNull()))
    return pairs.groupBy(*names).agg(F.count(F.lit(1)).alias("transitions"))


def stage_transitions(history: DataFrame) -> DataFrame:
    """Counts of moves between stages; a move to an earlier stage is flagged as backward."""
    counts = _transitions(history, "account_stage", "stage_valid_from", ("from_stage", "to_stage"))
    order = F.array(*[F.lit(s) for s in ACCOUNT_STAGES])
    backward = F.array_position(order, F.col("to_stage")) < F.array_position(order, F.col("from_stage"))
    return counts.select("from_stage", "to_stage", "transitions",
                         F.coalesce(backward, F.lit(False)).alias("backward"))


def profile_transitions(history: DataFrame) -> DataFrame:
    """Counts of moves between trading profiles."""
    return _transitions(history, "activity_profile", "activity_valid_from",
                        ("from_profile", "to_profile"))


def time_in_stage(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accounts reaching each stage, and mean and longest stay in days (open versions end at ``as_of``)."""
    end = F.coalesce(F.col("stage_valid_to"), ts_lit(as_of))
    days = micros_between(F.col("stage_valid_from"), end) / F.lit(86_400_000_000)
    return (history.withColumn("_days", days)
            .groupBy("account_stage")
            .agg(F.count_distinct("account_key").cast("bigint").alias("accounts"),
                 F.avg("_days").alias("avg_days"),
                 F.floor(F.max("_days")).cast("bigint").alias("max_days")))


def daily_activity_monitor(activity: DataFrame, product_activity: DataFrame) -> DataFrame:
    """Per day: active accounts, new accounts, and accounts trading several products actively."""
    profiles = product_activity.select("account_key", F.col("detail_date").alias("activity_date"),
                                       "activity_profile")
    joined = activity.join(profiles, ["account_key", "activity_date"], "left")
    return (joined.groupBy("activity_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_accounts"),
                 F.count_if(F.col("account_stage") == "New Account").cast("bigint").alias("new_accounts"),
                 F.count_if(F.col("activity_profile") == "Diversified Active").cast("bigint")
                 .alias("active_traders"))
            .orderBy("activity_date"))


def stage_stay_estimate(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Share of stays in each stage that last beyond each length in days, and the median stay.

    This is the product-limit estimate: a stay that has not ended counts as at
    risk up to its present length instead of as ended at ``as_of``.  There is one
    row per stage and length at which a stay ended; a stage nobody left has none.
    Stays are counted by length before any window, so windows are short.
    """
    end = F.coalesce(F.to_date("stage_valid_to"), F.to_date(ts_lit(as_of)))
    lengths = (history.groupBy("account_stage", F.date_diff(end, F.to_date("stage_valid_from")).cast("bigint").alias("stay_days"))
               .agg(F.count("*").alias("stays"), F.count("stage_valid_to").alias("ended")))
    stage = Window.partitionBy("account_stage")
    longer = stage.orderBy(F.desc("stay_days"))
    shares = (lengths.withColumn("at_risk", F.sum("stays").over(longer)).where("ended > 0")
              .withColumn("share_remaining", F.product(1 - F.col("ended") / F.col("at_risk")).over(stage.orderBy("stay_days"))))
    median = F.min(F.when(F.col("share_remaining") <= 0.5 + 1e-9, F.col("stay_days"))).over(stage)
    return shares.select("account_stage", "stay_days", "at_risk", "ended", "share_remaining", median.alias("median_days"))
