"""Load runs and the incremental warehouse, replayed in one pass.

The warehouse is maintained run by run: each load run's rows update the
dimensions, then the fact, then the reports.  Replaying a whole landing table
that way would mean one chain of jobs per run.  Because every incremental
rule depends only on *which run first mentions a row* and on a running mark
over earlier runs, the state after the last run can be computed directly:

* a dimension member belongs to the first run that mentions it; keys follow
  (first run, natural key) and attributes come from that run's rows;
* an order enters the fact in the first run that mentions it unless its
  creation time is at or before the high-water mark, the largest creation
  time of all earlier runs (it is then late and never enters, since the
  mark only grows and an order's creation time does not change);
* a report day is written by the run that first reaches it, from the fact as
  it stood after that run.

The run table has one row per load run; it grows with the schedule, not with
the data, so it is broadcast.  Left to adaptive execution, the landing rows would
be shuffled by run before its size is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.labels import balance_status, order_day
from ingot.operators.dedup import first_per_key
from ingot.operators.scd2 import scd2_backfill
from ingot.plans import dimensions as dims
from ingot.plans import reports
from ingot.plans.fact import FACT_COLUMNS, FACT_SOURCE, REPORT_SOURCE, assign_ids, coded_orders, fact_rows
from ingot.plans.history import PROFILE_COLUMNS, STAGE_COLUMNS
from ingot.plans.reports import completed, daily_account_activity
from ingot.plans.staging import stage_orders
from ingot.session import scratch_path

RUN_ORDER = ["first_loaded_at", "run_key_ref"]


def load_runs(feed: DataFrame) -> DataFrame:
    """One row per load run, in load order.

    ``run_seq`` numbers runs by their first ``loaded_at``; ``high_water`` is
    the largest creation time among rows of all earlier runs (NULL for the
    first run).
    """
    runs = (feed.groupBy("run_key_ref")
            .agg(F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.max("creation_timestamp").alias("max_created")))
    order = Window.orderBy(*RUN_ORDER)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return (runs.withColumn("run_seq", F.row_number().over(order).cast("bigint"))
            .withColumn("high_water", F.max("max_created").over(earlier)))


def sequenced(feed: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Feed rows with their run's ``run_seq`` and ``high_water``."""
    runs = load_runs(feed) if runs is None else runs
    return feed.join(F.broadcast(runs.select("run_key_ref", "run_seq", "high_water")), "run_key_ref")


def first_arrivals(seq_feed: DataFrame) -> DataFrame:
    """Each order's first arrival: its copy in the first run that mentions it
    (earliest ``loaded_at`` within that run)."""
    return first_per_key(seq_feed, ["record_id"], ["run_seq", "loaded_at", "run_key_ref"])


def is_late() -> F.Column:
    """An arrival at or before the high-water mark of earlier runs."""
    return F.col("high_water").isNotNull() & (F.col("creation_timestamp") <= F.col("high_water"))


class Replay:
    """The incremental warehouse after every run of a landing table."""

    def __init__(self, feed: DataFrame):
        self.feed = feed
        self.runs = load_runs(feed)
        self.seq_feed = sequenced(feed, self.runs)

    def staged(self) -> DataFrame:
        """Staged rows of every run, each with its ``run_seq``."""
        return stage_orders(self.seq_feed, carry=["run_seq"])

    def dimension(self, spec: dims.Dimension) -> DataFrame:
        if hasattr(self, "_dims"):
            return self._dims[spec.name]
        return dims.replay_dimension(spec, self.staged(), "run_seq")

    @cached_property
    def coded_rows(self) -> DataFrame:
        """The fact's orders as the reports read them, with their admission ``run_seq``.

        Written once to the shared folder, since every report reads them several times.
        """
        staged = stage_orders(self.admitted(columns=REPORT_SOURCE), carry=["run_seq"])
        path = scratch_path(self.feed.sparkSession, "orders")
        coded_orders(staged, self.dimension(dims.CUSTOMER), carry=["run_seq"]).write.parquet(path)
        return self.feed.sparkSession.read.parquet(path)

    def read_orders(self, rows: DataFrame) -> None:
        """Let the reports read ``rows`` of a fact stored from :meth:`fact`, instead of the landing table again."""
        self.coded_rows = rows.join(F.broadcast(self.runs.select("run_key_ref", "run_seq")), "run_key_ref")

    @property
    def dims(self) -> dict[str, DataFrame]:
        if not hasattr(self, "_dims"):
            self._dims = dims.replay_all(self.staged(), "run_seq")
        return self._dims

    def arrivals(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Each order's first arrival, with the landing ``columns`` if they are given."""
        return first_arrivals(self.seq_feed.select(*columns, "run_seq", "high_water") if columns else self.seq_feed)

    def admitted(self, admit_late: bool = False, columns: Sequence[str] = FACT_SOURCE) -> DataFrame:
        """First arrivals that enter the fact, with their admission ``run_seq``."""
        arrivals = self.arrivals(columns)
        return arrivals if admit_late else arrivals.where(~is_late())

    def late(self) -> DataFrame:
        return self.arrivals().where(is_late())

    def fact_rows(self, admit_late: bool = False, keep_codes: bool = False) -> DataFrame:
        staged = stage_orders(self.admitted(admit_late), carry=["run_seq"])
        return fact_rows(staged, self.dims, keep_codes=keep_codes, carry=["run_seq"])

    def fact(self, admit_late: bool = False) -> DataFrame:
        """The fact after every run: ids continue run by run in (create_date, natural_key) order."""
        return assign_ids(self.fact_rows(admit_late), order_prefix=["run_seq"]).select(*FACT_COLUMNS)

    def _written(self, rows: DataFrame, completed_only: bool = True) -> DataFrame:
        """Rows that count in their day's stored report row.

        After each run a report is recomputed over the fact and only days
        after its stored largest day are merged, so a day keeps the values of
        the run that first reached it.  An order therefore counts exactly
        when no earlier run had reached its day; the mark per run is one row
        per run.
        """
        base = (completed(rows) if completed_only else rows).withColumn("_day", order_day("create_date"))
        per_run = base.groupBy("run_seq").agg(F.max("_day").alias("_run_max_day"))
        earlier = Window.orderBy("run_seq").rowsBetween(Window.unboundedPreceding, -1)
        marks = (self.runs.select("run_seq").join(per_run, "run_seq", "left")
                 .withColumn("_reached", F.max("_run_max_day").over(earlier))
                 .select("run_seq", "_reached"))
        return (base.join(F.broadcast(marks), "run_seq")
                .where(F.col("_reached").isNull() | (F.col("_day") > F.col("_reached")))
                .drop("_day", "_reached"))

    def account_activity(self) -> DataFrame:
        """The account activity report as merged run by run.

        Day numbers count every active day of the final fact: no order that
        enters after a day was written falls on an earlier day.
        """
        rows = self.coded_rows
        return daily_account_activity(self._written(rows), day_history=rows)

    def report(self, name: str) -> DataFrame:
        """Any of the five daily reports as merged run by run."""
        rows = self.coded_rows
        if name == "daily_account_activity":
            return daily_account_activity(self._written(rows), day_history=rows)
        if name == "daily_account_positions":
            return self._positions(rows)
        if name == "daily_transaction_status":
            return reports.daily_transaction_status(self._written(rows, completed_only=False))
        return reports.REPORTS[name][0](self._written(rows))

    def snapshot_history(self, name: str, report: DataFrame, check: str, valid_from: str, valid_to: str,
                         columns: list[str]) -> DataFrame:
        """The history that a snapshot after every run builds from a stored daily report.

        ``report`` is the report ``name`` as merged run by run.  Each of its days was
        written by the first run that reached it, so after a run an account's latest
        row is the last one that this run wrote, or else the one known before.
        Versions start at the run's time.
        """
        day = reports.REPORTS[name][2]
        days = (self._written(self.coded_rows).groupBy(order_day("create_date").alias(day))
                .agg(F.min("run_seq").alias("run_seq")).join(self.runs.select("run_seq", "first_loaded_at"), "run_seq"))
        last_of_run = Window.partitionBy("account_key", "run_seq").orderBy(F.col(day).desc())
        seen = (report.join(days, day).withColumn("_turn", F.row_number().over(last_of_run))
                .where("_turn = 1"))
        return scd2_backfill(seen, "account_key", "first_loaded_at", [check], valid_from, valid_to, columns)

    def stage_history(self, activity: DataFrame) -> DataFrame:
        """Account stages as a snapshot after every run would have recorded them."""
        return self.snapshot_history("daily_account_activity", activity, "account_stage",
                                     "stage_valid_from", "stage_valid_to", STAGE_COLUMNS)

    def profile_history(self, product_activity: DataFrame) -> DataFrame:
        """Trading profiles as a snapshot after every run would have recorded them."""
        return self.snapshot_history("daily_product_activity", product_activity, "activity_profile",
                                     "activity_valid_from", "activity_valid_to", PROFILE_COLUMNS)

    def _positions(self, rows: DataFrame) -> DataFrame:
        """Running positions as merged run by run: each stored day adds its own
        counted orders to the complete totals of the account's earlier days."""
        keys = ["account_key", "balance_date"]
        full = reports.daily_account_positions(rows)
        counted = reports.daily_account_positions(self._written(rows))
        before = Window.partitionBy("account_key").orderBy("balance_date").rowsBetween(
            Window.unboundedPreceding, -1)
        prior = full.select(*keys, *[F.sum(c).over(before).alias(f"_prior_{c}") for c in
                                     ("daily_inbound", "daily_outbound", "daily_fees", "daily_transactions")])

        def add(a: str, b: str):
            return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)) \
                .otherwise(F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0)))

        out = counted.select(*keys, "daily_inbound", "daily_outbound", "daily_fees",
                             "daily_transactions").join(prior, keys)
        out = out.select(
            *keys, "daily_inbound", "daily_outbound", "daily_fees", "daily_transactions",
            add("_prior_daily_inbound", "daily_inbound").cast(reports.MONEY).alias("total_inbound"),
            add("_prior_daily_outbound", "daily_outbound").cast(reports.MONEY).alias("total_outbound"),
            add("_prior_daily_fees", "daily_fees").cast(reports.MONEY).alias("total_fees"),
            add("_prior_daily_transactions", "daily_transactions").cast("bigint").alias("total_transactions"))
        out = out.withColumn("current_balance",
                             (F.col("total_inbound") - F.col("total_outbound")).cast(reports.MONEY))
        return out.withColumn("balance_status", balance_status("current_balance"))
