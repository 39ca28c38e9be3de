"""One entry point per published query.

Each function takes a Spark session and the folder that holds the Parquet
tables (``order_feed``, ``order_source``, ``provider_registry``) and returns
a DataFrame.  Parameters that a scheduled run would pass (run times, windows)
default to the values the queries are published with and can be overridden.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.time import ts_lit
from ingot.operators import checks, merge
from ingot.operators.dedup import first_loaded
from ingot.plans import (analytics, audit, corrections, engagement, gains, history, identities, ingest, maintenance, quality,
                         quality_trend as trends, replay, reports, staging, statements, warehouse)
from ingot.plans import dimensions as dims
from ingot.plans.fact import FACT_COLUMNS, FACT_SOURCE, REPORT_SOURCE, assign_ids, coded_orders, fact_rows
from ingot.plans.staging import stage_orders as _stage
from ingot.session import path_exists, scratch_path
from ingot.sources.tables import Landing, read_feed, read_registry, read_source, table_path


class FirstLoad:
    """Every landing-table row as one first load: staged rows, dimensions and fact."""

    def __init__(self, spark: SparkSession, tables: str):
        self.spark = spark
        self.tables = tables
        self.feed = read_feed(spark, table_path(tables, "order_feed"))

    @cached_property
    def staged(self) -> DataFrame:
        return _stage(self.feed)

    @cached_property
    def customers(self) -> DataFrame:
        return dims.build_dimension(dims.CUSTOMER, self.staged)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return dims.build_all(self.staged, self.customers)

    @cached_property
    def orders(self) -> DataFrame:
        """One staged row per order, as the fact reads it: its first loaded copy."""
        return _stage(first_loaded(self.feed.select(*FACT_SOURCE)))

    @cached_property
    def report_rows(self) -> DataFrame:
        return coded_orders(_stage(first_loaded(self.feed.select(*REPORT_SOURCE))), self.customers)

    @cached_property
    def unnumbered_fact(self) -> DataFrame:
        return fact_rows(self.orders, self.dims)

    @cached_property
    def fact(self) -> DataFrame:
        return assign_ids(self.unnumbered_fact)


def _store(spark: SparkSession, root: str | None = None) -> warehouse.Store:
    """The warehouse at ``root``, or a new one in the shared checkpoint folder."""
    return warehouse.Store(root or scratch_path(spark, "warehouse"))


def _merged_report(spark: SparkSession, tables: str, name: str, store_root: str | None) -> DataFrame:
    """Compute a report over all orders, merge it into the stored one by key, and return that."""
    build, keys, day = reports.REPORTS[name]
    report = build(FirstLoad(spark, tables).report_rows)
    store = _store(spark, store_root)
    store.merge_days(report, name, keys, day)
    return store.read_like(spark, name, report)


def _published(spark: SparkSession, df: DataFrame, name: str, store_root: str | None = None) -> DataFrame:
    """Write a new version of a stored table and return it."""
    store = _store(spark, store_root)
    store.publish(df, name)
    return store.read(spark, name)


# -- staging and dimensions -------------------------------------------------------------------

def stage_orders(spark: SparkSession, tables: str) -> DataFrame:
    """The landing table under the warehouse's names, every row, values unchanged."""
    return _stage(read_feed(spark, table_path(tables, "order_feed")))


def deduplicate_feed(spark: SparkSession, tables: str) -> DataFrame:
    """One landing row per order: the first loaded copy."""
    return first_loaded(read_feed(spark, table_path(tables, "order_feed")))


def dim_customer(spark: SparkSession, tables: str) -> DataFrame:
    """One key per user identifier, with the first known email."""
    return FirstLoad(spark, tables).customers


def dim_status(spark: SparkSession, tables: str) -> DataFrame:
    """One key per status code, with its label."""
    return dims.build_dimension(dims.STATUS, FirstLoad(spark, tables).staged)


def dim_side(spark: SparkSession, tables: str) -> DataFrame:
    """One key per order direction code, with its label."""
    return dims.build_dimension(dims.SIDE, FirstLoad(spark, tables).staged)


def dim_order_type(spark: SparkSession, tables: str) -> DataFrame:
    """One key per order type code, with its label."""
    return dims.build_dimension(dims.ORDER_TYPE, FirstLoad(spark, tables).staged)


def dim_category(spark: SparkSession, tables: str) -> DataFrame:
    """One key per trimmed (metal, trading pair, validity)."""
    return dims.build_dimension(dims.CATEGORY, FirstLoad(spark, tables).staged)


def dim_provider(spark: SparkSession, tables: str) -> DataFrame:
    """One key per liquidity provider code seen in the orders."""
    return dims.build_dimension(dims.PROVIDER, FirstLoad(spark, tables).staged)


def dim_provider_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Provider dimension with names, flags and status from the registry."""
    base = dims.build_dimension(dims.PROVIDER, FirstLoad(spark, tables).staged)
    return dims.enrich_providers(base, read_registry(spark, table_path(tables, "provider_registry")))


# -- fact and reports ----------------------------------------------------------------------------

def fact_orders(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """The order fact of a first load, written by creation day."""
    fact = FirstLoad(spark, tables).fact
    store = _store(spark, store_root)
    warehouse.write_fact(store, fact, mode="overwrite")
    return store.read_like(spark, "fact_orders", fact)


def daily_account_activity(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    return _merged_report(spark, tables, "daily_account_activity", store_root)


def daily_account_positions(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    return _merged_report(spark, tables, "daily_account_positions", store_root)


def daily_product_activity(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    return _merged_report(spark, tables, "daily_product_activity", store_root)


def daily_product_metrics(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    return _merged_report(spark, tables, "daily_product_metrics", store_root)


def daily_transaction_status(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    return _merged_report(spark, tables, "daily_transaction_status", store_root)


def monthly_performance(spark: SparkSession, tables: str) -> DataFrame:
    return reports.monthly_performance(FirstLoad(spark, tables).report_rows)


def approx_daily_active_accounts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_daily_active_accounts(deduplicate_feed(spark, tables))


def approx_product_active_accounts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_product_active_accounts(FirstLoad(spark, tables).report_rows)


def provider_daily_flows(spark: SparkSession, tables: str) -> DataFrame:
    return engagement.provider_daily_flows(deduplicate_feed(spark, tables))


def provider_execution_quality(spark: SparkSession, tables: str) -> DataFrame:
    return engagement.provider_execution_quality(deduplicate_feed(spark, tables))


def account_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return engagement.account_cohort_retention(daily_account_activity(spark, tables))


def account_statements(spark: SparkSession, tables: str) -> DataFrame:
    return statements.account_statements(FirstLoad(spark, tables).report_rows)


# -- histories and analyses ----------------------------------------------------------------------

# Run times the published history queries are stated for.
HISTORY_CUTOFF = dt.date(2024, 3, 15)
SNAPSHOT_AS_OF = dt.datetime(2024, 3, 29, 1, 0, 0)
SOURCE_BEGINS = dt.datetime(2024, 3, 27)
STAY_AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0)


def _activity(load: FirstLoad) -> DataFrame:
    return reports.daily_account_activity(load.report_rows)


def _product_activity(load: FirstLoad) -> DataFrame:
    return reports.daily_product_activity(load.report_rows)


def account_stage_backfill(spark: SparkSession, tables: str) -> DataFrame:
    return _published(spark, history.account_stage_backfill(_activity(FirstLoad(spark, tables))), "account_stage_history")


def product_activity_backfill(spark: SparkSession, tables: str) -> DataFrame:
    return _published(spark, history.product_activity_backfill(_product_activity(FirstLoad(spark, tables))),
                      "product_activity_history")


def account_stage_history(spark: SparkSession, tables: str,
                          cutoff: dt.date = HISTORY_CUTOFF,
                          as_of: dt.datetime = SNAPSHOT_AS_OF, store_root: str | None = None) -> DataFrame:
    """History backfilled from days before ``cutoff``, then one snapshot at ``as_of`` merged into it."""
    store = _store(spark, store_root)
    activity = daily_account_activity(spark, tables, store.root)
    name = "account_stage_history"
    store.publish(history.account_stage_backfill(activity.where(F.col("activity_date") < F.lit(cutoff))), name)
    store.update_history(spark, name, lambda stored: history.account_stage_snapshot(stored, activity, as_of))
    return store.read(spark, name)


def product_activity_history(spark: SparkSession, tables: str,
                             cutoff: dt.date = HISTORY_CUTOFF,
                             as_of: dt.datetime = SNAPSHOT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Profile history backfilled from days before ``cutoff``, then one snapshot at ``as_of`` merged into it."""
    store = _store(spark, store_root)
    activity = daily_product_activity(spark, tables, store.root)
    name = "product_activity_history"
    store.publish(history.product_activity_backfill(activity.where(F.col("detail_date") < F.lit(cutoff))), name)
    store.update_history(spark, name, lambda stored: history.product_activity_snapshot(stored, activity, as_of))
    return store.read(spark, name)


def stage_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.stage_timeline(account_stage_backfill(spark, tables))


def profile_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.profile_timeline(product_activity_backfill(spark, tables))


def stage_transitions(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.stage_transitions(account_stage_backfill(spark, tables))


def profile_transitions(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.profile_transitions(product_activity_backfill(spark, tables))


def time_in_stage(spark: SparkSession, tables: str, as_of: dt.datetime = STAY_AS_OF) -> DataFrame:
    return analytics.time_in_stage(account_stage_backfill(spark, tables), as_of)


def stage_stay_estimate(spark: SparkSession, tables: str, as_of: dt.datetime = STAY_AS_OF) -> DataFrame:
    return analytics.stage_stay_estimate(account_stage_backfill(spark, tables), as_of)


def active_accounts_by_period(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Active accounts by day, week and 30 days, from the stored account sets of each day."""
    store = _store(spark, store_root)
    days = engagement.daily_account_sets(_activity(FirstLoad(spark, tables)))
    store.overwrite_days(days, "daily_account_sets", "activity_date")
    return engagement.active_accounts_by_period(store.read_like(spark, "daily_account_sets", days))


def reconcile_source_landing(spark: SparkSession, tables: str) -> DataFrame:
    return audit.reconcile_source_landing(read_feed(spark, table_path(tables, "order_feed")),
                                          read_source(spark, table_path(tables, "order_source")), SOURCE_BEGINS)


def daily_activity_monitor(spark: SparkSession, tables: str) -> DataFrame:
    load = FirstLoad(spark, tables)
    return analytics.daily_activity_monitor(_activity(load), _product_activity(load))


# -- incremental warehouse, replayed over every load run --------------------------------------

def _replay(spark: SparkSession, tables: str) -> replay.Replay:
    return replay.Replay(read_feed(spark, table_path(tables, "order_feed")))


def _dimension_by_runs(spark: SparkSession, tables: str, spec: dims.Dimension, store_root: str | None) -> DataFrame:
    """A dimension of all earlier runs, to which the newest run's members are appended."""
    earlier, batch, _ = warehouse.split_last_run(read_feed(spark, table_path(tables, "order_feed")))
    store = _store(spark, store_root)
    store.replace(replay.Replay(earlier).dimension(spec), spec.name)
    store.append(dims.update_dimension(spec, store.read(spark, spec.name), _stage(batch)), spec.name)
    return store.read(spark, spec.name)


def dim_customer_incremental(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    return _dimension_by_runs(spark, tables, dims.CUSTOMER, store_root)


def dim_category_incremental(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    return _dimension_by_runs(spark, tables, dims.CATEGORY, store_root)


def fact_orders_incremental(spark: SparkSession, tables: str, admit_late: bool = False,
                            store_root: str | None = None) -> DataFrame:
    """The stored fact after every load run, the newest one appended by the regular steps."""
    store = _store(spark, store_root)
    warehouse.append_last_run(spark, store, read_feed(spark, table_path(tables, "order_feed")), admit_late)
    return store.read(spark, "fact_orders").select(*FACT_COLUMNS)


def fact_orders_admit_late(spark: SparkSession, tables: str) -> DataFrame:
    return fact_orders_incremental(spark, tables, admit_late=True)


def daily_account_activity_incremental(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """The stored activity report after every load run, the newest one merged by the regular steps."""
    store = _store(spark, store_root)
    name = "daily_account_activity"
    warehouse.append_last_run(spark, store, read_feed(spark, table_path(tables, "order_feed")), report_names=[name])
    report = store.read(spark, name)
    day = "activity_date"
    return report.select("account_key", day, *[c for c in report.columns if c not in ("account_key", day)])


def stage_history_replay(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Account stages as a snapshot after every load run records them.

    The runs before the newest are replayed in one pass; the newest is merged
    into the stored history as a snapshot at its own time.
    """
    feed = read_feed(spark, table_path(tables, "order_feed"))
    earlier, _batch, run_time = warehouse.split_last_run(feed)
    store, name = _store(spark, store_root), "account_stage_history"
    before = replay.Replay(earlier)
    store.publish(before.stage_history(before.account_activity()), name)
    if run_time is None:
        return store.read(spark, name)
    activity = replay.Replay(feed).account_activity()
    store.update_history(spark, name, lambda stored: history.account_stage_snapshot(stored, activity, run_time))
    return store.read(spark, name)


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return audit.late_arrivals(read_feed(spark, table_path(tables, "order_feed")))


def load_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    return audit.load_run_summary(read_feed(spark, table_path(tables, "order_feed")))


def reconcile_staging_fact(spark: SparkSession, tables: str) -> DataFrame:
    rep = _replay(spark, tables)
    return audit.reconcile_staging_fact(rep.feed, rep.fact_rows())


def reconcile_balances(spark: SparkSession, tables: str) -> DataFrame:
    load = FirstLoad(spark, tables)
    return audit.reconcile_balances(load.report_rows, reports.daily_account_positions(load.report_rows))


def check_category_used(spark: SparkSession, tables: str) -> DataFrame:
    rep = _replay(spark, tables)
    return quality.unused_categories(rep.dims["dim_category"], rep.fact_rows())


def check_sequential_keys(spark: SparkSession, tables: str) -> DataFrame:
    rep = _replay(spark, tables)
    return quality.sequential_keys(rep.fact(), rep.dims)


# -- ingest ----------------------------------------------------------------------------------------

EXTRACT_AS_OF = dt.datetime(2024, 4, 1, 6, 0, 0)
EXTRACT_RUN = "sched_20240401T0600"
FRESHNESS_AS_OF = dt.datetime(2024, 3, 29, 13, 30, 0)


def load_cursor(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.load_cursor(read_feed(spark, table_path(tables, "order_feed")))


def _scratch_landing(spark: SparkSession, tables: str) -> Landing:
    """A landing table whose earlier rows are the given ``order_feed`` and whose
    new runs go to a fresh folder under the shared checkpoint folder."""
    return Landing(runs_dir=scratch_path(spark, "landing"), base=[table_path(tables, "order_feed")])


def extract_load(spark: SparkSession, tables: str, as_of: dt.datetime = EXTRACT_AS_OF,
                 run_key_ref: str = EXTRACT_RUN) -> DataFrame:
    """Run one extract-and-load and return the rows it appended."""
    landing = _scratch_landing(spark, tables)
    source = read_source(spark, table_path(tables, "order_source"))
    ingest.extract_load(landing, source, as_of, run_key_ref)
    return landing.run_rows(spark, run_key_ref)


def sync_changed_orders(spark: SparkSession, tables: str, as_of: dt.datetime = EXTRACT_AS_OF,
                        store_root: str | None = None) -> DataFrame:
    """Merge new and changed source orders into the stored table of current orders."""
    store, name = _store(spark, store_root), "current_orders"
    landed = ingest.newest_landed(read_feed(spark, table_path(tables, "order_feed")))
    stored = _published(spark, landed, name, store.root)
    source = read_source(spark, table_path(tables, "order_source"))
    return _published(spark, ingest.sync_changed_orders(stored, source, as_of), name, store.root)


def correct_warehouse(spark: SparkSession, tables: str, as_of: dt.datetime = EXTRACT_AS_OF, run_key_ref: str = EXTRACT_RUN,
                      store_root: str | None = None) -> DataFrame:
    """Carry changed, deleted, new and late source orders through a first load; returns the corrected positions."""
    store, feed = _store(spark, store_root), read_feed(spark, table_path(tables, "order_feed"))
    warehouse.load_tables(spark, store, feed)
    source = read_source(spark, table_path(tables, "order_source"))
    orders = _published(spark, ingest.sync_changed_orders(ingest.newest_landed(feed), source, as_of), "current_orders", store.root)
    corrections.correct_warehouse(spark, store, orders.drop("change_type"), as_of, run_key_ref)
    report = reports.daily_account_positions(warehouse.report_rows(spark, store))
    return store.read_like(spark, "daily_account_positions", report)


def source_freshness(spark: SparkSession, tables: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    return checks.source_freshness(read_feed(spark, table_path(tables, "order_feed")),
                                   "creation_timestamp", as_of)


def schema_ignore_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append the drifted source batch to the landing table, which keeps its schema; returns the whole table."""
    landing = _scratch_landing(spark, tables)
    landing.land(merge.schema_ignore(landing.read(spark), read_source(spark, table_path(tables, "order_source"))))
    return landing.read(spark)


def schema_sync_append(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the landing table with the drifted batch's schema, then append the batch."""
    target = read_feed(spark, table_path(tables, "order_feed"))
    batch = read_source(spark, table_path(tables, "order_source"))
    rewritten = scratch_path(spark, "sync")
    merge.schema_sync(target, batch).write.parquet(rewritten)
    return spark.read.parquet(rewritten)


VALIDATE_AS_OF = dt.datetime(2024, 4, 1, 6, 0, 0)


def validate_feed(spark: SparkSession, tables: str, as_of: dt.datetime = VALIDATE_AS_OF) -> DataFrame:
    """Tag every landing row with the feed rules it breaks, route passing rows to the
    staged table and failing rows to quarantine, and return the quarantine rows."""
    tagged = staging.tag_feed_rows(read_feed(spark, table_path(tables, "order_feed")), as_of)
    _staged_path, quarantine_path = staging.route_feed(tagged, scratch_path(spark, "validated"))
    if not path_exists(spark, quarantine_path):
        return staging.quarantined(tagged.limit(0))
    return staging.quarantined(spark.read.schema(tagged.schema).parquet(quarantine_path))


# -- checks -----------------------------------------------------------------------------------------

RULES_AS_OF = dt.datetime(2024, 4, 1, 6, 0, 0)


def check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    load = FirstLoad(spark, tables)
    return quality.fact_not_null(load.fact, load.dims["dim_customer"])


def check_unique(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_unique(read_feed(spark, table_path(tables, "order_feed")), "record_id")


def check_unique_combination(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_unique_combination(read_feed(spark, table_path(tables, "order_feed")),
                                           ["record_id", "creation_timestamp"])


def check_accepted_values(spark: SparkSession, tables: str) -> DataFrame:
    return quality.accepted_codes(FirstLoad(spark, tables).dims)


def check_accepted_range(spark: SparkSession, tables: str) -> DataFrame:
    return quality.fact_ranges(FirstLoad(spark, tables).unnumbered_fact)


def check_business_rules(spark: SparkSession, tables: str, as_of: dt.datetime = RULES_AS_OF) -> DataFrame:
    return quality.fact_rules(FirstLoad(spark, tables).unnumbered_fact, as_of)


def check_relationships(spark: SparkSession, tables: str) -> DataFrame:
    load = FirstLoad(spark, tables)
    return quality.fact_relationships(load.unnumbered_fact, load.dims)


def check_positive(spark: SparkSession, tables: str) -> DataFrame:
    load = FirstLoad(spark, tables)
    return quality.history_positive(history.account_stage_backfill(_activity(load)),
                                    history.product_activity_backfill(_product_activity(load)))


def check_history_sequence(spark: SparkSession, tables: str) -> DataFrame:
    load = FirstLoad(spark, tables)
    return quality.history_sequence(history.account_stage_backfill(_activity(load)),
                                    history.product_activity_backfill(_product_activity(load)))


def check_warehouse_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Column tests of the first load's dimensions, fact and histories, one row per test."""
    load = FirstLoad(spark, tables)
    members = {name: df for name, df in load.dims.items() if name != "dim_provider"}
    members["dim_provider_registry"] = dims.enrich_providers(load.dims["dim_provider"],
                                                             read_registry(spark, table_path(tables, "provider_registry")))
    histories = {"account_stage_backfill": account_stage_backfill(spark, tables),
                 "product_activity_backfill": product_activity_backfill(spark, tables)}
    return quality.table_tests(members, load.fact, histories)


# -- maintenance -----------------------------------------------------------------------------------

WINDOW_AS_OF = dt.datetime(2024, 3, 29, 2, 0, 0)
RETENTION_AS_OF = dt.datetime(2026, 2, 15, 0, 0, 0)


def refresh_window(spark: SparkSession, tables: str, as_of: dt.datetime = WINDOW_AS_OF,
                   days: int = 7) -> DataFrame:
    """Restate the trailing ``days`` of the transaction status report.

    The stored report is the one computed when only rows landed before the
    window had arrived; the fresh one uses every landed row.  Both use the
    account keys of the customer dimension over the whole landing table.
    """
    start = maintenance.window_start(as_of, days)
    load = FirstLoad(spark, tables)
    earlier = load.feed.where(F.col("loaded_at") < ts_lit(start))
    stale_dims = dict(dims.build_all(_stage(earlier)), dim_customer=load.dims["dim_customer"])
    stale = reports.daily_transaction_status(fact_rows(_stage(first_loaded(earlier.select(*FACT_SOURCE))), stale_dims,
                                                       keep_codes=True))
    store = warehouse.Store(scratch_path(spark, "warehouse"))
    store.write_days(stale, "daily_transaction_status", "status_date")
    fresh = reports.daily_transaction_status(load.report_rows)
    maintenance.restate_window(store, "daily_transaction_status", fresh, "status_date", start)
    return store.read(spark, "daily_transaction_status").select(*fresh.columns)


def apply_retention(spark: SparkSession, tables: str, as_of: dt.datetime = RETENTION_AS_OF,
                    months: int = 24) -> DataFrame:
    return maintenance.apply_retention(FirstLoad(spark, tables).fact, "create_date", as_of, months)


RETENTION_DATES = (dt.date(2025, 2, 15), dt.date(2027, 2, 15))


def retain_reports_dimensions(spark: SparkSession, tables: str, dates: tuple[dt.date, ...] = RETENTION_DATES,
                              store_root: str | None = None) -> DataFrame:
    """What retention keeps of each report and dimension at each run date, written beside the stored tables."""
    store = _store(spark, store_root)
    warehouse.load_tables(spark, store, read_feed(spark, table_path(tables, "order_feed")))
    stored = {name: store.read(spark, name) for name in ["fact_orders", *reports.REPORTS, *[d.name for d in dims.DIMENSIONS]]}
    kept = [maintenance.retain_tables(stored, scratch_path(spark, f"retained-{day}"), day) for day in dates]
    return reduce(DataFrame.unionByName, kept)


# -- the stored warehouse ---------------------------------------------------------------------

REFRESH_AS_OF = dt.datetime(2024, 4, 1, 6, 0, 0)
REFRESH_RUN = "sched_20240401T0600"


def full_refresh(spark: SparkSession, tables: str, as_of: dt.datetime = REFRESH_AS_OF,
                 store_root: str | None = None) -> DataFrame:
    """Rebuild every warehouse table from the whole landing table; returns table row counts."""
    store = warehouse.Store(store_root or scratch_path(spark, "warehouse"))
    warehouse.full_refresh(spark, store, read_feed(spark, table_path(tables, "order_feed")), as_of)
    return warehouse.summary(spark, store)


def refresh_warehouse(spark: SparkSession, tables: str, as_of: dt.datetime = REFRESH_AS_OF,
                      run_key_ref: str = REFRESH_RUN, store_root: str | None = None) -> DataFrame:
    """One scheduled run on top of a warehouse built from the landed rows.

    The warehouse is first rebuilt from the landing table as it stands, then
    the run extracts new source rows, appends them and maintains every table.
    Returns the run's quality results.
    """
    store = warehouse.Store(store_root or scratch_path(spark, "warehouse"))
    landing = _scratch_landing(spark, tables)
    warehouse.full_refresh(spark, store, landing.read(spark), as_of)
    source = read_source(spark, table_path(tables, "order_source"))
    return warehouse.refresh(spark, store, landing, source, as_of, run_key_ref)


def daily_replay(spark: SparkSession, tables: str, as_of: dt.datetime = REFRESH_AS_OF,
                 store_root: str | None = None) -> DataFrame:
    """The warehouse as the daily schedule would have built it, run by run; returns row counts."""
    store = warehouse.Store(store_root or scratch_path(spark, "warehouse"))
    warehouse.write_replay(spark, store, read_feed(spark, table_path(tables, "order_feed")), as_of)
    return warehouse.summary(spark, store)


def quality_suite(spark: SparkSession, tables: str, as_of: dt.datetime = RULES_AS_OF,
                  store_root: str | None = None) -> DataFrame:
    """The declared test suite over a warehouse rebuilt from the landing table."""
    store = warehouse.Store(store_root or scratch_path(spark, "warehouse"))
    return warehouse.full_refresh(spark, store, read_feed(spark, table_path(tables, "order_feed")), as_of)


# -- streaming extract ---------------------------------------------------------------------------

def stream_extract_load(spark: SparkSession, tables: str, as_of: dt.datetime = EXTRACT_AS_OF,
                        run_key_ref: str = EXTRACT_RUN) -> DataFrame:
    """The extract as a stream from the source table into the landing table; returns the appended rows."""
    from ingot.streaming import jobs as streams

    landing = _scratch_landing(spark, tables)
    cursor = ingest.cursor_values(landing.read(spark))
    streamed = scratch_path(spark, "landing-streamed")
    streams.extract_load(spark, table_path(tables, "order_source"), cursor, as_of, run_key_ref, streamed,
                         scratch_path(spark, "extract-ckpt"))
    landing.base.append(streamed)
    return landing.run_rows(spark, run_key_ref)


def quality_trend(spark: SparkSession, tables: str, as_of: dt.datetime = VALIDATE_AS_OF,
                  store_root: str | None = None) -> DataFrame:
    """New and total failures of every feed rule after each load run, to find the load that brought them.

    The earlier runs are recorded together, the newest as a scheduled run would.
    """
    store = _store(spark, store_root)
    earlier, newest, _ = warehouse.split_last_run(read_feed(spark, table_path(tables, "order_feed")))
    for rows in (earlier, newest):
        trends.record_runs(spark, store, rows, as_of)
    return trends.trend(spark, store)


def customer_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts that belong to the same customer, so that each is counted and contacted once."""
    return identities.customer_identities(read_feed(spark, table_path(tables, "order_feed")))


def realised_gains(spark: SparkSession, tables: str) -> DataFrame:
    """Gain or loss of every sale against the oldest metal bought, for account and tax statements."""
    return gains.realised_gains(FirstLoad(spark, tables).report_rows)
