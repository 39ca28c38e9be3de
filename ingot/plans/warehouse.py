"""The stored warehouse: tables on Parquet and the runs that maintain them.

Layout under one root folder:

* ``dim_*``      append-only dimensions; members are never rewritten;
* ``fact_orders`` append-only fact, partitioned by ``create_day``;
* five reports, partitioned by their day column; a run adds the days after
  the stored maximum with dynamic partition overwrite, so rerunning a run
  rewrites the same days instead of adding copies;
* two histories, the quality results and the sums that running reports continue
  from, published as versions: each run
  writes a new version folder and then moves a small pointer file, so a
  reader never sees a half-written table and no plan overwrites what it reads.
  A history's closed versions stay in the folder of the run that closed them.

A refresh is safe to rerun after it completed or stopped midway: dimension
members already stored are not new, fact rows already stored are removed by
the anti join, report days are overwritten, and versions are replaced.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.time import ts_lit
from ingot.operators.dedup import first_loaded
from ingot.operators.merge import merge_upsert
from ingot.plans import dimensions as dims
from ingot.plans import carried, history, ingest, quality, reports
from ingot.plans.fact import FACT_SOURCE, assign_ids, fact_rows, report_input
from ingot.plans.replay import Replay, first_arrivals, is_late, load_runs, sequenced
from ingot.plans.staging import stage_orders
from ingot.session import scratch_path
from ingot.sources.tables import Landing

log = logging.getLogger(__name__)

# The stored histories and the column that is null while a version is open.
HISTORIES = {"account_stage_history": "stage_valid_to", "product_activity_history": "activity_valid_to"}
VERSIONED = (*HISTORIES, "quality", "fact_marks", "current_orders", *carried.TABLES.values())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def set_aside(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the scratch folder and read back."""
    path = scratch_path(df.sparkSession, f"merge-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class Store:
    """A warehouse rooted at ``root`` (any Hadoop-compatible path)."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, spark: SparkSession, name: str) -> bool:
        fs, p = _fs(spark, self.path(name))
        return fs.exists(p)

    # -- append-only and day-partitioned tables ------------------------------------------
    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        if name in VERSIONED:
            return self.read_version(spark, name)
        if not self.exists(spark, name):
            return None
        return spark.read.parquet(self.path(name))

    def read_like(self, spark: SparkSession, name: str, like: DataFrame) -> DataFrame:
        """A stored table with the columns of ``like``, also while it has no rows."""
        return spark.read.schema(like.schema).parquet(self.path(name)).select(*like.columns)

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))

    def overwrite_days(self, df: DataFrame, name: str, day: str) -> None:
        """Replace the stored partitions of the days present in ``df``."""
        (by_day(df, day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(day).parquet(self.path(name)))

    def merge_days(self, df: DataFrame, name: str, keys: list[str], day: str) -> None:
        """Replace or insert rows by key in a day-partitioned table; stored rows whose key is not in ``df`` stay.

        Only the days present in ``df`` are read and written.  The merged rows are
        first written to the scratch folder, as no path may be overwritten while it
        is read.  Repeating a merge changes nothing.
        """
        spark = df.sparkSession
        held = set(self.partition_values(spark, name, day))
        if not held:
            self.overwrite_days(df, name, day)
            return
        fresh = set_aside(df, name)
        touched = [d for (d,) in fresh.select(day).distinct().collect() if str(d) in held]
        if touched:
            stored = spark.read.schema(df.schema).parquet(self.path(name)).where(F.col(day).isin(touched))
            fresh = set_aside(merge_upsert(stored.select(*df.columns), fresh, keys), name)
        self.overwrite_days(fresh, name, day)

    def replace_days(self, df: DataFrame, name: str, day: str, days: Iterable[dt.date]) -> None:
        """Make ``df`` the whole stored content of ``days``, of which some may be left without rows.

        ``df`` may read the same table; it is written to the scratch folder first.
        """
        spark = df.sparkSession
        fresh = set_aside(df, name)
        filled = {str(d) for (d,) in fresh.select(day).distinct().collect()}
        if filled:
            self.overwrite_days(fresh, name, day)
        # A dynamic overwrite leaves the partitions of days without rows as they are.
        for value in {str(d) for d in days} & set(self.partition_values(spark, name, day)) - filled:
            fresh.drop(day).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{day}={value}")

    def write_days(self, df: DataFrame, name: str, day: str) -> None:
        """Overwrite a whole day-partitioned table."""
        by_day(df, day).write.mode("overwrite").partitionBy(day).parquet(self.path(name))

    def replace(self, df: DataFrame, name: str) -> None:
        """Overwrite a whole table (a full refresh)."""
        df.write.mode("overwrite").parquet(self.path(name))

    def partition_values(self, spark: SparkSession, name: str, column: str) -> list[str]:
        """Values of a partition column, read from folder names (no data is scanned)."""
        fs, p = _fs(spark, self.path(name))
        if not fs.exists(p):
            return []
        prefix = f"{column}="
        return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(p)
                if st.isDirectory() and st.getPath().getName().startswith(prefix)]

    def register_views(self, spark: SparkSession) -> list[str]:
        """Name every stored table as a temporary view, for SQL users; no rows move."""
        names = [spec.name for spec in dims.DIMENSIONS] + ["fact_orders", *reports.REPORTS, *HISTORIES, "quality"]
        registered = []
        for name in names:
            df = self.read(spark, name)
            if df is not None:
                df.createOrReplaceTempView(name)
                registered.append(name)
        return registered

    # -- versioned tables ----------------------------------------------------------------
    def _pointer(self, name: str) -> str:
        return self.path(f"{name}/_CURRENT")

    def _folders(self, spark: SparkSession, name: str) -> list[str]:
        """The folders that the pointer names, without the table's path."""
        fs, p = _fs(spark, self._pointer(name))
        if not fs.exists(p):
            return []
        stream = fs.open(p)
        try:
            return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
        finally:
            stream.close()

    def _read_folders(self, spark: SparkSession, name: str, folders: list[str]) -> DataFrame | None:
        return spark.read.parquet(*[self.path(f"{name}/{f}") for f in folders]) if folders else None

    def read_version(self, spark: SparkSession, name: str) -> DataFrame | None:
        return self._read_folders(spark, name, self._folders(spark, name))

    def publish(self, df: DataFrame, name: str, beside: Iterable[str] = ()) -> None:
        """Write a new version, then point readers at it and at the older folders ``beside`` it.

        Open and closed versions of a history go to folders of their own.
        """
        spark = df.sparkSession
        version = f"v-{uuid.uuid4().hex}"
        folders = [version]
        if name not in HISTORIES:
            df.write.parquet(self.path(f"{name}/{version}"))
        else:
            df.withColumn("open", F.col(HISTORIES[name]).isNull()).write.partitionBy("open").parquet(self.path(f"{name}/{version}"))
            folders = [f"{version}/open={v}" for v in self.partition_values(spark, f"{name}/{version}", "open")]
            if not folders:
                folders = [f"{version}/open=true"]
                df.limit(0).write.parquet(self.path(f"{name}/{folders[0]}"))
        fs, p = _fs(spark, self._pointer(name))
        out = fs.create(p, True)
        try:
            out.write(bytearray("\n".join([*folders, *beside]).encode("utf-8")))
        finally:
            out.close()

    def update_history(self, spark: SparkSession, name: str, snapshot: Callable[[DataFrame | None], DataFrame]) -> None:
        """Apply ``snapshot`` to the open versions of a history.

        Versions that were closed before stay in their files, so a run reads and writes
        as much as there are open versions.
        """
        folders = self._folders(spark, name)
        closed = [f for f in folders if f.endswith("/open=false")]
        self.publish(snapshot(self._read_folders(spark, name, [f for f in folders if f not in closed])), name, closed)


def by_day(df: DataFrame, day: str) -> DataFrame:
    """Range-partition rows by day, then by their first other column, before a partitioned write.

    Each task then holds a contiguous run of days and writes a file or two
    per day, instead of every task writing a file for every day; the second
    column splits a day larger than a partition across tasks.
    """
    return df.repartitionByRange(day, *[c for c in df.columns if c != day][:1])


def stored_dims(spark: SparkSession, store: Store) -> dict[str, DataFrame]:
    return {spec.name: store.read(spark, spec.name) for spec in dims.DIMENSIONS}


def report_rows(spark: SparkSession, store: Store) -> DataFrame:
    d = stored_dims(spark, store)
    return report_input(store.read(spark, "fact_orders"), d["dim_status"], d["dim_side"], d["dim_category"])


def update_dimensions(spark: SparkSession, store: Store, staged_batch: DataFrame) -> dict[str, int]:
    """Append each dimension's new members, keyed by their first run (``run_seq``); returns how many each gained."""
    def update(spec: dims.Dimension) -> tuple[str, int]:
        new = dims.update_dimension(spec, store.read(spark, spec.name), staged_batch, "run_seq")
        count = new.count()
        if count:
            store.append(new, spec.name)
        return spec.name, count

    return dict(map(update, dims.DIMENSIONS))


def update_fact(spark: SparkSession, store: Store, batch: DataFrame, admit_late: bool = False) -> int:
    """Append the new orders of a batch from :func:`sequenced` to the stored fact; returns the number appended.

    One row per order (the batch's first arrival), numbered run by run; orders already stored
    are removed by an anti join on (creation day, order) -- an order's
    creation time never changes, so only the fact partitions of the batch's
    days are read, which are named as literals.  Unless ``admit_late``, orders
    created at or before the largest creation time of the stored fact and of the
    batch's earlier runs are dropped as late.
    """
    stored = store.read(spark, "fact_orders")
    last_id, mark = fact_marks(spark, store, admit_late)
    orders = first_arrivals(batch.select(*FACT_SOURCE, "run_seq", "high_water")).withColumn("create_day", F.to_date("creation_timestamp"))
    if not admit_late:
        orders = orders.where(~is_late())
    if stored is not None:
        days = [r[0] for r in batch.select(F.to_date("creation_timestamp")).distinct().collect()]
        known = stored.where(F.col("create_day").isin(days)).select("create_day", F.col("natural_key").alias("record_id"))
        orders = orders.join(known, ["create_day", "record_id"], "left_anti")
        if not admit_late and mark is not None:
            orders = orders.where(F.col("creation_timestamp") > ts_lit(mark))
    rows = fact_rows(stage_orders(orders, carry=["run_seq"]), stored_dims(spark, store), carry=["run_seq"])
    numbered = assign_ids(rows, start=last_id, order_prefix=["run_seq"])
    added = numbered.agg(F.count(F.lit(1)).alias("n"), F.max("create_date").alias("top")).first()
    if added["n"]:
        if admit_late:
            carried.forget(spark, store)
        write_fact(store, numbered, mode="append")
        top = added["top"] if mark is None else max(mark, added["top"])
        publish_fact_marks(spark, store, last_id + added["n"], top)
    return int(added["n"])


def fact_marks(spark: SparkSession, store: Store, admit_late: bool = False) -> tuple[int, dt.datetime | None]:
    """The stored fact's largest id and create_date, without scanning the fact.

    A one-row table published after every append holds them.  Because a
    run may stop after appending rows but before publishing, the partitions
    from the marked day on are also read (partition pruning keeps that to a
    day or two); rows appended since then can only be there, unless late
    rows are admitted, in which case the fact's id column is read.
    """
    stored = store.read(spark, "fact_orders")
    if stored is None:
        return 0, None
    marks = store.read(spark, "fact_marks")
    if marks is None or admit_late:
        recent, known = stored, (0, None)
    else:
        row = marks.first()
        known = (int(row["last_id"]), row["last_create_date"])
        day = known[1].date() if known[1] is not None else dt.date.min
        recent = stored.where(F.col("create_day") >= F.lit(day))
    row = recent.agg(F.max("id").alias("i"), F.max("create_date").alias("c")).first()
    last_id = max(known[0], int(row["i"]) if row["i"] is not None else 0)
    tops = [t for t in (known[1], row["c"]) if t is not None]
    return last_id, (max(tops) if tops else None)


def publish_fact_marks(spark: SparkSession, store: Store, last_id: int, last_create_date) -> None:
    schema = "last_id bigint, last_create_date timestamp_ntz"
    store.publish(spark.createDataFrame([(int(last_id), last_create_date)], schema), "fact_marks")


def remark_fact(spark: SparkSession, store: Store) -> None:
    row = store.read(spark, "fact_orders").agg(F.max("id").alias("i"), F.max("create_date").alias("c")).first()
    publish_fact_marks(spark, store, row["i"] or 0, row["c"])


def write_fact(store: Store, fact: DataFrame, mode: str) -> None:
    """Write fact rows partitioned by creation day.

    Rows arrive range-partitioned and sorted by (create_date, natural_key)
    from the id numbering, so each task covers a contiguous span of time and
    writes to one or two day folders; no further shuffle is needed.
    """
    (fact.withColumn("create_day", F.to_date("create_date"))
     .write.mode(mode).partitionBy("create_day").parquet(store.path("fact_orders")))


def update_reports(spark: SparkSession, store: Store, names: Iterable[str] = tuple(reports.REPORTS)) -> None:
    """Merge each named report's days after its stored maximum.

    Each reads only the fact's partitions of those days; running values continue
    from the sums of earlier days.
    """
    rows = report_rows(spark, store)
    for name in names:
        build, _keys, day = reports.REPORTS[name]
        days = store.partition_values(spark, name, day)
        mark = dt.date.fromisoformat(max(days)) if days else None
        if name in reports.RUNNING:
            _update_running_report(spark, store, name, rows, mark)
        else:
            fresh = rows if mark is None else rows.where(F.col("create_day") > F.lit(mark))
            store.overwrite_days(build(fresh), name, day)


def _update_running_report(spark: SparkSession, store: Store, name: str, rows: DataFrame, mark: dt.date | None) -> None:
    """Add the days after ``mark`` to a report with running values, then bring the sums of earlier days up to date.

    The fact's newest day may still gain orders, so the sums end the day before.
    They are published last: a run that stopped before that is repeated from
    the older sums.
    """
    of_day, running, _ = reports.RUNNING[name]
    day = reports.REPORTS[name][2]
    before, through = carried.read(spark, store, name, mark)
    if through is not None:
        rows = rows.where(F.col("create_day") > F.lit(through))
    daily = set_aside(of_day(rows), name)
    fresh = running(daily, before)
    known = [d for d in (mark, through) if d is not None]
    store.overwrite_days(fresh.where(F.col(day) > F.lit(max(known))) if known else fresh, name, day)

    _, newest = fact_marks(spark, store)
    until = None if newest is None else newest.date() - dt.timedelta(days=1)
    if until is not None and (through is None or until > through):
        reported = max(store.partition_values(spark, name, day), default=None)
        store.publish(carried.summed(name, daily, before, until)
                      .withColumn("reported", F.lit(reported).cast("date")), carried.TABLES[name])


def update_histories(spark: SparkSession, store: Store, as_of: dt.datetime) -> None:
    """Merge today's snapshot of stages and profiles into the stored histories."""
    for name, report, snapshot in (
            ("account_stage_history", "daily_account_activity", history.account_stage_snapshot),
            ("product_activity_history", "daily_product_activity", history.product_activity_snapshot)):
        rows = store.read(spark, report)
        if rows is not None:
            store.update_history(spark, name, lambda stored: snapshot(stored, rows, as_of))


def run_quality(spark: SparkSession, store: Store, feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Run the declared suite over the stored tables and publish the results."""
    d = stored_dims(spark, store)
    suite = quality.declared_suite(feed, d, store.read(spark, "fact_orders"),
                                   store.read(spark, "account_stage_history"),
                                   store.read(spark, "product_activity_history"), as_of)
    report = quality.quality_report(suite, warn_only=frozenset({"not_null:user_email"}))
    store.publish(report, "quality")
    return store.read(spark, "quality")


def refresh(spark: SparkSession, store: Store, landing: Landing, source: DataFrame | None,
            as_of: dt.datetime, run_key_ref: str) -> DataFrame:
    """One scheduled run: extract and load, dimensions, fact, reports, histories, checks.

    Returns the quality results of the run.
    """
    if source is not None:
        ingest.extract_load(landing, source, as_of, run_key_ref)
    batch = landing.run_rows(spark, run_key_ref)
    apply_run(spark, store, batch)
    update_histories(spark, store, as_of)
    return run_quality(spark, store, landing.read(spark), as_of)


def full_refresh(spark: SparkSession, store: Store, feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rebuild every table from the whole landing table as one first load.

    Histories are rebuilt in one pass over all active days.  Stored state is
    replaced, not read.
    """
    load_tables(spark, store, feed)
    store.publish(history.account_stage_backfill(store.read(spark, "daily_account_activity")),
                  "account_stage_history")
    store.publish(history.product_activity_backfill(store.read(spark, "daily_product_activity")),
                  "product_activity_history")
    return run_quality(spark, store, feed, as_of)


def load_tables(spark: SparkSession, store: Store, feed: DataFrame) -> None:
    """Write the dimensions, the fact and the five reports of a first load."""
    carried.forget(spark, store)
    staged = stage_orders(feed)
    built = dims.build_all(staged)
    for name, df in built.items():
        store.replace(df, name)
    fact = assign_ids(fact_rows(stage_orders(first_loaded(feed.select(*FACT_SOURCE))), stored_dims(spark, store)))
    write_fact(store, fact, mode="overwrite")
    remark_fact(spark, store)
    rows = report_rows(spark, store)
    for name, (build, _keys, day) in reports.REPORTS.items():
        store.write_days(build(rows), name, day)


def summary(spark: SparkSession, store: Store) -> DataFrame:
    """Row count of every stored table, in one job."""
    names = [spec.name for spec in dims.DIMENSIONS] + ["fact_orders", *reports.REPORTS, *HISTORIES]
    out = None
    for name in names:
        df = store.read(spark, name)
        if df is None:
            continue
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def write_replay(spark: SparkSession, store: Store, feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Build the warehouse that the daily schedule would have built from every
    load run of ``feed``, in one pass (see :mod:`ingot.plans.replay`)."""
    rep = Replay(feed)
    _write_replayed_fact(spark, store, rep)
    rep.read_orders(report_rows(spark, store))
    for name, (_build, _keys, day) in reports.REPORTS.items():
        store.write_days(rep.report(name), name, day)
    store.publish(rep.stage_history(store.read(spark, "daily_account_activity")), "account_stage_history")
    store.publish(rep.profile_history(store.read(spark, "daily_product_activity")), "product_activity_history")
    return run_quality(spark, store, feed, as_of)


def _write_replayed_fact(spark: SparkSession, store: Store, rep, admit_late: bool = False) -> None:
    carried.forget(spark, store)
    for name, df in rep.dims.items():
        store.replace(df, name)
    write_fact(store, rep.fact(admit_late), mode="overwrite")
    remark_fact(spark, store)


def split_last_run(feed: DataFrame) -> tuple[DataFrame, DataFrame, dt.datetime | None]:
    """The rows of all load runs but the newest, the newest run's rows, and its time."""
    last = load_runs(feed).orderBy(F.desc("run_seq")).select("run_key_ref", "first_loaded_at").first()
    if last is None:
        return feed, feed, None
    is_last = F.col("run_key_ref") == last["run_key_ref"]
    return feed.where(~is_last), feed.where(is_last), last["first_loaded_at"]


def append_last_run(spark: SparkSession, store: Store, feed: DataFrame, admit_late: bool = False,
                    report_names: Iterable[str] = ()) -> DataFrame:
    """Bring a warehouse to the state after every load run; returns the newest run's rows.

    Dimensions, fact and the named reports of the earlier runs are written in one
    pass.  The newest run then goes through the regular incremental steps, which
    can be repeated after a stop.
    """
    earlier, batch, _ = split_last_run(feed)
    if not earlier.isEmpty():
        rep = Replay(earlier)
        _write_replayed_fact(spark, store, rep, admit_late)
        if not admit_late:
            rep.read_orders(report_rows(spark, store))
        for name in report_names:
            store.write_days(rep.report(name), name, reports.REPORTS[name][2])
    apply_run(spark, store, batch, admit_late, report_names)
    return batch


def apply_run(spark: SparkSession, store: Store, batch: DataFrame, admit_late: bool = False,
              report_names: Iterable[str] = tuple(reports.REPORTS)) -> None:
    """Maintain dimensions, fact and reports from the landed rows of one run, or of several in a row.

    Keys, ids and lateness follow the runs, so dimensions and fact come out alike
    however the runs are grouped.  Reports are brought up to date once per call.
    """
    runs = sequenced(batch)
    update_dimensions(spark, store, stage_orders(runs, carry=["run_seq"]))
    update_fact(spark, store, runs, admit_late)
    if report_names:
        update_reports(spark, store, report_names)


def replay_runs(spark: SparkSession, store: Store, landing: Landing, runs: list[str],
                as_of_of_run) -> None:
    """Apply load runs one at a time through :func:`refresh` (no extract).

    ``as_of_of_run`` maps a run to its run time.  The literal form of
    :func:`write_replay`; it costs a chain of jobs per run.
    """
    for run in runs:
        apply_run(spark, store, landing.run_rows(spark, run))
