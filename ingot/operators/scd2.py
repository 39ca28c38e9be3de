"""Type 2 history: versions with ``[valid_from, valid_to)`` and a NULL end while open."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.time import ts_lit


def scd_id(key: str, valid_from: str) -> Column:
    """Version id: SHA-256 of the key and the start of validity."""
    return F.sha2(F.concat_ws("|", F.col(key).cast("string"),
                              F.date_format(F.col(valid_from), "yyyy-MM-dd HH:mm:ss.SSSSSS")), 256)


def _changed(check_cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in check_cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_backfill(daily: DataFrame, key: str, day: str, check_cols: Sequence[str],
                  valid_from: str, valid_to: str, columns: Sequence[str]) -> DataFrame:
    """Rebuild a whole history in one pass over a daily series.

    Equal to running the daily snapshot once per day with ``as_of`` at that
    day's midnight: a version opens at an entity's first row and wherever a
    checked column differs from the previous row (NULL-safely), carries the
    opening row's ``columns``, and ends where the next version starts.  Both
    windows are partitioned by the entity, so the history of one busy entity
    is a few rows per day, never a global sort.
    """
    w = Window.partitionBy(key).orderBy(day)
    previous = F.lag(F.struct(*[F.col(c) for c in check_cols])).over(w)
    change = previous.isNull()
    for c in check_cols:
        change = change | ~F.col(c).eqNullSafe(previous[c])
    versions = (daily.withColumn("_opens", change).where("_opens")
                .withColumn(valid_from, F.col(day).cast("timestamp_ntz")))
    wv = Window.partitionBy(key).orderBy(valid_from)
    versions = versions.withColumn(valid_to, F.lead(valid_from).over(wv))
    return versions.select(*columns, valid_from, valid_to, scd_id(key, valid_from).alias("scd_id"))


def scd2_snapshot(history: DataFrame | None, current: DataFrame, key: str,
                  check_cols: Sequence[str], as_of: dt.datetime,
                  valid_from: str, valid_to: str, columns: Sequence[str],
                  invalidate_hard_deletes: bool = True) -> DataFrame:
    """Merge one snapshot of ``current`` (one row per key) into ``history``.

    * no open version: open ``[as_of, NULL)`` with the input's columns;
    * open and unchanged (NULL-safe): keep it as it is;
    * open and changed: close it at ``as_of`` and open a new version;
    * open but missing from the input: close it at ``as_of`` (hard delete).

    Closed versions never change.  A change whose open version does not start
    before ``as_of`` would create a zero-length version, so the run fails
    instead; duplicate input keys fail too.
    """
    as_of_lit = ts_lit(as_of)
    out_cols = [*columns, valid_from, valid_to, "scd_id"]
    dup_guard = Window.partitionBy(key)
    cur = (current.select(*columns)
           .withColumn("_n", F.count(F.lit(1)).over(dup_guard))
           .where(F.when(F.col("_n") > 1, F.raise_error(F.lit(f"snapshot input repeats a {key}")).cast("boolean"))
                  .otherwise(F.lit(True))))
    fresh = (cur.drop("_n").withColumn(valid_from, as_of_lit)
             .withColumn(valid_to, F.lit(None).cast("timestamp_ntz"))
             .withColumn("scd_id", scd_id(key, valid_from)))
    if history is None:
        return fresh.select(*out_cols)

    closed = history.where(F.col(valid_to).isNotNull()).select(*out_cols)
    opened = history.where(F.col(valid_to).isNull()).select(*out_cols)
    joined = opened.alias("h").join(cur.alias("c"), F.col(f"h.{key}") == F.col(f"c.{key}"), "full_outer")
    has_open = F.col(f"h.{key}").isNotNull()
    has_input = F.col(f"c.{key}").isNotNull()
    changed = has_open & has_input & _changed(check_cols, "h", "c")
    zero_length = changed & (F.col(f"h.{valid_from}") >= as_of_lit)
    joined = joined.withColumn(
        "_action",
        F.when(zero_length, F.raise_error(F.lit("snapshot would open a zero-length version")))
        .when(has_open & ~has_input, F.lit("delete" if invalidate_hard_deletes else "keep"))
        .when(~has_open, F.lit("insert"))
        .when(changed, F.lit("change"))
        .otherwise(F.lit("keep")))
    kept_or_closed = (joined.where(F.col("_action").isin("keep", "change", "delete"))
                      .select(*[F.col(f"h.{c}").alias(c) for c in columns],
                              F.col(f"h.{valid_from}").alias(valid_from),
                              F.when(F.col("_action").isin("change", "delete"), as_of_lit)
                              .otherwise(F.col(f"h.{valid_to}")).alias(valid_to),
                              F.col("h.scd_id").alias("scd_id")))
    opened_now = (joined.where(F.col("_action").isin("insert", "change"))
                  .select(*[F.col(f"c.{c}").alias(c) for c in columns])
                  .withColumn(valid_from, as_of_lit)
                  .withColumn(valid_to, F.lit(None).cast("timestamp_ntz"))
                  .withColumn("scd_id", scd_id(key, valid_from)))
    return closed.unionByName(kept_or_closed).unionByName(opened_now.select(*out_cols))


def latest_per_key(df: DataFrame, key: str, day: str) -> DataFrame:
    """Each key's row with the latest ``day``: the snapshot input of a daily series."""
    w = Window.partitionBy(key).orderBy(F.col(day).desc())
    return df.withColumn("_latest", F.row_number().over(w)).where("_latest = 1").drop("_latest")
