"""Gapless surrogate keys.

Keys must run 1..n without gaps, which rules out hashes and
``monotonically_increasing_id`` on their own, and a window without
``partitionBy`` sends every row through one task.  Two forms are provided:

* :func:`number_small` -- a global ``row_number`` for code tables whose size is
  bounded by the domain (statuses, sides, order types, categories, providers);
  the distinct members are aggregated in parallel first, so only a handful of
  rows reach the single window task.
* :func:`number_rows` -- a distributed numbering for tables that grow with the
  data (customers, orders): range-partition by the order, number rows inside
  each partition, and add the number of rows of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.session import scratch_path

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ascending(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def number_small(df: DataFrame, order: Sequence[str | Column], key: str, start: int = 0) -> DataFrame:
    """Number a bounded code table ``start+1 .. start+n`` in ``order`` (NULLs first)."""
    w = Window.orderBy(*_ascending(order))
    return df.withColumn(key, (F.row_number().over(w) + F.lit(start)).cast("bigint"))


def number_rows(df: DataFrame, order: Sequence[str | Column], key: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start+1 .. start+n`` in ``order`` with no single-partition step.

    The ordered rows are written once to the shared checkpoint folder with
    their range partition and in-partition position.  Writing fixes the
    sampled range boundaries, so the per-partition counts and the final
    numbers come from the same rows even if executors are lost and tasks are
    retried.  The counts (one row per partition, bounded by ``partitions``)
    are broadcast as offsets; a hot value of the first order column is split
    across partitions by the later columns.  ``order`` must be a total order
    for the numbers to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _ascending(order)
    positioned = (df.repartitionByRange(max(1, n), *ordered)
                  .sortWithinPartitions(*ordered)
                  .withColumn("_row_pos", F.monotonically_increasing_id()))
    path = scratch_path(spark, "keys")
    positioned.write.parquet(path)
    stored = spark.read.parquet(path)
    part = F.shiftright(F.col("_row_pos"), _POSITION_BITS)
    index = F.col("_row_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = (stored.groupBy(part.alias("_part"))
              .agg((F.max(index) + 1).alias("_rows"))
              .collect())
    offsets, running = [], start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), int(running)))
        running += int(row["_rows"])
    offset_schema = T.StructType([T.StructField("_part", T.LongType()),
                                  T.StructField("_offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, offset_schema)
    numbered = (stored.withColumn("_part", part)
                .join(F.broadcast(offset_df), "_part")
                .withColumn(key, (F.col("_offset") + index + 1).cast("bigint"))
                .drop("_part", "_offset", "_row_pos"))
    return numbered


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest stored key, or 0 for a missing or empty table."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
