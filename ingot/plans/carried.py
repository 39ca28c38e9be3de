"""Running values carried from one run to the next.

Day numbers and running totals depend on all earlier days of an account.  A table
for each running report sums those days up in a row per account, so that a run
reads only the fact's days after them.
"""

from __future__ import annotations

import datetime as dt
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.plans import reports

if TYPE_CHECKING:
    from ingot.plans.warehouse import Store

TABLES = {name: f"{name}_carried" for name in reports.RUNNING}


def read(spark: SparkSession, store: Store, name: str, reported: dt.date | None) -> tuple[DataFrame | None, dt.date | None]:
    """The sums for a report and the last day in them, or None if all days must be read.

    ``reported`` is the report's last stored day.  If it lies before the one at the
    time of the sums, the report has lost days since, and they are not used.
    """
    sums = store.read(spark, TABLES[name])
    row = None if sums is None or reported is None else sums.first()
    if row is None or row["reported"] is not None and row["reported"] > reported:
        return None, None
    return sums.drop("reported"), row[reports.REPORTS[name][2]]


def summed(name: str, daily: DataFrame, before: DataFrame | None, until: dt.date) -> DataFrame:
    """The sums through ``until``, from a report's daily columns and the sums of the days before those."""
    _, _, values = reports.RUNNING[name]
    day = reports.REPORTS[name][2]
    days = daily.where(F.col(day) <= F.lit(until)).withColumn("active_days", F.lit(1).cast("bigint")).select("account_key", *values)
    types = dict(days.dtypes)
    if before is not None:
        days = days.unionByName(before.select("account_key", *values))
    return (days.groupBy("account_key").agg(*[F.sum(v).cast(types[v]).alias(v) for v in values])
            .select("account_key", F.lit(until).alias(day), *values))


def forget(spark: SparkSession, store: Store) -> None:
    """Empty the sums, before rows of earlier days change in the fact; the next run reads all days again."""
    for table in TABLES.values():
        sums = store.read(spark, table)
        if sums is not None and not sums.isEmpty():
            store.publish(sums.limit(0), table)
