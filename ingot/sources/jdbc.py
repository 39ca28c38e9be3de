"""Databases over JDBC: the source system and an optional relational target.

The extract is expressed as a DataFrame read; Spark pushes the keyset and
closed-day filters into the database's ``WHERE`` clause and splits the read on
``record_id`` across ``num_partitions`` connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingot.schemas import SOURCE_COLUMNS


def jdbc_scan(spark: SparkSession, url: str, table: str, *, user: str | None = None,
              password: str | None = None, driver: str | None = None,
              partition_column: str | None = "record_id", lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 5,
              fetch_size: int = 10_000, query_timeout: int = 300,
              options: dict[str, str] | None = None) -> DataFrame:
    """Read the source's 23 feed columns.

    ``num_partitions`` bounds the number of concurrent connections (the source
    system's pool holds five); ``query_timeout`` mirrors its 300 s limits.
    TLS and other driver settings pass through ``options``.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).option("queryTimeout", str(query_timeout)))
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if driver is not None:
        reader = reader.option("driver", driver)
    if partition_column and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*SOURCE_COLUMNS)


def jdbc_append(df: DataFrame, url: str, table: str, *, user: str | None = None,
                password: str | None = None, driver: str | None = None,
                batch_size: int = 1000, num_partitions: int = 5,
                options: dict[str, str] | None = None) -> None:
    """Append rows to a database table in batches of ``batch_size`` from at most
    ``num_partitions`` connections."""
    writer = (df.coalesce(num_partitions).write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table).option("batchsize", str(batch_size)))
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if driver is not None:
        writer = writer.option("driver", driver)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
