"""Data quality of the feed from load run to load run.

Each run's results are kept, and so are its orders' keys with their number of
rows.  A new run is judged by its own rows and the stored keys that it may repeat;
the rows of earlier runs are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.functions.time import ts_lit
from ingot.plans.replay import RUN_ORDER, load_runs
from ingot.plans.staging import feed_rule_violations, tag_feed_rows
from ingot.plans.warehouse import Store

RESULTS, KEYS = "quality_trend", "feed_keys"
ORDER_KEY = ["record_id", "creation_timestamp"]
UNIQUE_RULE = f"unique:{','.join(ORDER_KEY)}"
RESULT_SCHEMA = "rule_name string, new_failures bigint, total_failures bigint, status string, run_key_ref string"
KEY_SCHEMA = "record_id bigint, creation_timestamp timestamp_ntz, copies bigint, run_key_ref string"


def _stored(spark: SparkSession, store: Store, name: str, schema: str, but: list[str]) -> DataFrame:
    """Stored rows of all runs but the named ones."""
    if not store.exists(spark, name):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store.path(name)).where(~F.col("run_key_ref").isin(but))


def _write(df: DataFrame, store: Store, name: str) -> None:
    """Replace what is stored of the runs in ``df``."""
    (df.repartition("run_key_ref").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_key_ref").parquet(store.path(name)))


def _repeated_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """Per run, how many order keys got their second row in it."""
    order = Window.partitionBy(*ORDER_KEY).orderBy("run_seq")
    return (keys.select(*ORDER_KEY, "copies", "run_seq").unionByName(known.select(*ORDER_KEY, "copies", F.lit(0).alias("run_seq")))
            .groupBy(*ORDER_KEY, "run_seq").agg(F.sum("copies").alias("copies"))
            .withColumn("so_far", F.sum("copies").over(order)).where("run_seq > 0 and so_far > 1 and so_far - copies < 2")
            .groupBy("run_seq").agg(F.count("*").alias("new_failures")).withColumn("rule_name", F.lit(UNIQUE_RULE)))


def record_runs(spark: SparkSession, store: Store, rows: DataFrame, as_of: dt.datetime) -> None:
    """Add the results of one or more new load runs, given by their feed ``rows``, to the stored trend.

    Runs must come in load order.  Recording the newest runs again replaces their results.
    """
    runs = [r["run_key_ref"] for r in load_runs(rows).orderBy(*RUN_ORDER).collect()]
    if not runs:
        return
    numbered = spark.createDataFrame(list(enumerate(runs, 1)), "run_seq long, run_key_ref string")
    keys = (rows.groupBy("run_key_ref", *ORDER_KEY).agg(F.count("*").alias("copies")).join(F.broadcast(numbered), "run_key_ref"))
    low, high = rows.agg(F.min("creation_timestamp"), F.max("creation_timestamp")).first()
    created = F.col("creation_timestamp")
    near = created.isNull() if low is None else created.isNull() | created.between(ts_lit(low), ts_lit(high))
    known = _stored(spark, store, KEYS, KEY_SCHEMA, runs).where(near)

    broken = (tag_feed_rows(rows, as_of).select("run_key_ref", F.explode("failed_rules").alias("rule_name"))
              .groupBy("run_key_ref", "rule_name").agg(F.count("*").alias("new_failures"))
              .join(F.broadcast(numbered), "run_key_ref").drop("run_key_ref"))
    found = broken.unionByName(_repeated_keys(keys, known))
    names = [*feed_rule_violations(as_of), UNIQUE_RULE]
    before = (_stored(spark, store, RESULTS, RESULT_SCHEMA, runs).groupBy("rule_name")
              .agg(F.sum("new_failures").alias("before")))
    so_far = Window.partitionBy("rule_name").orderBy("run_seq")
    results = (numbered.withColumn("rule_name", F.explode(F.array(*map(F.lit, names))))
               .join(found, ["run_seq", "rule_name"], "left").join(before, "rule_name", "left").na.fill(0, ["new_failures", "before"])
               .withColumn("total_failures", F.col("before") + F.sum("new_failures").over(so_far))
               .select("run_key_ref", "rule_name", "new_failures", "total_failures",
                       F.when(F.col("new_failures") > 0, "fail").otherwise("pass").alias("status")))
    # A row per run and rule; Spark may not overwrite a folder that the same plan reads.
    fresh = results.collect()
    _write(spark.createDataFrame(fresh, results.schema), store, RESULTS)
    _write(keys.select(*ORDER_KEY, "copies", "run_key_ref"), store, KEYS)


def trend(spark: SparkSession, store: Store) -> DataFrame:
    """New and total failures of every rule after each recorded run."""
    return _stored(spark, store, RESULTS, RESULT_SCHEMA, []).select(
        "run_key_ref", "rule_name", "new_failures", "total_failures", "status")
