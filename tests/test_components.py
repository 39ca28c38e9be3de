"""Connected components of small graphs."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from ingot.operators import components


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 199: 199, 200: 199}


def test_checkpoints_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before = shuffles()
    counts = components.checkpointed(spark.range(5000).groupBy((F.col("id") % 1000).alias("k")).count())
    for _ in range(100):  # files are deleted in the background
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before
    assert counts.count() == 1000
