"""Connected components of a graph, and the reliable checkpoints that its rounds need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.session import checkpoint_root, shuffles_freed


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut.

    Spark removes the files when the result is no longer referenced if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint()


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest reachable node for every node of an undirected graph.

    ``links`` has the columns ``a`` and ``b`` (numbers or strings), in either
    direction, repeats allowed; the result has ``node`` and ``component``.  Alternates the large-star
    and small-star steps: each links a node's neighbours to the smallest of them,
    so a hub of any degree is reduced by a partial ``min`` and a join whose hot
    key adaptive execution splits.  No step gathers a component in one place.
    An empty table gives an empty result; nulls are dropped.
    """
    edges = checkpointed(links.where("a != b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.select("a", F.col("m").alias("b"))))
        edges = checkpointed(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
