"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``i`` takes the golden-ratio point
``frac(i * phi)`` through the cumulative target shares to a source, so every
stretch of the mix is close to the targets.  A source's documents, shuffled by
hash, are cut into equal-token blocks; its ``j``-th slot takes its ``j``-th
block, starting again when the blocks are used up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.llm.common import WORD
from ingot.operators.components import checkpointed

GOLDEN = 0x9E3779B97F4A7C15  # the golden ratio's fraction in units of 2**-64
SLOT_CHUNK = 1 << 16
SHUFFLE_PIECES = 1024


def targets(sizes: list[int], weights: list[float], limit: float = 3.0) -> list[float]:
    """Words to take from each source: all words shared by weight, at most ``limit`` times its size.

    What a source cannot take is shared among the others by weight, again and
    again until no source is above its limit.
    """
    found, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > limit * sizes[i]}
        for i in full or free:
            found[i] = float(limit * sizes[i]) if full else weights[i] * unit
        left -= sum(found[i] for i in full)
        free = free - full if full else set()
    return found


def sized(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the whole text (null: 0)."""
    return documents.select("doc_id", "source",
                            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def golden_points(slots: np.ndarray) -> np.ndarray:
    """``frac(i * phi)`` of slot numbers ``i``.

    The overflow of 64-bit integers leaves the exact fraction, so late slots
    spread as evenly as early ones.
    """
    return slots.astype(np.uint64) * np.uint64(GOLDEN) / 2.0 ** 64


def schedule(sources: DataFrame, shares: list[float], slots: int, repeats: int) -> DataFrame:
    """Slots of the mix with their source and block: ``slot, source_no, block, epoch``.

    Slots are ranked per source in chunks whose counts are summed first, so no
    source's slots meet in one task.  A slot beyond a source's last allowed
    epoch stays empty.
    """
    bounds = np.cumsum(shares)

    @F.pandas_udf("int")
    def source_at(slot: pd.Series) -> pd.Series:
        found = np.searchsorted(bounds, golden_points(slot.to_numpy()) * bounds[-1], side="right")
        return pd.Series(np.minimum(found, len(bounds) - 1).astype(np.int32))

    spread = (sources.sparkSession.range(slots).select(F.col("id").alias("slot"), source_at("id").alias("source_no"))
              .withColumn("chunk", F.floor(F.col("slot") / SLOT_CHUNK)))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (spread.groupBy("source_no", "chunk").count()
               .select("source_no", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    return (spread.withColumn("rank", within).join(offsets, ["source_no", "chunk"])
            .join(F.broadcast(sources.where("blocks > 0").select("source_no", "blocks")), "source_no")
            .withColumn("rank", F.col("rank") + F.col("offset"))
            .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"),
                    F.floor(F.col("rank") / F.col("blocks")).alias("epoch"))
            .where(F.col("epoch") < repeats))


def shuffled(documents: DataFrame, seed: int = 7) -> DataFrame:
    """Each document's first word in its source's shuffled stream, as ``start``; ``piece`` and ``place`` name its row.

    Running sums are taken in hash pieces and offset by the sums of earlier
    pieces, so a source that holds most documents is spread over many tasks.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    keyed = documents.withColumn("order", order).withColumn("piece", F.pmod("order", F.lit(SHUFFLE_PIECES)))
    window = Window.partitionBy("source_no", "piece").orderBy("order", "doc_id", "size")
    before = Window.partitionBy("source_no").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("source_no", "piece").agg(F.sum("size").alias("words"))
               .select("source_no", "piece", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    running = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (keyed.withColumn("place", F.row_number().over(window)).withColumn("running", running)
            .join(offsets, ["source_no", "piece"])
            .withColumn("start", F.col("offset") + F.col("running") - F.col("size"))
            .drop("order", "running", "offset"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3, block_words: int = 64) -> DataFrame:
    """How many words the mix takes from every document.

    ``documents`` has ``doc_id``, ``source`` and ``text``.  Sources in code-point
    order, null last, weigh ``weights`` in turn.  Returns ``doc_id, source, size,
    source_size, target, taken``, one row per document row; a document is taken
    at most ``repeats`` times.  Empty and null texts have size 0 and are never
    taken; an empty table gives an empty result.  Blocks hold ``block_words``
    words, whatever the size of the corpus.

    The list of sources is configuration (each has a weight) and is held by the
    driver; documents, slots and blocks never are.
    """
    spark = documents.sparkSession
    counted = checkpointed(sized(documents))
    found = sorted(((r["source"], r["size"]) for r in counted.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                   key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [size for _, size in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], repeats)
    sources = spark.createDataFrame(
        [(name, i, size, goal, -(-size // block_words)) for i, ((name, size), goal) in enumerate(zip(found, wanted))],
        "source string, source_no int, source_size long, target double, blocks long")

    placed = shuffled(counted.join(F.broadcast(sources), counted["source"].eqNullSafe(sources["source"]))
                      .drop(sources["source"]))
    if sum(wanted) == 0:
        return placed.select("doc_id", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    row = ["doc_id", "source", "source_no", "piece", "place", "size", "source_size", "target"]
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words),
                                                 F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    parts = (placed.select(*row, "start", F.explode_outer(blocks).alias("block"))
             .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
                         - F.greatest(F.col("start"), F.col("block") * block_words)))
    uses = (schedule(sources, wanted, round(sum(wanted) / block_words), repeats)
            .groupBy("source_no", "block").agg(F.count("*").alias("uses")))
    return (parts.join(uses, ["source_no", "block"], "left").groupBy(*row)
            .agg(F.sum(F.coalesce(F.col("words") * F.col("uses"), F.lit(0))).alias("taken"))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))
