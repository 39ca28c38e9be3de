"""Near-duplicate documents by b-bit min-hashes and a multi-index Hamming join.

A document's set of word shingles is summed up by a signature: 20 min-hashes cut
to 16 bits each, in five chunks of four.  Two signatures that differ in at most
nine values differ, by the pigeonhole principle, in at most one value of some
chunk.  So every signature is filed under each chunk with each one value left
out, and all such pairs meet in a bucket.  Documents that meet are sifted by a longer
sketch of 256 one-bit min-hashes and confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.llm.common import word_bounds
from ingot.operators.components import checkpointed, connected_components

CHUNKS, VALUES, SKETCH_WORDS = 5, 4, 4
FUNCTIONS = CHUNKS * VALUES + 64 * SKETCH_WORDS
_FACTORS, _SHIFTS = np.random.default_rng(11).integers(0, 2 ** 32, (2, FUNCTIONS), np.uint32) | np.array([[1], [0]], np.uint32)
LEFT_ROWS, RIGHT_ROWS = 256, 1024
_CHUNK_NAMES = [f"chunk{i}" for i in range(CHUNKS)]
_SKETCH_NAMES = [f"sketch{i}" for i in range(SKETCH_WORDS)]


def shingles(text: str | None, width: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct word shingles, with A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, width = b" ".join(words), min(width, len(words))
    starts, ends = word_bounds(words)
    count = len(words) - width + 1
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in
                                  zip(starts[:count].tolist(), ends[width - 1:].tolist())), np.uint64, count))


def signature(found: np.ndarray) -> np.ndarray:
    """The chunks and the sketch of a set of shingles, as 64-bit integers."""
    lowest, short = np.full(FUNCTIONS, 2 ** 32 - 1, np.uint32), found.astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(lowest, (short[at:at + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=lowest)
    values = lowest[:CHUNKS * VALUES].astype(np.uint16).view(np.int64)
    sketch = np.packbits((lowest[CHUNKS * VALUES:] >> 9 & 1).astype(np.uint8)).view(np.int64)
    return np.concatenate([values, sketch])


def buckets() -> Column:
    """Each chunk with each one value left out; the gap holds the number of the chunk and the value."""
    found = []
    for i, chunk in enumerate(_CHUNK_NAMES):
        for j in range(VALUES):
            gap = 0xFFFF << 16 * j
            rest = ~gap if gap < 1 << 63 else (1 << 48) - 1
            mark = i * VALUES + j + 1 << 16 * j
            found.append(F.col(chunk).bitwiseAND(F.lit(rest)).bitwiseOR(F.lit(mark)))
    return F.explode(F.array(*found))


def _described(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, the size and a 128-bit digest of each document's set, and its signature."""
    names = ["size", "digest0", "digest1", *_CHUNK_NAMES, *_SKETCH_NAMES]

    @F.pandas_udf(", ".join(f"{name} long" for name in names))
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = np.zeros((len(texts), len(names)), np.int64)
        for row, text in zip(rows, texts):
            found = shingles(text, width)
            if len(found):
                row[0] = len(found)
                row[1:3] = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)
                row[3:] = signature(found)
        return pd.DataFrame(rows, columns=names)

    return documents.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*")


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, sketch_distance: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough.

    Sizes and sketches are compared first, so few sets are moved.
    """
    brief = nodes.select("node", "size", *_SKETCH_NAMES)
    x, y = brief.alias("x"), brief.alias("y")
    apart = sum(F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in _SKETCH_NAMES)
    likely = (pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
              .where((100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")) & (apart <= sketch_distance))
              .select("a", "b"))
    both = F.size(F.array_intersect("x.grams", "y.grams"))
    every = F.size("x.grams") + F.size("y.grams") - both
    return (likely.join(sets.alias("x"), F.col("a") == F.col("x.node")).join(sets.alias("y"), F.col("b") == F.col("y.node"))
            .where(100 * both >= percent * every).select("a", "b"))


def _dealt(rows: DataFrame, group: str) -> DataFrame:
    """Rows of each group dealt to tasks (``at``) in which every two rows of different components meet.

    One of two such rows lies outside the group's largest component.  Those rows
    are cut into blocks (``left``) and all rows into chunks (``right``); a task takes
    one block and one chunk, so groups of any size are spread and rows of the
    largest component are not compared with each other.  Groups with one component
    are dropped.
    """
    sizes = (rows.groupBy(group, "component").count().groupBy(group)
             .agg(F.sum("count").alias("rows"), F.max(F.struct("count", "component")).alias("main")).where("main.count < rows")
             .select(group, F.col("main.component").alias("main"), F.expr(f"ceil((rows - main.count) / {LEFT_ROWS})").alias("blocks"),
                     F.expr(f"ceil(rows / {RIGHT_ROWS})").alias("chunks")))
    places = """array_distinct(concat(transform(sequence(0L, blocks - 1), k -> struct(k as block, chunk as chunk)),
                if(component = main, array(), transform(sequence(0L, chunks - 1), c -> struct(block as block, c as chunk)))))"""
    return (rows.join(sizes, group).withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
            .withColumn("chunk", F.expr("pmod(xxhash64(node, 1), chunks)")).withColumn("place", F.explode(F.expr(places)))
            .withColumn("left", F.expr("component != main and block = place.block")).withColumn("right", F.expr("chunk = place.chunk"))
            .withColumn("at", F.xxhash64(group, "place")).drop(group, "main", "blocks", "chunks", "block", "chunk", "place"))


def _in_tasks(rows: DataFrame, links: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Apply ``links`` to the rows of whole tasks, some at a time."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            last = batch["at"].to_numpy() == batch["at"].iloc[-1] if len(batch) else np.empty(0, bool)
            if not last.all():
                yield links(pd.concat([*waiting, batch[~last]], ignore_index=True))
                waiting = []
            waiting.append(batch[last])
        if waiting:
            yield links(pd.concat(waiting, ignore_index=True))

    return rows.repartition("at").sortWithinPartitions("at").mapInPandas(apply, "a long, b long")


def likely_pairs(rows: pd.DataFrame, percent: int, sketch_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs that meet in a task, are in different components and may be similar enough."""
    at, component, size, left, right = (rows[c].to_numpy() for c in ("at", "component", "size", "left", "right"))
    sketch = rows[_SKETCH_NAMES].to_numpy()
    first, second, open_rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.arange(len(rows))
    for lag in range(1, len(rows)):
        open_rows = open_rows[:np.searchsorted(open_rows, len(rows) - lag)]
        i = open_rows = open_rows[at[open_rows] == at[open_rows + lag]]
        if not i.size:
            break
        j = i + lag
        fit = ((component[i] != component[j]) & (left[i] & right[j] | left[j] & right[i])
               & (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])))
        i, j = i[fit], j[fit]
        fit = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64) <= sketch_distance
        first.append(i[fit])
        second.append(j[fit])
    return np.concatenate(first), np.concatenate(second)


def joined(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions, the smallest one that the pairs join it with."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[first], label[second])
        after = label.copy()
        np.minimum.at(after, first, low)
        np.minimum.at(after, second, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _remaining_links(filed: DataFrame, components: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int,
                     sketch_distance: int) -> DataFrame:
    """Links between nodes of different components that share a bucket.

    Nodes that may be similar are first gathered into clusters by their sketches,
    so that each set is sent to its cluster once and not once for every bucket.
    """
    def component_of(rows: DataFrame) -> DataFrame:
        return rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def meeting(rows: pd.DataFrame) -> pd.DataFrame:
        node = rows["node"].to_numpy()
        label = joined(*likely_pairs(rows, percent, sketch_distance), len(rows))
        moved = np.flatnonzero(label != np.arange(len(rows)))
        return pd.DataFrame({"a": node[moved], "b": node[label[moved]]}).drop_duplicates()

    def confirmed(rows: pd.DataFrame) -> pd.DataFrame:
        node, component, grams = rows["node"].to_numpy(), rows["component"].tolist(), rows["grams"].to_numpy()
        root = {c: c for c in component}

        def find(c: int) -> int:
            while root[c] != c:
                root[c] = c = root[root[c]]
            return c

        found = []
        for i, j in zip(*(side.tolist() for side in likely_pairs(rows, percent, sketch_distance))):
            x, y = find(component[i]), find(component[j])
            if x != y:
                every = np.concatenate([grams[i], grams[j]])
                every.sort()
                both = np.count_nonzero(every[1:] == every[:-1])
                if 100 * both >= percent * (len(every) - both):
                    root[x] = y
                    found.append((node[i], node[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    brief = nodes.select("node", "size", *_SKETCH_NAMES)
    likely = _in_tasks(_dealt(component_of(filed), "bucket").join(brief, "node"), meeting)
    clusters = connected_components(likely).withColumnRenamed("component", "cluster")
    return _in_tasks(_dealt(component_of(clusters), "cluster").join(brief, "node").join(sets, "node"), confirmed)


def near_duplicates(documents: DataFrame, width: int = 3, percent: int = 85, sketch_distance: int = 36) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``documents`` has ``doc_id`` and ``text``.  Returns ``doc_id, n_shingles,
    component_id, kept``, one row per document row: the smallest ``doc_id``
    reachable over links, and whether it is the document itself.  Null texts and
    texts without words are linked with nothing.  An empty table gives an empty
    result.

    Equal sets are one node from the start.  In every bucket all nodes are first
    compared with one of them, which joins large groups of copies at the cost of
    a pass; only nodes that are still in different components are then compared
    with each other, so the result is that of all pairs of a bucket.  A pair of
    exactly 85% similarity is missed with a probability of about 1 in 10,000.
    """
    documents = documents.select("doc_id", "text")
    found = checkpointed(_described(documents, width))
    nodes = checkpointed(found.where("size > 0 and doc_id is not null").groupBy("digest0", "digest1")
                         .agg(F.min("doc_id").alias("node"),
                              *[F.first(c).alias(c) for c in ("size", *_CHUNK_NAMES, *_SKETCH_NAMES)]))
    every = nodes.select("node", buckets().alias("bucket"))
    filed = checkpointed(every.join(every.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("first"))
                                    .where("n > 1").select("bucket", "first"), "bucket"))

    @F.pandas_udf("array<long>")
    def full_sets(texts: pd.Series, digests: pd.Series) -> pd.Series:
        sets = [shingles(t, width) for t in texts]
        return pd.Series([s.view(np.int64) if d == np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64)[0] else None
                          for s, d in zip(sets, digests)], dtype=object)

    met = filed.select("node").distinct().join(nodes.select("node", "digest0"), "node")
    # Rows that repeat an id with another text do not have the node's digest.
    sets = checkpointed(documents.join(met, documents["doc_id"] == met["node"])
                        .select("node", full_sets("text", "digest0").alias("grams"))).where("grams is not null")

    stars = filed.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = checkpointed(_confirmed(stars, nodes, sets, percent, sketch_distance))
    components = connected_components(links)
    more = checkpointed(_remaining_links(filed.select("bucket", "node"), components, nodes, sets, percent, sketch_distance))
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    group = nodes.join(components, "node", "left").select("digest0", "digest1", F.coalesce("component", "node").alias("component"))
    return (found.join(group, ["digest0", "digest1"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
