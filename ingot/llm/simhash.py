"""Near-duplicate documents by SimHash and multi-index hashing.

Two 64-bit fingerprints within a small distance agree, up to a few bits, in at
least one of their segments.  Every fingerprint is filed under each value in
the small Hamming ball around each of its segments, so such a pair meets in a
bucket, where the complete distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.llm.common import word_bounds
from ingot.operators.components import checkpointed, connected_components

SMALL_BUCKET = 32


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles; A-Z are lower-cased and repeats count.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    starts, ends = word_bounds(words)
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def buckets(value: Column, distance: int, segments: int) -> Column:
    """Buckets of a fingerprint: per segment, every value within the segment's radius.

    With ``distance = segments * r + rest``, a pair within ``distance`` is within
    ``r`` in one of the first ``rest + 1`` segments or within ``r - 1`` in another.
    """
    radius, rest = divmod(distance, segments)
    found, low = [], 0
    for i in range(segments):
        width = 64 // segments + (i < 64 % segments)
        segment = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))
        for flips in range(radius + (i <= rest)):
            for bits in combinations(range(width), flips):
                mask = sum(1 << b for b in bits)
                found.append(F.struct((segment.bitwiseXOR(F.lit(mask)) + F.lit(i << 40)).alias("bucket"),
                                      F.lit(not bits).alias("own")))
        low += width
    return F.explode(F.array(*found))


def _linked(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in one large bucket, fewer than its values.

    Walks each component outwards; a value leaves the rest once it is reached, so
    a dense group costs little more than one pass.
    """
    links, rest = [], np.unique(values)
    while rest.size:
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and rest.size:
            near = np.bitwise_count(rest ^ front.pop()) <= distance
            front += list(rest[near])
            links += [(root, x) for x in rest[near]]
            rest = rest[~near]
    return links


def bucket_links(bucket: np.ndarray, value: np.ndarray, own: np.ndarray, distance: int) -> np.ndarray:
    """Verified links (n, 2) inside whole buckets; rows are sorted by bucket."""
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[first, len(bucket)])
    found = [np.empty((0, 2), np.uint64)]
    for at, size in zip(first[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        found.append(np.array(_linked(value[at:at + size], distance), np.uint64).reshape(-1, 2))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    bucket, value, own = bucket[small], value[small], own[small]
    for lag in range(1, min(SMALL_BUCKET, len(bucket))):
        meet = np.flatnonzero((bucket[lag:] == bucket[:-lag]) & (own[lag:] | own[:-lag]))
        near = meet[np.bitwise_count(value[meet] ^ value[meet + lag]) <= distance]
        found.append(np.stack([value[near], value[near + lag]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _links_of_partition(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Reads rows sorted by bucket; the last bucket of a batch waits for the next batch."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = bucket_links(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64),
                             rows["own"].to_numpy(), distance).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["bucket"].to_numpy() == batch["bucket"].iloc[-1]
        if waiting and last.all() and waiting[-1]["bucket"].iloc[-1] == batch["bucket"].iloc[-1]:
            waiting.append(batch)
            continue
        yield links(pd.concat([*waiting, batch[~last]]))
        waiting = [batch[last]]
    if waiting:
        yield links(pd.concat(waiting))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.  Null
    and empty texts have fingerprint 0 and are linked like any other.  One row
    per document row; an empty table gives an empty result.

    Equal fingerprints are one node from the start, so copies cost nothing
    further.  ``segments`` trades probes for bucket size: about ``64 / log2`` of
    the number of distinct fingerprints keeps buckets short.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    found = checkpointed(documents.select("doc_id", fingerprints("text").alias("fingerprint")))
    nodes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    filed = (nodes.select("fingerprint", buckets(F.col("fingerprint"), distance, segments).alias("at"))
             .select("fingerprint", "at.bucket", "at.own"))
    links = (filed.repartition("bucket").sortWithinPartitions("bucket")
             .mapInPandas(partial(_links_of_partition, distance=distance), "a long, b long"))
    linked = nodes.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "component").select("fingerprint", "component_id")
    return (found.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
