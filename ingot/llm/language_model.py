"""Scoring texts with an n-gram model kept as Elias-Fano tries in memory-mapped files.

Words, word pairs and triples are counted over the whole training text, smoothed
by absolute discounting, and stored by first word in shards.  A word's number is
its place in the sorted word files, so no process holds the vocabulary in memory.
Spark writes the shards to the shared folder and hands them to every executor,
whose tasks map them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.llm.succinct import Level, dequantise, pack, unpack
from ingot.session import scratch_path, shuffles_freed

END = b"\n"  # white space, so never a word
WORD_BITS = 31
CHUNK = 1 << 20
DISCOUNT = 0.75


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end."""
    return [*(text or "").encode().lower().split(), END]


def chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Tokens of consecutive texts, about a megabyte of text at a time; long texts stay whole."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(tokens(text))
        size += len(text or "")
        if size > CHUNK:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared folder, compressed."""
    path = scratch_path(rows.sparkSession, "counts")
    with shuffles_freed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _publish(blocks: DataFrame) -> list[str]:
    """Write each row's bytes to a file of its own in the shared folder and give all executors the files."""
    spark = blocks.sparkSession
    path = scratch_path(spark, "model")
    with shuffles_freed(spark):
        blocks.select(F.col("data").cast("string")).write.option("maxRecordsPerFile", 1).text(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = []
    for status in found:
        if status.getPath().getName().startswith("part-") and status.getLen() > 8:
            spark.sparkContext.addFile(status.getPath().toString())
            names.append(status.getPath().getName())
    return names


def _mapped(names: list[str]) -> list[list[np.ndarray]]:
    """The files' arrays, in the order of the shard numbers that they begin with."""
    found = [unpack(np.memmap(SparkFiles.get(name), np.uint8, "r")) for name in names]
    return sorted(found, key=lambda arrays: int(arrays[0][0]))


@dataclass
class Model:
    """Names of the model's files and its totals; pairs and triples are kept from ``least_times`` on."""

    tokens: int
    distinct: int
    least_times: int
    word_shards: int
    word_files: list[str]
    gram_shards: int = 1
    gram_files: list[str] = field(default_factory=list)

    def open(self) -> Reader:
        return Reader(self, _mapped(self.word_files), _mapped(self.gram_files))


class Reader:
    """The model's mapped files."""

    def __init__(self, model: Model, words: list[list[np.ndarray]], grams: list[list[np.ndarray]]):
        self.model = model
        self.words = {int(number[0]): (hashes, counts) for number, hashes, counts in words}
        self.grams = {int(a[0][0]): (Level.mapped(a[1:9]), Level.mapped(a[9:])) for a in grams}

        self.vocabulary = max((len(hashes) for hashes, _ in self.words.values()), default=0) * model.word_shards

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number and training count of each word; the number is -1 for words too rare for any pair."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))
        numbers, found = np.full(len(words), -1), np.zeros(len(words), np.int64)
        shard, shards = hashes % np.uint64(self.model.word_shards), self.model.word_shards
        for number, (known, counts) in self.words.items():
            own = np.flatnonzero(shard == number)
            at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
            found[own] = np.where(known[at] == hashes[own], counts[at], 0)
            numbers[own] = np.where(found[own] >= self.model.least_times, at * shards + number, -1)
        return numbers, found

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """Training counts of words by their numbers."""
        found, shards = np.zeros(len(numbers), np.int64), self.model.word_shards
        for number, (_, counts) in self.words.items():
            own = np.flatnonzero(numbers % shards == number)
            found[own] = counts[numbers[own] // shards]
        return found

    def refine(self, odds: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Probabilities with up to two words of context, from those without; ``words`` are numbers or -1."""
        odds, shards = odds.copy(), self.model.gram_shards
        vocabulary = self.vocabulary
        node = np.full(len(words), -1)
        for number, (pairs, _) in self.grams.items():
            at = np.flatnonzero((words[:-1] >= 0) & (words[:-1] % shards == number)) + 1
            context = words[at - 1] // shards
            keys, back = np.unique(context * (vocabulary + 1) + words[at] + 1, return_inverse=True)
            child = pairs.child(keys // (vocabulary + 1), keys % (vocabulary + 1) - 1, vocabulary)[back]
            odds[at] *= pairs.rest[context]
            hit = child >= 0
            odds[at[hit]] += dequantise(pairs.codes[child[hit]])
            node[at] = child
        for number, (_, triples) in self.grams.items():
            at = np.flatnonzero((node[1:-1] >= 0) & (words[:-2] % shards == number)) + 2
            context = node[at - 1]
            child = triples.child(context, words[at], vocabulary)
            odds[at] *= triples.rest[context]
            hit = child >= 0
            odds[at[hit]] += dequantise(triples.codes[child[hit]])
        return odds


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for group in chunks(batch["text"]):
            for words in group:
                counts.update(words)
            if len(counts) > CHUNK // 4:
                yield pd.DataFrame(counts.items(), columns=["word", "n"])
                counts.clear()
    yield pd.DataFrame(counts.items(), columns=["word", "n"])


def learn(documents: DataFrame, least_times: int = 2, shard_rows: int = 2_000_000) -> Model:
    """Count ``documents`` (column ``text``; null is empty) and publish the model.

    Pairs and triples of all words are counted, and kept from ``least_times`` on.
    Pairs come first, so that triples of a rarer pair need not be shuffled.
    The numbers of shards follow the numbers of rows.
    """
    counted = _stored(documents.select("text").mapInPandas(_count_words, "word binary, n long")
                      .groupBy("word").agg(F.sum("n").alias("n")).select(F.xxhash64("word").alias("hash"), "n"))
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = max(1, -(-distinct // shard_rows))

    def word_shard(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        order, counts = np.argsort(hashes), rows["n"].to_numpy()
        return pd.DataFrame({"data": [pack([rows["shard"].to_numpy()[:1].astype(np.int64), hashes[order],
                                            counts[order].astype(np.min_scalar_type(counts.max()))])]})

    # An unsigned remainder of the hash: its upper half times 2^32, plus its lower half.
    shard = F.pmod(F.shiftrightunsigned("hash", 32) * F.lit((1 << 32) % shards)
                   + F.col("hash").bitwiseAND(F.lit((1 << 32) - 1)), F.lit(shards))
    files = _publish(counted.withColumn("shard", shard)
                     .groupBy("shard").applyInPandas(word_shard, "data binary"))
    model = Model(total, distinct, least_times, shards, files)
    if not distinct:
        return model

    def numbered(batches: Iterator[pd.DataFrame], reader: Reader) -> Iterator[np.ndarray]:
        for batch in batches:
            for group in chunks(batch["text"]):
                index: dict[bytes, int] = {}
                places = np.array([index.setdefault(w, len(index)) for text in group for w in text])
                yield reader.look_up(list(index))[0][places]

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = model.open()
        end = reader.look_up([END])[0][0]
        for words in numbered(batches, reader):
            pairs, n = np.unique(_pairs(words, end)[1], return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": n})

    pairs = _stored(documents.select("text").mapInPandas(count_pairs, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times))
    kept = pairs.count()
    filter_shards = max(1, -(-kept // shard_rows))
    filter_files = _publish(pairs.select("pair", (F.col("pair") % filter_shards).alias("shard")).groupBy("shard")
                            .applyInPandas(_pair_filter, "data binary"))

    def count_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, frequent = model.open(), _mapped(filter_files)
        end = reader.look_up([END])[0][0]
        for words in numbered(batches, reader):
            yield _triples(words, end, frequent, filter_shards)

    triples = _stored(documents.select("text").mapInPandas(count_triples, "pair long, third int, n long")
                      .groupBy("pair", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times))
    grams = pairs.select("pair", F.lit(-1).alias("third"), "n").unionByName(triples)
    gram_shards = max(1, -(-(kept + triples.count()) // shard_rows))
    model.gram_files, model.gram_shards = _publish(
        grams.withColumn("shard", F.shiftright("pair", WORD_BITS) % gram_shards).groupBy("shard")
        .applyInArrow(lambda rows: _gram_shard(rows, model.open(), gram_shards), "data binary")), gram_shards
    return model


def _pairs(words: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of the pairs in a sequence of word numbers, none across an ``end``."""
    at = np.flatnonzero((words[:-1] >= 0) & (words[:-1] != end) & (words[1:] >= 0))
    return at, words[at] << WORD_BITS | words[at + 1]


def _slots(pairs: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each pair in a filter of so many bits."""
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(bits)


def _pair_filter(rows: pd.DataFrame) -> pd.DataFrame:
    """A shard's pairs as set bits, 16 bits for each pair."""
    marked = np.zeros(16 * len(rows), bool)
    marked[_slots(rows["pair"].to_numpy(), len(marked))] = True
    return pd.DataFrame({"data": [pack([rows["shard"].to_numpy()[:1].astype(np.int64), np.packbits(marked, bitorder="little")])]})


def _triples(words: np.ndarray, end: int, frequent: list[list[np.ndarray]], shards: int) -> pd.DataFrame:
    """Counts of the triples whose two pairs pass the filter.

    A triple is at most as frequent as either of its pairs, so none that will be kept is
    missed; those that pass by chance are dropped by their count.
    """
    at, keys = _pairs(words, end)
    passed = np.zeros(len(words), bool)
    shard = keys % shards
    for number, bits in frequent:
        own = np.flatnonzero(shard == number[0])
        slots = _slots(keys[own], 8 * len(bits))
        passed[at[own]] = bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
    at = np.flatnonzero(passed[:-1] & passed[1:])
    pairs, which = np.unique(words[at] << WORD_BITS | words[at + 1], return_inverse=True)
    triples, n = np.unique(which << WORD_BITS | words[at + 2], return_counts=True)
    return pd.DataFrame({"pair": pairs[triples >> WORD_BITS], "third": (triples & ((1 << WORD_BITS) - 1)).astype(np.int32), "n": n})


def _gram_shard(rows: pa.Table, reader: Reader, shards: int) -> pa.Table:
    """The trie of all pairs and triples whose first word falls to one shard."""
    number, vocabulary = rows["shard"][0].as_py(), reader.vocabulary
    grams, third, n = (rows[c].to_numpy() for c in ("pair", "third", "n"))
    order = np.lexsort((third, grams))
    grams, third, n = grams[order], third[order], n[order]
    pair = third < 0
    # Triples follow their pair, which is at least as frequent and so was kept too.
    parent, third, times = (np.cumsum(pair) - 1)[~pair], third[~pair].astype(np.int64), n[~pair]
    grams, n = grams[pair], n[pair]
    first = grams >> WORD_BITS
    pairs = Level.build(first // shards, grams & ((1 << WORD_BITS) - 1), (n - DISCOUNT) / reader.counts(first),
                        -(-vocabulary // shards), vocabulary)
    triples = Level.build(parent, third, (times - DISCOUNT) / n[parent], len(n), vocabulary)
    return pa.table({"data": [pack([np.array([number]), *pairs.arrays(), *triples.arrays()])]})


def score(text: Column, model: Model) -> Column:
    """Struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every whole text.

    ``base_score`` is the log10 probability from word counts alone, ``score`` the
    model's.  A null text is empty and holds only the end.
    """
    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = model.open()
        for texts in batches:
            found = [_score_texts(group, reader) for group in chunks(texts)]
            yield pd.DataFrame(np.concatenate(found) if found else np.empty((0, 4)),
                               columns=["n_tokens", "n_known", "base_score", "score"]).astype({"n_tokens": int, "n_known": int})

    return scored(text)


def _score_texts(group: list[list[bytes]], reader: Reader) -> np.ndarray:
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for words in group for w in words])
    model, (numbers, known) = reader.model, reader.look_up(list(index))
    odds = ((known + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))[ids]
    starts = np.cumsum([0, *map(len, group)])[:-1]
    return np.stack([np.add.reduceat(x, starts) for x in
                     (np.ones(len(ids)), known[ids] > 0, np.log10(odds), np.log10(reader.refine(odds, numbers[ids])))], axis=1)
