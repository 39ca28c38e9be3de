"""Audit of how far the sources of a language diverge in their words.

Only fixed-width digests of the terms are shuffled and counted.  The terms
themselves are written once by the tasks that met them; the smallest and largest
string of each digest show whether two terms share it, and then their counts are
split.  Apart from that check, text is joined back only to the reported terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.operators.components import checkpointed
from ingot.session import scratch_path

HELD_TERMS = 1_000_000
BROADCAST_TERMS = 500_000
_LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256))
_GROUP = ["lang", "source"]
_TERM = ["digest", "spelling"]

# A term's smoothed share in billionths, from 1 on; decimals keep it exact where a long would overflow.
_SHARE = ("1 + if({uses} < 9000000000, (1000000000L * ({uses} + 2)) div ({total} + 2 * terms), "
          "(1000000000BD * ({uses} + 2)) div ({total} + 2 * terms))")


def _partial_counts(documents: DataFrame, digest_bits: int) -> DataFrame:
    """Counts per task, stored: ``lang, digest, term, holders`` and in ``uses`` the count of each source."""
    uses_type = pa.struct([("source", pa.string()), ("uses", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[str, dict[str, Counter[bytes]]] = defaultdict(lambda: defaultdict(Counter))
        holders: dict[str, Counter[bytes]] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, terms in holders.items():
                place = dict(zip(terms, range(len(terms))))
                at = np.concatenate([np.fromiter(map(place.get, own), np.int64, len(own)) for own in uses[lang].values()])
                times = np.concatenate([np.fromiter(own.values(), np.int64, len(own)) for own in uses[lang].values()])
                source = np.repeat(np.arange(len(uses[lang])), [len(own) for own in uses[lang].values()])
                order = np.argsort(at, kind="stable")
                starts = np.r_[0, np.cumsum(np.bincount(at, minlength=len(terms)))].astype(np.int32)
                counted = pa.StructArray.from_arrays([pa.array(list(uses[lang]), pa.string()).take(pa.array(source[order])),
                                                      pa.array(times[order])], fields=list(uses_type))
                digests = np.fromiter((xxhash.xxh3_64_intdigest(t) >> 64 - digest_bits for t in terms), np.uint64, len(terms))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.array(digests.view(np.int64)), pa.array([t.decode() for t in terms], pa.string()),
                     pa.array(np.fromiter(terms.values(), np.int64, len(terms))), pa.ListArray.from_arrays(pa.array(starts), counted)],
                    ["lang", "digest", "term", "holders", "uses"])
            uses.clear()
            holders.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.encode().translate(_LETTERS).split()
                own = uses[lang][source]
                held -= len(own)
                own.update(words)
                held += len(own)
                holders[lang].update(set(words))
                if held > HELD_TERMS:
                    yield from flush()
                    held = 0
        yield from flush()

    path = scratch_path(documents.sparkSession, "term-counts")
    (documents.mapInArrow(count, "lang string, digest long, term string, holders long, uses array<struct<source: string, uses: long>>")
     .write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def _spelled_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Counts of the given terms (``digest, term``) taken by their strings, as ``lang, source, digest, spelling, uses, holders``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter(text.encode().translate(_LETTERS).split())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(found)), pa.repeat(source, len(found)), pa.array([t.decode() for t in found], pa.string()),
                     pa.array(list(found.values()), pa.int64())], ["lang", "source", "term", "uses"])

    return (documents.mapInArrow(count, "lang string, source string, term string, uses long").join(terms, "term")
            .groupBy(*_GROUP, "digest", F.col("term").alias("spelling"))
            .agg(F.sum("uses").alias("uses"), F.count("*").alias("holders")))


def _broadcast_if_few(found: DataFrame) -> DataFrame:
    return F.broadcast(found) if found.count() <= BROADCAST_TERMS else found


def _frequent(counts: DataFrame, term: list[str], least_documents: int) -> DataFrame:
    """``lang`` and term of the terms that enough documents of their language hold; broadcast if they are few."""
    return _broadcast_if_few(checkpointed(counts.groupBy("lang", *term).agg(F.sum("holders").alias("holders"))
                                          .where(F.col("holders") >= least_documents).select("lang", *term)))


def _by_term(counts: DataFrame) -> DataFrame:
    """One row per term of a language, with its count in ``whole`` and that of each source in ``uses``."""
    return (counts.groupBy("lang", *_TERM)
            .agg(F.sum("uses").alias("whole"), F.collect_list(F.struct("source", "uses")).alias("uses")))


def _share(uses: str, total: str) -> Column:
    return F.expr(_SHARE.format(uses=uses, total=total))


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def _source_pairs(kept: DataFrame, flat: DataFrame, sizes: DataFrame) -> DataFrame:
    """Distance of every two sources of a language over all of its terms, as ``lang, source, item, value``.

    Terms that a source lacks all have the share ``p0`` there.  The sum is first
    taken as if no term were in both sources, from how many terms have which
    count, and then put right for the terms that are, from how many of them have
    which two counts.
    """
    theirs = sizes.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"), F.col("p0").alias("q0"))
    pairs = sizes.join(theirs, "lang").where("source != item")
    apart = (flat.groupBy(*_GROUP, "uses").count().join(pairs, _GROUP).withColumn("p", _share("uses", "total"))
             .groupBy(*_GROUP, "item").agg(F.expr(f"sum(count * ({_distance('p', 'q0')} - {_distance('p0', 'q0')}))").alias("apart")))
    later = F.filter("uses", lambda other: other["source"] > F.col("own.source"))
    both = (kept.select("lang", "uses", F.explode("uses").alias("own")).select("lang", "own", F.explode(later).alias("other"))
            .groupBy("lang", "own.source", F.col("other.source").alias("item"), "own.uses", F.col("other.uses").alias("item_uses"))
            .count().join(pairs, [*_GROUP, "item"])
            .withColumns({"p": _share("uses", "total"), "q": _share("item_uses", "item_total")}).groupBy(*_GROUP, "item")
            .agg(F.expr(f"sum(count * ({_distance('p', 'q')} - {_distance('p', 'q0')} - {_distance('p0', 'q')} + {_distance('p0', 'q0')}))")
                 .alias("both")))
    mirrored = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    parts = (apart.select("lang", F.explode(mirrored).alias("s"), F.col("apart").alias("part"))
             .unionByName(both.select("lang", F.explode(mirrored).alias("s"), F.col("both").alias("part")))
             .groupBy("lang", "s.source", "s.item").agg(F.sum("part").alias("part")))
    return (pairs.join(parts, [*_GROUP, "item"], "left")
            .select(*_GROUP, "item", F.expr(f"if(terms = 0, 0, terms * ({_distance('p0', 'q0')}) + coalesce(part, 0))").alias("value")))


def source_divergence(documents: DataFrame, least_documents: int = 10, top_terms: int = 10, digest_bits: int = 64) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and its most typical terms.

    ``documents`` has ``lang``, ``source`` and ``text``; null is read as the empty
    string.  Terms are runs of letters, without case for A-Z, and count if at least
    ``least_documents`` documents of the language hold them.  Returns ``lang,
    source, part, item, value, rank``.  Part ``pair`` has a row for each other
    source, part ``term`` the terms whose share is highest above the language's,
    up to rank ``top_terms``.  Equal values are ranked by item.  A group without
    terms is compared like any other; a language without any term in enough
    documents gives the value 0.  Repeated rows count as often as they occur; an
    empty table gives an empty result.

    ``digest_bits`` is the width of the digests that stand for terms; the result
    does not depend on it.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*_GROUP, "text")])
    stored = _partial_counts(documents, digest_bits)
    frequent = _frequent(stored.select("lang", "digest", "holders"), ["digest"], least_documents)
    dictionary = stored.select("lang", "digest", "term").join(frequent, ["lang", "digest"], "left_semi").select("digest", "term")
    # The stored counts meet once by term; what follows stays within a term's row.
    kept = checkpointed(_by_term(
        stored.select("lang", "digest", "uses").join(frequent, ["lang", "digest"], "left_semi").repartition("lang", "digest")
        .select("lang", "digest", F.explode("uses").alias("u")).groupBy("lang", "digest", "u.source")
        .agg(F.sum("u.uses").alias("uses")).withColumn("spelling", F.lit(""))))
    shared = checkpointed(dictionary.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
                          .where("low != high").select("digest"))
    if not shared.isEmpty():
        spelled = _spelled_counts(documents, dictionary.join(shared, "digest", "left_semi").distinct())
        enough = _frequent(spelled, _TERM, least_documents)
        kept = checkpointed(kept.join(shared, "digest", "left_anti")
                            .unionByName(_by_term(spelled.join(enough, ["lang", *_TERM], "left_semi"))))

    flat = kept.select("lang", *_TERM, "whole", F.explode("uses").alias("u")).select("lang", *_TERM, "whole", "u.source", "u.uses")
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("whole").alias("lang_total"))
    sizes = _broadcast_if_few(checkpointed(
        documents.select(*_GROUP).distinct().join(of_lang, "lang", "left")
        .join(flat.groupBy(*_GROUP).agg(F.sum("uses").alias("total")), _GROUP, "left").na.fill(0, ["terms", "lang_total", "total"])
        .withColumn("p0", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0))))

    group = Window.partitionBy(*_GROUP)
    pairs = (_source_pairs(kept, flat, sizes)
             .withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item"))))
    # Ties at the last rank stay until the terms' text is there to part them.
    typical = checkpointed(flat.join(sizes, _GROUP)
                           .withColumns({"p": _share("uses", "total"), "q": _share("whole", "lang_total")}).where("p > q")
                           .withColumn("value", F.expr(_distance("p", "q")))
                           .withColumn("rank", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("rank") <= top_terms)
                           .select(*_GROUP, *_TERM, "value"))
    text = (dictionary.join(typical.select("digest").distinct(), "digest", "left_semi")
            .groupBy("digest").agg(F.min("term").alias("term")))
    terms = (typical.join(text, "digest").withColumn("item", F.when(F.col("spelling") != "", F.col("spelling")).otherwise(F.col("term")))
             .withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item"))).where(F.col("rank") <= top_terms))
    columns = [*_GROUP, "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .unionByName(terms.withColumn("part", F.lit("term")).select(columns)))
