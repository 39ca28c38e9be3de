"""Ranked lexical search over all documents with pair-bound MaxScore.

Documents are indexed in segments: for every query term the documents that hold
it, with the impact of the term on each one's score.  A segment also keeps each
term's largest impact and, for pairs of terms that queries use together, the
largest joint impact over the documents that hold both.  A query is answered from
its strongest terms; documents that hold only others are skipped once the bounds
show that they cannot reach the ranking.  A pair's bound is tighter than the sum
of its terms' bounds, as few documents are the best for both.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.operators.components import checkpointed

SEGMENT_ROWS = 4096
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits; A-Z are lower-cased."""
    return (text or "").encode().translate(_PLAIN).split()


@dataclass
class Query:
    """Numbers of the terms, how often the query has each, and the number of each pair of neighbouring terms."""

    item: int
    terms: np.ndarray
    times: np.ndarray
    pairs: np.ndarray


@dataclass
class Postings:
    """One segment: the documents (``rows``) of every term and the term's impact on each, with the bounds."""

    rows: list[np.ndarray]
    impacts: list[np.ndarray]
    highest: np.ndarray
    joint: np.ndarray


def index_segments(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Segments of up to 4096 documents with their sizes and, term by term, the documents that hold it and how often.

    Stored, so that texts are read once for the counts and the ranking alike.
    """
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), SEGMENT_ROWS):
                part = batch.iloc[first:first + SEGMENT_ROWS]
                sizes, found = np.zeros(len(part), np.int64), []
                for row, text in enumerate(part["text"]):
                    words = terms_of(text)
                    sizes[row] = len(words)
                    found += [(terms[w], row, n) for w, n in Counter(words).items() if w in terms]
                term, row, times = np.array(found, np.int32).reshape(-1, 3).T
                order = np.argsort(term, kind="stable")
                yield pd.DataFrame({"documents": [part["doc_id"].to_numpy(np.int64).tobytes()], "sizes": [sizes.tobytes()],
                                    "term": [term[order].tobytes()], "row": [row[order].astype(np.int16).tobytes()],
                                    "times": [times[order].tobytes()]})

    return checkpointed(documents.where("doc_id is not null").select("doc_id", "text")
                        .mapInPandas(segments, "documents binary, sizes binary, term binary, row binary, times binary"))


def corpus_statistics(index: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, the terms of all documents, and in how many documents each query term occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(terms + 2, np.int64)
        for batch in batches:
            for sizes, term in zip(batch["sizes"], batch["term"]):
                sizes = np.frombuffer(sizes, np.int64)
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
                totals[:-2] += np.bincount(np.frombuffer(term, np.int32), minlength=terms)
        at = np.flatnonzero(totals)
        yield pd.DataFrame({"at": at, "n": totals[at]})

    found = np.zeros(terms + 2, np.int64)
    for row in index.select("sizes", "term").mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        found[row["at"]] = row["n"]
    return int(found[-2]), int(found[-1]), found[:-2]


def impacts(times: np.ndarray, sizes: np.ndarray, weights: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What each occurrence count adds to the score of a document of the given size; integers throughout."""
    norm = 75 + 25 * sizes * documents // length
    return weights * (10 ** 9 * times // (1000 * times + 12 * norm))


def read_segment(segment: pd.Series, weights: np.ndarray, pairs: np.ndarray, documents: int, length: int) -> Postings:
    """The postings and bounds of a stored segment; ``pairs`` (n, 2) are pairs of terms."""
    term, row = np.frombuffer(segment["term"], np.int32), np.frombuffer(segment["row"], np.int16)
    times, sizes = np.frombuffer(segment["times"], np.int32).astype(np.int64), np.frombuffer(segment["sizes"], np.int64)
    found = impacts(times, sizes[row], weights[term], documents, length)
    bounds = np.searchsorted(term, np.arange(1, len(weights)))
    postings = Postings(np.split(row, bounds), np.split(found, bounds), np.zeros(len(weights), np.int64), np.zeros(len(pairs), np.int64))
    np.maximum.at(postings.highest, term, found)
    spread = np.zeros(len(sizes), np.int64)
    for i, (a, b) in enumerate(pairs):
        if postings.highest[a] and postings.highest[b]:
            spread[postings.rows[a]] = postings.impacts[a]
            met = spread[postings.rows[b]]
            postings.joint[i] = np.max(np.where(met > 0, met + postings.impacts[b], 0))
            spread[postings.rows[a]] = 0
    return postings


def rank_segment(query: Query, postings: Postings, size: int, least: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the segment's documents that may be among the ``limit`` best, given that ``least`` is needed."""
    highest = postings.highest[query.terms] * query.times
    units = [[i] for i in range(2 * len(query.pairs), len(query.terms))]
    bounds = [int(highest[i]) for i, in units]
    for k, pair in enumerate(query.pairs):
        i, j = 2 * k, 2 * k + 1
        once = min(query.times[i], query.times[j])
        both = once * postings.joint[pair] + sum((query.times[x] - once) * postings.highest[query.terms[x]] for x in (i, j))
        units.append([i, j])
        bounds.append(int(max(highest[i], highest[j], min(both, highest[i] + highest[j]))))
    order = np.argsort(bounds, kind="stable")
    below = np.cumsum(np.array(bounds)[order])
    scores = np.zeros(size, np.int64)
    candidates = None
    for at in range(len(order) - 1, -1, -1):
        # Documents not met so far hold only the terms up to here.
        if candidates is None and below[at] < max(least, 1):
            candidates = np.flatnonzero(scores)
        if candidates is not None:
            candidates = candidates[scores[candidates] + below[at] >= least]
            if not candidates.size:
                return candidates, candidates
        for i in units[order[at]]:
            rows, found = postings.rows[query.terms[i]], postings.impacts[query.terms[i]]
            if candidates is not None and 8 * candidates.size < rows.size:
                place = np.minimum(np.searchsorted(rows, candidates), rows.size - 1)
                hit = rows[place] == candidates
                scores[candidates[hit]] += query.times[i] * found[place[hit]]
            else:
                scores[rows] += query.times[i] * found
    if candidates is None:
        candidates = np.flatnonzero(scores)
    candidates = candidates[scores[candidates] >= max(least, 1)]
    if candidates.size > limit:
        last = np.partition(scores[candidates], -limit)[-limit]
        candidates = candidates[scores[candidates] >= last]
    return candidates, scores[candidates]


def _answer(index: DataFrame, queries: list[tuple[int, Counter[bytes]]], terms: dict[bytes, int], limit: int) -> DataFrame:
    documents, length, holders = corpus_statistics(index, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    numbers: dict[tuple[int, int], int] = {}
    prepared = []
    for item, counted in queries:
        own = sorted((terms[w] for w in counted), key=lambda t: (-weights[t], t))
        names = {terms[w]: n for w, n in counted.items()}
        pairs = [numbers.setdefault(pair, len(numbers)) for pair in zip(own[::2], own[1::2])]
        prepared.append(Query(item, np.array(own, np.int64), np.array([names[t] for t in own], np.int64), np.array(pairs, np.int64)))
    pairs = np.array(list(numbers), np.int64).reshape(-1, 2)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.zeros(0, np.int64)] * len(prepared)
        for batch in batches:
            for _, segment in batch.iterrows():
                ids = np.frombuffer(segment["documents"], np.int64)
                postings = read_segment(segment, weights, pairs, documents, length)
                found = []
                for i, query in enumerate(prepared):
                    least = int(best[i][0]) if len(best[i]) == limit else 0
                    rows, scores = rank_segment(query, postings, len(ids), least, limit)
                    best[i] = np.sort(np.concatenate([best[i], scores]))[-limit:]
                    found.append(pd.DataFrame({"item_id": query.item, "doc_id": ids[rows], "score": scores}))
                yield pd.concat(found)

    return index.mapInPandas(rank, "item_id long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, limit: int = 20, block_queries: int = 5000) -> DataFrame:
    """The ``limit`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  A document's score adds up the impacts of the query's terms, repeats
    included; rare terms weigh more, and long documents gain less.  Equal scores
    are ranked by ``doc_id``; documents that hold no term of weight are left out.
    Null texts hold no terms.  Rows without an id are ignored, repeated query rows
    are one, and different texts with one ``item_id`` are one query together.  Each
    document row is ranked for itself.  An empty table gives an empty result.

    Queries are taken in blocks of about ``block_queries`` by hash, each with an
    index of its own terms, so an index entry stays small for any number of queries.
    """
    asked = queries.where("item_id is not null").select("item_id", "text").distinct()
    blocks = max(1, -(-asked.count() // block_queries))
    answers = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        counted: dict[int, Counter[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            counted.setdefault(item, Counter()).update(terms_of(text))
        terms = {w: i for i, w in enumerate(sorted(set().union(*counted.values())))}
        if terms:
            answers = answers.unionByName(_answer(index_segments(documents, terms), sorted(counted.items()), terms, limit))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
