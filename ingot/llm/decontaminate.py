"""Benchmark decontamination by latent semantic retrieval.

Benchmark passages are weighted by TF-IDF, with document frequencies counted
over the whole corpus, and reduced by a randomised singular value decomposition
whose products run in Spark.  Every stretch of every document is compared with
them by cosine; candidates are checked by their longest common subsequence with
the passage, and weaker ones also for the passage's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRETCH = 32
PASSAGE = 64
SEGMENT = 256
ANSWER = 5
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words without case and punctuation."""
    return (text or "").encode().translate(_PLAIN).split()


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits of one integer."""
    where: dict[bytes, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        met = row & where.get(word, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


@dataclass
class Passage:
    item: int
    words: list[bytes]
    answer: list[bytes]


@dataclass
class Index:
    """Benchmark passages in the latent space; ``terms`` numbers their words.

    ``holders`` has the passages of each term, each as often as it has the term.
    """

    passages: list[Passage]
    terms: dict[bytes, int]
    weights: np.ndarray
    basis: np.ndarray
    latent: np.ndarray
    least_norm: float
    holders: list[np.ndarray]
    sizes: np.ndarray


def cut(items: list[tuple[int, str | None, str | None]]) -> list[Passage]:
    """Passages of at most 64 words; a longer item gives several, none shorter than half of that.

    An item's answer is checked with its last passage; without one, the last
    five words of each passage stand for it.
    """
    found = []
    for item, text, answer in items:
        words = plain_words(text)
        count = max(1, round(len(words) / PASSAGE))
        bounds = [len(words) * i // count for i in range(count + 1)]
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                given = plain_words(answer) if i == count - 1 else []
                found.append(Passage(item, words[a:b], given or words[max(a, b - ANSWER):b]))
    return found


def document_frequencies(documents: DataFrame, terms: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many of them each term occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last two places take the number of documents and all unknown words.
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                own = set(plain_words(text))
                totals[np.fromiter(map(terms.get, own, repeat(-1)), np.int64, len(own))] += 1
                totals[-2] += 1
        totals[-1] = 0
        at = np.flatnonzero(totals)
        yield pd.DataFrame({"term": at, "n": totals[at]})

    found = np.zeros(len(terms) + 1, np.int64)
    for row in (documents.select("text").mapInPandas(count, "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        found[row["term"]] = row["n"]
    return int(found[-1]), found[:-1]


def randomised_svd(rows: DataFrame, columns: int, rank: int, rounds: int = 2, seed: int = 5) -> np.ndarray:
    """Leading right singular vectors (columns, rank) of a sparse matrix.

    ``rows`` has the arrays ``terms`` and ``weights``.  Each round multiplies by the
    matrix and its transpose inside the tasks; only the sums, as large as the
    result, come back.
    """
    def product(basis: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for batch in batches:
                for at, weights in zip(batch["terms"], batch["weights"]):
                    total[at] += np.outer(weights, weights @ basis[at])
            yield pd.DataFrame({"data": [total.tobytes()]})

        return sum(np.frombuffer(r["data"]).reshape(basis.shape) for r in rows.mapInPandas(partial, "data binary").collect())

    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((columns, min(columns, rank + 8))))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(product(basis))[0]
    _, turned = np.linalg.eigh(basis.T @ product(basis))
    return basis @ turned[:, ::-1][:, :rank]


def build_index(documents: DataFrame, items: list[tuple[int, str | None, str | None]], rank: int = 256) -> Index | None:
    """Index of one block of benchmark items; None if they hold no words."""
    passages = cut(items)
    terms = {w: i for i, w in enumerate(sorted({w for p in passages for w in p.words}))}
    if not terms:
        return None
    total, frequency = document_frequencies(documents, terms)
    weights = np.log((1 + total) / (1 + frequency)) + 0.1
    rows = []
    for p in passages:
        at, times = np.unique([terms[w] for w in p.words], return_counts=True)
        rows.append((at, times * weights[at]))
    matrix = documents.sparkSession.createDataFrame(
        [(at.tolist(), (w / np.linalg.norm(w)).tolist()) for at, w in rows], "terms array<long>, weights array<double>")
    basis = randomised_svd(matrix.repartition(4), len(terms), min(rank, len(passages), len(terms)))
    latent = np.array([w @ basis[at] / np.linalg.norm(w) for at, w in rows])
    return Index(passages, terms, weights, basis.astype(np.float32), latent.astype(np.float32),
                 min(float(np.linalg.norm(w)) for _, w in rows), term_holders(passages, terms),
                 np.array([len(p.words) for p in passages]))


def term_holders(passages: list[Passage], terms: dict[bytes, int]) -> list[np.ndarray]:
    """For each term the numbers of the passages that have it."""
    found: list[list[int]] = [[] for _ in terms]
    for number, passage in enumerate(passages):
        for word in passage.words:
            found[terms[word]].append(number)
    return [np.array(numbers, np.int64) for numbers in found]


def possible_passages(terms: np.ndarray, index: Index, loose: float) -> np.ndarray:
    """Passages of which the given terms hold at least the share ``loose``, in any order.

    No common subsequence is longer than that, so the others need no comparison.
    """
    own = [index.holders[t] for t in set(terms.tolist())]
    held = np.bincount(np.concatenate(own), minlength=len(index.sizes)) if own else np.zeros_like(index.sizes)
    return np.flatnonzero(held >= loose * index.sizes)


def find_passages(words: list[bytes], index: Index, least_cosine: float, close: float, loose: float) -> dict[int, tuple[float, float]]:
    """Items that a document holds, with the cosine and the common share of the best passage."""
    terms = np.fromiter(map(index.terms.get, words, repeat(-1)), np.int64, len(words))
    known = np.flatnonzero(terms >= 0)
    found: dict[int, tuple[float, float]] = {}
    if not known.size:
        return found
    longest, last = int(index.sizes.max()), max(1, len(words) - STRETCH // 2)
    for segment in range(0, last, SEGMENT):
        near = known[slice(*np.searchsorted(known, [segment - longest, segment + SEGMENT + STRETCH + longest]))]
        possible = possible_passages(terms[near], index, loose)
        if not possible.size:
            continue
        # Sums over the words up to each place; a stretch is the difference of two.
        own = known[slice(*np.searchsorted(known, [segment, segment + SEGMENT + STRETCH]))]
        weight = index.weights[terms[own]]
        latent = index.latent[possible]
        likeness, energy = np.zeros((len(own) + 1, len(possible))), np.zeros(len(own) + 1)
        np.cumsum(weight[:, None] * (index.basis[terms[own]] @ latent.T), axis=0, out=likeness[1:])
        np.cumsum(weight ** 2, out=energy[1:])
        places = np.arange(segment, min(segment + SEGMENT, last), STRETCH // 2)
        starts, ends = np.searchsorted(own, [places, places + STRETCH])
        norms = np.sqrt(energy[ends] - energy[starts])
        lengths = norms[:, None] * np.maximum(np.einsum("ij,ij->i", latent, latent), 1e-9)
        cosines = np.where(norms[:, None] >= 0.5 * index.least_norm, likeness[ends] - likeness[starts], 0) / np.maximum(lengths, 1e-9)
        for i, k in zip(*np.nonzero(cosines >= least_cosine)):
            passage, at = index.passages[possible[k]], int(places[i])
            size = len(passage.words)
            region = words[max(0, at - size):at + STRETCH + size]
            # The words in common bound the common subsequence from above.
            if sum(map(set(region).__contains__, passage.words)) < loose * size:
                continue
            share = common_subsequence(passage.words, region) / size
            if share >= close or share >= loose and common_subsequence(passage.answer, region) >= 0.8 * len(passage.answer):
                found[passage.item] = max(found.get(passage.item, (0.0, 0.0)), (float(cosines[i, k]), share), key=lambda f: f[1])
    return found


def benchmark_hits(text: Column, index: Index | None, least_cosine: float = 0.25, close: float = 0.8,
                   loose: float = 0.6) -> Column:
    """Array of ``item_id, cosine, common`` for the benchmark items found in each whole text.

    ``common`` is the share of a passage's words that the text holds in order.  An
    item counts from ``close`` on, or from ``loose`` on if its answer is there too.
    Null and empty texts, and an empty index, give an empty array.
    """
    @F.pandas_udf("array<struct<item_id: long, cosine: double, common: double>>")
    def hits(texts: pd.Series) -> pd.Series:
        return pd.Series([[] if index is None else
                          [{"item_id": item, "cosine": c, "common": s}
                           for item, (c, s) in sorted(find_passages(plain_words(t), index, least_cosine, close, loose).items())]
                          for t in texts], dtype=object)

    return hits(text)


def search(documents: DataFrame, benchmark: DataFrame, block_items: int = 5000) -> Column:
    """Column for ``documents`` with the benchmark items that each one's ``text`` holds, as in ``benchmark_hits``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; repeated items
    are one.  It is taken in blocks of about ``block_items`` by hash, each with an
    index of its own, so an index stays small for a benchmark of any size.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("item_id is not null").distinct()
    blocks = max(1, -(-items.count() // block_items))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found.append(benchmark_hits(F.col("text"), build_index(documents, sorted(map(tuple, own), key=str))))
    return F.concat(*found)
