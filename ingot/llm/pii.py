"""Personal data by bootstrapped contextual extraction.

Strict patterns find emails, IP addresses, card and phone numbers.  These seeds
vote for the word pairs they follow; word pairs that are followed by personal
data nearly always become patterns, which in turn find identifiers that the
strict patterns miss, such as numbers written in another form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.operators.components import checkpointed

KINDS = ("email", "ip", "card", "phone")
SLOTS = 1 << 22
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_PAIR_BEFORE = re.compile(r"(?<!\S)(\S{1,40})[ \t]+(\S{1,40})[ \t]*$")
_MARK = re.compile(r"[0-9@]\S*")
_JOINED = re.compile(r"[^\w\s](?=[\w+])|[^\W\d](?=[\d+])")  # what may stand right before personal data inside a word
_EDGES = ".,;:!?()[]<>\"'"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of well-formed personal data, leftmost first per kind, kinds in order.

    Offsets are code points.  A candidate that fails its check is skipped whole.
    """
    found: list[Span] = []
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def pair_before(text: str, start: int) -> str | None:
    """The two words before a position, lower-cased, when they stand on its line and have at most 40 characters each."""
    m = _PAIR_BEFORE.search(text, max(0, start - 90), start)
    return f"{m[1]} {m[2]}".lower() if m else None


def loose_spans(text: str, taken: list[Span]) -> Iterator[Span]:
    """Words outside ``taken`` that could be personal data written in another form; they count only behind a pattern."""
    ends = 0
    for m in _MARK.finditer(text):
        start = m.start()
        while start > ends and not text[start - 1].isspace():
            start -= 1
        ends = m.end()
        word = text[start:ends]
        start += len(word) - len(word.lstrip(_EDGES))
        word = word.strip(_EDGES)
        digits = sum(map(word.count, "0123456789"))
        kind = ("email" if "@" in word else "ip" if word.count(":") >= 3 else "card" if 13 <= digits <= 19
                else "phone" if 7 <= digits <= 12 else None)
        if kind and (kind in ("email", "ip") or 10 * digits >= 7 * len(word)) and not any(
                a < start + len(word) and start < b for _, a, b in taken):
            yield kind, start, start + len(word)


def all_spans(text: str | None, patterns: dict[str, str]) -> tuple[list[Span], list[Span]]:
    """Strict spans, and all spans: the strict ones and those that a pattern adds; both by kind, then start."""
    text = text or ""
    strict = strict_spans(text)
    more = [s for s in loose_spans(text, strict) if patterns.get(pair_before(text, s[1]) or "") == s[0]] if patterns else []
    return strict, sorted(strict + more, key=lambda s: (KINDS.index(s[0]), s[1])) if more else strict


def _mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"].dropna():
            strict = strict_spans(text)
            for known, spans in ((True, strict), (False, loose_spans(text, strict))):
                rows += [(pair, kind, text[a:b].lower(), known) for kind, a, b in spans if (pair := pair_before(text, a))]
        yield pd.DataFrame(rows, columns=["pair", "kind", "instance", "strict"])


def _occurrences(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """How often each word pair occurs in all texts, as ``pair`` and ``n``; other pairs may be among them.

    Tasks look pairs up by checksum in a table of fixed size, whatever the number of ``pairs``.
    """
    taken = np.zeros(SLOTS, np.uint8)
    taken[pairs.select(F.crc32("pair").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")).distinct().toPandas()["slot"]] = 1
    slots = taken.tobytes()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                words = text.lower().split()
                totals.update(pair for pair in map(" ".join, zip(words, words[1:])) if slots[crc32(pair.encode()) & SLOTS - 1])
                totals.update(pair for m in _JOINED.finditer(text)
                              if (pair := pair_before(text, m.end())) and slots[crc32(pair.encode()) & SLOTS - 1])
                if len(totals) > 200_000:
                    yield pd.DataFrame(totals.items(), columns=["pair", "n"])
                    totals.clear()
        yield pd.DataFrame(totals.items(), columns=["pair", "n"])

    return documents.select("text").mapInPandas(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def learn_patterns(documents: DataFrame, rounds: int = 3, least_seeds: int = 5, confidence: float = 0.8,
                   followed: float = 0.5) -> dict[str, str]:
    """Word pairs that announce personal data, with the kind they announce.

    Mentions form a graph of word pairs and instances.  A pair's score is the mean
    score of its instances, an instance's the best score of its pairs; strict
    instances stay at 1.  After ``rounds`` rounds a pair is a pattern when its
    score reaches ``confidence``, its instances' scores add up to ``least_seeds``,
    and personal data follows at least the share ``followed`` of all its
    occurrences, however many other pairs there are.  Without mentions the result
    is empty.
    """
    links = checkpointed(documents.select("text").mapInPandas(_mentions, "pair string, kind string, instance string, strict boolean")
                         .groupBy("pair", "kind", F.xxhash64("instance").alias("instance"), "strict")
                         .agg(F.count("*").alias("times")))
    scored = links.withColumn("score", F.col("strict").cast("double"))
    for step in range(rounds):
        pairs = (scored.groupBy("pair", "kind")
                 .agg(F.avg("score").alias("trust"), F.sum("score").alias("support"), F.sum("times").alias("times")))
        if step < rounds - 1:
            trusted = pairs.where((F.col("trust") >= confidence) & (F.col("support") >= least_seeds))
            best = (links.join(trusted, ["pair", "kind"]).groupBy("kind", "instance").agg(F.max("trust").alias("trust")))
            scored = (links.join(best, ["kind", "instance"], "left")
                      .withColumn("score", F.when(F.col("strict"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))))
    likely = checkpointed(pairs.where((F.col("trust") >= confidence) & (F.col("support") >= least_seeds)))
    if likely.isEmpty():
        return {}
    found = (likely.join(_occurrences(documents, likely), "pair", "left")
             .where(F.col("times") >= followed * F.coalesce("n", F.lit(0))).collect())
    return {r["pair"]: r["kind"] for r in sorted(found, key=lambda r: (r["support"], r["kind"]))}


def find_spans(text: Column, patterns: dict[str, str]) -> Column:
    """Struct of the strict counts per kind, and ``base`` and ``spans`` as ``kind:start:end`` joined by commas.

    Null and empty texts have no spans.
    """
    def joined(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)

    @F.pandas_udf(", ".join(f"n_{kind} long" for kind in KINDS) + ", base string, spans string")
    def spans(texts: pd.Series) -> pd.DataFrame:
        found = [all_spans(t, patterns) for t in texts]
        counts = {f"n_{kind}": [sum(s[0] == kind for s in strict) for strict, _ in found] for kind in KINDS}
        return pd.DataFrame(counts | {"base": [joined(strict) for strict, _ in found],
                                      "spans": [joined(every) for _, every in found]})

    return spans(text)


def mask_spans(text: Column, patterns: dict[str, str]) -> Column:
    """The text with each piece of personal data replaced by its kind in angle brackets; null stays null.

    Overlapping spans are replaced together by the first one's kind.
    """
    def masked(value: str | None) -> str | None:
        spans = sorted(all_spans(value, patterns)[1], key=lambda s: s[1:])
        if not spans:
            return value
        parts, done = [], 0
        for kind, a, b in spans:
            if a >= done:
                parts += [value[done:a], f"<{kind}>"]
            done = max(done, b)
        return "".join([*parts, value[done:]])

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return mask(text)
