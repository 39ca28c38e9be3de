"""Quality rules by distribution divergence.

A document's histograms of character classes and of common words are compared
with references learned from the corpus for each language, using the
Jensen-Shannon distance.  Histograms of too few items are not judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of each language.
COMMON_WORDS = {
    "de": "aber als auch auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und von werden zu",
    "en": "a an and are as at be by for from have he in is it not of on or that the this to was were which with you",
    "es": "al como con de del el en es esta la las lo los más no para pero por que se sin su un una y",
    "fr": "au aux avec ce dans de des du elle en est et il la le les mais ne par pas pour qui que se sur un une",
}
WORDS = sorted({w.encode() for line in COMMON_WORDS.values() for w in line.split()})
SYMBOLS = "#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "accented", "inner")

_CLASS_OF = np.full(256, CLASSES.index("symbol"))
for _name, _bytes in {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t\n\v\f\r",
                      "stop": b".,;:!?'\"()-", "inner": range(128, 192), "accented": range(192, 256)}.items():
    _CLASS_OF[list(_bytes)] = CLASSES.index(_name)
_CLASS_MATRIX = np.eye(len(CLASSES))[_CLASS_OF]
_WORD_NO = {w: i for i, w in enumerate(WORDS)}
_LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256))
SLICE = 500  # texts whose histograms are held at a time
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a ``width``-word window found at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(words) + 1, np.int64)
    hit = np.unique(np.r_[order[1:][same], order[:-1][same]])
    np.add.at(again, hit, 1)
    np.add.at(again, hit + width, -1)
    return int(np.count_nonzero(np.cumsum(again[:-1]) > 0))


def measure(text: str | None) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The base measures, the character-class histogram and the common-word histogram of a whole text.

    The last cell of the word histogram counts all other words.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()] if b"\n" in data else []
    plain = data.translate(_LETTERS).split()
    known = [i for i in map(_WORD_NO.get, plain) if i is not None]
    common = np.bincount(known, minlength=len(WORDS) + 1)
    common[-1] = len(plain) - len(known)
    base = [len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words)]
    return base, np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_MATRIX, common


def base_failed(base: np.ndarray) -> np.ndarray:
    """Under 50 words, or over half of the words in repeated windows."""
    return (base[:, 0] < 50) | (100 * base[:, 4] > 50 * base[:, 0])


def divergence(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of counts from one distribution; 0 for an empty row."""
    p = found / np.maximum(1, found.sum(axis=1, keepdims=True))
    m = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / m), 0).sum(axis=1)
    return np.where(found.sum(axis=1) > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 0)


def learn_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean histograms of each language over all its documents that pass the base rules.

    Every document counts the same.  Sums are taken inside the tasks, so a few
    numbers per language and task are shuffled and a few per language returned.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                base, classes, words = measure(text)
                if not base_failed(np.array([base]))[0]:
                    part = np.r_[classes / classes.sum(), words / max(1, words.sum()), 1.0]
                    totals[lang] = totals.get(lang, 0) + part
        for lang, values in totals.items():
            yield pd.DataFrame({"lang": lang, "cell": range(len(values)), "value": values})

    rows = (documents.where(F.col("lang").isin(*COMMON_WORDS)).select("lang", "text")
            .mapInPandas(sums, "lang string, cell int, value double")
            .groupBy("lang", "cell").agg(F.sum("value").alias("value")).collect())
    found = {}
    for lang in sorted({r["lang"] for r in rows}):
        values = np.array([r["value"] for r in sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["cell"])])
        found[lang] = values[:len(CLASSES)] / values[-1], values[len(CLASSES):-1] / values[-1]
    return found


def judge(text: Column, references: dict[str, tuple[np.ndarray, np.ndarray]], max_classes: float = 0.2,
          max_words: float = 0.45, least_words: int = 30, short_words: int = 100, short_limit: float = 1.25) -> Column:
    """Struct of the base measures, ``base_failed``, both distances and ``kept``.

    A text is kept when it passes the base rules and lies near one of the
    references: its two distances, as shares of ``max_classes`` and ``max_words``,
    have a length of at most 1.  Short histograms stray by chance, so texts under
    ``short_words`` words may reach ``short_limit``, and those under ``least_words``
    are not judged.  Without references the base rules decide alone.  Null and
    empty texts have zero measures and fail.
    """
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES)
                  + ", base_failed boolean, class_distance double, word_distance double, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([judged(texts[i:i + SLICE]) for i in range(0, max(1, len(texts)), SLICE)])

    def judged(texts: pd.Series) -> pd.DataFrame:
        measured = [measure(t) for t in texts]
        base = np.array([m[0] for m in measured], np.int64).reshape(-1, len(MEASURES))
        classes = np.array([m[1] for m in measured]).reshape(-1, len(CLASSES))
        words = np.array([m[2] for m in measured]).reshape(-1, len(WORDS) + 1)
        by_class = np.array([divergence(classes, r[0]) for r in references.values()] or [np.zeros(len(base))])
        by_word = np.array([divergence(words, r[1]) for r in references.values()] or [np.zeros(len(base))])
        excess = np.hypot(by_class / max_classes, by_word / max_words)
        limit = np.select([base[:, 0] < least_words, base[:, 0] < short_words], [np.inf, short_limit], 1)
        best = excess.argmin(axis=0), np.arange(len(base))
        failed = base_failed(base)
        return pd.DataFrame(dict(zip(MEASURES, base.T)) | {
            "base_failed": failed, "class_distance": by_class[best], "word_distance": by_word[best],
            "kept": ~failed & (excess[best] <= limit)})

    return verdict(text)
