"""Helpers shared by the operators: what a word is, and where words stand."""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"


def word_bounds(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word in ``b" ".join(words)``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return ends - lengths, ends
