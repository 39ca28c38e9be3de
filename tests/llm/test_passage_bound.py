"""Passages are ruled out only if too few of their words are near."""

from __future__ import annotations

import random

import numpy as np

from ingot.llm import decontaminate as d


def test_possible_passages_match_a_count_of_their_words():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    passages = d.cut([(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 90))), None) for i in range(50)])
    terms = {w: i for i, w in enumerate(sorted({w for p in passages for w in p.words}))}
    none = np.zeros((0, 0))
    index = d.Index(passages, terms, np.ones(len(terms)), none, none, 1.0, d.term_holders(passages, terms),
                    np.array([len(p.words) for p in passages]))
    for size in (0, 1, 10, 25, 60):
        near = rng.choices(list(terms), k=size)
        expected = [i for i, p in enumerate(passages) if sum(w in near for w in p.words) >= 0.6 * len(p.words)]
        assert d.possible_passages(np.array([terms[w] for w in near], np.int64), index, 0.6).tolist() == expected
