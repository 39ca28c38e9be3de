"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads pieces of the UTF-8 text in both directions, gives every
position a probability for each language, and a document the mean over all its
positions.  It is written and trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 64
BATCH = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteTagger:
    """Weights of the network; arrays are (features, batch) throughout.

    ``inputs[d]`` holds the gates' input for each byte, biases included, and
    ``states[d]`` the recurrent weights of direction ``d``; gates are update,
    reset and candidate.
    """

    languages: list[str]
    inputs: list[np.ndarray]
    states: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], hidden: int, seed: int) -> ByteTagger:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(languages, [normal(3 * hidden, 256, scale=0.3) for _ in "fb"],
                   [normal(3 * hidden, hidden, scale=hidden ** -0.5) for _ in "fb"],
                   normal(len(languages), 2 * hidden, scale=0.3), np.zeros((len(languages), 1), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, self.out, self.bias]

    def read(self, pieces: np.ndarray, direction: int, steps: list | None = None) -> np.ndarray:
        """States (positions, hidden, batch) of one direction; ``steps`` collects what training needs."""
        table, recurrent = self.inputs[direction], self.states[direction]
        n = recurrent.shape[1]
        state = np.zeros((n, len(pieces)), np.float32)
        states = np.empty((pieces.shape[1], n, len(pieces)), np.float32)
        for t in range(pieces.shape[1])[::-1 if direction else 1]:
            given, kept = np.take(table, pieces[:, t], axis=1), recurrent @ state
            gates = _sigmoid(given[:2 * n] + kept[:2 * n])
            update, reset = gates[:n], gates[n:]
            candidate = np.tanh(given[2 * n:] + reset * kept[2 * n:])
            if steps is not None:
                steps.append((t, state, update, reset, candidate, kept[2 * n:]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def position_probabilities(self, states: list[np.ndarray]) -> np.ndarray:
        """Probabilities (positions, languages, batch)."""
        n = states[0].shape[1]
        logits = self.out[:, :n] @ states[0] + self.out[:, n:] @ states[1] + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def gradients(self, pieces: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions that hold text, and its gradient for each of ``weights``."""
        steps: list[list] = [[], []]
        states = [self.read(pieces, d, steps[d]) for d in (0, 1)]
        found = self.position_probabilities(states)
        mask = (pieces.T > 0)[:, None, :] / max(1, np.count_nonzero(pieces))
        wanted = np.eye(len(self.languages), dtype=np.float32)[labels].T
        loss = float(-(np.log(found + 1e-9) * wanted * mask).sum())
        error = ((found - wanted) * mask).astype(np.float32)
        n = states[0].shape[1]
        both = np.concatenate(states, axis=1)
        grads = [np.zeros_like(w) for w in self.weights]
        grads[4] = np.einsum("tkb,thb->kh", error, both, optimize=True)
        grads[5] = error.sum(axis=(0, 2))[:, None]
        for d in (0, 1):
            back, carried = self.out[:, d * n:(d + 1) * n].T @ error, 0.0
            for t, state, update, reset, candidate, kept in reversed(steps[d]):
                total = back[t] + carried
                inner = total * (1 - update) * (1 - candidate ** 2)
                gates = np.concatenate([total * (state - candidate) * update * (1 - update),
                                        inner * kept * reset * (1 - reset)])
                recurrent = np.concatenate([gates, inner * reset])
                grads[d] += np.concatenate([gates, inner]) @ np.eye(256, dtype=np.float32)[pieces[:, t]]
                grads[2 + d] += recurrent @ state.T
                carried = total * update + self.states[d].T @ recurrent
        return loss, grads

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean position probabilities (texts, languages) over whole texts; each text holds at least a byte."""
        counts = np.array([-(-len(t) // PIECE) for t in texts])
        pieces = np.frombuffer(b"".join(t.ljust(n * PIECE, b"\0") for t, n in zip(texts, counts)), np.uint8).reshape(-1, PIECE)
        sums = np.empty((len(pieces), len(self.languages)))
        for at in range(0, len(pieces), BATCH):
            block = pieces[at:at + BATCH]
            found = self.position_probabilities([self.read(block, d) for d in (0, 1)])
            sums[at:at + BATCH] = np.einsum("tkb,bt->bk", found, (block > 0).astype(np.float32), optimize=True)
        pooled = np.add.reduceat(sums, np.r_[0, np.cumsum(counts)[:-1]], axis=0)
        return pooled / pooled.sum(axis=1, keepdims=True)


def prepared(text: str) -> bytes:
    """Bytes that the network reads: A-Z lower-cased, no zero bytes, which mark padding."""
    return text.encode().lower().replace(b"\0", b" ")


def train(pieces: list[tuple[str, str]], hidden: int = 8, steps: int = 300, batch: int = 256, seed: int = 1) -> ByteTagger:
    """Fit the network to ``(text, language)`` pairs with Adam; the same pairs give the same network."""
    languages = sorted({lang for _, lang in pieces})
    model = ByteTagger.start(languages, hidden, seed)
    rows = np.frombuffer(b"".join(prepared(t)[:PIECE].ljust(PIECE, b"\0") for t, _ in pieces), np.uint8).reshape(-1, PIECE)
    labels = np.array([languages.index(lang) for _, lang in pieces])
    rng = np.random.default_rng(seed)
    groups = [np.flatnonzero(labels == k) for k in range(len(languages))]
    mean, square = ([np.zeros_like(w) for w in model.weights] for _ in "ms")
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(groups[k]) for k in rng.integers(len(groups), size=batch)])
        _, grads = model.gradients(rows[chosen], labels[chosen])
        for w, g, m, s in zip(model.weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return model


def training_pieces(documents: DataFrame, per_language: int = 1500) -> list[tuple[str, str]]:
    """About ``per_language`` pieces of labelled text for every language, at positions drawn by hash.

    The number of labelled documents per language sets each one's share, so the
    sample stays this size for any corpus.  Nulls in text or language are left out.
    """
    labelled = documents.where("text is not null and lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    spots = F.explode(F.sequence(F.lit(1), F.lit(8)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / (8 * n)))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) / (1 << 20)
    pieces = (labelled.where(draw < share[F.col("lang")]).select("doc_id", "lang", "text", spots.alias("spot"))
              .select("lang", F.expr(f"substring(text, 1 + pmod(xxhash64(doc_id, spot), greatest(1, length(text) - {PIECE})), {PIECE})")
                      .alias("piece")))
    return sorted((r["piece"], r["lang"]) for r in pieces.collect())


def predict(documents: DataFrame, model: ByteTagger | None, text: str = "text") -> Column:
    """Column of ``lang_pred`` and ``score`` for every whole text.

    ``und`` with score 0 where the text is null or has no letter, or where there
    was nothing to learn from.
    """
    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang_pred": "und", "score": 0.0}, index=texts.index)
        if model is None:
            return found
        waiting: list[tuple[int, bytes]] = []

        def flush() -> None:
            shares = model.probabilities([t for _, t in waiting])
            for (i, _), row in zip(waiting, shares):
                found.iat[i, 0], found.iat[i, 1] = model.languages[int(row.argmax())], float(row.max())
            waiting.clear()

        size = 0
        for i, t in enumerate(texts):
            if t and any(map(str.isalpha, t)):
                waiting.append((i, prepared(t)))
                size += len(waiting[-1][1])
                if size > PIECE * BATCH:
                    flush()
                    size = 0
        if waiting:
            flush()
        return found

    return label(documents[text])
