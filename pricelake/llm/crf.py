"""A linear-chain conditional random field with two tags, marked (1) and plain (0).

With two tags the forward and backward messages reduce to one odds value per token, so many
sequences are run through side by side as rows of one matrix.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 5, 6)
_REMEMBERED = 100_000
_CELLS = 500_000


def features(word: str) -> list[str]:
    """The whole word, closed by a space, and its prefixes of three to six letters."""
    word = word.lower()
    return [word[:k] for k in PREFIXES if k <= len(word)] + [word + " "]


def messages(weight: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of tag 1; ``weight`` (time, sequence) is exp(emission)."""
    forward, backward = np.empty_like(weight), np.empty_like(weight)
    odds = step[0, 1] / step[0, 0]
    for t in range(len(weight)):
        forward[t] = np.minimum(weight[t] * odds, 1e12)
        odds = (step[0, 1] + forward[t] * step[1, 1]) / (step[0, 0] + forward[t] * step[1, 0])
    odds = np.ones(weight.shape[1])
    for t in range(len(weight) - 1, -1, -1):
        backward[t] = odds
        ahead = weight[t] * odds
        odds = (step[1, 0] + step[1, 1] * ahead) / (step[0, 0] + step[0, 1] * ahead)
    return forward, backward


@dataclass
class Tagger:
    """Weights of word features, a bias and the scores of tag changes."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    @classmethod
    def fit(cls, sequences: list[list[str]], tags: list[list[int]], rounds: int = 120, decay: float = 1e-3) -> Tagger:
        """Maximise the likelihood of equally long tagged sequences, by Adam over all of them."""
        index: dict[str, int] = {}
        cells, ids = [], []
        length = len(sequences[0])
        for s, words in enumerate(sequences):
            for t, word in enumerate(words):
                for name in features(word) if word else ():
                    cells.append(t * len(sequences) + s)
                    ids.append(index.setdefault(name, len(index)))
        cells, ids = np.array(cells), np.array(ids)
        wanted = np.array(tags, float).T
        pairs = np.array(
            [[((wanted[:-1] == i) & (wanted[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)], float
        )
        n = len(index)
        theta = np.zeros(n + 5)
        theta[n] = -3.0
        mean, spread = np.zeros_like(theta), np.zeros_like(theta)
        for k in range(1, rounds + 1):
            steps = theta[n + 1 :].reshape(2, 2)
            score = np.bincount(cells, theta[ids], length * len(sequences)).reshape(length, -1) + theta[n]
            weight, step = np.exp(np.clip(score, -30, 30)), np.exp(steps)
            forward, backward = messages(weight, step)
            odds = forward * backward
            error = odds / (1 + odds) - wanted
            left = np.stack([np.ones_like(forward[:-1]), forward[:-1]])
            right = np.stack([np.ones_like(weight[1:]), weight[1:] * backward[1:]])
            joint = left[:, None] * right[None] * step[:, :, None, None]
            expected = (joint / joint.sum(axis=(0, 1))).sum(axis=(2, 3))
            slope = np.empty_like(theta)
            slope[:n] = np.bincount(ids, error.reshape(-1)[cells], n)
            slope[n] = error.sum()
            slope[n + 1 :] = (expected - pairs).reshape(-1)
            slope = slope / len(sequences) + decay * theta / len(sequences)
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope**2
            theta = theta - 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
        kept = {name: float(theta[i]) for name, i in index.items() if abs(theta[i]) > 0.01}
        return cls(kept, float(theta[n]), theta[n + 1 :].reshape(2, 2).copy())


class Scorer:
    """Applies a tagger to texts, remembering the emission of up to 100,000 words."""

    def __init__(self, tagger: Tagger):
        self.tagger, self.step = tagger, np.exp(tagger.steps)
        outer = self

        class Emission(dict):
            def __missing__(self, word: str) -> float:
                if len(self) > _REMEMBERED:
                    self.clear()
                score = outer.tagger.bias + sum(outer.tagger.weights.get(f, 0.0) for f in features(word))
                self[word] = score
                return score

        self.emission = Emission()

    def marginals(self, texts: list[str | None]) -> list[np.ndarray]:
        """The probability of tag 1 for every word of every text."""
        scores = [np.array([*map(self.emission.__getitem__, WORD.findall(t or ""))]) for t in texts]
        order = sorted(range(len(scores)), key=lambda i: len(scores[i]))
        result: list[np.ndarray] = [np.empty(0)] * len(scores)
        at = 0
        while at < len(order):
            end = at + 1
            while end < len(order) and (end - at + 1) * len(scores[order[end]]) <= _CELLS:
                end += 1
            longest = len(scores[order[end - 1]])
            # One row more than the longest text, so that every text ends in the same padding.
            weight = np.zeros((longest + 1, end - at))
            for column, i in enumerate(order[at:end]):
                weight[: len(scores[i]), column] = np.exp(np.clip(scores[i], -30, 30))
            forward, backward = messages(weight, self.step)
            odds = forward * backward
            chance = odds / (1 + odds)
            for column, i in enumerate(order[at:end]):
                result[i] = chance[: len(scores[i]), column].copy()
            at = end
        return result
