"""A linear-chain conditional random field in numpy, over features of word shapes.

A word's score for a label sums the weights of its own features and of those of the words
before and after it; neighbouring labels add a weight of their own. Training climbs the
likelihood of a small labelled table. Decoding finds the best labels of many sequences at
once. Feature scores are worked out once per distinct word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Sequence

import numpy as np

_EDGES = "\"'`,;:()[]{}<>=*_|"
_REPEATED = re.compile(r"(.)\1+")

NEAR = (-1, 0, 1)


class _Shapes(dict):
    """The letter that stands for each character in a shape: X, x, d, or the character itself."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = shape = "d" if c.isdecimal() else "X" if c.isupper() else "x" if c.isalpha() else c
        return shape


_SHAPES = _Shapes()


def word_key(word: str, known: Container[str]) -> tuple[str, str, str]:
    """All that features see of a word: its shape, the mark at its end, and itself if it is ``known``."""
    bare = word.strip(_EDGES)
    lower = bare[:16].lower()
    return bare[:72].translate(_SHAPES), "" if word[-1:].isalnum() else word[-1:], lower if lower in known else ""


def key_features(key: tuple[str, str, str]) -> list[str]:
    """Shape, shape without repeats, length class, mix of letters and digits, end mark, and the word."""
    shape, end, word = key
    runs = _REPEATED.sub(r"\1", shape)
    mixed = len(shape) > 15 and runs.count("d") > 2 and "x" in runs.lower()
    return ["any", f"shape={shape[:16]}", f"runs={runs[:8]}", f"long={len(shape) // 8}", f"mixed={mixed}", f"end={end}", f"word={word}"]


class Crf:
    """``labels[0]`` is the label of ordinary words. ``weights`` has a row of label scores per
    feature and neighbour, ``moves`` the score of each label after another."""

    def __init__(self, labels: Sequence[str], known: frozenset[str], features: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.known, self.features, self.weights, self.moves = list(labels), known, features, weights, moves

    @classmethod
    def train(cls, sentences: Sequence[tuple[list[str], list[str]]], labels: Sequence[str], often: int = 8, steps: int = 70, rate: float = 0.15, penalty: float = 0.02) -> "Crf":
        """Fit to sentences of words and their labels by Adam, with a penalty on large weights.

        Words in at least ``often`` sentences are features themselves.
        """
        counts = Counter(word for words, _ in sentences for word in {w.strip(_EDGES)[:16].lower() for w in words})
        known = frozenset(w for w, n in counts.items() if n >= often)
        names = sorted({f for words, _ in sentences for w in words for f in key_features(word_key(w, known))})
        features = {f: i for i, f in enumerate(names)}
        n, k, longest = len(sentences), len(labels), max(len(w) for w, _ in sentences)
        size = np.array([len(w) for w, _ in sentences])
        truth = np.zeros((n, longest), dtype=np.int64)
        places, used = [], []
        for row, (words, marks) in enumerate(sentences):
            truth[row, : len(words)] = [labels.index(m) for m in marks]
            for at, word in enumerate(words):
                for f in key_features(word_key(word, known)):
                    for side, near in enumerate(NEAR):
                        if 0 <= at - near < len(words):
                            places.append(row * longest + at - near)
                            used.append(features[f] * len(NEAR) + side)
        places, used = np.array(places), np.array(used)
        inside = np.arange(longest) < size[:, None]
        weights, moves = np.zeros((len(features) * len(NEAR), k)), np.zeros((k, k))
        goal = np.zeros((n, longest, k))
        np.put_along_axis(goal, truth[..., None], 1.0, axis=2)
        goal *= inside[..., None]
        goal_moves = np.einsum("ntj,ntk->jk", goal[:, :-1], goal[:, 1:])
        first = [np.zeros_like(weights), np.zeros_like(moves)]
        second = [np.zeros_like(weights), np.zeros_like(moves)]
        for step in range(1, steps + 1):
            scores = np.zeros((n * longest, k))
            for label in range(k):
                scores[:, label] = np.bincount(places, weights=weights[used, label], minlength=n * longest)
            marginals, pairs = _expected(scores.reshape(n, longest, k), moves, inside)
            error = (goal - marginals).reshape(-1, k)[places]
            up = np.stack([np.bincount(used, weights=error[:, label], minlength=len(weights)) for label in range(k)], axis=1)
            for which, (value, gradient) in enumerate(((weights, up - penalty * weights), (moves, goal_moves - pairs - penalty * moves))):
                first[which] = 0.9 * first[which] + 0.1 * gradient
                second[which] = 0.99 * second[which] + 0.01 * gradient**2
                value += rate * (first[which] / (1 - 0.9**step)) / (np.sqrt(second[which] / (1 - 0.99**step)) + 1e-8)
        return cls(labels, known, features, weights.reshape(len(features), len(NEAR), k), moves)

    def key_scores(self, key: tuple[str, str, str]) -> np.ndarray:
        """Label scores that a word with this key gives to the word after it, itself and the word before it."""
        return self.weights[[self.features[f] for f in key_features(key) if f in self.features]].sum(axis=0)

    def decode(self, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The best label of every word by Viterbi.

        ``scores`` has a row per word; sequences begin at ``starts`` and follow each other.
        """
        best = np.zeros(len(scores), dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        back = []
        state = scores[starts]
        for t in range(1, int(sizes[0]) if len(sizes) else 0):
            on = int(np.searchsorted(-sizes, -t, side="left"))  # sequences with a word at t come first
            ways = state[:on, :, None] + self.moves
            came = ways.argmax(axis=1)
            back.append(came)
            state[:on] = np.take_along_axis(ways, came[:, None], axis=1)[:, 0] + scores[starts[:on] + t]
        label = state.argmax(axis=1) if len(starts) else best
        for t in range(len(back), -1, -1):
            on = int(np.searchsorted(-sizes, -t, side="left"))
            best[starts[:on] + t] = label[:on]
            if t:
                label[:on] = back[t - 1][np.arange(on), label[:on]]
        return best


def _expected(scores: np.ndarray, moves: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place, and the expected number of each move, by forward and backward sums."""
    n, longest, k = scores.shape
    total = lambda x, axis: np.log(np.exp(x - (top := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + top.squeeze(axis)
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, longest):
        new = total(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        ahead[:, t] = np.where(inside[:, t, None], new, ahead[:, t - 1])
    for t in range(longest - 2, -1, -1):
        new = total(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        behind[:, t] = np.where(inside[:, t + 1, None], new, 0.0)
    whole = total(ahead[:, -1], 1)
    marginals = np.exp(ahead + behind - whole[:, None, None]) * inside[..., None]
    step = ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - whole[:, None, None, None]
    return marginals, (np.exp(step) * inside[:, 1:, None, None]).sum(axis=(0, 1))
