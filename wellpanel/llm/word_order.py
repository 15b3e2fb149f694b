"""What comes next in a text, given the words before it: bit predictors over classes of words.

A word's class is coded bit by bit, along a tree over all classes. Several predictors count which
way words went after contexts of very frequent words. Such words tell the language and the kind of
a text, so a table of fixed size serves any corpus. Gated weights mix the predictions in the
logistic domain; a last stage corrects the mixed prediction by how such predictions turned out. Both
are fitted to all texts, whose bits are tallied by what was predicted for them.
"""

from __future__ import annotations

import zlib

import numpy as np

from wellpanel.llm.bit_mixing import nearest
from wellpanel.llm.logistic import fitted_weights, squash

DEPTH = 14
CLASSES = 1 << DEPTH
#: So many of the most frequent words have classes of their own; others share one by their last letters.
OWN = 12_288
#: The class of the end of a text, at which contexts begin anew.
END = 0
#: Contexts: the last of the 64 first classes, the last two of the 16 first, and the word before.
_SIZES = 64, 256, 64
CONTEXTS = 1 + sum(_SIZES)
#: Gates: the level in the tree and how much a predictor has seen there; what is known of all words
#: counts as seen most.
_SEEN = np.array([1, 8, 64, 1024])
_GATES, _BINS, _BATCH = DEPTH * (len(_SEEN) + 1), 33, 1 << 14
_LEAST = 1e-6  # of a bit's probability
#: Predictions are tallied by the nearest of these logits: that of all words, and for each gate by how
#: much a context's differs from it. Contexts that have seen nothing predict the same as all words.
_ALL, _LOGITS = np.array([-11, -8, -6, -4, -2.4, -1.2, -0.4, 0.4, 1.2, 2.4, 4, 6, 8, 11]), np.array([-3.5, -1.2, -0.3, 0.3, 1.2, 3.5])
_KINDS = 1 + len(_SEEN) * len(_LOGITS)
_SHAPE = len(_ALL), _KINDS, _KINDS, _KINDS
#: The size of a tally: for each level and all its predictions, how many zeros and ones came.
TALLIED = DEPTH * len(_ALL) * _KINDS**3 * 2
_LEVEL = np.repeat(np.arange(DEPTH), 1 << np.arange(DEPTH))  # of nodes 1, 2, 3...


class WordOrder:
    def __init__(self, counts: np.ndarray):
        """counts: how many words of each class followed each context; row 0 is for all words."""
        nodes = np.zeros((CONTEXTS, 2 * CLASSES), np.float32)
        nodes[:, CLASSES:] = counts.reshape(CONTEXTS, CLASSES)
        for level in reversed(range(DEPTH)):
            low = 1 << level
            nodes[:, low : 2 * low] = nodes[:, 2 * low : 4 * low : 2] + nodes[:, 2 * low + 1 : 4 * low : 2]
        self.both = nodes[:, :CLASSES]
        self.ones = np.concatenate([np.zeros((CONTEXTS, 1), np.float32), nodes[:, 3::2]], axis=1)
        self.share = np.clip((self.ones[0] + 0.5) / (self.both[0] + 1), _LEAST, 1 - _LEAST)
        self.weights = np.tile(np.array([[0.1], [0.3], [0.4], [0.2]]), _GATES)
        self.turned_out = np.full((2, DEPTH * _BINS), 20.0)  # ones, and ones as predicted

    def learn(self, classes: np.ndarray) -> None:
        """Fit weights and the correction to texts that have been counted."""
        self.fit(tally(self.kinds(), classes))

    def kinds(self) -> np.ndarray:
        """For zeros and then for ones, the kind of prediction that each context makes for them at
        each node, given the counts of all other words."""
        node, found = np.arange(1, CLASSES), np.zeros((2, CONTEXTS, CLASSES), np.uint8)
        sums = np.zeros((2, len(self.weights), DEPTH * _KINDS))
        for bit in (0, 1):
            of_all = self._predict(0, node, 0, bit)[1]
            for row in range(CONTEXTS):
                gate, x = self._predict(row, node, 0, bit)
                x = x - of_all if row else x
                kind = np.where(gate > 0, 1 + (gate - 1) * len(_LOGITS) + nearest(x, _LOGITS), 0) if row else nearest(x, _ALL)
                n = self.ones[row, 1:] if bit else self.both[row, 1:] - self.ones[row, 1:]
                sums[:, _predictor(row)] += [np.bincount(_LEVEL * _KINDS + kind, v, DEPTH * _KINDS) for v in (n, n * x)]
                found[bit, row, 1:] = kind
        # What a kind stands for is the mean of its predictions.
        self.logits = (sums[1] / np.maximum(sums[0], 1)).reshape(-1, DEPTH, _KINDS)
        self.logits[1:, :, 0] = 0
        return found

    def fit(self, tally: np.ndarray) -> None:
        """Fit weights and the correction to all counted texts, tallied by these kinds."""
        for level, found in enumerate(tally.reshape(DEPTH, -1, 2)):
            at = np.flatnonzero(found.any(axis=1))
            first, *kinds = np.unravel_index(at, _SHAPE)
            gates = slice(level * (len(_SEEN) + 1), (level + 1) * (len(_SEEN) + 1))
            inputs = np.zeros((len(at), len(self.weights), len(_SEEN) + 1))
            inputs[:, 0, -1] = of_all = self.logits[0, level, first]
            for i, kind in enumerate(kinds, 1):
                gate = (kind + len(_LOGITS) - 1) // len(_LOGITS)
                inputs[np.arange(len(at)), i, gate] = of_all + self.logits[i, level, kind]
            inputs, (zeros, ones) = inputs.reshape(len(at), self.weights[:, gates].size), found[at].T
            weights = fitted_weights(inputs, zeros, ones, self.weights[:, gates].ravel())
            self.weights[:, gates] = weights.reshape(len(self.weights), -1)
            mixed = inputs @ weights
            place = level * _BINS + _bin(mixed)
            self.turned_out += [np.bincount(place, v, DEPTH * _BINS) for v in (ones, (zeros + ones) * squash(mixed))]

    def _predict(self, row: int, node: np.ndarray, level: np.ndarray | int, bit: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The gate and logit of a context's prediction, which leans on that of all words where it
        has seen little; bit is taken from the counts."""
        ones, both, share = self.ones[row, node], self.both[row, node], self.share[node]
        if bit is not None:
            ones, both = np.maximum(ones - bit, 0), np.maximum(both - 1, 0)
        p = np.clip((ones + 2 * share) / (both + 2), _LEAST, 1 - _LEAST)
        seen = np.searchsorted(_SEEN, both, side="right") if row else np.full(len(node), len(_SEEN))
        return level * (len(_SEEN) + 1) + seen, np.log(p / (1 - p))

    def gains(self) -> Gains:
        """What has been learned, in the form that texts are scored with."""
        node, table = np.arange(1, CLASSES), np.zeros((CONTEXTS, CLASSES), np.float32)
        for row in range(CONTEXTS):
            gate, x = self._predict(row, node, _LEVEL)
            table[row, 1:] = self.weights[_predictor(row)][gate] * x
        alone = np.zeros(CLASSES)
        for _, at, bit in _path(np.arange(CLASSES)):
            alone += np.log(np.where(bit, self.share[at], 1 - self.share[at]))
        return Gains(table, np.log(self.turned_out[0] / self.turned_out[1]).astype(np.float32), alone)


class Gains:
    def __init__(self, table: np.ndarray, correction: np.ndarray, alone: np.ndarray):
        """Weighted logits of each context and node, corrections of their sums, and the logarithm of
        each class's share of all words."""
        self.table, self.correction, self.alone = table, correction, alone

    def __call__(self, classes: np.ndarray) -> np.ndarray:
        """By how much, as log10, the words before make each word likelier than its share of all."""
        context, result = contexts(classes) * CLASSES, np.zeros(len(classes))
        flat = self.table.ravel()
        for at in range(0, len(classes), _BATCH):
            part = slice(at, at + _BATCH)
            one, two, three = context[:, part]
            unlikely = np.ones(len(one))
            for level, node, bit in _path(classes[part]):
                mixed = flat[node] + flat[one + node] + flat[two + node] + flat[three + node]
                mixed += self.correction[level * _BINS + _bin(mixed)]
                unlikely *= 1 + np.exp(np.where(bit, -mixed, mixed))
            result[part] = -np.log(unlikely) - self.alone[classes[part]]
        return result / np.log(10)


def _predictor(row: int) -> int:
    """Which of the predictors a context belongs to; the first one is for all words."""
    return min(row, 1) + (row > _SIZES[0]) + (row > sum(_SIZES[:2]))


def _path(classes: np.ndarray):
    """The level, node and next bit on the way to each class."""
    leaf = classes.astype(np.int64) + CLASSES
    for level in range(DEPTH):
        yield level, leaf >> DEPTH - level, leaf >> DEPTH - level - 1 & 1


def word_class(word: bytes, rank: int = CLASSES) -> int:
    """The class of a word; rank is its place among the most frequent ones, from 0."""
    if not word:
        return END
    return rank + 1 if rank + 1 < OWN else OWN + zlib.crc32(word[-2:]) % (CLASSES - OWN)


def contexts(classes: np.ndarray) -> np.ndarray:
    """The rows of the contexts of each word, in texts that follow each other."""

    def last(first: int) -> tuple[np.ndarray, np.ndarray]:
        among = classes < first
        seen = np.concatenate([[END, END], classes[among]]).astype(np.int32)
        n = np.cumsum(among, dtype=np.int32) - among
        return seen[n + 1], np.where(seen[n + 1] == END, END, seen[n])

    one, (new, old) = last(_SIZES[0])[0], last(16)
    before = np.minimum(np.concatenate([[END], classes[:-1]])[: len(classes)], _SIZES[2] - 1).astype(np.int32)
    return np.stack([1 + one, 1 + _SIZES[0] + 16 * new + old, 1 + sum(_SIZES[:2]) + before])


def count(classes: np.ndarray) -> np.ndarray:
    """How many words of each class follow each context."""
    rows = np.concatenate([np.zeros((1, len(classes)), np.int32), contexts(classes)])
    return np.bincount((rows * CLASSES + classes).ravel(), minlength=CONTEXTS * CLASSES)


def tally(kinds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often the way to a word's class went each way after each combination of predictions."""
    total, flat = np.zeros((DEPTH, TALLIED // DEPTH), np.int64), kinds.ravel()
    rows = [0, *(contexts(classes) * CLASSES)]
    for level, node, bit in _path(classes):
        kind, first = np.zeros(len(classes), np.int64), node + bit * (CONTEXTS * CLASSES)
        for row, size in zip(rows, _SHAPE, strict=True):
            kind = kind * size + flat[first + row]
        total[level] += np.bincount(2 * kind + bit, minlength=total.shape[1])
    return total.ravel()


def _bin(logit: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(2 * logit) + _BINS // 2, 0, _BINS - 1).astype(np.int32)
