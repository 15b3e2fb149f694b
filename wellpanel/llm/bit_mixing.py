"""A model of how words are spelled: hashed-context bit predictors, mixed and refined.

A word is coded bit by bit. Several predictors count ones and zeros after contexts of the last one
to five characters, kept in a hashed table. Gated weights mix their predictions in the logistic
domain and learn online, from the error of every batch. A last stage refines the mixed prediction
by what followed such predictions so far. Each bit gets a probability, so a word's bits add up.
"""

from __future__ import annotations

import numpy as np

from wellpanel.llm.logistic import LIMIT, fitted_weights, squash

ORDERS = 5
SLOTS = 1 << 21
#: Gates: the bit's place in its character and how many of the contexts have been seen.
GATES = 8 * (ORDERS + 1)
#: The refining stage knows predictions by their logit, in halves from -8 to 8.
LEVELS = 33
END = 0x20  # no word holds a space
_BATCH, _COUNTED = 1 << 14, 1 << 20
#: Predictions are tallied by the nearest of these logits, or as one of a context that hasn't been seen.
_LOGITS = np.array([-8, -5.2, -3.3, -2.1, -1, 0, 1, 2.1, 3.3, 5.2, 8])
_EACH = len(_LOGITS) + 1
_KINDS = _EACH**ORDERS
#: The size of a tally: for each place of a bit and all its predictions, how many zeros and ones came.
TALLIED = 8 * _KINDS * 2


class BitMixer:
    def __init__(self, counts: np.ndarray | None = None, weights: np.ndarray | None = None, seen: np.ndarray | None = None):
        """counts: zeros and ones for each slot; seen: zeros and ones for each gate and level."""
        self.counts = np.zeros((SLOTS, 2), np.uint32) if counts is None else counts
        self.weights = np.full((GATES, ORDERS), 0.35, np.float32) if weights is None else weights
        self.seen = np.zeros((GATES, LEVELS, 2)) if seen is None else seen

    def count(self, words: list[bytes]) -> None:
        for symbols, context in _batches(words, _COUNTED):
            for bit, slots in _bits(symbols, context):
                found = np.bincount(np.concatenate([2 * slot + bit for slot in slots]), minlength=2 * SLOTS)
                self.counts += found.reshape(-1, 2).astype(np.uint32)

    def kinds(self) -> np.ndarray:
        """For zeros and then for ones, the kind of prediction that each slot makes for them, given
        the counts of all other words."""
        both, sums = [], np.zeros((2, _EACH))
        for bit, n in enumerate(self.counts.T):
            zeros, ones = (np.maximum(c.astype(np.float32) - (b == bit), 0) for b, c in enumerate(self.counts.T))
            x = np.log((ones + 0.2) / (zeros + 0.2))
            both.append(np.where(ones + zeros > 0, 1 + nearest(x, _LOGITS), 0).astype(np.uint8))
            sums += [np.bincount(both[-1], v, _EACH) for v in (n, n * x)]
        # What a kind stands for is the mean of its predictions.
        self.logits = sums[1] / np.maximum(sums[0], 1)
        self.logits[0] = 0
        return np.stack(both)

    def fit(self, tally: np.ndarray) -> None:
        """Fit weights and the refining stage to all counted words, tallied by these kinds."""
        for place, found in enumerate(tally.reshape(8, _KINDS, 2)):
            kind = np.flatnonzero(found.any(axis=1))
            kinds = np.stack(np.unravel_index(kind, (_EACH,) * ORDERS), axis=1)
            gates = place * (ORDERS + 1) + (kinds > 0).sum(axis=1)
            for gate in np.unique(gates).tolist():
                inputs, bits = self.logits[kinds[gates == gate]], found[kind[gates == gate]]
                self.weights[gate] = fitted_weights(inputs, *bits.T, self.weights[gate])
                level = _level(np.clip(inputs @ self.weights[gate], -LIMIT, LIMIT))
                for bit in (0, 1):
                    self.seen[gate, :, bit] += np.bincount(level, bits[:, bit], LEVELS)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word and its end."""
        result, done = np.zeros(len(words)), 0
        zeros, ones = self.counts.astype(np.float32).T
        # Contexts that haven't been seen have exactly 0; counts that cancel out almost.
        table = np.where(ones + zeros > 0, np.log((ones + 0.2) / (zeros + 0.2)) + np.float32(1e-6), 0).astype(np.float32)
        one = self.seen[..., 1].astype(np.float32), (self.seen.sum(axis=2) + 20).astype(np.float32)
        for symbols, context in _batches(words):
            likely = np.ones(len(symbols))
            for place, (bit, slots) in enumerate(_bits(symbols, context)):
                inputs = [table[slot] for slot in slots]
                gate, mixed = self._mix(place, inputs, sum((x != 0).astype(np.int64) for x in inputs))
                # The refined value counts as much as what it rests on; the mixed one as 20 bits.
                at = gate * LEVELS + _level(mixed)
                p = (one[0].ravel()[at] + 20 * squash(mixed)) / one[1].ravel()[at]
                p = np.clip(p, 1e-6, 1 - 1e-6)
                likely *= np.where(bit, p, 1 - p)
            total = np.log10(likely)
            ends = np.flatnonzero(symbols == END)
            result[done : done + len(ends)] = np.diff(np.cumsum(total)[ends], prepend=0)
            done += len(ends)
        return result

    def _mix(self, place: int, inputs: list[np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gate = place * (ORDERS + 1) + known
        return gate, np.clip(sum(self.weights[:, i][gate] * x for i, x in enumerate(inputs)), -LIMIT, LIMIT)


def tally(kinds: np.ndarray, words: list[bytes]) -> np.ndarray:
    """How often zeros and ones came in words after each combination of predictions."""
    total, flat = np.zeros((8, _KINDS * 2), np.int64), kinds.ravel()
    for symbols, context in _batches(words, _COUNTED):
        for place, (bit, slots) in enumerate(_bits(symbols, context)):
            kind, first = np.zeros(len(bit), np.int64), bit * SLOTS
            for slot in slots:
                kind = kind * _EACH + flat[first + slot]
            total[place] += np.bincount(2 * kind + bit, minlength=_KINDS * 2)
    return total.ravel()


def nearest(values: np.ndarray, rising: np.ndarray) -> np.ndarray:
    """The place of the nearest of some rising numbers."""
    return np.searchsorted((rising[1:] + rising[:-1]) / 2, values)


def _level(logit: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(2 * logit) + LEVELS // 2, 0, LEVELS - 1).astype(np.int64)


def _batches(words: list[bytes], size_limit: int = _BATCH):
    """The characters of words with their ends, and a hash of the characters before each for every
    order; contexts don't reach into the word before."""
    at = 0
    while at < len(words):
        size, end = 0, at
        while end < len(words) and (size < size_limit or end == at):
            size += len(words[end]) + 1
            end += 1
        symbols = np.frombuffer(b" ".join(words[at:end]) + b" ", np.uint8).astype(np.uint64)
        before, hashes = np.concatenate([[END], symbols[:-1]]).astype(np.uint64), []
        hashed, going, last = np.zeros(len(symbols), np.uint64), np.ones(len(symbols), bool), before
        for order in range(ORDERS):
            hashed = np.where(going, (hashed + last + np.uint64(order + 1)) * np.uint64(0x9E3779B97F4A7C15), hashed)
            hashed ^= hashed >> np.uint64(29)
            hashes.append(hashed + np.uint64(order))
            going = going & (last != END)
            last = np.concatenate([np.full(order + 1, END, np.uint64), before[: -order - 1]])[: len(symbols)]
        yield symbols.astype(np.int64), hashes
        at = end


def _bits(symbols: np.ndarray, context: list[np.ndarray]):
    """For each place of a bit in its character: the bits, and the slots that predict them."""
    for place in range(8):
        path = (symbols | 256) >> (8 - place)  # the bits before it, after a leading one
        spread = (path.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        slots = [(((c ^ spread) * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64) for c in context]
        yield symbols >> (7 - place) & 1, slots


