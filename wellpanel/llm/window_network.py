"""A small recurrent network that scores windows of words, written and trained in numpy.

A word enters as the sum of embeddings for itself and for its groups of three and four characters,
so unseen words score by what they look like. Gated recurrent units read a window in both
directions, attention weighs their states, and the weighted sum gives the window's logit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words in a window, and between the starts of two windows: every word but a text's first and
#: last few lies in two windows.
WINDOW, STEP = 32, 16
WORD_ROWS, GRAM_ROWS, WIDTH, HIDDEN = 1 << 14, 1 << 15, 16, 12
_SLAB = 4096
_PRIME = np.uint64(0x100000001B3)


def word_windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of texts with so many words, which lie one after the other: the text of each
    window, its first word and its number of words. An empty text has one empty window."""
    count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP))
    text = np.repeat(np.arange(len(sizes)), count)
    within = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    return text, (np.cumsum(sizes) - sizes)[text] + within, np.minimum(WINDOW, sizes[text] - within)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WindowNetwork:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"word": normal(WORD_ROWS, WIDTH, scale=0.05), "gram": normal(GRAM_ROWS, WIDTH, scale=0.05)}
        for d in "fb":  # forwards and backwards; update gate, reset gate and new state side by side
            self.p |= {f"W{d}": normal(WIDTH, 3 * HIDDEN, scale=0.3), f"U{d}": normal(HIDDEN, 3 * HIDDEN, scale=0.2), f"c{d}": np.zeros(3 * HIDDEN, np.float32)}
        self.p |= {"attend": normal(2 * HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)}

    def features(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Rows of the embedding tables for each word: its own, and those of its character groups."""
        flat = np.frombuffer(b"".join(b"^%b$   " % w for w in words), np.uint8).astype(np.uint64)
        length = np.fromiter(map(len, words), np.int64, len(words)) + 5
        end = np.cumsum(length)
        three = (flat[:-2] * _PRIME ^ flat[1:-1]) * _PRIME ^ flat[2:]
        four = three[:-1] * _PRIME ^ flat[3:]
        mix = lambda h, rows: ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (rows.bit_length() - 1))).astype(np.int64)
        # A word's groups start at its mark ^ and end with its mark $; spaces keep words apart.
        spot = np.arange(end[-1]) - np.repeat(end - length, length)
        last = np.repeat(length, length)
        ok3, ok4 = np.flatnonzero(spot <= last - 6), np.flatnonzero(spot <= np.maximum(last - 7, 0))
        owner = np.repeat(np.arange(len(words)), length)
        grams = np.concatenate([mix(three[ok3], GRAM_ROWS), mix(four[ok4], GRAM_ROWS)])
        order = np.argsort(owners := np.concatenate([owner[ok3], owner[ok4]]), kind="stable")
        own = np.add.reduceat(four[ok4] * (spot[ok4].astype(np.uint64) * np.uint64(2) + np.uint64(1)), np.flatnonzero(spot[ok4] == 0))
        return mix(own, WORD_ROWS), grams[order], owners[order]

    def embed(self, features: tuple[np.ndarray, ...]) -> np.ndarray:
        word, grams, owner = features
        return self.p["word"][word] + np.add.reduceat(self.p["gram"][grams], np.searchsorted(owner, np.arange(len(word))))

    def _read(self, d: str, inputs: np.ndarray, at: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of one direction over the steps of windows; inputs already hold x W + c."""
        U, n = self.p[f"U{d}"], HIDDEN
        h = np.zeros((at.shape[1], n), np.float32)
        states = np.empty((*at.shape, n), np.float32)
        for t in range(len(at)) if d == "f" else range(len(at) - 1, -1, -1):
            x, u = inputs[at[t]], h @ U
            gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
            z, r = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + r * u[:, 2 * n :])
            m = mask[t][:, None]
            if keep is not None:
                keep.append((t, h, u[:, 2 * n :], z, r, new, m))
            h = h + m * (1 - z) * (new - h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * mask
        weight /= np.maximum(weight.sum(0), 1e-30)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return weight, pooled, pooled @ self.p["out"] + self.p["bias"]

    def logits(self, words: list[bytes], index: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The logit of each window: index gives the words of the texts, start and size the windows."""
        x = self.embed(self.features(words)) if words else np.zeros((1, WIDTH), np.float32)
        inputs = {d: x @ self.p[f"W{d}"] + self.p[f"c{d}"] for d in "fb"}
        result = np.empty(len(start), np.float32)
        for i in range(0, len(start), _SLAB):
            at, mask = _steps(index, start[i : i + _SLAB], size[i : i + _SLAB])
            states = np.concatenate([self._read(d, inputs[d], at, mask) for d in "fb"], axis=2)
            result[i : i + _SLAB] = self._pool(states, mask)[2]
        return result

    def fit(self, words: list[bytes], index: np.ndarray, batches: Iterator[tuple[np.ndarray, ...]], rate: float = 0.004) -> None:
        """Adam steps on batches of windows (start, size, label, weight)."""
        word, grams, owner = self.features(words)
        first = np.searchsorted(owner, np.arange(len(words) + 1))
        moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        for step, (start, size, label, weight) in enumerate(batches, 1):
            at, mask = _steps(index, start, size)
            used, local = np.unique(at, return_inverse=True)
            local = local.reshape(at.shape)
            span = first[used + 1] - first[used]
            own = np.repeat(np.arange(len(used)), span)
            gram = grams[np.arange(len(own)) + np.repeat(first[used] - np.cumsum(span) + span, span)]
            grad = self._gradient(self.embed((word[used], gram, own)), local, mask, label, weight)
            dx = grad.pop("x")
            for name, rows, d in (("word", word[used], dx), ("gram", gram, dx[own])):
                grad[name] = np.zeros_like(self.p[name])
                np.add.at(grad[name], rows, d)
            for k, g in grad.items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def _gradient(self, x: np.ndarray, at: np.ndarray, mask: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss; x: of the embedded words."""
        p, n, kept = self.p, HIDDEN, {"f": [], "b": []}
        states = np.concatenate([self._read(d, x @ p[f"W{d}"] + p[f"c{d}"], at, mask, kept[d]) for d in "fb"], axis=2)
        share, pooled, logit = self._pool(states, mask)
        loss = (weight * (_sigmoid(logit) - label) / weight.sum()).astype(np.float32)
        g = {"out": loss @ pooled, "bias": loss.sum(keepdims=True), "x": np.zeros_like(x)}
        dpooled = loss[:, None] * p["out"]
        dscore = share * np.einsum("bh,tbh->tb", dpooled, states - pooled)
        g["attend"] = np.einsum("tb,tbh->h", dscore, states)
        dstates = share[:, :, None] * dpooled + dscore[:, :, None] * p["attend"]
        for d, part in (("f", dstates[:, :, :n]), ("b", dstates[:, :, n:])):
            U, dh = p[f"U{d}"], np.zeros((at.shape[1], n), np.float32)
            dinput, g[f"U{d}"] = np.zeros((len(x), 3 * n), np.float32), np.zeros_like(U)
            for t, h, u, z, r, new, m in reversed(kept[d]):
                dh = dh + part[t]
                dnew = dh * m * (1 - z) * (1 - new * new)
                dz = dh * m * (h - new) * z * (1 - z)
                dr = dnew * u * r * (1 - r)
                gates = np.concatenate([dz, dr, dnew], axis=1)
                np.add.at(dinput, at[t], gates)
                gates[:, 2 * n :] *= r
                g[f"U{d}"] += h.T @ gates
                dh = dh * (1 - m * (1 - z)) + gates @ U.T
            g[f"W{d}"], g[f"c{d}"] = x.T @ dinput, dinput.sum(0)
            g["x"] += dinput @ p[f"W{d}"].T
        return g


def _steps(index: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word at each step of each window, and 1 where there is one."""
    step = np.arange(WINDOW)[:, None]
    mask = step < size
    return np.where(mask, np.append(index, 0)[np.minimum(start + step, len(index))], 0), mask.astype(np.float32)
