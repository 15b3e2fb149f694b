"""A finite-state machine for byte-pair encoding, compiled from a merge list as it is used.

Byte-pair encoding looks global, since a late merge may depend on everything before it. Its
result is local, though: a sequence of tokens is the encoding of its text exactly when every
two neighbours stay apart if encoded together, and every prefix of an encoding is the encoding
of its own text. So the last token of each prefix follows from the last tokens of a few shorter
prefixes: those at which a token that is still unfinished could start. That bounded memory is
the state here. Reading a symbol moves to the next state and tells the last token of the longer
prefix and by how many the number of tokens changed.

States and transitions are made the first time a text needs them. They are kept in a hash table
of numpy arrays, so many texts advance together, one symbol at a time, without a Python loop
over symbols.
"""

from __future__ import annotations

import numpy as np

#: Symbols are bytes or code points; both fit in so many bits.
SYMBOL_BITS = 21
#: Read between two texts or words; it leads back to the first state and adds no token.
BREAK = (1 << SYMBOL_BITS) - 1
#: The last token after a symbol that is in no token.
UNKNOWN = -1
_START = 0
_NEVER = 1 << 60
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class MergeAutomaton:
    """spelling: the symbols of each token id that merging can make, single symbols included.
    merges: (left id, right id) to (rank, merged id); the lowest rank merges first, and of equal
    ranks the leftmost. unknown_tokens: how many tokens a symbol outside every token becomes.
    max_states: beyond so many states the machine starts anew, which costs time, never results.
    """

    def __init__(self, spelling, merges, unknown_tokens=lambda symbol: 1, max_states=250_000):
        self._merges, self._unknown_tokens, self._max_states = merges, unknown_tokens, max_states
        self._spelling = spelling
        self._single = {s[0]: token for token, s in spelling.items() if len(s) == 1}
        self._child, self._token_at = {}, [UNKNOWN]
        self._inner = set()
        self._reach = {(a, spelling[b][0]) for a, b in merges}
        for token, symbols in spelling.items():
            node = 0
            for s in symbols:
                self._inner.add(node)
                key = node << SYMBOL_BITS | s
                if key not in self._child:
                    self._child[key] = len(self._token_at)
                    self._token_at.append(UNKNOWN)
                node = self._child[key]
            self._token_at[node] = token
        self.longest = max(map(len, spelling.values()), default=1)
        self._edges: dict[int, tuple | None] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self._ids = {((0, UNKNOWN, 0),): _START}
        self._states = [((0, UNKNOWN, 0),)]
        self._resize(1 << 16)

    def _resize(self, slots: int) -> None:
        old = getattr(self, "_keys", None) if slots > 1 << 16 else None
        rows = None if old is None else (old[old >= 0], self._values[old >= 0])
        self._keys = np.full(slots, -1, np.int64)
        self._values = np.zeros((slots, 3), np.int32)
        self._shift, self._used = np.uint64(64 - (slots.bit_length() - 1)), 0
        if rows is not None:
            self._insert(*rows)

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Put distinct new keys in the table by linear probing."""
        self._used += len(keys)
        slot = self._slot(keys)
        while len(keys):
            free = self._keys[slot] < 0
            self._keys[slot[free]] = keys[free]  # of several keys for a slot, one stays
            placed = free & (self._keys[slot] == keys)
            self._values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) % len(self._keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> self._shift).view(np.int64)

    def _edge(self, token: int) -> tuple | None:
        """How a token comes about: the pieces at its right and left end, each as (piece, rank
        that makes it, rank that takes it up). None if its own text is encoded otherwise."""
        if token not in self._edges:
            parts = [(self._single[s], -1) for s in self._spelling[token]]
            right, left = [[*parts[-1], _NEVER]], [[*parts[0], _NEVER]]
            while len(parts) > 1:
                pairs = ((self._merges.get((a[0], b[0]), (_NEVER, 0)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                (rank, made), i = min(pairs, key=lambda x: (x[0][0], x[1]))
                if rank == _NEVER:
                    break
                at = max(rank, parts[i][1], parts[i + 1][1])
                if i == len(parts) - 2:
                    right[-1][2] = at
                    right.append([made, at, _NEVER])
                if i == 0:
                    left[-1][2] = at
                    left.append([made, at, _NEVER])
                parts[i : i + 2] = [(made, at)]
            self._edges[token] = (right, left) if len(parts) == 1 else None
        return self._edges[token]

    def _can_join(self, last: int, symbol: int) -> bool:
        return any((piece, symbol) in self._reach for piece, _, _ in self._edge(last)[0])

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether the text of a and b is encoded as a, b."""
        if (a, b) not in self._apart:
            right, left = self._edge(a), self._edge(b)
            self._apart[a, b] = right is not None and left is not None and not any(
                (m := self._merges.get((x, y))) and (at := max(m[0], made_x, made_y)) < until_x and at <= until_y
                for x, made_x, until_x in right[0]
                for y, made_y, until_y in left[1]
            )
        return self._apart[a, b]

    def _step(self, state: int, symbol: int) -> tuple[int, int, int]:
        """The next state, the last token and the change in the number of tokens."""
        if symbol == BREAK:
            return _START, UNKNOWN, 0
        found, change, going = UNKNOWN, self._unknown_tokens(symbol), []
        for node, last, tokens in self._states[state]:
            child = self._child.get(node << SYMBOL_BITS | symbol)
            if child is None:
                continue
            if node == 0 and last != UNKNOWN and not self._can_join(last, symbol):
                last = UNKNOWN  # nothing that starts here merges with it, so it needn't be remembered
            token = self._token_at[child]
            if found == UNKNOWN and token != UNKNOWN and (self._edge(token) if last == UNKNOWN else self._stay_apart(last, token)):
                found, change = token, tokens + 1
            if child in self._inner:
                going.append((child, last, tokens))
        going = [] if found == UNKNOWN else going
        key = (*((node, last, tokens - change) for node, last, tokens in going), (0, found, 0))
        if key not in self._ids:
            self._ids[key] = len(self._states)
            self._states.append(key)
        return self._ids[key], found, change

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """One step of many machines: rows of (next state, last token, change in tokens)."""
        keys = states.astype(np.int64) << SYMBOL_BITS | symbols
        slot = self._slot(keys)
        held = self._keys[slot]
        if (held == keys).all():
            return self._values[slot]
        astray = np.flatnonzero(held != keys)
        while len(astray := astray[(self._keys[slot[astray]] != keys[astray]) & (self._keys[slot[astray]] >= 0)]):
            slot[astray] = (slot[astray] + 1) % len(self._keys)
        new = np.unique(keys[self._keys[slot] < 0])
        if len(new):
            made = [self._step(k >> SYMBOL_BITS, k & BREAK) for k in new.tolist()]
            if 2 * (self._used + len(new)) > len(self._keys):
                self._resize(max(4 * len(self._keys), 1 << (3 * len(new)).bit_length()))
            self._insert(new, np.array(made, np.int32))
            return self.advance(states, symbols)
        return self._values[slot]

    def renew(self) -> None:
        """Between texts: start anew if the machine has outgrown its bound."""
        if len(self._states) > self._max_states:
            self._forget()
            self._edges.clear()
            self._apart.clear()

    def lookahead(self) -> int:
        """So many symbols after a token settle it: what follows them never changes it.

        A later symbol changes an earlier token only through a chain of merges, each to the left
        of the one before and of a higher rank: a piece that is taken up, or set free, takes part
        in the next merge or fails to. The longest such chain is found from the last merge back.
        """
        pieces = {tuple(s): t for t, s in self._spelling.items()}
        reach = dict.fromkeys(self._spelling, 0)
        for (left, right), _ in sorted(self._merges.items(), key=lambda x: -x[1][0]):
            far, symbols = len(self._spelling[left]) + reach[left], tuple(self._spelling[right])
            for n in range(1, len(symbols) + 1):
                if (start := pieces.get(symbols[:n])) is not None and reach[start] < far:
                    reach[start] = far
        return self.longest + max(reach.values(), default=0)


def run_lanes(machine: MergeAutomaton, symbols: np.ndarray, lengths: np.ndarray, states: np.ndarray, last: np.ndarray | None = None):
    """Advance one machine over each run of symbols, all at once.

    The runs lie one after the other in symbols and start in the given states. Returns the state
    after each run and the change in its number of tokens; last gets the last token at every symbol.
    """
    order = np.argsort(-lengths, kind="stable")
    length, at = lengths[order], (np.cumsum(lengths) - lengths)[order]
    now, tokens = states[order], np.zeros(len(order), np.int64)
    going = len(order) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), side="right")
    for t, n in enumerate(going.tolist()):
        moved = machine.advance(now[:n], symbols[at[:n] + t])
        now[:n] = moved[:, 0]
        tokens[:n] += moved[:, 2]
        if last is not None:
            last[at[:n] + t] = moved[:, 1]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return now[back], tokens[back]
