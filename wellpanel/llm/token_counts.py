"""Token counts of whole texts from a compiled finite-state tokenizer.

The merge list of a sentencepiece model is compiled into a deterministic machine whose transitions
carry the change in the number of tokens (see merge_automaton). A text is cut into chunks. Each
chunk's map from the state before it to the state after it and its tokens is computed for all
chunks at once, and the maps are composed along the text by a scan. No piece crosses the start of
a word, so there every map has a single entry and chunks that recur are computed once.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wellpanel.llm.merge_automaton import MergeAutomaton, run_lanes
from wellpanel.llm.texts import broadcast_file, with_text_columns

#: What sentencepiece writes for a space.
SPACE = "▁"
#: Longer words are cut into chunks of so many symbols, which run side by side.
CHUNK = 256


def with_token_counts(df: DataFrame, model_path: str, text: str = "text", limit: int = 4096, keep: list[str] | None = None) -> DataFrame:
    """df with n_bytes (UTF-8), n_tokens and over_limit (more than limit tokens) of each text.

    Counts equal those of the sentencepiece library for the model, without begin and end tokens.
    NULL and empty texts have 0 bytes and 0 tokens. Repeated rows are counted each; a column of df
    with one of the three names is replaced; an empty table gives an empty table.
    """
    model, digest = broadcast_file(df.sparkSession, model_path)

    def compute():
        counter = token_counter(digest, model)

        def count(texts: list[str]):
            tokens = counter(texts).tolist()
            return ((len(t.encode()), n, n > limit) for t, n in zip(texts, tokens, strict=True))

        return count

    return with_text_columns(df, text, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, compute, keep)


@functools.lru_cache(maxsize=1)
def token_counter(digest: str, model: Broadcast) -> TokenCounter:
    """One for each worker process: later tasks find the machine compiled."""
    return TokenCounter(model.value)


class TokenCounter:
    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        pieces = {sp.id_to_piece(i): i for i in ids}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("pieces that go on into the next word are not supported")
        splits = ((p[:k], p[k:], i) for p, i in pieces.items() for k in range(1, len(p)))
        merges = {(pieces[a], pieces[b]): (-sp.get_score(i), i) for a, b, i in splits if a in pieces and b in pieces}
        spelling = {i: [ord(c) for c in p] for p, i in pieces.items()}
        self.machine = MergeAutomaton(spelling, merges, lambda symbol: len(chr(symbol).encode()))

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        index: dict[str, int] = {}
        number = index.setdefault
        words, ends = [], []
        for text in texts:
            if text:
                # Each word gets its spaces in front; the first one has one more.
                marked = (" " + text).replace(SPACE, " ")
                words += [number(w, len(index)) for w in re.findall(" +[^ ]*", marked)]
            ends.append(len(words))
        total = np.concatenate([[0], np.cumsum(self._count_words(list(index))[words])]) if words else np.zeros(1, np.int64)
        return np.diff(total[ends], prepend=0)

    def _count_words(self, words: list[str]) -> np.ndarray:
        self.machine.renew()
        symbols = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        length = np.fromiter(map(len, words), np.int64, len(words))
        chunks = -(-length // CHUNK)
        first = np.cumsum(chunks) - chunks
        size = np.full(chunks.sum(), CHUNK, np.int64)
        size[first + chunks - 1] = length - CHUNK * (chunks - 1)
        return np.add.reduceat(self._scan(symbols, size, first), first)

    def _scan(self, symbols: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Tokens that each chunk adds, given that the chunks at first begin a word.

        A chunk's map is first computed for the state at the start of a word. Composing the maps
        shows which chunks are entered in another state; their maps get that entry, until the
        states along every word agree. The machine forgets its past within a few symbols, so two
        or three passes do, and no more than a word has chunks are ever needed.
        """
        entry = np.zeros(len(size), np.int64)
        exit, tokens = run_lanes(self.machine, symbols, size, entry)
        inner = np.ones(len(size), bool)
        inner[first] = False
        start = np.cumsum(size) - size
        while True:
            before = np.where(inner, np.roll(exit, 1), 0)
            stale = np.flatnonzero(before != entry)
            if not len(stale):
                return tokens
            entry[stale] = before[stale]
            at = np.repeat(start[stale] - np.cumsum(size[stale]) + size[stale], size[stale]) + np.arange(size[stale].sum())
            exit[stale], tokens[stale] = run_lanes(self.machine, symbols[at], size[stale], entry[stale])
