"""Byte-level BPE encoding and decoding as streaming transducers.

Encoding reads a text once, symbol by symbol. How many symbols after a token can still change it
is bounded by the merge list (MergeAutomaton.lookahead), so tokens are emitted as soon as that
many symbols have passed, or a word has ended, and only the symbols since then are kept.
Decoding turns ids into bytes and those into text with an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wellpanel.llm.merge_automaton import MergeAutomaton, run_lanes
from wellpanel.llm.texts import broadcast_file, with_text_columns

#: The split pattern of byte-level vocabularies: words with the space before them, numbers, signs.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: A word is read in parts of so many bytes, beside the lookahead.
PART = 1024

#: What can be asked for of each text.
OUTPUTS = {"ids": "array<int>", "n_tokens": "long", "ids_sha256": "string", "decoded": "string", "decoded_sha256": "string"}


def with_bpe(df: DataFrame, tokenizer_path: str, outputs: Iterable[str] = ("ids",), text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """df with the given outputs of encoding each text and decoding its ids again.

    tokenizer_path names a byte-level BPE file of the tokenizers library, whose ids and decoded
    texts these equal, special tokens written in a text included. ids_sha256 digests the ids as
    little-endian unsigned 32-bit integers, decoded_sha256 the decoded text in UTF-8. A NULL or
    empty text has no ids and decodes to an empty text. Repeated rows are encoded each; columns of
    df named as an output are replaced; an empty table gives an empty table.
    """
    vocabulary, digest = broadcast_file(df.sparkSession, tokenizer_path)
    outputs = list(outputs)
    decodes = any(o.startswith("decoded") for o in outputs)

    def compute():
        bpe = transducer(digest, vocabulary)

        def rows(texts: list[str]) -> Iterator[tuple]:
            for ids in bpe.encode(texts):
                decoded = bpe.decode(ids) if decodes else ""
                made = {
                    "ids": lambda: ids,
                    "n_tokens": lambda: len(ids),
                    "ids_sha256": lambda: hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                    "decoded": lambda: decoded,
                    "decoded_sha256": lambda: hashlib.sha256(decoded.encode()).hexdigest(),
                }
                yield tuple(made[o]() for o in outputs)

        return rows

    return with_text_columns(df, text, {o: OUTPUTS[o] for o in outputs}, compute, keep)


@functools.lru_cache(maxsize=1)
def transducer(digest: str, vocabulary: Broadcast) -> BpeTransducer:
    """One for each worker process: later tasks find the machine compiled."""
    return BpeTransducer(vocabulary.value)


def byte_letters() -> dict[str, int]:
    """The letters with which byte-level vocabularies write bytes: printable Latin-1 characters
    for themselves, then the code points from 256 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeTransducer:
    def __init__(self, tokenizer: bytes | str, part: int = PART):
        told = json.loads(tokenizer)
        model, byte = told["model"], byte_letters()
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        spelling = {i: bytes(byte[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.machine = MergeAutomaton(spelling, merges)
        self.lookahead, self.part = self.machine.lookahead(), part
        self._bytes = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for i, b in [*spelling.items(), *((i, t.encode()) for t, i in self.special.items())]:
            self._bytes[i] = b
        self._length = np.array([*map(len, self._bytes)], np.int64)
        self._split = regex.compile("|".join([*(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)), WORDS]))
        self._apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _words(self, text: str) -> list[str]:
        """A special token in a text is a word, and ends the one before it wherever it stands."""
        if self._apart and self._apart.search(text):
            return [w for part in self._apart.split(text) for w in ([part] if part in self.special else self._split.findall(part))]
        return self._split.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        index: dict[str, int] = {}
        number = index.setdefault
        words, ends = [], []
        for text in texts:
            words += [number(w, len(index)) for w in self._words(text)]
            ends.append(len(words))
        if not words:
            return [np.zeros(0, np.int32)] * len(texts)
        ids, size = self._encode_words(list(index))
        start, words = np.cumsum(size) - size, np.array(words)
        size = size[words]
        end = np.cumsum(size)
        every = ids[np.repeat(start[words] - end + size, size) + np.arange(end[-1])]
        return np.split(every, np.concatenate([[0], end])[ends[:-1]])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        self.machine.renew()
        spelled = [w.encode() for w in words]
        length = np.fromiter(map(len, spelled), np.int64, len(words))
        special = {i: self.special[w] for i, w in enumerate(words) if w in self.special} if self.special else {}
        long = [i for i in np.flatnonzero(length > self.part + self.lookahead).tolist() if i not in special]
        length[[*special, *long]] = 0
        symbols = np.frombuffer(b"".join(w for w, n in zip(spelled, length.tolist(), strict=True) if n), np.uint8).astype(np.int64)
        last = np.empty(len(symbols), np.int32)
        run_lanes(self.machine, symbols, length, np.zeros(len(words), np.int64), last)
        owner, ids = self._walk_back(last, np.cumsum(length), length)
        extra = [(i, np.array([t], np.int32)) for i, t in special.items()] + [(i, np.concatenate([*self.stream([spelled[i]])])) for i in long]
        for i, more in extra:
            owner, ids = np.append(owner, np.full(len(more), i)), np.append(ids, more)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _walk_back(self, last: np.ndarray, end: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each run of symbols, found from its last one, as (run, id) in order."""
        run = np.flatnonzero(left)
        end, left = end[run], left[run]
        found = []
        while len(run):
            token = last[end - 1]
            found.append((run, token))
            size = self._length[token]
            end, left = end - size, left - size
            going = left > 0
            run, end, left = run[going], end[going], left[going]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        return tuple(np.concatenate(x) for x in zip(*found[::-1], strict=True))

    def stream(self, parts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Ids of one word whose bytes arrive in parts, emitted once they can't change."""
        state, last = np.zeros(1, np.int64), np.zeros(0, np.int32)
        for whole in parts:
            for at in range(0, len(whole), self.part):
                symbols = np.frombuffer(whole, np.uint8)[at : at + self.part].astype(np.int64)
                more = np.empty(len(symbols), np.int32)
                state, _ = run_lanes(self.machine, symbols, np.array([len(symbols)]), state, more)
                last = np.append(last, more)
                ids = self._walk_back(last, *np.full((2, 1), len(last)))[1]
                end = np.cumsum(self._length[ids])
                if sure := np.searchsorted(end, len(last) - self.lookahead, side="right"):
                    yield ids[:sure]
                    last = last[end[sure - 1] :]
        yield self._walk_back(last, *np.full((2, 1), len(last)))[1]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        return "".join(self.decode_stream([ids]))

    def decode_stream(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text as ids arrive. A character cut between tokens is kept until its bytes are whole."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield machine.decode(b"".join(map(self._bytes.__getitem__, ids)))
        yield machine.decode(b"", final=True)
