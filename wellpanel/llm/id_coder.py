"""A range coder for sequences of token ids.

Ids are coded in blocks that can be read alone. Three orders predict an id: the id that last followed
the two ids before it in the block, the id that last followed the one before it, and how often the
block holds each id that these two miss. A block begins with these counts, which set how much of the
code space an id or a right prediction takes (asymmetric numeral systems), and has checksums. It is
cut into lanes, which learn together; the lanes of many blocks are coded side by side in numpy.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

#: Ids in a block at most, a power of two. A large block has room for its counts; a small one can be read sooner.
BLOCK, LARGE_BLOCK = 1 << 12, 1 << 16
#: Ids in a lane.
LANE = 512
#: Number of ids, their checksum, number of counts, bytes these take, their bits in the code.
_HEAD = struct.Struct("<5I")
_WORD, _LOWEST = np.uint64(32), np.uint64(1 << 31)


class CorruptBlock(ValueError):
    """A block that doesn't match its checksums."""


class _Followers:
    """The ids that last followed the last one and two ids, for the lanes of many blocks."""

    def __init__(self, block: np.ndarray, size: int):
        """block: the number of each lane's block; size: places for each block, a power of two."""
        self.base, self.mask = block * size, size - 1
        self.after = np.full((2, (block[-1] + 1) * size if len(block) else 0), -1, np.int32)
        self.one = self.two = np.zeros(len(block), np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        mixed = self.one * 0x9E3779B1
        self.at = self.base + (mixed >> 12 & self.mask), self.base + ((mixed ^ self.two * 0xC2B2AE35) >> 11 & self.mask)
        return self.after[0].take(self.at[0]), self.after[1].take(self.at[1])

    def learn(self, ids: np.ndarray) -> None:
        self.after[0][self.at[0]] = self.after[1][self.at[1]] = ids
        self.two, self.one = self.one, ids


def encode(ids: np.ndarray, vocabulary: int, block: int = BLOCK) -> list[bytes]:
    """The blocks of a sequence of ids from 0 up to vocabulary."""
    if not len(ids):
        return []
    lanes = -(-len(ids) // LANE)
    table = np.full(lanes * LANE, ids[-1], np.int64)  # the last lane is filled up with its last id
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, LANE).T)
    of = np.arange(lanes) // (block // LANE)
    followers, symbols = _Followers(of, block), np.empty_like(table)
    for t, now in enumerate(table):
        one, two = followers.predict()
        symbols[t] = np.where(now == two, vocabulary + 1, np.where(now == one, vocabulary, now))
        followers.learn(now)

    bits, heads = block.bit_length() - 1, []
    size, start = np.empty(table.shape, np.uint64), np.empty(table.shape, np.uint64)
    for b in range(of[-1] + 1):
        part = slice(b * (block // LANE), (b + 1) * (block // LANE))
        counts = np.bincount(symbols[:, part].ravel(), minlength=vocabulary + 2)
        used = np.flatnonzero(counts)
        heads.append((len(used), _packed(used, counts[used])))
        share = np.zeros(len(counts), np.uint64)
        share[used] = _shares(counts[used], bits)
        size[:, part], start[:, part] = share[symbols[:, part]], (np.cumsum(share) - share)[symbols[:, part]]

    state, words, full = np.full(lanes, _LOWEST), np.empty(table.shape, "<u4"), np.empty(table.shape, bool)
    for t in range(LANE - 1, -1, -1):  # what is coded last is read first
        full[t] = state >= size[t] << np.uint64(63 - bits)
        words[t] = state  # the lower half
        state = np.where(full[t], state >> _WORD, state)
        whole = state // size[t]
        state = (whole << np.uint64(bits)) + (state - whole * size[t]) + start[t]
    return [_block(ids[b * block : (b + 1) * block], head, bits, state[of == b], words[:, of == b].T, full[:, of == b].T) for b, head in enumerate(heads)]


def _block(ids: np.ndarray, head: tuple[int, bytes], bits: int, state: np.ndarray, words: np.ndarray, full: np.ndarray) -> bytes:
    body = head[1] + state.astype("<u8").tobytes() + full.sum(axis=1).astype("<u2").tobytes() + words[full].tobytes()
    body = _HEAD.pack(len(ids), _checksum(ids), head[0], len(head[1]), bits) + body
    return zlib.crc32(body).to_bytes(4, "little") + body


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _shares(counts: np.ndarray, bits: int) -> np.ndarray:
    """Parts of a code space of so many bits, one at least for each count."""
    shares = (counts << bits) // counts.sum()
    shares[np.argmax(counts)] += (1 << bits) - shares.sum()
    return shares


def _packed(used: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising numbers and their counts; bytes of the same weight lie together."""
    return pa.compress(np.stack([np.diff(used, prepend=0), counts]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    gaps, counts = planes.reshape(4, -1).T.copy().view("<u4").reshape(2, n).astype(np.int64)
    return np.cumsum(gaps), counts


def decode(blocks: list[bytes], vocabulary: int) -> np.ndarray:
    """The ids of blocks of one size in a row; raises CorruptBlock where a checksum fails."""
    if not blocks:
        return np.zeros(0, np.int64)
    sizes, sums, slots, states, lengths, words = [], [], [], [], [], []
    for i, block in enumerate(blocks):
        body = memoryview(block)[4:]
        if zlib.crc32(body).to_bytes(4, "little") != block[:4]:
            raise CorruptBlock(f"block {i} doesn't match its checksum")
        n, ids_sum, n_counts, at, bits = _HEAD.unpack_from(body)
        body = body[_HEAD.size :]
        used, counts = _unpacked(body[:at], n_counts)
        shares, lanes = _shares(counts, bits), -(-n // LANE)
        # For each value of the code: its symbol, the symbol's share less one, and the place in that.
        place = np.arange(1 << bits) - np.repeat(np.cumsum(shares) - shares, shares)
        slots.append(np.repeat(used << 32 | shares - 1 << 16, shares) | place)
        states.append(np.frombuffer(body, "<u8", lanes, at))
        lengths.append(np.frombuffer(body, "<u2", lanes, at + 8 * lanes))
        words.append(np.frombuffer(body, "<u4", offset=at + 10 * lanes))
        sizes.append(n)
        sums.append(ids_sum)
    of = np.repeat(np.arange(len(blocks)), [len(s) for s in states])
    followers, table = _Followers(of, 1 << bits), np.empty((LANE, len(of)), np.int64)
    slots, state, length = np.concatenate(slots), np.concatenate(states), np.concatenate(lengths).astype(np.int64)
    words, at, base = np.append(np.concatenate(words), np.uint32(0)).astype(np.uint64), np.cumsum(length) - length, of << bits
    low, part = np.uint64((1 << bits) - 1), np.int64((1 << 16) - 1)
    for t in range(LANE):
        one, two = followers.predict()
        slot = slots.take(base + (state & low).astype(np.int64))
        symbol = slot >> 32
        state = ((slot >> 16 & part) + 1).astype(np.uint64) * (state >> np.uint64(bits)) + (slot & part).astype(np.uint64)
        short = state < _LOWEST
        state = np.where(short, state << _WORD | words.take(at), state)
        at += short
        table[t] = np.where(symbol < vocabulary, symbol, np.where(symbol == vocabulary, one, two))
        followers.learn(table[t])
    found, ends = table.T, np.cumsum([len(s) for s in states])
    found = [found[end - len(s) : end].ravel()[:n] for end, s, n in zip(ends.tolist(), states, sizes, strict=True)]
    for i, (ids, expected) in enumerate(zip(found, sums, strict=True)):
        if _checksum(ids) != expected:
            raise CorruptBlock(f"block {i} doesn't match its checksum")
    return np.concatenate(found)
