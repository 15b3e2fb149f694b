"""How often each word of a text follows the same one and two words in the training texts.

Texts are kept in blocks, with every distinct word written out once. A block asks for its distinct words and for the hashes of its distinct
pairs and triples of words, and says how often its own training texts hold them. The questions are
dealt out by hash, added up, and answered to every block that asked. What is counted grows with the
texts; no word or passage is so frequent that it weighs on one task, as a block names it only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.texts import groups

#: One task adds up the passages of about so many words.
WORDS_PER_BUCKET = 4_000_000
#: A block holds texts of about so many characters, which bounds a worker's memory.
BLOCK_CHARS = 2_500_000
#: What a context's counts are weighed against: so many words that follow the shorter context.
PAIR_PRIOR, TRIPLE_PRIOR = 5000.0, 5.0
#: Words are told apart by 64 bits beside their bucket; pairs and triples by 32, so that a new one is
#: taken for another about once in a thousand times, however many there are.
PRINTS = np.uint64, np.uint32
#: A bucket is added up in so many ranges, a power of two.
_RANGES = 16


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and its end, which is an empty word."""
    return [*(text or "").encode().lower().split(), b""]


class Block:
    """The words of consecutive texts, as places in the list of distinct ones."""

    COLUMNS = ("training", "lengths", "words", "distinct")

    def __init__(self, training: np.ndarray, lengths: np.ndarray, words: np.ndarray, distinct: list[bytes]):
        """training: whether to learn from each text; lengths: their numbers of words."""
        self.training, self.lengths, self.words, self.distinct = training, lengths, words, distinct

    @classmethod
    def of(cls, texts: list[str | None], training: list[bool]) -> Block:
        split = [words_of(t) for t in texts]
        coded = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
        return cls(np.array(training, bool), np.array([len(w) for w in split], np.int64), coded.indices.to_numpy(), coded.dictionary.to_pylist())

    def columns(self) -> list[bytes]:
        """The block in compressed form; no word holds a space."""
        numbers = self.training.astype(np.uint8), self.lengths, self.words.astype(np.uint32)
        return [*map(_squeezed, numbers), _squeezed(np.frombuffer(b" ".join([*self.distinct, b""]), np.uint8))]

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """The blocks whose columns are in the batches."""
        for batch in batches:
            for i in range(batch.num_rows):
                yield cls.at(batch, i)

    @classmethod
    def at(cls, batch: pa.RecordBatch, i: int) -> Block:
        types = np.uint8, np.int64, np.uint32, np.uint8
        training, lengths, words, distinct = (_restored(batch.column(c)[i].as_py(), t) for c, t in zip(cls.COLUMNS, types, strict=True))
        return cls(training.astype(bool), lengths, words.astype(np.int32), distinct.tobytes().split(b" ")[:-1])

    def learned_from(self) -> np.ndarray:
        """For each word, whether its text is a training text."""
        return np.repeat(self.training, self.lengths)


class Passages:
    """The words of a block and their passages."""

    def __init__(self, block: Block):
        self.block, self.lengths, self.words, self.distinct = block, block.lengths, block.words, block.distinct
        self.starts = np.cumsum(self.lengths) - self.lengths
        hashes = pd.util.hash_array(np.array(self.distinct, object), categorize=False)
        end, one = hashes[self.distinct.index(b"")], hashes[self.words]
        before = np.concatenate([[end], one[:-1]])
        earlier = np.concatenate([[end], before[:-1]])
        earlier[self.starts] = end
        pairs = _mixed(before, one)
        del one
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.passages, self.at = np.unique(np.concatenate([pairs, _mixed(earlier, pairs)]), return_inverse=True)

    def questions(self, buckets: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """For each kind and bucket, what is asked for and how often the training texts hold it."""
        own = self.block.learned_from().astype(np.float64)
        words = np.bincount(self.words, own, len(self.distinct))[self.order]
        passages = np.bincount(self.at, np.concatenate([own, own]), len(self.passages))
        for kind, (hashes, counts) in enumerate(((self.hashes, words), (self.passages, passages))):
            bits = buckets.bit_length() - 1  # the first ones name the bucket, those after them are sent
            cuts = np.append(np.searchsorted(hashes, np.arange(buckets, dtype=np.uint64) << np.uint64(64 - bits)) if bits else 0, len(hashes))
            prints = (hashes << np.uint64(bits) >> np.uint64(64 - 8 * np.dtype(PRINTS[kind]).itemsize)).astype(PRINTS[kind])
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                part = slice(cuts[b], cuts[b + 1])
                yield kind, b, _squeezed(np.diff(prints[part], prepend=PRINTS[kind](0))), _squeezed(counts[part].astype(np.uint32))

    def answers(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How often all training texts hold each distinct word, and each pair and then each triple."""
        counts = np.concatenate([_restored(f, np.int64) for f in found])
        known = np.empty(len(self.distinct), np.int64)
        known[self.order] = counts[: len(known)]
        return known, counts[len(known) :][self.at]

    def log10(self, alone: np.ndarray, known: np.ndarray, followed: np.ndarray, texts: int) -> np.ndarray:
        """The log10 probability of each word, given that without the words before it, how often
        words and passages are known, and the number of training texts."""
        pairs, triples = followed.reshape(2, -1)
        likely = 10.0**alone
        for n, context, prior in ((pairs, known[self.words], PAIR_PRIOR), (triples, pairs, TRIPLE_PRIOR)):
            context = np.concatenate([[0], context[:-1]])
            context[self.starts] = texts
            likely = (n + prior * likely) / (np.maximum(context, n) + prior)
        return np.log10(likely)


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """For each of several rising lists of keys: what the keys are counted in all lists together.

    One range of keys is added up after the other, which takes far less memory than all at once.
    """
    bits = 8 * keys[0].itemsize
    borders = (np.arange(1, _RANGES, dtype=np.uint64) << np.uint64(bits - _RANGES.bit_length() + 1)).astype(keys[0].dtype)
    cuts = [[0, *np.searchsorted(k, borders).tolist(), len(k)] for k in keys]
    totals = [np.empty(len(k), np.int64) for k in keys]
    for r in range(_RANGES):
        parts = [slice(c[r], c[r + 1]) for c in cuts]
        at = np.unique(np.concatenate([k[p] for k, p in zip(keys, parts, strict=True)]), return_inverse=True)[1]
        total, done = np.bincount(at, np.concatenate([c[p] for c, p in zip(counts, parts, strict=True)])).astype(np.int64), 0
        for found, part in zip(totals, parts, strict=True):
            size = part.stop - part.start
            found[part] = total[at[done : done + size]]
            done += size
    return totals


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + (a >> np.uint64(31)))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _squeezed(values: np.ndarray) -> bytes:
    """The compressed bytes of numbers that are mostly small, after their number."""
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restored(data: bytes, dtype: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = pa.decompress(data[8:], decompressed_size=size * width, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, size).T.copy().view(dtype).ravel()


def rows_of(items: bytes) -> pa.Array:
    return pa.ipc.open_stream(items).read_next_batch().column("row")


def in_blocks(rows: DataFrame) -> DataFrame:
    """The rows, which have a text, in batches of consecutive ones: (items, block and its words)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, training, done = batch.select(["row"]), batch.column("training").to_pylist(), 0
            for group in groups([t or "" for t in batch.column("text").to_pylist()], BLOCK_CHARS):
                sink, end = pa.BufferOutputStream(), done + len(group)
                with pa.ipc.new_stream(sink, kept.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(kept.slice(done, len(group)))
                made = [sink.getvalue().to_pybytes(), *Block.of(group, training[done:end]).columns()]
                yield pa.RecordBatch.from_arrays([pa.array([m], pa.binary()) for m in made], names)
                done = end

    names = ["items", *Block.COLUMNS]
    return rows.mapInArrow(gather, ", ".join(f"{n} binary" for n in names)).withColumn("block", F.monotonically_increasing_id())


def with_known(blocks: DataFrame, n: int) -> DataFrame:
    """Stored blocks with known, the answers to their questions; their training texts have n words."""
    buckets = 1 << (n // WORDS_PER_BUCKET).bit_length()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("block").to_pylist()):
                asked = Passages(Block.at(batch, i)).questions(buckets)
                columns = zip(*((block, *question) for question in asked), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def answer(asked: pa.Table) -> pa.Table:
        kind = asked.column("kind")[0].as_py()
        counts = [_restored(c, np.uint32) for c in asked.column("counts").to_pylist()]
        prints = [np.cumsum(_restored(p, PRINTS[kind]), dtype=PRINTS[kind]) for p in asked.column("prints").to_pylist()]
        found = [_squeezed(total) for total in _added_up(prints, counts)]
        return asked.select(["block", "kind", "bucket"]).append_column("known", pa.array(found, pa.binary()))

    names, types = ["block", "kind", "bucket", "prints", "counts"], [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    questions = blocks.select("block", *Block.COLUMNS).mapInArrow(ask, "block long, kind int, bucket int, prints binary, counts binary")
    answers = questions.groupBy("kind", "bucket").applyInArrow(answer, "block long, kind int, bucket int, known binary")
    answers = answers.groupBy(F.col("block").alias("of")).agg(F.sort_array(F.collect_list(F.struct("kind", "bucket", "known"))).alias("found"))
    return blocks.join(answers, F.col("block") == F.col("of")).select("items", *Block.COLUMNS, F.col("found.known").alias("known"))
