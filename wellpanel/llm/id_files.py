"""Token ids of documents in compressed files, in order of the documents' keys.

A file set is a folder of Parquet files that Spark writes and commits. Each row is a run of whole
documents: their keys, how many ids each has, and the ids as independent blocks (id_coder). Any
part of it can be read alone, and a task that is lost is simply run again.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellpanel.llm.columns import broadcast_if_bounded, checkpointed
from wellpanel.llm.id_coder import LARGE_BLOCK, decode, encode
from wellpanel.llm.texts import broadcast_file, groups

#: A run of documents ends after about so many characters; a longer text is a run of its own.
RUN_CHARS = 8_000_000
#: Words whose ids a worker keeps, and words it encodes at once.
_KNOWN_WORDS, _WORDS_AT_ONCE = 1_000_000, 10_000
_FILES = "part int, run int, vocabulary int, keys array<long>, sizes array<long>, n_ids long, blocks array<binary>"


def write_ids(df: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode all texts with a word-level tokenizers file and write their ids, each followed by
    end_id, as a new file set in ascending order of the keys.

    NULL and empty texts have the end id alone. Rows with a NULL key come first and equal keys lie
    next to each other, by the hash of their texts; other columns are not written; an empty table
    gives a file set without documents. Fails if path exists.
    """
    vocabulary, digest = broadcast_file(df.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number = word_encoder(digest, vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            keys, done = batch.column(0), 0
            for texts in groups([t or "" for t in batch.column(1).to_pylist()], RUN_CHARS):
                ids, sizes = words.encode(texts, end_id)
                row = [part, number, words.size, keys.slice(done, len(texts)).to_pylist(), sizes, len(ids), encode(ids, words.size, LARGE_BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW, strict=True)], [f"c{i}" for i in range(len(row))])
                number, done = number + 1, done + len(texts)

    rows = df.select(df[key].cast("long").alias("key"), df[text].alias("text"))
    rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text")).mapInArrow(run, _FILES).write.parquet(path)


_ARROW = [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.binary())]


def read_ids(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """The documents of a file set: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers) and, unless left out, ids.

    Fails if a block doesn't match its checksum.
    """
    files = spark.read.schema(_FILES).parquet(path)
    # The offsets come from the counts alone: first of the parts, then of the runs in each.
    runs = files.select("part", "run", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = runs.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("part_start"))
    offsets = runs.select("part", "run", before(Window.partitionBy("part").orderBy("run")).alias("run_start")).join(parts, "part")
    offsets = broadcast_if_bounded(checkpointed(offsets.select("part", "run", (F.col("part_start") + F.col("run_start")).alias("start"))))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, sizes = decode(row["blocks"], row["vocabulary"]).astype("<u4"), np.array(row["sizes"], np.int64)
                end = np.cumsum(sizes)
                each = [found[a:b] for a, b in zip((end - sizes).tolist(), end.tolist(), strict=True)]
                columns = [pa.array(row["keys"], pa.int64()), pa.array(row["start"] + end - sizes), pa.array(sizes), pa.array([zlib.crc32(e.tobytes()) for e in each], pa.int64())]
                if ids:
                    columns.append(pa.array([e.astype(np.int32) for e in each], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    return files.join(offsets, ["part", "run"]).select("vocabulary", "keys", "sizes", "blocks", "start").mapInArrow(run, schema)


@functools.lru_cache(maxsize=1)
def word_encoder(digest: str, vocabulary: Broadcast) -> WordEncoder:
    """One for each worker process: later tasks find its words encoded."""
    return WordEncoder(vocabulary.value)


class WordEncoder:
    """The tokenizers library for vocabularies that drop white space: as no token crosses it, each
    distinct word is encoded once."""

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._size = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, with end_id after each text, and each text's number."""
        if len(self._words) > _KNOWN_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))  # an empty word has no ids
        coded = split.flatten().dictionary_encode()
        number = pc.index_in(coded.dictionary, value_set=self._words)
        new = coded.dictionary.filter(number.is_null())
        number = number.fill_null(-1).to_numpy().astype(np.int64)
        number[number < 0] = len(self._words) + np.arange(len(new))
        self._learn(new)
        n_words = np.diff(split.offsets.to_numpy())
        words = np.full(len(coded) + len(texts), -1)  # the word -1 is the end
        words[np.arange(len(coded)) + np.repeat(np.arange(len(texts)), n_words)] = number[coded.indices.to_numpy()]
        size, ids = np.append(self._size, 1), np.append(self._ids, np.int32(end_id))
        start, span = np.cumsum(size) - size, size[words]
        end = np.cumsum(span)
        found = ids[np.repeat(start[words] - end + span, span) + np.arange(end[-1] if len(end) else 0)]
        return found.astype(np.int64), np.diff(end[np.cumsum(n_words + 1) - 1], prepend=0)

    def _learn(self, new: pa.Array) -> None:
        """Encode words and keep their ids; each id begins inside its word."""
        sizes, pieces = [self._size], [self._ids]
        for at in range(0, len(new), _WORDS_AT_ONCE):  # the library's results take far more memory than their ids
            part = new[at : at + _WORDS_AT_ONCE]
            encoded = self.tokenizer.encode(" ".join(part.to_pylist()), add_special_tokens=False)
            ends = np.cumsum(pc.utf8_length(part).to_numpy() + 1)
            word = np.searchsorted(ends, np.array([start for start, _ in encoded.offsets], np.int64), side="right")
            sizes.append(np.bincount(word, minlength=len(part)))
            pieces.append(np.array(encoded.ids, np.int32))
        self._words = pa.concat_arrays([self._words, new])
        self._size, self._ids = np.concatenate(sizes), np.concatenate(pieces)
