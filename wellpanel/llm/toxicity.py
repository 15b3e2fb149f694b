"""Toxicity scores of whole texts from a recurrent network over overlapping windows of words."""

from __future__ import annotations


import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.texts import with_text_columns
from wellpanel.llm.window_network import WindowNetwork, word_windows

#: Rejected from this score on.
THRESHOLD = 0.7
_BATCH = 512
_LEAST_BATCHES = 50
#: Texts of about so many characters are scored at once; their windows take 60 times the memory.
_GROUP_CHARS = 1_000_000


def toxicity_sample(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", rows: int = 600, max_chars: int = 20_000) -> tuple[list[str], np.ndarray]:
    """At most rows texts of either label, of up to max_chars characters, to train on.

    They are those with the smallest hashes of their keys, so a sample is the same each time.
    """
    labelled = labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).alias("label")).distinct()
    short = df.where(F.length(text) <= max_chars).select(key, F.col(text).alias("text"))
    found = []
    for value in (0, 1):
        wanted = labelled.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(rows)
        found += [(r.text, value) for r in short.join(F.broadcast(wanted), key).orderBy(F.xxhash64(key)).limit(rows).collect()]
    return [t for t, _ in found], np.array([v for _, v in found], np.int64)


class ToxicityModel:
    """The network, and the line that turns a text's highest window into a probability."""

    def __init__(self, texts: list[str], labels: np.ndarray, seed: int = 0, rounds: int = 3):
        self.network, self.line = WindowNetwork(seed), (1.0, 0.0)
        if len(set(labels.tolist())) < 2:  # nothing to tell apart: all texts get the labels' mean
            self.line = (0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))))
            return
        rng = np.random.default_rng(seed)
        words, index, sizes = _indexed(texts)
        text, start, size = word_windows(sizes)
        # Every fourth text of a label is kept from the network, to set the line by texts it hasn't seen.
        own = np.ones(len(texts), bool)
        for value in (0, 1):
            own[np.flatnonzero(labels == value)[::4]] = False
        label, trained = labels[text], own[text]
        for _ in range(rounds):
            chosen = np.flatnonzero(trained)
            # Both labels weigh the same.
            weight = np.where(label, 1 / max(label[chosen].sum(), 1), 1 / max((1 - label[chosen]).sum(), 1))
            # Small samples are gone through again until the network has seen enough batches.
            order = np.concatenate([rng.permutation(chosen) for _ in range(-(-_LEAST_BATCHES * _BATCH // len(chosen)))])
            self.network.fit(words, index, ((start[b], size[b], label[b], weight[b]) for b in (order[i : i + _BATCH] for i in range(0, len(order), _BATCH))))
            logits = self.network.logits(words, index, start, size)
            # Most windows of a toxic text are harmless. Only its worst ones are learned from next.
            trained = own[text] & ((label == 0) | (logits >= _highest(logits, text, len(texts))[text] - 1))
        self.line = _logistic_line(_highest(logits, text, len(texts))[~own], labels[~own])

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic, which is 0 without words."""
        words, index, sizes = _indexed(texts)
        text, start, size = word_windows(sizes)
        slope, offset = self.line
        return (sizes > 0) / (1 + np.exp(-np.clip(slope * _highest(self.network.logits(words, index, start, size), text, len(texts)) + offset, -500, 500), dtype=np.float64))


def _indexed(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words, the number of each word of all texts, and the words of each text."""
    index: dict[bytes, int] = {}
    number = index.setdefault
    found, sizes = [], []
    for text in texts:
        words = text.encode().lower().split()
        found += [number(w, len(index)) for w in words]
        sizes.append(len(words))
    return list(index), np.array(found, np.int64), np.array(sizes, np.int64)


def _highest(logits: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(texts))) if texts else np.zeros(0)


def _logistic_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a little shrinkage so that they stay finite."""
    x, line = np.stack([x, np.ones(len(x))]).astype(np.float64), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        line -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.02 * np.eye(2), x @ (p - y) + 0.02 * line)
    return tuple(line.tolist())


def train_toxicity(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", **sample: int) -> ToxicityModel:
    """A model trained on the driver from a bounded sample of the labelled rows of df."""
    return ToxicityModel(*toxicity_sample(df, labels, text, key, **sample))


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """df with score, the probability that a text is toxic, and predicted, 1 from 0.7 on.

    All overlapping windows of the whole text are scored and the highest counts. NULL and empty
    texts score 0. Repeated rows get equal scores; columns of df named as a result
    are replaced; an empty table gives an empty table. keep names the columns of df to return.
    """
    sent: Broadcast = df.sparkSession.sparkContext.broadcast(model)  # four megabytes, whatever the data

    def compute():
        def rows(texts: list[str]):
            return ((s, int(s >= THRESHOLD)) for s in sent.value(texts).tolist())

        return rows

    return with_text_columns(df, text, {"score": "double", "predicted": "int"}, compute, keep, _GROUP_CHARS)


def held_out(key: Column | str, folds: int, fold: int) -> Column:
    """Whether a row is in the part that is kept from training: by the crc32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
