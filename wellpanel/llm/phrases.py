"""Collocations: phrases whose words stand together more often than by chance, found with
Toivonen's method.

A sample of the texts proposes which words and phrases are frequent. One pass over all texts then
counts exactly the proposed phrases and their negative border, the phrases that are not proposed
though their parts are: a phrase can only be frequent if the phrases without its last and without
its first word are. If a phrase outside the proposal turns out frequent, the border has failed, and
another pass counts what becomes possible through it, until nothing new is frequent.

Proposals travel as Bloom filters. What passes one by accident is merely counted too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpanel.llm.columns import checkpointed, joined_to_groups
from wellpanel.llm.hash_filters import HashFilter, hash_filter
from wellpanel.llm.texts import groups

#: No phrase goes beyond one of these, or a line end.
ENDS = b".,;:!?\n\v\f\r"
_END = b"\xff"  # occurs in no UTF-8 text
_FOLD = bytes.maketrans(ENDS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _END * len(ENDS) + b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def collocations(
    df: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, min_count: int = 10, top: int = 2000, covered: int = 50, sample: float = 0.1
) -> DataFrame:
    """The top phrases of 2 to longest words of each language: lang, rank, phrase, a, l, r, n, score.

    a is how often the phrase occurs, at least min_count times, and n the number of all words. Of
    all cuts in two, the one with the lowest score counts, floor(1,000,000 * a * a / (l * r)),
    where l and r are how often its parts occur; ties go to the shorter first part. Phrases inside
    a longer one that occurs at least covered percent as often are left out. Equal scores are
    ranked by a, then by the phrase.

    Letters A-Z count as lower case, words stand between spaces or tabs, and phrases lie between
    line ends and the marks .,;:!? alone. A NULL language is und; NULL and empty texts have no
    words; repeated rows count each; other columns of df don't matter; an empty table gives no
    rows. sample is the share of rows that propose phrases. It changes the work, never the result.
    """
    texts = df.select(F.coalesce(df[lang].cast("string"), F.lit("und")).alias("lang"), df[text].alias("text"))
    counts = frequent_phrases(texts, longest, min_count, sample)
    phrases = counts.where("size > 0").select("lang", "size", F.split("phrase", " ").alias("words"), F.col("count").alias("a"))
    phrases = phrases.where("size > 1")
    totals = {r["lang"]: r["count"] for r in counts.where("size = 0").collect()}  # one for each language
    if not totals:
        return df.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")

    # The counts of both parts for every cut; parts of frequent phrases are frequent, so all are known.
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    n_words = sum(totals.values())
    for part, words in (("l", F.slice("words", F.lit(1), F.col("k"))), ("r", F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")))):
        known = counts.where("size > 0").select(F.struct("lang", "phrase").alias(f"{part}_part"), F.col("count").alias(part))
        cut = joined_to_groups(cut.withColumn(f"{part}_part", F.struct("lang", _phrase(words).alias("phrase"))), known, f"{part}_part", part, n_words)
    # Counts of up to 15 digits keep all products within the 38 digits of a decimal.
    score = F.expr("(CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) * 1000000BD) DIV (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    best = cut.groupBy("lang", _phrase(F.col("words")).alias("phrase")).agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), _inner_phrases))).alias("phrase")
    longer = phrases.where("size > 2").select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_phrases = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    ranked = _top(open_phrases.select("lang", "phrase", "a", "cut.*"), top)
    n = F.create_map(*(F.lit(v) for pair in totals.items() for v in pair))[F.col("lang")].cast("long")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", n.alias("n"), "score")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def _inner_phrases(size: Column) -> Column:
    """All phrases of so many words inside the column words."""
    return F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda i: F.array_join(F.slice("words", i, size), " "))


def _top(phrases: DataFrame, top: int) -> DataFrame:
    """The first phrases of each language, chosen first within parts of a language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(200))
    first = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def frequent_phrases(texts: DataFrame, longest: int, min_count: int, sample: float) -> DataFrame:
    """(lang, phrase, count, size, code, expected) of all phrases of 1 to longest words that occur
    at least min_count times in texts (lang, text), and of each language's words as size 0."""
    # What is twice as frequent as it has to be is likely seen often enough; the border finds the rest.
    proposed = _counted(texts.sample(sample, seed=1), longest - 1, [], max(2, int(2 * min_count * sample)))
    filters: list[Broadcast] = []
    found = None
    while True:
        codes = proposed.where(F.col("size").between(1, longest - 1)).select("code")
        filters.append(texts.sparkSession.sparkContext.broadcast(hash_filter(codes, codes.count())))
        counted = _counted(texts, longest, filters, min_count)
        found = proposed = counted if found is None else found.unionByName(counted)
        if not counted.where("NOT expected").limit(1).count():
            return found


def _counted(texts: DataFrame, longest: int, filters: list[Broadcast], min_count: int) -> DataFrame:
    """The frequent ones of the phrases that the last filter allows and none before it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [f.value for f in filters]
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                chosen = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for group in groups([t for t in chosen.to_pylist() if t]):
                    for phrases, counts in phrase_counts(group, lang, longest, known):
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), phrases, pa.array(counts)], names=["lang", "phrase", "count"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [p.encode().split() for p in batch.column(1).to_pylist()]
            codes = np.array([phrase_code(w, lang) for w, lang in zip(words, batch.column(0).to_pylist(), strict=True)], np.uint64)
            sizes = np.array([*map(len, words)], np.int32)
            expected = filters[-1].value.holds(codes) | (sizes == 0) | (sizes == longest) if filters else np.ones(len(codes), bool)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (sizes, codes.view(np.int64), expected))], names=["lang", "phrase", "count", "size", "code", "expected"])

    # Groups of texts are large, so few phrases recur within a task: they are shuffled as they are.
    counts = texts.mapInArrow(count, "lang string, phrase string, count long").repartition("lang", "phrase")
    frequent = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= min_count) | (F.col("phrase") == ""))
    return checkpointed(frequent.mapInArrow(describe, "lang string, phrase string, count long, size int, code long, expected boolean"))


def phrase_code(words: list[bytes], lang: str) -> int:
    """A hash of a phrase that phrase_counts finds for all places of a text at once."""
    seed, code = xxhash.xxh32_intdigest(lang.encode()), 0
    for word in words:
        code = (code * int(_MIX) + xxhash.xxh64_intdigest(word, seed)) % (1 << 64)
    return code


def phrase_counts(texts: list[str], lang: str, longest: int, filters: list[HashFilter]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases and how often the texts have them, for one size of phrases after the other.

    A phrase is allowed by a filter that holds the codes of its longest two parts. Those that a
    filter before the last one allowed have been counted. Without a filter, all are allowed. The first
    pass also counts the words, each alone and all as the empty phrase.
    """
    index = {_END: 0}
    number = index.setdefault
    joined = _END.join(t.encode() for t in texts).translate(_FOLD)
    ids = np.array([number(w, len(index)) for w in joined.replace(_END, b" \xff ").split()], np.int64)
    if len(index) == 1:
        return
    names = pa.array([b"", *list(index)[1:]], pa.binary()).cast(pa.string())
    seed = xxhash.xxh32_intdigest(lang.encode())
    word_codes = np.array([xxhash.xxh64_intdigest(w, seed) for w in index], np.uint64)
    holds = [f.holds(word_codes) for f in filters] or [np.ones(len(index), bool)]
    if len(filters) < 2:
        counts = np.bincount(ids, minlength=len(index))
        yield pa.array([""]), counts[1:].sum(keepdims=True)
        yield names[1:], counts[1:]

    word = ids > 0
    codes, inside, allowed = word_codes[ids], word, [h[ids] & word for h in holds]
    for size in range(2, longest + 1):
        # At each place, the phrase of this size that begins there.
        inside = inside[:-1] & word[size - 1 :]
        codes = codes[:-1] * _MIX + word_codes[ids[size - 1 :]]
        possible = [a[:-1] & a[1:] for a in allowed]
        at = np.flatnonzero(possible[-1] & ~np.logical_or.reduce([np.zeros(len(codes), bool), *possible[:-1]]) & inside)
        allowed = [f.holds(codes) & inside for f in filters] or [inside]
        if not len(at):
            continue
        same = ids[at]
        for i in range(1, size):
            if int(same.max()) * len(index) >= 1 << 62:
                same = np.unique(same, return_inverse=True)[1]
            same = same * len(index) + ids[at + i]
        _, first, counts = np.unique(same, return_index=True, return_counts=True)
        first = at[first]
        yield pc.binary_join_element_wise(*(names.take(pa.array(ids[first + i])) for i in range(size)), " "), counts
