"""Benchmark decontamination: which words of which documents are copied from benchmark items.

Each item is cut into windows of consecutive words. A window can only occur in a text that holds
all its words, so it is enough to look where its rarest word stands: the words of a window are
ordered by how often the documents use them and only the first one is joined. Its place in the
window gives the place where the window would have to lie, which must fit the text's length, and
there the words are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.columns import any_of, checkpointed, computed_once, lower_ascii, packed, split_words, unpacked

#: Everything in ASCII but letters and digits stands between words.
BETWEEN_WORDS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Windows are sent to every executor in blocks of about so many bytes; all blocks are joined.
BLOCK_BYTES = 64 << 20


def with_benchmark_hits(
    df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = 10, keep: list[str] | None = None
) -> DataFrame:
    """df with n_words, n_hit (words inside an occurrence of a window of benchmark's texts),
    item_ids (the items with such windows, as sorted strings), n_items and contaminated.

    An item with fewer words than a window, but not none, is one window. NULL and empty texts have
    no words, and as items they match nothing. Windows of an item without an id mark words but no
    item. Repeated rows get the same result each; repeated ids of items count once; columns of df
    named as a result are replaced; an empty table on either side gives no hits. keep names the
    columns of df to return (all by default).
    """
    # The digest tells apart rows of one key, and equal rows have equal hits.
    docs = packed(df, keep, text=df[text], key=F.struct(*(F.xxhash64(df[text], F.lit(seed)) for seed in (0, 1))))
    texts = computed_once(docs.select("key", "text"), words=split_words(lower_ascii(F.col("text")), BETWEEN_WORDS)).select("key", "words")
    windows = checkpointed(item_windows(texts, benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")), window))
    hits = _hits(texts, windows)
    # Repeated texts find each window as often as they are repeated; places are told once.
    places = F.array_sort(F.collect_set(F.struct("start", "size")))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    found = hits.groupBy("key").agg(places.alias("places"), items.alias("found_items")).select(F.col("key").alias("hit_key"), _covered(F.col("places")).alias("n_hit"), "found_items")
    none = F.array().cast("array<string>")
    joined = docs.withColumn("n_words", n_words(F.col("text"))).drop("text").join(found, F.col("key") == F.col("hit_key"), "left")
    result = joined.select(
        "row", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("found_items", none).alias("item_ids")
    ).withColumns({"n_items": F.size("item_ids").cast("long"), "contaminated": F.col("n_hit") > 0})
    return unpacked(result, "n_words", "n_hit", "item_ids", "n_items", "contaminated")


def n_words(text: Column) -> Column:
    """The number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(any_of(BETWEEN_WORDS, negated=True) + "+")), F.lit(0)).cast("long")


def item_windows(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The distinct windows of the items with their rarest word: (rare, at, size, window, items)."""
    words = computed_once(items, words=split_words(lower_ascii(F.col("text")), BETWEEN_WORDS)).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window"))
    cut = checkpointed(cut.groupBy("window").agg(F.collect_set("item").alias("items")))
    counts = _word_counts(texts, cut)
    ranked = cut.select("*", F.posexplode("window").alias("at", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("first")
    return ranked.groupBy("window").agg(rarest, F.first("items").alias("items")).select(
        F.col("first.word").alias("rare"), F.col("first.at").alias("at"), F.size("window").alias("size"), "window", "items"
    )


def _word_counts(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """How often the documents use each word of the windows."""
    wanted = checkpointed(windows.select(F.explode("window").alias("word")).distinct())
    every = texts.select(F.explode("words").alias("word"))
    return _in_blocks(wanted, F.octet_length("word"), lambda block: every.join(F.broadcast(block), "word")).groupBy("word").count()


def _hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur, as (key, start, size, items)."""
    placed = texts.select("key", "words", F.posexplode("words").alias("pos", "word"))

    def search(block: DataFrame) -> DataFrame:
        start = F.col("pos") - F.col("at")
        fits = (start >= 0) & (start + F.col("size") <= F.size("words"))
        equal = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("window")
        return placed.join(F.broadcast(block), (F.col("word") == F.col("rare")) & fits & equal).select("key", start.alias("start"), "size", "items")

    size = F.octet_length(F.array_join("window", " ")) + F.octet_length(F.array_join("items", " "))
    return _in_blocks(windows, size, search)


def _in_blocks(table: DataFrame, size: Column, join: callable) -> DataFrame:
    """The union of join over blocks of the table, each small enough to broadcast."""
    total = table.agg(F.sum(size + 64)).first()[0] or 0
    n = 1 + total // BLOCK_BYTES
    part = F.pmod(F.xxhash64(*table.columns), F.lit(n))
    return reduce(DataFrame.unionByName, (join(table.where(part == i) if n > 1 else table) for i in range(n)))


def _covered(places: Column) -> Column:
    """How many words lie in any of the places, which are sorted by their start."""
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct(
            (a["n"] + F.greatest(p["start"] + p["size"] - F.greatest(a["end"], p["start"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], p["start"] + p["size"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
