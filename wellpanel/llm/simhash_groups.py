"""Near-duplicate documents by SimHash fingerprints, searched with multi-index hashing.

Two fingerprints of 64 bits that differ in two bits at most differ in one bit at most in one of
their halves. Each half has a table of its values. A fingerprint is looked up in both tables by
its own value and by the values one bit away, and every match is verified over all 64 bits.

Large groups of near copies crowd a few entries of the tables, where verifying all pairs would
take the square of their number. Fingerprints in such entries are linked through the values one
bit away from the whole fingerprint instead: two of them share such a value exactly if they
differ in two bits at most, and at most 65 fingerprints can share one.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.columns import broadcast_if_bounded, checkpointed, packed, unpacked
from wellpanel.llm.components import connected_components
from wellpanel.llm.texts import with_text_columns
from wellpanel.sources.tables import stored

SEED = 42
MAX_BITS = 2
HALVES = (0, 32)


def with_simhash_groups(df: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """df with fingerprint (16 hex digits), component_id and group.

    Documents belong together if a chain of fingerprints leads from one to the other in which
    neighbours differ in two bits at most. component_id is the smallest key in the group; group
    is the group's smallest fingerprint, which tells groups apart even where keys are NULL or
    repeated. A text with fewer words than a shingle is one shingle; NULL texts and texts without
    words have fingerprint zero, which links like any other. Columns of df named as a result are
    replaced; an empty table gives an empty table. keep names the columns of df to return.
    """
    rows = packed(df, keep, key=df[key], text=df[text])
    compute = lambda: lambda texts: ((fingerprint(t, shingle),) for t in texts)
    marked = stored(with_text_columns(rows, "text", {"bits": "long"}, compute, keep=["row", "key"]))
    prints = checkpointed(marked.groupBy("bits").agg(F.min("key").alias("least")))
    groups = connected_components(near_pairs(prints.select("bits")))
    # Only linked fingerprints have a row in groups; any other is a group of its own.
    named = prints.join(groups, F.col("bits") == F.col("node"), "left").select("bits", "least", F.coalesce("component", "bits").alias("group_bits"))
    named = checkpointed(named)
    least = named.groupBy("group_bits").agg(F.min("least").alias("component_id"))
    named = named.join(least, "group_bits").select(F.col("bits").alias("of"), "component_id", _hex("group_bits").alias("group"))
    joined = marked.join(named, F.col("bits") == F.col("of")).withColumn("fingerprint", _hex("bits"))
    return unpacked(joined, "fingerprint", "component_id", "group")


def _hex(bits: str) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's shingles as a signed 64-bit integer: a bit is set if it is set in
    over half of the shingles' XXH64 hashes. Letters A-Z count as lower case."""
    words = text.encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def near_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints, the column bits of prints, that connect all
    which differ in two bits at most."""
    entries = prints.select("bits", F.explode(F.concat(*(_entries(F.col("bits"), low) for low in HALVES))).alias("entry"))
    entries = entries.select("bits", "entry.*")
    found = entries.groupBy("low", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if("own").alias("own"), F.min("bits").alias("a"), F.max("bits").alias("b"))
    found = checkpointed(found.where("own > 0 AND n > 1"))
    pairs = found.where("n = 2").select("a", "b")
    crowded = broadcast_if_bounded(found.where("n > 2").select("low", "value"))
    near = entries.join(crowded, ["low", "value"]).select("bits").distinct()
    around = near.select("bits", F.explode(_around(F.col("bits"))).alias("value"))
    # The smallest fingerprint near a value stands for all of them.
    hubs = around.groupBy("value").agg(F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    linked = hubs.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b")
    verified = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return pairs.unionByName(linked).where(verified).distinct()


def _entries(bits: Column, low: int) -> Column:
    """The table entries of one half: its own value, and those with one of its set bits cleared.
    Of two values one bit apart, one is found by clearing a bit of the other."""
    half = F.shiftrightunsigned(bits, low).bitwiseAND(0xFFFFFFFF)
    entry = lambda value, own: F.struct(F.lit(low).alias("low"), value.alias("value"), F.lit(own).alias("own"))
    set_bits = F.filter(F.array(*(F.lit(1 << i) for i in range(32))).cast("array<bigint>"), lambda b: half.bitwiseAND(b) != 0)
    return F.concat(F.array(entry(half, True)), F.transform(set_bits, lambda b: entry(half.bitwiseXOR(b), False)))


def _around(bits: Column) -> Column:
    """A fingerprint and the 64 values one bit away."""
    signed = [(1 << i) - (1 << 64) * (i == 63) for i in range(64)]
    return F.transform(F.array(*map(F.lit, [0, *signed])).cast("array<bigint>"), lambda b: bits.bitwiseXOR(b))
