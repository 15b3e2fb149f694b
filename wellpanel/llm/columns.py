"""Column helpers of the operators that run on built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpanel.sources.tables import scratch_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: White space between words.
SPACES = " \t\n\v\f\r"


def any_of(characters: str, negated: bool = False) -> str:
    """A pattern for one of the ASCII characters, or for one character that is none of them."""
    return f"[{'^' * negated}{''.join(f'\\x{ord(c):02X}' for c in characters)}]"


def split_words(text: Column, between: str) -> Column:
    """The parts of text between the given ASCII characters; NULL has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(between))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, any_of(between) + "+"))


def lower_ascii(text: Column) -> Column:
    """text with A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """df with new columns that later expressions can use often without computing them again.

    The optimizer moves an expression to each place that uses it, except across a generator.
    """
    made = F.explode(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))).alias("_made")
    return df.select("*", made).select(*df.columns, "_made.*")


def packed(df: DataFrame, keep: list[str] | None = None, /, **columns: Column) -> DataFrame:
    """The rows of df (of its columns keep, if given) as one struct, row, beside new columns, so
    that no names can clash."""
    kept = df.columns if keep is None else keep
    return df.select(F.struct(*(df[c] for c in kept)).alias("row"), *(c.alias(n) for n, c in columns.items()))


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The columns of row, followed by the named ones, which replace columns of the same name."""
    new = {a.lower() for a in added}
    kept = [f.name for f in df.schema["row"].dataType.fields if f.name.lower() not in new]
    return df.select(*(F.col("row")[n].alias(n) for n in kept), *added)


def checkpointed(df: DataFrame) -> DataFrame:
    """df computed now and kept in the cluster's shared checkpoint folder; for narrow rows."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_bounded(df: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """df, marked for broadcast if its rows take at most so many bytes when written out. Counting
    them evaluates df, so it should be stored. Larger tables are joined by shuffling."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 64)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def joined_to_groups(rows: DataFrame, groups: DataFrame, on: str, size: str, total: int) -> DataFrame:
    """rows with the columns of their group, of which groups has one row each; size is the column
    with a group's number of rows, total the number of all rows.

    The few groups with over a thousandth of all rows are broadcast. Only rows of other groups are
    shuffled, so that no task gets many rows of one group.
    """
    large = F.col(size) > total / 1000
    hot = F.broadcast(groups.where(large))
    rest = rows.join(F.broadcast(groups.where(large).select(on)), on, "left_anti")
    return rows.join(hot, on).unionByName(rest.join(groups.where(~large), on))


def numbered(df: DataFrame, *order: Column | str) -> DataFrame:
    """df with place, the gapless number of each row in the given order, from 0.

    Every task sorts and counts one range of the order; the ranges' counts give their offsets.
    """
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the number of the partition above 33 bits that count its rows.
    parts = checkpointed(parts.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    sizes = parts.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = checkpointed(sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    placed = parts.join(broadcast_if_bounded(offsets), part == F.col("_part"))
    return placed.withColumn("place", F.col("_offset") + F.col("_id").bitwiseAND((1 << 33) - 1)).select(*df.columns, "place")
