"""Shared plumbing: columns computed from whole texts in Arrow batches, and broadcast files."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are worked on in groups of about so many characters, which bounds a worker's memory.
GROUP_CHARS = 4_000_000


def groups(texts: list[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about so many characters together; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: dict[str, str],
    compute: Callable[[], Callable[[list[str]], Iterable[tuple]]],
    keep: list[str] | None = None,
    chars: int = GROUP_CHARS,
) -> DataFrame:
    """df with new columns, computed on the executors from its text column (NULL counts as empty).

    fields maps new names to Spark types; a column of df with such a name is replaced. compute is
    called once per task and returns a function from a group of texts, of about chars characters
    together, to one tuple for each. keep names the columns of df to return (all by default). Only
    the texts travel to Python, and only the new columns back.
    """
    new = {name.lower() for name in fields}
    kept = [df[c] for c in df.columns if c.lower() not in new and (keep is None or c in keep)]
    schema = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in fields.items()])
    types = [_arrow_type(t) for t in fields.values()]
    names = list(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = compute()
        for batch in batches:
            found = [pa.StructArray.from_arrays([pa.array([], t) for t in types], names)]
            for group in groups([x or "" for x in batch.to_pylist()], chars):
                columns = zip(*work(group), strict=True)
                found.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names))
            yield pa.concat_arrays(found)

    # Marked as nondeterministic, so that no filter on a new column computes them once more.
    made = F.arrow_udf(run, schema).asNondeterministic()(df[text].cast("string"))
    return df.select(*kept, made.alias("_made")).select(*(F.col(f"`{c}`") for c in df.select(*kept).columns), "_made.*")


def _arrow_type(name: str) -> pa.DataType:
    simple = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.list_(simple[name[6:-1]]) if name.startswith("array<") else simple[name]


def broadcast_file(spark: SparkSession, path: str) -> tuple[Broadcast, str]:
    """A vocabulary file's bytes for the executors, which need not see the path, and a digest to
    keep compiled forms by. Such files are a few megabytes, whatever the data."""
    content = Path(path).read_bytes()
    return spark.sparkContext.broadcast(content), hashlib.sha256(content).hexdigest()
