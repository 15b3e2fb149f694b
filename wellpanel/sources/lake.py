"""Lake files: listing, reading and parsing CSV extracts of the raw panel.

Files up to ``WHOLE_FILE_MAX_BYTES`` are read with Spark's ``binaryFile`` source, one row per
file, and split into numbered lines inside the task that read the file. Larger files are read
with the splittable text source, so one file spreads over many tasks; each line gets its
position inside its split, and a small per-split table of line counts (one row per split,
aggregated map-side and checkpointed) turns those positions into 1-based line numbers through
a broadcast join. Only the large files pay for that extra pass.

Reading rules for panel extracts:

- only names matching the pattern are read (``*.csv`` by default, case-sensitive);
- line 1 of every file is skipped whatever it holds, and blank lines are skipped;
- a carriage return before the newline is not data;
- fields are comma-separated; a double-quoted field may hold commas and doubled quotes;
- a line is good only with exactly 16 fields, field 2 empty or an optional sign and digits,
  and each number field empty, a decimal number (spaces around it allowed) or exactly
  ``NaN``, ``Inf`` or ``-Inf``;
- empty fields, quoted or not, are NULL; text is kept as written.

All checks are built-in expressions (regular expressions and ``from_csv``), so parsing stays in
the JVM.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellpanel.operators import broadcast_if_small, join_null_safe
from wellpanel.schema import RAW_COLUMNS, RAW_NAMES
from wellpanel.sources.tables import scratch_root

CSV_PATTERN = "*.csv"
# Files up to this size are split into lines inside one task; larger ones are read in splits.
WHOLE_FILE_MAX_BYTES = 64 * 1024 * 1024
# Files that tasks read themselves are read in pieces of this size.
READ_BYTES = 8 * 1024 * 1024
# Largest number of splits whose line-count table is broadcast (about 100 bytes per split).
MAX_BROADCAST_SPLITS = 1_000_000

# A double-quoted CSV field: quotes around any run of non-quote characters or doubled quotes.
# Possessive, so that a field's length doesn't deepen the matcher's stack.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
# Field 2 (the year): empty or an optional sign followed by digits.
YEAR_PATTERN = r"^[+-]?[0-9]+$"
# Number fields: a decimal number with optional spaces around it, or exactly one of the
# spellings NaN, Inf and -Inf (which Spark's cast to double reads as the special values).
NUMBER_PATTERN = r"^( *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *|NaN|Inf|-Inf)$"

_TEXT_SCHEMA = ", ".join(f"`{n}` STRING" for n in RAW_NAMES)


def qualified_root(spark: SparkSession, path: str) -> str:
    """The folder as Spark's file sources print it (scheme included, no trailing slash)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def retention_cutoff(as_of: datetime, days: int) -> datetime:
    """Objects modified at or before this instant are expired."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of - timedelta(hours=24 * days)


def list_lake_files(
    spark: SparkSession,
    lake_dir: str,
    pattern: str | None = CSV_PATTERN,
    modified_after: datetime | None = None,
    with_content: bool = True,
) -> DataFrame:
    """One row per file under ``lake_dir`` whose name matches ``pattern`` (all files when
    None): ``path`` relative to the folder, ``modified_at``, ``length`` and, when asked for,
    ``content`` (bytes). ``modified_after`` skips older files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if modified_after is not None:
        utc = modified_after.astimezone(timezone.utc).replace(tzinfo=None)
        reader = reader.option("modifiedAfter", utc.strftime("%Y-%m-%dT%H:%M:%S")).option("timeZone", "UTC")
    files = reader.load(lake_dir)
    root = qualified_root(spark, lake_dir)
    rel = F.expr(f"substring(path, {len(root) + 2})")
    cols = [rel.alias("path"), F.col("modificationTime").alias("modified_at"), "length"]
    if with_content:
        cols.append("content")
    return files.select(*cols)


def is_hidden(name: str) -> bool:
    """Whether Spark's file sources skip a file or folder of this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def hidden_files(spark: SparkSession, lake_dir: str, suffix: str = ".csv", modified_after: datetime | None = None) -> list[tuple[str, str, int]]:
    """The files with this suffix that Spark's file sources skip, because of their own name or of a
    folder's: (full path, path relative to the lake folder, length). Such files are rare."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = qualified_root(spark, lake_dir)
    fs = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    after = modified_after.timestamp() * 1000 if modified_after else -math.inf
    found, level = {}, root + "/*"
    while fs.globStatus(path(level)):
        for entry in fs.globStatus(path(level[:-1] + "[_.]*")) or []:
            inside = fs.listFiles(entry.getPath(), True) if is_hidden(entry.getPath().getName()) else None
            while inside is not None and inside.hasNext():
                file = inside.next()
                full = file.getPath().toString()
                if full.endswith(suffix) and file.getModificationTime() > after:
                    found[full] = (full, full[len(root) + 1 :], file.getLen())
        level += "/*"
    return list(found.values())


def open_file(source: str):
    """A stream over a file, in a task, for names that Spark's file sources don't read."""
    from pyarrow import fs

    if source.startswith("file:"):
        return fs.LocalFileSystem().open_input_stream("/" + source[len("file:") :].lstrip("/"))
    filesystem, path = fs.FileSystem.from_uri(source)
    return filesystem.open_input_stream(path)


def lines_of_files(spark: SparkSession, files: list[tuple[str, str, int]]) -> DataFrame:
    """The numbered lines of the given files, each read by one task in pieces."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source, name in ((s, n) for b in batches for s, n in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            number, rest = 0, b""
            with open_file(source) as stream:
                while piece := stream.read(READ_BYTES):
                    *lines, rest = (rest + piece).split(b"\n")
                    yield batch(name, number, lines)
                    number += len(lines)
            yield batch(name, number, [rest])

    def batch(name: str, number: int, lines: list[bytes]) -> pa.RecordBatch:
        numbers = pa.array(range(number + 1, number + 1 + len(lines)), pa.int32())
        return pa.RecordBatch.from_arrays([pa.repeat(name, len(lines)), numbers, pa.array(lines, pa.binary())], ["path", "line_no", "raw_line"])

    names = spark.createDataFrame([f[:2] for f in files], "source string, path string").repartition(len(files))
    lines = names.mapInArrow(read, "path string, line_no int, raw_line binary")
    raw = F.col("raw_line").cast("string")
    return lines.select("path", "line_no", F.regexp_replace(raw, "\r$", "").alias("line"), raw.alias("raw_line"))


def require_files(files: DataFrame, what: str) -> DataFrame:
    """Fail when no file was found, since an empty load usually means a wrong folder."""
    if files.limit(1).count() == 0:
        raise FileNotFoundError(f"no {what} found")
    return files


def split_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: ``path``, ``line_no`` (1-based), ``line`` without its
    line end or carriage return, and ``raw_line`` as stored."""
    text = F.col("content").cast("string")  # invalid bytes stay as they are, as in files read in splits
    exploded = files.select("path", F.posexplode(F.split(text, "\n", -1)).alias("_pos", "raw_line"))
    return exploded.select(
        "path",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw_line", "\r$", "").alias("line"),
        "raw_line",
    )


UTF8_BOM = b"\xef\xbb\xbf"


def starts_with_bom(spark: SparkSession, path: str) -> bool:
    """Whether the file begins with a UTF-8 byte-order mark (reads three bytes)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).open(hpath)
    try:
        head = bytes(stream.read() & 0xFF for _ in range(3))
    finally:
        stream.close()
    return head == UTF8_BOM


def number_lines_in_splits(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Give 1-based line numbers to lines read in splits.

    ``lines`` holds ``path`` (relative to ``root``), ``_block`` (the split's start offset) and
    ``raw_line``, directly over a line-based file scan. Within a split, rows keep file order
    and ``monotonically_increasing_id`` numbers them consecutively; it depends only on the
    split's partition and the row's position, so a recomputed task gives the same numbers.
    Per split, the first id and the line count are aggregated map-side and checkpointed; a
    split's offset is the number of lines in the file's earlier splits. The offset table has
    one row per split and is broadcast after its rows are counted.

    Spark's text source drops a byte-order mark at the start of a file. Line 1 gets it back, as
    stored; this reads three bytes of each file on the driver.
    """
    scratch_root(spark)
    with_ids = lines.select("path", "_block", F.monotonically_increasing_id().alias("_id"), "raw_line")
    per_split = with_ids.groupBy("path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    ).checkpoint()
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = with_ids.join(offsets, ["path", "_block"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    raw = F.col("raw_line")
    files = [r.path for r in offsets.select("path").distinct().collect()]
    marked = [n for n in files if starts_with_bom(spark, f"{root}/{n}")]
    if marked:
        raw = F.when((line_no == 1) & F.col("path").isin(marked), F.concat(F.lit("\ufeff"), raw)).otherwise(raw)
    return numbered.select(
        "path",
        line_no.alias("line_no"),
        F.regexp_replace(raw, "\r$", "").alias("line"),
        raw.alias("raw_line"),
    )


def relative_to(root: str) -> "F.Column":
    """The scanned file's path relative to ``root`` (from the scan's metadata, which writes
    unusual characters as %XX; a plus sign stands for itself there)."""
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, re.escape(root_path) + "/(.*)$", 1)


def literal_paths(root: str, names: list[str]) -> list[str]:
    """Full paths for Spark's readers, in which characters of a pattern stand for themselves."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{root}/{n}") for n in names]


def split_large_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Lines of the given files read in parallel splits, with exact 1-based line numbers."""
    text = spark.read.option("lineSep", "\n").text(literal_paths(root, names))
    lines = text.select(
        relative_to(root).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("raw_line"),
    )
    return number_lines_in_splits(spark, lines, root)


def read_lake_lines(
    spark: SparkSession,
    lake_dir: str,
    modified_after: datetime | None = None,
    what: str = ".csv file",
    whole_file_max_bytes: int = WHOLE_FILE_MAX_BYTES,
) -> DataFrame:
    """Every line of every .csv file under ``lake_dir``, whatever its name begins with: ``path``,
    ``line_no``, ``line`` (without its carriage return) and ``raw_line``. Raises when no file
    matches."""
    files = list_lake_files(spark, lake_dir, modified_after=modified_after)
    hidden = hidden_files(spark, lake_dir, modified_after=modified_after)
    small = split_lines((files if hidden else require_files(files, what)).where(F.col("length") <= whole_file_max_bytes))
    if hidden:
        small = small.unionByName(lines_of_files(spark, hidden))
    large = [r.path for r in files.where(F.col("length") > whole_file_max_bytes).select("path").collect()]
    if not large:
        return small
    big = split_large_files(spark, qualified_root(spark, lake_dir), large)
    return small.unionByName(big)


def lines_of_lake_files(files: DataFrame, root: str, whole_file_max_bytes: int | None = None) -> DataFrame:
    """Every line of the given files (``path`` relative to ``root`` and ``length``), as
    ``read_lake_lines`` gives them."""
    spark, most = files.sparkSession, whole_file_max_bytes or WHOLE_FILE_MAX_BYTES
    names: dict[bool, list[str]] = {True: [], False: []}
    for path, length in files.select("path", "length").collect():
        names[length <= most].append(path)
    small = spark.read.format("binaryFile").load(literal_paths(root, names[True])) if names[True] else None
    parts = [split_lines(small.select(F.expr(f"substring(path, {len(root) + 2})").alias("path"), "content"))] if small else []
    if names[False] or not small:
        parts.append(split_large_files(spark, root, names[False]))
    return reduce(DataFrame.unionByName, parts)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_blank``, ``is_good`` and the 16 typed panel columns to a frame of lines.

    Typed columns are filled for good lines only.
    """
    text = F.col("line")
    n_fields = F.size(F.split(F.regexp_replace(text, QUOTED_FIELD, "Q"), ",", -1))
    # Only lines of the right width are parsed: the parser stops at very wide ones.
    fields = F.when(n_fields == 16, F.from_csv(text, _TEXT_SCHEMA, {"escape": '"', "mode": "PERMISSIVE"}))
    # The parsed fields leave through a generator: the optimizer cannot push a later filter on
    # them below it, which would otherwise re-run from_csv once per referenced field.
    staged = lines.select("*", F.inline(F.array(F.struct(n_fields.alias("_n_fields"), fields.alias("_f")))))

    # Written as SQL text, which a stream can build for every small batch in no time.
    checks, typed = ["_n_fields = 16"], []
    for name, dtype in RAW_COLUMNS:
        field, value = f"_f.`{name}`", f"_f.`{name}`"
        if isinstance(dtype, T.LongType):
            value = f"try_cast({field} AS BIGINT)"
            checks.append(f"({field} IS NULL OR ({field} RLIKE r'{YEAR_PATTERN}' AND {value} IS NOT NULL))")
        elif not isinstance(dtype, T.StringType):
            value = f"try_cast(trim({field}) AS DOUBLE)"
            checks.append(f"({field} IS NULL OR {field} RLIKE r'{NUMBER_PATTERN}')")
        typed.append(f"CAST(CASE WHEN is_good THEN {value} END AS {dtype.simpleString()}) AS `{name}`")

    # The outcome is computed once in its own projection and then referenced by every typed
    # column, which keeps the generated code small.
    outcome = staged.selectExpr("*", "NOT length(line) = 0 AS _filled", f"{' AND '.join(checks)} AS _fields_ok")
    outcome = outcome.selectExpr("*", "_filled AND _fields_ok AS is_good", "NOT _filled AS is_blank")
    return outcome.selectExpr(*(f"`{c}`" for c in lines.columns), "is_blank", "is_good", *typed)


def data_lines(parsed: DataFrame) -> DataFrame:
    """The lines a load considers: everything after line 1 that is not blank."""
    return parsed.where((F.col("line_no") > 1) & ~F.col("is_blank"))


def with_object_ids(df: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach the store's ``object_id`` (and listing ``modified_at``) by relative path.

    The listing has one row per object; it is broadcast when its checked size allows.
    """
    small = broadcast_if_small(listing.select("path", "object_id", F.col("modified_at").alias("listed_at")))
    return join_null_safe(df, small, ["path"], "inner")
