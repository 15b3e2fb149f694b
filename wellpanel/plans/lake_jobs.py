"""Jobs over the lake folder: scanning and quarantining CSV extracts, per-file reports,
loading the raw table under a bad-line budget, retention, landing, duplicate files, upserts
and the full refresh.

Lake jobs take the lake folder and the object store's listing (``object_id``, ``path``
relative to the folder, ``modified_at``), which names objects by their store ids.
"""

from __future__ import annotations

import hashlib
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.operators import join_null_safe, without_keys
from wellpanel.plans.model_jobs import rebuild_models
from wellpanel.plans.storage import CLUSTER_COLUMNS, ROWS_PER_FILE, clustered, files_for
from wellpanel.schema import RAW_NAMES
from wellpanel.sources.lake import (
    WHOLE_FILE_MAX_BYTES,
    data_lines,
    hidden_files,
    list_lake_files,
    open_file,
    parse_lines,
    qualified_root,
    read_lake_lines,
    retention_cutoff,
    with_object_ids,
)
from wellpanel.sources.tables import (
    DEFAULT_DATABASE,
    conform_raw,
    create_table,
    publish_folder,
    publish_table,
    qualified,
    scratch_root,
    stored,
)

DEFAULT_MAX_BAD = 10
COPY_CHUNK_BYTES = 8 * 1024 * 1024
RETENTION_DAYS = 365


class BadRecordBudgetExceeded(RuntimeError):
    """More malformed lines than the load allows; nothing was changed."""


def parsed_csv_lines(
    spark: SparkSession, lake_dir: str, modified_after: datetime | None = None, what: str = ".csv file"
) -> DataFrame:
    """Every line of every matching file, parsed: path, line_no, line, raw_line, is_blank,
    is_good and the 16 typed columns. Raises when no file matches."""
    return parse_lines(read_lake_lines(spark, lake_dir, modified_after, what))


def csv_glob_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All data lines of the .csv files as one typed table; bad lines keep their text in
    ``bad_line`` and leave the 16 columns empty."""
    data = data_lines(parsed_csv_lines(spark, lake_dir))
    return data.select(*RAW_NAMES, F.when(~F.col("is_good"), F.col("line")).alias("bad_line"))


def bad_csv_rows(spark: SparkSession, lake_dir: str, listing: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write the bad data lines, with the object they came from, to ``quarantine_dir`` and
    return what was written."""
    bad = data_lines(parsed_csv_lines(spark, lake_dir)).where(~F.col("is_good"))
    rows = with_object_ids(bad.select("path", "line_no", "line"), listing)
    publish_folder(rows.select("object_id", "path", "line_no", "line"), quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def file_load_report(spark: SparkSession, lake_dir: str, listing: DataFrame) -> DataFrame:
    """Per .csv object, empty ones included: data lines, good rows and bad rows.

    The objects come from the store's listing (file scans skip empty files); the counts come
    from parsing the files.
    """
    data = data_lines(parsed_csv_lines(spark, lake_dir))
    counts = data.groupBy("path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("is_good").alias("good_rows"),
        F.count_if(~F.col("is_good")).alias("bad_rows"),
    )
    objects = listing.where(F.col("path").endswith(".csv")).select("object_id", "path")
    per_file = join_null_safe(objects, counts, ["path"], "left")
    return per_file.select(
        "object_id",
        "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["data_lines", "good_rows", "bad_rows"]],
    )


def skipped_first_lines(spark: SparkSession, lake_dir: str, listing: DataFrame) -> DataFrame:
    """.csv objects whose line 1 is a good data line, which a header-skipping load drops."""
    parsed = parsed_csv_lines(spark, lake_dir)
    first = parsed.where((F.col("line_no") == 1) & F.col("is_good")).select("path", F.col("raw_line").alias("line"))
    return with_object_ids(first, listing).select("object_id", "path", "line")


def load_raw_panel(
    spark: SparkSession,
    lake_dir: str,
    database: str = DEFAULT_DATABASE,
    max_bad: int = DEFAULT_MAX_BAD,
    modified_after: datetime | None = None,
    table: str = "happiness_index",
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Load every .csv file into the raw table, replacing its rows, within a bad-line budget.

    1. All files are parsed once, into the scratch folder.
    2. Bad lines are counted over the whole load, before any table is touched. More than
       ``max_bad`` of them raises and changes nothing.
    3. Good rows are clustered by Year, Country and Continent_Region and replace the table's
       rows through a staged swap, so a rerun gives the same table.
    """
    data = data_lines(parsed_csv_lines(spark, lake_dir, modified_after))
    salt = F.xxhash64(F.col("path"), F.col("line_no")).alias("_salt")
    data = stored(data.select(*RAW_NAMES, "is_good", salt))
    totals = data.agg(F.count_if(~F.col("is_good")).alias("bad"), F.count_if("is_good").alias("good")).first()
    if totals["bad"] > max_bad:
        raise BadRecordBudgetExceeded(f"{totals['bad']} bad lines exceed the budget of {max_bad}")
    create_table(spark, database, table)
    good = data.where("is_good").select(*RAW_NAMES, "_salt")
    rows = clustered(good, CLUSTER_COLUMNS, files_for(totals["good"], rows_per_file), F.col("_salt").asc())
    return publish_table(conform_raw(rows), database, table)


def lake_retention(listing: DataFrame, as_of: datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Every lake object with ``expired`` set when it was modified at least ``days`` days of
    24 hours before ``as_of``. Expired objects are listed, never deleted; loads skip them by
    reading only files modified after the same cutoff."""
    cutoff = retention_cutoff(as_of, days)
    return listing.select(
        "object_id", "path", "modified_at", (F.col("modified_at") <= F.lit(cutoff)).alias("expired")
    )


# Extract date written into an object's name, as _YYYYMMDD_.
EXTRACT_DATE_PATTERN = r"_([0-9]{8})_"
LATE_UPLOAD_DAYS = 7


def late_uploads(listing: DataFrame, max_lag_days: int = LATE_UPLOAD_DAYS) -> DataFrame:
    """Lake objects whose extract date (from the name) lies more than ``max_lag_days`` days
    before the day they landed. Retention keys on the landing time, so such objects keep old
    data live longer than its age suggests. Objects without a date in the name are skipped.
    """
    # Digits that are no date give NULL, like a name without one.
    raw_date = F.regexp_replace(F.regexp_extract("path", EXTRACT_DATE_PATTERN, 1), "^(....)(..)(..)$", "$1-$2-$3")
    landed = F.to_date(F.to_utc_timestamp("modified_at", F.current_timezone()))
    dated = listing.select(
        "object_id", "path", "modified_at", raw_date.try_cast("date").alias("extract_date"), landed.alias("_landed")
    ).where(F.col("extract_date").isNotNull())
    lag = F.datediff("_landed", "extract_date")
    return dated.select(
        "object_id", "path", "extract_date", "modified_at", lag.alias("lag_days")
    ).where(F.col("lag_days") > max_lag_days)


def late_uploads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late uploads among the objects of the store listing ``lake_objects``."""
    from wellpanel.sources.tables import read_parquet_table

    listing = read_parquet_table(spark, source_dir, "lake_objects").select("object_id", "path", "modified_at")
    return late_uploads(listing)


def load_live_files(
    spark: SparkSession,
    lake_dir: str,
    as_of: datetime,
    days: int = RETENTION_DAYS,
    max_bad: int = DEFAULT_MAX_BAD,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Load only the .csv files not yet expired; expired files are never opened and their bad
    lines do not count against the budget."""
    return load_raw_panel(spark, lake_dir, database, max_bad, modified_after=retention_cutoff(as_of, days))


def _hash_files(batches):
    """The SHA-256 of each file, read in bounded pieces."""
    for batch in batches:
        digests = []
        for source in batch.column("source").to_pylist():
            sha = hashlib.sha256()
            with open_file(source) as stream:
                while piece := stream.read(COPY_CHUNK_BYTES):
                    sha.update(piece)
            digests.append(sha.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("length"), pa.array(digests, pa.string())], names=["path", "length", "digest"]
        )


def duplicate_lake_files(
    spark: SparkSession, lake_dir: str, listing: DataFrame, whole_file_max_bytes: int = WHOLE_FILE_MAX_BYTES
) -> DataFrame:
    """Objects whose bytes equal another object's, with the group's earliest object and size.

    Contents are compared by SHA-256 and length. Files up to ``whole_file_max_bytes`` are
    hashed by the JVM where they are read; larger files are hashed on executors in bounded
    chunks, so no file sits whole in memory. Only the digests are shuffled.
    """
    files = list_lake_files(spark, lake_dir, pattern=None).where(F.col("length") > 0)
    small = files.where(F.col("length") <= whole_file_max_bytes).select(
        "path", "length", F.sha2(F.col("content"), 256).alias("digest")
    )
    root = qualified_root(spark, lake_dir)
    large = [(f"{root}/{r.path}", r.path, r.length) for r in files.where(F.col("length") > whole_file_max_bytes).select("path", "length").collect()]
    large += [f for f in hidden_files(spark, lake_dir, suffix="") if f[2]]
    hashed = small
    if large:
        todo = spark.createDataFrame(large, "source string, path string, length long")
        todo = todo.repartition(max(1, min(len(large), spark.sparkContext.defaultParallelism)))
        hashed = small.unionByName(todo.mapInArrow(_hash_files, "path string, length long, digest string"))
    scratch_root(spark)
    digests = with_object_ids(hashed, listing).checkpoint()  # both sides of the join below read them
    groups = digests.groupBy("digest", "length").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.struct("listed_at", "object_id")).alias("_first"),
    ).where(F.col("n_copies") >= 2)
    return join_null_safe(digests, groups, ["digest", "length"]).select(
        "object_id", "path", F.col("_first.object_id").alias("first_object_id"), "n_copies"
    )


def newest_file_rows(parsed: DataFrame, listing: DataFrame) -> DataFrame:
    """For each (Country, Year) among good file rows with both key parts, the row from the
    latest-modified object, then the larger object id, then the larger line number."""
    rows = with_object_ids(
        data_lines(parsed).where(F.col("is_good") & F.col("Country").isNotNull() & F.col("Year").isNotNull()),
        listing,
    )
    rank = F.struct("listed_at", "object_id", "line_no", F.struct(*RAW_NAMES).alias("row"))
    winners = rows.groupBy("Country", "Year").agg(F.max(rank).alias("_w"))
    return winners.select("_w.row.*")


def upsert_rows(raw: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace every raw row whose key has a winner by that winner; other rows stay."""
    winners = stored(conform_raw(winners))
    return without_keys(conform_raw(raw), winners.select("Country", "Year"), winners.count()).unionByName(winners)


def upsert_new_release(
    spark: SparkSession, raw: DataFrame, lake_dir: str, listing: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Merge the good rows of the .csv files into the raw panel by key, newest file winning,
    and store the result as the raw table. Bad lines are skipped; rerunning changes nothing."""
    winners = newest_file_rows(parsed_csv_lines(spark, lake_dir), listing)
    return publish_table(upsert_rows(raw, winners), database, "happiness_index")


def full_refresh(
    spark: SparkSession, lake_dir: str, database: str = DEFAULT_DATABASE, max_bad: int = DEFAULT_MAX_BAD
) -> DataFrame:
    """Load the raw table from the lake within the budget, then rebuild the view and the five
    tables from it. Every step replaces whole tables, so a rerun or a restart after a stop
    ends with the same tables. Returns the row count of every published object."""
    raw = load_raw_panel(spark, lake_dir, database, max_bad)
    counts = rebuild_models(raw, database, raw_table="happiness_index")
    loaded = spark.table(qualified(database, "happiness_index")).agg(F.count(F.lit(1)).alias("n_rows"))
    return reduce(DataFrame.unionByName, [loaded.select(F.lit("happiness_index").alias("table_name"), "n_rows"), counts])


def _file_system(uri: str):
    """A file system for tasks, and the path in it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``source``, the full path, and ``file_name``, that below ``folder``, of every file in it, empty
    files included. A task lists them (no file is opened), as the driver would ask for each on its own.
    Checksums that Hadoop keeps beside local files are no files of their own."""
    root = qualified_root(spark, folder)

    def names(batches):
        from pyarrow import fs

        for _ in batches:
            pass
        system, path = _file_system(root)
        found = [f.path for f in system.get_file_info(fs.FileSelector(path, recursive=True)) if f.type == fs.FileType.File]
        if root.startswith("file:"):
            found = [f for f in found if not (f.endswith(".crc") and f.rsplit("/", 1)[1].startswith("."))]
        for at in range(0, len(found), 10_000):
            relative = [f[len(path.rstrip("/")) + 1 :] for f in found[at : at + 10_000]]
            yield pa.RecordBatch.from_arrays([pa.array([f"{root}/{f}" for f in relative], pa.string()), pa.array(relative, pa.string())], ["source", "file_name"])

    return spark.range(0, 1, 1, 1).mapInArrow(names, "source string, file_name string")


def _copy_files(lake_dir: str):
    def copy(batches):
        target_fs, target_root = _file_system(lake_dir)
        target_fs.create_dir(target_root, recursive=True)
        for batch in batches:
            sources = batch.column("source").to_pylist()
            names = batch.column("file_name").to_pylist()
            lengths = []
            for source, name in zip(sources, names):
                source_fs, source_path = _file_system(source)
                target = f"{target_root.rstrip('/')}/{name}"
                target_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                copied = 0
                # Copy in bounded chunks so a very large file never sits whole in memory.
                with source_fs.open_input_stream(source_path) as src, target_fs.open_output_stream(target) as out:
                    while True:
                        chunk = src.read(COPY_CHUNK_BYTES)
                        if not chunk:
                            break
                        out.write(chunk)
                        copied += len(chunk)
                lengths.append(copied)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(lengths, pa.int64())], names=["file_name", "length"]
            )

    return copy


def land_raw_files(spark: SparkSession, drop_dir: str, lake_dir: str, manifest_dir: str) -> DataFrame:
    """Copy every file of ``drop_dir`` byte for byte into ``lake_dir`` under the same name
    (whatever its name or size, empty files too) and return the manifest of what was landed.

    One task lists the names; all read and write the bytes in parallel, a bounded number of files
    each at a time. The manifest is written once, so each file is copied by one successful task, and
    a rerun overwrites with identical bytes.
    """
    names = stored(list_files(spark, drop_dir))
    n_files = names.count()
    if not n_files:
        raise FileNotFoundError(f"no file in {drop_dir}")
    names = names.repartition(max(1, min(n_files // 16 + 1, spark.sparkContext.defaultParallelism * 4)))
    landed = names.mapInArrow(_copy_files(lake_dir), "file_name string, length long")
    publish_folder(landed, manifest_dir)
    return spark.read.parquet(manifest_dir)
