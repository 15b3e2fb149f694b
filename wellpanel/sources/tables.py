"""Reading the panel and publishing tables and views in the session catalog.

Tables are replaced by a staged swap: the new rows are written to a uniquely named staging table
first, and only after that write succeeds is the old table moved aside and the staging table renamed.
A failed build therefore leaves the previous table as it was. The swap itself is short but not
atomic, so two refreshes of the same database must not run at the same time.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellpanel.schema import RAW_COLUMNS, RAW_SCHEMA

DEFAULT_DATABASE = "panel"
# Stands in the names of old tables that are being replaced, before the time at which that began.
ASIDE = "__replaced_"


def read_parquet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the 16 raw columns in schema order with their declared types.

    Columns that already have their type are passed through without a cast or alias, so
    plans over the same input stay identical and Spark can reuse their shuffles.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[F.col(n) if types.get(n) == t else F.col(n).cast(t).alias(n) for n, t in RAW_COLUMNS])


def read_raw_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw panel table ``happiness_index`` from a folder of Parquet tables."""
    return conform_raw(read_parquet_table(spark, source_dir, "happiness_index"))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the cluster's checkpoint folder.

    Read from the session's ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a fresh temporary folder, which later ``checkpoint()``
    calls use too; a cluster has to name one that its machines share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="wellpanel-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the scratch root."""
    return os.path.join(scratch_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept as Parquet in the scratch folder, of which later steps read
    only the columns they use."""
    path = new_scratch_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Written into every folder this library replaces, so that a later run may replace it again.
OWNER_MARKER = "_wellpanel_output"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def claim_output(spark: SparkSession, path: str) -> str:
    """Allow a job to replace ``path`` only when it is absent, empty, or an earlier output of
    this library (it carries the owner marker). Any other folder is refused, so a wrong
    argument never wipes data the library did not write."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        entries = fs.listStatus(hpath)
        marker = spark._jvm.org.apache.hadoop.fs.Path(hpath, OWNER_MARKER)
        if len(entries) > 0 and not fs.exists(marker):
            raise FileExistsError(f"refusing to replace {path}: it was not written by this library")
    elif fs.exists(hpath):
        raise FileExistsError(f"refusing to replace {path}: it is a file")
    return path


def mark_output(spark: SparkSession, path: str) -> str:
    """Record that ``path`` was written by this library."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(hpath, OWNER_MARKER), True).close()
    return path


def publish_folder(df: DataFrame, path: str, *partition_by: str) -> None:
    """Store ``df`` as the Parquet folder ``path``, where only an earlier output may lie.

    The rows are written beside it first, so a failed job leaves the earlier output as it was.
    Afterwards that output is moved aside to ``<path>__replaced_<id>``; nothing is deleted.
    """
    spark = df.sparkSession
    run, base = uuid.uuid4().hex[:12], claim_output(spark, path).rstrip("/")
    staging = f"{base}__staging_{run}"
    df.write.partitionBy(*partition_by).parquet(staging)
    mark_output(spark, staging)
    if path_exists(spark, base):
        _move(spark, base, f"{base}__replaced_{run}")
    _move(spark, staging, base)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, hpath = _fs_path(spark, source)
    if not fs.rename(hpath, _fs_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create ``database`` if the catalog lacks it and return its name.

    A new database gets a uniquely named folder under the warehouse folder. A session whose
    catalog lives only in memory therefore never collides with table folders left by an earlier
    session, while a persistent catalog keeps using the folder it already has.
    """
    if not spark.catalog.databaseExists(database):
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        location = f"{warehouse.rstrip('/')}/{database}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def drop_table(spark: SparkSession, database: str, name: str) -> None:
    """Drop a table; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")


def create_table(
    spark: SparkSession, database: str, name: str, schema: T.StructType = RAW_SCHEMA, partitioned_by: str | None = None
) -> None:
    """Create an empty Parquet table with ``schema``; an existing table is left as it is."""
    ensure_database(spark, database)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    layout = f" PARTITIONED BY (`{partitioned_by}`)" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, name)} ({cols}) USING parquet{layout}")


def publish_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Store ``df`` as table ``database.name``, replacing the old rows and schema only after the
    new rows are written. Returns the stored table."""
    swap_tables(df.sparkSession, database, {name: staged_table(df, database, name)})
    return df.sparkSession.table(qualified(database, name))


def staged_table(df: DataFrame, database: str, name: str) -> str:
    """Write ``df`` as a table beside ``name`` and return its name, for ``swap_tables``."""
    staging = f"{name}__staging_{uuid.uuid4().hex[:12]}"
    ensure_database(df.sparkSession, database)
    df.write.format("parquet").option("compression", "zstd").mode("errorifexists").saveAsTable(qualified(database, staging))
    return staging


def swap_tables(spark: SparkSession, database: str, staged: dict[str, str]) -> None:
    """Put staged tables in the place of the named ones, in the given order.

    An old table is moved aside, and dropped once the new one has its name. If the job is stopped
    in between, ``restore_tables`` brings the old one back.
    """
    rename = lambda old, new: spark.sql(f"ALTER TABLE {qualified(database, old)} RENAME TO {qualified(database, new)}")
    for name, staging in staged.items():
        aside = f"{name}{ASIDE}{time.time_ns():020d}"
        replaces = spark.catalog.tableExists(qualified(database, name))
        if replaces:
            rename(name, aside)
        rename(staging, name)
        if replaces:
            drop_table(spark, database, aside)


def restore_tables(spark: SparkSession, database: str, names: list[str]) -> None:
    """Give tables that a stopped job had moved aside, and not yet replaced, their names back."""
    for name in names:
        if spark.catalog.databaseExists(database) and not spark.catalog.tableExists(qualified(database, name)):
            aside = [r.tableName for r in spark.sql(f"SHOW TABLES IN `{database}` LIKE '{name}{ASIDE}*'").collect()]
            if aside:
                spark.sql(f"ALTER TABLE {qualified(database, max(aside))} RENAME TO {qualified(database, name)}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` as a view: the query is stored, not its rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_catalog_view(spark: SparkSession, database: str, name: str, sql: str) -> DataFrame:
    """Create or replace the persistent view ``database.name`` defined by ``sql``."""
    ensure_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, name)} AS {sql}")
    return spark.table(qualified(database, name))
