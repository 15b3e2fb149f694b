"""The three workflows of the panel: land files in the lake, load them into the raw table, and
rebuild the models from that table. Each returns (workflow, object_name, n_items) and can run
alone; the command line offers them by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.plans.lake_jobs import DEFAULT_MAX_BAD, land_raw_files, load_raw_panel
from wellpanel.plans.model_jobs import rebuild_models
from wellpanel.sources.tables import DEFAULT_DATABASE, conform_raw, new_scratch_dir, qualified, restore_tables

RAW_TABLE = "happiness_index"


def _result(workflow: str, counts: DataFrame, name: str = "table_name", n: str = "n_rows") -> DataFrame:
    return counts.select(F.lit(workflow).alias("workflow"), F.col(name).alias("object_name"), F.col(n).cast("long").alias("n_items"))


def land(spark: SparkSession, drop_dir: str, lake_dir: str) -> DataFrame:
    """Copy every file of the drop folder to the lake, byte for byte."""
    landed = land_raw_files(spark, drop_dir, lake_dir, new_scratch_dir(spark, "manifest"))
    return _result("land", landed.agg(F.lit("files").alias("table_name"), F.count(F.lit(1)).alias("n_rows")))


def load(spark: SparkSession, lake_dir: str, database: str = DEFAULT_DATABASE, max_bad: int = DEFAULT_MAX_BAD, table: str = RAW_TABLE) -> DataFrame:
    """Replace the raw table by the good lines of the lake's .csv files. More than max_bad bad
    lines fail the load and leave the table as it was."""
    loaded = load_raw_panel(spark, lake_dir, database, max_bad, table=table)
    return _result("load", loaded.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("n_rows")))


def transform(spark: SparkSession, database: str = DEFAULT_DATABASE, table: str = RAW_TABLE) -> DataFrame:
    """Publish the staging view and rebuild the five tables from the stored raw table."""
    restore_tables(spark, database, [table])
    raw = conform_raw(spark.table(qualified(database, table)))
    return _result("transform", rebuild_models(raw, database, raw_table=table))


def run_workflows(
    spark: SparkSession, drop_dir: str, lake_dir: str, database: str = DEFAULT_DATABASE, max_bad: int = DEFAULT_MAX_BAD
) -> DataFrame:
    """All three in order. A workflow that fails raises its error, and those after it don't run."""
    done = [land(spark, drop_dir, lake_dir), load(spark, lake_dir, database, max_bad), transform(spark, database)]
    return reduce(DataFrame.unionByName, done)
