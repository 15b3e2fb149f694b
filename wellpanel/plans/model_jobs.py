"""Runnable jobs for the staging view and the five derived tables, and the job that rebuilds
them all from a stored raw table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.operators import frequent_groups
from wellpanel.plans.models import (
    continent_trends,
    counted_yoy_changes,
    country_profile,
    enrich,
    previous_year_values,
    ratio_analysis,
    stage,
    staging_sql,
)
from wellpanel.sources.tables import (
    DEFAULT_DATABASE,
    publish_catalog_view,
    publish_table,
    publish_view,
    qualified,
    read_raw_panel,
)

# Derived tables built from the stored happiness_index_inflation, in build order.
DOWNSTREAM_MODELS = [
    ("continent_annual_trends", continent_trends),
    ("country_yoy_changes", counted_yoy_changes),
    ("happiness_inflation_analysis", ratio_analysis),
    ("multi_year_averages", country_profile),
]


def enriched_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """happiness_index_inflation computed from the raw table in ``source_dir`` (not stored).

    Fails at once on a deflator of -100 with GDP. The guard in ``enrich`` alone would miss such a
    row if a later filter drops it first.
    """
    staged = stage(read_raw_panel(spark, source_dir))
    if staged.where("GDP_deflator = -100 AND GDP_per_Capita IS NOT NULL").limit(1).count():
        raise ValueError("a deflator of -100 on a row with GDP: see deflation_guard_report")
    return enrich(staged)


def stg_happiness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging view ``stg_happiness`` over the raw table and return it."""
    return publish_view(stage(read_raw_panel(spark, source_dir)), "stg_happiness")


def happiness_index_inflation_job(
    spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Store happiness_index_inflation, replacing the previous table only if the build works."""
    return publish_table(enriched_panel(spark, source_dir), database, "happiness_index_inflation")


def continent_annual_trends_job(
    spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Store continent_annual_trends in year-then-continent order and return it in that order."""
    stored = publish_table(continent_trends(enriched_panel(spark, source_dir)), database, "continent_annual_trends")
    return stored.orderBy(F.col("Year").asc_nulls_first(), F.col("Continent").asc_nulls_first())


def country_yoy_changes_job(
    spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Store country_yoy_changes."""
    return publish_table(counted_yoy_changes(enriched_panel(spark, source_dir)), database, "country_yoy_changes")


def happiness_inflation_analysis_job(
    spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Store happiness_inflation_analysis."""
    return publish_table(ratio_analysis(enriched_panel(spark, source_dir)), database, "happiness_inflation_analysis")


def multi_year_averages_job(
    spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Store multi_year_averages."""
    return publish_table(country_profile(enriched_panel(spark, source_dir)), database, "multi_year_averages")


def previous_year_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each panel row with its country's previous row's score, GDP and inflation."""
    enriched = enriched_panel(spark, source_dir)
    return previous_year_values(enriched, frequent_groups(enriched, "Country"))


def rebuild_models(
    raw: DataFrame, database: str = DEFAULT_DATABASE, strict: bool = True, raw_table: str | None = None
) -> DataFrame:
    """Publish the staging view and rebuild the five tables from the stored raw table ``raw``.

    happiness_index_inflation is stored first and the other four read the stored copy, so the
    enrichment runs once. Each table is replaced only after its new rows are written, so a
    failure (such as a deflator of -100 with GDP) keeps every table not yet replaced.
    When the raw table is a catalog table (``raw_table`` in ``database``), the staging view
    is also created in the catalog, over that table; otherwise it is a session view.
    Returns one row per published object with its row count.
    """
    spark = raw.sparkSession
    view = publish_view(stage(raw), "stg_happiness")
    if raw_table is not None:
        view = publish_catalog_view(spark, database, "stg_happiness", staging_sql(qualified(database, raw_table)))
    enriched = publish_table(enrich(view, strict=strict), database, "happiness_index_inflation")
    for name, build in DOWNSTREAM_MODELS:
        publish_table(build(enriched), database, name)
    names = ["happiness_index_inflation"] + [n for n, _ in DOWNSTREAM_MODELS]
    counts = [view.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("stg_happiness").alias("table_name"), "n_rows")]
    counts += [
        spark.table(qualified(database, n)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)


def rebuild_models_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rebuild the view and five tables from the raw table stored in ``source_dir``."""
    return rebuild_models(read_raw_panel(spark, source_dir), database)
