"""Data-quality reports on the raw panel: key checks, duplicates, spelling variants, column
profiles, coverage, the deflator guard, exact de-duplication and reproducible samples.

All counts are aggregations that combine map-side, so repeated rows of a hot key shrink
before they are shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellpanel.schema import RAW_COLUMNS, RAW_NAMES
from wellpanel.sources.tables import conform_raw, read_parquet_table, read_raw_panel

KEY = ["Country", "Year"]


def key_quality_checks(raw: DataFrame) -> DataFrame:
    """Three checks on the (Country, Year) key, reported and never raised:
    duplicate_keys (keys on more than one row), null_country and null_year (rows)."""
    per_key = raw.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("Country").isNull(), F.col("n"))), F.lit(0)).alias("null_country"),
        F.coalesce(F.sum(F.when(F.col("Year").isNull(), F.col("n"))), F.lit(0)).alias("null_year"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failures"))
                    for name in ["duplicate_keys", "null_country", "null_year"]
                ]
            )
        ).alias("c")
    ).select("c.check_name", "c.failures")


def deflation_guard_report(raw: DataFrame) -> DataFrame:
    """Rows whose deflator is exactly -100; ``blocks_build`` when their GDP is present, since
    deflating such a row divides by zero."""
    return raw.where(F.col("GDP_Deflator_Index_Growth_Rate") == F.lit(-100.0)).select(
        "Country", "Year", "GDP_per_Capita", F.col("GDP_per_Capita").isNotNull().alias("blocks_build")
    )


def duplicate_key_rows(raw: DataFrame) -> DataFrame:
    """Keys on more than one row, with the number of rows and of distinct row versions."""
    versions = raw.groupBy(*RAW_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*KEY).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_rows") > 1)


def dedup_exact_rows(raw: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, NaN equals NaN, text exact)."""
    return raw.dropDuplicates()


def multi_region_countries(raw: DataFrame) -> DataFrame:
    """Countries filed under two or more regions, with the regions in code-point order."""
    per = raw.where(F.col("Country").isNotNull()).groupBy("Country").agg(
        F.array_sort(F.collect_set("Continent_Region")).alias("regions"),
        F.max(F.col("Continent_Region").isNull()).alias("has_null_region"),
    )
    return per.select(
        "Country", F.size("regions").cast("long").alias("n_regions"), "regions", "has_null_region"
    ).where(F.col("n_regions") >= 2)


@F.pandas_udf(T.StringType())
def normalize_text(values: pd.Series) -> pd.Series:
    """Unicode NFC form, surrounding white space removed, lower-cased by the default rules.

    Spark has no Unicode normalization function; this runs on distinct values only.
    """
    return values.str.normalize("NFC").str.strip().str.lower()


def key_text_variants(raw: DataFrame) -> DataFrame:
    """Spellings of Country and Continent_Region that collapse to the same normalized form.

    Distinct spellings are counted first (a map-side aggregation), and only those distinct
    values pass through the normalizing function.
    """
    spellings = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("Country").alias("column_name"), F.col("Country").alias("variant")),
                F.struct(F.lit("Continent_Region").alias("column_name"), F.col("Continent_Region").alias("variant")),
            )
        ).alias("v")
    ).select("v.column_name", "v.variant").where(F.col("variant").isNotNull())
    counted = spellings.groupBy("column_name", "variant").agg(F.count(F.lit(1)).alias("n_rows"))
    normalized = counted.withColumn("normalized", normalize_text(F.col("variant")))
    forms = normalized.groupBy("column_name", "normalized").agg(F.count(F.lit(1)).alias("_spellings"))
    forms = forms.where(F.col("_spellings") >= 2)
    return normalized.join(forms, ["column_name", "normalized"], "left_semi").select(
        "column_name", "normalized", "variant", "n_rows"
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """One row per raw column: rows, NULLs, NaNs, distinct values and numeric range.

    The table is unpivoted to (column, value) pairs and counted per distinct value first, so
    every statistic comes from one shuffle of already-collapsed values.
    """
    cells = []
    for name, dtype in RAW_COLUMNS:
        is_text = isinstance(dtype, T.StringType)
        cells.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (F.col(name) if is_text else F.lit(None).cast("string")).alias("text"),
                (F.lit(None).cast("double") if is_text else F.col(name).cast("double")).alias("num"),
            )
        )
    melted = raw.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    values = melted.groupBy("column_name", "text", "num").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("text").isNotNull() | F.col("num").isNotNull()
    usable = F.col("num").isNotNull() & ~F.isnan("num")
    prof = values.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(F.isnan("num"), F.col("n"))), F.lit(0)).cast("long").alias("n_nan"),
        F.count_if(present).alias("n_distinct"),
        F.min(F.when(usable, F.col("num"))).alias("min_value"),
        F.max(F.when(usable, F.col("num"))).alias("max_value"),
    )
    return prof


def year_measure_coverage(raw: DataFrame) -> DataFrame:
    """Per year: rows, distinct countries, and how many rows have each key measure."""
    measures = {
        "n_headline": "Headline_Consumer_Price_Inflation",
        "n_energy": "Energy_Consumer_Price_Inflation",
        "n_food": "Food_Consumer_Price_Inflation",
        "n_core": "Official_Core_Consumer_Price_Inflation",
        "n_producer": "Producer_Price_Inflation",
        "n_deflator": "GDP_Deflator_Index_Growth_Rate",
        "n_score": "Score",
        "n_gdp": "GDP_per_Capita",
    }
    return raw.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Country").alias("n_countries"),
        *[F.count(col).alias(out) for out, col in measures.items()],
    )


def implausible_years(raw: DataFrame, from_year: int = 2015, to_year: int = 2023) -> DataFrame:
    """(Country, Year) keys whose year lies outside ``[from_year, to_year]``, with their row
    count: mistyped years that would otherwise start or bridge a country's series."""
    year = F.col("Year")
    return (
        raw.where(year.isNotNull() & ~year.between(from_year, to_year))
        .groupBy("Country", "Year")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def sample_panel_rows(stored: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row of a table read from files independently with probability ``fraction``.

    The choice is a hash of the seed, the file's name and the row's place in it, so the same seed
    on the same stored input gives the same sample however the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return stored.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def key_quality_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_quality_checks(read_raw_panel(spark, source_dir))


def deflation_guard_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deflation_guard_report(read_raw_panel(spark, source_dir))


def duplicate_key_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_key_rows(read_raw_panel(spark, source_dir))


def dedup_exact_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_exact_rows(read_raw_panel(spark, source_dir))


def multi_region_countries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return multi_region_countries(read_raw_panel(spark, source_dir))


def key_text_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_text_variants(read_raw_panel(spark, source_dir))


def column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(read_raw_panel(spark, source_dir))


def year_measure_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return year_measure_coverage(read_raw_panel(spark, source_dir))


def implausible_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return implausible_years(read_raw_panel(spark, source_dir))


def sample_panel_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_raw(sample_panel_rows(read_parquet_table(spark, source_dir, "happiness_index")))

