"""The staging view and the five derived panel tables.

    happiness_index (raw) -> stg_happiness (view) -> happiness_index_inflation
        -> continent_annual_trends, country_yoy_changes,
           happiness_inflation_analysis, multi_year_averages

Each model is a ``DataFrame -> DataFrame`` function; no model runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.functions import band, deflate, deflation_guard, ratio, row_mean, surrogate_key
from wellpanel.operators import frequent_groups, previous_values, require_not_null
from wellpanel.schema import (
    HAPPINESS_BANDS,
    HAPPINESS_DEFAULT,
    INFLATION_BANDS,
    INFLATION_DEFAULT,
    INFLATION_MEASURES,
    KEY_SEPARATOR,
    NULL_KEY_TOKEN,
    RAW_NAMES,
    STAGING_RENAMES,
)


def stage(raw: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """stg_happiness: every raw row, a deterministic key from (Country, Year), shorter names.

    No row is removed or cleaned; NULL keys and repeated rows stay. ``also`` names further
    columns of ``raw`` to pass on.
    """
    return raw.select(
        surrogate_key("Country", "Year").alias("happiness_id"),
        # Unchanged names are not re-aliased: a self-alias would make otherwise identical
        # subplans differ and stop Spark from reusing their shuffles.
        *[F.col(n).alias(STAGING_RENAMES[n]) if n in STAGING_RENAMES else F.col(n) for n in RAW_NAMES],
        *also,
    )


def staging_sql(source_table: str) -> str:
    """The staging projection as SQL text over a catalog table, for a persistent view.

    Same key recipe and names as :func:`stage`; the test suite checks the two agree.
    """
    parts = ", ".join(f"coalesce(CAST(`{c}` AS STRING), '{NULL_KEY_TOKEN}')" for c in ["Country", "Year"])
    key = f"md5(concat_ws('{KEY_SEPARATOR}', {parts}))"
    cols = ", ".join(f"`{n}` AS `{STAGING_RENAMES[n]}`" if n in STAGING_RENAMES else f"`{n}`" for n in RAW_NAMES)
    return f"SELECT {key} AS happiness_id, {cols} FROM {source_table}"


def enrich(staged: DataFrame, strict: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """happiness_index_inflation: mean inflation and real GDP per row; every row kept.

    ``Avg_inflation`` is the unweighted mean of whichever of the five inflation measures are
    present (NULL when none is). ``Real_GDP_per_capita`` deflates nominal GDP by the row's own
    deflator; with ``strict`` a deflator of -100 on a row with GDP fails the job, whichever
    columns later steps use. ``also`` names further columns to pass on.
    """
    if strict:
        staged = staged.where(deflation_guard("GDP_per_Capita", "GDP_deflator"))
    return staged.select(
        "Country",
        "Year",
        "Score",
        row_mean(*INFLATION_MEASURES).alias("Avg_inflation"),
        deflate("GDP_per_Capita", "GDP_deflator", strict=False).alias("Real_GDP_per_capita"),
        F.col("GDP_per_Capita").alias("GDP_per_capita"),
        F.col("Social_Support").alias("Social_support"),
        "Healthy_life_expectancy",
        "Freedom",
        "Generosity",
        "Corruption_perception",
        "Continent",
        *also,
    )


def continent_trends(enriched: DataFrame) -> DataFrame:
    """continent_annual_trends: unweighted means of score, nominal GDP and inflation per
    continent and year, ordered by year then continent (NULLs first)."""
    return (
        enriched.groupBy("Continent", "Year")
        .agg(
            F.avg("Score").alias("Avg_happiness_score"),
            F.avg("GDP_per_capita").alias("Avg_gdp"),
            F.avg("Avg_inflation").alias("Avg_inflation"),
        )
        .orderBy(F.col("Year").asc_nulls_first(), F.col("Continent").asc_nulls_first())
    )


def previous_year_values(enriched: DataFrame, frequent: list[int] | None = None) -> DataFrame:
    """Every row with the score, nominal GDP and mean inflation of its country's previous row
    (by year, NULL years first, gaps ignored, ties in any order). ``frequent`` is what
    ``frequent_groups`` found for the countries, and saves shuffles."""
    return previous_values(
        enriched, "Country", "Year", ["Score", "GDP_per_capita", "Avg_inflation"], frequent=frequent
    ).select(
        "Country",
        "Year",
        "Score",
        "GDP_per_capita",
        "Avg_inflation",
        F.col("prev_Score").alias("prev_score"),
        F.col("prev_GDP_per_capita").alias("prev_gdp"),
        F.col("prev_Avg_inflation").alias("prev_inflation"),
    )


def yoy_changes(enriched: DataFrame, frequent: list[int] | None = None) -> DataFrame:
    """country_yoy_changes: change since the country's previous row, kept only when that
    previous row has a score. A row's own NULL score stays, with a NULL change."""
    prev = previous_year_values(enriched, frequent)
    return prev.where(F.col("prev_score").isNotNull()).select(
        "Country",
        "Year",
        (F.col("Score") - F.col("prev_score")).alias("Happiness_score_yoy"),
        (F.col("GDP_per_capita") - F.col("prev_gdp")).alias("GDP_yoy"),
        (F.col("Avg_inflation") - F.col("prev_inflation")).alias("Inflation_yoy"),
    )


def counted_yoy_changes(enriched: DataFrame) -> DataFrame:
    """country_yoy_changes, after a count of the rows of each country."""
    return yoy_changes(enriched, frequent_groups(enriched, "Country"))


def ratio_analysis(enriched: DataFrame) -> DataFrame:
    """happiness_inflation_analysis: score per unit of inflation and of nominal GDP, for rows
    with score, GDP and inflation present (NaN counts as present)."""
    kept = require_not_null(enriched, ["Score", "GDP_per_capita", "Avg_inflation"])
    return kept.select(
        "Country",
        "Year",
        "Score",
        ratio("Score", "Avg_inflation").alias("happiness_per_inflation_ratio"),
        ratio("Score", "GDP_per_capita").alias("happiness_per_gdp_ratio"),
        "GDP_per_capita",
        "Real_GDP_per_capita",
        "Social_support",
        "Healthy_life_expectancy",
        "Avg_inflation",
    )


def profile_measures() -> list:
    """The aggregate columns shared by country and continent profiles."""
    return [
        F.avg("Score").alias("avg_happiness_score"),
        F.avg("Avg_inflation").alias("avg_inflation"),
        F.max("Avg_inflation").alias("max_inflation"),
        F.min("Avg_inflation").alias("min_inflation"),
        F.avg("GDP_per_capita").alias("avg_nominal_gdp"),
        F.avg("Real_GDP_per_capita").alias("avg_real_gdp"),
        F.avg("Social_support").alias("avg_social_support"),
        F.avg("Healthy_life_expectancy").alias("avg_life_expectancy"),
    ]


def finish_profile(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Add the impact, the two ratios of means and the two category labels to profile means."""
    return agg.select(
        *keys,
        "avg_happiness_score",
        "avg_inflation",
        "max_inflation",
        "min_inflation",
        "avg_nominal_gdp",
        "avg_real_gdp",
        (F.col("avg_real_gdp") - F.col("avg_nominal_gdp")).alias("avg_inflation_impact"),
        "avg_social_support",
        "avg_life_expectancy",
        ratio("avg_happiness_score", "avg_inflation").alias("happiness_per_inflation_ratio"),
        ratio("avg_real_gdp", "avg_nominal_gdp").alias("purchasing_power_ratio"),
        band("avg_inflation", INFLATION_BANDS, INFLATION_DEFAULT).alias("inflation_category"),
        band("avg_happiness_score", HAPPINESS_BANDS, HAPPINESS_DEFAULT).alias("happiness_category"),
    )


def country_profile(enriched: DataFrame) -> DataFrame:
    """multi_year_averages: all-years profile per (Country, Continent) with an inflation range,
    the real-minus-nominal GDP gap, two ratios of means and two category labels."""
    agg = enriched.groupBy("Country", "Continent").agg(*profile_measures())
    return finish_profile(agg, ["Country", "Continent"])


