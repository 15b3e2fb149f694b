"""Analytical views of the enriched panel beyond the five core tables: regional GDP erosion,
continent profiles, category counts, latest rows, ranks, top movers and wide score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellpanel.functions import band, zero_filled_sum, non_null_count
from wellpanel.operators import broadcast_if_small, join_null_safe, rank_descending
from wellpanel.plans.model_jobs import enriched_panel
from wellpanel.plans.models import country_profile, yoy_changes
from wellpanel.schema import HAPPINESS_BANDS, HAPPINESS_DEFAULT, INFLATION_BANDS, INFLATION_DEFAULT
from wellpanel.sources.tables import read_raw_panel

PIVOT_YEARS = list(range(2015, 2024))
TOP_MOVES = 10


def continent_real_gdp_trends(enriched: DataFrame) -> DataFrame:
    """Mean real and nominal GDP per continent and year, their gap and the row count."""
    return enriched.groupBy("Continent", "Year").agg(
        F.avg("Real_GDP_per_capita").alias("avg_real_gdp"),
        F.avg("GDP_per_capita").alias("avg_nominal_gdp"),
        (F.avg("Real_GDP_per_capita") - F.avg("GDP_per_capita")).alias("real_minus_nominal"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def continent_profiles(enriched: DataFrame) -> DataFrame:
    """All-years profile per continent, with distinct countries and the profile categories."""
    agg = enriched.groupBy("Continent").agg(
        F.avg("Score").alias("avg_happiness_score"),
        F.avg("Avg_inflation").alias("avg_inflation"),
        F.avg("GDP_per_capita").alias("avg_nominal_gdp"),
        F.avg("Real_GDP_per_capita").alias("avg_real_gdp"),
        F.countDistinct("Country").alias("n_countries"),
    )
    return agg.select(
        "Continent",
        "avg_happiness_score",
        "avg_inflation",
        "avg_nominal_gdp",
        "avg_real_gdp",
        "n_countries",
        band("avg_inflation", INFLATION_BANDS, INFLATION_DEFAULT).alias("inflation_category"),
        band("avg_happiness_score", HAPPINESS_BANDS, HAPPINESS_DEFAULT).alias("happiness_category"),
    )


def category_distribution(profiles: DataFrame) -> DataFrame:
    """Number of country profiles per continent and category pair."""
    return profiles.groupBy("Continent", "inflation_category", "happiness_category").agg(
        F.count(F.lit(1)).alias("n_profiles")
    )


def latest_year_per_country(enriched: DataFrame) -> DataFrame:
    """Every row of each country's most recent year (rows with a NULL year are ignored).

    The latest year per country is a small aggregate; it is joined back to the rows, broadcast
    when its checked size allows, so no country is gathered into one task.
    """
    dated = enriched.where(F.col("Year").isNotNull())
    latest = broadcast_if_small(dated.groupBy("Country").agg(F.max("Year").alias("Year")))
    return join_null_safe(dated, latest, ["Country", "Year"], "left_semi")


def score_rank_within_continent_year(enriched: DataFrame) -> DataFrame:
    """Competition rank of each scored row within its continent and year (NaN ranks first)."""
    scored = enriched.where(F.col("Score").isNotNull())
    return rank_descending(
        scored,
        ["Continent", "Year"],
        "Score",
        ["Country", "Continent", "Year", "Score"],
        rank_col="score_rank",
        size_col="n_in_group",
    )


def top_score_changes_per_year(yoy: DataFrame, top: int = TOP_MOVES) -> DataFrame:
    """The ``top`` largest rises and drops of happiness score per year, ties at the edge kept.

    Ranks are computed on the distinct moves of each (year, direction), and only the moves
    that make the cut are joined back to the change rows.
    """
    change = F.col("Happiness_score_yoy")
    moves = yoy.where(change.isNotNull() & ~F.isnan(change) & (change != 0)).select(
        "Year",
        F.when(change > 0, F.lit("rise")).otherwise(F.lit("drop")).alias("direction"),
        "Country",
        "Happiness_score_yoy",
        F.abs(change).alias("_move"),
    )
    counts = moves.groupBy("Year", "direction", "_move").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("Year", "direction").orderBy(F.col("_move").desc())
    # At most this many distinct moves can make the cut, and Spark drops the rest before it shuffles.
    counts = counts.withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= top)
    above = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = counts.select("Year", "direction", "_move", (above + 1).cast("long").alias("change_rank"))
    ranks = broadcast_if_small(ranks.where(F.col("change_rank") <= top))
    joined = join_null_safe(moves, ranks, ["Year", "direction", "_move"])
    return joined.select("Year", "direction", "Country", "Happiness_score_yoy", "change_rank")


def continent_trend_changes(trends: DataFrame) -> DataFrame:
    """Change of each continent's yearly means since its previous year in the table."""
    w = Window.partitionBy("Continent").orderBy(F.col("Year").asc_nulls_first())
    lagged = trends.select(
        "Continent",
        "Year",
        F.lag("Year").over(w).alias("prev_year"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
        (F.col("Avg_happiness_score") - F.lag("Avg_happiness_score").over(w)).alias("score_change"),
        (F.col("Avg_gdp") - F.lag("Avg_gdp").over(w)).alias("gdp_change"),
        (F.col("Avg_inflation") - F.lag("Avg_inflation").over(w)).alias("inflation_change"),
    )
    return lagged.where("_has_prev").drop("_has_prev")


def score_by_year_pivot(enriched: DataFrame, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """One row per country with its mean score in each year of ``years``."""
    lo, hi = min(years), max(years)
    wide = (
        enriched.where(F.col("Year").between(lo, hi))
        .groupBy("Country")
        .pivot("Year", years)
        .agg(F.avg("Score"))
    )
    return wide.select("Country", *[F.col(str(y)).alias(f"score_{y}") for y in years])


def inflation_components(raw: DataFrame) -> DataFrame:
    """Per raw row, the zero-filled sum of the five inflation measures and how many exist."""
    measures = [
        "Headline_Consumer_Price_Inflation",
        "Energy_Consumer_Price_Inflation",
        "Food_Consumer_Price_Inflation",
        "Official_Core_Consumer_Price_Inflation",
        "Producer_Price_Inflation",
    ]
    return raw.select(
        "Country",
        "Year",
        zero_filled_sum(*measures).alias("inflation_sum"),
        non_null_count(*measures).alias("inflation_count"),
    )


def yearly_country_bands(enriched: DataFrame) -> DataFrame:
    """Each row labelled with the profile categories of its own inflation and score."""
    return enriched.select(
        "Country",
        "Year",
        "Continent",
        "Score",
        "Avg_inflation",
        band("Avg_inflation", INFLATION_BANDS, INFLATION_DEFAULT).alias("inflation_category"),
        band("Score", HAPPINESS_BANDS, HAPPINESS_DEFAULT).alias("happiness_category"),
    )


# Runnable jobs over a folder of Parquet tables.


def continent_real_gdp_trends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return continent_real_gdp_trends(enriched_panel(spark, source_dir))


def continent_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return continent_profiles(enriched_panel(spark, source_dir))


def category_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_distribution(country_profile(enriched_panel(spark, source_dir)))


def latest_year_per_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_year_per_country(enriched_panel(spark, source_dir))


def score_rank_within_continent_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_rank_within_continent_year(enriched_panel(spark, source_dir))


def top_score_changes_per_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_score_changes_per_year(yoy_changes(enriched_panel(spark, source_dir)))


def continent_trend_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from wellpanel.plans.models import continent_trends

    return continent_trend_changes(continent_trends(enriched_panel(spark, source_dir)))


def score_by_year_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_by_year_pivot(enriched_panel(spark, source_dir))


def inflation_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return inflation_components(read_raw_panel(spark, source_dir))


def yearly_country_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_country_bands(enriched_panel(spark, source_dir))
