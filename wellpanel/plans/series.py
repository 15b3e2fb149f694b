"""Per-country yearly series: first-to-last change, growth rates, gaps, chained price level,
high-inflation episodes, category transitions and interpolated scores.

Every job first reduces the panel to one row per (Country, Year) with an aggregation, which
combines map-side, so a country with very many rows still reaches the windows as one short
row per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellpanel.functions import band, is_finite
from wellpanel.plans.model_jobs import enriched_panel
from wellpanel.schema import INFLATION_BANDS, INFLATION_DEFAULT
from wellpanel.sources.tables import read_raw_panel


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("Country").isNotNull() & F.col("Year").isNotNull())


def _by_year() -> Window:
    return Window.partitionBy("Country").orderBy("Year")


def country_year_means(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """One row per (Country, Year) with the mean of each measure (``{output: input}``)."""
    return df.groupBy("Country", "Year").agg(*[F.avg(src).alias(out) for out, src in measures.items()])


def first_last_change(enriched: DataFrame) -> DataFrame:
    """Per country: first and last year, distinct years, and last-minus-first yearly means."""
    cy = country_year_means(
        _dated(enriched), {"s": "Score", "g": "GDP_per_capita", "i": "Avg_inflation"}
    )
    point = F.struct("Year", "s", "g", "i")
    per = cy.groupBy("Country").agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.min(point).alias("_first"),
        F.max(point).alias("_last"),
    )
    return per.select(
        "Country",
        "first_year",
        "last_year",
        "n_years",
        (F.col("_last.s") - F.col("_first.s")).alias("score_change"),
        (F.col("_last.g") - F.col("_first.g")).alias("gdp_change"),
        (F.col("_last.i") - F.col("_first.i")).alias("inflation_change"),
    )


def gdp_growth_rates(enriched: DataFrame) -> DataFrame:
    """Percentage growth of yearly mean real GDP since the country's previous year with data."""
    base = _dated(enriched).where(F.col("Real_GDP_per_capita").isNotNull())
    cy = country_year_means(base, {"real_gdp": "Real_GDP_per_capita"})
    w = _by_year()
    lagged = cy.select(
        "Country",
        "Year",
        F.lag("Year").over(w).alias("prev_year"),
        "real_gdp",
        F.lag("real_gdp").over(w).alias("prev_real_gdp"),
    ).where(F.col("prev_year").isNotNull())
    growth = F.lit(100.0) * (F.try_divide(F.col("real_gdp"), F.col("prev_real_gdp")) - F.lit(1.0))
    return lagged.select("Country", "Year", "prev_year", "real_gdp", "prev_real_gdp", growth.alias("growth_pct"))


def country_year_gaps(raw: DataFrame, from_year: int = 2015, to_year: int = 2023) -> DataFrame:
    """Years missing strictly inside each country's span of years in ``[from_year, to_year]``.

    The distinct years of one country are bounded by the width of the range, so collecting
    them per country is bounded too.
    """
    years = (
        raw.where(F.col("Country").isNotNull() & F.col("Year").between(from_year, to_year))
        .groupBy("Country")
        .agg(F.min("Year").alias("lo"), F.max("Year").alias("hi"), F.collect_set("Year").alias("seen"))
    )
    inside = F.when(
        F.col("hi") - F.col("lo") >= 2, F.sequence(F.col("lo") + 1, F.col("hi") - 1)
    ).otherwise(F.array().cast("array<bigint>"))
    return years.select(
        "Country", F.explode(F.array_except(inside, F.col("seen"))).alias("missing_year")
    )


def yearly_inflation(enriched: DataFrame) -> DataFrame:
    """Mean of Avg_inflation per (Country, Year), skipping NULLs; NaN if any value is NaN."""
    return country_year_means(_dated(enriched), {"inflation": "Avg_inflation"})


def chained_price_level(enriched: DataFrame) -> DataFrame:
    """A price index per country: 100 times the running product of (1 + inflation / 100) over
    its years in order, a year without inflation contributing a factor of 1."""
    cy = yearly_inflation(enriched)
    factor = F.coalesce(F.lit(1.0) + F.col("inflation") / F.lit(100.0), F.lit(1.0))
    running = _by_year().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cy.select(
        "Country", "Year", "inflation", (F.lit(100.0) * F.product(factor).over(running)).alias("price_level")
    )


def high_inflation_episodes(enriched: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Maximal runs of consecutive calendar years whose yearly mean inflation exceeds
    ``threshold``: start, end, length and peak."""
    cy = yearly_inflation(enriched)
    x = F.col("inflation")
    high = cy.where(x.isNotNull() & ~F.isnan(x) & (x > F.lit(threshold)))
    run = F.col("Year") - F.row_number().over(_by_year())
    runs = high.select("Country", "Year", "inflation", run.alias("_run"))
    return runs.groupBy("Country", "_run").agg(
        F.min("Year").alias("start_year"),
        F.max("Year").alias("end_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.max("inflation").alias("peak_inflation"),
    ).drop("_run")


def category_transitions(enriched: DataFrame) -> DataFrame:
    """Years whose inflation category differs from the country's previous year with data."""
    return transitions(yearly_inflation(enriched))


def transitions(yearly: DataFrame) -> DataFrame:
    """The same from one row per country and year with its ``inflation``."""
    cy = yearly.select(
        "Country", "Year", band("inflation", INFLATION_BANDS, INFLATION_DEFAULT).alias("category")
    )
    w = _by_year()
    lagged = cy.select(
        "Country",
        "Year",
        F.lag("Year").over(w).alias("from_year"),
        F.lag("category").over(w).alias("from_category"),
        F.col("category").alias("to_category"),
    )
    return lagged.where(F.col("from_year").isNotNull() & (F.col("from_category") != F.col("to_category")))


def _interpolate(y0: Column, s0: Column, y1: Column, s1: Column, y: Column) -> Column:
    return s0 + (s1 - s0) * (y - y0).cast("double") / (y1 - y0).cast("double")


def score_gap_interpolation(enriched: DataFrame) -> DataFrame:
    """Known yearly mean scores plus straight-line estimates for years missing between two
    known years of the same country."""
    known = country_year_means(
        _dated(enriched).where(is_finite("Score")), {"score": "Score"}
    )
    w = _by_year()
    nxt = known.select(
        "Country", "Year", "score", F.lead("Year").over(w).alias("_y1"), F.lead("score").over(w).alias("_s1")
    )
    filled = nxt.where(F.col("_y1") - F.col("Year") >= 2).select(
        "Country",
        F.col("Year").alias("_y0"),
        F.col("score").alias("_s0"),
        "_y1",
        "_s1",
        F.explode(F.sequence(F.col("Year") + 1, F.col("_y1") - 1)).alias("Year"),
    )
    filled = filled.select(
        "Country",
        "Year",
        _interpolate(F.col("_y0"), F.col("_s0"), F.col("_y1"), F.col("_s1"), F.col("Year")).alias("score"),
        F.lit(True).alias("interpolated"),
    )
    return known.select("Country", "Year", "score", F.lit(False).alias("interpolated")).unionByName(filled)


def first_last_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_last_change(enriched_panel(spark, source_dir))


def gdp_growth_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gdp_growth_rates(enriched_panel(spark, source_dir))


def country_year_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_year_gaps(read_raw_panel(spark, source_dir))


def chained_price_level_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return chained_price_level(enriched_panel(spark, source_dir))


def high_inflation_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return high_inflation_episodes(enriched_panel(spark, source_dir))


def category_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_transitions(enriched_panel(spark, source_dir))


def score_gap_interpolation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_gap_interpolation(enriched_panel(spark, source_dir))
