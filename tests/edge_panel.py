"""A 13-row edge panel, invented for the tests, with hand-computed expected model rows.

It covers one to five inflation measures present, a gap in years, NULL deflator, score and GDP,
zero inflation and GDP, a NULL year, a NULL country, a country under two continents (one NULL),
and means that land exactly on category bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellpanel.schema import RAW_SCHEMA

N = None

# Made-up rows: Country, Year, headline, energy, food, core, producer, deflator, region,
# score, gdp, social, health, freedom, generosity, corruption.
EDGE_ROWS = [
    ("Aland", 2015, 2.0, 4.0, 6.0, 8.0, 10.0, 25.0, "North", 7.5, 1.25, 1.0, 0.75, 0.5, 0.25, 0.125),
    ("Aland", 2016, 4.0, N, N, N, N, 0.0, "North", 7.0, 1.5, 1.25, 0.5, 0.5, 0.25, 0.125),
    ("Aland", 2019, 5.0, N, 5.0, N, N, N, "North", 6.5, 1.75, N, 1.0, 0.5, 0.25, 0.125),
    ("Borduria", 2015, N, N, N, N, N, N, "North", 6.0, 1.0, 0.5, 0.5, 0.5, 0.25, 0.125),
    ("Carpania", 2015, -2.0, 2.0, N, N, N, 0.0, "South", 5.0, 0.0, 0.5, 0.25, 0.5, 0.25, 0.125),
    ("Drovia", 2015, 16.0, N, N, N, N, 100.0, "South", 4.0, 0.5, 0.25, 0.25, 0.5, 0.25, 0.125),
    ("Drovia", 2016, N, N, 12.0, N, N, 100.0, "South", N, 0.75, 0.25, 0.25, 0.5, 0.25, 0.125),
    ("Drovia", 2017, N, N, N, 20.0, N, 100.0, "South", 5.0, 1.0, 0.25, 0.25, 0.5, 0.25, 0.125),
    ("Elbia", 2015, N, N, N, N, 10.0, -50.0, "South", 7.5, 1.0, 1.0, 1.0, 0.5, 0.25, 0.125),
    ("Elbia", 2016, -2.5, N, N, N, N, 0.0, N, 5.5, N, 1.0, 1.0, 0.5, 0.25, 0.125),
    ("Florin", N, 1.0, N, N, N, N, 0.0, "North", 4.5, 1.0, 1.0, 1.0, 0.5, 0.25, 0.125),
    ("Florin", 2015, 2.0, N, N, N, N, 0.0, "North", 6.0, 1.5, 1.0, 1.0, 0.5, 0.25, 0.125),
    (N, 2015, 6.0, N, N, N, N, 0.0, "South", N, 0.5, N, N, N, N, N),
]

# (Country, Year, Score, Avg_inflation, Real_GDP_per_capita)
EXPECTED_ENRICHED = [
    ("Aland", 2015, 7.5, 6.0, 1.0),
    ("Aland", 2016, 7.0, 4.0, 1.5),
    ("Aland", 2019, 6.5, 5.0, N),
    ("Borduria", 2015, 6.0, N, N),
    ("Carpania", 2015, 5.0, 0.0, 0.0),
    ("Drovia", 2015, 4.0, 16.0, 0.25),
    ("Drovia", 2016, N, 12.0, 0.375),
    ("Drovia", 2017, 5.0, 20.0, 0.5),
    ("Elbia", 2015, 7.5, 10.0, 2.0),
    ("Elbia", 2016, 5.5, -2.5, N),
    ("Florin", N, 4.5, 1.0, 1.0),
    ("Florin", 2015, 6.0, 2.0, 1.5),
    (N, 2015, N, 6.0, 0.5),
]

# Continent, Year, Avg_happiness_score, Avg_gdp, Avg_inflation, in the stored order.
EXPECTED_TRENDS = [
    ("North", N, 4.5, 1.0, 1.0),
    ("North", 2015, 6.5, 1.25, 4.0),
    ("South", 2015, 5.5, 0.5, 8.0),
    (N, 2016, 5.5, N, -2.5),
    ("North", 2016, 7.0, 1.5, 4.0),
    ("South", 2016, N, 0.75, 12.0),
    ("South", 2017, 5.0, 1.0, 20.0),
    ("North", 2019, 6.5, 1.75, 5.0),
]

EXPECTED_YOY = [
    ("Aland", 2016, -0.5, 0.25, -2.0),
    ("Aland", 2019, -0.5, 0.25, 1.0),
    ("Drovia", 2016, N, 0.25, -4.0),
    ("Elbia", 2016, -2.0, N, -12.5),
    ("Florin", 2015, 1.5, 0.5, 1.0),
]

# Country, Continent, avg score, avg/max/min inflation, nominal, real, impact, social, life,
# happiness per inflation, purchasing power, inflation category, happiness category.
EXPECTED_PROFILES = [
    ("Aland", "North", 7.0, 5.0, 6.0, 4.0, 1.5, 1.25, -0.25, 1.125, 0.75, 1.4, 0.8333333333333334, "Low Inflation", "Happy"),
    ("Borduria", "North", 6.0, N, N, N, 1.0, N, N, 0.5, 0.5, N, N, "Deflationary", "Neutral"),
    ("Carpania", "South", 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5, 0.25, N, N, "Deflationary", "Unhappy"),
    ("Drovia", "South", 4.5, 16.0, 20.0, 12.0, 0.75, 0.375, -0.375, 0.25, 0.25, 0.28125, 0.5, "High Inflation", "Unhappy"),
    ("Elbia", "South", 7.5, 10.0, 10.0, 10.0, 1.0, 2.0, 1.0, 1.0, 1.0, 0.75, 2.0, "Moderate Inflation", "Very Happy"),
    ("Elbia", N, 5.5, -2.5, -2.5, -2.5, N, N, N, 1.0, 1.0, -2.2, N, "Deflationary", "Neutral"),
    ("Florin", "North", 5.25, 1.5, 2.0, 1.0, 1.25, 1.25, 0.0, 1.0, 1.0, 3.5, 1.0, "Low Inflation", "Neutral"),
    (N, "South", N, 6.0, 6.0, 6.0, 0.5, 0.5, 0.0, N, N, N, 1.0, "Moderate Inflation", "Unhappy"),
]


def edge_panel(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(EDGE_ROWS + (extra or []), RAW_SCHEMA)
