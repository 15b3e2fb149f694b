"""How happiness moves with inflation and GDP: inside countries, around their inflation episodes,
against their growth, and within continents whose members change.

Every job first reduces the panel to one row for each country and year, which combines within
tasks, so that very many rows of one country weigh on no later step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellpanel.functions import is_finite
from wellpanel.operators import rank_descending
from wellpanel.plans.model_jobs import enriched_panel
from wellpanel.plans.series import country_year_means, high_inflation_episodes
from wellpanel.sources.tables import stored

TERMS = ["Avg_inflation", "GDP_per_capita"]


def _yearly(enriched: DataFrame, *measures: str) -> DataFrame:
    """One row for each country and year with the means of some measures."""
    dated = enriched.where("Country IS NOT NULL AND Year IS NOT NULL")
    return country_year_means(dated, {m: m for m in measures})


def inflation_effect_within_countries(enriched: DataFrame) -> DataFrame:
    """Least squares of yearly score on inflation and GDP with an effect for each country and year.

    Returns a row for each term: coefficient, n_obs and n_countries. A coefficient is NULL where
    the data leave it open: without observations, or if the term doesn't vary beyond what country
    and year effects explain.

    Deviations from the means of a country are free of its effect. What is left is a system with
    one unknown for each year and two slopes. Spark adds up its products; the driver solves it.
    """
    known = _yearly(enriched, "Score", *TERMS).where(is_finite("Score") & is_finite(TERMS[0]) & is_finite(TERMS[1]))
    known = stored(known)
    size = known.agg(F.count(F.lit(1)).alias("n_obs"), F.count_distinct("Country").alias("n_countries")).first()
    slopes = _slopes(known) if size["n_obs"] else [None, None]
    rows = [(term, slope, size["n_obs"], size["n_countries"]) for term, slope in zip(TERMS, slopes, strict=True)]
    return enriched.sparkSession.createDataFrame(rows, "term string, coefficient double, n_obs long, n_countries long")


def _slopes(known: DataFrame) -> list[float | None]:
    own = Window.partitionBy("Country")
    names = [*TERMS, "Score"]
    centred = known.select("Country", "Year", *((F.col(c) - F.avg(c).over(own)).alias(c) for c in names))
    years = {r["Year"]: r for r in centred.groupBy("Year").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in names)).collect()}
    place = {year: i for i, year in enumerate(sorted(years))}
    by_year = np.array([[years[y][c] for c in names] for y in place])
    among = centred.agg(*(F.sum(F.col(a) * F.col(b)) for a in names for b in names)).first()
    products = np.array(among, float).reshape(3, 3)

    # Countries with the same years have the same centred year effects, so they are added up first.
    spans = known.groupBy("Country").agg(F.array_sort(F.collect_list("Year")).alias("years")).groupBy("years").count()
    each = spans.select(F.explode("years").alias("a"), "years", (F.col("count") / F.size("years")).alias("share"))
    shared = each.select("a", F.explode("years").alias("b"), "share").groupBy("a", "b").agg(F.sum("share").alias("share"))
    effects = np.diag([float(years[y]["n"]) for y in place])
    for r in shared.collect():
        effects[place[r["a"]], place[r["b"]]] -= r["share"]

    # Take the year effects out of the products. Scaled to a unit diagonal, the system shows which
    # groups of years no country connects.
    scale = 1 / np.sqrt(np.maximum(np.diag(effects), 1e-300))
    explained = by_year.T @ (scale[:, None] * np.linalg.pinv(scale[:, None] * effects * scale, rcond=1e-10, hermitian=True) * scale) @ by_year
    left = products - explained
    spread = np.sqrt(np.maximum(np.diag(products)[:2], 1e-300))
    system, target = left[:2, :2] / np.outer(spread, spread), left[:2, 2] / spread
    values, axes = np.linalg.eigh(system)
    sound = values > 1e-10
    solution = axes[:, sound] @ (axes[:, sound].T @ target / values[sound])
    # A slope is open if it has a part in a direction along which nothing varies.
    open_part = np.abs(axes[:, ~sound]).max(axis=1, initial=0.0)
    return [float(s / w) if o < 1e-5 else None for s, w, o in zip(solution, spread, open_part, strict=True)]


def score_around_inflation_episodes(enriched: DataFrame) -> DataFrame:
    """Mean change of the score since the year before an episode of high inflation, by the number
    of years since its start: offset, n_episodes and mean_score_change.

    Episodes whose country has no known score in the year before are left out.
    """
    scores = stored(_yearly(enriched, "Score").where(is_finite("Score")))
    episodes = high_inflation_episodes(enriched).select("Country", "start_year")
    before = scores.select("Country", (F.col("Year") + 1).alias("start_year"), F.col("Score").alias("base"))
    based = episodes.join(before, ["Country", "start_year"])
    change = based.join(scores, "Country").select((F.col("Year") - F.col("start_year")).alias("offset"), (F.col("Score") - F.col("base")).alias("change"))
    return change.groupBy("offset").agg(F.count(F.lit(1)).alias("n_episodes"), F.avg("change").alias("mean_score_change"))


def happiness_versus_gdp_growth(enriched: DataFrame) -> DataFrame:
    """Each country's constant yearly growth of real GDP beside its mean score, and how many of the
    other countries have less of either.

    Growth leads from the first known positive real GDP to the last one. Countries with fewer than
    two such years, or without a known score, are left out. Percentiles compare values rounded to
    nine decimals; percentile_gap is above 0 where a country is happier than its growth suggests.
    """
    yearly = _yearly(enriched, "Real_GDP_per_capita", "Score")
    gdp = F.col("Real_GDP_per_capita")
    point = F.when(is_finite(gdp) & (gdp > 0), F.struct("Year", gdp.alias("gdp")))
    ends = yearly.groupBy("Country").agg(F.min(point).alias("first"), F.max(point).alias("last"), F.avg(F.when(is_finite("Score"), F.col("Score"))).alias("mean_score"))
    ends = ends.where("first.Year < last.Year AND mean_score IS NOT NULL")
    yearly_log = (F.log(F.col("last.gdp")) - F.log(F.col("first.gdp"))) / (F.col("last.Year") - F.col("first.Year"))
    countries = stored(ends.select("Country", (100 * F.expm1(yearly_log)).alias("annual_growth_pct"), "mean_score"))
    growth, score = (_share_below(countries, c, name) for c, name in (("annual_growth_pct", "growth_percentile"), ("mean_score", "score_percentile")))
    gap = (F.col("score_percentile") - F.col("growth_percentile")).alias("percentile_gap")
    return countries.join(growth, "Country").join(score, "Country").select("*", gap)


def _share_below(countries: DataFrame, value: str, name: str) -> DataFrame:
    """For each country, the share of the others with a smaller value."""
    falling = countries.select(F.lit(0).alias("all"), (-F.round(value, 9)).alias("value"), "Country")
    ranked = rank_descending(falling, ["all"], "value", ["all", "value", "Country"])
    return ranked.select("Country", F.coalesce(F.try_divide(F.col("rank") - 1, F.col("n_in_group") - 1), F.lit(0.0)).alias(name))


def continent_change_sources(enriched: DataFrame) -> DataFrame:
    """Each continent's change of mean score since its previous year, split by where it comes from.

    stayer_change is the change of the countries present in both years, entry_effect and
    exit_effect what those that came and went add to it. The three are NULL without stayers.
    """
    yearly = enriched.where("Year IS NOT NULL AND Country IS NOT NULL").groupBy("Continent", "Year", "Country").agg(F.avg("Score").alias("score"))
    own = Window.partitionBy("Continent", "Country").orderBy("Year")
    members = yearly.where(is_finite("score")).select(
        "Continent", "Year", "score", F.lag("Year").over(own).alias("since"), F.lag("score").over(own).alias("old")
    )
    # One row for each year in which members were last seen; the one of the previous year has the stayers.
    groups = members.groupBy("Continent", "Year", "since").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.sum("old").alias("old"))
    at_since = lambda c: F.map_from_entries(F.collect_list(F.when(F.col("since").isNotNull(), F.struct("since", c))))
    levels = groups.groupBy("Continent", "Year").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("level"), at_since(F.struct("n", "total", "old")).alias("stayers")
    )
    by_year = Window.partitionBy("Continent").orderBy("Year")
    before = [F.lag(c).over(by_year).alias(name) for c, name in (("Year", "prev_year"), ("n", "prev_n"), ("level", "prev_level"))]
    pairs = levels.select("*", *before).where("prev_year IS NOT NULL").withColumn("both", F.try_element_at("stayers", F.col("prev_year")))
    now, then, n_both = (F.col("both.total") / F.col("both.n"), F.col("both.old") / F.col("both.n"), F.coalesce(F.col("both.n"), F.lit(0)))
    return pairs.select(
        "Continent", "Year", "prev_year",
        _settled(F.col("level") - F.col("prev_level")).alias("total_change"), _settled(now - then).alias("stayer_change"),
        _settled(F.col("level") - now).alias("entry_effect"), _settled(then - F.col("prev_level")).alias("exit_effect"),
        n_both.alias("n_stayers"), (F.col("n") - n_both).alias("n_entered"), (F.col("prev_n") - n_both).alias("n_left"),
    )


def _settled(change: Column) -> Column:
    """0 for what is only a rounding error."""
    return F.when(F.abs(change) <= 1e-9, F.lit(0.0)).otherwise(change)


def inflation_effect_within_countries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return inflation_effect_within_countries(enriched_panel(spark, source_dir))


def score_around_inflation_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_around_inflation_episodes(enriched_panel(spark, source_dir))


def happiness_versus_gdp_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return happiness_versus_gdp_growth(enriched_panel(spark, source_dir))


def continent_change_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return continent_change_sources(enriched_panel(spark, source_dir))
