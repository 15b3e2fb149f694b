"""What the dashboard shows beside the models: means for every filter setting, forecasts of each
country's score, and its distance from similar countries."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellpanel.functions import band, is_finite
from wellpanel.plans.model_jobs import enriched_panel
from wellpanel.plans.series import country_year_means
from wellpanel.schema import HAPPINESS_BANDS, HAPPINESS_DEFAULT, INFLATION_BANDS, INFLATION_DEFAULT
from wellpanel.sources.tables import DEFAULT_DATABASE, new_scratch_dir, publish_folder, publish_table, read_raw_panel, stored

FILTERS = ["Continent", "Year", "inflation_category", "happiness_category"]
#: The means that the dashboard shows and what they are taken of.
SHOWN = {"Avg_happiness_score": "Score", "Avg_gdp": "GDP_per_capita", "Avg_inflation": "Avg_inflation"}


def dashboard_cube(enriched: DataFrame) -> DataFrame:
    """Means and the number of countries for all values of all 16 subsets of the filters.

    filtered_by names the filters that are set; the others are NULL. The panel is added up for each
    country and full filter setting first, so subtotals are made from far fewer rows.
    """
    labels = {
        "inflation_category": band("Avg_inflation", INFLATION_BANDS, INFLATION_DEFAULT),
        "happiness_category": band("Score", HAPPINESS_BANDS, HAPPINESS_DEFAULT),
    }
    sums = [f(source).alias(f"{name}_{part}") for name, source in SHOWN.items() for part, f in (("sum", F.sum), ("n", F.count))]
    # All cells of a country lie in one task, so that its subtotals need no further shuffle.
    cells = enriched.withColumns(labels).groupBy(*FILTERS, "Country").agg(*sums).repartition("Country")
    settings = []
    for chosen in product([True, False], repeat=len(FILTERS)):
        names = F.lit(",".join(f for f, c in zip(FILTERS, chosen, strict=True) if c)).alias("filtered_by")
        values = [F.when(F.lit(c), F.col(f)).alias(f) for f, c in zip(FILTERS, chosen, strict=True)]
        settings.append(F.struct(names, *values))
    each = cells.select("Country", *(f"{n}_{part}" for n in SHOWN for part in ("sum", "n")), F.explode(F.array(*settings)).alias("setting"))
    added = [F.sum(f"{n}_{part}").alias(f"{n}_{part}") for n in SHOWN for part in ("sum", "n")]
    # One row for each country, so that counting them is exact and no task gets all rows of a setting.
    countries = each.groupBy("setting", "Country").agg(*added)
    totals = countries.groupBy("setting").agg(F.count("Country").alias("n_countries"), *added)
    return totals.select("setting.*", "n_countries", *(F.try_divide(f"{n}_sum", f"{n}_n").alias(n) for n in SHOWN))


def score_forecast(raw: DataFrame, first_year: int = 2015, last_year: int = 2023) -> DataFrame:
    """Forecasts of each country's mean score for last_year and the year after, from earlier years.

    A forecast lies between the country's last known score, the mean of its known scores and the
    mean of all countries. How far it goes from the first towards the others is fitted to the known
    scores of the years before forecast_year, each predicted from those before it. Forecasts of
    last_year can be held against the known scores of that year.
    """
    dated = raw.where(F.col("Country").isNotNull() & F.col("Year").between(first_year, last_year))
    scores = stored(country_year_means(dated, {"score": "Score"}).where(is_finite("score")))
    both = [_forecast(scores.where(F.col("Year") < year), year) for year in (last_year, last_year + 1)]
    return both[0].unionByName(both[1])


def _forecast(known: DataFrame, year: int) -> DataFrame:
    overall = known.agg(F.avg("score")).first()[0] or 0.0
    before = Window.partitionBy("Country").orderBy("Year").rowsBetween(Window.unboundedPreceding, -1)
    last = F.lag("score").over(Window.partitionBy("Country").orderBy("Year"))
    steps = known.select("score", last.alias("last"), F.avg("score").over(before).alias("mean")).where("last IS NOT NULL")
    towards = lambda last, mean: [mean - last, F.lit(overall) - last]
    x, y = towards(F.col("last"), F.col("mean")), F.col("score") - F.col("last")
    products = steps.agg(*(F.coalesce(F.sum(a * b), F.lit(0.0)) for a in x for b in (*x, y))).first()
    system = np.array(products, float).reshape(2, 3)
    # The small diagonal keeps the last score where there is nothing to learn from.
    shares = np.linalg.solve(system[:, :2] + 1e-6 * np.eye(2), system[:, 2])
    countries = known.groupBy("Country").agg(F.max(F.struct("Year", "score")).alias("last"), F.avg("score").alias("mean"))
    moves = towards(F.col("last.score"), F.col("mean"))
    predicted = F.col("last.score") + sum(float(round(s, 9)) * m for s, m in zip(shares, moves, strict=True))
    return countries.select(
        "Country", F.lit(year).cast("long").alias("forecast_year"), F.col("last.Year").alias("last_known_year"),
        F.col("last.score").alias("last_known_score"), F.round(predicted, 9).alias("predicted_score"),
    )


PROFILE = ["Real_GDP_per_capita", "Social_support", "Healthy_life_expectancy"]


def nearest_countries(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Each country's k most similar ones: Country, mean_score, peer, peer_score and distance.

    Similar means near in real GDP, social support and life expectancy, each in units of its
    standard deviation; ties go to the smaller name. Countries without a known mean of all four
    measures are left out; one without others has a single row without a peer.

    The space is halved into boxes of similarly many countries. Each place is first compared with
    the countries in its own box, and then with those in the other boxes that lie no further away
    than the peers found so far. The boxes come from a sample; the peers are exact with any boxes.
    """
    means = enriched.where("Country IS NOT NULL").groupBy("Country").agg(*(F.avg(c).alias(c) for c in (*PROFILE, "Score")))
    known = stored(means.where(is_finite("Score") & is_finite(PROFILE[0]) & is_finite(PROFILE[1]) & is_finite(PROFILE[2])))
    spread = known.agg(F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{f.__name__}_{c}") for c in PROFILE for f in (F.min, F.max, F.stddev_pop))).first()
    used = [c for c in PROFILE if spread["n"] and spread[f"min_{c}"] < spread[f"max_{c}"]]
    place = F.array(*((F.col(c) - spread[f"min_{c}"]) / spread[f"stddev_pop_{c}"] for c in used)).cast("array<double>")
    points = stored(known.select("Country", F.col("Score").alias("mean_score"), place.alias("place")))
    k = min(k, max(spread["n"] - 1, 0))
    if not k:
        return points.selectExpr("Country", "mean_score", "CAST(NULL AS string) AS peer", "CAST(NULL AS double) AS peer_score", "CAST(NULL AS double) AS distance")

    # Of countries at the same place, only the first k + 1 can be anyone's peers, and all of them
    # choose from the same k + 1 nearest.
    first = Window.partitionBy("place").orderBy("Country")
    peers = stored(points.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1))
    sample = points.sample(min(1.0, SAMPLED / spread["n"]), seed=0).select("place").toPandas()
    halvings = max(math.ceil(math.log2(spread["n"] / BOX_SIZE)), 0) if used else 0
    boxes = touched_boxes(*halved_space(_matrix(sample["place"], len(used)), halvings))
    there = peers.select(F.explode(boxes("place", F.lit(0.0))).alias("box"), "place", "Country", "mean_score").groupBy("box")
    search = lambda places: places.groupBy("box").cogroup(there).applyInPandas(_nearest_in_box(k + 1, len(used)), NEAR_SCHEMA)

    own = stored(search(peers.where("_n = 1").select(F.explode(boxes("place", F.lit(0.0))).alias("box"), "place")))
    further = own.where("rank = 0").select(F.explode(F.array_remove(boxes("place", "reach"), F.col("box"))).alias("box"), "place")
    ranked = F.array_sort(F.collect_list(F.struct("distance", "peer", "peer_score")))
    near = own.unionByName(search(further)).groupBy("place").agg(F.slice(ranked, 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda peer: peer["peer"] != F.col("Country")), 1, k)
    found = points.join(near, "place").select("Country", "mean_score", F.explode(others).alias("near"))
    return found.select("Country", "mean_score", "near.peer", "near.peer_score", "near.distance")


#: About so many countries share a box, and at most about so many are sampled to find the boxes.
BOX_SIZE, SAMPLED = 2_000, 200_000
#: The nearest countries of a place among those in a box, and how far any nearer ones can be.
NEAR_SCHEMA = "box long, place array<double>, rank long, reach double, distance double, peer string, peer_score double"


def _matrix(places: pd.Series, size: int) -> np.ndarray:
    return np.array(places.tolist(), float).reshape(len(places), size)


def halved_space(places: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts that halve the places, then both halves and so on: the axis and the position of each.
    Below cut i are cuts 2i + 1 and 2i + 2."""
    axes, positions, parts = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1), [places]
    for i in range(len(axes)):
        part = parts[i]
        if len(part):
            axes[i] = part.std(axis=0).argmax()
            positions[i] = np.median(part[:, axes[i]])
        below = part[:, axes[i]] <= positions[i]
        parts += [part[below], part[~below]]
    return axes, positions


def touched_boxes(axes: np.ndarray, positions: np.ndarray):
    """A column function: the boxes that lie within ``reach`` of a place."""

    @F.pandas_udf("array<bigint>")
    def boxes(place: pd.Series, reach: pd.Series) -> pd.Series:
        places, reaches = np.array(place.tolist(), float).reshape(len(place), -1) if len(place) else np.zeros((0, 1)), reach.to_numpy() * (1 + 1e-9)
        row, box = np.arange(len(places)), np.zeros(len(places), int)
        while len(box) and box[0] < len(axes):
            beyond = places[row, axes[box]] - positions[box]
            low, high = beyond <= reaches[row], beyond > -reaches[row]
            row, box = np.concatenate([row[low], row[high]]), np.concatenate([2 * box[low] + 1, 2 * box[high] + 2])
        order = np.argsort(row, kind="stable")
        return pd.Series(np.split(box[order], np.searchsorted(row[order], np.arange(1, len(places)))) if len(places) else [], dtype=object)

    return boxes


def _nearest_in_box(n: int, size: int):
    """The n nearest countries of each place among those in a box, ties to the smaller name."""

    def search(places: pd.DataFrame, countries: pd.DataFrame) -> pd.DataFrame:
        countries = countries.sort_values("Country")
        at, there = _matrix(places["place"], size), _matrix(countries["place"], size)
        found, step = [], max(1_000_000 // max(len(there), 1), 1)
        for start in range(0, len(at) if len(there) else 0, step):
            distance = np.sqrt(((at[start : start + step, None] - there) ** 2).sum(axis=2))
            furthest = np.partition(distance, n - 1, axis=1)[:, n - 1] if len(there) >= n else np.full(len(distance), np.inf)
            row, peer = np.nonzero(distance <= furthest[:, None])
            order = np.lexsort((peer, distance[row, peer], row))
            row, peer = row[order], peer[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, peer, rank = row[rank < n], peer[rank < n], rank[rank < n]
            found.append((start + row, peer, rank, furthest[row], distance[row, peer]))
        row, peer, rank, reach, distance = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, int)] * 5
        return pd.DataFrame({
            "box": places["box"].to_numpy()[row], "place": places["place"].to_numpy()[row], "rank": rank, "reach": reach.astype(float),
            "distance": distance.astype(float), "peer": countries["Country"].to_numpy()[peer], "peer_score": countries["mean_score"].to_numpy()[peer],
        })

    return search


def country_peers(enriched: DataFrame, peers_dir: str, k: int = 5) -> DataFrame:
    """Each country's mean score beside the mean of its peers, which are stored in peers_dir."""
    publish_folder(nearest_countries(enriched, k), peers_dir)
    peers = enriched.sparkSession.read.parquet(peers_dir)
    compared = peers.groupBy("Country").agg(F.first("mean_score").alias("mean_score"), F.avg("peer_score").alias("peer_score"))
    return compared.select("*", (F.col("mean_score") - F.col("peer_score")).alias("score_gap"))


def dashboard_cube_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the cube as table dashboard_cube, replacing the previous one."""
    return publish_table(dashboard_cube(enriched_panel(spark, source_dir)), database, "dashboard_cube")


def score_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_forecast(read_raw_panel(spark, source_dir))


def country_peers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The peers go to a new folder under the scratch root."""
    return country_peers(enriched_panel(spark, source_dir), new_scratch_dir(spark, "peers"))
