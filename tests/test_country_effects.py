"""Effects within countries, around inflation episodes, of growth and of changing members, against
plain Python over the same panel."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.plain_models import enriched_rows, mean
from wellpanel.plans import country_effects as effects
from wellpanel.schema import ENRICHED_COLUMNS

finite = lambda v: v is not None and math.isfinite(v)


def yearly(rows: list[tuple], place: int, keys: tuple[int, ...] = (0, 1)) -> dict:
    """The mean of one column for each country and year that have both."""
    found = defaultdict(list)
    for r in rows:
        if r[0] is not None and r[1] is not None:
            found[tuple(r[k] for k in keys)].append(r[place])
    return {k: mean(v) for k, v in found.items()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(folder):
    return enriched_rows(folder)


def test_effect_within_countries(spark, folder, rows):
    score, inflation, gdp = (yearly(rows, i) for i in (2, 3, 5))
    known = [k for k in score if finite(score[k]) and finite(inflation[k]) and finite(gdp[k])]
    countries, years = ({v: i for i, v in enumerate(sorted({k[j] for k in known}))} for j in (0, 1))
    if len(countries) < 2000:
        x = np.zeros((len(known), 2 + len(countries) + len(years)))
        for i, k in enumerate(known):
            x[i, [0, 1]] = inflation[k], gdp[k]
            x[i, 2 + countries[k[0]]] = x[i, 2 + len(countries) + years[k[1]]] = 1
        want = np.linalg.lstsq(x, np.array([score[k] for k in known]), rcond=None)[0][:2]
        found = effects.inflation_effect_within_countries_job(spark, folder).collect()
        assert [(r.term, r.n_obs, r.n_countries) for r in found] == [(t, len(known), len(countries)) for t in effects.TERMS]
        assert np.allclose([r.coefficient for r in found], want, rtol=1e-7, atol=1e-10)


def panel(spark, rows):
    """Rows of (Country, Year, Score, Avg_inflation, GDP_per_capita), made up for the test."""
    names = {"Country": "string", "Year": "long", "Score": "double", "Avg_inflation": "double", "GDP_per_capita": "double"}
    df = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in names.items()))
    return df.selectExpr(*(c if c in names else f"CAST(NULL AS {'string' if c == 'Continent' else 'double'}) AS {c}" for c in ENRICHED_COLUMNS))


def test_open_effects_are_null(spark):
    slopes = lambda rows: [r.coefficient for r in effects.inflation_effect_within_countries(panel(spark, rows)).collect()]
    assert slopes([]) == [None, None]
    assert slopes([("a", 2015, 5.0, 1.0, 1.0), ("b", 2016, 6.0, 2.0, 3.0)]) == [None, None]
    # GDP is a country's constant plus a year's, so only inflation can tell anything.
    grid = [(c, 2015 + y, c_ + y * 0.5 + 0.25 * c_ * y * y, c_ * y * y, 3.0 * c_ + y) for c, c_ in (("a", 1.0), ("b", 2.0), ("c", 5.0)) for y in range(4)]
    inflation, gdp = slopes(grid)
    assert inflation == pytest.approx(0.25) and gdp is None
    # Both terms say the same, so neither slope is determined.
    assert slopes([(*r[:4], 2 * r[3]) for r in grid]) == [None, None]


def test_scores_around_episodes(spark, folder, rows):
    score, inflation = yearly(rows, 2), yearly(rows, 3)
    high = {k for k, v in inflation.items() if v is not None and v > 10}
    changes = defaultdict(list)
    years = defaultdict(dict)
    for (country, year), v in score.items():
        if finite(v):
            years[country][year] = v
    for country, start in high:
        if (country, start - 1) not in high and start - 1 in years[country]:
            for year, v in years[country].items():
                changes[year - start].append(v - years[country][start - 1])
    found = effects.score_around_inflation_episodes_job(spark, folder)
    assert_same_rows([tuple(r) for r in found.collect()], [(k, len(v), sum(v) / len(v)) for k, v in changes.items()])


def test_happiness_versus_growth(spark, folder, rows):
    score, gdp = yearly(rows, 2), yearly(rows, 4)
    series, scores = defaultdict(list), defaultdict(list)
    for (country, year), v in gdp.items():
        if finite(v) and v > 0:
            series[country].append((year, v))
    for (country, _), v in score.items():
        if finite(v):
            scores[country].append(v)
    kept = {}
    for c, points in series.items():
        if len(points) > 1 and scores[c]:
            (y0, g0), (y1, g1) = min(points), max(points)
            kept[c] = 100 * ((g1 / g0) ** (1 / (y1 - y0)) - 1), sum(scores[c]) / len(scores[c])
    below = lambda i, v: sum(round(o[i], 9) < round(v, 9) for o in kept.values()) / max(len(kept) - 1, 1)
    want = [(c, g, s, below(0, g), below(1, s), below(1, s) - below(0, g)) for c, (g, s) in kept.items()]
    found = [tuple(r) for r in effects.happiness_versus_gdp_growth_job(spark, folder).collect()]
    assert_same_rows([r[:3] for r in found], [r[:3] for r in want], rel=1e-7)
    # A value can be rounded either way, which moves a percentile by one country.
    expected = {r[0]: r for r in want}
    assert all(abs(a - b) <= 2.01 / max(len(kept) - 1, 1) for r in found for a, b in zip(r[3:], expected[r[0]][3:], strict=True))


def test_continent_changes(spark, folder, rows):
    members = defaultdict(dict)
    for (continent, year, country), v in yearly(rows, 2, (11, 1, 0)).items():
        if finite(v):
            members[continent, year][country] = v
    average = lambda values: sum(values) / len(values)
    want = []
    for (continent, year), now in members.items():
        if earlier := [y for c, y in members if c == continent and y < year]:
            then = members[continent, max(earlier)]
            stay = now.keys() & then.keys()
            level, old = average(now.values()), average(then.values())
            parts = [None] * 3
            if stay:
                new_mean, old_mean = average([now[c] for c in stay]), average([then[c] for c in stay])
                parts = [new_mean - old_mean, level - new_mean, old_mean - old]
            want.append((continent, year, max(earlier), level - old, *parts, len(stay), len(now) - len(stay), len(then) - len(stay)))
    found = effects.continent_change_sources_job(spark, folder)
    assert_same_rows([tuple(r) for r in found.collect()], want)
