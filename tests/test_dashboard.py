"""The filter cube, forecasts and peers against plain Python over the same panel."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.plain_models import band, enriched_rows, mean
from tests.test_country_effects import panel, yearly
from wellpanel.plans import dashboard
from wellpanel.schema import ENRICHED_COLUMNS
from wellpanel.sources.tables import read_raw_panel

finite = lambda v: v is not None and math.isfinite(v)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def test_cube(spark, folder):
    groups = defaultdict(list)
    for r in enriched_rows(folder):
        labels = (
            band(r[3], [(10, "High Inflation"), (5, "Moderate Inflation"), (0, "Low Inflation")], "Deflationary"),
            band(r[2], [(7, "Very Happy"), (6, "Happy"), (5, "Neutral")], "Unhappy"),
        )
        values = (r[11], r[1], *labels)
        for chosen in (c for n in range(5) for c in combinations(range(4), n)):
            groups[",".join(dashboard.FILTERS[i] for i in chosen), *(v if i in chosen else None for i, v in enumerate(values))].append(r)
    want = [(*key, len({r[0] for r in rows} - {None}), *(mean([r[i] for r in rows]) for i in (2, 5, 3))) for key, rows in groups.items()]
    assert_same_rows([tuple(r) for r in dashboard.dashboard_cube_job(spark, folder).collect()], want, rel=1e-7)


def test_forecasts(spark, data_root):
    raw = read_raw_panel(spark, f"{data_root}/sf0.01")
    found = {(r.Country, r.forecast_year): r for r in dashboard.score_forecast(raw).collect()}
    scores = defaultdict(dict)
    for (country, year), v in yearly(enriched_rows(f"{data_root}/sf0.01"), 2).items():
        if finite(v) and 2015 <= year <= 2023:
            scores[country][year] = v
    known = {(c, f): max(y for y in s if y < f) for c, s in scores.items() for f in (2023, 2024) if min(s) < f}
    assert {k: r.last_known_year for k, r in found.items()} == known
    assert all(math.isclose(r.last_known_score, scores[c][known[c, f]], rel_tol=1e-9) and finite(r.predicted_score) for (c, f), r in found.items())
    told = [(r, scores[c][2023]) for (c, f), r in found.items() if f == 2023 and 2023 in scores[c]]
    error = lambda name: np.mean([abs(r[name] - v) for r, v in told])
    assert len(told) >= 100 and error("predicted_score") <= 0.95 * error("last_known_score")
    # Later rows change nothing in earlier forecasts.
    again = dashboard.score_forecast(raw.where("Year < 2023 OR Country LIKE 'A%'")).where("forecast_year = 2023").collect()
    assert all(r == found[r.Country, 2023] for r in again) and len(again) == sum(f == 2023 for _, f in found)
    assert dashboard.score_forecast(raw.where("false")).count() == 0


def plain_peers(rows: list[tuple], k: int = 5) -> list[tuple]:
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    means = {c: [mean([r[i] for r in rs]) for i in (4, 6, 7, 2)] for c, rs in groups.items() if c is not None}
    names = sorted(c for c, m in means.items() if all(map(finite, m)))
    at, scores = np.array([means[c][:3] for c in names]).reshape(-1, 3), np.array([means[c][3] for c in names])
    spread = at.std(axis=0) if names else np.ones(3)
    at = at[:, spread > 1e-12] / spread[spread > 1e-12]
    found = []
    for i, c in enumerate(names):
        others = [j for j in np.argsort(np.sqrt(((at - at[i]) ** 2).sum(axis=1)).round(12), kind="stable") if j != i][:k]
        peer = scores[others].mean() if others else None
        found.append((c, scores[i], peer, scores[i] - peer if others else None))
    return found


def test_peers(spark, folder, tmp_dir):
    found = dashboard.country_peers_job(spark, folder)
    assert_same_rows([tuple(r) for r in found.collect()], plain_peers(enriched_rows(folder)), rel=1e-7)


def test_peers_at_the_same_place(spark, tmp_dir):
    rows = [(f"c{i:03}", 2020, float(i % 7), 1.0, 1.0) for i in range(90)]
    for n, place in ((90, "CAST(substr(Country, 4) AS double)"), (90, "1.0D"), (1, "1.0D"), (0, "1.0D")):
        columns = [c if c not in dashboard.PROFILE else f"{place if c == 'Social_support' else '1.0D'} AS {c}" for c in ENRICHED_COLUMNS]
        given = panel(spark, rows[:n]).selectExpr(*columns)
        want = plain_peers([tuple(r) for r in given.collect()])
        assert_same_rows([tuple(r) for r in dashboard.country_peers(given, f"{tmp_dir}/{n}{len(place)}").collect()], want)


def test_cube_shuffles_no_row_for_each_country_and_setting(spark, folder):
    """Settings are shuffled after they are added up over countries."""
    plan = dashboard.dashboard_cube(panel(spark, [("c", 2020, 1.0, 1.0, 1.0)]))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(setting#" in plan and not re.search(r"hashpartitioning\(setting#\d+, Country#", plan)


def test_peers_across_boxes(spark, tmp_dir, monkeypatch):
    """Far outliers and small boxes: peers lie in other boxes than their country."""
    monkeypatch.setattr(dashboard, "BOX_SIZE", 8)
    places = np.random.default_rng(5).standard_cauchy((300, 3))
    rows = [(f"c{i:03}", 2020, float(i % 7), 1.0, 1.0) for i in range(300)]
    at = {f"c{i:03}": p for i, p in enumerate(places.tolist())}
    columns = [c if c not in dashboard.PROFILE else f"element_at(at, {dashboard.PROFILE.index(c) + 1}) AS {c}" for c in ENRICHED_COLUMNS]
    given = panel(spark, rows).join(spark.createDataFrame(list(at.items()), "Country string, at array<double>"), "Country").selectExpr(*columns)
    boxes = dashboard.halved_space(places, 5)
    assert sum(map(len, boxes)) == 62
    assert_same_rows([tuple(r) for r in dashboard.country_peers(given, f"{tmp_dir}/peers").collect()], plain_peers([tuple(r) for r in given.collect()]))
