"""Analytical, series, quality and statistics jobs compared with their check SQL on the
generated tables (a mid-size set and a small one full of NULLs, repeats and odd keys)."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from tests.plain_models import trend_rows
from wellpanel.plans import analytics, quality, series


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_trend_changes_match_plain_python(spark, request, folder):
    source = request.getfixturevalue(folder)
    series = {}
    for continent, year, *means in trend_rows(source):
        series.setdefault(continent, []).append((year is not None, year, means))
    difference = lambda a, b: None if a is None or b is None else a - b
    want = []
    for continent, years in series.items():
        years.sort(key=lambda y: (y[0], y[1] or 0))
        for (_, before, old), (_, year, new) in zip(years, years[1:]):
            want.append((continent, year, before, *map(difference, new, old)))
    found = analytics.continent_trend_changes_job(spark, source).collect()
    assert_same_rows([tuple(r) for r in found], want, rel=1e-7)
