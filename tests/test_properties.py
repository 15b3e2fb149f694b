"""Property tests on generated panels: enrichment keeps every row, the mean of the present
inflation measures lies between them, and with unique keys and no NULLs a country's
year-over-year changes add up to its last value minus its first."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wellpanel.plans.models import enrich, stage, yoy_changes
from wellpanel.schema import RAW_SCHEMA

measure = st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda x: round(x, 3)))
score = st.floats(min_value=0, max_value=10, allow_nan=False).map(lambda x: round(x, 3))


def _row(country, year, inflations, deflator, sc, gdp):
    return (country, year, *inflations, deflator, "North", sc, gdp, 1.0, 1.0, 0.5, 0.25, 0.125)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(measure, min_size=5, max_size=5), score), min_size=1, max_size=12))
def test_row_mean_between_present_measures(spark, rows):
    data = [_row(f"C{i}", 2015, inf, 0.0, sc, 1.0) for i, (inf, sc) in enumerate(rows)]
    out = enrich(stage(spark.createDataFrame(data, RAW_SCHEMA))).collect()
    assert len(out) == len(data)
    by_country = {r.Country: r for r in out}
    for i, (inf, _) in enumerate(rows):
        present = [x for x in inf if x is not None]
        got = by_country[f"C{i}"].Avg_inflation
        if not present:
            assert got is None
        else:
            assert min(present) - 1e-9 <= got <= max(present) + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(min_value=2000, max_value=2030), score, min_size=1, max_size=10))
def test_changes_telescope(spark, series):
    data = [_row("Solo", y, [1.0, 1.0, 1.0, 1.0, 1.0], 0.0, s, 1.0) for y, s in series.items()]
    changes = yoy_changes(enrich(stage(spark.createDataFrame(data, RAW_SCHEMA)))).collect()
    years = sorted(series)
    assert len(changes) == len(years) - 1
    total = sum(r.Happiness_score_yoy for r in changes)
    assert math.isclose(total, series[years[-1]] - series[years[0]], abs_tol=1e-9)
