"""Physical plans of the models over a stored Parquet input: how many shuffles each needs,
that repeated subplans share their shuffles, that no Python runs per row, and that filters
and column selection reach the scan."""

from __future__ import annotations

import re

import pytest

from wellpanel.operators import frequent_groups
from wellpanel.plans.models import continent_trends, country_profile, enrich, ratio_analysis, stage, yoy_changes
from wellpanel.sources.tables import read_raw_panel


@pytest.fixture()
def static_plans(spark):
    """Plans as planned up front (adaptive execution only changes them at run time)."""
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.adaptive.enabled", old)


def _shape(plan: str) -> tuple[int, int, int]:
    nodes = [re.sub(r"^[\s:|+\-*()0-9]*", "", line) for line in plan.split("\n")]
    exchanges = sum(1 for n in nodes if n.startswith("Exchange "))
    reused = sum(1 for n in nodes if n.startswith("ReusedExchange"))
    return exchanges, reused, sum(1 for n in nodes if n.startswith("FileScan"))


def test_model_shuffles(spark, sf_mid, static_plans):
    raw = read_raw_panel(spark, sf_mid)
    enriched = enrich(stage(raw))
    assert _shape(static_plans(stage(raw)))[0] == 0
    assert _shape(static_plans(enriched))[0] == 0
    assert _shape(static_plans(ratio_analysis(enriched)))[0] == 0
    assert _shape(static_plans(country_profile(enriched)))[0] == 1
    assert _shape(static_plans(continent_trends(enriched)))[0] == 2
    # Previous-row changes: collapse copies, window per sub-bucket, window over sub-bucket
    # edges, and a repartition that only carries chunks of very frequent rows. The input is
    # read once; repeated branches reuse the shuffles.
    exchanges, reused, scans = _shape(static_plans(yoy_changes(enriched)))
    assert scans == 1 and exchanges == 4 and reused >= 3
    # Once the rows of each country are counted and none has very many, one window is enough.
    assert _shape(static_plans(yoy_changes(enriched, frequent_groups(enriched, "Country")))) == (1, 0, 1)


def test_no_python_in_models(spark, sf_mid, static_plans):
    enriched = enrich(stage(read_raw_panel(spark, sf_mid)))
    for df in [enriched, continent_trends(enriched), yoy_changes(enriched), ratio_analysis(enriched), country_profile(enriched)]:
        assert "EvalPython" not in static_plans(df) and "ArrowEvalPython" not in static_plans(df)


def test_filters_and_columns_reach_the_scan(spark, sf_mid, static_plans):
    enriched = enrich(stage(read_raw_panel(spark, sf_mid)))
    plan = static_plans(ratio_analysis(enriched))
    assert "IsNotNull(Score)" in plan and "IsNotNull(GDP_per_Capita)" in plan
    trends = static_plans(continent_trends(enriched))
    scan = [line for line in trends.split("\n") if "FileScan" in line][0]
    for unused in ["Social_Support", "Generosity", "Freedom_to_Make_Life_Choices", "Perceptions_of_Corruption"]:
        assert unused not in scan
