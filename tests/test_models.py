"""The staging view and the five derived tables: hand-computed rows on the edge panel, and
agreement with the check SQL on the generated tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.edge_panel import (
    EXPECTED_ENRICHED,
    EXPECTED_PROFILES,
    EXPECTED_TRENDS,
    EXPECTED_YOY,
    edge_panel,
)
from tests.helpers import assert_same_rows, duck, pick, spark_rows
from tests.plain_models import enriched_rows, profile_rows, ratio_rows, trend_rows
from wellpanel.plans import model_jobs
from wellpanel.plans.models import (
    continent_trends,
    country_profile,
    enrich,
    previous_year_values,
    ratio_analysis,
    stage,
    yoy_changes,
)
from wellpanel.sources.tables import read_raw_panel

N = None


def test_surrogate_key_matches_md5_recipe(spark):
    cols, rows = spark_rows(stage(edge_panel(spark)))
    assert len(rows) == 13
    def key(c, y):
        parts = [c if c is not None else "_dbt_utils_surrogate_key_null_",
                 str(y) if y is not None else "_dbt_utils_surrogate_key_null_"]
        return hashlib.md5("-".join(parts).encode("utf-8")).hexdigest()
    for r in rows:
        assert r[0] == key(r[1], r[2])
    assert cols[:4] == ["happiness_id", "Country", "Year", "Headline_inflation"]


def test_enrich_golden(spark):
    cols, rows = spark_rows(enrich(stage(edge_panel(spark))))
    assert len(cols) == 12
    wanted = ["Country", "Year", "Score", "Avg_inflation", "Real_GDP_per_capita"]
    assert_same_rows(pick(rows, cols, wanted), EXPECTED_ENRICHED, rel=0)


def test_trends_golden_and_order(spark):
    _, rows = spark_rows(continent_trends(enrich(stage(edge_panel(spark)))))
    assert rows == EXPECTED_TRENDS


def test_yoy_golden(spark):
    _, rows = spark_rows(yoy_changes(enrich(stage(edge_panel(spark)))))
    assert_same_rows(rows, EXPECTED_YOY, rel=0)


def test_ratio_analysis_golden(spark):
    rows = ratio_analysis(enrich(stage(edge_panel(spark)))).collect()
    assert len(rows) == 9
    carp = [r for r in rows if r.Country == "Carpania"][0]
    assert carp.happiness_per_inflation_ratio is None and carp.happiness_per_gdp_ratio is None


def test_profiles_golden(spark):
    _, rows = spark_rows(country_profile(enrich(stage(edge_panel(spark)))))
    assert_same_rows(rows, EXPECTED_PROFILES, rel=1e-12)


def test_deflator_of_minus_100_fails_only_with_gdp(spark):
    bad = ("Zed", 2015, 1.0, N, N, N, N, -100.0, "North", 5.0, 1.0, 1.0, 1.0, 0.5, 0.25, 0.125)
    harmless = ("Zed", 2016, 1.0, N, N, N, N, -100.0, "North", 5.0, None, 1.0, 1.0, 0.5, 0.25, 0.125)
    assert enrich(stage(edge_panel(spark, [harmless]))).count() == 14
    with pytest.raises(Exception):
        enrich(stage(edge_panel(spark, [bad]))).collect()
    # The guard holds even when no later step reads real GDP.
    with pytest.raises(Exception):
        continent_trends(enrich(stage(edge_panel(spark, [bad])))).collect()
    lenient = enrich(stage(edge_panel(spark, [bad])), strict=False).where(F.col("Country") == "Zed").collect()
    assert [r.Real_GDP_per_capita for r in lenient] == [None]


def test_nan_inflation_is_deflationary(spark):
    nan_row = ("Nanland", 2015, float("nan"), N, N, N, N, 0.0, "North", 5.5, 1.0, 1.0, 1.0, 0.5, 0.25, 0.125)
    enriched = enrich(stage(edge_panel(spark, [nan_row])))
    prof = country_profile(enriched).where(F.col("Country") == "Nanland").collect()
    assert [r.inflation_category for r in prof] == ["Deflationary"]
    assert ratio_analysis(enriched).where(F.col("Country") == "Nanland").count() == 1


def test_duplicate_rows_count_twice(spark):
    from tests.edge_panel import EDGE_ROWS
    enriched = enrich(stage(edge_panel(spark, [EDGE_ROWS[0]])))
    assert enriched.count() == 14
    yoy = yoy_changes(enriched).where(F.col("Country") == "Aland").collect()
    # the second copy of Aland 2015 follows its identical twin, so its changes are 0
    assert sorted((r.Year, r.Happiness_score_yoy) for r in yoy) == [(2015, 0.0), (2016, -0.5), (2019, -0.5)]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("build,plain", [(lambda h: h, enriched_rows), (continent_trends, trend_rows), (ratio_analysis, ratio_rows), (country_profile, profile_rows)])
def test_models_match_plain_python(spark, request, folder, build, plain):
    source = request.getfixturevalue(folder)
    _, rows = spark_rows(build(enrich(stage(read_raw_panel(spark, source)))))
    assert_same_rows(rows, plain(source), rel=1e-7)


def test_a_deflator_of_minus_100_fails_rows_that_later_steps_drop(spark, tmp_dir):
    bad = ("Zed", 2015, N, N, N, N, N, -100.0, "North", N, 1.0, 1.0, 1.0, 0.5, 0.25, 0.125)  # no score
    edge_panel(spark, [bad]).write.parquet(f"{tmp_dir}/happiness_index.parquet")
    with pytest.raises(ValueError, match="deflator"):
        model_jobs.enriched_panel(spark, tmp_dir)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_previous_rows_match_plain_lag_where_keys_are_unique(spark, request, folder):
    """Where (Country, Year) is unique within a country the previous row is fully determined,
    so the skew-safe operator must equal a plain window lag there; overall it keeps every row."""
    source = request.getfixturevalue(folder)
    enriched = enrich(stage(read_raw_panel(spark, source)))
    cols, rows = spark_rows(previous_year_values(enriched))
    assert len(rows) == enriched.count()
    ecols, erows = duck(
        source,
        f"""
        WITH h AS (SELECT * FROM enriched_panel),
        clean AS (
          SELECT Country FROM h GROUP BY Country
          HAVING count(*) = count(DISTINCT coalesce(CAST(Year AS VARCHAR), 'null'))
        )
        SELECT Country, Year, Score, GDP_per_capita, Avg_inflation,
          lag(Score) OVER w AS prev_score, lag(GDP_per_capita) OVER w AS prev_gdp,
          lag(Avg_inflation) OVER w AS prev_inflation
        FROM h WHERE Country IN (SELECT Country FROM clean)
           OR (Country IS NULL AND EXISTS (SELECT 1 FROM clean WHERE Country IS NULL))
        WINDOW w AS (PARTITION BY Country ORDER BY Year NULLS FIRST)
        """,
    )
    assert cols == ecols
    clean = {r[0] for r in erows if r[0] is not None}
    assert_same_rows([r for r in rows if r[0] in clean], [r for r in erows if r[0] in clean])


def test_jobs_store_and_replace_tables(spark, sf_small):
    db = "panel_jobs_test"
    _, first = spark_rows(model_jobs.rebuild_models_job(spark, sf_small, database=db))
    _, second = spark_rows(model_jobs.rebuild_models_job(spark, sf_small, database=db))
    assert sorted(r[0] for r in first) == sorted(
        ["stg_happiness", "happiness_index_inflation", "continent_annual_trends", "country_yoy_changes",
         "happiness_inflation_analysis", "multi_year_averages"]
    )
    assert_same_rows(first, second)
    assert spark.table("stg_happiness").count() == spark.read.parquet(f"{sf_small}/happiness_index.parquet").count()
    tables = {t.name for t in spark.catalog.listTables(db)}
    assert "multi_year_averages" in tables and not any("__staging" in t for t in tables)


def test_failed_rebuild_keeps_previous_tables(spark):
    db = "panel_failed_rebuild_test"
    model_jobs.rebuild_models(edge_panel(spark), database=db)
    bad = ("Zed", 2015, 1.0, N, N, N, N, -100.0, "North", 5.0, 1.0, 1.0, 1.0, 0.5, 0.25, 0.125)
    with pytest.raises(Exception):
        model_jobs.rebuild_models(edge_panel(spark, [bad]), database=db)
    assert spark.table(f"{db}.happiness_index_inflation").count() == 13
    assert spark.table(f"{db}.multi_year_averages").count() == 8
