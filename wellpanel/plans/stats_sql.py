"""Check SQL (DuckDB dialect) for the exact statistics, over ``enriched_panel``."""

FINITE = """WHERE Score IS NOT NULL AND Avg_inflation IS NOT NULL
  AND NOT isnan(Score) AND NOT isinf(Score) AND NOT isnan(Avg_inflation) AND NOT isinf(Avg_inflation)"""

HAPPINESS_INFLATION_CORRELATION_SQL = f"""
WITH h AS (SELECT * FROM enriched_panel),
a AS (SELECT Continent, count(*) AS n_pairs, corr(Score, Avg_inflation) AS r,
        var_pop(Score) AS vy, var_pop(Avg_inflation) AS vx FROM h {FINITE} GROUP BY 1)
SELECT Continent, n_pairs, CASE WHEN n_pairs >= 2 AND vx > 0 AND vy > 0 THEN r END AS correlation FROM a
"""

INFLATION_EFFECT_BY_CONTINENT_SQL = f"""
WITH h AS (SELECT * FROM enriched_panel),
a AS (SELECT Continent, count(*) AS n_rows, covar_pop(Avg_inflation, Score) AS cxy, var_pop(Avg_inflation) AS vx,
        avg(Avg_inflation) AS mx, avg(Score) AS my FROM h {FINITE} GROUP BY 1)
SELECT Continent, n_rows,
  CASE WHEN n_rows >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN n_rows >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept
FROM a
"""
