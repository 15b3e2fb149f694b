"""Check SQL (DuckDB dialect) for the analytical and series jobs, over ``happiness_index``
and ``enriched_panel``, the panel with mean inflation and real GDP."""

from wellpanel.plans.model_sql import (
    HAPPINESS_BAND_SQL,
    INFLATION_BAND_SQL,
    _band,
)

H = "WITH h AS (SELECT * FROM enriched_panel)"

CONTINENT_REAL_GDP_TRENDS_SQL = f"""{H}
SELECT Continent, Year, avg(Real_GDP_per_capita) AS avg_real_gdp, avg(GDP_per_capita) AS avg_nominal_gdp,
  avg(Real_GDP_per_capita) - avg(GDP_per_capita) AS real_minus_nominal, count(*) AS n_rows
FROM h GROUP BY 1, 2
"""

CONTINENT_PROFILES_SQL = f"""{H},
a AS (
  SELECT Continent, avg(Score) AS avg_happiness_score, avg(Avg_inflation) AS avg_inflation,
    avg(GDP_per_capita) AS avg_nominal_gdp, avg(Real_GDP_per_capita) AS avg_real_gdp,
    count(DISTINCT Country) AS n_countries
  FROM h GROUP BY 1
)
SELECT *, {INFLATION_BAND_SQL} AS inflation_category, {HAPPINESS_BAND_SQL} AS happiness_category FROM a
"""

CATEGORY_DISTRIBUTION_SQL = f"""{H},
m AS (SELECT Country, Continent, avg(Score) AS avg_happiness_score, avg(Avg_inflation) AS avg_inflation FROM h GROUP BY 1, 2)
SELECT Continent, {INFLATION_BAND_SQL} AS inflation_category, {HAPPINESS_BAND_SQL} AS happiness_category,
  count(*) AS n_profiles FROM m GROUP BY 1, 2, 3
"""

LATEST_YEAR_PER_COUNTRY_SQL = f"""{H}
SELECT h.* FROM h
JOIN (SELECT Country, max(Year) AS y FROM h WHERE Year IS NOT NULL GROUP BY 1) l
  ON h.Country IS NOT DISTINCT FROM l.Country AND h.Year = l.y
"""

SCORE_RANK_WITHIN_CONTINENT_YEAR_SQL = f"""{H}
SELECT Country, Continent, Year, Score,
  rank() OVER (PARTITION BY Continent, Year ORDER BY Score DESC) AS score_rank,
  count(*) OVER (PARTITION BY Continent, Year) AS n_in_group
FROM h WHERE Score IS NOT NULL
"""

SCORE_BY_YEAR_PIVOT_SQL = f"""{H}
SELECT Country, {", ".join(f"avg(CASE WHEN Year = {y} THEN Score END) AS score_{y}" for y in range(2015, 2024))}
FROM h WHERE Year BETWEEN 2015 AND 2023 GROUP BY 1
"""

INFLATION_COMPONENTS_SQL = """
SELECT Country, Year,
  coalesce(Headline_Consumer_Price_Inflation, 0) + coalesce(Energy_Consumer_Price_Inflation, 0)
  + coalesce(Food_Consumer_Price_Inflation, 0) + coalesce(Official_Core_Consumer_Price_Inflation, 0)
  + coalesce(Producer_Price_Inflation, 0) AS inflation_sum,
  CAST((Headline_Consumer_Price_Inflation IS NOT NULL)::INT + (Energy_Consumer_Price_Inflation IS NOT NULL)::INT
  + (Food_Consumer_Price_Inflation IS NOT NULL)::INT + (Official_Core_Consumer_Price_Inflation IS NOT NULL)::INT
  + (Producer_Price_Inflation IS NOT NULL)::INT AS BIGINT) AS inflation_count
FROM happiness_index
"""

ROW_INFLATION_BAND_SQL = _band(
    "Avg_inflation", [(10, "High Inflation"), (5, "Moderate Inflation"), (0, "Low Inflation")], "Deflationary"
)
ROW_HAPPINESS_BAND_SQL = _band("Score", [(7, "Very Happy"), (6, "Happy"), (5, "Neutral")], "Unhappy")

YEARLY_COUNTRY_BANDS_SQL = f"""{H}
SELECT Country, Year, Continent, Score, Avg_inflation,
  {ROW_INFLATION_BAND_SQL} AS inflation_category, {ROW_HAPPINESS_BAND_SQL} AS happiness_category
FROM h
"""

# Per-country yearly series.

CY = f"""{H},
d AS (SELECT * FROM h WHERE Country IS NOT NULL AND Year IS NOT NULL)"""

FIRST_LAST_CHANGE_SQL = f"""{CY},
cy AS (SELECT Country, Year, avg(Score) s, avg(GDP_per_capita) g, avg(Avg_inflation) i FROM d GROUP BY 1, 2),
b AS (SELECT Country, min(Year) AS first_year, max(Year) AS last_year, count(*) AS n_years FROM cy GROUP BY 1)
SELECT b.Country, first_year, last_year, n_years,
  l.s - f.s AS score_change, l.g - f.g AS gdp_change, l.i - f.i AS inflation_change
FROM b JOIN cy f ON f.Country = b.Country AND f.Year = b.first_year
       JOIN cy l ON l.Country = b.Country AND l.Year = b.last_year
"""

GDP_GROWTH_RATES_SQL = f"""{CY},
cy AS (SELECT Country, Year, avg(Real_GDP_per_capita) AS real_gdp FROM d
       WHERE Real_GDP_per_capita IS NOT NULL GROUP BY 1, 2),
l AS (SELECT Country, Year, lag(Year) OVER w AS prev_year, real_gdp, lag(real_gdp) OVER w AS prev_real_gdp
      FROM cy WINDOW w AS (PARTITION BY Country ORDER BY Year))
SELECT *, 100 * (real_gdp / NULLIF(prev_real_gdp, 0) - 1) AS growth_pct FROM l WHERE prev_year IS NOT NULL
"""

COUNTRY_YEAR_GAPS_SQL = """
WITH d AS (SELECT DISTINCT Country, Year FROM happiness_index
           WHERE Country IS NOT NULL AND Year BETWEEN 2015 AND 2023),
s AS (SELECT Country, min(Year) lo, max(Year) hi FROM d GROUP BY 1),
c AS (SELECT Country, unnest(range(lo + 1, hi)) AS missing_year FROM s WHERE hi - lo >= 2)
SELECT c.Country, CAST(c.missing_year AS BIGINT) AS missing_year FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.Country = c.Country AND d.Year = c.missing_year)
"""

YEARLY_INFLATION = f"""{CY},
cy AS (SELECT Country, Year, avg(Avg_inflation) AS inflation FROM d GROUP BY 1, 2)"""

CHAINED_PRICE_LEVEL_SQL = f"""{YEARLY_INFLATION}
SELECT Country, Year, inflation,
  100 * product(coalesce(1 + inflation / 100, 1)) OVER (PARTITION BY Country ORDER BY Year
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_level
FROM cy
"""

HIGH_INFLATION_EPISODES_SQL = f"""{YEARLY_INFLATION},
hi AS (SELECT *, Year - row_number() OVER (PARTITION BY Country ORDER BY Year) AS run FROM cy
       WHERE inflation > 10 AND NOT isnan(inflation))
SELECT Country, min(Year) AS start_year, max(Year) AS end_year, count(*) AS n_years, max(inflation) AS peak_inflation
FROM hi GROUP BY Country, run
"""

YEARLY_CATEGORY_SQL = _band(
    "inflation", [(10, "High Inflation"), (5, "Moderate Inflation"), (0, "Low Inflation")], "Deflationary"
)

CATEGORY_TRANSITIONS_SQL = f"""{YEARLY_INFLATION},
c AS (SELECT Country, Year, {YEARLY_CATEGORY_SQL} AS category FROM cy),
l AS (SELECT Country, Year, lag(Year) OVER w AS from_year, lag(category) OVER w AS from_category,
        category AS to_category FROM c WINDOW w AS (PARTITION BY Country ORDER BY Year))
SELECT * FROM l WHERE from_year IS NOT NULL AND from_category <> to_category
"""

SCORE_GAP_INTERPOLATION_SQL = f"""{CY},
k AS (SELECT Country, Year, avg(Score) AS score FROM d
      WHERE Score IS NOT NULL AND NOT isnan(Score) AND NOT isinf(Score) GROUP BY 1, 2),
n AS (SELECT *, lead(Year) OVER w AS y1, lead(score) OVER w AS s1 FROM k
      WINDOW w AS (PARTITION BY Country ORDER BY Year)),
f AS (SELECT Country, Year AS y0, score AS s0, y1, s1, unnest(range(Year + 1, y1)) AS y FROM n WHERE y1 - Year >= 2)
SELECT Country, Year, score, false AS interpolated FROM k
UNION ALL
SELECT Country, CAST(y AS BIGINT), s0 + (s1 - s0) * CAST(y - y0 AS DOUBLE) / CAST(y1 - y0 AS DOUBLE), true FROM f
"""
