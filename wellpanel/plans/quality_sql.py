"""Check SQL (DuckDB dialect) for the data-quality reports, over ``happiness_index``."""

from wellpanel.schema import RAW_COLUMNS
from pyspark.sql import types as T

KEY_QUALITY_CHECKS_SQL = """
WITH k AS (SELECT Country, Year, count(*) AS n FROM happiness_index GROUP BY 1, 2)
SELECT 'duplicate_keys' AS check_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS failures FROM k
UNION ALL SELECT 'null_country', CAST(count(*) AS BIGINT) FROM happiness_index WHERE Country IS NULL
UNION ALL SELECT 'null_year', CAST(count(*) AS BIGINT) FROM happiness_index WHERE Year IS NULL
"""

DEFLATION_GUARD_REPORT_SQL = """
SELECT Country, Year, GDP_per_Capita, GDP_per_Capita IS NOT NULL AS blocks_build
FROM happiness_index WHERE GDP_Deflator_Index_Growth_Rate = -100
"""

DUPLICATE_KEY_ROWS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM happiness_index GROUP BY ALL)
SELECT Country, Year, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY 1, 2 HAVING sum(n) > 1
"""

DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM happiness_index"

MULTI_REGION_COUNTRIES_SQL = """
WITH r AS (
  SELECT Country, list_sort(list(DISTINCT Continent_Region) FILTER (WHERE Continent_Region IS NOT NULL)) AS regions,
    bool_or(Continent_Region IS NULL) AS has_null_region
  FROM happiness_index WHERE Country IS NOT NULL GROUP BY 1
)
SELECT Country, CAST(len(regions) AS BIGINT) AS n_regions, regions, has_null_region FROM r WHERE len(regions) >= 2
"""

KEY_TEXT_VARIANTS_SQL = """
WITH v AS (
  SELECT 'Country' AS column_name, Country AS variant FROM happiness_index WHERE Country IS NOT NULL
  UNION ALL
  SELECT 'Continent_Region', Continent_Region FROM happiness_index WHERE Continent_Region IS NOT NULL
),
c AS (SELECT column_name, variant, count(*) AS n_rows, lower(trim(nfc_normalize(variant))) AS normalized
      FROM v GROUP BY 1, 2),
f AS (SELECT column_name, normalized FROM c GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT c.column_name, c.normalized, c.variant, c.n_rows FROM c JOIN f USING (column_name, normalized)
"""


def _profile_part(name: str, is_text: bool) -> str:
    if is_text:
        return f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count("{name}") AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "{name}") AS n_distinct,
  CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM happiness_index"""
    return f"""SELECT '{name}', count(*), count(*) - count("{name}"),
  count(*) FILTER (WHERE isnan(CAST("{name}" AS DOUBLE))), count(DISTINCT "{name}"),
  min(CAST("{name}" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("{name}" AS DOUBLE))),
  max(CAST("{name}" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("{name}" AS DOUBLE))) FROM happiness_index"""


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_part(n, isinstance(t, T.StringType)) for n, t in RAW_COLUMNS
)

YEAR_MEASURE_COVERAGE_SQL = """
SELECT Year, count(*) AS n_rows, count(DISTINCT Country) AS n_countries,
  count(Headline_Consumer_Price_Inflation) AS n_headline, count(Energy_Consumer_Price_Inflation) AS n_energy,
  count(Food_Consumer_Price_Inflation) AS n_food, count(Official_Core_Consumer_Price_Inflation) AS n_core,
  count(Producer_Price_Inflation) AS n_producer, count(GDP_Deflator_Index_Growth_Rate) AS n_deflator,
  count(Score) AS n_score, count(GDP_per_Capita) AS n_gdp
FROM happiness_index GROUP BY 1
"""



IMPLAUSIBLE_YEARS_SQL = """
SELECT Country, Year, count(*) AS n_rows FROM happiness_index
WHERE Year IS NOT NULL AND Year NOT BETWEEN 2015 AND 2023
GROUP BY 1, 2
"""
