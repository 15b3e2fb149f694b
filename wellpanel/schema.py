"""Fixed schema of the raw panel and the names and bands used by the models."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw panel's 16 columns in load order; CSV fields bind to them by position.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Country", T.StringType()),
    ("Year", T.LongType()),
    ("Headline_Consumer_Price_Inflation", T.DoubleType()),
    ("Energy_Consumer_Price_Inflation", T.DoubleType()),
    ("Food_Consumer_Price_Inflation", T.DoubleType()),
    ("Official_Core_Consumer_Price_Inflation", T.DoubleType()),
    ("Producer_Price_Inflation", T.DoubleType()),
    ("GDP_Deflator_Index_Growth_Rate", T.DoubleType()),
    ("Continent_Region", T.StringType()),
    ("Score", T.DoubleType()),
    ("GDP_per_Capita", T.DoubleType()),
    ("Social_Support", T.DoubleType()),
    ("Healthy_Life_Expectancy_at_Birth", T.DoubleType()),
    ("Freedom_to_Make_Life_Choices", T.DoubleType()),
    ("Generosity", T.DoubleType()),
    ("Perceptions_of_Corruption", T.DoubleType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]
DOUBLE_NAMES = [n for n, t in RAW_COLUMNS if isinstance(t, T.DoubleType)]
STRING_NAMES = [n for n, t in RAW_COLUMNS if isinstance(t, T.StringType)]

# Staging names: raw column -> name in the staging view (unlisted columns keep their name).
STAGING_RENAMES: dict[str, str] = {
    "Headline_Consumer_Price_Inflation": "Headline_inflation",
    "Energy_Consumer_Price_Inflation": "Energy_inflation",
    "Food_Consumer_Price_Inflation": "Food_inflation",
    "Official_Core_Consumer_Price_Inflation": "Core_inflation",
    "Producer_Price_Inflation": "Producer_inflation",
    "GDP_Deflator_Index_Growth_Rate": "GDP_deflator",
    "Continent_Region": "Continent",
    "Healthy_Life_Expectancy_at_Birth": "Healthy_life_expectancy",
    "Freedom_to_Make_Life_Choices": "Freedom",
    "Perceptions_of_Corruption": "Corruption_perception",
}

# The five measures averaged into Avg_inflation, in the order they are added
# (energy, food, headline, core, producer); the deflator is not one of them.
INFLATION_MEASURES = [
    "Energy_inflation",
    "Food_inflation",
    "Headline_inflation",
    "Core_inflation",
    "Producer_inflation",
]

# Placeholder for a NULL part of the row key, and the separator between parts.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

# Category bands: first strict lower bound that the value exceeds wins; otherwise the default.
INFLATION_BANDS = [(10, "High Inflation"), (5, "Moderate Inflation"), (0, "Low Inflation")]
INFLATION_DEFAULT = "Deflationary"
HAPPINESS_BANDS = [(7, "Very Happy"), (6, "Happy"), (5, "Neutral")]
HAPPINESS_DEFAULT = "Unhappy"

# Columns of the enriched panel (happiness_index_inflation), in output order.
ENRICHED_COLUMNS = [
    "Country",
    "Year",
    "Score",
    "Avg_inflation",
    "Real_GDP_per_capita",
    "GDP_per_capita",
    "Social_support",
    "Healthy_life_expectancy",
    "Freedom",
    "Generosity",
    "Corruption_perception",
    "Continent",
]

# The six well-being factors used by the score regression.
FACTOR_COLUMNS = [
    "GDP_per_capita",
    "Social_support",
    "Healthy_life_expectancy",
    "Freedom",
    "Generosity",
    "Corruption_perception",
]
