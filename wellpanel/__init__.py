"""wellpanel: Spark jobs for a country-by-year panel of well-being, GDP and price indicators.

The package loads CSV extracts from a lake folder into a typed raw table, then builds a staging
view and derived tables (composite inflation, inflation-adjusted GDP, regional trends,
year-over-year changes, ratios and classified country profiles), plus data-quality, lake
housekeeping, statistical and streaming jobs over the same panel.

Layout:

- ``schema``      the raw schema, staging names and category bands
- ``functions``   column expressions (row mean, deflation, safe ratios, bands, row key)
- ``operators``   reusable DataFrame operators (skew-safe previous-row, ranking, sizing checks)
- ``sources``     lake files, CSV line parsing, catalog tables and file landing
- ``plans``       the models and every other job, each a function of DataFrames
- ``streaming``   Structured Streaming versions of the incremental jobs
"""

__all__ = ["schema"]
