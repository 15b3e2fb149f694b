"""Check SQL (DuckDB dialect) for lake jobs that read the object listing only."""

LATE_UPLOADS_SQL = """
WITH d AS (
  SELECT object_id, path, modified_at,
    CAST(try_strptime(regexp_extract(path, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS extract_date
  FROM lake_objects WHERE regexp_extract(path, '_([0-9]{8})_', 1) <> ''
)
SELECT object_id, path, extract_date, timezone('UTC', modified_at) AS modified_at,
  CAST(date_diff('day', extract_date, CAST(timezone('UTC', modified_at) AS DATE)) AS INTEGER) AS lag_days
FROM d
WHERE date_diff('day', extract_date, CAST(timezone('UTC', modified_at) AS DATE)) > 7
"""
