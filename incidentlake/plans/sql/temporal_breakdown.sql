-- Incident counts by year, month, quarter, weekend and holiday flags (DuckDB reference query).
-- depends: gold_incidents
WITH d AS (SELECT * FROM gold_incidents WHERE incident_date IS NOT NULL),
long AS (
    SELECT 'year' AS dimension, CAST(year AS VARCHAR) AS value, weight FROM d
    UNION ALL SELECT 'month', CAST(month AS VARCHAR), weight FROM d
    UNION ALL SELECT 'quarter', CAST(quarter(incident_date) AS VARCHAR), weight FROM d
    UNION ALL SELECT 'is_weekend', CAST(is_weekend AS VARCHAR), weight FROM d
    UNION ALL SELECT 'is_holiday', CAST(is_holiday AS VARCHAR), weight FROM d
)
SELECT dimension, value, count(*) AS rows, sum(weight) AS cases, count(*) * 100.0 / (SELECT count(*) FROM d) AS share
FROM long GROUP BY dimension, value
