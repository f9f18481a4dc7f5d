-- Mean of each entity's last three observed yearly totals before 2025 (DuckDB reference query).
-- depends: gold_incidents
WITH y AS (SELECT entity_code, year, sum(weight) AS total FROM gold_incidents
           WHERE year IS NOT NULL AND year < 2025 GROUP BY entity_code, year),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_code ORDER BY year DESC) AS rn FROM y)
SELECT entity_code, 2025 AS target_year, avg(total) AS forecast, CAST(count(*) AS INTEGER) AS n_years
FROM r WHERE rn <= 3 GROUP BY entity_code
