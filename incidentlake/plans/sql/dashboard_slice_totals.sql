-- Cases, rows and entities by year and category for the dashboard slice (DuckDB reference query).
-- depends: dashboard_facts
SELECT year, category, sum(weight) AS cases, count(*) AS rows, count(DISTINCT entity_code) AS entities
FROM dashboard_facts
WHERE year BETWEEN 2016 AND 2023 AND category IN ('HURTOS', 'LESIONES', 'AMENAZAS')
GROUP BY year, category
