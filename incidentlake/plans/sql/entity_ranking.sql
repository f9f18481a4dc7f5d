-- Entities ranked by total cases (DuckDB reference query).
-- depends: monthly_panel
SELECT entity_code, sum(total_cases) AS total,
       CAST(row_number() OVER (ORDER BY sum(total_cases) DESC, entity_code) AS INTEGER) AS position
FROM monthly_panel GROUP BY entity_code
