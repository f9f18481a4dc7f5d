-- Each entity's latest year against the year before (DuckDB reference query).
-- depends: annual_panel
WITH l AS (SELECT entity_code, max(year) AS last_year FROM annual_panel GROUP BY entity_code),
j AS (
    SELECT l.entity_code, l.last_year, c.total_cases AS last_total, coalesce(p.total_cases, 0.0) AS prev_total,
           c.months_observed AS months_in_last_year
    FROM l JOIN annual_panel c ON c.entity_code = l.entity_code AND c.year = l.last_year
    LEFT JOIN annual_panel p ON p.entity_code = l.entity_code AND p.year = l.last_year - 1
), c AS (
    SELECT *, CASE WHEN prev_total = 0 THEN 0.0 ELSE (last_total - prev_total) / prev_total * 100 END AS change_pct FROM j
)
SELECT entity_code, CAST(last_year AS INTEGER) AS last_year, last_total, prev_total, change_pct,
       CASE WHEN change_pct > 5 THEN 'RISING' WHEN change_pct < -5 THEN 'FALLING' ELSE 'STABLE' END AS direction,
       months_in_last_year
FROM c
