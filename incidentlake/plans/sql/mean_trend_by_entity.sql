-- Slope of yearly mean monthly cases against year position (DuckDB reference query).
-- depends: monthly_panel
WITH ym AS (SELECT entity_code, year, avg(total_cases) AS m FROM monthly_panel WHERE year IS NOT NULL GROUP BY ALL),
x AS (SELECT *, row_number() OVER (PARTITION BY entity_code ORDER BY year) - 1 AS pos FROM ym),
s AS (SELECT entity_code, count(*) AS n_years, CASE WHEN count(*) >= 2 THEN regr_slope(m, pos) END AS slope
      FROM x GROUP BY entity_code)
SELECT entity_code, n_years, slope,
       CASE WHEN slope IS NULL THEN 'NO_DATA' WHEN slope > 0.5 THEN 'RISING' WHEN slope < -0.5 THEN 'FALLING'
            ELSE 'STABLE' END AS label
FROM s
