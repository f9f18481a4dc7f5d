-- Regional yearly totals with change on the previous observed year (DuckDB reference query).
-- depends: gold_incidents
WITH y AS (SELECT year, sum(weight) AS total, count(*) AS rows FROM gold_incidents WHERE year IS NOT NULL GROUP BY year),
e AS (SELECT arg_min(total, year) AS first_total, arg_max(total, year) AS last_total FROM y)
SELECT CAST(year AS INTEGER) AS year, total, rows,
       CASE WHEN lag(total) OVER (ORDER BY year) <> 0
            THEN (total - lag(total) OVER (ORDER BY year)) / lag(total) OVER (ORDER BY year) * 100 END AS change_pct,
       CASE WHEN (SELECT last_total FROM e) > (SELECT first_total FROM e) THEN 'RISING' ELSE 'FALLING' END AS overall
FROM y
