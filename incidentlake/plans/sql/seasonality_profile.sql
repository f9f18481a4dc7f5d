-- Monthly seasonality of entity-month cases (DuckDB reference query).
-- depends: monthly_panel
WITH m AS (
    SELECT month, sum(total_cases) AS total, avg(total_cases) AS mean, stddev_samp(total_cases) AS std
    FROM monthly_panel WHERE month IS NOT NULL GROUP BY month
), r AS (
    SELECT *, CAST(row_number() OVER (ORDER BY mean DESC, month) AS INTEGER) AS position, count(*) OVER () AS n,
           max(mean) OVER () AS hi, min(mean) OVER () AS lo FROM m
)
SELECT month, total, mean, std, position, CASE WHEN position <= 3 THEN 1 ELSE 0 END AS is_peak,
       CASE WHEN position > n - 3 THEN 1 ELSE 0 END AS is_trough,
       CASE WHEN lo <> 0 THEN (hi - lo) / lo * 100 END AS variation_pct
FROM r
