-- Monthly panel with rates, cyclic month and row-basis lag features (DuckDB reference query).
-- depends: monthly_panel
WITH base AS (
    SELECT *,
        lag(total_cases, 1) OVER w AS lag_1, lag(total_cases, 3) OVER w AS lag_3, lag(total_cases, 12) OVER w AS lag_12,
        CASE WHEN count(total_cases) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 3
             THEN avg(total_cases) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS roll_mean_3,
        CASE WHEN count(total_cases) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 3
             THEN stddev_samp(total_cases) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS roll_std_3,
        CASE WHEN count(total_cases) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 12
             THEN avg(total_cases) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS roll_mean_12,
        CASE WHEN count(total_cases) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 12
             THEN stddev_samp(total_cases) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS roll_std_12
    FROM monthly_panel WHERE period IS NOT NULL
    WINDOW w AS (PARTITION BY entity_code ORDER BY period)
)
SELECT *,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE total_cases / population * 100000 END AS rate_total,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    CASE WHEN lag_1 <> 0 THEN total_cases / lag_1 - 1 END AS pct_change_1,
    CASE WHEN lag_3 <> 0 THEN total_cases / lag_3 - 1 END AS pct_change_3,
    CASE WHEN lag_12 <> 0 THEN total_cases / lag_12 - 1 END AS pct_change_12
FROM base
