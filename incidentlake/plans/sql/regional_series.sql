-- Regional monthly series with population from the exposure table (DuckDB reference query).
-- depends: monthly_panel, exposure, entities
WITH m AS (
    SELECT period, sum(total_cases) AS total_cases FROM monthly_panel WHERE period IS NOT NULL GROUP BY period
), pop AS (
    SELECT year, sum(population) AS population FROM exposure
    WHERE entity_code IN (SELECT entity_code FROM entities) GROUP BY year
), b AS (
    SELECT m.period, CAST(year(m.period) AS INTEGER) AS year, CAST(month(m.period) AS INTEGER) AS month, m.total_cases,
        CAST(p.population AS BIGINT) AS population,
        lag(m.total_cases, 1) OVER w AS lag_1, lag(m.total_cases, 3) OVER w AS lag_3, lag(m.total_cases, 12) OVER w AS lag_12,
        CASE WHEN count(*) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 3
             THEN avg(m.total_cases) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS roll_mean_3,
        CASE WHEN count(*) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 12
             THEN avg(m.total_cases) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS roll_mean_12
    FROM m LEFT JOIN pop p ON p.year = year(m.period)
    WINDOW w AS (ORDER BY m.period)
)
SELECT period, year, month, total_cases, population,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE total_cases / population * 100000 END AS rate,
    lag_1, lag_3, lag_12, roll_mean_3, roll_mean_12,
    CASE WHEN lag_1 <> 0 THEN total_cases / lag_1 - 1 END AS pct_change_1,
    CASE WHEN lag_12 <> 0 THEN total_cases / lag_12 - 1 END AS pct_change_12,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
FROM b
