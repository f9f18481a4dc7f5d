-- Per-entity summary of monthly cases (DuckDB reference query).
-- depends: monthly_panel
SELECT entity_code, sum(total_cases) AS total, avg(total_cases) AS mean, quantile_cont(total_cases, 0.5) AS median,
       stddev_samp(total_cases) AS std, min(total_cases) AS min, max(total_cases) AS max, count(*) AS months,
       min(year) AS first_year, max(year) AS last_year,
       arg_max(population, period) AS latest_population, arg_max(population_density, period) AS latest_density
FROM monthly_panel WHERE period IS NOT NULL GROUP BY entity_code
