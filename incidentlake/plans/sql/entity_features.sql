-- One clustering feature row per entity over the whole period (DuckDB reference query).
-- depends: monthly_panel
WITH a AS (
    SELECT entity_code, sum(total_cases) AS total_cases, sum(cases_hurtos) AS cases_hurtos,
        sum(cases_lesiones) AS cases_lesiones, sum(cases_violencia_intrafamiliar) AS cases_violencia_intrafamiliar,
        avg(population) AS population, max(area_km2) AS area_km2, max(n_settlements) AS n_settlements
    FROM monthly_panel GROUP BY entity_code
)
SELECT entity_code, total_cases, population,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE total_cases / population * 100000 END AS rate_total,
    area_km2,
    CASE WHEN area_km2 <> 0 THEN total_cases / area_km2 END AS cases_per_km2,
    CASE WHEN area_km2 <> 0 THEN n_settlements / area_km2 END AS settlements_per_km2,
    cases_hurtos / CASE WHEN total_cases = 0 THEN 1 ELSE total_cases END AS share_hurtos,
    cases_lesiones / CASE WHEN total_cases = 0 THEN 1 ELSE total_cases END AS share_lesiones,
    cases_violencia_intrafamiliar / CASE WHEN total_cases = 0 THEN 1 ELSE total_cases END AS share_violencia_intrafamiliar,
    ln(1 + population) AS log_population,
    ln(1 + CASE WHEN area_km2 <> 0 THEN population / area_km2 END) AS log_density,
    ln(1 + area_km2) AS log_area, ln(1 + total_cases) AS log_total
FROM a
