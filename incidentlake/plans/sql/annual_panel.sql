-- Entity x year rollup of the monthly panel (DuckDB reference query).
-- depends: monthly_panel
WITH a AS (
    SELECT entity_code, year, count(*) AS months_observed, sum(total_cases) AS total_cases,
        sum(cases_hurtos) AS cases_hurtos, sum(cases_lesiones) AS cases_lesiones,
        sum(cases_violencia_intrafamiliar) AS cases_violencia_intrafamiliar, sum(cases_amenazas) AS cases_amenazas,
        sum(cases_delitos_sexuales) AS cases_delitos_sexuales, sum(cases_homicidios) AS cases_homicidios,
        sum(cases_extorsion) AS cases_extorsion, sum(cases_abigeato) AS cases_abigeato,
        avg(population) AS population, max(area_km2) AS area_km2, avg(population_density) AS population_density
    FROM monthly_panel WHERE year IS NOT NULL GROUP BY ALL
)
SELECT *,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE total_cases / population * 100000 END AS rate_total,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE cases_hurtos / population * 100000 END AS rate_hurtos,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE cases_homicidios / population * 100000 END AS rate_homicidios,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE cases_lesiones / population * 100000 END AS rate_lesiones,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE cases_violencia_intrafamiliar / population * 100000 END AS rate_violencia_intrafamiliar,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE cases_amenazas / population * 100000 END AS rate_amenazas,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE cases_delitos_sexuales / population * 100000 END AS rate_delitos_sexuales,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE cases_extorsion / population * 100000 END AS rate_extorsion,
    CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE cases_abigeato / population * 100000 END AS rate_abigeato
FROM a
