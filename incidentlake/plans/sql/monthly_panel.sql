-- Entity x month panel (DuckDB reference query).
-- depends: gold_incidents, entities, exposure, settlement_counts
WITH inc AS (
    SELECT g.* FROM gold_incidents g WHERE g.incident_date IS NOT NULL
      AND g.entity_code IN (SELECT entity_code FROM entities)
), agg AS (
    SELECT entity_code, year, month,
        sum(weight) AS total_cases,
        sum(CASE WHEN category = 'HURTOS' THEN weight ELSE 0 END) AS cases_hurtos,
        sum(CASE WHEN category = 'LESIONES' THEN weight ELSE 0 END) AS cases_lesiones,
        sum(CASE WHEN category = 'VIOLENCIA INTRAFAMILIAR' THEN weight ELSE 0 END) AS cases_violencia_intrafamiliar,
        sum(CASE WHEN category = 'AMENAZAS' THEN weight ELSE 0 END) AS cases_amenazas,
        sum(CASE WHEN category = 'DELITOS SEXUALES' THEN weight ELSE 0 END) AS cases_delitos_sexuales,
        sum(CASE WHEN category = 'HOMICIDIOS' THEN weight ELSE 0 END) AS cases_homicidios,
        sum(CASE WHEN category = 'EXTORSION' THEN weight ELSE 0 END) AS cases_extorsion,
        sum(CASE WHEN category = 'ABIGEATO' THEN weight ELSE 0 END) AS cases_abigeato,
        count(*) FILTER (WHERE is_weekend = 0) AS weekday_rows,
        count(*) FILTER (WHERE is_weekend = 1) AS weekend_rows,
        count(*) FILTER (WHERE is_holiday = 1) AS holiday_rows,
        count(*) FILTER (WHERE is_working_day = 1) AS working_day_rows
    FROM inc GROUP BY ALL
), pop AS (
    SELECT entity_code, year, sum(population) AS population FROM exposure GROUP BY ALL
)
SELECT e.entity_code, e.entity_name, a.year, a.month, make_date(a.year, a.month, 1) AS period,
    coalesce(a.total_cases, 0.0) AS total_cases,
    coalesce(a.cases_hurtos, 0.0) AS cases_hurtos, coalesce(a.cases_lesiones, 0.0) AS cases_lesiones,
    coalesce(a.cases_violencia_intrafamiliar, 0.0) AS cases_violencia_intrafamiliar,
    coalesce(a.cases_amenazas, 0.0) AS cases_amenazas, coalesce(a.cases_delitos_sexuales, 0.0) AS cases_delitos_sexuales,
    coalesce(a.cases_homicidios, 0.0) AS cases_homicidios, coalesce(a.cases_extorsion, 0.0) AS cases_extorsion,
    coalesce(a.cases_abigeato, 0.0) AS cases_abigeato,
    CAST(p.population AS BIGINT) AS population, e.area_km2,
    CASE WHEN e.area_km2 > 0 AND p.population IS NOT NULL THEN p.population / e.area_km2 END AS population_density,
    CAST(coalesce(s.n_settlements, 0) AS BIGINT) AS n_settlements,
    CAST(coalesce(a.weekday_rows, 0) AS BIGINT) AS weekday_rows, CAST(coalesce(a.weekend_rows, 0) AS BIGINT) AS weekend_rows,
    CAST(coalesce(a.holiday_rows, 0) AS BIGINT) AS holiday_rows, CAST(coalesce(a.working_day_rows, 0) AS BIGINT) AS working_day_rows
FROM entities e
LEFT JOIN agg a ON a.entity_code = e.entity_code
LEFT JOIN pop p ON p.entity_code = e.entity_code AND p.year = a.year
LEFT JOIN settlement_counts s ON s.entity_code = e.entity_code
