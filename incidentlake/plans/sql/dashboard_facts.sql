-- Police, city and cyber incidents in one tagged fact view (DuckDB reference query).
-- depends: gold_incidents, city_incidents, open_data_incidents, entities, exposure, terms_targets
WITH f AS (
    SELECT 'POLICIA' AS source, source_id, entity_code, incident_date, year, category, weight FROM gold_incidents
    UNION ALL
    SELECT 'CIUDAD', CAST(report_no AS VARCHAR), entity_code, incident_date, year, category_raw, weight FROM city_incidents
    UNION ALL
    SELECT 'CIBER', CAST(record_id AS VARCHAR), entity_code, incident_date, year, category, weight
    FROM open_data_incidents WHERE category = 'DELITOS INFORMATICOS'
), pop AS (SELECT entity_code, year, sum(population) AS population FROM exposure GROUP BY ALL)
SELECT f.source, f.source_id, f.entity_code, e.entity_name, f.incident_date, f.year, f.category,
       coalesce(f.weight, 0.0) AS weight, CAST(p.population AS BIGINT) AS population, t.term,
       t.target_homicides, t.target_thefts, t.target_injuries
FROM f
LEFT JOIN entities e ON e.entity_code = f.entity_code
LEFT JOIN pop p ON p.entity_code = f.entity_code AND p.year = f.year
LEFT JOIN terms_targets t ON t.year = f.year
