-- Year -> term of office -> targets (DuckDB reference query).
-- depends:
SELECT CAST(t.anio AS INTEGER) AS year, t.mandato AS term,
       CAST(g.meta_homicidios AS DOUBLE) AS target_homicides,
       CAST(g.meta_hurtos AS DOUBLE) AS target_thefts,
       CAST(g.meta_lesiones AS DOUBLE) AS target_injuries
FROM office_terms t LEFT JOIN term_targets g ON t.mandato = g.mandato
