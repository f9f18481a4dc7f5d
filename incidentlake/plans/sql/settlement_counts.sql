-- Populated places per municipality (DuckDB reference query).
-- depends:
SELECT CASE WHEN cod_municipio IS NULL THEN '00000'
            ELSE lpad(left(split_part(regexp_replace(cod_municipio, '^\s+|\s+$', '', 'g'), '.', 1), 5), 5, '0') END AS entity_code,
       count(*) AS n_settlements,
       count(*) FILTER (WHERE upper(regexp_replace(clase, '^\s+|\s+$', '', 'g')) = 'CM') AS n_urban_centres
FROM settlements GROUP BY 1
