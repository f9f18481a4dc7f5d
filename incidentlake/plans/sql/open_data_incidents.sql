-- Regional open-data incidents from JSON records (DuckDB reference query).
-- depends:
WITH parsed AS (
    SELECT record_id, file_name, loaded_at, CAST(record AS JSON) AS j
    FROM open_data_records WHERE json_valid(record)
), picked AS (
    SELECT record_id, loaded_at,
        regexp_replace(regexp_extract(file_name, '([^/\\]+)$', 1), '\.[^.]*$', '') AS stem,
        CASE WHEN json_exists(j, '$.cod_muni') THEN json_extract_string(j, '$.cod_muni')
             WHEN json_exists(j, '$.codigo_dane') THEN json_extract_string(j, '$.codigo_dane') END AS code_raw,
        json_extract_string(j, '$.cod_depto') AS dept,
        json_extract_string(j, '$.fecha_hecho') AS f_date,
        CASE WHEN json_exists(j, '$.genero') THEN json_extract_string(j, '$.genero')
             WHEN json_exists(j, '$.sexo') THEN json_extract_string(j, '$.sexo') END AS f_gender,
        CASE WHEN json_exists(j, '$.armas_medios') THEN json_extract_string(j, '$.armas_medios')
             WHEN json_exists(j, '$.arma_medio') THEN json_extract_string(j, '$.arma_medio') END AS f_means,
        TRY_CAST(regexp_replace(json_extract_string(j, '$.cantidad'), '^\s+|\s+$', '', 'g') AS DOUBLE) AS w
    FROM parsed
), coded AS (
    SELECT *,
        CASE WHEN regexp_full_match(split_part(regexp_replace(code_raw, '^\s+|\s+$', '', 'g'), '.', 1), '[0-9]{1,3}') AND dept IS NOT NULL
             THEN regexp_replace(dept, '^\s+|\s+$', '', 'g') || split_part(regexp_replace(code_raw, '^\s+|\s+$', '', 'g'), '.', 1)
             ELSE code_raw END AS code2
    FROM picked
), clean AS (
    SELECT record_id,
        CASE WHEN code2 IS NULL THEN '00000'
             ELSE lpad(left(split_part(regexp_replace(code2, '^\s+|\s+$', '', 'g'), '.', 1), 5), 5, '0') END AS entity_code,
        CAST(coalesce(
            try_strptime(regexp_extract(regexp_replace(f_date, '^\s+|\s+$', '', 'g'), '^([^\sT]+)', 1), '%d/%m/%Y'),
            try_strptime(regexp_extract(regexp_replace(f_date, '^\s+|\s+$', '', 'g'), '^([^\sT]+)', 1), '%Y-%m-%d'),
            try_strptime(regexp_extract(regexp_replace(f_date, '^\s+|\s+$', '', 'g'), '^([^\sT]+)', 1), '%m/%d/%Y')) AS DATE) AS incident_date,
        CASE lower(stem)
            WHEN 'hurtos_personas' THEN 'HURTOS' WHEN 'lesiones_personales' THEN 'LESIONES'
            WHEN 'violencia_intrafamiliar' THEN 'VIOLENCIA INTRAFAMILIAR' WHEN 'amenazas' THEN 'AMENAZAS'
            WHEN 'delitos_sexuales' THEN 'DELITOS SEXUALES' WHEN 'homicidios' THEN 'HOMICIDIOS'
            WHEN 'delitos_informaticos' THEN 'DELITOS INFORMATICOS' ELSE upper(stem) END AS category,
        coalesce(upper(regexp_replace(f_means, '^\s+|\s+$', '', 'g')), 'NO REPORTADO') AS means,
        coalesce(upper(regexp_replace(f_gender, '^\s+|\s+$', '', 'g')), 'NO REPORTADO') AS gender,
        coalesce(CASE WHEN isnan(w) OR isinf(w) THEN NULL ELSE w END, 1.0) AS weight,
        loaded_at
    FROM coded
)
SELECT record_id, entity_code, incident_date, CAST(year(incident_date) AS INTEGER) AS year, category, means, gender,
       weight, loaded_at
FROM clean WHERE starts_with(entity_code, '31')
