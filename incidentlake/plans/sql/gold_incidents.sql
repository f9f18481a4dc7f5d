-- The gold incident table: police facts with open-data backfill and calendar flags (DuckDB reference query).
-- depends: police_incidents, open_data_incidents
WITH p AS (
    SELECT 'POLICIA' AS origin, file_name || '#' || CAST(row_idx AS VARCHAR) AS source_id, entity_code, incident_date,
           category, means, gender, age_group, weight
    FROM police_incidents
), o AS (
    SELECT 'DATOS_ABIERTOS' AS origin, CAST(record_id AS VARCHAR) AS source_id, entity_code, incident_date,
           category, means, gender, CAST(NULL AS VARCHAR) AS age_group, weight
    FROM open_data_incidents
), appended AS (
    SELECT * FROM o
    WHERE (category = 'DELITOS SEXUALES' AND year(incident_date) = 2021)
       OR (category = 'HURTOS' AND year(incident_date) = 2022)
), kept AS (
    SELECT * FROM p
    WHERE NOT (category = 'HURTOS' AND year(incident_date) = 2022
               AND EXISTS (SELECT 1 FROM o WHERE o.category = 'HURTOS' AND year(o.incident_date) = 2022))
       OR incident_date IS NULL
), facts AS (
    SELECT * FROM kept UNION ALL SELECT * FROM appended
)
SELECT f.origin, f.source_id, f.entity_code, f.incident_date,
       CAST(year(f.incident_date) AS INTEGER) AS year, CAST(month(f.incident_date) AS INTEGER) AS month,
       CAST(day(f.incident_date) AS INTEGER) AS day,
       f.category, f.means, f.gender, f.age_group, f.weight,
       CAST(isodow(f.incident_date) - 1 AS INTEGER) AS weekday,
       CASE WHEN isodow(f.incident_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN h.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS is_holiday,
       h.holiday_name,
       CASE WHEN isodow(f.incident_date) <= 5 AND h.holiday_name IS NULL THEN 1 ELSE 0 END AS is_working_day,
       CASE WHEN f.incident_date = last_day(f.incident_date) THEN 1 ELSE 0 END AS is_month_end
FROM facts f LEFT JOIN holiday_dates h ON h.holiday_date = f.incident_date
