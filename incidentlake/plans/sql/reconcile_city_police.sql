-- depends: gold_incidents, city_incidents
WITH sides AS (
  SELECT incident_date, upper(trim(category)) AS category, weight AS police, 0 AS city FROM gold_incidents WHERE entity_code = '31001'
  UNION ALL
  SELECT incident_date, CASE upper(trim(category_raw))
      WHEN 'HURTO A PERSONAS' THEN 'HURTOS' WHEN 'HURTO A RESIDENCIAS' THEN 'HURTOS' WHEN 'HURTO A COMERCIO' THEN 'HURTOS'
      WHEN 'LESIONES PERSONALES' THEN 'LESIONES' WHEN 'HOMICIDIO' THEN 'HOMICIDIOS' ELSE upper(trim(category_raw)) END, 0, weight
  FROM city_incidents
  WHERE NOT (contains(upper(category_raw), 'NO REPORTA') OR contains(upper(category_raw), 'OMISIÓN DE DENUNCIA') OR contains(upper(category_raw), 'OMISION DE DENUNCIA'))),
sums AS (
  SELECT year(incident_date) AS year, month(incident_date) AS month, category, coalesce(sum(police), 0) AS police_cases, coalesce(sum(city), 0) AS city_cases
  FROM sides WHERE incident_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT *, city_cases - police_cases AS gap, (city_cases - police_cases) / nullif(police_cases, 0) * 100 AS gap_pct FROM sums
