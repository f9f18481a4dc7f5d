-- depends: police_incidents, open_data_incidents
WITH p AS (SELECT category, year(incident_date) AS year, entity_code, incident_date, gender, row_number() OVER (PARTITION BY entity_code, incident_date, category, gender) AS k FROM police_incidents WHERE incident_date IS NOT NULL),
o AS (SELECT category, year(incident_date) AS year, entity_code, incident_date, gender, row_number() OVER (PARTITION BY entity_code, incident_date, category, gender) AS k
  FROM open_data_incidents WHERE incident_date IS NOT NULL AND category <> 'DELITOS INFORMATICOS'),
j AS (SELECT coalesce(p.category, o.category) AS category, coalesce(p.year, o.year) AS year, p.k AS pk, o.k AS ok FROM p FULL JOIN o USING (entity_code, incident_date, category, gender, k)),
s AS (SELECT category, year, count(pk) AS police_rows, count(ok) AS open_rows, count(*) FILTER (pk IS NOT NULL AND ok IS NOT NULL) AS matched FROM j GROUP BY ALL)
SELECT *, police_rows - matched AS police_only, open_rows - matched AS open_only, matched / nullif(open_rows, 0) * 100 AS open_matched_pct FROM s
