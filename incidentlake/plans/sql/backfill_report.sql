-- depends: police_incidents, open_data_incidents
WITH rules AS (SELECT * FROM (VALUES ('DELITOS SEXUALES', 2021, 'APPEND'), ('HURTOS', 2022, 'REPLACE')) AS t(category, year, mode)),
counted AS (
  SELECT r.*,
    (SELECT count(*) FROM police_incidents p WHERE p.category = r.category AND year(p.incident_date) = r.year) AS police_rows,
    (SELECT coalesce(sum(weight), 0) FROM police_incidents p WHERE p.category = r.category AND year(p.incident_date) = r.year) AS police_cases,
    (SELECT count(*) FROM open_data_incidents o WHERE o.category = r.category AND year(o.incident_date) = r.year) AS rows_appended,
    (SELECT coalesce(sum(weight), 0) FROM open_data_incidents o WHERE o.category = r.category AND year(o.incident_date) = r.year) AS cases_appended
  FROM rules r)
SELECT *, CASE WHEN mode = 'REPLACE' AND rows_appended > 0 THEN police_rows ELSE 0 END AS rows_replaced,
  CASE WHEN mode = 'REPLACE' AND rows_appended > 0 THEN police_cases ELSE 0 END AS cases_replaced
FROM counted
