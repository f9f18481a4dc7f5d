-- Output of the ingest_police_workbooks job.
-- depends: police_incidents
SELECT file_name, row_idx, entity_code, municipality, incident_date, file_year, category, means, gender, age_group, weight
FROM police_incidents
