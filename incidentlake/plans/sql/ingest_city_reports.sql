-- Output of the ingest_city_reports job.
-- depends: city_incidents
SELECT * FROM city_incidents
