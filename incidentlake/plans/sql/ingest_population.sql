-- Output of the ingest_population job.
-- depends: exposure
SELECT * FROM exposure
