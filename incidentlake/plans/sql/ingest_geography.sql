-- Output of the ingest_geography job.
-- depends: entities
SELECT * FROM entities
