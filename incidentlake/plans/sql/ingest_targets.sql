-- Output of the ingest_targets job.
-- depends: terms_targets
SELECT * FROM terms_targets
