-- Output of the ingest_settlements job.
-- depends: settlement_counts
SELECT * FROM settlement_counts
