-- Output of the ingest_open_data_records job.
-- depends: open_data_incidents
SELECT * FROM open_data_incidents
