-- Output of the build_gold_incidents job.
-- depends: gold_incidents
SELECT * FROM gold_incidents
