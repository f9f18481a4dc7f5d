-- Output of the build_dashboard_facts job.
-- depends: dashboard_facts
SELECT * FROM dashboard_facts
