-- Output of the build_monthly_panel job.
-- depends: monthly_panel
SELECT * FROM monthly_panel
