-- Risk tiers from global quantiles and the increase flag (DuckDB reference query).
-- depends: analytics_panel
WITH q AS (
    SELECT quantile_cont(total_cases, 0.33) AS q33, quantile_cont(total_cases, 0.66) AS q66 FROM analytics_panel
)
SELECT a.*,
    CASE WHEN a.total_cases <= q.q33 THEN 'BAJO' WHEN a.total_cases <= q.q66 THEN 'MEDIO' ELSE 'ALTO' END AS risk_tier,
    CASE WHEN a.pct_change_1 > 0 THEN 1 ELSE 0 END AS increase,
    q.q33, q.q66
FROM analytics_panel a CROSS JOIN q
