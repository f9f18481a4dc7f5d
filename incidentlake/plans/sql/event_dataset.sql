-- Incidents with their entity-month context and profile label (DuckDB reference query).
-- depends: gold_incidents, analytics_panel
SELECT g.origin, g.source_id, g.entity_code, g.year, g.month, g.category, g.means, g.gender, g.age_group,
    coalesce(g.gender, 'NO REPORTADO') || '_' || coalesce(g.age_group, 'NO REPORTADO') AS profile,
    sin(2 * pi() * g.month / 12) AS month_sin, cos(2 * pi() * g.month / 12) AS month_cos,
    a.total_cases AS total_cases_ctx, a.rate_total AS rate_total_ctx, a.lag_1 AS lag_1_ctx
FROM gold_incidents g
LEFT JOIN analytics_panel a ON a.entity_code = g.entity_code AND a.year = g.year AND a.month = g.month
