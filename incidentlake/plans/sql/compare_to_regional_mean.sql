-- Entity mean monthly cases against the mean of entity means (DuckDB reference query).
-- depends: monthly_panel
WITH m AS (SELECT entity_code, avg(total_cases) AS entity_mean FROM monthly_panel WHERE period IS NOT NULL GROUP BY entity_code),
b AS (SELECT avg(entity_mean) AS baseline FROM m),
r AS (
    SELECT m.entity_code, m.entity_mean, b.baseline,
           CASE WHEN b.baseline <> 0 THEN (m.entity_mean - b.baseline) / b.baseline * 100 END AS gap_pct,
           CASE WHEN m.entity_mean > b.baseline THEN 1 ELSE 0 END AS above
    FROM m CROSS JOIN b
)
SELECT *, sum(above) OVER () AS n_above, count(*) FILTER (WHERE above = 0) OVER () AS n_not_above FROM r
