-- Row counts, shares, ranks and imbalance per offence category (DuckDB reference query).
-- depends: gold_incidents
WITH c AS (SELECT category, count(*) AS rows FROM gold_incidents GROUP BY category),
t AS (SELECT sum(rows) AS total FROM c),
l AS (SELECT * FROM c WHERE category IS NOT NULL)
SELECT category, rows, rows * 100.0 / (SELECT total FROM t) AS pct,
       CAST(row_number() OVER (ORDER BY rows DESC, category) AS INTEGER) AS rank,
       (SELECT max(rows) FROM l) * 1.0 / (SELECT min(rows) FROM l) AS imbalance
FROM l
