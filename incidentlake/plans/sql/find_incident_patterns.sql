-- depends: gold_incidents
WITH g AS (
  SELECT coalesce(entity_code, 'NO REPORTADO') AS e, coalesce(means, 'NO REPORTADO') AS m, coalesce(gender, 'NO REPORTADO') AS s,
    coalesce(age_group, 'NO REPORTADO') AS a, coalesce(category, 'NO REPORTADO') AS category FROM gold_incidents),
fixed AS (SELECT unnest(range(1, 16)) AS f),
p AS (
  SELECT CASE WHEN f & 1 > 0 THEN e ELSE '*' END AS entity_code, CASE WHEN f & 2 > 0 THEN m ELSE '*' END AS means,
    CASE WHEN f & 4 > 0 THEN s ELSE '*' END AS gender, CASE WHEN f & 8 > 0 THEN a ELSE '*' END AS age_group, category
  FROM g CROSS JOIN fixed),
c AS (SELECT *, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY entity_code, means, gender, age_group)::BIGINT AS pattern_rows FROM c)
SELECT t.*, n / (SELECT count(*) FROM g) AS support, n / pattern_rows AS confidence,
  (n / pattern_rows) / ((SELECT count(*) FROM g WHERE g.category = t.category) / (SELECT count(*) FROM g)) AS lift
FROM t WHERE n >= 0.001 * (SELECT count(*) FROM g)
