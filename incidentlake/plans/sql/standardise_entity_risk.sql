-- depends: gold_incidents, exposure, entities
WITH g AS (
  SELECT entity_code, category, gender, age_group, weight FROM gold_incidents SEMI JOIN entities USING (entity_code)
  WHERE year IS NOT NULL AND gender IN ('MASCULINO', 'FEMENINO') AND age_group IN ('MENORES', 'ADOLESCENTES', 'ADULTOS')),
p AS (SELECT entity_code, gender, age_group, sum(population) AS people FROM exposure SEMI JOIN entities USING (entity_code) GROUP BY ALL),
r AS (
  SELECT c.*, cases / (SELECT nullif(sum(people), 0) FROM p WHERE p.gender = c.gender AND p.age_group = c.age_group) AS rate
  FROM (SELECT category, gender, age_group, sum(weight) AS cases FROM g GROUP BY ALL) c),
e AS (SELECT entity_code, category, sum(people * coalesce(rate, 0)) AS expected FROM p JOIN r USING (gender, age_group) GROUP BY ALL),
k AS (SELECT entity_code, category, sum(weight) AS cases FROM g GROUP BY ALL),
d AS (
  SELECT entity_code, category, coalesce(k.cases, 0) AS cases, coalesce(e.expected, 0) AS expected, coalesce(k.cases, 0) / nullif(e.expected, 0) AS ratio
  FROM (SELECT entity_code, category FROM entities CROSS JOIN (SELECT DISTINCT category FROM g)) LEFT JOIN k USING (entity_code, category) LEFT JOIN e USING (entity_code, category)),
a AS (SELECT category, greatest(0, (sum(expected * (ratio - 1) ** 2) - count(*)) / sum(expected)) AS a FROM d WHERE expected > 0 GROUP BY ALL)
SELECT entity_code, category, cases, expected, ratio, 1 + (ratio - 1) * (a * expected) / (a * expected + 1) AS smoothed_ratio FROM d LEFT JOIN a USING (category)
