-- depends: gold_incidents, exposure, entities
WITH c AS (
  SELECT year, category, coalesce(gender, 'NO REPORTADO') AS gender, coalesce(age_group, 'NO REPORTADO') AS age_group, coalesce(sum(weight), 0) AS cases
  FROM gold_incidents WHERE year IS NOT NULL GROUP BY ALL),
p AS (
  SELECT year, gender, age_group, sum(population)::BIGINT AS population
  FROM exposure WHERE entity_code IN (SELECT entity_code FROM entities) GROUP BY ALL)
SELECT c.*, p.population, cases / nullif(p.population, 0) * 100000 AS rate,
  cases / nullif(sum(cases) OVER (PARTITION BY c.year, category), 0) * 100 AS share
FROM c LEFT JOIN p USING (year, gender, age_group)
