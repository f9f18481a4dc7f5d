-- Dominant category and means per observed entity-month (DuckDB reference query).
-- depends: gold_incidents
WITH inc AS (SELECT * FROM gold_incidents WHERE incident_date IS NOT NULL),
cat AS (
    SELECT entity_code, year, month, category AS v, count(*) AS n,
           row_number() OVER (PARTITION BY entity_code, year, month ORDER BY count(*) DESC, category) AS rn
    FROM inc GROUP BY entity_code, year, month, category
), mea AS (
    SELECT entity_code, year, month, means AS v, count(*) AS n,
           row_number() OVER (PARTITION BY entity_code, year, month ORDER BY count(*) DESC, means) AS rn
    FROM inc GROUP BY entity_code, year, month, means
)
SELECT c.entity_code, c.year, c.month, c.v AS dominant_category, c.n AS category_rows,
       m.v AS dominant_means, m.n AS means_rows
FROM (SELECT * FROM cat WHERE rn = 1) c
JOIN (SELECT * FROM mea WHERE rn = 1) m USING (entity_code, year, month)
