-- depends: city_incidents
WITH cells AS (
  SELECT category_raw, floor(latitude::VARCHAR::DECIMAL(18, 12) * 200)::INTEGER AS cell_lat, floor(longitude::VARCHAR::DECIMAL(18, 12) * 200)::INTEGER AS cell_lon, sum(weight) AS cases
  FROM city_incidents WHERE category_raw IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
stats AS (SELECT category_raw, count(*) AS n, avg(cases) AS m, stddev_pop(cases) AS s FROM cells GROUP BY ALL),
near AS (
  SELECT a.category_raw, a.cell_lat, a.cell_lon, a.cases, count(*) AS w, sum(b.cases) AS c
  FROM cells a JOIN cells b ON a.category_raw = b.category_raw AND abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1 GROUP BY ALL),
scored AS (
  SELECT near.*, CASE WHEN n <> w AND s > 0 THEN (c - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score FROM near JOIN stats USING (category_raw))
SELECT category_raw, cell_lat, cell_lon, cases, z_score, CASE WHEN z_score > 1.96 THEN 1 ELSE 0 END AS hot FROM scored
