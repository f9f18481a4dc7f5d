-- depends: open_data_incidents
WITH firsts AS (
  SELECT record_id FROM open_data_records QUALIFY row_number() OVER (PARTITION BY record ORDER BY loaded_at, record_id) = 1),
cells AS (
  SELECT date_trunc('month', incident_date)::DATE AS period, greatest(0, datediff('month', incident_date, loaded_at::DATE)) AS delay, weight,
    datediff('month', incident_date, DATE '2025-10-01') AS age
  FROM open_data_incidents SEMI JOIN firsts USING (record_id) WHERE incident_date < DATE '2025-11-01'),
ages AS (SELECT unnest(range(0, (SELECT max(age) FROM cells))) AS d),
growth AS (
  SELECT d, coalesce((SELECT sum(weight) FROM cells WHERE age > d AND delay <= d + 1) / nullif((SELECT sum(weight) FROM cells WHERE age > d AND delay <= d), 0), 1) AS g
  FROM ages),
months AS (SELECT period, age, coalesce(sum(weight) FILTER (delay <= age), 0) AS known, sum(weight) AS final FROM cells GROUP BY ALL)
SELECT period, age, known, known * coalesce((SELECT product(g) FROM growth WHERE d >= age), 1) AS expected, final FROM months
