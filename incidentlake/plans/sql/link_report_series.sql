-- depends: city_incidents
WITH RECURSIVE r AS (SELECT row_number() OVER (ORDER BY report_no) AS i, report_no, category_raw, incident_date, latitude, longitude FROM city_incidents
  WHERE incident_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND category_raw IS NOT NULL),
links AS MATERIALIZED (SELECT a.i, b.i AS j FROM r a JOIN r b ON a.category_raw = b.category_raw AND abs(a.incident_date - b.incident_date) <= 7
  AND 2 * 6371000 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2)) <= 200),
reach AS (SELECT i, j FROM links UNION SELECT reach.i, links.j FROM reach JOIN links ON reach.j = links.i)
SELECT x.report_no, min(y.report_no) AS series_id, x.category_raw, x.incident_date, count(*) AS series_size, min(y.incident_date) AS first_date, max(y.incident_date) AS last_date
FROM reach JOIN r x ON x.i = reach.i JOIN r y ON y.i = reach.j GROUP BY x.i, x.report_no, x.category_raw, x.incident_date HAVING count(*) > 1
