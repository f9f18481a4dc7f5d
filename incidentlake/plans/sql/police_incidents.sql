-- Regional police incidents (DuckDB reference query).
-- depends: police_rows
SELECT * FROM police_rows WHERE department = 'ALTOLLANO'
