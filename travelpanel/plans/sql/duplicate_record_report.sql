SELECT 'trip_records' AS "table", (SELECT count(*) FROM trip_records) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records)) AS distinct_rows, (SELECT count(*) FROM trip_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records)) AS repeated
UNION ALL
SELECT 'vaccination_records' AS "table", (SELECT count(*) FROM vaccination_records) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM vaccination_records)) AS distinct_rows, (SELECT count(*) FROM vaccination_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vaccination_records)) AS repeated
UNION ALL
SELECT 'climate_lines' AS "table", (SELECT count(*) FROM climate_lines) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM climate_lines)) AS distinct_rows, (SELECT count(*) FROM climate_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM climate_lines)) AS repeated
