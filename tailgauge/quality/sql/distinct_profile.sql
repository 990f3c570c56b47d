-- Frequency of each service name and status code in the raw log.
SELECT 'service_name' AS column_name, service_name AS value, count(*) AS row_count
FROM requests GROUP BY service_name
UNION ALL
SELECT 'status_code', status_code::VARCHAR, count(*)
FROM requests GROUP BY status_code
