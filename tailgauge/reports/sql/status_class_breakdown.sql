-- Client and server errors per service.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
)
SELECT
    service_name,
    count(*) AS total_requests,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    round((100.0 * client_errors / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS client_error_pct,
    round((100.0 * server_errors / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS server_error_pct
FROM valid
GROUP BY service_name
ORDER BY service_name NULLS FIRST
