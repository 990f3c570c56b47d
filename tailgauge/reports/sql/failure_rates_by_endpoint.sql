-- Failure percentage per service and endpoint.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
)
SELECT
    service_name,
    endpoint,
    count(*) AS total_requests,
    count(*) FILTER (NOT is_success) AS failed_requests,
    round((100.0 * failed_requests / total_requests)::DECIMAL(38, 9), 2)::DOUBLE
        AS failure_rate_pct
FROM valid
GROUP BY service_name, endpoint
ORDER BY service_name NULLS FIRST, endpoint NULLS FIRST
