-- The 20 services with the highest failure percentage.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
),
rates AS (
    SELECT
        service_name,
        count(*) AS total_requests,
        count(*) FILTER (NOT is_success) AS failed_requests,
        round((100.0 * failed_requests / total_requests)::DECIMAL(38, 9), 2)::DOUBLE
            AS failure_rate_pct
    FROM valid
    GROUP BY service_name
)
SELECT row_number() OVER (ORDER BY failure_rate_pct DESC, service_name NULLS FIRST)::INT AS place, *
FROM rates
ORDER BY place
LIMIT 20
