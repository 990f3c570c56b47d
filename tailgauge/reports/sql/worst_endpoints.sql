-- The 50 endpoints with the highest Wilson lower bound on their failure rate.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND endpoint IS NOT NULL
),
counts AS (
    SELECT service_name, endpoint, count(*) AS n, count(*) FILTER (NOT is_success) AS f,
        f / n AS p, 1.96::DOUBLE AS z
    FROM valid
    GROUP BY service_name, endpoint
    HAVING f > 0
),
bounds AS (
    SELECT service_name, endpoint, n AS total_requests, f AS failed_requests,
        (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
            AS rate_lower_bound
    FROM counts
)
SELECT row_number() OVER (ORDER BY rate_lower_bound DESC, service_name, endpoint)::INT AS place, *
FROM bounds
ORDER BY place
LIMIT 50
