-- Failures and relevance per service and latency decile.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
),
banded AS (
    SELECT *,
        1 + 10 * (rank() OVER (PARTITION BY service_name ORDER BY latency_ms) - 1)
            // count(*) OVER (PARTITION BY service_name) AS band
    FROM valid
)
SELECT
    service_name,
    band::INT AS band,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    min(latency_ms) AS min_latency_ms,
    max(latency_ms) AS max_latency_ms,
    avg(relevance_score) AS mean_relevance
FROM banded
GROUP BY 1, 2
