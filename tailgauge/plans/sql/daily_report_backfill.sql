-- Volume, failures, latency and relevance per day and service.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
)
SELECT
    timestamp::DATE AS utc_day,
    service_name,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    avg(latency_ms) AS mean_latency_ms,
    quantile_disc(latency_ms, 0.5) AS p50_latency_ms,
    quantile_disc(latency_ms, 0.95) AS p95_latency_ms,
    quantile_disc(latency_ms, 0.99) AS p99_latency_ms,
    avg(relevance_score) AS mean_relevance
FROM valid
GROUP BY 1, 2
