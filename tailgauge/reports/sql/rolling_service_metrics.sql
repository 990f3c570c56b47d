-- Each service's figures over the 24 hours up to each hour with traffic.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
),
hours AS (SELECT DISTINCT service_name, date_trunc('hour', timestamp) AS hour FROM valid)
SELECT
    hours.service_name,
    hour,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    avg(latency_ms) AS mean_latency_ms,
    quantile_disc(latency_ms, 0.95) AS p95_latency_ms,
    avg(relevance_score) AS mean_relevance
FROM hours
JOIN valid ON valid.service_name IS NOT DISTINCT FROM hours.service_name
    AND timestamp >= hour - INTERVAL 23 HOUR AND timestamp < hour + INTERVAL 1 HOUR
GROUP BY 1, 2
