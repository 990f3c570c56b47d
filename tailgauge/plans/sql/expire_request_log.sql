-- Each service's rows on either side of the last cut-off, and its figures over all history.
WITH judged AS (
    SELECT *,
        coalesce(timestamp < TIMESTAMPTZ '2025-02-07 00:00:00+00', false) AS is_expired,
        isfinite(latency_ms) AND latency_ms > 0
            AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
            AND status_code IS NOT NULL AS is_valid
    FROM requests
)
SELECT
    service_name,
    count(*) FILTER (NOT is_expired) AS retained_rows,
    count(*) FILTER (is_expired) AS expired_rows,
    min(timestamp) FILTER (NOT is_expired) AS oldest_retained_at,
    count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (is_valid AND NOT is_success) AS failed_requests,
    avg(latency_ms) FILTER (is_valid) AS mean_latency_ms,
    avg(relevance_score) FILTER (is_valid) AS mean_relevance,
    quantile_disc(latency_ms, 0.95) FILTER (is_valid) AS p95_latency_ms
FROM judged
GROUP BY 1
