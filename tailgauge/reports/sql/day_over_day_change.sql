-- Each service's hours beside the same hours of the day before.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
),
hours AS (
    SELECT service_name, date_trunc('hour', timestamp) AS hour, count(*) AS n,
        100.0 * count(*) FILTER (NOT is_success) / count(*) AS rate, avg(latency_ms) AS latency
    FROM valid
    GROUP BY 1, 2
)
SELECT
    today.service_name,
    today.hour,
    today.n AS request_count,
    coalesce(yesterday.n, 0) AS prior_request_count,
    today.rate AS failure_rate_pct,
    yesterday.rate AS prior_failure_rate_pct,
    today.latency / yesterday.latency AS latency_ratio
FROM hours AS today
LEFT JOIN hours AS yesterday ON yesterday.service_name IS NOT DISTINCT FROM today.service_name
    AND yesterday.hour = today.hour - INTERVAL 24 HOUR
