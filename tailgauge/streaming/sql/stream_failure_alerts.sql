-- The sliding hours in which a fifth of a service's requests, and at least 3, failed.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
)
SELECT
    service_name,
    time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(minutes_back) AS window_start,
    window_start + INTERVAL 60 MINUTE AS window_end,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM valid)
GROUP BY 1, 2
HAVING failed_requests >= 3 AND 5 * failed_requests >= request_count
