-- Each service's daily Apdex score, with 100 ms as the latency that satisfies.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
)
SELECT
    service_name,
    timestamp::DATE AS utc_day,
    count(*) AS request_count,
    count(*) FILTER (is_success IS NOT false AND latency_ms <= 100) AS satisfied_requests,
    count(*) FILTER (is_success IS NOT false AND latency_ms > 100 AND latency_ms <= 400)
        AS tolerated_requests,
    (satisfied_requests + tolerated_requests / 2) / request_count AS apdex
FROM valid
GROUP BY 1, 2
