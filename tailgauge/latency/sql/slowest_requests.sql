-- The ten slowest distinct requests per service and day.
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
    row_number() OVER (
        PARTITION BY service_name, timestamp::DATE
        ORDER BY latency_ms DESC, timestamp, request_id NULLS FIRST, endpoint NULLS FIRST
    )::INT AS place,
    latency_ms,
    timestamp,
    request_id,
    endpoint
FROM (SELECT DISTINCT service_name, timestamp, request_id, endpoint, latency_ms FROM valid)
QUALIFY place <= 10
