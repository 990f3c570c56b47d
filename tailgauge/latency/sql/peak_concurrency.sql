-- The most requests in flight at a request's start, per service and hour.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
),
events AS (
    SELECT service_name, epoch_us(timestamp)::HUGEINT AS instant, 1 AS change, timestamp FROM valid
    UNION ALL
    SELECT service_name, epoch_us(timestamp) + 1000 * ceil(latency_ms)::HUGEINT, -1, NULL FROM valid
),
starts AS (
    SELECT service_name, timestamp,
        sum(change) OVER (PARTITION BY service_name ORDER BY instant)::BIGINT AS in_flight
    FROM events
    QUALIFY change = 1
)
SELECT
    service_name,
    date_trunc('hour', timestamp) AS hour,
    count(*) AS started_requests,
    max(in_flight) AS peak_in_flight,
    first(timestamp ORDER BY in_flight DESC, timestamp) AS peak_at
FROM starts
GROUP BY 1, 2
