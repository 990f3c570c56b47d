-- Each service's runs of adjacent quarter hours with heavy failure.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
slotted AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot FROM valid),
bad_slots AS (
    SELECT service_name, slot,
        epoch(slot) - 900 * row_number() OVER (PARTITION BY service_name ORDER BY slot) AS episode
    FROM slotted
    GROUP BY service_name, slot
    HAVING count(*) FILTER (NOT is_success) >= greatest(3, count(*) / 4)
)
SELECT
    service_name,
    min(slot) AS started_at,
    max(slot) + INTERVAL 15 MINUTE AS ended_at,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    count(DISTINCT user_id) FILTER (NOT is_success) AS affected_users
FROM slotted JOIN bad_slots USING (service_name, slot)
GROUP BY service_name, episode
