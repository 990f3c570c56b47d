-- Each user's visits, which end after more than 30 idle minutes.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND user_id IS NOT NULL AND timestamp IS NOT NULL
),
marked AS (
    SELECT *, (timestamp > lag(timestamp) OVER visits + INTERVAL 30 MINUTE) IS NOT FALSE AS opens
    FROM valid
    WINDOW visits AS (PARTITION BY user_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
    FROM marked
)
SELECT
    user_id,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    count(DISTINCT service_name) AS service_count,
    sum(latency_ms) AS total_latency_ms,
    max(latency_ms) AS max_latency_ms
FROM numbered
GROUP BY user_id, visit
