-- Users hit by each service's failures per day.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND user_id IS NOT NULL AND timestamp IS NOT NULL
),
users AS (
    SELECT service_name, timestamp::DATE AS utc_day, user_id, count(*) AS n,
        count(*) FILTER (NOT is_success) AS failures
    FROM valid
    GROUP BY 1, 2, 3
)
SELECT
    service_name,
    utc_day,
    count(*) AS active_users,
    count(*) FILTER (failures > 0) AS affected_users,
    count(*) FILTER (failures = n) AS blocked_users,
    sum(failures)::BIGINT AS failed_requests,
    max(failures) AS top_user_failures
FROM users
GROUP BY 1, 2
