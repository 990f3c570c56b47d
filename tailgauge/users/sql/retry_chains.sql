-- Chains of attempts that each follow a failure within 60 seconds.
WITH attempts AS (
    SELECT DISTINCT user_id, service_name, endpoint, timestamp, is_success, request_id
    FROM requests
    WHERE user_id IS NOT NULL AND service_name IS NOT NULL AND endpoint IS NOT NULL
      AND timestamp IS NOT NULL AND is_success IS NOT NULL
),
marked AS (
    SELECT *,
        row_number() OVER calls AS position,
        (NOT lag(is_success) OVER calls
            AND timestamp <= lag(timestamp) OVER calls + INTERVAL 60 SECOND) IS NOT TRUE AS opens
    FROM attempts
    WINDOW calls AS (PARTITION BY user_id, service_name, endpoint ORDER BY timestamp, is_success)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER calls AS chain
    FROM marked
    WINDOW calls AS (PARTITION BY user_id, service_name, endpoint ORDER BY position)
)
SELECT user_id, service_name, endpoint, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS attempts, arg_max(is_success, position) AS recovered
FROM numbered
GROUP BY user_id, service_name, endpoint, chain
HAVING count(*) > 1
