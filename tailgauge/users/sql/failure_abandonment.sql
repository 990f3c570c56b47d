-- How often nothing follows a service's failures, against its other answers.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND user_id IS NOT NULL AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
steps AS (
    SELECT user_id, timestamp, service_name, bool_or(is_success IS false) AS after_failure
    FROM valid
    GROUP BY ALL
),
moves AS (
    SELECT
        service_name,
        after_failure,
        (epoch_us(lead(timestamp) OVER timeline) - epoch_us(timestamp)) / 1e6 AS wait_s,
        CASE WHEN wait_s <= 1800 THEN lead(service_name) OVER timeline END AS next_service
    FROM steps
    WINDOW timeline AS (PARTITION BY user_id ORDER BY timestamp, service_name)
)
SELECT
    service_name,
    count(*) FILTER (after_failure) AS failed_steps,
    avg(100 * (next_service IS NULL)::INT) FILTER (after_failure) AS left_after_failure_pct,
    avg(100 * (next_service IS NULL)::INT) FILTER (NOT after_failure) AS left_otherwise_pct,
    count(*) FILTER (after_failure AND next_service IS NULL)
        - failed_steps * left_otherwise_pct / 100 AS visits_lost
FROM moves
GROUP BY 1
