-- Each service's days against the targets in force.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
targets AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(p99_limit_ms) THEN p99_limit_ms END AS p99_limit_ms,
        CASE WHEN NOT isnan(max_failure_pct) THEN max_failure_pct END AS max_failure_pct
    )
    FROM service_targets
    QUALIFY target_id = max(target_id) OVER (PARTITION BY service_name, valid_from)
),
targeted AS (
    SELECT valid.*, target_id, p99_limit_ms, max_failure_pct
    FROM valid
    ASOF LEFT JOIN targets ON valid.service_name = targets.service_name AND timestamp >= valid_from
)
SELECT
    service_name,
    timestamp::DATE AS utc_day,
    target_id,
    count(*) AS request_count,
    count(*) FILTER (NOT is_success) AS failed_requests,
    CASE WHEN p99_limit_ms IS NOT NULL THEN count(*) FILTER (latency_ms > p99_limit_ms) END
        AS slow_requests,
    100 * slow_requests <= request_count AS latency_met,
    100 * failed_requests <= max_failure_pct * request_count AS failure_met
FROM targeted
GROUP BY 1, 2, 3, p99_limit_ms, max_failure_pct
