-- Runs of hours in which both the hour and its trailing six burn at twice the allowed rate.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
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
),
hours AS (
    SELECT service_name, date_trunc('hour', timestamp) AS hour, count(*) AS request_count,
        count(*) FILTER (NOT is_success) AS failures, sum(max_failure_pct / 100) AS budget
    FROM targeted
    WHERE max_failure_pct > 0 AND max_failure_pct <= 100
    GROUP BY 1, 2
),
burns AS (
    SELECT *, failures / budget AS burn_1h,
        sum(failures) OVER six_hours / sum(budget) OVER six_hours AS burn_6h
    FROM hours
    WINDOW six_hours AS (PARTITION BY service_name ORDER BY hour RANGE INTERVAL 5 HOUR PRECEDING)
),
burning AS (
    SELECT *,
        epoch(hour) - 3600 * row_number() OVER (PARTITION BY service_name ORDER BY hour) AS alert
    FROM burns
    WHERE round(burn_1h, 9) >= 2 AND round(burn_6h, 9) >= 2
)
SELECT
    service_name,
    min(hour) AS started_at,
    max(hour) + INTERVAL 1 HOUR AS ended_at,
    sum(request_count)::BIGINT AS request_count,
    max(burn_1h) AS peak_burn_1h,
    max(burn_6h) AS peak_burn_6h
FROM burning
GROUP BY service_name, alert
