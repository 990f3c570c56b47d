-- Each endpoint's last call, last success and the failures after it.
WITH calls AS (
    SELECT *,
        max(timestamp) FILTER (is_success) OVER (PARTITION BY service_name, endpoint) AS worked_at,
        NOT is_success AND (worked_at IS NULL OR timestamp > worked_at) AS is_open
    FROM requests
    WHERE service_name IS NOT NULL AND endpoint IS NOT NULL AND timestamp IS NOT NULL
)
SELECT
    service_name,
    endpoint,
    count(*) AS request_count,
    max(timestamp) AS last_seen_at,
    max(worked_at) AS last_success_at,
    count(*) FILTER (is_open) AS failures_since,
    min(timestamp) FILTER (is_open) AS failing_since
FROM calls
GROUP BY service_name, endpoint
