-- Hourly counts of the lines received within three hours of the hour's start.
WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM request_lines
),
lines AS (
    SELECT
        CASE WHEN regexp_full_match(body ->> 'timestamp', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp,
        CASE WHEN try_cast(body ->> 'status_code' AS DOUBLE) % 1 = 0
            THEN try_cast(body ->> 'status_code' AS INT) END AS status_code,
        date_trunc('hour', timestamp) AS hour,
        received_at >= hour + INTERVAL 3 HOUR AS is_late
    FROM objects
)
SELECT
    hour,
    count(*) FILTER (NOT is_late) AS request_count,
    count(*) FILTER (NOT is_late AND status_code >= 400) AS failed_requests,
    count(*) FILTER (is_late) AS late_lines
FROM lines
WHERE timestamp IS NOT NULL AND status_code IS NOT NULL
GROUP BY hour
