-- Seconds from request to receipt, per collector and day.
WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM request_lines
),
timed AS (
    SELECT
        collector,
        received_at,
        CASE WHEN regexp_full_match(body ->> 'timestamp', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp,
        (epoch_us(received_at) - epoch_us(timestamp)) / 1000000 AS lag
    FROM objects
)
SELECT
    collector,
    received_at::DATE AS utc_day,
    count(*) AS line_count,
    count(lag) AS timed_lines,
    count(*) FILTER (lag < 0) AS early_lines,
    count(*) FILTER (lag > 3600) AS late_lines,
    quantile_disc(lag, 0.5) AS p50_lag_s,
    quantile_disc(lag, 0.99) AS p99_lag_s,
    max(lag) AS max_lag_s
FROM timed
GROUP BY 1, 2
