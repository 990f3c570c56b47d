-- Each user's most requests in any 60 seconds.
WITH rates AS (
    SELECT user_id, timestamp, count(*) OVER last_minute AS in_minute
    FROM requests
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW last_minute AS (
        PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE 59999999 PRECEDING
    )
)
SELECT user_id, count(*) AS request_count, max(in_minute) AS peak_requests,
    first(timestamp ORDER BY in_minute DESC, timestamp) AS peak_at
FROM rates
GROUP BY user_id
