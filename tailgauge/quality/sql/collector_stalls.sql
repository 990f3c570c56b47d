-- Gaps of over an hour between a collector's successive lines, or to either end of the table.
WITH instants AS (
    SELECT collector, received_at FROM request_lines
    UNION SELECT collector, min(received_at) OVER () FROM request_lines
    UNION SELECT collector, max(received_at) OVER () FROM request_lines
)
SELECT
    collector,
    lag(received_at) OVER (PARTITION BY collector ORDER BY received_at) AS stalled_from,
    received_at AS stalled_until,
    (epoch_us(stalled_until) - epoch_us(stalled_from)) // 1000000 AS stalled_seconds
FROM instants
QUALIFY stalled_until > stalled_from + INTERVAL 1 HOUR
