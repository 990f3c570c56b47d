-- Correlation of two services' failure rates over the hours they share.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
rates AS (
    SELECT service_name, date_trunc('hour', timestamp) AS hour,
        count(*) FILTER (NOT is_success) / count(*) AS rate
    FROM valid
    GROUP BY 1, 2
    HAVING count(*) >= 3
)
SELECT
    a.service_name AS service_a,
    b.service_name AS service_b,
    count(*) AS shared_hours,
    CASE WHEN min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate)
        THEN corr(a.rate, b.rate) END AS correlation
FROM rates AS a JOIN rates AS b ON a.hour = b.hour AND a.service_name < b.service_name
GROUP BY 1, 2
HAVING count(*) >= 12
