-- Each service's growth in typical latency per doubling of its hourly volume.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
hours AS (
    SELECT service_name, count(*) AS volume, avg(ln(latency_ms)) AS level
    FROM valid
    GROUP BY service_name, date_trunc('hour', timestamp)
    HAVING volume >= 5
)
SELECT
    service_name,
    count(*) AS hour_count,
    min(volume) AS least_volume,
    max(volume) AS peak_volume,
    CASE WHEN least_volume < peak_volume THEN pow(2, regr_slope(level, ln(volume))) END
        AS slowdown_per_doubling
FROM hours
GROUP BY 1
HAVING hour_count >= 12
