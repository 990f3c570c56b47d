-- Each hour's median latency, scored against the service's other hours.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND service_name IS NOT NULL AND timestamp IS NOT NULL
),
hours AS (
    SELECT service_name, date_trunc('hour', timestamp) AS hour, count(*) AS request_count,
        quantile_disc(latency_ms, 0.5) AS median_latency_ms
    FROM valid
    GROUP BY 1, 2
    HAVING count(*) >= 5
),
baselines AS (
    SELECT *, quantile_disc(median_latency_ms, 0.5) OVER (PARTITION BY service_name) AS baseline_ms
    FROM hours
)
SELECT *,
    quantile_disc(abs(median_latency_ms - baseline_ms), 0.5) OVER (PARTITION BY service_name)
        AS spread_ms,
    (median_latency_ms - baseline_ms) / (1.4826 * nullif(spread_ms, 0)) AS score,
    (score > 3.5) IS TRUE AS is_anomaly
FROM baselines
