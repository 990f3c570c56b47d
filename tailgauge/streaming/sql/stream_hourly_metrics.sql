-- The hourly report once every request has arrived.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND timestamp IS NOT NULL
)
SELECT
    date_trunc('hour', timestamp) AS hour,
    count(*) AS request_count,
    round(avg(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS mean_latency_ms,
    round(quantile_disc(latency_ms, 0.95)::DECIMAL(38, 9), 2)::DOUBLE AS p95_latency_ms,
    round((100.0 * count(*) FILTER (NOT is_success) / count(*))::DECIMAL(38, 9), 2)::DOUBLE
        AS failure_rate_pct,
    round(avg(relevance_score)::DECIMAL(38, 11), 4)::DOUBLE AS mean_relevance
FROM valid
GROUP BY 1
ORDER BY 1 NULLS FIRST
