-- Volume, tail latency and failures per region.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
)
SELECT
    region,
    count(*) AS request_count,
    round(avg(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS mean_latency_ms,
    round(quantile_disc(latency_ms, 0.95)::DECIMAL(38, 9), 2)::DOUBLE AS p95_latency_ms,
    round(quantile_disc(latency_ms, 0.99)::DECIMAL(38, 9), 2)::DOUBLE AS p99_latency_ms,
    round((100.0 * count(*) FILTER (NOT is_success) / count(*))::DECIMAL(38, 9), 2)::DOUBLE
        AS failure_rate_pct
FROM valid
GROUP BY region
ORDER BY region NULLS FIRST
