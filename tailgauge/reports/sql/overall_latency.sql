-- Typical and tail latency of all valid requests.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
)
SELECT
    count(*) AS total_records,
    round(avg(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS mean_latency_ms,
    round(quantile_disc(latency_ms, 0.5)::DECIMAL(38, 9), 2)::DOUBLE AS p50_latency_ms,
    round(quantile_disc(latency_ms, 0.95)::DECIMAL(38, 9), 2)::DOUBLE AS p95_latency_ms,
    round(quantile_disc(latency_ms, 0.99)::DECIMAL(38, 9), 2)::DOUBLE AS p99_latency_ms,
    round(min(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS min_latency_ms,
    round(max(latency_ms)::DECIMAL(38, 9), 2)::DOUBLE AS max_latency_ms
FROM valid
