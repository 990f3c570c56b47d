-- The latencies that hold most of a service's failures between two powers of two.
WITH failures AS (
    SELECT service_name, latency_ms, count(*) AS copies
    FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
      AND NOT is_success
    GROUP BY ALL
)
SELECT
    service_name,
    latency_ms AS ceiling_ms,
    copies AS timed_out_requests,
    copies / sum(copies) OVER (PARTITION BY service_name) AS share_of_failures
FROM failures
WINDOW nearby AS (PARTITION BY service_name, greatest(floor(log2(latency_ms)), -1))
QUALIFY copies >= 3 AND 2 * copies > sum(copies) OVER nearby
