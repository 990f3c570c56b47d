-- The latencies at exact ranks, per service and overall.
WITH valid AS (
    SELECT * FROM requests
    WHERE isfinite(latency_ms) AND latency_ms > 0
      AND isfinite(relevance_score) AND relevance_score BETWEEN 0 AND 1
      AND status_code IS NOT NULL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY grain, service_name ORDER BY latency_ms) AS position,
        count(*) OVER (PARTITION BY grain, service_name) AS n
    FROM (
        SELECT 'service' AS grain, service_name, latency_ms FROM valid
        UNION ALL
        SELECT 'total', NULL, latency_ms FROM valid
    )
)
SELECT
    grain,
    service_name,
    count(*) AS record_count,
    min(latency_ms) FILTER (1000 * position >= 500 * n) AS p50_latency_ms,
    min(latency_ms) FILTER (1000 * position >= 950 * n) AS p95_latency_ms,
    min(latency_ms) FILTER (1000 * position >= 990 * n) AS p99_latency_ms,
    min(latency_ms) FILTER (1000 * position >= 999 * n) AS p999_latency_ms
FROM ranked
GROUP BY grain, service_name
